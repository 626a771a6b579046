"""Risk of kidney failure from age, sex, eGFR and urine albumin."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.joins import per_patient
from cohortlab.plans.biomarkers import BASELINE_BIOMARKERS_SQL
from cohortlab.plans.cohorts import ACTIVE_AT_SQL, CKD_COHORT_SQL
from cohortlab.plans.kidney import CODED_STAGE5_SQL


@dataclass(frozen=True)
class KidneyFailureModel:
    """Each term is coefficient * (input - centre); survivals are those of a patient at all centres."""

    age_per_10: tuple[float, float] = (-0.2201, 7.036)
    male: tuple[float, float] = (0.2467, 0.5642)
    egfr_per_5: tuple[float, float] = (-0.5567, 7.222)
    log_acr: tuple[float, float] = (0.4510, 5.137)
    # Factor from mg/mmol to mg/g.
    acr_factor: float = 8.84
    survival_2yr: float = 0.9832
    survival_5yr: float = 0.9365
    # The model holds below this eGFR.
    egfr_below: float = 60.0


def kidney_failure_risk(active: DataFrame, gender: DataFrame, baselines: DataFrame, coded_stage5: DataFrame,
                        model: KidneyFailureModel = KidneyFailureModel()) -> DataFrame:
    """Two-year and five-year risk, in percent, per active patient and index date with an eGFR and an ACR.

    ``baselines`` has the readings `egfr`, `acr` and `acr_from_separate`; the
    last one stands in for a missing `acr`.  Patients whose kidneys have failed
    by the index date are left out.
    """
    reading = lambda b: F.max(F.when(F.col("biomarker") == b, F.col("value")))
    wide = baselines.groupBy("patid", "index_date").agg(
        reading("egfr").alias("egfr"), F.coalesce(reading("acr"), reading("acr_from_separate")).alias("acr"))
    inputs = (active.select("patid", "index_date", "index_date_age")
              .join(per_patient(wide.filter((F.col("egfr") < model.egfr_below) & (F.col("acr") > 0))), ["patid", "index_date"])
              .join(per_patient(gender.select("patid", "gender")), "patid")
              .join(per_patient(coded_stage5.select("patid", "stage5_code_date")), "patid", "left")
              .filter(F.col("stage5_code_date").isNull() | (F.col("stage5_code_date") > F.col("index_date"))))
    term = lambda value, weights: F.lit(weights[0]) * (value - F.lit(weights[1]))
    x = (term(F.col("index_date_age") / 10, model.age_per_10) + term(F.when(F.col("gender") == 1, 1.0).when(F.col("gender") == 2, 0.0), model.male)
         + term(F.col("egfr") / 5, model.egfr_per_5) + term(F.ln(F.lit(model.acr_factor) * F.col("acr")), model.log_acr))
    risk = lambda survival: F.lit(100.0) * (F.lit(1.0) - F.pow(F.lit(survival), F.exp(x)))
    return inputs.select("patid", "index_date", "egfr", "acr", risk(model.survival_2yr).alias("risk_2yr"),
                         risk(model.survival_5yr).alias("risk_5yr"))


# The same with the published numbers, as plain SQL.
KIDNEY_FAILURE_RISK_SQL = f"""
WITH b AS ({BASELINE_BIOMARKERS_SQL}), f AS ({CODED_STAGE5_SQL}),
i AS (
  SELECT a.patid, a.index_date, e.value AS egfr, COALESCE(u.value, s.value) AS acr,
    -0.2201 * (a.index_date_age / 10 - 7.036) + 0.2467 * ((CASE c.gender WHEN 1 THEN 1 WHEN 2 THEN 0 END) - 0.5642) AS own
  FROM ({ACTIVE_AT_SQL}) a JOIN ({CKD_COHORT_SQL}) c ON a.patid = c.patid
  JOIN b e ON e.patid = a.patid AND e.index_date = a.index_date AND e.biomarker = 'egfr'
  LEFT JOIN b u ON u.patid = a.patid AND u.index_date = a.index_date AND u.biomarker = 'acr'
  LEFT JOIN b s ON s.patid = a.patid AND s.index_date = a.index_date AND s.biomarker = 'acr_from_separate'
  WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.patid = a.patid AND f.stage5_code_date <= a.index_date)
),
x AS (SELECT *, exp(own - 0.5567 * (egfr / 5 - 7.222) + 0.4510 * (ln(8.84 * acr) - 5.137)) AS hazard
      FROM i WHERE egfr < 60 AND acr > 0)
SELECT patid, index_date, egfr, acr, 100 * (1 - pow(0.9832::DOUBLE, hazard)) AS risk_2yr, 100 * (1 - pow(0.9365::DOUBLE, hazard)) AS risk_5yr
FROM x
"""
