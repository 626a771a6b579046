"""CKD patients as they were when they were diagnosed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import config as C
from cohortlab.operators.asof import nearest_readings
from cohortlab.plans.biomarkers import BASELINE_SERIES_SQL
from cohortlab.plans.cohorts import CKD_COHORT_SQL
from cohortlab.plans.history import sql_in


def baselines_at_diagnosis(series: DataFrame, cohort: DataFrame) -> DataFrame:
    """Nearest reading of each baseline biomarker to the patient's first CKD date."""
    lo, hi = C.BASELINE_WINDOW
    return nearest_readings(series, cohort.select("patid", F.col("first_ckd_date").alias("index_date")), C.BASELINE_BIOMARKERS,
                            lo, hi, C.PREFER_HIGH)


# The same by pairing each patient's readings with the first CKD date, as plain SQL.
BASELINES_AT_DIAGNOSIS_SQL = f"""
WITH p AS (
  SELECT s.patid, c.first_ckd_date AS index_date, s.biomarker, s.value, s.date,
    CAST(date_diff('day', c.first_ckd_date, s.date) AS INTEGER) AS datediff
  FROM ({BASELINE_SERIES_SQL}) s JOIN ({CKD_COHORT_SQL}) c ON s.patid = c.patid
)
SELECT * FROM p WHERE datediff BETWEEN {C.BASELINE_WINDOW[0]} AND {C.BASELINE_WINDOW[1]}
QUALIFY ROW_NUMBER() OVER (PARTITION BY patid, biomarker ORDER BY abs(datediff),
  CASE WHEN biomarker IN ({sql_in(C.PREFER_HIGH)}) THEN -value ELSE value END, date) = 1
"""
