"""Clean biomarker series, derived ACR and eGFR, and baselines at index dates.

The observation table is scanned once per job against a broadcast codelist of
the 16 biomarkers.  Unit conversions and unit filters are row-wise
expressions.  The clean rows are shuffled once, by patient; the daily mean and
the follow-up check, which joins the (smaller) daily series to ``valid_dates``,
both use that.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import config as C
from cohortlab.functions.expressions import ckd_epi_2021
from cohortlab.operators.codes import match_exact, select_codelists
from cohortlab.operators.followup import within_follow_up
from cohortlab.operators.grid import grid_mean_after, grid_nearest
from cohortlab.operators.joins import by_patient, per_patient
from cohortlab.sources.extract import Extract

SERIES_INPUTS = ["observation", "codes", "valid_dates"]
EGFR_INPUTS = SERIES_INPUTS + ["patient"]


def converted_value() -> F.Column:
    """The test value in its biomarker's common unit.

    Haemoglobin below 30 is taken as g/dL and multiplied by 10; HbA1c at or
    below 20 is taken as percent and converted to mmol/mol; urine creatinine
    in unit 285 is divided by 1000.
    """
    b, v, u = F.col("biomarker"), F.col("testvalue"), F.col("numunitid")
    return (F.when((b == "haemoglobin") & (v < 30), v * 10)
            .when((b == "hba1c") & (v <= 20), (v - F.lit(2.152)) / F.lit(0.09148))
            .when((b == "creatinine_urine") & (u == C.CREATININE_URINE_MICROMOL_UNIT), v / 1000)
            .otherwise(v))


def harmonise_units(raw: DataFrame) -> DataFrame:
    """Convert values to common units; keep urine albumin in unit 183 and urine creatinine in 218 and 285 only."""
    b, u = F.col("biomarker"), F.col("numunitid")
    keep = (F.when(b == "albumin_urine", F.coalesce(u.isin(C.ALBUMIN_URINE_UNITS), F.lit(False)))
            .when(b == "creatinine_urine", F.coalesce(u.isin(C.CREATININE_URINE_UNITS), F.lit(False)))
            .otherwise(F.lit(True)))
    return raw.withColumn("testvalue", converted_value()).filter(keep)


def apply_limits(series: DataFrame, limits: DataFrame | None, units: DataFrame | None) -> DataFrame:
    """Range and unit checks for biomarkers other than the urine components.

    ``limits`` (biomarker, lo, hi) and ``units`` (biomarker, numunitid) are
    small run parameters; a biomarker without a row is not checked, and a row
    with a NULL unit accepts results without one.
    """
    exempt = F.col("biomarker").isin("albumin_urine", "creatinine_urine")
    out = series
    if limits is not None:
        lim = limits.select("biomarker", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
        out = (out.join(lim, "biomarker", "left")
               .filter(exempt | F.col("_lo").isNull() | F.col("testvalue").between(F.col("_lo"), F.col("_hi")))
               .drop("_lo", "_hi"))
    if units is not None:
        out = (out.join(accepted_units(units), "biomarker", "left").filter(exempt | unit_accepted())
               .drop("_units", "_null_ok"))
    return out


def accepted_units(units: DataFrame) -> DataFrame:
    """One row per biomarker with its accepted units, and whether a missing unit is accepted."""
    return units.groupBy("biomarker").agg(
        F.collect_set("numunitid").alias("_units"), F.max(F.col("numunitid").isNull()).alias("_null_ok"))


def unit_accepted() -> F.Column:
    """Whether the unit of a row joined to :func:`accepted_units` is accepted or not limited."""
    listed = F.when(F.col("numunitid").isNull(), F.col("_null_ok")).otherwise(
        F.array_contains("_units", F.col("numunitid")))
    return F.col("_units").isNull() | listed


def matched_readings(observation: DataFrame, codes: DataFrame) -> DataFrame:
    """Observations of the 16 biomarkers, one row per reading and biomarker."""
    lists = (select_codelists(codes, names=C.BIOMARKERS, systems=["medcode"])
             .select("code", F.col("feature").alias("biomarker")).distinct())
    obs = observation.select("patid", "obsdate", "medcodeid", "testvalue", "numunitid")
    return match_exact(obs, "medcodeid", lists, ["biomarker"])


def audited_days(readings: DataFrame, valid_dates: DataFrame, limits: DataFrame, units: DataFrame) -> DataFrame:
    """Readings per patient, biomarker, day and outcome, with the sum of their values.

    The outcome is the first that applies: ``no_value``, ``out_of_range``,
    ``wrong_unit``, ``outside_follow_up``, else ``kept``.  ``limits``
    (biomarker, lo, hi) and ``units`` (biomarker, numunitid) limit only what
    they list.  Readings are summed up per day before the follow-up check, so
    that a patient with very many of them brings few rows to the join.
    """
    lim = limits.select("biomarker", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
    value = F.col("testvalue")
    fault = (F.when(value.isNull(), F.lit("no_value"))
             .when(~value.between(F.col("_lo"), F.col("_hi")), F.lit("out_of_range"))
             .when(~unit_accepted(), F.lit("wrong_unit")))
    days = (readings.withColumn("testvalue", converted_value())
            .join(lim, "biomarker", "left").join(accepted_units(units), "biomarker", "left")
            .groupBy("patid", "biomarker", F.col("obsdate").alias("date"), fault.alias("_fault"))
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("testvalue").alias("value_sum")))
    inside = F.coalesce(F.col("date").between(F.col("min_dob"), F.col("gp_end_date")), F.lit(False))
    outcome = F.coalesce("_fault", F.when(inside, F.lit("kept")).otherwise(F.lit("outside_follow_up")))
    return (days.join(per_patient(valid_dates.select("patid", "min_dob", "gp_end_date")), "patid", "left")
            .select("patid", "biomarker", "date", outcome.alias("outcome"), "readings", "value_sum"))


def limit_audit(ex: Extract) -> DataFrame:
    """Readings per biomarker and outcome under the run's limits and units.

    The daily means of the kept readings are stored as stage
    ``limited_biomarkers``.
    """
    days = ex.stage("audited_biomarkers", lambda: audited_days(
        matched_readings(ex.gp_records("biomarkers"), ex.codes()), ex.table("valid_dates"), ex.limits, ex.units), SERIES_INPUTS)
    ex.stage("limited_biomarkers", lambda: days.filter(F.col("outcome") == "kept").select(
        "patid", "biomarker", "date", (F.col("value_sum") / F.col("readings")).alias("testvalue")), SERIES_INPUTS)
    return days.groupBy("biomarker", "outcome").agg(F.sum("readings").alias("readings"))


def clean_series(observation: DataFrame, codes: DataFrame, valid_dates: DataFrame,
                 limits: DataFrame | None = None, units: DataFrame | None = None) -> DataFrame:
    """The 16 biomarkers as one mean value per patient, biomarker and valid day."""
    raw = matched_readings(observation.filter(F.col("testvalue").isNotNull() & F.col("obsdate").isNotNull()), codes)
    cleaned = by_patient(apply_limits(harmonise_units(raw), limits, units), observation.count())
    daily = (cleaned.groupBy("patid", "biomarker", F.col("obsdate").alias("date"))
             .agg(F.avg("testvalue").alias("testvalue")))
    return within_follow_up(daily, valid_dates, "date", "gp").select("patid", "biomarker", "date", "testvalue")


def table_hash(rules: DataFrame | None) -> str | None:
    """A fingerprint of a table's rows in any order, summed up by Spark."""
    if rules is None:
        return None
    row = rules.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*sorted(rules.columns)).cast("decimal(38,0)"))).first()
    return f"{sorted(rules.columns)} {row[0]} {row[1]}"


def clean_biomarkers(ex: Extract) -> DataFrame:
    """Stored clean daily series of the 16 biomarkers, under the cleaning rules of the run."""
    return ex.stage("clean_biomarkers", lambda: clean_series(
        ex.gp_records("biomarkers"), ex.codes(), ex.table("valid_dates"), ex.limits, ex.units), SERIES_INPUTS)


def acr_pairs(series: DataFrame, acr_limits: tuple[float, float] | None = None) -> DataFrame:
    """Urine albumin / urine creatinine of the same patient and day.

    A zero creatinine gives no row (division is guarded, never infinite).
    """
    alb = series.filter(F.col("biomarker") == "albumin_urine").select(
        "patid", "date", F.col("testvalue").alias("_alb"))
    cre = series.filter(F.col("biomarker") == "creatinine_urine").select(
        "patid", "date", F.col("testvalue").alias("_cre"))
    out = (alb.join(per_patient(cre), ["patid", "date"], "inner")
           .select("patid", "date", F.try_divide(F.col("_alb"), F.when(F.col("_cre") != 0, F.col("_cre"))).alias("acr"))
           .filter(F.col("acr").isNotNull()))
    if acr_limits is not None:
        out = out.filter(F.col("acr").between(*acr_limits))
    return out


def acr_from_separate(ex: Extract) -> DataFrame:
    return ex.memo("acr_from_separate", lambda: acr_pairs(clean_biomarkers(ex), ex.acr_limits))


def egfr_from_creatinine(series: DataFrame, birth: DataFrame, patient: DataFrame) -> DataFrame:
    """CKD-EPI 2021 eGFR per clean blood-creatinine day.

    Needs the patient's imputed birth date and gender 1 (male) or 2 (female);
    age at the test is days from birth / 365.25.
    """
    cre = series.filter(F.col("biomarker") == "creatinine_blood").select(
        "patid", "date", F.col("testvalue").alias("_cre"))
    people = (birth.select("patid", "dob")
              .join(per_patient(patient.select("patid", "gender").filter(F.col("gender").isin(1, 2))), "patid", "inner"))
    age = F.datediff(F.col("date"), F.col("dob")).cast("double") / F.lit(C.DAYS_PER_YEAR)
    egfr = ckd_epi_2021(F.col("_cre"), F.col("gender") == 2, age)
    return (cre.join(per_patient(people), "patid", "inner")
            .select("patid", "date", egfr.alias("egfr"))
            .filter(F.col("egfr").isNotNull()))


def egfr_series(ex: Extract) -> DataFrame:
    """Stored eGFR series, one row per patient and creatinine day."""
    from cohortlab.plans.demographics import birth_dates
    return ex.stage("egfr_series", lambda: egfr_from_creatinine(
        clean_biomarkers(ex), birth_dates(ex), ex.table("patient")), EGFR_INPUTS)


def baseline_series(ex: Extract, biomarkers: Sequence[str]) -> DataFrame:
    """Long series (patid, biomarker, date, value) of the baseline biomarkers."""
    clean = clean_biomarkers(ex).filter(F.col("biomarker").isin(list(biomarkers))).select(
        "patid", "biomarker", "date", F.col("testvalue").alias("value"))
    parts = [clean]
    if "egfr" in biomarkers:
        parts.append(egfr_series(ex).select("patid", F.lit("egfr").alias("biomarker"), "date",
                                            F.col("egfr").alias("value")))
    if "acr_from_separate" in biomarkers:
        parts.append(acr_from_separate(ex).select("patid", F.lit("acr_from_separate").alias("biomarker"),
                                                  "date", F.col("acr").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def baseline_biomarkers(ex: Extract, grid: Sequence[_dt.date] = C.GRID_17,
                        biomarkers: Sequence[str] = C.BASELINE_BIOMARKERS) -> DataFrame:
    """Nearest reading of each baseline biomarker in the window around each index date."""
    series = baseline_series(ex, biomarkers)
    lo, hi = C.BASELINE_WINDOW
    return grid_nearest(series, ["patid", "biomarker"], "date", "value", grid, lo, hi,
                        prefer_high=F.col("biomarker").isin(C.PREFER_HIGH))


def baseline_height(ex: Extract, grid: Sequence[_dt.date] = C.GRID_17) -> DataFrame:
    """Mean of the heights dated on or after each index date."""
    h = clean_biomarkers(ex).filter(F.col("biomarker") == "height")
    return grid_mean_after(h, ["patid"], "date", "testvalue", grid, "height")


# The clean daily biomarker series, as plain SQL over observation, codes and valid_dates.
CLEAN_BIOMARKERS_SQL = f"""
WITH lists AS (
  SELECT DISTINCT code, feature AS biomarker FROM codes
  WHERE version = '{C.CODELIST_VERSION}' AND system = 'medcode'
    AND feature IN ({", ".join(f"'{b}'" for b in C.BIOMARKERS)})
), raw AS (
  SELECT o.patid, o.obsdate, l.biomarker, o.numunitid AS unit, o.testvalue AS v
  FROM observation o JOIN lists l ON CAST(o.medcodeid AS VARCHAR) = l.code
  WHERE o.testvalue IS NOT NULL AND o.obsdate IS NOT NULL
), harmonised AS (
  SELECT patid, obsdate, biomarker,
         CASE WHEN biomarker = 'haemoglobin' AND v < 30 THEN v * 10
              WHEN biomarker = 'hba1c' AND v <= 20 THEN (v - 2.152) / 0.09148
              WHEN biomarker = 'creatinine_urine' AND unit = 285 THEN v / 1000
              ELSE v END AS v
  FROM raw
  WHERE (biomarker <> 'albumin_urine' OR unit = 183)
    AND (biomarker <> 'creatinine_urine' OR unit IN (218, 285))
), daily AS (
  SELECT patid, biomarker, obsdate AS date, AVG(v) AS testvalue FROM harmonised GROUP BY 1, 2, 3
)
SELECT d.patid, d.biomarker, d.date, d.testvalue
FROM daily d JOIN valid_dates vd ON d.patid = vd.patid
WHERE vd.min_dob <= d.date AND d.date <= vd.gp_end_date
"""

# Readings per biomarker and outcome under the default ranges and units, as plain SQL.
BIOMARKER_LIMIT_AUDIT_SQL = f"""
WITH lists AS (
  SELECT DISTINCT code, feature AS biomarker FROM codes
  WHERE version = '{C.CODELIST_VERSION}' AND system = 'medcode'
    AND feature IN ({", ".join(f"'{b}'" for b in C.BIOMARKERS)})
), raw AS (
  SELECT o.patid, o.obsdate, l.biomarker AS b, o.numunitid AS u, o.testvalue AS t,
         CASE WHEN b = 'haemoglobin' AND t < 30 THEN t * 10 WHEN b = 'hba1c' AND t <= 20 THEN (t - 2.152) / 0.09148
              WHEN b = 'creatinine_urine' AND u = 285 THEN t / 1000 ELSE t END AS v
  FROM observation o JOIN lists l ON CAST(o.medcodeid AS VARCHAR) = l.code
), judged AS (
  SELECT b, CASE
    WHEN v IS NULL THEN 'no_value'
    WHEN (b = 'creatinine_blood' AND (v < 20 OR v > 2500)) OR (b = 'hba1c' AND (v < 20 OR v > 195))
      OR (b = 'sbp' AND (v < 50 OR v > 300)) OR (b = 'acr' AND (v < 0.1 OR v > 1000)) THEN 'out_of_range'
    WHEN (b = 'creatinine_blood' AND u <> 142) OR (b = 'hba1c' AND u <> 97)
      OR (b = 'albumin_urine' AND u IS DISTINCT FROM 183)
      OR (b = 'creatinine_urine' AND COALESCE(u, 0) NOT IN (218, 285)) THEN 'wrong_unit'
    WHEN EXISTS (SELECT 1 FROM valid_dates d WHERE d.patid = raw.patid AND d.min_dob <= obsdate
                 AND obsdate <= d.gp_end_date) THEN 'kept'
    ELSE 'outside_follow_up' END AS outcome
  FROM raw
)
SELECT b AS biomarker, outcome, COUNT(*) AS readings FROM judged GROUP BY b, outcome
"""

# Same-day urine albumin / creatinine ratio, as plain SQL over the clean series.
ACR_FROM_SEPARATE_SQL = f"""
WITH clean AS ({CLEAN_BIOMARKERS_SQL})
SELECT a.patid, a.date, a.testvalue / c.testvalue AS acr
FROM clean a JOIN clean c ON a.patid = c.patid AND a.date = c.date
WHERE a.biomarker = 'albumin_urine' AND c.biomarker = 'creatinine_urine' AND c.testvalue <> 0
"""


def _egfr_sql() -> str:
    from cohortlab.plans.demographics import BIRTH_DATES_SQL
    return f"""
WITH clean AS ({CLEAN_BIOMARKERS_SQL}), birth AS ({BIRTH_DATES_SQL}),
tests AS (
  SELECT c.patid, c.date, c.testvalue / 88.4 AS s, p.gender,
         date_diff('day', b.dob, c.date) / {C.DAYS_PER_YEAR} AS age,
         CASE WHEN p.gender = 2 THEN 0.7 ELSE 0.9 END AS k,
         CASE WHEN p.gender = 2 THEN -0.241 ELSE -0.302 END AS a
  FROM clean c JOIN birth b ON c.patid = b.patid JOIN patient p ON c.patid = p.patid
  WHERE c.biomarker = 'creatinine_blood' AND p.gender IN (1, 2) AND c.testvalue > 0
)
SELECT patid, date,
       142 * pow(least(s / k, 1), a) * pow(greatest(s / k, 1), -1.2) * pow(0.9938, age)
           * CASE WHEN gender = 2 THEN 1.012 ELSE 1 END AS egfr
FROM tests
"""


# CKD-EPI 2021 eGFR per clean blood-creatinine day, as plain SQL.
EGFR_SERIES_SQL = _egfr_sql()


def _baseline_sql() -> dict[str, str]:
    from cohortlab.plans.history import sql_grid, sql_in
    lo, hi = C.BASELINE_WINDOW
    plain = [b for b in C.BASELINE_BIOMARKERS if b not in ("egfr", "acr_from_separate")]
    series = f"""
SELECT patid, biomarker, date, testvalue AS value FROM ({CLEAN_BIOMARKERS_SQL}) WHERE biomarker IN ({sql_in(plain)})
UNION ALL SELECT patid, 'egfr', date, egfr FROM ({EGFR_SERIES_SQL})
UNION ALL SELECT patid, 'acr_from_separate', date, acr FROM ({ACR_FROM_SEPARATE_SQL})
"""
    nearest = f"""
WITH s AS ({series}), g AS {sql_grid(C.GRID_17)},
w AS (SELECT s.patid, g.index_date, s.biomarker, s.value, s.date,
             CAST(date_diff('day', g.index_date, s.date) AS INTEGER) AS datediff
      FROM s CROSS JOIN g WHERE date_diff('day', g.index_date, s.date) BETWEEN {lo} AND {hi}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY patid, index_date, biomarker
        ORDER BY abs(datediff), CASE WHEN biomarker IN ({sql_in(C.PREFER_HIGH)}) THEN -value ELSE value END,
                 datediff) AS rn FROM w)
SELECT patid, index_date, biomarker, value, date, datediff FROM r WHERE rn = 1
"""
    height = f"""
WITH s AS (SELECT patid, date, testvalue FROM ({CLEAN_BIOMARKERS_SQL}) WHERE biomarker = 'height'),
g AS {sql_grid(C.GRID_17)}
SELECT s.patid, g.index_date, AVG(s.testvalue) AS height FROM s CROSS JOIN g WHERE s.date >= g.index_date
GROUP BY s.patid, g.index_date
"""
    return {"series": series, "nearest": nearest, "height": height}


_BASELINE = _baseline_sql()
# All readings of the baseline biomarkers, derived ones included, as plain SQL.
BASELINE_SERIES_SQL = _BASELINE["series"]
# Nearest baseline reading per patient, index date (17-date grid) and biomarker, as plain SQL.
BASELINE_BIOMARKERS_SQL = _BASELINE["nearest"]
# Mean height on or after each index date of the 17-date grid, as plain SQL.
BASELINE_HEIGHT_SQL = _BASELINE["height"]
