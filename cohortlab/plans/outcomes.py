"""What happens to patients over time: new kidney disease, its progression, and survival after it.

Patients are reduced to one small row each, or to counts per day, before
anything is put in order, so no step gathers a whole group in one place.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab import config as C
from cohortlab.functions.expressions import date_lit, years_between
from cohortlab.plans.cohorts import CKD_COHORT_SQL
from cohortlab.plans.demographics import DEATH_CAUSES_SQL, DEMOGRAPHICS_SQL
from cohortlab.plans.kidney import GATED_STAGE_ONSETS_SQL
from cohortlab.plans.biomarkers import EGFR_SERIES_SQL

INCIDENCE_YEARS = range(2019, 2024)
# Deaths are followed up to this date.
SURVIVAL_END = _dt.date(2024, 3, 1)
# A reading at or below this share of the first one is a decline, if the next reading confirms it.
DECLINE_SHARE = 0.6
# Competing causes of death, in the order in which they are looked for.
MORTALITY_CAUSES = ("kidney_failure", "cardiovascular", "other")


def incidence(people: DataFrame, cohort: DataFrame, years: Sequence[int] = INCIDENCE_YEARS) -> DataFrame:
    """New CKD cases and person-years at risk per calendar year, gender and ten-year age band.

    A patient is at risk while registered, alive and without CKD; the day of
    the first CKD date is the last one.  A missing registration start or end
    means never at risk.
    """
    known = people.select("patid", "gender", "dob", "regstartdate", "gp_end_date", "death_date").dropna(
        subset=["regstartdate", "gp_end_date"])
    rows = (known.join(cohort.select("patid", "first_ckd_date"), "patid", "left")
            .withColumn("year", F.explode(F.array(*[F.lit(y) for y in years]))))
    start = F.greatest("regstartdate", "dob", F.make_date("year", F.lit(1), F.lit(1)))
    end = F.least("gp_end_date", "death_date", "first_ckd_date", F.make_date("year", F.lit(12), F.lit(31)))
    band = F.floor((F.col("year") - F.year("dob")) / 10) * 10
    at_risk = rows.select("year", "gender", band.cast("int").alias("age_band"), "first_ckd_date",
                          start.alias("_start"), end.alias("_end")).filter(F.col("_start") <= F.col("_end"))
    new = F.count_if(F.col("first_ckd_date").between(F.col("_start"), F.col("_end")))
    counted = at_risk.groupBy("year", "gender", "age_band").agg(
        (F.sum(F.datediff("_end", "_start") + 1) / F.lit(C.DAYS_PER_YEAR)).alias("person_years"), new.alias("new_cases"))
    return counted.withColumn("rate_per_1000", F.lit(1000.0) * F.col("new_cases") / F.col("person_years"))


def progression(egfr: DataFrame, cohort: DataFrame) -> DataFrame:
    """Yearly eGFR slope and first confirmed decline of patients with two readings or more since their CKD date.

    A decline is a reading of at most 60% of the first one whose next reading
    is that low too.
    """
    by_date = Window.partitionBy("patid").orderBy("date")
    readings = (egfr.join(cohort.select("patid", "first_ckd_date"), "patid")
                .filter(F.col("date") >= F.col("first_ckd_date"))
                .select("patid", "date", "egfr", years_between(F.col("date"), F.col("first_ckd_date")).alias("_years"),
                        F.first("egfr").over(by_date).alias("_first"), F.lead("egfr").over(by_date).alias("_next")))
    low = F.lit(DECLINE_SHARE) * F.col("_first")
    declined = (F.col("egfr") <= low) & (F.col("_next") <= low)
    return readings.groupBy("patid").agg(
        F.count(F.lit(1)).alias("readings"), F.min_by("egfr", "date").alias("first_egfr"),
        F.max_by("egfr", "date").alias("last_egfr"), years_between(F.max("date"), F.min("date")).alias("years"),
        F.regr_slope("egfr", "_years").alias("egfr_slope"),
        F.min(F.when(declined, F.col("date"))).alias("decline_date")).filter(F.col("readings") > 1)


def first_stage(onsets: DataFrame) -> DataFrame:
    """First CKD date per patient and the most severe stage that starts on it."""
    first = F.least(*C.STAGES)
    stage = F.coalesce(*[F.when(F.col(s) == first, F.lit(s)) for s in reversed(C.STAGES)])
    return onsets.select("patid", stage.alias("first_stage"))


def followed_from_diagnosis(cohort: DataFrame, end: _dt.date = SURVIVAL_END) -> DataFrame:
    """Days from the first CKD date to death or the end of follow-up, and whether the patient died by then."""
    last = date_lit(end)
    alive_first = F.col("death_date").isNull() | (F.col("death_date") >= F.col("first_ckd_date"))
    return cohort.filter((F.col("first_ckd_date") <= last) & alive_first).select(
        "patid", F.datediff(F.least("death_date", last), "first_ckd_date").alias("day"),
        F.coalesce(F.col("death_date") <= last, F.lit(False)).alias("_died"))


def survival(cohort: DataFrame, onsets: DataFrame, causes: DataFrame, end: _dt.date = SURVIVAL_END) -> DataFrame:
    """Kaplan-Meier survival after the first CKD date by first stage, one row per day with a death.

    Patients are counted per stage and day first; only these counts, at most
    one per day of follow-up, are then summed in order.
    """
    days = (followed_from_diagnosis(cohort, end).join(first_stage(onsets), "patid")
            .join(causes.select("patid", "cv_death_any_cause"), "patid", "left")
            .withColumn("_cv", F.col("_died") & (F.col("cv_death_any_cause") == 1)))
    counts = days.groupBy("first_stage", "day").agg(F.count(F.lit(1)).alias("_left"), F.count_if("_died").alias("deaths"),
                                                    F.count_if("_cv").alias("cv_deaths"))
    later = Window.partitionBy("first_stage").orderBy(F.desc("day"))
    earlier = Window.partitionBy("first_stage").orderBy("day")
    return (counts.withColumn("at_risk", F.sum("_left").over(later)).filter(F.col("deaths") > 0)
            .withColumn("survival", F.product(F.lit(1.0) - F.col("deaths") / F.col("at_risk")).over(earlier))
            .select("first_stage", "day", "at_risk", "deaths", "cv_deaths", "survival"))


def mortality_by_cause(cohort: DataFrame, causes: DataFrame, end: _dt.date = SURVIVAL_END) -> DataFrame:
    """Probability of having died of each of three competing causes by each day with a death (Aalen-Johansen).

    The cause of a death is kidney failure if that is an underlying cause, else
    cardiovascular if heart failure or another cardiovascular disease is one,
    else other.  The incidences of a day and its survival add up to 1.  Patients
    are counted per day first, so the ordered sums run over at most one row per
    day of follow-up.
    """
    cause = (F.when(F.col("kf_death_primary_cause") == 1, MORTALITY_CAUSES[0])
             .when((F.col("cv_death_primary_cause") == 1) | (F.col("hf_death_primary_cause") == 1), MORTALITY_CAUSES[1])
             .otherwise(MORTALITY_CAUSES[2]))
    flags = causes.select("patid", *[f"{k}_death_primary_cause" for k in ("kf", "cv", "hf")])
    days = followed_from_diagnosis(cohort, end).join(flags, "patid", "left").groupBy("day").agg(
        F.count(F.lit(1)).alias("_left"), F.count_if("_died").alias("_deaths"),
        *[F.count_if(F.col("_died") & (cause == c)).alias(c) for c in MORTALITY_CAUSES])
    earlier = Window.orderBy("day")
    curve = (days.withColumn("at_risk", F.sum("_left").over(Window.orderBy(F.desc("day")))).filter(F.col("_deaths") > 0)
             .withColumn("survival", F.product(F.lit(1.0) - F.col("_deaths") / F.col("at_risk")).over(earlier))
             .withColumn("_before", F.lag("survival", 1, 1.0).over(earlier)))
    by_cause = [F.struct(F.lit(c).alias("cause"), F.col(c).alias("deaths"),
                         F.sum(F.col("_before") * F.col(c) / F.col("at_risk")).over(earlier).alias("incidence")) for c in MORTALITY_CAUSES]
    return (curve.select("day", "at_risk", "survival", F.array(*by_cause).alias("_causes"))
            .select("day", "at_risk", "survival", F.inline("_causes"))
            .select("day", "cause", "at_risk", "deaths", "survival", "incidence"))


# New CKD cases and person-years at risk, counted day by day at the borders of each year, as plain SQL.
CKD_INCIDENCE_SQL = f"""
WITH p AS ({DEMOGRAPHICS_SQL}), c AS ({CKD_COHORT_SQL}),
r AS (
  SELECT y.year, p.gender, CAST(floor((y.year - year(p.dob)) / 10.0) * 10 AS INTEGER) AS age_band, c.first_ckd_date AS ckd,
    GREATEST(p.regstartdate, p.dob, make_date(y.year, 1, 1)) AS a,
    LEAST(p.gp_end_date, COALESCE(p.death_date, DATE '9999-01-01'), COALESCE(c.first_ckd_date, DATE '9999-01-01'),
          make_date(y.year, 12, 31)) AS b
  FROM p LEFT JOIN c ON p.patid = c.patid
  CROSS JOIN (SELECT unnest(range({INCIDENCE_YEARS[0]}, {INCIDENCE_YEARS[-1] + 1}))::INTEGER AS year) y
  WHERE p.regstartdate IS NOT NULL AND p.gp_end_date IS NOT NULL
)
SELECT year, gender, age_band, SUM(date_diff('day', a, b) + 1) / {C.DAYS_PER_YEAR}::DOUBLE AS person_years,
  COUNT(*) FILTER (WHERE ckd = b AND ckd >= a) AS new_cases,
  1000.0 * COUNT(*) FILTER (WHERE ckd = b AND ckd >= a) / (SUM(date_diff('day', a, b) + 1) / {C.DAYS_PER_YEAR}::DOUBLE)
    AS rate_per_1000
FROM r WHERE a <= b GROUP BY year, gender, age_band
"""

# eGFR slope and first confirmed decline, each reading looked up by its number, as plain SQL.
CKD_PROGRESSION_SQL = f"""
WITH e AS ({EGFR_SERIES_SQL}), c AS ({CKD_COHORT_SQL}),
r AS (SELECT e.patid, e.date, e.egfr, ROW_NUMBER() OVER (PARTITION BY e.patid ORDER BY e.date) AS k
      FROM e JOIN c ON e.patid = c.patid WHERE e.date >= c.first_ckd_date),
d AS (SELECT a.patid, MIN(a.date) AS decline_date FROM r a JOIN r b ON a.patid = b.patid AND b.k = a.k + 1
      JOIN r f ON a.patid = f.patid AND f.k = 1
      WHERE a.egfr <= {DECLINE_SHARE}::DOUBLE * f.egfr AND b.egfr <= {DECLINE_SHARE}::DOUBLE * f.egfr GROUP BY a.patid)
SELECT r.patid, COUNT(*) AS readings, arg_min(r.egfr, r.date) AS first_egfr, arg_max(r.egfr, r.date) AS last_egfr,
  date_diff('day', MIN(r.date), MAX(r.date)) / {C.DAYS_PER_YEAR}::DOUBLE AS years,
  regr_slope(r.egfr, date_diff('day', DATE '2000-01-01', r.date) / {C.DAYS_PER_YEAR}::DOUBLE) AS egfr_slope,
  ANY_VALUE(d.decline_date) AS decline_date
FROM r LEFT JOIN d ON r.patid = d.patid GROUP BY r.patid HAVING COUNT(*) > 1
"""

_SEVERE_FIRST = " ".join(f"WHEN g.{s} = c.first_ckd_date THEN '{s}'" for s in reversed(C.STAGES))
# Survival after the first CKD date, those at risk counted anew for each day, as plain SQL.
CKD_SURVIVAL_SQL = f"""
WITH c AS ({CKD_COHORT_SQL}), g AS ({GATED_STAGE_ONSETS_SQL}), x AS ({DEATH_CAUSES_SQL}),
f AS (
  SELECT CASE {_SEVERE_FIRST} END AS first_stage, COALESCE(c.death_date <= DATE '{SURVIVAL_END}', FALSE) AS died,
    date_diff('day', c.first_ckd_date, CASE WHEN c.death_date <= DATE '{SURVIVAL_END}' THEN c.death_date
                                            ELSE DATE '{SURVIVAL_END}' END) AS day, x.cv_death_any_cause AS cv
  FROM c JOIN g ON c.patid = g.patid LEFT JOIN x ON c.patid = x.patid
  WHERE c.first_ckd_date <= DATE '{SURVIVAL_END}' AND (c.death_date IS NULL OR c.death_date >= c.first_ckd_date)
),
d AS (SELECT first_stage, day, COUNT(*) AS deaths, COUNT(*) FILTER (WHERE cv = 1) AS cv_deaths FROM f WHERE died GROUP BY 1, 2),
n AS (SELECT d.first_stage, d.day, COUNT(*) AS at_risk FROM d JOIN f ON f.first_stage = d.first_stage AND f.day >= d.day GROUP BY 1, 2)
SELECT d.first_stage, d.day, n.at_risk, d.deaths, d.cv_deaths,
  product(1 - d.deaths / n.at_risk::DOUBLE) OVER (PARTITION BY d.first_stage ORDER BY d.day) AS survival
FROM d JOIN n ON d.first_stage = n.first_stage AND d.day = n.day
"""

# Deaths by cause after the first CKD date, those at risk counted anew for each day, as plain SQL.
CKD_MORTALITY_BY_CAUSE_SQL = f"""
WITH f AS (
  SELECT date_diff('day', c.first_ckd_date, LEAST(COALESCE(c.death_date, DATE '9999-01-01'), DATE '{SURVIVAL_END}')) AS day,
    CASE WHEN c.death_date IS NULL OR c.death_date > DATE '{SURVIVAL_END}' THEN NULL
         WHEN x.kf_death_primary_cause = 1 THEN 'kidney_failure'
         WHEN x.cv_death_primary_cause = 1 OR x.hf_death_primary_cause = 1 THEN 'cardiovascular' ELSE 'other' END AS cause
  FROM ({CKD_COHORT_SQL}) c LEFT JOIN ({DEATH_CAUSES_SQL}) x ON c.patid = x.patid
  WHERE c.first_ckd_date <= DATE '{SURVIVAL_END}' AND (c.death_date IS NULL OR c.death_date >= c.first_ckd_date)
),
d AS (SELECT a.day, COUNT(*) AS deaths, (SELECT COUNT(*) FROM f b WHERE b.day >= a.day) AS at_risk
      FROM f a WHERE cause IS NOT NULL GROUP BY a.day),
s AS (SELECT d.*, product(1 - deaths / at_risk::DOUBLE) OVER (ORDER BY day) AS survival FROM d),
r AS (SELECT s.day, k.cause, s.at_risk, (SELECT COUNT(*) FROM f WHERE f.day = s.day AND f.cause = k.cause) AS deaths, s.survival,
        COALESCE((SELECT MIN(survival) FROM s e WHERE e.day < s.day), 1) AS before
      FROM s, (SELECT unnest(['kidney_failure', 'cardiovascular', 'other']) AS cause) k)
SELECT CAST(day AS INTEGER) AS day, cause, at_risk, deaths, survival,
  SUM(before * deaths / at_risk) OVER (PARTITION BY cause ORDER BY day) AS incidence FROM r
"""
