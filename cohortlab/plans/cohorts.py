"""Cohorts and the patients active in them on each index date.

A cohort is one row per patient with the demographics and a first-disease
date.  ``active_at`` expands it over the index-date grid with a generator
(no join against the grid) and keeps registered, living, already diagnosed
patients.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import config as C
from cohortlab.functions.expressions import years_between
from cohortlab.operators.grid import explode_grid
from cohortlab.operators.joins import per_patient
from cohortlab.plans.demographics import DEMOGRAPHIC_COLUMNS, DEMOGRAPHIC_INPUTS, demographics, patient_exclusions
from cohortlab.plans.kidney import STAGE_INPUTS, first_onset, gated_stage_onsets, stage_at_dates

CKD_COHORT_INPUTS = sorted(set(STAGE_INPUTS + DEMOGRAPHIC_INPUTS))


def cohort_from_onsets(onsets: DataFrame, exclusions: DataFrame, demo: DataFrame,
                       date_col: str = "first_ckd_date") -> DataFrame:
    """Patients with a first-disease date, not excluded, with their demographics row."""
    first = first_onset(onsets).withColumnRenamed("first_ckd_date", date_col)
    return (first.join(per_patient(exclusions.select("patid")), "patid", "left_anti")
            .join(per_patient(demo), "patid", "inner")
            .select("patid", date_col, *DEMOGRAPHIC_COLUMNS))


def ckd_cohort(ex) -> DataFrame:
    """Stored CKD cohort keyed by patid."""
    return ex.stage("ckd_cohort", lambda: cohort_from_onsets(
        gated_stage_onsets(ex), patient_exclusions(ex), demographics(ex)), CKD_COHORT_INPUTS)


def active_rule(index: F.Column, start_col: str | None) -> F.Column:
    """Registered (regstartdate <= index <= gp_end_date), alive and, optionally, diagnosed."""
    cond = ((F.col("regstartdate") <= index) & (index <= F.col("gp_end_date"))
            & (F.col("death_date").isNull() | (F.col("death_date") >= index)))
    if start_col is not None:
        cond = cond & (F.col(start_col) <= index)
    return F.coalesce(cond, F.lit(False))


def active_on_dates(cohort: DataFrame, grid: Sequence[_dt.date], start_col: str | None = "first_ckd_date",
                    duration_col: str | None = "index_date_ckd_dur_all") -> DataFrame:
    """Cohort rows on each grid date where the patient is active, with age and duration."""
    rows = explode_grid(cohort, grid).filter(active_rule(F.col("index_date"), start_col))
    rows = rows.withColumn("index_date_age", years_between(F.col("index_date"), F.col("dob")))
    if start_col is not None and duration_col is not None:
        rows = rows.withColumn(duration_col, years_between(F.col("index_date"), F.col(start_col)))
    return rows


def active_at(ex, grid: Sequence[_dt.date] = C.GRID_11) -> DataFrame:
    return active_on_dates(ckd_cohort(ex), grid).select(
        "patid", "index_date", "index_date_age", "index_date_ckd_dur_all")


def stage_distribution(active: DataFrame, stages: DataFrame) -> DataFrame:
    """Active patients per index date and stage at that date.

    ``active`` has one row per patient and date, so a row count is a count of
    distinct patients.
    """
    j = active.select("patid", "index_date").join(
        per_patient(stages.select("patid", "index_date", "preckdstage")), ["patid", "index_date"], "left")
    return j.groupBy("index_date", "preckdstage").agg(F.count(F.lit(1)).alias("patients"))


def ckd_stage_distribution(ex, grid: Sequence[_dt.date] = C.GRID_11) -> DataFrame:
    return stage_distribution(active_at(ex, grid), stage_at_dates(gated_stage_onsets(ex), grid))


def hf_from_events(events: DataFrame, demo: DataFrame) -> DataFrame:
    """Demographics patients with a valid heart-failure record; first_hf_date is the earliest."""
    first = (events.filter(F.col("condition") == "heartfailure")
             .groupBy("patid").agg(F.min("date").alias("first_hf_date")))
    return first.join(per_patient(demo), "patid", "inner").select("patid", "first_hf_date", *DEMOGRAPHIC_COLUMNS)


def hf_cohort(ex) -> DataFrame:
    """Stored heart-failure cohort keyed by patid."""
    from cohortlab.plans.history import EVENT_INPUTS, coded_condition_events
    from cohortlab.operators.codes import select_codelists

    def build():
        lists = select_codelists(ex.codes(), names=["heartfailure"], systems=["medcode", "icd10", "opcs4"])
        events = coded_condition_events(ex.gp_records("conditions"), ex.table("hes_diagnosis"),
                                        ex.table("hes_procedure"), ex.table("valid_dates"), lists, lengths=ex.code_lengths())
        return hf_from_events(events, demographics(ex))
    return ex.stage("hf_cohort", build, sorted(set(EVENT_INPUTS + DEMOGRAPHIC_INPUTS)))


DIABETES_COLUMNS = ["diabetes_type", "dm_diag_date_all", "dm_dur_all", "gender", "dob", "ethnicity_qrisk2",
                    "regstartdate", "gp_end_date", "death_date"]
TYPE_2 = "type 2"


def diabetes_cohort_from_onsets(onsets: DataFrame, exclusions: DataFrame, diabetes: DataFrame) -> DataFrame:
    """CKD patients, not excluded, whose diabetes type is exactly 'type 2'."""
    first = first_onset(onsets)
    t2 = diabetes.filter(F.col("diabetes_type") == TYPE_2).select("patid", *DIABETES_COLUMNS)
    return (first.join(per_patient(exclusions.select("patid")), "patid", "left_anti")
            .join(per_patient(t2), "patid", "inner")
            .select("patid", "first_ckd_date", *DIABETES_COLUMNS))


def diabetes_ckd_cohort(ex) -> DataFrame:
    """Stored type 2 diabetes CKD cohort keyed by patid."""
    return ex.stage("diabetes_ckd_cohort", lambda: diabetes_cohort_from_onsets(
        gated_stage_onsets(ex), patient_exclusions(ex), ex.table("diabetes_cohort")),
        sorted(set(STAGE_INPUTS + ["diabetes_cohort"])))


def _ckd_cohort_sql() -> str:
    from cohortlab.plans.demographics import DEMOGRAPHICS_SQL, PATIENT_EXCLUSIONS_SQL
    from cohortlab.plans.kidney import GATED_STAGE_ONSETS_SQL
    return f"""
WITH g AS ({GATED_STAGE_ONSETS_SQL}), x AS ({PATIENT_EXCLUSIONS_SQL}), dm AS ({DEMOGRAPHICS_SQL})
SELECT g.patid, LEAST({", ".join("g." + s for s in C.STAGES)}) AS first_ckd_date,
       {", ".join("dm." + c for c in DEMOGRAPHIC_COLUMNS)}
FROM g JOIN dm ON g.patid = dm.patid
WHERE g.patid NOT IN (SELECT patid FROM x)
"""


# The CKD cohort with first CKD date and demographics, as plain SQL.
CKD_COHORT_SQL = _ckd_cohort_sql()


def _cohort_sql() -> dict[str, str]:
    from cohortlab.plans.demographics import DEMOGRAPHICS_SQL, PATIENT_EXCLUSIONS_SQL
    from cohortlab.plans.history import COMORBIDITY_EVENTS_SQL, sql_grid
    from cohortlab.plans.kidney import GATED_STAGE_ONSETS_SQL, STAGE_AT_INDEX_SQL
    stages = ", ".join("g." + s for s in C.STAGES)
    hf = f"""
WITH e AS (SELECT patid, MIN(date) AS first_hf_date FROM ({COMORBIDITY_EVENTS_SQL})
           WHERE condition = 'heartfailure' GROUP BY patid),
dm AS ({DEMOGRAPHICS_SQL})
SELECT dm.patid, e.first_hf_date, {", ".join("dm." + c for c in DEMOGRAPHIC_COLUMNS)}
FROM dm JOIN e ON dm.patid = e.patid
"""
    diabetes = f"""
WITH g AS ({GATED_STAGE_ONSETS_SQL}), x AS ({PATIENT_EXCLUSIONS_SQL})
SELECT g.patid, LEAST({stages}) AS first_ckd_date, {", ".join("d." + c for c in DIABETES_COLUMNS)}
FROM g JOIN diabetes_cohort d ON g.patid = d.patid
WHERE d.diabetes_type = '{TYPE_2}' AND g.patid NOT IN (SELECT patid FROM x) AND COALESCE({stages}) IS NOT NULL
"""
    active = f"""
WITH c AS ({CKD_COHORT_SQL}), g AS {sql_grid(C.GRID_11)}
SELECT c.patid, g.index_date, date_diff('day', c.dob, g.index_date) / {C.DAYS_PER_YEAR} AS index_date_age,
       date_diff('day', c.first_ckd_date, g.index_date) / {C.DAYS_PER_YEAR} AS index_date_ckd_dur_all
FROM c CROSS JOIN g
WHERE c.regstartdate <= g.index_date AND g.index_date <= c.gp_end_date
  AND (c.death_date IS NULL OR c.death_date >= g.index_date) AND c.first_ckd_date <= g.index_date
"""
    distribution = f"""
WITH a AS ({active}), s AS ({STAGE_AT_INDEX_SQL})
SELECT a.index_date, s.preckdstage, COUNT(DISTINCT a.patid) AS patients
FROM a LEFT JOIN s ON a.patid = s.patid AND a.index_date = s.index_date
GROUP BY a.index_date, s.preckdstage
"""
    return {"hf": hf, "diabetes": diabetes, "active": active, "distribution": distribution}


_COHORTS = _cohort_sql()
# The heart-failure cohort with first heart-failure date and demographics, as plain SQL.
HF_COHORT_SQL = _COHORTS["hf"]
# Type 2 diabetes patients with CKD, as plain SQL.
DIABETES_CKD_COHORT_SQL = _COHORTS["diabetes"]
# CKD cohort patients active on each date of the 11-date grid, as plain SQL.
ACTIVE_AT_SQL = _COHORTS["active"]
# Active CKD patients per index date and stage, as plain SQL.
CKD_STAGE_DISTRIBUTION_SQL = _COHORTS["distribution"]
