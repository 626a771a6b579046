"""Final per-index-date analysis tables and the counts that go with them.

A snapshot is one wide row per cohort patient active on an index date.
Features with few columns are computed per patient and index date and
left-joined to the active rows on both.  The histories of conditions and drugs,
hundreds of columns, travel as one short row per patient and become columns
only after the last join.  The export is written partitioned by ``index_date``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import config as C
from cohortlab.functions.expressions import date_lit
from cohortlab.operators.grid import grid_history, grid_mean_after, grid_nearest, history_columns, patient_histories
from cohortlab.operators.joins import per_patient
from cohortlab.operators.pivot import pivot_wide
from cohortlab.plans import biomarkers as B
from cohortlab.plans import history as H
from cohortlab.plans import risk as R
from cohortlab.plans import smoking as SM
from cohortlab.plans.causes import causes_per_patient
from cohortlab.plans.cohorts import active_on_dates, ckd_cohort
from cohortlab.plans.demographics import death_causes, townsend_scores
from cohortlab.plans.kidney import gated_stage_onsets, stage_at_dates
from cohortlab.sources.extract import Extract

KEYS = ["patid", "index_date"]
# Risk inputs kept in the snapshot besides the features they come from.
RISK_EXTRA = ["precholhdl", "ckd45", "cvd", "dm_duration_cat"]
ALL_TABLES = ["patient", "practice", "valid_dates", "observation", "drug_issue", "hes_diagnosis",
              "hes_procedure", "hes_patient", "patient_imd", "death", "diabetes_cohort", "codes",
              "glucose_issue", "risk_model", "area_imd", "area_townsend"]


def wide_history(history: DataFrame, key_col: str, names: Sequence[str], with_flag: bool) -> DataFrame:
    """Long history rows pivoted to one column per feature and measure."""
    measures = [("pre_index_date_earliest", "pre_index_date_earliest_{n}"),
                ("pre_index_date_latest", "pre_index_date_latest_{n}")]
    if with_flag:
        measures.append(("pre_index_date_flag", "pre_index_date_{n}"))
    measures.append(("post_index_date_first", "post_index_date_first_{n}"))
    return pivot_wide(history, KEYS, key_col, names, measures)


def restrict(df: DataFrame, ids: DataFrame) -> DataFrame:
    return df.join(per_patient(ids), "patid", "left_semi")


def snapshot(ex: Extract, cohort: DataFrame, study: C.Study, grid: Sequence[_dt.date], start_col: str,
             duration_col: str, extra_active: F.Column | None = None, include_causes: bool = True,
             model: DataFrame | None = None, townsend: DataFrame | None = None,
             extra_medications: DataFrame | None = None, with_risk: bool = True) -> DataFrame:
    """Wide snapshot of ``cohort`` on each index date of ``grid``."""
    active = active_on_dates(cohort, grid, start_col, duration_col)
    if extra_active is not None:
        active = active.filter(extra_active)
    ids = cohort.select("patid")

    series = restrict(B.baseline_series(ex, study.baseline_biomarkers), ids)
    lo, hi = C.BASELINE_WINDOW
    base_long = grid_nearest(series, ["patid", "biomarker"], "date", "value", grid, lo, hi,
                             prefer_high=F.col("biomarker").isin(C.PREFER_HIGH))
    base = R.wide_baselines(base_long, list(study.baseline_biomarkers))
    heights = restrict(B.clean_biomarkers(ex).filter(F.col("biomarker") == "height"), ids)
    height = grid_mean_after(heights, ["patid"], "date", "testvalue", grid, "height")

    stages = stage_at_dates(restrict(gated_stage_onsets(ex), ids), grid)

    base_conditions = [c for c in (C.SHARED_CONDITIONS + (C.NONDM_EXTRA_CONDITIONS if "fh_diabetes_negative"
                                                         in study.conditions else C.DM_EXTRA_CONDITIONS))]
    events = restrict(H.comorbidity_events(ex, base_conditions, stage_name=f"{study.name}_comorbidity_events"), ids)
    comorb = patient_histories(events, "condition", study.conditions, "date", grid, "_conditions")

    meds_ev = restrict(H.medication_events(ex, study.drug_groups), ids)
    med_names = list(study.drug_groups)
    if extra_medications is not None:
        meds_ev = meds_ev.unionByName(restrict(extra_medications, ids))
        med_names += C.DM_DRUG_CLASSES + [C.INSULIN_GROUP]
    meds = patient_histories(meds_ev, "drug_group", med_names, "issuedate", grid, "_drugs")
    bp_long = grid_history(meds_ev.filter(F.col("drug_group").isin(C.BP_DRUG_GROUPS)), ["patid", "drug_group"], "issuedate", grid,
                           with_flag=False)
    bp = R.bp_treatment_from_history(bp_long)

    smoke_ev = restrict(SM.smoking_events(ex), ids)
    smoking = (SM.status_at_dates(smoke_ev, grid)
               .join(per_patient(SM.intensity_at_dates(smoke_ev, grid)), KEYS, "full"))

    undated = [death_causes(ex).drop("death_date")]
    if include_causes:
        undated.insert(0, restrict(causes_per_patient(
            ex.table("patient"), ex.gp_records("conditions"), ex.table("hes_diagnosis"), ex.table("hes_procedure"),
            ex.codes(), ex.table("valid_dates"), lengths=ex.code_lengths()), ids))
    if townsend is not None:
        undated.append(townsend.select("patid", "tds_2011"))

    spine = active
    for part in (base, height, stages):
        spine = spine.join(per_patient(part), KEYS, "left")
    before = spine.columns
    for part in (smoking, bp.select(*KEYS, "earliest_bp_med", "latest_bp_med", "bp_meds")):
        spine = spine.join(per_patient(part), KEYS, "left")
    spine = spine.fillna({"bp_meds": 0})
    for part in undated:
        spine = spine.join(per_patient(part), "patid", "left")
    after = [c for c in spine.columns if c not in before]
    spine = (spine.withColumn("_place", F.array_position(F.array(*[date_lit(g) for g in grid]), F.col("index_date")).cast("int") - 1)
             .join(per_patient(comorb), "patid", "left").join(per_patient(meds), "patid", "left")
             .select(*before, *history_columns("_conditions", study.conditions, "_place"),
                     *history_columns("_drugs", med_names, "_place", with_flag=False), *after))

    if with_risk:
        # The score is row-wise arithmetic on the spine's own columns, so its
        # inputs are added as columns (and dropped again) rather than scored
        # separately and joined back, which would repeat the whole plan.
        risk_cols = R.score_input_columns(spine)
        spine = spine.withColumns({n: risk_cols[n] for n in RISK_EXTRA})
        model_cols = {n: c for n, c in risk_cols.items() if n not in RISK_EXTRA and n != "bp_meds"}
        clash = sorted(set(model_cols) & set(spine.columns))
        if clash:
            raise ValueError(f"risk input names already used by the snapshot: {clash}")
        scored = spine.withColumns(model_cols)
        if model is not None:
            scored = R.with_masked_risk(scored, model)
        else:
            scored = scored.withColumns({"risk_10yr_score": F.lit(None).cast("double"),
                                         "risk_lin_predictor": F.lit(None).cast("double")})
        spine = scored.drop(*model_cols)
    return spine


def ordered(df: DataFrame, lead: Sequence[str]) -> DataFrame:
    """Put the lead columns first, the rest in their current order."""
    rest = [c for c in df.columns if c not in lead]
    return df.select(*lead, *rest)


def ckd_snapshot(ex: Extract, grid: Sequence[_dt.date] = C.GRID_11, model: DataFrame | None = None,
                 townsend: DataFrame | None = None) -> DataFrame:
    """CKD snapshot (not yet written)."""
    snap = snapshot(ex, ckd_cohort(ex), C.CKD_STUDY, grid, "first_ckd_date", "index_date_ckd_dur_all",
                    model=model, townsend=townsend)
    return ordered(snap, ["patid", "index_date", "first_ckd_date", "index_date_age", "index_date_ckd_dur_all"])


def export_snapshot(ex: Extract, name: str, snap: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a snapshot partitioned by index date (patid as text) and read it back.

    With ``folder`` it is written there, to ``<folder>/<name>``, which must not
    exist yet; otherwise to the session's store.  Rows are gathered by date
    first, so that a date gets a few files of the advisory partition size, not
    one from every task.
    """
    out = snap.withColumn("patid", F.col("patid").cast("string")).hint("rebalance", F.col("index_date"))
    if folder is not None:
        path = f"{folder.rstrip('/')}/{name}"
        out.write.partitionBy("index_date").parquet(path)
        return ex.spark.read.schema(out.schema).parquet(path)
    return ex.stage(name, lambda: out, ALL_TABLES, partition_by=["index_date"])


def hf_snapshot(ex: Extract, cohort: DataFrame, grid: Sequence[_dt.date] = C.HF_INDEX_DATE,
                townsend: DataFrame | None = None) -> DataFrame:
    snap = snapshot(ex, cohort, C.HF_STUDY, grid, "first_hf_date", "index_date_hf_dur_all",
                    include_causes=False, with_risk=False, townsend=townsend)
    return ordered(snap, ["patid", "index_date", "first_hf_date", "index_date_age", "index_date_hf_dur_all"])


def diabetes_snapshot(ex: Extract, cohort: DataFrame, grid: Sequence[_dt.date] = C.GRID_11,
                      model: DataFrame | None = None, extra_medications: DataFrame | None = None,
                      townsend: DataFrame | None = None) -> DataFrame:
    """Type 2 diabetes CKD snapshot: also needs diabetes diagnosed by the index date."""
    dm_ok = F.coalesce(F.col("dm_diag_date_all") <= F.col("index_date"), F.lit(False))
    c = cohort.withColumn("prac_region", F.lit(None).cast("int")) if "prac_region" not in cohort.columns else cohort
    snap = snapshot(ex, c, C.DM_CKD_STUDY, grid, "first_ckd_date", "index_date_ckd_dur_all",
                    extra_active=dm_ok, include_causes=False, model=model, extra_medications=extra_medications,
                    townsend=townsend)
    return ordered(snap, ["patid", "index_date", "first_ckd_date", "index_date_age", "index_date_ckd_dur_all"])


def risk_spine(ex: Extract, grid: Sequence[_dt.date] = C.GRID_11, for_score: bool = False) -> DataFrame:
    """Active CKD rows with just the features the risk inputs need, or also those of a risk model."""
    conditions = C.RISK_CVD_CONDITIONS + (["fh_premature_cvd", "af", "rheumatoidarthritis"] if for_score else [])
    cohort = ckd_cohort(ex)
    active = active_on_dates(cohort, grid)
    ids = cohort.select("patid")
    needed = ["totalcholesterol", "hdl", "sbp", "bmi"]
    series = restrict(B.baseline_series(ex, needed), ids)
    lo, hi = C.BASELINE_WINDOW
    base = R.wide_baselines(grid_nearest(series, ["patid", "biomarker"], "date", "value", grid, lo, hi), needed)
    stages = stage_at_dates(restrict(gated_stage_onsets(ex), ids), grid)
    events = restrict(H.comorbidity_events(ex, conditions, stage_name="risk_cvd_events"), ids)
    comorb = wide_history(grid_history(events, ["patid", "condition"], "date", grid), "condition",
                          conditions, with_flag=True)
    meds = restrict(H.medication_events(ex, C.BP_DRUG_GROUPS), ids)
    bp = R.bp_treatment_from_history(grid_history(meds, ["patid", "drug_group"], "issuedate", grid,
                                                  with_flag=False))
    spine = active
    for part in (base, stages, comorb, bp.select(*KEYS, "bp_meds")):
        spine = spine.join(per_patient(part), KEYS, "left")
    if for_score:
        smoking = SM.intensity_at_dates(restrict(SM.smoking_events(ex), ids), grid)
        spine = (spine.join(per_patient(smoking.select(*KEYS, "qrisk2_smoking_cat")), KEYS, "left")
                 .join(per_patient(townsend_scores(ex).select("patid", "tds_2011")), "patid", "left"))
    return spine
