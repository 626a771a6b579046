"""Entry points: one job per output, each taking (spark, extract folder).

Each job reads the extract's tables from ``root`` (``<root>/<table>.parquet``)
and returns a DataFrame.  Jobs that persist their output, or intermediate
stages, write them to the session's store (see :mod:`cohortlab.sources.store`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import config as C
from cohortlab.operators.codes import match_exact, match_prefix, select_codelists
from cohortlab.operators.joins import per_patient
from cohortlab.plans import biomarkers as B
from cohortlab.plans import causes as CA
from cohortlab.plans import codelists as CL
from cohortlab.plans import cohorts as K
from cohortlab.plans import comparators as CO
from cohortlab.plans import demographics as D
from cohortlab.plans import diagnosis as DG
from cohortlab.plans import disclosure as DC
from cohortlab.plans import frailty as FR
from cohortlab.plans import hazard as HZ
from cohortlab.plans import history as H
from cohortlab.plans import imputation as I
from cohortlab.plans import kidney as S
from cohortlab.plans import kidney_failure as KF
from cohortlab.plans import outcomes as O
from cohortlab.plans import quality as Q
from cohortlab.plans import release as RL
from cohortlab.plans import risk as R
from cohortlab.plans import smoking as SM
from cohortlab.plans import snapshots as SN
from cohortlab.plans import treatment as T
from cohortlab.sources.changes import extract_changes as changed_patients
from cohortlab.sources.extract import Extract
from cohortlab.sources.store import checkpoint_root


def _ex(spark: SparkSession, root: str, **kw) -> Extract:
    return Extract(spark, root, **kw)


# Biomarkers ---------------------------------------------------------------

def clean_biomarkers(spark: SparkSession, root: str, limits: DataFrame | None = None,
                     units: DataFrame | None = None) -> DataFrame:
    """Clean daily series of the 16 biomarkers (stored).

    ``limits`` (biomarker, lo, hi) and ``units`` (biomarker, numunitid) drop
    results out of range or in other units.
    """
    return B.clean_biomarkers(_ex(spark, root, limits=limits, units=units))


def acr_from_separate(spark: SparkSession, root: str, acr_limits: tuple[float, float] | None = None) -> DataFrame:
    """Same-day urine albumin / creatinine ratio, inside ``acr_limits`` if given."""
    return B.acr_from_separate(_ex(spark, root, acr_limits=acr_limits))


def egfr_series(spark: SparkSession, root: str) -> DataFrame:
    """CKD-EPI 2021 eGFR per creatinine day (stored)."""
    return B.egfr_series(_ex(spark, root))


def baseline_biomarkers(spark: SparkSession, root: str) -> DataFrame:
    """Nearest baseline reading per biomarker and index date (17-date grid)."""
    return B.baseline_biomarkers(_ex(spark, root), C.GRID_17).select(
        "patid", "index_date", "biomarker", "value", "date", "datediff")


def baselines_at_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Nearest baseline reading per biomarker to each CKD patient's own first CKD date."""
    ex = _ex(spark, root)
    return DG.baselines_at_diagnosis(B.baseline_series(ex, C.BASELINE_BIOMARKERS), K.ckd_cohort(ex))


def baseline_height(spark: SparkSession, root: str) -> DataFrame:
    """Mean height on or after each index date (17-date grid)."""
    return B.baseline_height(_ex(spark, root), C.GRID_17)


def biomarker_limit_audit(spark: SparkSession, root: str, limits: DataFrame | None = None,
                          units: DataFrame | None = None) -> DataFrame:
    """Raw biomarker readings kept or rejected under range and unit limits, and why.

    Without ``limits`` (biomarker, lo, hi) or ``units`` (biomarker, numunitid)
    the study's own apply.  The daily means of the kept readings are stored.
    """
    if limits is None:
        limits = spark.createDataFrame([(b, *r) for b, r in C.AUDIT_RANGES.items()], "biomarker string, lo double, hi double")
    if units is None:
        units = spark.createDataFrame([(b, u) for b, accepted in C.AUDIT_UNITS.items() for u in accepted],
                                      "biomarker string, numunitid int")
    return B.limit_audit(_ex(spark, root, limits=limits, units=units))


# Kidney staging -----------------------------------------------------------

def stage_episodes(spark: SparkSession, root: str) -> DataFrame:
    """eGFR stage episodes with the 90-day confirmation flag."""
    return S.stage_episodes(_ex(spark, root))


def coded_stage5(spark: SparkSession, root: str) -> DataFrame:
    """Earliest valid end-stage kidney disease code per patient."""
    return S.coded_stage5(_ex(spark, root))


def ckd_stage_onsets(spark: SparkSession, root: str) -> DataFrame:
    """First date of each CKD stage per patient, pruned by severity."""
    return S.ckd_stage_onsets(_ex(spark, root))


def confirmed_albuminuria(spark: SparkSession, root: str) -> DataFrame:
    """Date of confirmed raised urine albumin per patient."""
    return S.confirmed_albuminuria(_ex(spark, root))


def gated_stage_onsets(spark: SparkSession, root: str) -> DataFrame:
    """Stage onsets with stages 1-2 gated on albuminuria (stored)."""
    return S.gated_stage_onsets(_ex(spark, root))


def stage_at_index(spark: SparkSession, root: str) -> DataFrame:
    """Most severe stage by each index date (17-date grid)."""
    return S.stage_at_index(_ex(spark, root), C.GRID_17)


# Demographics -------------------------------------------------------------

def patient_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Patients at merged practices or with indeterminate gender."""
    return D.patient_exclusions(_ex(spark, root))


def birth_dates(spark: SparkSession, root: str) -> DataFrame:
    """Imputed date of birth per patient."""
    return D.birth_dates(_ex(spark, root))


def gp_ethnicity(spark: SparkSession, root: str) -> DataFrame:
    """Modal GP ethnicity in three schemes."""
    return D.gp_ethnicity(_ex(spark, root))


def hospital_ethnicity(spark: SparkSession, root: str) -> DataFrame:
    """Hospital ethnicity code mapped to the three GP schemes."""
    return D.hospital_ethnicity_from(_ex(spark, root).table("hes_patient"))


def ethnicity(spark: SparkSession, root: str) -> DataFrame:
    """Final ethnicity per patient."""
    return D.ethnicity(_ex(spark, root))


def death_causes(spark: SparkSession, root: str) -> DataFrame:
    """Cardiovascular, heart-failure and kidney-failure death flags."""
    return D.death_causes(_ex(spark, root))


def demographics(spark: SparkSession, root: str) -> DataFrame:
    """All usable patients with their demographic columns (stored)."""
    return D.demographics(_ex(spark, root))


# Cohorts ------------------------------------------------------------------

def ckd_cohort(spark: SparkSession, root: str) -> DataFrame:
    """CKD cohort, one row per patient (stored)."""
    return K.ckd_cohort(_ex(spark, root, match_once=True))


def active_at(spark: SparkSession, root: str) -> DataFrame:
    """CKD cohort patients active on each date of the 11-date grid."""
    return K.active_at(_ex(spark, root), C.GRID_11)


def ckd_stage_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Active CKD patients per index date and stage."""
    return K.ckd_stage_distribution(_ex(spark, root), C.GRID_11)


def hf_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Heart-failure cohort, one row per patient (stored)."""
    return K.hf_cohort(_ex(spark, root, match_once=True))


def diabetes_ckd_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 diabetes patients with CKD (stored)."""
    return K.diabetes_ckd_cohort(_ex(spark, root))


def matched_comparators(spark: SparkSession, root: str) -> DataFrame:
    """Up to four patients without CKD per new CKD patient, matched by sex, region and age."""
    ex = _ex(spark, root)
    return CO.matched_comparators(D.demographics(ex), K.ckd_cohort(ex))


# Code matching ------------------------------------------------------------

def codelist_select(spark: SparkSession, root: str) -> DataFrame:
    """The frailty-deficit codelists (features matching ^efi_.*) of the current release."""
    return select_codelists(_ex(spark, root).table("codes"), version=C.CODELIST_VERSION, pattern="efi_.*")


def codelist_version_impact(spark: SparkSession, root: str) -> DataFrame:
    """Codes and patients that each codelist gains and loses with the current release."""
    ex = _ex(spark, root)
    return CL.version_impact(ex.table("codes"), {
        "medcode": (ex.table("observation"), "medcodeid"), "prodcode": (ex.table("drug_issue"), "prodcodeid"),
        "icd10": (ex.table("hes_diagnosis"), "ICD"), "opcs4": (ex.table("hes_procedure"), "OPCS")})


def match_codes_exact(spark: SparkSession, root: str) -> DataFrame:
    """GP observations tagged with every medical-code list they belong to."""
    ex = _ex(spark, root)
    lists = select_codelists(ex.codes(), systems=["medcode"]).select("code", "feature", "category").distinct()
    obs = ex.table("observation").select("patid", "obsdate", "medcodeid", "testvalue", "numunitid")
    return match_exact(obs, "medcodeid", lists, ["feature", "category"])


def match_codes_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Hospital diagnoses matched to ICD-10 codelist prefixes, one row per matching prefix."""
    ex = _ex(spark, root)
    lists = select_codelists(ex.codes(), systems=["icd10"]).select("code", "feature").distinct()
    hd = ex.table("hes_diagnosis").select("patid", "epistart", "ICD", "d_order")
    out = match_prefix(hd, "ICD", lists.withColumn("prefix", F.col("code")), ["feature", "prefix"])
    return out.select("patid", "epistart", "ICD", "d_order", "feature", "prefix")


def valid_events_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Coded events inside valid follow-up under the GP, history and staging rules."""
    ex = _ex(spark, root)
    return H.valid_events_by_rule(ex.table("observation"), ex.table("hes_diagnosis"), ex.table("hes_procedure"),
                                  ex.table("valid_dates"))


# Histories ----------------------------------------------------------------

def comorbidity_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid dated events of the 53 comorbidities (stored)."""
    return H.comorbidity_events(_ex(spark, root))


def comorbidity_history(spark: SparkSession, root: str) -> DataFrame:
    """Comorbidity history per patient, index date (17-date grid) and condition."""
    return H.comorbidity_history(_ex(spark, root), C.GRID_17).select(
        "patid", "index_date", "condition", "pre_index_date_earliest", "pre_index_date_latest",
        "pre_index_date_flag", "post_index_date_first")


def medication_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid prescription dates of the 13 drug groups."""
    return H.medication_events(_ex(spark, root), C.NONDM_DRUG_GROUPS)


def medication_history(spark: SparkSession, root: str) -> DataFrame:
    """Prescription history per patient, index date (11-date grid) and drug group."""
    return H.medication_history(_ex(spark, root), C.GRID_11, C.NONDM_DRUG_GROUPS).select(
        "patid", "index_date", "drug_group", "pre_index_date_earliest", "pre_index_date_latest",
        "post_index_date_first")


def treatment_periods(spark: SparkSession, root: str, days: int = C.BP_RECENT_DAYS, grace: int = T.GRACE_DAYS) -> DataFrame:
    """Unbroken periods of treatment per patient and drug group.

    A prescription covers its day and the next ``days``; more than ``grace``
    uncovered days in a row end a period.
    """
    return T.treatment_periods(H.medication_events(_ex(spark, root)), days, grace)


def drug_class_events(spark: SparkSession, root: str) -> DataFrame:
    """Glucose-lowering prescriptions by class, combinations in both, insulin as its own group."""
    return H.drug_class_events(_ex(spark, root).table("glucose_issue"))


def bp_treatment(spark: SparkSession, root: str) -> DataFrame:
    """Current, repeated blood-pressure treatment per patient and index date."""
    return R.bp_treatment_from_history(H.medication_history(_ex(spark, root), C.GRID_11, C.NONDM_DRUG_GROUPS))


def ckd_causes(spark: SparkSession, root: str) -> DataFrame:
    """Primary kidney disease causes per patient."""
    return CA.ckd_causes(_ex(spark, root))


# Smoking ------------------------------------------------------------------

def smoking_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid, distinct smoking records in both smoking codelists."""
    return SM.smoking_events(_ex(spark, root))


def smoking_status(spark: SparkSession, root: str) -> DataFrame:
    """Smoking status per patient and index date (17-date grid)."""
    return SM.smoking_status(_ex(spark, root), C.GRID_17)


def smoking_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Five-level smoking intensity per patient and index date (17-date grid)."""
    return SM.smoking_intensity(_ex(spark, root), C.GRID_17)


# Frailty ------------------------------------------------------------------

def frailty_deficits(spark: SparkSession, root: str) -> DataFrame:
    """Frailty deficits recorded by each index date (17-date grid)."""
    ex = _ex(spark, root)
    return FR.deficits_at_dates(FR.first_deficits(ex), D.demographics(ex), C.GRID_17)


def _frailty_index(ex: Extract) -> DataFrame:
    return ex.stage("frailty_index", lambda: FR.frailty_at_dates(FR.first_deficits(ex), D.demographics(ex),
                                                                 C.GRID_17),
                    D.DEMOGRAPHIC_INPUTS)


def frailty_index(spark: SparkSession, root: str) -> DataFrame:
    """Standalone frailty index per patient and index date (stored)."""
    return _frailty_index(_ex(spark, root))


def frailty_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Patients per index date and frailty category."""
    return FR.frailty_distribution(_frailty_index(_ex(spark, root)))


def diabetes_frailty_index(spark: SparkSession, root: str) -> DataFrame:
    """Frailty of the diabetes cohort on 2013-01-01 with polypharmacy and diabetes forced."""
    ex = _ex(spark, root)
    return FR.frailty_at_dates(FR.first_deficits(ex), ex.table("diabetes_cohort"), C.DM_FRAILTY_INDEX_DATE,
                               forced=C.DM_CKD_STUDY.forced_deficits)


# Risk ---------------------------------------------------------------------

def risk_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Cardiovascular risk inputs per active CKD patient and index date."""
    return R.build_risk_inputs(SN.risk_spine(_ex(spark, root, match_once=True), C.GRID_11))


def risk_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Whether a 10-year risk may be reported per active CKD patient and index date."""
    return R.eligibility(R.build_risk_inputs(SN.risk_spine(_ex(spark, root, match_once=True), C.GRID_11)))


def _model(ex: Extract, model: DataFrame | None) -> DataFrame:
    return ex.table("risk_model") if model is None else model


def risk_score(spark: SparkSession, root: str, model: DataFrame | None = None) -> DataFrame:
    """Ten-year risk and linear predictor per active CKD patient and index date.

    ``model`` replaces the extract's own coefficient table (see
    :func:`cohortlab.plans.risk.apply_risk_model`); scores are NULL where the
    inputs are not eligible.
    """
    ex = _ex(spark, root, match_once=True)
    spine = SN.risk_spine(ex, C.GRID_11, for_score=True)
    inputs = spine.select("patid", "index_date", *[c.alias(n) for n, c in R.score_input_columns(spine).items()])
    return R.masked_risk(inputs, _model(ex, model))


def baseline_imputation(spark: SparkSession, root: str, copies: int = I.COPIES, seed: int = 0) -> DataFrame:
    """Risk inputs with missing baseline readings filled in, ``copies`` times with different plausible values."""
    ex = _ex(spark, root, match_once=True)
    inputs = R.build_risk_inputs(SN.risk_spine(ex, C.GRID_11)).withColumn("male", F.col("sex") == "male")
    return I.impute(inputs, ["patid", "index_date"], I.READINGS, I.PREDICTORS, copies, seed=seed)


def diabetes_risk_sensitivity(spark: SparkSession, root: str, model: DataFrame | None = None) -> DataFrame:
    """Change in diabetes patients' ten-year risk when type 2 and the latest calcium-channel blocker date count."""
    ex = _ex(spark, root, match_once=True)
    return R.risk_sensitivity(_diabetes_snapshot(ex, model), _model(ex, model))


# Outcomes -----------------------------------------------------------------

def ckd_incidence(spark: SparkSession, root: str) -> DataFrame:
    """New CKD cases and person-years at risk per calendar year, gender and age band."""
    ex = _ex(spark, root)
    return O.incidence(D.demographics(ex), K.ckd_cohort(ex))


def ckd_progression(spark: SparkSession, root: str) -> DataFrame:
    """Yearly eGFR slope and first confirmed 40% decline per CKD patient."""
    ex = _ex(spark, root)
    return O.progression(B.egfr_series(ex), K.ckd_cohort(ex))


def ckd_survival(spark: SparkSession, root: str) -> DataFrame:
    """Survival after the first CKD date by stage at diagnosis, cardiovascular deaths counted apart."""
    ex = _ex(spark, root)
    return O.survival(K.ckd_cohort(ex), S.gated_stage_onsets(ex), D.death_causes(ex))


def ckd_mortality_by_cause(spark: SparkSession, root: str) -> DataFrame:
    """Probability of having died of kidney failure, cardiovascular disease or anything else by each day since the first CKD date."""
    ex = _ex(spark, root)
    return O.mortality_by_cause(K.ckd_cohort(ex), D.death_causes(ex))


def ckd_cardiovascular_hazard(spark: SparkSession, root: str) -> DataFrame:
    """How much CKD raises the rate of first cardiovascular events, adjusted for age and sex."""
    ex = _ex(spark, root, match_once=True)
    rows = ex.stage("cardiovascular_follow_up", lambda: HZ.cardiovascular_follow_up(
        D.demographics(ex), K.ckd_cohort(ex), H.comorbidity_events(ex)), sorted({*K.CKD_COHORT_INPUTS, *H.EVENT_INPUTS}))
    return HZ.hazard_table(rows)


def kidney_failure_risk(spark: SparkSession, root: str, model: KF.KidneyFailureModel = KF.KidneyFailureModel()) -> DataFrame:
    """Two-year and five-year risk of kidney failure per active CKD patient and index date."""
    ex = _ex(spark, root)
    return KF.kidney_failure_risk(K.active_at(ex, C.GRID_11), K.ckd_cohort(ex),
                                  B.baseline_biomarkers(ex, C.GRID_11, ["egfr", "acr", "acr_from_separate"]), S.coded_stage5(ex), model)


# Counts and checks --------------------------------------------------------

def prevalence_counts(spark: SparkSession, root: str) -> DataFrame:
    """CKD prevalence and baseline test coverage per index date (stored)."""
    return _prevalence(_ex(spark, root, match_once=True))


def _prevalence(ex: Extract) -> DataFrame:
    return ex.stage("prevalence_counts", lambda: Q.prevalence(
        D.demographics(ex), K.ckd_cohort(ex), C.GRID_11, Q.baseline_coverage(ex, C.GRID_11)),
        K.CKD_COHORT_INPUTS)


def diabetes_prevalence_counts(spark: SparkSession, root: str) -> DataFrame:
    """CKD prevalence among active type 2 diabetes patients per index date."""
    return _diabetes_prevalence(_ex(spark, root))


def _diabetes_prevalence(ex: Extract) -> DataFrame:
    return Q.diabetes_prevalence(ex.table("diabetes_cohort"), K.diabetes_ckd_cohort(ex), C.GRID_11)


def stage_counts_release(spark: SparkSession, root: str) -> DataFrame:
    """Active CKD patients per index date, region and stage, with small counts hidden for good."""
    ex = _ex(spark, root)
    patients = (K.active_at(ex, C.GRID_11).join(per_patient(K.ckd_cohort(ex).select("patid", F.col("prac_region").alias("region"))), "patid")
                .join(per_patient(S.stage_at_index(ex, C.GRID_11).select("patid", "index_date", "preckdstage")), ["patid", "index_date"], "left"))
    return DC.release_counts(patients, "region", "preckdstage")


def cohort_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Patient counts at each cohort-building step."""
    ex = _ex(spark, root, match_once=True)
    return Q.attrition(ex.table("patient"), D.patient_exclusions(ex),
                       {"ckd_cohort": K.ckd_cohort(ex), "hf_cohort": K.hf_cohort(ex)})


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Pipeline invariant checks."""
    ex = _ex(spark, root)
    return Q.integrity(ex.codes(), S.stage_episodes(ex), B.egfr_series(ex), K.ckd_cohort(ex))


def comorbidity_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Active CKD patients with each comorbidity recorded, per index date."""
    ex = _ex(spark, root, match_once=True)
    active = K.active_at(ex, C.GRID_11)
    events = SN.restrict(H.comorbidity_events(ex), K.ckd_cohort(ex).select("patid"))
    return Q.condition_prevalence(active, H.comorbidity_history(ex, C.GRID_11, events))


# Snapshots ----------------------------------------------------------------

def _ckd_snapshot(ex: Extract, model: DataFrame | None) -> DataFrame:
    return SN.ckd_snapshot(ex, C.GRID_11, _model(ex, model), D.townsend_scores(ex))


def _diabetes_snapshot(ex: Extract, model: DataFrame | None) -> DataFrame:
    return SN.diabetes_snapshot(ex, K.diabetes_ckd_cohort(ex), C.GRID_11, _model(ex, model),
                                H.drug_class_events(ex.table("glucose_issue")), D.townsend_scores(ex))


def _hf_snapshot(ex: Extract) -> DataFrame:
    return SN.hf_snapshot(ex, K.hf_cohort(ex), C.HF_INDEX_DATE, D.townsend_scores(ex))


def ckd_snapshot_export(spark: SparkSession, root: str, model: DataFrame | None = None,
                        folder: str | None = None) -> DataFrame:
    """Final CKD table, written partitioned by index date; ``model`` replaces the extract's own risk model.

    With ``folder`` the table is written there, and the prevalence counts
    beside it.
    """
    ex = _ex(spark, root, match_once=True)
    out = SN.export_snapshot(ex, "ckd_snapshot", _ckd_snapshot(ex, model), folder)
    if folder is not None:
        _prevalence(ex).write.parquet(f"{folder.rstrip('/')}/prevalence_counts")
    return out


def diabetes_ckd_snapshot_export(spark: SparkSession, root: str, model: DataFrame | None = None,
                                 folder: str | None = None) -> DataFrame:
    """Final type 2 diabetes CKD table, written partitioned by index date (to ``folder`` if given)."""
    ex = _ex(spark, root, match_once=True)
    return SN.export_snapshot(ex, "diabetes_ckd_snapshot", _diabetes_snapshot(ex, model), folder)


def hf_snapshot_export(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Final heart-failure table on 2024-03-01, written partitioned by index date (to ``folder`` if given)."""
    ex = _ex(spark, root, match_once=True)
    return SN.export_snapshot(ex, "hf_snapshot", _hf_snapshot(ex), folder)


def study_release(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write all cohort snapshots, both prevalence tables and their manifest; return the manifest.

    Every run writes a new folder inside ``folder`` (by default ``releases``
    in the session's checkpoint folder), with one dataset per cohort and
    index date.
    """
    ex = _ex(spark, root, match_once=True)
    release = RL.new_release_folder(folder or f"{checkpoint_root(spark)}/releases")
    datasets = [("ckd", _ckd_snapshot(ex, None), "first_ckd_date", C.GRID_11),
                ("diabetes_ckd", _diabetes_snapshot(ex, None), "first_ckd_date", C.GRID_11),
                ("hf", _hf_snapshot(ex), "first_hf_date", C.HF_INDEX_DATE)]
    manifest = None
    for cohort, snapshot, first_date, grid in datasets:
        written = SN.export_snapshot(ex, f"{cohort}_snapshot", snapshot, release)
        rows = RL.manifest_rows(spark, cohort, written, first_date, grid)
        manifest = rows if manifest is None else manifest.unionByName(rows)
    _prevalence(ex).write.parquet(f"{release}/prevalence_counts")
    _diabetes_prevalence(ex).write.parquet(f"{release}/diabetes_prevalence_counts")
    manifest.write.parquet(f"{release}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{release}/manifest")


# Ingest, reruns and refreshes ----------------------------------------------

def source_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate the twelve raw tables, stage accepted rows, quarantine the rest.

    Returns (table_name, outcome, row_count) per table and outcome present.
    """
    from cohortlab.sources.ingest import ingest_extract
    return ingest_extract(spark, root)


def staged_rerun(spark: SparkSession, root: str) -> DataFrame:
    """CKD cohort rebuilt reusing every complete stored stage made from the same inputs.

    Stages left half-written by a run that stopped have no commit record and
    are recomputed into a fresh folder; matching committed stages are read.
    """
    return K.ckd_cohort(_ex(spark, root, reuse=True))


def townsend_scores(spark: SparkSession, root: str) -> DataFrame:
    """Median area Townsend score of each patient's deprivation decile."""
    return D.townsend_scores(_ex(spark, root))


def extract_changes(spark: SparkSession, root: str, earlier_root: str) -> DataFrame:
    """Patients whose records were added, removed or changed since the extract at ``earlier_root``, table by table."""
    return changed_patients(_ex(spark, earlier_root), _ex(spark, root))


def refresh_demographics(spark: SparkSession, root: str, stage: str = "demographics_current",
                         initial: DataFrame | None = None) -> DataFrame:
    """Merge the demographics of the extract at ``root`` into the stored table.

    Patients are upserted by patid and those no longer qualifying are
    deleted; ``initial`` seeds the stored table when it has no version yet.
    """
    from cohortlab.plans.refresh import merge_into_store
    ex = _ex(spark, root)
    merged, _ = merge_into_store(ex.store, stage, D.demographics(ex), "patid", initial=initial)
    return merged


def refresh_changed_demographics(spark: SparkSession, root: str, earlier_root: str, stage: str = "demographics_current") -> DataFrame:
    """Bring the stored demographics of an earlier extract up to date, recomputing only patients whose records changed.

    The earlier extract's demographics are computed and stored first if the
    table is not there yet.  Practices and codelists must be the same in both.
    """
    from cohortlab.plans.refresh import refresh_demographics_table
    return refresh_demographics_table(_ex(spark, earlier_root), _ex(spark, root), stage)


def codelist_load(spark: SparkSession, folders: dict[str, str], version: str) -> DataFrame:
    """Codes table from folders of tab-separated codelists, one folder per code system."""
    from cohortlab.sources.loaders import load_codelists
    return load_codelists(spark, folders, version)


def area_lookup_load(spark: SparkSession, imd_csv: str, townsend_csv: str) -> DataFrame:
    """Area lookups joined into one table: lsoa_2011, imd_decile, tds_2011."""
    from cohortlab.sources.loaders import load_area_lookups
    imd, tds = load_area_lookups(spark, imd_csv, townsend_csv)
    return imd.join(tds, "lsoa_2011", "full")


def incremental_clean_biomarkers(spark: SparkSession, root: str, source_dir: str,
                                 files_per_batch: int = 1, name: str = "incremental_series") -> DataFrame:
    """Bring the stored clean series up to date with new observation files.

    ``source_dir`` holds observation files arriving over time; files already
    processed (per the stream checkpoint) are skipped.
    """
    from cohortlab.streaming.incremental import IncrementalSeries
    ex = _ex(spark, root)
    inc = IncrementalSeries(spark, ex.store, ex.codes(), name=name)
    inc.run(source_dir, files_per_batch=files_per_batch)
    return inc.series(ex.table("valid_dates"))
