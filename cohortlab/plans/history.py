"""Dated condition and prescription events, and their history at index dates.

Events of every condition come from one pass over each fact table: GP
observations by exact medical code, hospital diagnoses and procedures by code
prefix, each against one broadcast codelist holding all conditions.  The three
sources are unioned and joined to ``valid_dates`` once; the ``distinct`` after
that join reuses its ``patid`` partitioning, so the events are shuffled once.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab import config as C
from cohortlab.operators.codes import match_exact, match_prefix, select_codelists
from cohortlab.operators.followup import within_follow_up
from cohortlab.operators.grid import grid_history
from cohortlab.operators.joins import by_patient
from cohortlab.sources.extract import Extract

EVENT_INPUTS = ["observation", "hes_diagnosis", "hes_procedure", "codes", "valid_dates"]
MEDICATION_INPUTS = ["drug_issue", "codes", "valid_dates"]

# Codelist features that are not comorbidities: biomarkers, ethnicity and
# smoking lists, frailty deficits, kidney disease causes, death lists and the
# diabetes-only retinopathy lists.
NON_CONDITION_PATTERN = "ethnicity_.*|efi_.*"
NON_CONDITION_NAMES = (C.BIOMARKERS + ["smoking", "qrisk2_smoking"] + C.CKD_CAUSES
                       + ["cv_death", "kf_death"] + C.DM_EXTRA_CONDITIONS)


def condition_codelists(codes: DataFrame, base_conditions: Sequence[str] | None = None) -> DataFrame:
    """Codelist rows (feature, system, code, category) of the comorbidities.

    With ``base_conditions`` the listed features are used; otherwise every
    diagnosis-code feature that is not one of the non-condition lists.
    """
    diag = ["medcode", "icd10", "opcs4"]
    if base_conditions is not None:
        return select_codelists(codes, names=list(base_conditions), systems=diag)
    lists = select_codelists(codes, systems=diag)
    return lists.filter(~F.col("feature").isin(NON_CONDITION_NAMES)
                        & ~F.col("feature").rlike(f"^(?:{NON_CONDITION_PATTERN})$"))


def derived_condition(feature: Column, category: Column) -> Column:
    """The condition a codelist entry stands for after the sub-feature rules.

    frailty_simple splits into mild / moderate / severe by category and
    fh_diabetes into negative / positive; a NULL category matches none.
    """
    expr = F.when(feature == "frailty_simple",
                  recode_category(category, C.FRAILTY_SIMPLE_SPLIT))
    expr = expr.when(feature == "fh_diabetes",
                     F.when(category == C.FH_DIABETES_NEGATIVE, F.lit("fh_diabetes_negative"))
                     .when(category.isNotNull(), F.lit("fh_diabetes_positive")))
    return expr.otherwise(feature)


def recode_category(category: Column, pairs: Sequence[tuple[str, str]]) -> Column:
    expr = None
    for cat, name in pairs:
        expr = F.when(category == cat, F.lit(name)) if expr is None else expr.when(category == cat, F.lit(name))
    return expr


def primary_condition(feature: Column, source: Column, d_order: Column) -> Column:
    """Primary-diagnosis sub-feature of an ICD-10 row with d_order 1, else NULL."""
    expr = None
    for parent, child in C.PRIMARY_DIAGNOSIS_FEATURES:
        cond = (feature == parent) & (source == "hes_icd10") & (d_order == 1)
        expr = F.when(cond, F.lit(child)) if expr is None else expr.when(cond, F.lit(child))
    return expr


def coded_condition_events(observation: DataFrame, hes_diagnosis: DataFrame, hes_procedure: DataFrame,
                           valid_dates: DataFrame, lists: DataFrame,
                           hospital_rule: str = "history",
                           lengths: dict[str, list[int]] | None = None) -> DataFrame:
    """Distinct valid (patid, condition, date, source) events of the listed conditions.

    ``lengths`` (code lengths per system) spares collecting them from the lists.
    """
    lengths = lengths or {}
    med = lists.filter(F.col("system") == "medcode").select("code", "feature", "category").distinct()
    icd = (lists.filter((F.col("system") == "icd10") & ~F.col("feature").isin(C.NO_ICD10_CONDITIONS))
           .select("code", "feature", "category").distinct())
    opcs = lists.filter(F.col("system") == "opcs4").select("code", "feature", "category").distinct()
    keep = ["feature", "category"]
    gp = match_exact(observation.select("patid", "obsdate", "medcodeid"), "medcodeid", med, keep).select(
        "patid", F.col("obsdate").alias("date"), F.lit("gp").alias("source"), "feature", "category",
        F.lit(None).cast("int").alias("d_order"))
    hd = match_prefix(hes_diagnosis.select("patid", "epistart", "ICD", "d_order"), "ICD", icd, keep,
                      lengths.get("icd10")).select(
        "patid", F.col("epistart").alias("date"), F.lit("hes_icd10").alias("source"), "feature", "category",
        "d_order")
    hp = match_prefix(hes_procedure.select("patid", "evdate", "OPCS"), "OPCS", opcs, keep,
                      lengths.get("opcs4")).select(
        "patid", F.col("evdate").alias("date"), F.lit("hes_opcs4").alias("source"), "feature", "category",
        F.lit(None).cast("int").alias("d_order"))
    events = gp.unionByName(hd).unionByName(hp)
    rule = F.when(F.col("source") == "gp", F.lit("gp")).otherwise(F.lit(hospital_rule))
    valid = within_follow_up(events.withColumn("_rule", rule), valid_dates, "date", F.col("_rule"))
    names = F.array(derived_condition(F.col("feature"), F.col("category")),
                    primary_condition(F.col("feature"), F.col("source"), F.col("d_order")))
    out = valid.select("patid", F.explode(F.filter(names, lambda x: x.isNotNull())).alias("condition"),
                       "date", "source")
    return out.distinct()


def comorbidity_events(ex: Extract, base_conditions: Sequence[str] | None = None,
                       stage_name: str = "comorbidity_events") -> DataFrame:
    """Stored valid comorbidity events."""
    def build():
        lists = condition_codelists(ex.codes(), base_conditions)
        return coded_condition_events(ex.gp_records("conditions"), ex.table("hes_diagnosis"),
                                      ex.table("hes_procedure"), ex.table("valid_dates"), lists, lengths=ex.code_lengths())
    settings = sorted(base_conditions) if base_conditions is not None else None
    return ex.stage(stage_name, build, EVENT_INPUTS, settings=settings)


def comorbidity_history(ex: Extract, grid: Sequence[_dt.date] = C.GRID_17,
                        events: DataFrame | None = None) -> DataFrame:
    """Earliest, latest, flag and first-after per patient, index date and condition."""
    ev = comorbidity_events(ex) if events is None else events
    return grid_history(ev, ["patid", "condition"], "date", grid, with_flag=True)


def prescription_events(drug_issue: DataFrame, codes: DataFrame, valid_dates: DataFrame,
                        groups: Sequence[str]) -> DataFrame:
    """Distinct valid (patid, drug_group, issuedate) prescriptions of the groups."""
    lists = (select_codelists(codes, names=list(groups), systems=["prodcode"])
             .select("code", F.col("feature").alias("drug_group")).distinct())
    rx = match_exact(drug_issue.select("patid", "issuedate", "prodcodeid"), "prodcodeid", lists,
                     ["drug_group"])
    valid = within_follow_up(by_patient(rx, drug_issue.count()), valid_dates, "issuedate", "gp")
    return valid.select("patid", "drug_group", "issuedate").distinct()


def medication_events(ex: Extract, groups: Sequence[str] = C.NONDM_DRUG_GROUPS) -> DataFrame:
    return ex.memo(f"medication_events:{','.join(groups)}", lambda: prescription_events(
        ex.table("drug_issue"), ex.codes(), ex.table("valid_dates"), groups))


def medication_history(ex: Extract, grid: Sequence[_dt.date] = C.GRID_11,
                       groups: Sequence[str] = C.NONDM_DRUG_GROUPS, extra: DataFrame | None = None) -> DataFrame:
    """Earliest and latest prescription on or before each index date, and first after."""
    ev = medication_events(ex, groups)
    if extra is not None:
        ev = ev.unionByName(extra)
    return grid_history(ev, ["patid", "drug_group"], "issuedate", grid, with_flag=False)


def drug_class_events(issues: DataFrame, classes: Sequence[str] = C.DM_DRUG_CLASSES) -> DataFrame:
    """Glucose-lowering prescriptions by drug class, as (patid, drug_group, issuedate).

    A combination product counts once in each of its two classes; class
    ``INS`` becomes group ``insulin``.  Repeated prescriptions stay (the
    history aggregates take min and max), those without a date or a known class
    are left out.  No follow-up check is applied here.
    """
    both = F.array_distinct(F.array_compact(F.array("drug_class_1", "drug_class_2")))
    by_class = issues.filter(F.col("issuedate").isNotNull()).select("patid", F.explode(both).alias("_class"), "issuedate")
    group = F.when(F.col("_class") == C.INSULIN_CLASS, F.lit(C.INSULIN_GROUP)).otherwise(F.col("_class"))
    return (by_class.filter(F.col("_class").isin([*classes, C.INSULIN_CLASS]))
            .select("patid", group.alias("drug_group"), "issuedate"))


def valid_events_by_rule(observation: DataFrame, hes_diagnosis: DataFrame, hes_procedure: DataFrame,
                         valid_dates: DataFrame) -> DataFrame:
    """Coded events kept under each follow-up rule, one row per input row and rule."""
    gp = observation.select("patid", F.lit("gp").alias("source"), F.col("obsdate").alias("date"),
                            F.col("medcodeid").cast("string").alias("code"),
                            F.array(F.lit("gp")).alias("_rules"))
    hospital_rules = F.array(F.lit("history"), F.lit("staging"))
    hd = hes_diagnosis.select("patid", F.lit("hes_icd10").alias("source"), F.col("epistart").alias("date"),
                              F.col("ICD").alias("code"), hospital_rules.alias("_rules"))
    hp = hes_procedure.select("patid", F.lit("hes_opcs4").alias("source"), F.col("evdate").alias("date"),
                              F.col("OPCS").alias("code"), hospital_rules.alias("_rules"))
    events = gp.unionByName(hd).unionByName(hp).withColumn("rule", F.explode("_rules")).drop("_rules")
    return within_follow_up(events, valid_dates, "date", F.col("rule")).select(
        "patid", "source", "date", "code", "rule")


def sql_in(values: Sequence[str]) -> str:
    """A quoted SQL value list."""
    return ", ".join(f"'{v}'" for v in values)


def sql_grid(dates: Sequence[_dt.date]) -> str:
    """An index-date grid as a one-column SQL table."""
    return "(SELECT unnest([" + ", ".join(f"DATE '{d}'" for d in dates) + "]) AS index_date)"


def coded_events_sql(features: Sequence[str]) -> str:
    """Valid GP, diagnosis and procedure events of the listed features, as plain SQL.

    Columns: patid, feature, category, date, source, d_order.  GP rows end at
    gp_end_date; hospital rows end at the hospital cut-off.
    """
    v, hes_end = C.CODELIST_VERSION, f"DATE '{C.HES_END_DATE}'"
    return f"""
SELECT o.patid, l.feature, l.category, o.obsdate AS date, 'gp' AS source, CAST(NULL AS INTEGER) AS d_order
FROM observation o JOIN valid_dates v ON o.patid = v.patid
JOIN (SELECT DISTINCT feature, code, category FROM codes WHERE version = '{v}' AND system = 'medcode'
      AND feature IN ({sql_in(features)})) l ON CAST(o.medcodeid AS VARCHAR) = l.code
WHERE o.obsdate >= v.min_dob AND o.obsdate <= v.gp_end_date
UNION ALL
SELECT h.patid, l.feature, l.category, h.epistart, 'hes_icd10', h.d_order
FROM hes_diagnosis h JOIN valid_dates v ON h.patid = v.patid
JOIN (SELECT DISTINCT feature, code, category FROM codes WHERE version = '{v}' AND system = 'icd10'
      AND feature IN ({sql_in(features)}) AND feature NOT IN ({sql_in(C.NO_ICD10_CONDITIONS)})) l
  ON starts_with(upper(h.ICD), upper(l.code))
WHERE h.epistart >= v.min_dob AND h.epistart <= {hes_end}
UNION ALL
SELECT h.patid, l.feature, l.category, h.evdate, 'hes_opcs4', CAST(NULL AS INTEGER)
FROM hes_procedure h JOIN valid_dates v ON h.patid = v.patid
JOIN (SELECT DISTINCT feature, code, category FROM codes WHERE version = '{v}' AND system = 'opcs4'
      AND feature IN ({sql_in(features)})) l
  ON starts_with(upper(h.OPCS), upper(l.code))
WHERE h.evdate >= v.min_dob AND h.evdate <= {hes_end}
"""


def history_sql(events: str, key: str, dates: Sequence[_dt.date], flag: bool) -> str:
    """Earliest and latest event on or before each index date and first after it, as plain SQL."""
    f = (",\n  CASE WHEN COUNT(*) FILTER (WHERE e.date <= g.index_date) > 0 THEN 1 ELSE 0 END AS pre_index_date_flag"
         if flag else "")
    return f"""
WITH e AS ({events}), g AS {sql_grid(dates)}
SELECT e.patid, g.index_date, e.{key},
  MIN(e.date) FILTER (WHERE e.date <= g.index_date) AS pre_index_date_earliest,
  MAX(e.date) FILTER (WHERE e.date <= g.index_date) AS pre_index_date_latest{f},
  MIN(e.date) FILTER (WHERE e.date > g.index_date) AS post_index_date_first
FROM e CROSS JOIN g GROUP BY e.patid, g.index_date, e.{key}
"""


# Distinct valid events of the 53 comorbidities of the CKD study, as plain SQL.
COMORBIDITY_EVENTS_SQL = f"""
WITH e AS ({coded_events_sql(C.SHARED_CONDITIONS + C.NONDM_EXTRA_CONDITIONS)}),
d AS (
  SELECT patid, CASE
      WHEN feature = 'frailty_simple' THEN CASE category WHEN 'Mild' THEN 'frailty_mild'
           WHEN 'Moderate' THEN 'frailty_moderate' WHEN 'Severe' THEN 'frailty_severe' END
      WHEN feature = 'fh_diabetes' THEN CASE WHEN category = 'negative' THEN 'fh_diabetes_negative'
           WHEN category IS NOT NULL THEN 'fh_diabetes_positive' END
      ELSE feature END AS condition, date, source
  FROM e
  UNION ALL
  SELECT patid, CASE feature WHEN 'heartfailure' THEN 'primary_hhf' WHEN 'incident_mi' THEN 'primary_incident_mi'
                 ELSE 'primary_incident_stroke' END, date, source
  FROM e WHERE source = 'hes_icd10' AND d_order = 1 AND feature IN ('heartfailure', 'incident_mi', 'incident_stroke')
)
SELECT DISTINCT patid, condition, date, source FROM d WHERE condition IS NOT NULL
"""

# Comorbidity history on the 17-date grid, as plain SQL.
COMORBIDITY_HISTORY_SQL = history_sql(COMORBIDITY_EVENTS_SQL, "condition", C.GRID_17, True)

# Distinct valid prescription dates of the 13 drug groups, as plain SQL.
MEDICATION_EVENTS_SQL = f"""
SELECT DISTINCT d.patid, l.feature AS drug_group, d.issuedate
FROM drug_issue d JOIN valid_dates v ON d.patid = v.patid
JOIN (SELECT DISTINCT feature, code FROM codes WHERE version = '{C.CODELIST_VERSION}' AND system = 'prodcode'
      AND feature IN ({sql_in(C.NONDM_DRUG_GROUPS)})) l ON CAST(d.prodcodeid AS VARCHAR) = l.code
WHERE d.issuedate >= v.min_dob AND d.issuedate <= v.gp_end_date
"""

# Prescription history on the 11-date grid, as plain SQL.
MEDICATION_HISTORY_SQL = history_sql(
    f"SELECT patid, drug_group, issuedate AS date FROM ({MEDICATION_EVENTS_SQL})", "drug_group", C.GRID_11, False)

# Glucose-lowering prescriptions by drug class, combinations in both, as plain SQL.
DRUG_CLASS_EVENTS_SQL = f"""
SELECT patid, CASE c WHEN '{C.INSULIN_CLASS}' THEN '{C.INSULIN_GROUP}' ELSE c END AS drug_group, issuedate FROM (
  SELECT patid, drug_class_1 AS c, issuedate FROM glucose_issue
  UNION ALL
  SELECT patid, drug_class_2, issuedate FROM glucose_issue WHERE drug_class_2 IS DISTINCT FROM drug_class_1)
WHERE issuedate IS NOT NULL AND c IN ({sql_in(C.DM_DRUG_CLASSES + [C.INSULIN_CLASS])})
"""

# Coded events kept under the GP, hospital history and hospital staging rules, as plain SQL.
VALID_EVENTS_BY_SOURCE_SQL = f"""
SELECT o.patid, 'gp' AS source, o.obsdate AS date, CAST(o.medcodeid AS VARCHAR) AS code, 'gp' AS rule
FROM observation o JOIN valid_dates v ON o.patid = v.patid
WHERE o.obsdate >= v.min_dob AND o.obsdate <= v.gp_end_date
UNION ALL
SELECT h.patid, 'hes_icd10', h.epistart, h.ICD, r.rule
FROM hes_diagnosis h JOIN valid_dates v ON h.patid = v.patid CROSS JOIN (VALUES ('history'), ('staging')) r(rule)
WHERE h.epistart >= v.min_dob AND CASE WHEN r.rule = 'history' THEN h.epistart <= DATE '{C.HES_END_DATE}'
      ELSE (v.gp_end_date IS NULL OR h.epistart <= v.gp_end_date) END
UNION ALL
SELECT h.patid, 'hes_opcs4', h.evdate, h.OPCS, r.rule
FROM hes_procedure h JOIN valid_dates v ON h.patid = v.patid CROSS JOIN (VALUES ('history'), ('staging')) r(rule)
WHERE h.evdate >= v.min_dob AND CASE WHEN r.rule = 'history' THEN h.evdate <= DATE '{C.HES_END_DATE}'
      ELSE (v.gp_end_date IS NULL OR h.evdate <= v.gp_end_date) END
"""
