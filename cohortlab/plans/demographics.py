"""Patient-level dimensions: exclusions, birth dates, ethnicity, deprivation, death.

All outputs are keyed by ``patid``.  They are built from per-patient
aggregates and joined on ``patid``; Spark shuffles each side once by that key
and consecutive joins on it reuse the partitioning.  Only the practice table
(a fixed, small reference table) is broadcast, after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import config as C
from cohortlab.functions.expressions import recode
from cohortlab.operators.codes import match_exact, match_prefix, select_codelists
from cohortlab.operators.joins import by_patient, one_per_patient, per_patient
from cohortlab.operators.sequences import modal_value
from cohortlab.sources.extract import Extract

DEMOGRAPHIC_INPUTS = ["patient", "practice", "valid_dates", "observation", "codes", "hes_patient",
                      "patient_imd", "death"]
DEMOGRAPHIC_COLUMNS = ["gender", "dob", "pracid", "prac_region", "ethnicity_5cat", "ethnicity_16cat",
                       "ethnicity_qrisk2", "imd_decile", "regstartdate", "gp_end_date", "death_date"]


def exclusions_from_patients(patient: DataFrame) -> DataFrame:
    """Patients at a merged practice or with indeterminate gender, with both flags."""
    merged = F.coalesce(F.col("pracid").isin(C.EXCLUDED_PRACTICES), F.lit(False))
    indeterminate = F.coalesce(F.col("gender") == C.INDETERMINATE_GENDER, F.lit(False))
    return (patient.filter(merged | indeterminate)
            .select("patid", merged.cast("int").alias("merged_practice"),
                    indeterminate.cast("int").alias("gender_indeterminate")))


def patient_exclusions(ex: Extract) -> DataFrame:
    return ex.memo("patient_exclusions", lambda: exclusions_from_patients(ex.table("patient")))


def impute_birth_dates(patient: DataFrame, observation: DataFrame, valid_dates: DataFrame) -> DataFrame:
    """Date of birth from year and month, first record on or after min_dob, and registration.

    Start from the 15th of the birth month, or 30 June if the month is
    unknown; an earlier first record replaces it; then a registration date
    with ``min_dob <= regstartdate < dob`` replaces that.  Patients without
    such a record get no row.  Observations are shuffled once, by patient, and
    neither sorted nor gathered by day.
    """
    days = by_patient(observation.select("patid", "obsdate").filter(F.col("obsdate").isNotNull()), observation.count())
    first = (days.join(one_per_patient(valid_dates.select("patid", "min_dob")), "patid", "inner")
             .filter(F.col("obsdate") >= F.col("min_dob"))
             .groupBy("patid").agg(F.min("obsdate").alias("first_obs"), F.min("min_dob").alias("min_dob")))
    mob = F.when(F.col("mob").between(1, 12), F.col("mob"))
    start = F.make_date(F.col("yob"), F.coalesce(mob, F.lit(6)), F.when(mob.isNull(), F.lit(30)).otherwise(F.lit(15)))
    p = patient.select("patid", "yob", "mob", "regstartdate").join(per_patient(first), "patid", "inner")
    dob1 = F.when(F.col("first_obs") < start, F.col("first_obs")).otherwise(start)
    p = p.withColumn("_dob1", dob1)
    reg = F.col("regstartdate")
    dob = F.when((F.col("min_dob") <= reg) & (reg < F.col("_dob1")), reg).otherwise(F.col("_dob1"))
    return p.select("patid", dob.alias("dob"))


def birth_dates(ex: Extract) -> DataFrame:
    """Stored imputed birth dates, which both the eGFR series and the demographics need."""
    return ex.stage("birth_dates", lambda: impute_birth_dates(
        ex.table("patient"), ex.table("observation"), ex.table("valid_dates")), ["patient", "observation", "valid_dates"])


def gp_ethnicity_from(observation: DataFrame, codes: DataFrame) -> DataFrame:
    """Modal GP ethnicity per patient in the three schemes (ties by recency, else NULL)."""
    lists = select_codelists(codes, names=[f for f, _, _ in C.ETHNICITY_SCHEMES], systems=["medcode"]).select(
        "code", "feature", F.col("category").try_cast("int").alias("category"))
    unknown = F.lit(False)
    for feature, _, unk in C.ETHNICITY_SCHEMES:
        unknown = unknown | ((F.col("feature") == feature) & (F.col("category") == unk))
    rows = match_exact(observation.select("patid", "obsdate", "medcodeid"), "medcodeid", lists,
                       ["feature", "category"]).filter(~F.coalesce(unknown, F.lit(False)))
    modal = modal_value(rows, ["patid", "feature"], "category", "obsdate", "value")
    return modal.groupBy("patid").agg(
        *[F.max(F.when(F.col("feature") == f, F.col("value"))).alias(f"gp_{suffix}")
          for f, suffix, _ in C.ETHNICITY_SCHEMES])


def gp_ethnicity(ex: Extract) -> DataFrame:
    return ex.memo("gp_ethnicity", lambda: gp_ethnicity_from(ex.gp_records("ethnicity"), ex.codes()))


def hospital_ethnicity_from(hes_patient: DataFrame) -> DataFrame:
    """Hospital gen_ethnicity 1-11 in the three GP schemes; other codes give NULL."""
    def m(values):
        return recode(F.col("gen_ethnicity"), {i + 1: v for i, v in enumerate(values)})
    return hes_patient.select("patid", m(C.HES_ETHNICITY_5CAT).alias("hes_5cat"),
                              m(C.HES_ETHNICITY_16CAT).alias("hes_16cat"),
                              m(C.HES_ETHNICITY_QRISK2).alias("hes_qrisk2"))


def _blank(gp5, value, conflicts: dict, keep_without: list[int]):
    blank = F.lit(False)
    for cat5, values in conflicts.items():
        blank = blank | ((gp5 == cat5) & value.isin(values))
    blank = blank | (gp5.isNull() & ~value.isin(keep_without))
    return F.when(~F.coalesce(blank, F.lit(False)), value)


def combine_ethnicity(patient: DataFrame, gp: DataFrame, hes: DataFrame) -> DataFrame:
    """Final ethnicity: conflicting GP values blanked, then hospital fallback."""
    j = patient.select("patid").join(per_patient(gp), "patid", "left").join(per_patient(hes), "patid", "left")
    gp5 = F.col("gp_5cat")
    gp16 = _blank(gp5, F.col("gp_16cat"), C.ETHNICITY_CONFLICT_16CAT, C.ETHNICITY_KEEP_WITHOUT_5CAT_16CAT)
    gpq = _blank(gp5, F.col("gp_qrisk2"), C.ETHNICITY_CONFLICT_QRISK2, C.ETHNICITY_KEEP_WITHOUT_5CAT_QRISK2)
    j = j.withColumn("ethnicity_5cat", F.coalesce(gp5, F.col("hes_5cat")))
    same = F.col("hes_5cat") == F.col("ethnicity_5cat")
    return j.select(
        "patid", "ethnicity_5cat",
        F.coalesce(gp16, F.when(same, F.col("hes_16cat"))).alias("ethnicity_16cat"),
        F.coalesce(gpq, F.when(same, F.col("hes_qrisk2")), F.lit(0)).alias("ethnicity_qrisk2"),
    )


def ethnicity(ex: Extract) -> DataFrame:
    return ex.memo("ethnicity", lambda: combine_ethnicity(
        ex.table("patient"), gp_ethnicity(ex), hospital_ethnicity_from(ex.table("hes_patient"))))


def death_cause_flags(death: DataFrame, codes: DataFrame,
                      lengths: list[int] | None = None) -> DataFrame:
    """Cardiovascular, heart-failure and kidney-failure death flags (1 or NULL).

    The 20 cause columns are unpivoted (NULLs kept so every death keeps a
    row), prefix-matched against the three ICD-10 lists in one broadcast join,
    and folded back with one conditional aggregate per flag.
    """
    features = [f for _, f in C.DEATH_CAUSE_LISTS]
    lists = select_codelists(codes, names=features, systems=["icd10"]).select("code", "feature").distinct()
    cause_cols = C.DEATH_PRIMARY_COLUMNS + C.DEATH_OTHER_COLUMNS
    long = death.select("patid", "reg_date_of_death", *cause_cols).unpivot(
        ["patid", "reg_date_of_death"], cause_cols, "position", "cause")
    long = long.withColumn("_primary", F.col("position").isin(C.DEATH_PRIMARY_COLUMNS))
    matched = match_prefix(long.filter(F.col("cause").isNotNull()), "cause", lists, ["feature"], lengths)
    flags = matched.groupBy("patid").agg(
        *[F.max(F.when((F.col("feature") == f) & F.col("_primary"), F.lit(1))).alias(f"{k}_death_primary_cause")
          for k, f in C.DEATH_CAUSE_LISTS],
        *[F.max(F.when(F.col("feature") == f, F.lit(1))).alias(f"{k}_death_any_cause")
          for k, f in C.DEATH_CAUSE_LISTS])
    out = death.select("patid", F.col("reg_date_of_death").alias("death_date")).join(per_patient(flags), "patid", "left")
    order = []
    for k, _ in C.DEATH_CAUSE_LISTS:
        order += [f"{k}_death_primary_cause", f"{k}_death_any_cause"]
    return out.select("patid", "death_date", *order)


def death_causes(ex: Extract) -> DataFrame:
    return ex.memo("death_causes", lambda: death_cause_flags(ex.table("death"), ex.codes(),
                                                                ex.code_lengths().get("icd10")))


def build_demographics(patient: DataFrame, practice: DataFrame, valid_dates: DataFrame, birth: DataFrame,
                       exclusions: DataFrame, eth: DataFrame, imd: DataFrame, death: DataFrame) -> DataFrame:
    """One row per patient with a birth date who is not excluded."""
    prac = practice.select("pracid", F.col("region").alias("prac_region"))
    spine = (patient.select("patid", "gender", "pracid", "regstartdate")
             .join(per_patient(birth), "patid", "inner")
             .join(per_patient(exclusions.select("patid")), "patid", "left_anti"))
    out = (spine.join(prac, "pracid", "left")
           .join(per_patient(eth), "patid", "left")
           .join(per_patient(imd.select("patid", "imd_decile")), "patid", "left")
           .join(per_patient(valid_dates.select("patid", "gp_end_date")), "patid", "left")
           .join(per_patient(death.select("patid", F.col("reg_date_of_death").alias("death_date"))), "patid", "left"))
    return out.select("patid", *DEMOGRAPHIC_COLUMNS)


def demographics(ex: Extract) -> DataFrame:
    """Stored all-patients demographics table."""
    def build():
        return build_demographics(ex.table("patient"), ex.table("practice"), ex.table("valid_dates"), birth_dates(ex),
                                  patient_exclusions(ex), ethnicity(ex), ex.table("patient_imd"),
                                  ex.table("death"))
    return ex.stage("demographics", build, DEMOGRAPHIC_INPUTS)


def townsend_by_decile(patient_imd: DataFrame, imd_lsoa: DataFrame, townsend_lsoa: DataFrame) -> DataFrame:
    """Median Townsend score of each patient's deprivation decile.

    The exact median per decile (rounded to 3 places) is over the areas that
    have both a decile and a row of scores; one empty score among them makes
    the median unknown.  The per-decile
    table has one row per decile value, so adaptive execution turns its join
    back to the patients into a broadcast.  A patient without a decile gets
    no row.
    """
    areas = imd_lsoa.select("lsoa_2011", "imd_decile").join(
        townsend_lsoa.select("lsoa_2011", "tds_2011"), "lsoa_2011")
    med = (areas.groupBy("imd_decile")
           .agg(F.median("tds_2011").alias("_m"), F.count("tds_2011").alias("_n"), F.count(F.lit(1)).alias("_all"))
           .select("imd_decile", F.when(F.col("_n") == F.col("_all"), F.bround("_m", 3)).alias("tds_2011")))
    return (patient_imd.filter(F.col("imd_decile").isNotNull()).select("patid", "imd_decile")
            .join(med, "imd_decile", "inner").select("patid", "imd_decile", "tds_2011"))


def townsend_scores(ex: Extract) -> DataFrame:
    """Townsend score per patient, from the extract's own area tables."""
    return ex.memo("townsend_scores", lambda: townsend_by_decile(
        ex.table("patient_imd"), ex.table("area_imd"), ex.table("area_townsend")))


# Excluded patients with their reasons, as plain SQL over ``patient``.
PATIENT_EXCLUSIONS_SQL = f"""
SELECT DISTINCT patid,
       CAST(pracid IN ({", ".join(str(p) for p in C.EXCLUDED_PRACTICES)}) AS INTEGER) AS merged_practice,
       CAST(gender = {C.INDETERMINATE_GENDER} AS INTEGER) AS gender_indeterminate
FROM patient
WHERE pracid IN ({", ".join(str(p) for p in C.EXCLUDED_PRACTICES)}) OR gender = {C.INDETERMINATE_GENDER}
"""


def _death_causes_sql() -> str:
    underlying = [f"underlying_cause_{i}" for i in range(1, 4)]
    every = underlying + [f"cause_{i}" for i in range(1, 18)]

    def matches(feature: str, cols: list[str]) -> str:
        tests = " OR ".join(f"starts_with(upper(d.{c}), l.code)" for c in cols)
        return (f"CASE WHEN EXISTS (SELECT 1 FROM lists l WHERE l.feature = '{feature}' AND ({tests})) "
                f"THEN 1 END")

    flags = []
    for prefix, feature in C.DEATH_CAUSE_LISTS:
        flags.append(f"{matches(feature, underlying)} AS {prefix}_death_primary_cause")
        flags.append(f"{matches(feature, every)} AS {prefix}_death_any_cause")
    return (f"WITH lists AS (SELECT DISTINCT feature, upper(code) AS code FROM codes "
            f"WHERE version = '{C.CODELIST_VERSION}' AND system = 'icd10')\n"
            f"SELECT d.patid, d.reg_date_of_death AS death_date,\n  " + ",\n  ".join(flags) + "\nFROM death d")


# Death cause flags per death row, as plain SQL over ``death`` and ``codes``.
DEATH_CAUSES_SQL = _death_causes_sql()


# Imputed birth date per patient with an observation on or after min_dob, as plain SQL.
BIRTH_DATES_SQL = """
WITH first_obs AS (
  SELECT o.patid, MIN(o.obsdate) AS first_obs
  FROM observation o JOIN valid_dates v ON o.patid = v.patid
  WHERE o.obsdate >= v.min_dob GROUP BY o.patid
), start AS (
  SELECT p.patid, p.regstartdate, v.min_dob, f.first_obs,
         CASE WHEN p.mob IS NULL THEN make_date(p.yob, 6, 30) ELSE make_date(p.yob, p.mob, 15) END AS s
  FROM patient p JOIN first_obs f ON p.patid = f.patid JOIN valid_dates v ON p.patid = v.patid
), moved AS (
  SELECT patid, regstartdate, min_dob, CASE WHEN first_obs < s THEN first_obs ELSE s END AS d FROM start
)
SELECT patid,
       CASE WHEN min_dob <= regstartdate AND regstartdate < d THEN regstartdate ELSE d END AS dob
FROM moved
"""


def _ethnicity_sql() -> dict[str, str]:
    schemes = C.ETHNICITY_SCHEMES
    unknown = " OR ".join(f"(l.feature = '{f}' AND l.cat = {unk})" for f, _, unk in schemes)
    gp = f"""
WITH l0 AS (
  SELECT DISTINCT code, feature, category FROM codes
  WHERE version = '{C.CODELIST_VERSION}' AND system = 'medcode'
    AND feature IN ({", ".join(f"'{f}'" for f, _, _ in schemes)})
), l AS (SELECT code, feature, TRY_CAST(category AS INTEGER) AS cat FROM l0),
r AS (
  SELECT o.patid, o.obsdate, l.feature, l.cat
  FROM observation o JOIN l ON CAST(o.medcodeid AS VARCHAR) = l.code
  WHERE NOT COALESCE({unknown}, FALSE)
), cnt AS (
  SELECT patid, feature, cat, COUNT(*) AS n, MAX(obsdate) AS latest FROM r GROUP BY patid, feature, cat
), ranked AS (
  SELECT *, RANK() OVER (PARTITION BY patid, feature ORDER BY n DESC, latest DESC NULLS LAST) AS rk FROM cnt
), top AS (
  SELECT patid, feature, CASE WHEN COUNT(*) = 1 THEN MIN(cat) END AS v
  FROM ranked WHERE rk = 1 GROUP BY patid, feature
)
SELECT patid, {", ".join(f"MAX(v) FILTER (WHERE feature = '{f}') AS gp_{s}" for f, s, _ in schemes)}
FROM top GROUP BY patid
"""

    def mapped(values: list[int]) -> str:
        return "CASE gen_ethnicity " + " ".join(f"WHEN {i + 1} THEN {v}" for i, v in enumerate(values)) + " END"

    hes = (f"SELECT patid, {mapped(C.HES_ETHNICITY_5CAT)} AS hes_5cat, {mapped(C.HES_ETHNICITY_16CAT)} AS hes_16cat, "
           f"{mapped(C.HES_ETHNICITY_QRISK2)} AS hes_qrisk2 FROM hes_patient")

    def blank(col: str, conflicts: dict, keep: list[int]) -> str:
        parts = [f"(gp_5cat = {k} AND {col} IN ({', '.join(map(str, v))}))" for k, v in conflicts.items()]
        parts.append(f"(gp_5cat IS NULL AND {col} NOT IN ({', '.join(map(str, keep))}))")
        return f"CASE WHEN COALESCE({' OR '.join(parts)}, FALSE) THEN NULL ELSE {col} END"

    final = f"""
WITH gp AS ({gp}), hes AS ({hes}),
j AS (
  SELECT p.patid, gp.gp_5cat, gp.gp_16cat, gp.gp_qrisk2, h.hes_5cat, h.hes_16cat, h.hes_qrisk2
  FROM patient p LEFT JOIN gp ON p.patid = gp.patid LEFT JOIN hes h ON p.patid = h.patid
), b AS (
  SELECT *, COALESCE(gp_5cat, hes_5cat) AS e5,
         {blank("gp_16cat", C.ETHNICITY_CONFLICT_16CAT, C.ETHNICITY_KEEP_WITHOUT_5CAT_16CAT)} AS g16,
         {blank("gp_qrisk2", C.ETHNICITY_CONFLICT_QRISK2, C.ETHNICITY_KEEP_WITHOUT_5CAT_QRISK2)} AS gq
  FROM j
)
SELECT patid, e5 AS ethnicity_5cat,
       COALESCE(g16, CASE WHEN hes_5cat = e5 THEN hes_16cat END) AS ethnicity_16cat,
       COALESCE(gq, CASE WHEN hes_5cat = e5 THEN hes_qrisk2 END, 0) AS ethnicity_qrisk2
FROM b
"""
    demo = f"""
WITH b AS ({BIRTH_DATES_SQL}), x AS ({PATIENT_EXCLUSIONS_SQL}), e AS ({final})
SELECT p.patid, p.gender, b.dob, p.pracid, pr.region AS prac_region,
       e.ethnicity_5cat, e.ethnicity_16cat, e.ethnicity_qrisk2, i.imd_decile,
       p.regstartdate, v.gp_end_date, d.reg_date_of_death AS death_date
FROM patient p
JOIN b ON p.patid = b.patid
LEFT JOIN practice pr ON p.pracid = pr.pracid
LEFT JOIN e ON p.patid = e.patid
LEFT JOIN patient_imd i ON p.patid = i.patid
LEFT JOIN valid_dates v ON p.patid = v.patid
LEFT JOIN death d ON p.patid = d.patid
WHERE p.patid NOT IN (SELECT patid FROM x)
"""
    return {"gp": gp, "hes": hes, "final": final, "demographics": demo}


_ETHNICITY = _ethnicity_sql()
# Modal GP ethnicity per patient in the three schemes, as plain SQL.
GP_ETHNICITY_SQL = _ETHNICITY["gp"]
# Hospital ethnicity codes mapped to the three GP schemes, as plain SQL.
HOSPITAL_ETHNICITY_SQL = _ETHNICITY["hes"]
# Final ethnicity per patient, as plain SQL.
ETHNICITY_SQL = _ETHNICITY["final"]
# One demographic row per usable patient, as plain SQL.
DEMOGRAPHICS_SQL = _ETHNICITY["demographics"]
