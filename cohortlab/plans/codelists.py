"""What a new codelist version changes: codes added and removed, patients gained and lost.

Every record is matched once against the codes of both versions together; two
flags per patient and list then say under which version the patient counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import config as C
from cohortlab.operators.codes import match_exact, match_prefix

LIST = ["feature", "system"]
VERSIONS = ["in_old", "in_new"]


def codes_of_both(codes: DataFrame, old: str, new: str) -> DataFrame:
    """One row per feature, system and code with flags for the versions that hold it."""
    return codes.filter(F.col("version").isin(old, new)).groupBy(*LIST, "code").agg(
        F.max(F.col("version") == old).alias("in_old"), F.max(F.col("version") == new).alias("in_new"))


def matched_patients(records: dict[str, tuple[DataFrame, str]], codes: DataFrame) -> DataFrame:
    """One row per patient and list with flags for the versions that match any record of the patient.

    ``records`` maps a code system to its table and code column.  Numeric
    codes match as a whole, hospital codes by prefix.
    """
    found = None
    for system, (table, column) in records.items():
        match = match_exact if system in ("medcode", "prodcode") else match_prefix
        rows = match(table.select("patid", column), column, codes.filter(F.col("system") == system), LIST + VERSIONS)
        rows = rows.select("patid", *LIST, *VERSIONS)
        found = rows if found is None else found.unionByName(rows)
    return found.groupBy("patid", *LIST).agg(*[F.max(v).alias(v) for v in VERSIONS])


def version_counts(rows: DataFrame, old: str, new: str, added: str, removed: str) -> DataFrame:
    """Rows per list in the old and the new version, and in only one of them."""
    return rows.groupBy(*LIST).agg(
        F.count_if("in_old").alias(old), F.count_if("in_new").alias(new),
        F.count_if(F.col("in_new") & ~F.col("in_old")).alias(added),
        F.count_if(F.col("in_old") & ~F.col("in_new")).alias(removed))


def version_impact(codes: DataFrame, records: dict[str, tuple[DataFrame, str]], old: str = C.OLD_CODELIST_VERSION,
                   new: str = C.CODELIST_VERSION) -> DataFrame:
    """Codes and patients that each list gains and loses from version ``old`` to ``new``."""
    both = codes_of_both(codes, old, new)
    patients = version_counts(matched_patients(records, both), "old_patients", "new_patients", "patients_gained",
                              "patients_lost")
    return (version_counts(both, "old_codes", "new_codes", "codes_added", "codes_removed")
            .join(patients, LIST, "left").fillna(0))


# Codes and patients per list under both versions, each version matched on its own, as plain SQL.
CODELIST_VERSION_IMPACT_SQL = f"""
WITH c AS (SELECT DISTINCT version, feature, system, code FROM codes
           WHERE version IN ('{C.OLD_CODELIST_VERSION}', '{C.CODELIST_VERSION}')),
o AS (SELECT * FROM c WHERE version = '{C.OLD_CODELIST_VERSION}'),
n AS (SELECT * FROM c WHERE version = '{C.CODELIST_VERSION}'),
r AS (
  SELECT DISTINCT 'medcode' AS system, patid, CAST(medcodeid AS VARCHAR) AS code FROM observation
  UNION ALL SELECT DISTINCT 'prodcode', patid, CAST(prodcodeid AS VARCHAR) FROM drug_issue
),
h AS (
  SELECT DISTINCT 'icd10' AS system, patid, upper(ICD) AS code FROM hes_diagnosis
  UNION ALL SELECT DISTINCT 'opcs4', patid, upper(OPCS) FROM hes_procedure
),
m AS (
  SELECT c.version, c.feature, c.system, r.patid FROM r JOIN c ON r.system = c.system AND r.code = c.code
  UNION SELECT c.version, c.feature, c.system, h.patid FROM h JOIN c ON h.system = c.system AND starts_with(h.code, upper(c.code))
),
mo AS (SELECT * FROM m WHERE version = '{C.OLD_CODELIST_VERSION}'),
mn AS (SELECT * FROM m WHERE version = '{C.CODELIST_VERSION}'),
codes_by AS (
  SELECT COALESCE(o.feature, n.feature) AS feature, COALESCE(o.system, n.system) AS system, COUNT(o.code) AS old_codes,
    COUNT(n.code) AS new_codes, COUNT(*) - COUNT(o.code) AS codes_added, COUNT(*) - COUNT(n.code) AS codes_removed
  FROM o FULL JOIN n ON o.feature = n.feature AND o.system = n.system AND o.code = n.code GROUP BY 1, 2
),
patients_by AS (
  SELECT COALESCE(mo.feature, mn.feature) AS feature, COALESCE(mo.system, mn.system) AS system,
    COUNT(mo.patid) AS old_patients, COUNT(mn.patid) AS new_patients, COUNT(*) - COUNT(mo.patid) AS patients_gained,
    COUNT(*) - COUNT(mn.patid) AS patients_lost
  FROM mo FULL JOIN mn ON mo.feature = mn.feature AND mo.system = mn.system AND mo.patid = mn.patid GROUP BY 1, 2
)
SELECT c.*, COALESCE(old_patients, 0) AS old_patients, COALESCE(new_patients, 0) AS new_patients,
  COALESCE(patients_gained, 0) AS patients_gained, COALESCE(patients_lost, 0) AS patients_lost
FROM codes_by c LEFT JOIN patients_by p ON c.feature = p.feature AND c.system = p.system
"""
