"""Codelist selection and matching of coded events to codelists.

Codelists are joined plainly; Spark broadcasts a list whose size in bytes is
below its threshold, and then only streams the fact tables past it.  Prefix matching (hospital ICD-10 / OPCS-4
codes) is turned into an equi-join: every event code is expanded into its
prefixes at the lengths that occur in the codelist, and those are looked up by
equality.  A ``startswith`` join condition would instead give a
nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.config import CODELIST_VERSION
from cohortlab.functions.expressions import decimal_code


def select_codelists(codes: DataFrame, version: str | None = None, names: list[str] | None = None,
                     pattern: str | None = None, systems: list[str] | None = None) -> DataFrame:
    """Codelist rows of one version whose feature is named or matches a pattern.

    ``pattern`` is a whole-name regular expression, matched case-sensitively.
    Names that do not exist simply select nothing.  Repeated rows collapse.
    """
    df = codes
    if version is not None and "version" in codes.columns:
        df = df.filter(F.col("version") == version)
    cond = None
    if names is not None:
        cond = F.col("feature").isin(list(names))
    if pattern is not None:
        pc = F.col("feature").rlike(f"^(?:{pattern})$")
        cond = pc if cond is None else (cond | pc)
    if cond is not None:
        df = df.filter(cond)
    if systems is not None:
        df = df.filter(F.col("system").isin(list(systems)))
    return df.select("feature", "system", "code", "category").distinct()


def match_exact(events: DataFrame, id_col: str, lists: DataFrame, keep: list[str]) -> DataFrame:
    """Events whose numeric id, written in decimal, equals a codelist code.

    ``lists`` holds ``code`` plus the columns in ``keep`` (feature, category,
    ...); a code in several lists yields one row per list entry.
    """
    right = (lists.select(decimal_code(F.col("code")).alias("_code_id"), *keep)
             .filter(F.col("_code_id").isNotNull()))
    return events.join(right, events[id_col] == right["_code_id"], "inner").drop("_code_id")


def prefix_lengths(lists: DataFrame) -> list[int]:
    """Distinct code lengths of a codelist (a handful of small integers)."""
    rows = lists.select(F.length("code").alias("n")).filter(F.col("n") > 0).distinct().collect()
    return sorted(r["n"] for r in rows)


def code_prefixes(code: Column, lengths: list[int]) -> Column:
    """Array of the upper-cased prefixes of ``code`` at the given lengths."""
    up = F.upper(code)
    if not lengths:
        return F.array().cast("array<string>")
    parts = [F.when(F.length(up) >= n, F.substring(up, 1, n)) for n in lengths]
    return F.filter(F.array(*parts), lambda x: x.isNotNull())


def match_prefix(events: DataFrame, code_col: str, lists: DataFrame, keep: list[str], lengths: list[int] | None = None,
                 prefix_alias: str | None = None) -> DataFrame:
    """Events whose code starts with a codelist code, ignoring case.

    One output row per event and matching codelist entry; NULL codes never
    match.  ``lists`` holds ``code`` and the ``keep`` columns.
    """
    if lengths is None:
        lengths = prefix_lengths(lists)
    right = lists.select(F.upper(F.col("code")).alias("_prefix"), *keep).filter(F.length("_prefix") > 0)
    left = events.withColumn("_prefix", F.explode(code_prefixes(F.col(code_col), lengths)))
    out = left.join(right, "_prefix", "inner")
    if prefix_alias:
        return out.withColumnRenamed("_prefix", prefix_alias)
    return out.drop("_prefix")


# GP observations tagged with every medical-code list of the current release, as plain SQL.
MATCHED_OBSERVATIONS_SQL = f"""
SELECT o.patid, o.obsdate, o.medcodeid, o.testvalue, o.numunitid, l.feature, l.category
FROM observation o
JOIN (SELECT DISTINCT code, feature, category FROM codes
      WHERE version = '{CODELIST_VERSION}' AND system = 'medcode') l
  ON CAST(o.medcodeid AS VARCHAR) = l.code
"""

# Frailty-deficit codelists (features matching ^efi_.*) of the current release, as plain SQL.
CODELIST_SELECT_SQL = f"""
SELECT DISTINCT feature, system, code, category FROM codes
WHERE version = '{CODELIST_VERSION}' AND regexp_full_match(feature, '^efi_.*')
"""

# Hospital diagnoses matched to every ICD-10 codelist prefix they start with, as plain SQL.
MATCH_CODES_PREFIX_SQL = f"""
SELECT h.patid, h.epistart, h.ICD, h.d_order, l.feature, l.code AS prefix
FROM hes_diagnosis h
JOIN (SELECT DISTINCT feature, code FROM codes WHERE version = '{CODELIST_VERSION}' AND system = 'icd10') l
  ON starts_with(upper(h.ICD), upper(l.code))
"""
