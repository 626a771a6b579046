"""Electronic frailty index (eFI) at index dates.

Each deficit only needs its first valid GP record per patient: a deficit is
present at an index date exactly when that first date is on or before it.
So events are reduced to one row per (patid, deficit) first, and the
per-date presence and counts are conditional aggregates over the grid.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import config as C
from cohortlab.functions.expressions import band, date_lit, recode
from cohortlab.operators.codes import match_exact, select_codelists
from cohortlab.operators.followup import within_follow_up
from cohortlab.sources.extract import Extract


def deficit_codelists(codes: DataFrame) -> DataFrame:
    """The efi_* medcode lists as (code, deficit), with the one shortened name."""
    lists = select_codelists(codes, pattern=f"{C.EFI_PREFIX}.*", systems=["medcode"])
    renamed = F.coalesce(recode(F.col("feature"), C.EFI_RENAMES), F.col("feature"))
    return lists.select("code", renamed.alias("deficit")).distinct()


def first_deficit_dates(observation: DataFrame, codes: DataFrame, valid_dates: DataFrame) -> DataFrame:
    """Earliest valid GP record per patient and deficit."""
    rows = match_exact(observation.select("patid", "obsdate", "medcodeid"), "medcodeid",
                       deficit_codelists(codes), ["deficit"])
    valid = within_follow_up(rows, valid_dates, "obsdate", "gp")
    return valid.groupBy("patid", "deficit").agg(F.min("obsdate").alias("first_date"))


def first_deficits(ex: Extract) -> DataFrame:
    return ex.memo("first_deficits", lambda: first_deficit_dates(
        ex.table("observation"), ex.codes(), ex.table("valid_dates")))


def deficits_at_dates(first: DataFrame, patients: DataFrame, grid: Sequence[_dt.date],
                      forced: Sequence[str] = (C.EFI_POLYPHARMACY,), index_col: str = "index_date") -> DataFrame:
    """One row per patient, index date and deficit recorded by that date; forced ones always."""
    ids = patients.select("patid").distinct()
    recorded = (first.filter(~F.col("deficit").isin(list(forced)))
                .join(ids, "patid", "left_semi")
                .select("patid", F.explode(F.filter(F.array(*[date_lit(g) for g in grid]),
                                                    lambda d: d >= F.col("first_date"))).alias(index_col),
                        "deficit"))
    forced_rows = ids.select("patid", F.explode(F.array(*[date_lit(g) for g in grid])).alias(index_col),
                             F.explode(F.array(*[F.lit(f) for f in forced])).alias("deficit"))
    return recorded.unionByName(forced_rows)


def frailty_at_dates(first: DataFrame, patients: DataFrame, grid: Sequence[_dt.date],
                     forced: Sequence[str] = (C.EFI_POLYPHARMACY,), index_col: str = "index_date") -> DataFrame:
    """Deficit count, score out of 36 and category per patient and index date."""
    ids = patients.select("patid").distinct()
    counts = (first.filter(~F.col("deficit").isin(list(forced)))
              .groupBy("patid")
              .agg(*[F.count(F.when(F.col("first_date") <= date_lit(g), F.lit(1))).alias(f"_c{i}")
                     for i, g in enumerate(grid)]))
    j = ids.join(counts, "patid", "left")
    n_forced = len(set(forced))
    structs = []
    for i, g in enumerate(grid):
        n = (F.coalesce(F.col(f"_c{i}"), F.lit(0)) + F.lit(n_forced)).cast("int")
        structs.append(F.struct(date_lit(g).alias(index_col), n.alias("efi_n_deficits")))
    out = j.select("patid", F.inline(F.array(*structs)))
    score = F.col("efi_n_deficits").cast("double") / F.lit(float(C.EFI_DEFICIT_COUNT))
    return out.select("patid", index_col, "efi_n_deficits", score.alias("pre_index_date_efi_score"),
                      band(score, C.EFI_BANDS, C.EFI_TOP).alias("pre_index_date_efi_cat"))


def frailty_distribution(index: DataFrame) -> DataFrame:
    """Patients per index date and frailty category."""
    return index.groupBy("index_date", "pre_index_date_efi_cat").agg(F.count(F.lit(1)).alias("patients"))


def _frailty_sql() -> dict[str, str]:
    from cohortlab.plans.demographics import DEMOGRAPHICS_SQL
    from cohortlab.plans.history import sql_grid, sql_in
    renames = " ".join(f"WHEN '{a}' THEN '{b}'" for a, b in C.EFI_RENAMES.items())
    first = f"""
SELECT o.patid, CASE l.feature {renames} ELSE l.feature END AS deficit, MIN(o.obsdate) AS first_date
FROM observation o JOIN valid_dates v ON o.patid = v.patid
JOIN (SELECT DISTINCT feature, code FROM codes WHERE version = '{C.CODELIST_VERSION}' AND system = 'medcode'
      AND starts_with(feature, '{C.EFI_PREFIX}')) l ON CAST(o.medcodeid AS VARCHAR) = l.code
WHERE o.obsdate >= v.min_dob AND o.obsdate <= v.gp_end_date
GROUP BY 1, 2
"""

    def deficits(patients: str, dates, forced: list[str]) -> str:
        return f"""
WITH p AS ({patients}), g AS {sql_grid(dates)}, f AS ({first})
SELECT p.patid, g.index_date, f.deficit FROM p CROSS JOIN g JOIN f ON p.patid = f.patid
WHERE f.first_date <= g.index_date AND f.deficit NOT IN ({sql_in(forced)})
UNION ALL
SELECT p.patid, g.index_date, x.deficit FROM p CROSS JOIN g CROSS JOIN (SELECT unnest([{sql_in(forced)}]) AS deficit) x
"""

    bands = " ".join(f"WHEN COUNT(*) / {C.EFI_DEFICIT_COUNT}.0 < {cut} THEN '{name}'" for cut, name in C.EFI_BANDS)

    def index(d: str) -> str:
        return f"""
WITH d AS ({d})
SELECT patid, index_date, CAST(COUNT(*) AS INTEGER) AS efi_n_deficits,
  COUNT(*) / {C.EFI_DEFICIT_COUNT}.0 AS pre_index_date_efi_score,
  CASE {bands} ELSE '{C.EFI_TOP}' END AS pre_index_date_efi_cat
FROM d GROUP BY patid, index_date
"""

    demo = deficits(f"SELECT patid FROM ({DEMOGRAPHICS_SQL})", C.GRID_17, [C.EFI_POLYPHARMACY])
    dm = deficits("SELECT patid FROM diabetes_cohort", C.DM_FRAILTY_INDEX_DATE, C.DM_CKD_STUDY.forced_deficits)
    distribution = f"""
SELECT index_date, pre_index_date_efi_cat, COUNT(DISTINCT patid) AS patients FROM ({index(demo)})
GROUP BY index_date, pre_index_date_efi_cat
"""
    return {"deficits": demo, "index": index(demo), "dm_index": index(dm), "distribution": distribution}


_FRAILTY = _frailty_sql()
# Frailty deficits per demographics patient and index date of the 17-date grid, as plain SQL.
FRAILTY_DEFICITS_SQL = _FRAILTY["deficits"]
# Frailty index per demographics patient and index date of the 17-date grid, as plain SQL.
FRAILTY_INDEX_SQL = _FRAILTY["index"]
# Frailty index of the diabetes cohort on 2013-01-01, as plain SQL.
DIABETES_FRAILTY_INDEX_SQL = _FRAILTY["dm_index"]
# Patients per index date and frailty category, as plain SQL.
FRAILTY_DISTRIBUTION_SQL = _FRAILTY["distribution"]
