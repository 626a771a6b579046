"""Merge a newer patient-level extract into a stored, keyed table.

The stored table and the new rows are joined once on the key (a full outer
join, each side shuffled by the key).  A key only in the new rows is
inserted, one in both takes the new values (an update when any column
differs), and one only in the stored table is deleted.  Only the buckets of the
stored table that hold such a key are written anew (see
:mod:`cohortlab.sources.buckets`); a failed merge leaves the table as it was.
Merging the same extract again finds nothing to change.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.plans.demographics import DEMOGRAPHIC_INPUTS, demographics
from cohortlab.sources.buckets import BucketedTable
from cohortlab.sources.changes import PATIENT_TABLES, extract_changes
from cohortlab.sources.extract import Extract
from cohortlab.sources.store import Store

ACTIONS = ("insert", "update", "unchanged", "delete")


def merge_actions(current: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Per key the merge action and the resulting row (NULL row for deletes)."""
    cols = [c for c in new.columns if c != key]
    old = current.select(key, F.struct(*cols).alias("_old"))
    nw = new.select(key, F.struct(*cols).alias("_new"))
    j = old.join(nw, key, "full")
    action = (F.when(F.col("_old").isNull(), F.lit("insert"))
              .when(F.col("_new").isNull(), F.lit("delete"))
              .when(F.col("_old").eqNullSafe(F.col("_new")), F.lit("unchanged"))
              .otherwise(F.lit("update")))
    return j.select(key, action.alias("action"), "_new")


def replace_rows(table: BucketedTable, changed: DataFrame, rows: DataFrame) -> None:
    """Give every key of ``changed`` its row in ``rows``, or none if it has none there."""
    key = table.key
    changes = changed.select(key).join(rows.select(key, F.struct(*[c for c in rows.columns if c != key]).alias("_new")), key, "left")
    columns = [c for c in rows.columns if c != key]

    def merge(current: DataFrame, changes: DataFrame) -> DataFrame:
        new = changes.filter(F.col("_new").isNotNull()).select(key, *[F.col(f"_new.{c}").alias(c) for c in columns])
        return current.join(changes.select(key), key, "left_anti").select(key, *columns).unionByName(new)
    table.change(changes, merge)


def merge_into_store(store: Store, stage: str, new: DataFrame, key: str,
                     initial: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert ``new`` into the stored ``stage`` by ``key`` and delete absent keys.

    ``initial`` seeds the stored table when it has no committed version.
    Returns the merged table and the per-action counts.
    """
    table = BucketedTable(store, stage, key)
    if not table.exists():
        table.create(new.limit(0) if initial is None else initial)
    actions = store.write(f"{stage}_actions", "actions", merge_actions(table.read(), new, key))
    changes = actions.filter(F.col("action") != "unchanged")
    columns = [c for c in new.columns if c != key]
    rows = changes.filter(F.col("action") != "delete").select(key, *[F.col(f"_new.{c}").alias(c) for c in columns])
    replace_rows(table, changes, rows)
    return table.read(), actions.groupBy("action").agg(F.count(F.lit(1)).alias("rows"))


def refresh_changed(table: BucketedTable, earlier: Extract, later: Extract, build: Callable[[Extract], DataFrame],
                    tables: Sequence[str]) -> DataFrame:
    """Bring a stored table of one row per patient up to date with a newer extract, recomputing changed patients only.

    ``build`` makes the table's rows from an extract; it must need no rows of
    other patients, and ``tables`` are those it reads.  Codelists and practices
    must be the same in both extracts.
    """
    changed = later.stage("changed_patients", lambda: extract_changes(earlier, later, tables).select("patid").distinct(), list(tables))
    replace_rows(table, changed, build(later.restricted(changed, tables)))
    return table.read()


# Tables with rows of single patients that demographics are made from.
DEMOGRAPHIC_TABLES = [t for t in PATIENT_TABLES if t in DEMOGRAPHIC_INPUTS]


def refresh_demographics_table(earlier: Extract, later: Extract, stage: str) -> DataFrame:
    """The stored demographics after a refresh from the earlier extract to the later one."""
    table = BucketedTable(later.store, stage, "patid")
    if not table.exists():
        table.create(demographics(earlier))
    return refresh_changed(table, earlier, later, demographics, DEMOGRAPHIC_TABLES)
