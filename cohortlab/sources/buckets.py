"""Stored tables that are changed in place, bucket by bucket.

A table is dealt into buckets by a hash of its key.  A change rewrites only the
buckets that hold a changed key, into a new folder; the commit record then names
the current folder of every bucket.  The record appears by a single rename, so
readers see a change as a whole or not at all, and a job that dies part-way
leaves the table as it was.  Files of untouched buckets stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.sources.store import Store

# Rows for which a new table gets a bucket of its own.
BUCKET_ROWS = 1_000_000
LEAST_BUCKETS = 8
_FINGERPRINT = "buckets"


class BucketedTable:
    """A keyed table in the store whose buckets are replaced one by one."""

    def __init__(self, store: Store, name: str, key: str):
        self.store, self.name, self.key = store, name, key

    def _record(self) -> dict | None:
        return self.store.committed(self.name, _FINGERPRINT)

    def exists(self) -> bool:
        return self._record() is not None

    def version(self) -> int:
        """The ``version`` that the last change was given, -1 before the first."""
        record = self._record()
        return -1 if record is None else record["version"]

    def folders(self) -> dict[int, str]:
        """The folder that holds each bucket with rows."""
        return {int(k): folder for k, folder in (self._record() or {"folders": {}})["folders"].items()}

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(count)).cast("int")

    def _rows(self, record: dict, buckets: set[int] | None = None) -> DataFrame:
        schema = T.StructType.fromJson(record["schema"])
        paths = [f"{folder}/bucket={k}" for k, folder in record["folders"].items() if buckets is None or int(k) in buckets]
        spark = self.store.spark
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """All current rows."""
        return self._rows(self._record())

    def _write(self, rows: DataFrame, count: int, kept: dict[str, str], version: int) -> None:
        def record(path: str) -> dict:
            written = [f.rpartition("=")[2] for f in self.store.folder_names(path) if f.startswith("bucket=")]
            return {"folders": kept | {k: path for k in written}, "count": count, "version": version, "schema": rows.schema.jsonValue()}
        dealt = rows.withColumn("bucket", self._bucket(count)).repartition("bucket")
        self.store.write(self.name, _FINGERPRINT, dealt, partition_by=["bucket"], details=record)

    def create(self, rows: DataFrame, count: int | None = None, version: int = 0) -> None:
        """Replace the whole table; without ``count`` its number of buckets follows from its rows."""
        self._write(rows, count or max(LEAST_BUCKETS, -(-rows.count() // BUCKET_ROWS)), {}, version)

    def change(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], version: int | None = None) -> None:
        """Rewrite the buckets that hold a key of ``changes`` with ``merge(their current rows, changes)``.

        ``changes`` is read twice, so store it first if it is costly.  Only the
        numbers of the touched buckets come to the driver.
        """
        record = self._record()
        touched = {r[0] for r in changes.select(self._bucket(record["count"])).distinct().collect()}
        if not touched and version is None:
            return
        kept = {k: folder for k, folder in record["folders"].items() if int(k) not in touched}
        self._write(merge(self._rows(record, touched), changes), record["count"], kept, record["version"] if version is None else version)
