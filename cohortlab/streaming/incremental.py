"""Incremental clean biomarker series over a stream of observation rows.

Observation rows arrive as files, in entry-date order, including rows entered
years after the test.  Each micro-batch is matched to the biomarker
codelists, unit-harmonised and filtered exactly as the batch job does, and
reduced to additive partial aggregates ``(patid, biomarker, date) -> (sum,
count)``.  Those partials are written once per batch id, so a batch replayed
after a restart finds its own earlier output and writes nothing twice; the
stream's checkpoint makes Spark resume after the last completed batch.

The stored series holds these sums and counts per day, in buckets by patient.
When the files that have arrived are processed, the partials of all new batches
are added to the buckets of their patients at once, so that many small batches
don't rewrite the series many times.  The table remembers the last batch in it:
none is added twice, and partials that a stopped run left behind are added by
the next one.  A late row therefore updates the mean of its day, and any order or
batch split of the same rows gives the same series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import config as C
from cohortlab.operators.codes import match_exact, select_codelists
from cohortlab.operators.followup import within_follow_up
from cohortlab.plans.biomarkers import apply_limits, harmonise_units
from cohortlab.sources.buckets import BucketedTable
from cohortlab.sources.schemas import SCHEMAS
from cohortlab.sources.store import Store

KEYS = ["patid", "biomarker", "date"]
PARTIALS = "patid bigint, biomarker string, date date, value_sum double, value_count bigint"


def batch_partials(batch: DataFrame, lists: DataFrame, limits: DataFrame | None = None,
                   units: DataFrame | None = None) -> DataFrame:
    """Sum and count of clean values per patient, biomarker and day of one batch."""
    obs = batch.select("patid", "obsdate", "medcodeid", "testvalue", "numunitid").filter(
        F.col("testvalue").isNotNull() & F.col("obsdate").isNotNull())
    raw = match_exact(obs, "medcodeid", lists, ["biomarker"])
    cleaned = apply_limits(harmonise_units(raw), limits, units)
    return cleaned.groupBy("patid", "biomarker", F.col("obsdate").alias("date")).agg(
        F.sum("testvalue").alias("value_sum"), F.count(F.lit(1)).alias("value_count"))


class IncrementalSeries:
    """Keeps the clean daily series of a stream of observation files up to date."""

    def __init__(self, spark: SparkSession, store: Store, codes: DataFrame, name: str = "incremental_series", buckets: int = 64):
        self.spark = spark
        self.store = store
        self.name = name
        self.buckets = buckets
        self.table = BucketedTable(store, f"{name}_days", "patid")
        lists = (select_codelists(codes, names=C.BIOMARKERS, systems=["medcode"])
                 .select("code", F.col("feature").alias("biomarker")).distinct())
        self.lists = lists

    @property
    def checkpoint(self) -> str:
        return f"{self.store.root}/{self.name}/_stream_checkpoint"

    def _partials(self, batch_id: int) -> dict | None:
        return self.store.committed(f"{self.name}_partials", f"batch-{batch_id:012d}")

    def _keep_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._partials(batch_id) is None:
            self.store.write(f"{self.name}_partials", f"batch-{batch_id:012d}", batch_partials(batch, self.lists))

    def _add_batches(self) -> None:
        """Add the partials of every batch that is not in the stored series yet."""
        last, folders = self.table.version(), []
        while (record := self._partials(last + 1)) is not None:
            folders.append(record["path"])
            last += 1
        if not folders:
            return
        days = self.spark.read.schema(PARTIALS).parquet(*folders)
        summed = lambda rows: rows.groupBy(*KEYS).agg(F.sum("value_sum").alias("value_sum"), F.sum("value_count").alias("value_count"))
        if self.table.exists():
            self.table.change(days, lambda current, new: summed(current.unionByName(new)), last)
        else:
            self.table.create(summed(days), self.buckets, last)

    def run(self, source_dir: str, files_per_batch: int = 1) -> None:
        """Process every file not yet processed, one or more files per batch, and bring the stored series up to date."""
        stream = (self.spark.readStream.schema(SCHEMAS["observation"])
                  .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
        query = (stream.writeStream.foreachBatch(self._keep_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        self._add_batches()

    def series(self, valid_dates: DataFrame) -> DataFrame:
        """The clean series: the mean of each day inside follow-up."""
        if not self.table.exists():
            return self.spark.createDataFrame([], "patid bigint, biomarker string, date date, testvalue double")
        daily = self.table.read().select(*KEYS, (F.col("value_sum") / F.col("value_count")).alias("testvalue"))
        return within_follow_up(daily, valid_dates, "date", "gp").select(*KEYS, "testvalue")
