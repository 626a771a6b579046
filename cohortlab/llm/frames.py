"""Spark helpers shared by the corpus operators: stored intermediates, hot-key splitting and running totals."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a corpus folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a session without one gets a private folder, for local use only."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir()


def stored(frame: DataFrame) -> DataFrame:
    """Write the frame as Parquet to a new table in the shared folder and read it back.

    A lost executor then costs a reread, not a recomputation, and later joins
    know the table's real size.
    """
    path = f"{shared_folder(frame.sparkSession)}/corpus-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def split_buckets(rows: DataFrame, keys: Sequence[str], row_id: str, block: int) -> DataFrame:
    """Deal the rows of each bucket into tasks of at most about two blocks, so that every pair meets in one task.

    A bucket of n rows is cut into c = ceil(n / block) parts by a hash of
    `row_id`. Task (part_i, part_j) holds the two parts, and `part` says which
    of them a row is from; within a task with part_i < part_j only rows of
    different parts are to be compared. Rows of ordinary buckets are in one
    task, those of a hot one in c. Buckets of a single row have no pairs and
    are left out.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("bucket_rows")).filter("bucket_rows > 1")
    parts = F.ceil(F.col("bucket_rows") / block).cast("int")
    dealt = (rows.join(sizes, list(keys))
             .withColumn("parts", parts)
             .withColumn("part", F.pmod(F.xxhash64(row_id), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    return (dealt.withColumn("part_i", F.least("part", "other")).withColumn("part_j", F.greatest("part", "other"))
            .drop("bucket_rows", "parts", "other"))


def whole_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by `keys`: each holds one or more groups, never a part of one."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.num_rows - 1
        cut = last
        tail = [batch.column(k)[last] for k in keys]
        # The last group may go on in the next batch; find where it starts.
        low, high = 0, last
        while low < high:
            cut = (low + high) // 2
            if all(batch.column(k)[cut] == v for k, v in zip(keys, tail)):
                high = cut
            else:
                low = cut + 1
        cut = low
        if held and (cut or any(held[-1].column(k)[held[-1].num_rows - 1] != v for k, v in zip(keys, tail))):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def running_totals(rows: DataFrame, group: Sequence[str], row_id: str, amount: str, buckets: int,
                   ties: Sequence[str] = ()) -> DataFrame:
    """Add `before`: the sum of `amount` over the group's rows that come earlier in a fixed order.

    The order is by a hash bucket of `row_id`, then by `row_id`. Totals per
    bucket are summed first, so that a group of any size is spread over
    `buckets` tasks and only one small row per bucket meets in one place. Rows
    that share `row_id` are ordered by `amount`, then by the columns `ties`.
    Group columns hold no nulls.
    """
    dealt = rows.withColumn("total_bucket", F.pmod(F.xxhash64(row_id), F.lit(buckets)).cast("int"))
    sums = dealt.groupBy(*group, "total_bucket").agg(F.sum(amount).alias("bucket_sum"))
    by_bucket = Window.partitionBy(*group).orderBy("total_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*group, "total_bucket", F.coalesce(F.sum("bucket_sum").over(by_bucket), F.lit(0)).alias("bucket_start"))
    within = Window.partitionBy(*group, "total_bucket").orderBy(row_id, amount, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("before", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(starts, [*group, "total_bucket"])
            .withColumn("before", F.col("before") + F.col("bucket_start"))
            .drop("total_bucket", "bucket_start"))
