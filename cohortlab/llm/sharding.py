"""Shuffle documents into shards of equal row counts, with a place that can be computed from the row number."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.frames import running_totals
from cohortlab.llm.permutation import permute, restore

ROWS_PER_BUCKET = 50_000


def shard_and_slot(row_numbers: np.ndarray, rows: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard and the slot in it of each global row number."""
    place = permute(row_numbers, rows, seed)
    return place % shards, place // shards


def row_at(shard: np.ndarray, slot: np.ndarray, rows: int, shards: int, seed: int) -> np.ndarray:
    """The global row number that lies in a slot of a shard; the inverse of `shard_and_slot`."""
    return restore(np.asarray(slot) * shards + np.asarray(shard), rows, seed)


def shuffle_into_shards(rows: DataFrame, row_id: str, shards: int, seed: int = 0) -> DataFrame:
    """Add `row_number`, `shard` and `slot` to every row.

    Row numbers run from 0 without gaps, in a fixed order of `row_id`, so a
    rerun gives every row the same place. The places of a shard are gapless
    from 0 and shard sizes differ by one row at most. Rows with the same
    `row_id`, null included, get numbers of their own, in the order of their
    other columns (maps aside, which have no order). An empty table gives an
    empty result.
    """
    total = rows.count()
    others = [c for c, kind in rows.dtypes if c != row_id and "map<" not in kind]
    numbered = running_totals(rows.withColumn("one_row", F.lit(1).cast("long")), [], row_id, "one_row",
                              max(1, total // ROWS_PER_BUCKET), others).drop("one_row")

    @F.pandas_udf("shard int, slot long")
    def place(numbers: pd.Series) -> pd.DataFrame:
        shard, slot = shard_and_slot(numbers.to_numpy(), total, shards, seed)
        return pd.DataFrame({"shard": shard.astype("int32"), "slot": slot})

    return (numbered.withColumnRenamed("before", "row_number").withColumn("place", place("row_number"))
            .withColumns({"shard": F.col("place.shard"), "slot": F.col("place.slot")}).drop("place"))
