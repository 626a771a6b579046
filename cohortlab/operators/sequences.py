"""Per-patient sequence operators: episodes of equal state, merged periods and modal values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def state_episodes(series: DataFrame, key: str, date_col: str, state_col: str) -> DataFrame:
    """Merge each key's consecutive rows of equal state into episodes.

    ``series`` has at most one row per key and date.  A change of state starts
    a new episode (gaps and islands: a ``lag`` change flag and a running sum
    give the episode number).  One row per episode with ``first_test_date``,
    ``last_test_date``, ``test_count`` and ``maximum_date``, the date of the
    next row after the episode or its own last date if there is none.

    The window and the aggregate share the ``key`` partitioning, so the series
    is shuffled once.  Because the series holds at most one row per key and
    day, one key's rows are bounded by the days in a lifetime (tens of
    thousands), however skewed the raw records behind them are.
    """
    w = Window.partitionBy(key).orderBy(date_col)
    d, s = F.col(date_col), F.col(state_col)
    marked = (series
              .withColumn("_prev", F.lag(s).over(w))
              .withColumn("_next", F.lead(d).over(w))
              .withColumn("_brk", F.when(F.col("_prev").isNull() | (F.col("_prev") != s), 1).otherwise(0))
              .withColumn("_ep", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    agg = marked.groupBy(key, "_ep").agg(
        F.min(s).alias(state_col),
        F.min(d).alias("first_test_date"),
        F.max(d).alias("last_test_date"),
        F.count(F.lit(1)).alias("test_count"),
        F.max(F.struct(d.alias("d"), F.col("_next").alias("n"))).alias("_last"),
    )
    return agg.select(
        key, state_col, "first_test_date", "last_test_date",
        F.coalesce(F.col("_last.n"), F.col("last_test_date")).alias("maximum_date"),
        "test_count",
    )


def merged_periods(rows: DataFrame, keys: Sequence[str], start_col: str, end_col: str, grace: int) -> DataFrame:
    """Merge the date ranges of each key into unbroken periods.

    A range runs from ``start_col`` to ``end_col``, both included; ranges may
    touch, overlap or lie within each other.  A period ends where more than
    ``grace`` days in a row are in no range.  One row per period with
    ``period_start``, ``period_end``, the number of ``ranges`` and
    ``covered_days``, in which a day counts once.  Ranges without a start or end
    are left out.

    The running maximum of the ends says how far the earlier ranges of a key
    reach, whichever of them is the longest.
    """
    start, end = F.col(start_col), F.col(end_col)
    order = Window.partitionBy(*keys).orderBy(start, end)
    reach = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = (rows.filter(start.isNotNull() & end.isNotNull()).withColumn("_reach", reach)
              .withColumn("_new", F.when(F.datediff(start, "_reach") <= grace + 1, 0).otherwise(1))
              .withColumn("_period", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    fresh = F.datediff(end, F.greatest(F.date_sub(start, 1), F.col("_reach")))
    return marked.groupBy(*keys, "_period").agg(
        F.min(start).alias("period_start"), F.max(end).alias("period_end"), F.count(F.lit(1)).alias("ranges"),
        F.sum(F.greatest(fresh, F.lit(0))).cast("int").alias("covered_days")).drop("_period")


def modal_value(rows: DataFrame, keys: Sequence[str], value_col: str, date_col: str,
                out_col: str) -> DataFrame:
    """Most frequent value per group; ties go to the most recent, a further tie to NULL.

    NULL values are candidates and a NULL winner gives NULL; NULL dates rank
    lowest.  The count, the latest date and the smallest and largest value of
    the top (count, latest) pair come from one aggregate, so a tie is detected
    without ranking: the winner is unique exactly when smallest = largest.
    Values must be integers (coded categories).
    """
    sentinel_value = F.lit(-(2 ** 62))
    sentinel_date = F.lit("0001-01-01").cast("date")
    v = F.coalesce(F.col(value_col).cast("bigint"), sentinel_value)
    counted = (rows.select(*keys, v.alias("_v"), F.col(date_col).alias("_d"))
               .groupBy(*keys, "_v")
               .agg(F.count(F.lit(1)).alias("_n"), F.coalesce(F.max("_d"), sentinel_date).alias("_latest")))
    top = counted.groupBy(*keys).agg(
        F.max(F.struct("_n", "_latest", "_v")).alias("_hi"),
        F.max(F.struct("_n", "_latest", (-F.col("_v")).alias("_neg"))).alias("_lo"),
    )
    winner = F.when((F.col("_hi._v") == -F.col("_lo._neg")) & (F.col("_hi._v") != sentinel_value),
                    F.col("_hi._v"))
    return top.select(*keys, winner.cast("int").alias(out_col))
