"""As-of lookups at dates that a table gives, such as each patient's own first diagnosis.

For a fixed grid of dates see :mod:`cohortlab.operators.grid`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.joins import per_patient


def nearest_readings(series: DataFrame, dates: DataFrame, names: Sequence[str], lo: int, hi: int,
                     prefer_high: Sequence[str] = (), key: str = "patid", kind: str = "biomarker") -> DataFrame:
    """Nearest reading of each kind to each of a patient's dates, within ``lo <= date - index_date <= hi``.

    ``series`` has (key, kind, date, value) and ``dates`` any number of
    (key, index_date) rows; repeated dates count once, rows without a date not
    at all.  Ties on distance go to the lowest value (the highest for kinds in
    ``prefer_high``), then to the earlier date.  With ``hi = 0`` this is the
    latest reading by the date.  One row per date and kind with a reading:
    ``value``, ``date``, ``datediff``.

    Readings and dates are merged in one order per patient and kind, in which
    each date sees the last reading before it and the first one after it, so
    they are never paired up.  Readings are shuffled once, by patient; only those
    between a patient's first and last date, give or take the window, go on, and
    those of a day are reduced to one.
    """
    high = F.col(kind).isin(list(prefer_high))
    span = dates.groupBy(key).agg(F.date_add(F.min("index_date"), lo).alias("_from"), F.date_add(F.max("index_date"), hi).alias("_to"))
    days = (series.filter(F.col(kind).isin(list(names)) & F.col("date").isNotNull() & F.col("value").isNotNull())
            .join(per_patient(span), key).filter(F.col("date").between(F.col("_from"), F.col("_to")))
            .groupBy(key, kind, "date").agg(F.min("value").alias("_low"), F.max("value").alias("_high"))
            .select(key, kind, F.col("date").alias("_at"), F.lit(None).cast("date").alias("index_date"),
                    F.struct("date", F.when(high, F.col("_high")).otherwise(F.col("_low")).alias("value")).alias("_reading")))
    wanted = (dates.select(key, "index_date").dropna().distinct()
              .withColumn(kind, F.explode(F.array(*[F.lit(n) for n in names])))
              .select(key, kind, F.col("index_date").alias("_at"), "index_date", F.lit(None).cast(days.schema["_reading"].dataType).alias("_reading")))
    is_date = F.col("index_date").isNotNull()
    patient = Window.partitionBy(key, kind)
    forward, backward = patient.orderBy("_at", is_date), patient.orderBy(F.desc("_at"), F.desc(is_date))
    merged = days.unionByName(wanted).withColumns({
        name: F.last("_reading", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        for name, order in (("_before", forward), ("_after", backward))}).filter(is_date)

    def candidate(reading: str) -> F.Column:
        value, diff = F.col(f"{reading}.value"), F.datediff(f"{reading}.date", "index_date")
        return F.when(diff.between(lo, hi), F.struct(
            F.abs(diff).alias("distance"), F.when(high, -value).otherwise(value).alias("tie"), F.col(f"{reading}.date").alias("date"),
            value.alias("value"), diff.alias("datediff")))

    best = F.array_min(F.array(candidate("_before"), candidate("_after")))
    return (merged.withColumn("_best", best).filter(F.col("_best").isNotNull())
            .select(key, "index_date", kind, "_best.value", "_best.date", "_best.datediff"))
