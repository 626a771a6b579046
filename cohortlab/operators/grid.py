"""As-of aggregates against a small grid of index dates.

A cohort is described at every index date of a grid (11 or 17 dates).
Joining each event to each date would multiply the events by the grid size
before any reduction.  Instead these operators keep the grid as literals and
compute, in **one** hash aggregate per group, one conditional aggregate per
index date (``max(when(date <= d, date))`` and the like).  Spark combines
those map-side, so each group is shuffled once as a single partial row, and
the per-date results are expanded with ``inline`` afterwards.  The number of
aggregate expressions grows with the grid, never with the data.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.expressions import date_lit


def _inline_grid(agg: DataFrame, keys: Sequence[str], structs: list[Column],
                 keep_if: str | None = None) -> DataFrame:
    out = agg.select(*keys, F.inline(F.array(*structs)))
    if keep_if is not None:
        out = out.filter(F.col(keep_if))
        out = out.drop(keep_if)
    return out


def _around_dates(events: DataFrame, keys: Sequence[str], date_col: str, grid: Sequence[_dt.date]) -> DataFrame:
    """Per group the first event and, for each index date i, the last one by then (`_pre{i}`) and the next one (`_post{i}`)."""
    d = F.col(date_col)
    aggs = [F.min(d).alias("_first")]
    for i, g in enumerate(grid):
        aggs.append(F.max(F.when(d <= date_lit(g), d)).alias(f"_pre{i}"))
        aggs.append(F.min(F.when(d > date_lit(g), d)).alias(f"_post{i}"))
    return events.filter(d.isNotNull()).groupBy(*keys).agg(*aggs)


def patient_histories(events: DataFrame, kind: str, names: Sequence[str], date_col: str, grid: Sequence[_dt.date],
                      out: str, key: str = "patid") -> DataFrame:
    """What :func:`grid_history` gives for all kinds of events, as one short row per patient: key and ``out``.

    ``out`` is an array with an entry for each of ``names``, NULL without an
    event: `first`, the date of the first one, and `latest` and `next`, arrays
    with the last one by each index date and the first one after it.  Joined by
    patient, it spares a wide table with many rows per patient its shuffles; see
    :func:`history_columns`.
    """
    at_dates = lambda prefix: F.array(*[F.col(f"_{prefix}{i}") for i in range(len(grid))])
    entry = F.struct(F.col("_first").alias("first"), at_dates("pre").alias("latest"), at_dates("post").alias("next"))
    by_name = (_around_dates(events.filter(F.col(kind).isin(list(names))), [key, kind], date_col, grid)
               .groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(kind, entry))).alias("_by_name")))
    return by_name.select(key, F.array(*[F.col("_by_name")[n] for n in names]).alias(out))


def history_columns(histories: str, names: Sequence[str], place: str, with_flag: bool = True, index_col: str = "index_date") -> list[Column]:
    """One column per name and measure from :func:`patient_histories`, on a row whose index date is number ``place`` of the grid."""
    columns = []
    for k, name in enumerate(names):
        own = F.col(histories)[k]
        latest = own["latest"][F.col(place)]
        columns += [F.when(own["first"] <= F.col(index_col), own["first"]).alias(f"pre_index_date_earliest_{name}"),
                    latest.alias(f"pre_index_date_latest_{name}")]
        if with_flag:
            columns.append(latest.isNotNull().cast("int").alias(f"pre_index_date_{name}"))
        columns.append(own["next"][F.col(place)].alias(f"post_index_date_first_{name}"))
    return columns


def grid_history(events: DataFrame, keys: Sequence[str], date_col: str, grid: Sequence[_dt.date],
                 with_flag: bool = True, index_col: str = "index_date") -> DataFrame:
    """Earliest and latest event on or before each index date, and first after.

    One row per group of ``keys`` (that has any event) and grid date, with
    ``pre_index_date_earliest``, ``pre_index_date_latest``, optionally
    ``pre_index_date_flag`` (0/1, never NULL) and ``post_index_date_first``.
    """
    agg = _around_dates(events, keys, date_col, grid)
    structs = []
    for i, g in enumerate(grid):
        fields = [
            date_lit(g).alias(index_col),
            F.when(F.col("_first") <= date_lit(g), F.col("_first")).alias("pre_index_date_earliest"),
            F.col(f"_pre{i}").alias("pre_index_date_latest"),
        ]
        if with_flag:
            fields.append(F.col(f"_pre{i}").isNotNull().cast("int").alias("pre_index_date_flag"))
        fields.append(F.col(f"_post{i}").alias("post_index_date_first"))
        structs.append(F.struct(*fields))
    return _inline_grid(agg, keys, structs)


def grid_nearest(series: DataFrame, keys: Sequence[str], date_col: str, value_col: str,
                 grid: Sequence[_dt.date], lo: int, hi: int, prefer_high: Column | None = None,
                 index_col: str = "index_date") -> DataFrame:
    """Nearest reading to each index date within ``lo <= date - index <= hi``.

    Ties on distance go to the lowest value (highest where ``prefer_high`` is
    true), then to the earlier date.  One row per group and index date with a
    reading: ``value``, ``date``, ``datediff``.
    """
    d, v = F.col(date_col), F.col(value_col)
    tie = v if prefer_high is None else F.when(prefer_high, -v).otherwise(v)
    aggs = []
    for i, g in enumerate(grid):
        diff = F.datediff(d, date_lit(g))
        pick = F.struct(F.abs(diff).alias("dist"), tie.alias("tie"), d.alias("date"), v.alias("value"),
                        diff.alias("datediff"))
        aggs.append(F.min(F.when(diff.between(lo, hi), pick)).alias(f"_n{i}"))
    # Most readings of a long history are near no index date; they would only be sorted and compared in vain.
    near = d.between(F.date_add(date_lit(min(grid)), lo), F.date_add(date_lit(max(grid)), hi))
    agg = series.filter(near & v.isNotNull()).groupBy(*keys).agg(*aggs)
    structs = [F.struct(date_lit(g).alias(index_col), F.col(f"_n{i}.value").alias("value"),
                        F.col(f"_n{i}.date").alias("date"), F.col(f"_n{i}.datediff").alias("datediff"),
                        F.col(f"_n{i}").isNotNull().alias("_has"))
               for i, g in enumerate(grid)]
    return _inline_grid(agg, keys, structs, keep_if="_has")


def grid_mean_after(series: DataFrame, keys: Sequence[str], date_col: str, value_col: str,
                    grid: Sequence[_dt.date], out_col: str, index_col: str = "index_date") -> DataFrame:
    """Mean of values dated on or after each index date (no upper limit)."""
    d, v = F.col(date_col), F.col(value_col)
    aggs = []
    for i, g in enumerate(grid):
        on = (d >= date_lit(g)) & v.isNotNull()
        aggs.append(F.sum(F.when(on, v)).alias(f"_s{i}"))
        aggs.append(F.count(F.when(on, F.lit(1))).alias(f"_c{i}"))
    agg = series.groupBy(*keys).agg(*aggs)
    structs = [F.struct(date_lit(g).alias(index_col),
                        (F.col(f"_s{i}") / F.col(f"_c{i}")).alias(out_col),
                        (F.col(f"_c{i}") > 0).alias("_has"))
               for i, g in enumerate(grid)]
    return _inline_grid(agg, keys, structs, keep_if="_has")


def grid_latest(rows: DataFrame, keys: Sequence[str], date_col: str, payload: Sequence[str],
                grid: Sequence[_dt.date], lo: int | None, hi: int | None,
                index_col: str = "index_date") -> DataFrame:
    """The latest row with ``lo <= date - index <= hi`` per group and index date.

    ``rows`` must hold at most one row per group and date (aggregate first);
    the payload columns of that row are returned.  ``None`` leaves a side open.
    """
    d = F.col(date_col)
    aggs = []
    for i, g in enumerate(grid):
        diff = F.datediff(d, date_lit(g))
        cond = d.isNotNull()
        if lo is not None:
            cond = cond & (diff >= lo)
        if hi is not None:
            cond = cond & (diff <= hi)
        pick = F.struct(d.alias("_date"), *[F.col(c) for c in payload])
        aggs.append(F.max(F.when(cond, pick)).alias(f"_l{i}"))
    agg = rows.groupBy(*keys).agg(*aggs)
    structs = [F.struct(date_lit(g).alias(index_col), F.col(f"_l{i}._date").alias(date_col),
                        *[F.col(f"_l{i}.{c}").alias(c) for c in payload],
                        F.col(f"_l{i}").isNotNull().alias("_has"))
               for i, g in enumerate(grid)]
    return _inline_grid(agg, keys, structs, keep_if="_has")


def explode_grid(df: DataFrame, grid: Sequence[_dt.date], index_col: str = "index_date") -> DataFrame:
    """Every row once per grid date (a generator, not a join)."""
    return df.withColumn(index_col, F.explode(F.array(*[date_lit(g) for g in grid])))


def grid_presence(rows: DataFrame, keys: Sequence[str], date_col: str, flags: dict[str, Column],
                  grid: Sequence[_dt.date], lo: int, hi: int, index_col: str = "index_date") -> DataFrame:
    """Whether each flagged kind of row occurs within ``lo <= date - index <= hi``.

    One row per group and index date where any flag holds, with a boolean column
    per flag; see :func:`presence_by_date`.
    """
    agg = presence_by_date(rows, keys, date_col, flags, grid, lo, hi)
    structs = [F.struct(date_lit(g).alias(index_col), *[F.col(name)[i].alias(name) for name in flags],
                        F.greatest(*[F.col(name)[i] for name in flags], F.lit(False)).alias("_has"))
               for i, g in enumerate(grid)]
    return _inline_grid(agg, keys, structs, keep_if="_has")


def presence_by_date(rows: DataFrame, keys: Sequence[str], date_col: str, flags: dict[str, Column],
                     grid: Sequence[_dt.date], lo: int, hi: int) -> DataFrame:
    """Whether each flagged kind of row occurs within ``lo <= date - index <= hi``: one row per group, an array by date per flag.

    ``flags`` maps an output name to a row predicate.  One integer hash
    aggregate (one ``max`` per flag and date, combined map-side) does it all.
    """
    d = F.col(date_col)
    aggs = []
    for i, g in enumerate(grid):
        inwin = d.isNotNull() & F.datediff(d, date_lit(g)).between(lo, hi)
        aggs += [F.max(F.when(inwin & pred, F.lit(1))).alias(f"_{name}{i}") for name, pred in flags.items()]
    found = lambda name: F.array(*[F.col(f"_{name}{i}").isNotNull() for i in range(len(grid))])
    return rows.groupBy(*keys).agg(*aggs).select(*keys, *[found(name).alias(name) for name in flags])
