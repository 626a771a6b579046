"""Properties: results do not depend on row order or partitioning, and a grid of
index dates gives the same rows as one date at a time."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cohortlab import config as C
from cohortlab.operators.grid import grid_history, grid_latest, grid_nearest, grid_presence
from cohortlab.operators.sequences import modal_value, state_episodes

D = dt.date


def _series(seed: int, n: int):
    """Random daily readings: at most one per patient and day, a few heavy patients."""
    rnd = random.Random(seed)
    seen, out = set(), []
    while len(out) < n:
        pid = rnd.choice([1, 1, 1, 1, 2, 3, 4, 5])
        d = D(2017, 1, 1) + dt.timedelta(days=rnd.randint(0, 2800))
        if (pid, d) in seen:
            continue
        seen.add((pid, d))
        out.append((pid, d, rnd.choice([10.0, 25.0, 40.0, 50.0, 70.0, 95.0])))
    return out


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _shuffled(spark, rows, schema, seed: int, parts: int):
    rows = list(rows)
    random.Random(seed).shuffle(rows)
    return spark.createDataFrame(rows, schema).repartition(parts)


def test_modal_value_does_not_depend_on_partitioning(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(1, 30), rnd.choice([1, 2, 3, None]),
             rnd.choice([None, D(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 50))])) for _ in range(600)]
    schema = "patid long, cat int, obsdate date"
    base = _rows(modal_value(spark.createDataFrame(rows, schema).coalesce(1), ["patid"], "cat", "obsdate", "v"))
    for seed, parts in ((1, 4), (2, 13)):
        assert _rows(modal_value(_shuffled(spark, rows, schema, seed, parts), ["patid"], "cat", "obsdate", "v")) == base


def test_grid_equals_union_of_single_dates(spark):
    rows = _series(21, 300)
    df = spark.createDataFrame(rows, "patid long, date date, value double").repartition(5)
    grid = C.GRID_17
    lo, hi = C.BASELINE_WINDOW
    ops = [
        lambda g: grid_history(df, ["patid"], "date", g),
        lambda g: grid_nearest(df, ["patid"], "date", "value", g, lo, hi),
        lambda g: grid_latest(df, ["patid"], "date", ["value"], g, -1826, 7),
        lambda g: grid_presence(df, ["patid"], "date", {"high": F.col("value") >= 60,
                                                        "low": F.col("value") < 15}, g, lo, hi),
    ]
    for op in ops:
        whole = _rows(op(grid))
        one_by_one = sorted(r for g in grid for r in _rows(op([g])))
        assert whole == one_by_one


def test_state_episodes_single_key_heavy(spark):
    # One key holding most rows still yields runs that cover every row exactly once.
    rows = [(1, D(2000, 1, 1) + dt.timedelta(days=i), "a" if (i // 7) % 2 else "b") for i in range(3000)]
    rows += [(2, D(2010, 5, 5), "a")]
    df = spark.createDataFrame(rows, "patid long, date date, state string").repartition(8)
    out = state_episodes(df, "patid", "date", "state").collect()
    assert sum(r["test_count"] for r in out) == len(rows)
    heavy = [r for r in out if r["patid"] == 1]
    assert len(heavy) == 3000 // 7 + 1 and all(r["test_count"] <= 7 for r in heavy)
