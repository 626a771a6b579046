"""Operators on small hand-built rows, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cohortlab import config as C
from cohortlab.functions.expressions import ckd_epi_2021
from cohortlab.operators.codes import match_exact, match_prefix, select_codelists
from cohortlab.operators.grid import (grid_history, grid_latest, grid_mean_after, grid_nearest, grid_presence, history_columns,
                                      patient_histories)
from cohortlab.operators.sequences import modal_value, state_episodes

D = dt.date


def test_egfr_examples(spark):
    df = spark.createDataFrame([(88.4, False, 60.0), (88.4, True, 60.0), (0.0, True, 60.0), (88.4, None, 60.0)],
                               "cre double, female boolean, age double")
    got = [r[0] for r in df.select(ckd_epi_2021(F.col("cre"), F.col("female"), F.col("age"))).collect()]
    assert round(got[0], 3) == 86.163
    assert round(got[1], 3) == 64.495
    assert got[2] is None and got[3] is None


def test_state_episodes_gaps_and_islands(spark):
    rows = [(1, D(2020, 1, 1), "a"), (1, D(2020, 2, 1), "a"), (1, D(2020, 3, 1), "b"),
            (1, D(2020, 4, 1), "a"), (2, D(2021, 1, 1), "c")]
    df = spark.createDataFrame(rows, "patid long, date date, s string")
    got = sorted(tuple(r) for r in state_episodes(df, "patid", "date", "s").collect())
    assert got == [
        (1, "a", D(2020, 1, 1), D(2020, 2, 1), D(2020, 3, 1), 2),
        (1, "a", D(2020, 4, 1), D(2020, 4, 1), D(2020, 4, 1), 1),
        (1, "b", D(2020, 3, 1), D(2020, 3, 1), D(2020, 4, 1), 1),
        (2, "c", D(2021, 1, 1), D(2021, 1, 1), D(2021, 1, 1), 1),
    ]


def test_modal_value_ties(spark):
    rows = [
        (1, 5, D(2020, 1, 1)), (1, 5, D(2020, 2, 1)), (1, 3, D(2021, 1, 1)),   # 5 is most frequent
        (2, 5, D(2020, 1, 1)), (2, 3, D(2021, 1, 1)),                          # tie -> most recent (3)
        (3, 5, D(2020, 1, 1)), (3, 3, D(2020, 1, 1)),                          # full tie -> NULL
        (4, None, D(2020, 1, 1)), (4, None, D(2020, 2, 1)), (4, 1, D(2020, 3, 1)),  # NULL wins -> NULL
    ]
    df = spark.createDataFrame(rows, "patid long, v int, d date")
    got = {r["patid"]: r["m"] for r in modal_value(df, ["patid"], "v", "d", "m").collect()}
    assert got == {1: 5, 2: 3, 3: None, 4: None}


def test_select_codelists_skips_missing_names(spark):
    codes = spark.createDataFrame(
        [("v1", "efi_a", "medcode", "1", None), ("v1", "efi_b", "medcode", "2", None),
         ("v1", "efi_b", "medcode", "2", None), ("v2", "efi_a", "medcode", "3", None),
         ("v1", "other", "medcode", "4", None)],
        "version string, feature string, system string, code string, category string")
    got = sorted(tuple(r) for r in select_codelists(codes, version="v1", names=["nope"], pattern="efi_.*")
                 .select("feature", "code").collect())
    assert got == [("efi_a", "1"), ("efi_b", "2")]


def test_match_exact_and_prefix(spark):
    events = spark.createDataFrame([(1, 101), (1, 101), (2, 102), (3, None)], "patid long, id long")
    lists = spark.createDataFrame([("101", "x"), ("101", "y"), ("999", "z")], "code string, feature string")
    got = sorted(tuple(r) for r in match_exact(events, "id", lists, ["feature"]).collect())
    assert got == [(1, 101, "x"), (1, 101, "x"), (1, 101, "y"), (1, 101, "y")]

    hes = spark.createDataFrame([(1, "n18.5 "), (2, "N185"), (3, "K41X"), (4, None), (5, "N1")],
                                "patid long, icd string")
    pre = spark.createDataFrame([("N18", "ckd"), ("N18.5", "ckd5"), ("k41", "hernia")],
                                "code string, feature string")
    got = sorted(tuple(r) for r in match_prefix(hes, "icd", pre, ["feature"]).select("patid", "feature").collect())
    brute = sorted((p, f) for p, icd in [(1, "n18.5 "), (2, "N185"), (3, "K41X"), (4, None), (5, "N1")]
                   for c, f in [("N18", "ckd"), ("N18.5", "ckd5"), ("k41", "hernia")]
                   if icd is not None and icd.upper().startswith(c.upper()))
    assert got == brute


def _random_events(seed: int, n: int):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        pid = rnd.randint(1, 6)
        d = D(2018, 1, 1) + dt.timedelta(days=rnd.randint(0, 2500))
        v = rnd.choice([None, rnd.randint(1, 20) * 1.0])
        out.append((pid, d, v))
    return out


def test_grid_history_matches_brute_force(spark):
    rows = _random_events(1, 300) + [(7, None, 1.0)]
    grid = C.GRID_11
    df = spark.createDataFrame(rows, "patid long, date date, v double")
    got = {(r["patid"], r["index_date"]): tuple(r)[2:] for r in grid_history(df, ["patid"], "date", grid).collect()}
    want = {}
    for pid in {p for p, d, _ in rows if d is not None}:
        ds = [d for p, d, _ in rows if p == pid and d is not None]
        for g in grid:
            pre = [d for d in ds if d <= g]
            post = [d for d in ds if d > g]
            want[(pid, g)] = (min(pre) if pre else None, max(pre) if pre else None, int(bool(pre)),
                              min(post) if post else None)
    assert got == want


def test_grid_presence_matches_brute_force(spark):
    rnd = random.Random(3)
    kinds = ["egfr", "acr", "other"]
    rows = [(p, d, rnd.choice(kinds)) for p, d, _ in _random_events(3, 300)]
    rows += [(8, None, "egfr"), (9, D(2019, 3, 8), "other"),            # NULL date; a kind never flagged
             (10, D(2017, 3, 1), "egfr"), (10, D(2019, 3, 8), "acr")]   # on both window edges
    df = spark.createDataFrame(rows, "patid long, date date, kind string")
    grid, lo, hi = C.GRID_11, -730, 7
    k = F.col("kind")
    out = grid_presence(df, ["patid"], "date", {"has_egfr": k == "egfr", "has_acr": k == "acr"}, grid, lo, hi)
    got = {(r["patid"], r["index_date"]): (r["has_egfr"], r["has_acr"]) for r in out.collect()}
    want = {}
    for pid in {p for p, _, _ in rows}:
        for g in grid:
            inwin = [kd for p, d, kd in rows if p == pid and d is not None and lo <= (d - g).days <= hi]
            e, a = "egfr" in inwin, "acr" in inwin
            if e or a:
                want[(pid, g)] = (e, a)
    assert got == want
    assert want[(10, D(2019, 3, 1))] == (True, True)


def test_grid_nearest_ties_and_window(spark):
    g = D(2020, 1, 1)
    rows = [(1, D(2019, 12, 28), 5.0), (1, D(2020, 1, 5), 3.0),   # both 4 days away -> lower value 3.0
            (2, D(2019, 12, 30), 7.0), (2, D(2020, 1, 3), 7.0),   # same value -> earlier date
            (3, D(2020, 1, 9), 1.0),                              # 8 days after: outside [-730, 7]
            (4, D(2018, 1, 2), 2.0)]                              # 729 days before: inside
    df = spark.createDataFrame(rows, "patid long, date date, value double")
    got = {r["patid"]: (r["value"], r["date"], r["datediff"])
           for r in grid_nearest(df, ["patid"], "date", "value", [g], -730, 7).collect()}
    assert got == {1: (3.0, D(2020, 1, 5), 4), 2: (7.0, D(2019, 12, 30), -2), 4: (2.0, D(2018, 1, 2), -729)}
    high = {r["patid"]: r["value"] for r in grid_nearest(df, ["patid"], "date", "value", [g], -730, 7,
                                                          prefer_high=F.lit(True)).collect()}
    assert high[1] == 5.0


def test_grid_latest_and_mean_after(spark):
    rows = _random_events(2, 200)
    grid = [D(2019, 3, 1), D(2021, 3, 1)]
    df = spark.createDataFrame(rows, "patid long, date date, v double")
    daily = df.groupBy("patid", "date").agg(F.max("v").alias("v"))
    got = {(r["patid"], r["index_date"]): (r["date"], r["v"])
           for r in grid_latest(daily, ["patid"], "date", ["v"], grid, -365, 0).collect()}
    best = {}
    for p, d, v in rows:
        best.setdefault((p, d), []).append(v)
    want = {}
    for (p, d), vs in best.items():
        vmax = max((x for x in vs if x is not None), default=None)
        for g in grid:
            if -365 <= (d - g).days <= 0 and ((p, g) not in want or want[(p, g)][0] < d):
                want[(p, g)] = (d, vmax)
    assert got == want

    mean = {(r["patid"], r["index_date"]): round(r["m"], 9)
            for r in grid_mean_after(df, ["patid"], "date", "v", grid, "m").collect()}
    want_mean = {}
    for g in grid:
        for p in {p for p, _, _ in rows}:
            vs = [v for q, d, v in rows if q == p and d >= g and v is not None]
            if vs:
                want_mean[(p, g)] = round(sum(vs) / len(vs), 9)
    assert mean == want_mean


def test_histories_in_one_row_equal_those_per_date(spark):
    grid = [dt.date(2020, 1, 1), dt.date(2021, 1, 1), dt.date(2022, 1, 1)]
    day = lambda *d: dt.date(*d)
    events = spark.createDataFrame(
        [(1, "a", day(2020, 1, 1)), (1, "a", day(2021, 6, 1)), (1, "a", day(2021, 6, 1)), (1, "b", day(2023, 1, 1)), (1, "other", day(2019, 1, 1)),
         (2, "b", None), (2, None, day(2020, 5, 5)), (3, "b", day(2019, 12, 31)), (3, "b", day(2022, 1, 2))], "patid long, kind string, date date")
    names = ["a", "b", "never"]
    rows = spark.createDataFrame([(p, k, g) for p in (1, 2, 3, 4) for k, g in enumerate(grid)], "patid long, place int, index_date date")
    got = {(r["patid"], r["index_date"]): r for r in rows.join(patient_histories(events, "kind", names, "date", grid, "own"), "patid", "left")
           .select("patid", "index_date", *history_columns("own", names, "place")).collect()}
    assert len(got) == 12
    expected = {(r["patid"], r["index_date"], r["kind"]): r for r in grid_history(events, ["patid", "kind"], "date", grid).collect()}
    for (patient, date), row in got.items():
        for name in names:
            own = expected.get((patient, date, name))
            assert row[f"pre_index_date_{name}"] == (own["pre_index_date_flag"] if own else 0)
            for column, measure in (("pre_index_date_earliest_", "pre_index_date_earliest"), ("pre_index_date_latest_", "pre_index_date_latest"),
                                    ("post_index_date_first_", "post_index_date_first")):
                assert row[column + name] == (own[measure] if own else None), (patient, date, name, measure)
