"""As-of lookups, treatment periods, Cox regression, hidden counts and extract changes against direct computations."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from cohortlab.operators.asof import nearest_readings
from cohortlab.operators.sequences import merged_periods
from cohortlab.plans import disclosure as DC
from cohortlab.plans import hazard as HZ
from cohortlab.plans import outcomes as O
from cohortlab.sources.changes import changed_rows

START = dt.date(2020, 1, 1)
day = lambda n: None if n is None else START + dt.timedelta(days=n)


def test_nearest_readings_to_own_dates(spark):
    pick = random.Random(1)
    series = [(pick.randrange(6), pick.choice(["egfr", "sbp", "other"]), pick.choice([None, *range(60)]), pick.choice([None, 1.0, 2.0, 3.0]))
              for _ in range(400)]
    dates = [(pick.randrange(8), pick.choice([None, *range(60)])) for _ in range(60)]
    found = nearest_readings(spark.createDataFrame([(p, b, day(d), v) for p, b, d, v in series], "patid long, biomarker string, date date, value double"),
                             spark.createDataFrame([(p, day(d)) for p, d in dates], "patid long, index_date date"), ["egfr", "sbp"], -9, 3, ["egfr"])
    expected = set()
    for patid, index in {d for d in dates if d[1] is not None}:
        for name in ("egfr", "sbp"):
            near = [(abs(d - index), -v if name == "egfr" else v, d, v) for p, b, d, v in series
                    if (p, b) == (patid, name) and None not in (d, v) and -9 <= d - index <= 3]
            if near:
                _, _, d, v = min(near)
                expected.add((patid, day(index), name, v, day(d), d - index))
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)


def test_periods_of_nested_and_touching_ranges(spark):
    ranges = [(1, 0, 100), (1, 5, 10), (1, 104, 110), (1, 115, 115), (2, 0, 3), (2, 4, 6), (2, 0, 3), (3, None, 5), (3, 7, 7)]
    frame = spark.createDataFrame([(k, day(a), day(b)) for k, a, b in ranges], "k long, a date, b date")
    rows = sorted(tuple(r) for r in merged_periods(frame, ["k"], "a", "b", 3).collect())
    assert rows == [(1, day(0), day(110), 3, 108), (1, day(115), day(115), 1, 1), (2, day(0), day(6), 3, 7), (3, day(7), day(7), 1, 1)]


def test_cox_regression_equals_a_direct_solution(spark):
    rng = np.random.default_rng(2)
    x = np.stack([rng.normal(60, 9, 300), rng.integers(0, 2, 300)], axis=1)
    time = np.ceil(rng.exponential(200 / np.exp(0.03 * (x[:, 0] - 60) + 0.7 * x[:, 1]))).astype(int)
    event, time = time <= 300, np.minimum(time, 300)
    rows = spark.createDataFrame([(int(t), bool(e), float(a), int(b)) for t, e, (a, b) in zip(time, event, x)], "day int, event boolean, age double, male int")

    def slope(beta):  # of the partial likelihood, patient by patient
        total, curve = np.zeros(2), np.zeros((2, 2))
        for i in np.flatnonzero(event):
            risk = x[time >= time[i]] - [60, 0]
            w = np.exp(risk @ beta)
            mean = w @ risk / w.sum()
            total += x[i] - [60, 0] - mean
            curve += (risk * w[:, None]).T @ risk / w.sum() - np.outer(mean, mean)
        return total, curve
    beta = np.zeros(2)
    for _ in range(20):
        total, curve = slope(beta)
        beta = beta + np.linalg.solve(curve, total)
    fit = HZ.cox_regression(rows, ["age", "male"])
    assert (fit.patients, fit.events) == (300, event.sum())
    assert fit.coefficients == pytest.approx(beta, rel=1e-8)
    assert fit.errors == pytest.approx(np.sqrt(np.diag(np.linalg.inv(slope(beta)[1]))), rel=1e-8)


def test_cox_regression_without_a_finite_maximum(spark):
    schema = "day int, event boolean, age double, male int, ckd int"
    rows = [(k % 17 + 1, k % 3 == 0 and k % 5 > 0, 40.0 + k * 7 % 31, k % 2, int(k % 5 == 0)) for k in range(100)]
    for made, events in ((rows, sum(r[1] for r in rows)), ([(d, False, a, m, c) for d, _, a, m, c in rows], 0), ([], 0),
                         ([(*r[:4], 1) for r in rows], sum(r[1] for r in rows))):
        table = HZ.hazard_table(spark.createDataFrame(made, schema)).collect()
        assert [tuple(r) for r in table] == [(t, None, None, None, len(made), events) for t in HZ.HAZARD_TERMS]


def recoverable(counts, hidden):
    """Hidden cells that follow from the shown ones, by solving the equations of all rows and columns with totals."""
    cells = sorted(hidden)
    lines = [[1.0 * (c[side] == name) * (-1 if c[1 - side] == DC.TOTAL else 1) for c in cells] for side in (0, 1) for name in {c[side] for c in counts}]
    rank = np.linalg.matrix_rank
    return {c for k, c in enumerate(cells) if rank(np.array(lines)) == rank(np.vstack([lines, np.eye(len(cells))[k]]))}


def test_hidden_counts_can_not_be_recovered():
    pick = random.Random(4)
    for trial in range(60):
        rows, columns = range(pick.randrange(1, 5)), range(pick.randrange(1, 5))
        inner = {(f"r{r}", f"c{c}"): pick.choice([0, 0, 3, 7, 20, 41, pick.randrange(100)]) for r in rows for c in columns}
        counts = dict(inner)
        for (r, c), n in inner.items():
            for cell in ((r, DC.TOTAL), (DC.TOTAL, c), (DC.TOTAL, DC.TOTAL)):
                counts[cell] = counts.get(cell, 0) + n
        small = {c for c, n in counts.items() if 1 <= n <= 4}
        hidden = DC.hidden_cells(counts)
        assert small <= hidden and bool(small) == bool(hidden)
        if hidden:
            assert not recoverable(counts, hidden)
            assert all(recoverable(counts, hidden - {cell}) & small for cell in hidden - small)


def test_released_counts_have_all_combinations(spark):
    patients = [(START, r, s) for r, s, n in ((1, "a", 9), (1, "b", 2), (2, "a", 8), (None, "b", 7)) for _ in range(n)] + [(day(1), 1, "a")] * 6
    found = DC.release_counts(spark.createDataFrame(patients, "index_date date, region int, stage string"), "region", "stage").collect()
    later = {(r.region, r.stage): r.patients for r in found if r.index_date == day(1)}
    assert later == {(r, s): 6 for r in ("1", "all") for s in ("a", "all")}
    first = {(r.region, r.stage): r.patients for r in found if r.index_date == START}
    assert len(first) == 12 and first["1", "b"] is None and first["all", "all"] == 26


def test_changes_between_extracts(spark):
    table = lambda rows: spark.createDataFrame(rows, "patid long, a string, b string")
    old = table([(1, "x", None), (2, "x", "y"), (2, "x", "y"), (3, "A ", "b"), (4, "q", "r"), (4, "s", "t"), (5, "gone", None)])
    new = table([(1, None, "x"), (2, "x", "y"), (3, "a", "b"), (4, "s", "t"), (4, "q", "r"), (6, "new", None)])
    assert sorted(tuple(r) for r in changed_rows(old, new).collect()) == [
        (1, "changed", 1, 1), (2, "changed", 2, 1), (3, "changed", 1, 1), (5, "removed", 1, 0), (6, "added", 0, 1)]
    assert changed_rows(old, old).count() == 0
    swapped = {r.patid: r.change for r in changed_rows(new, old).collect()}
    assert (swapped[5], swapped[6]) == ("added", "removed")


def test_incidences_and_survival_add_up(spark):
    cohort = spark.createDataFrame([(k, day(0), day(d)) for k, d in ((1, 5), (2, 10), (3, None))], "patid long, first_ckd_date date, death_date date")
    causes = spark.createDataFrame([(1, 1, 1, None), (2, None, None, None)],
                                   "patid long, kf_death_primary_cause int, cv_death_primary_cause int, hf_death_primary_cause int")
    rows = {(r.day, r.cause): r for r in O.mortality_by_cause(cohort, causes, day(8)).collect()}
    assert {k: r.incidence for k, r in rows.items()} == pytest.approx({(5, "kidney_failure"): 1 / 3, (5, "cardiovascular"): 0, (5, "other"): 0})
    rows = {(r.day, r.cause): r for r in O.mortality_by_cause(cohort.filter("patid < 3"), causes, day(50)).collect()}
    assert rows[10, "other"].incidence == pytest.approx(1 / 2) and rows[10, "other"].survival == 0 and rows[10, "kidney_failure"].deaths == 0
