"""Imputation on invented rows whose readings follow a known relation."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlab.plans.imputation import impute
from cohortlab.sources.store import Store

SCHEMA = "patid long, sbp double, bmi double, none double, age double"


@pytest.fixture(scope="module")
def made():
    rng = np.random.default_rng(3)
    age = rng.uniform(30, 80, 3000)
    bmi = 20 + 0.1 * age + rng.normal(0, 2, 3000)
    sbp = 60 + 0.5 * age + 1.5 * bmi + rng.normal(0, 5, 3000)
    lost = rng.random((2, 3000)) < 0.3
    return [(k, None if lost[0, k] else float(sbp[k]), None if lost[1, k] else float(bmi[k]), None, float(age[k])) for k in range(3000)], sbp


def test_fills_follow_the_known_relation_and_reruns_agree(spark, made):
    rows, truth = made
    frame = spark.createDataFrame(rows, SCHEMA)
    run = lambda f: {(r.patid, r.copy): r for r in impute(f, ["patid"], ["sbp", "bmi", "none"], ["age"], copies=3).collect()}
    found = run(frame)
    assert len(found) == 9000
    for (patid, _), r in found.items():
        _, sbp, bmi, _, _ = rows[patid]
        assert r.none is None and r.filled == (sbp is None) + (bmi is None)
        assert (sbp is None or r.sbp == sbp) and (bmi is None or r.bmi == bmi) and None not in (r.sbp, r.bmi)
    full = [r for r in found.values()]
    x = np.array([[1, rows[r.patid][4], r.bmi] for r in full])
    assert np.linalg.lstsq(x, np.array([r.sbp for r in full]), rcond=None)[0][1:] == pytest.approx([0.5, 1.5], abs=0.1)
    gaps = [r.sbp - truth[r.patid] for r in full if rows[r.patid][1] is None and rows[r.patid][2] is not None]
    assert np.mean(gaps) == pytest.approx(0, abs=0.6) and np.std(gaps) == pytest.approx(5 * 2 ** 0.5, rel=0.1)
    assert len({r.sbp for (p, _), r in found.items() if p == next(k for k, row in enumerate(rows) if row[1] is None)}) == 3
    again = run(frame.repartition(5))
    assert all(again[k].sbp == pytest.approx(r.sbp, abs=1e-5) and again[k].bmi == pytest.approx(r.bmi, abs=1e-5) for k, r in found.items())


def test_only_the_inputs_are_stored_however_many_rounds_there_are(spark, made, monkeypatch):
    stored, write = [], Store.write
    monkeypatch.setattr(Store, "write", lambda self, stage, *rest, **named: stored.append(stage) or write(self, stage, *rest, **named))
    filled = impute(spark.createDataFrame(made[0][:100], SCHEMA), ["patid"], ["sbp", "bmi"], ["age"], copies=2, rounds=3)
    assert filled.filter("sbp IS NOT NULL AND bmi IS NOT NULL").count() == 200
    assert stored == ["imputation_inputs"]


def test_no_rows(spark):
    assert impute(spark.createDataFrame([], SCHEMA), ["patid"], ["sbp"], ["age"]).collect() == []
