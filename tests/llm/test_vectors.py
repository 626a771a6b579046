"""Vector links against brute force on made-up vectors, odd ones included."""

import numpy as np
import pytest

from cohortlab.llm import vectors


@pytest.mark.parametrize("block", [1024, 9])
def test_links(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(150, 32))
    near = base[rng.integers(0, 30, 200)] + rng.normal(size=(200, 32)) * .12
    good = np.concatenate([base, near, base[:20] * 3, np.repeat(base[:1], 30, 0)]).astype(np.float32).astype(float)
    rows = [(k, v.tolist(), "mine") for k, v in enumerate(good)]
    odd = [None, [], [0.0] * 32, [1.0, None], [float("nan")] * 32, [float("inf"), 1.0]]
    rows += [(1000 + k, v, "mine") for k, v in enumerate(odd)]
    found = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, node string")).collect()}
    assert len(found) == len(rows)
    assert all(found[1000 + k][1:] == (0, 1000 + k, True) for k in range(len(odd)))
    unit = good / np.linalg.norm(good, axis=1)[:, None]
    links = (unit @ unit.T >= .9) & ~np.eye(len(unit), dtype=bool)
    counts = np.array([found[k].n_links for k in range(len(good))])
    assert (counts <= links.sum(1)).all() and counts.sum() >= .97 * links.sum()
    root = np.arange(len(good))
    for _ in range(len(good)):
        root = np.minimum(root, np.where(links, root[None, :], len(good)).min(1))
    assert np.mean([found[k].component_id == root[k] for k in range(len(good))]) > .97


@pytest.mark.parametrize("rows, alike", [(600, .95), (3000, .95), (9000, .95), (3000, .88)])
def test_links_in_a_dense_group(spark, rows, alike):
    """A third of the vectors are noisy copies of one; `alike` is their usual cosine with each other."""
    rng = np.random.default_rng(12)
    given = rng.normal(size=(rows, 64))
    given[::3] = rng.normal(size=64) + given[::3] * np.sqrt(1 / alike - 1)
    unit = given / np.linalg.norm(given, axis=1)[:, None]
    links = (unit @ unit.T >= .9).sum(1) - 1
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(given)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vectors.near_duplicates(table).collect()}
    counts = np.array([found[k].n_links for k in range(rows)])
    assert (counts <= links).all() and counts.sum() >= .99 * links.sum() > 0
    assert alike < .9 or {found[k].component_id for k in range(0, rows, 3)} == {0}


def test_empty_table(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
