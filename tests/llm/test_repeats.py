"""Removal of repeated windows against brute force on made-up texts."""

import hashlib
import random
import re
from collections import Counter

import pytest

from cohortlab.llm import repeats


def slowly(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    places = Counter(tuple(w[k:k + window]) for w in words for k in range(len(w) - window + 1))
    for w in words:
        gone = {k + j for k in range(len(w) - window + 1) if places[tuple(w[k:k + window])] > 1 for j in range(window)}
        yield len(w), len(gone), hashlib.sha256(" ".join(x for k, x in enumerate(w) if k not in gone).encode()).hexdigest()


@pytest.mark.parametrize("window, buckets", [(5, 12_000_000), (8, 300), (35, 3000)])
def test_repeats(spark, monkeypatch, window, buckets):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", buckets)
    monkeypatch.setattr(repeats, "SLICE_BYTES", 2000)
    monkeypatch.setattr(repeats, "CHUNK", buckets)
    rng = random.Random(window)
    word = lambda: "".join(rng.choices("abcä", k=rng.randrange(1, 6)))
    passages = [[word() for _ in range(rng.randrange(window - 2, 3 * window))] for _ in range(6)]
    texts = [None, "", " ", "one", "x " * 200]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < .3 else [word() for _ in range(rng.randrange(1, 40))] for _ in range(5)]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    texts += texts[5:9]
    rows = [(k, t, "mine") for k, t in enumerate(texts)] + [(7, texts[7], "mine")]
    found = repeats.repeat_digests(spark.createDataFrame(rows, "doc_id long, text string, places string"), window).collect()
    expected = list(slowly([r[1] for r in rows], window))
    assert sorted(tuple(r) for r in found) == sorted((r[0], *e) for r, e in zip(rows, expected))


def test_empty_table(spark):
    assert repeats.repeat_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
