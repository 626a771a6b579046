"""Removal of repeated byte strings against a count of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from cohortlab.llm import suffixes as S
from cohortlab.llm.jobs import repeated_byte_digests

SCHEMA = "doc_id long, text string, row_key string"


def brute(rows, window):
    texts = [(i, (t or "").encode()) for i, t, _ in rows]
    seen = Counter(t[k: k + window] for _, t in texts for k in range(len(t) - window + 1))
    out = []
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - window + 1):
            if seen[text[k: k + window]] > 1:
                gone[k: k + window] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return Counter(out)


def made_up():
    pick = random.Random(5)
    prose = lambda n: "".join(pick.choices("abcdefgh üß東 \n", k=n))
    passages = [prose(n) for n in (40, 41, 60, 150, 400)]
    rows = [(k, "".join(pick.choice([prose(pick.randrange(0, 80)), *passages, pick.choice(passages)[pick.randrange(30):][:pick.randrange(30, 90)]])
                        for _ in range(pick.randrange(0, 6))), "own") for k in range(120)]
    return rows + [(200, None, ""), (201, "", ""), (202, "ab" * 100, ""), (203, "x" * 41, ""), (204, "x" * 40, None), (None, "short", ""),
                   (205, prose(3000), ""), rows[0], rows[0], (206, rows[1][1], "")]


@pytest.mark.parametrize("piece, crowd", [(S.PIECE, S.CROWD), (300, S.CROWD), (S.PIECE, 1)])
def test_equals_a_count_of_all_windows(spark, monkeypatch, piece, crowd):
    """Also with texts that are cut in pieces, and with every digit taken for a crowded one."""
    monkeypatch.setattr(S, "PIECE", piece)
    monkeypatch.setattr(S, "CROWD", crowd)
    found = repeated_byte_digests(spark.createDataFrame(made_up(), SCHEMA), 40)
    assert Counter(tuple(r) for r in found.collect()) == brute(made_up(), 40)


def test_radix_passes_find_equal_suffixes():
    data = np.frombuffer(b"abcdefghijk-abcdefghijl-abcdefghijk", np.uint8)
    starts = np.array([0, 12, 24, 1, 13, 25])
    assert S.repeated_suffixes(data, starts, 10).tolist() == [True, True, True, True, False, True]
    assert S.repeated_suffixes(data, starts[:3], 11).tolist() == [True, False, True]
    assert S.repeated_suffixes(data, starts[:3], 3).all()
    assert not len(S.repeated_suffixes(data[:0], starts[:0], 5))


def test_no_documents(spark):
    assert repeated_byte_digests(spark.createDataFrame([], SCHEMA)).collect() == []
