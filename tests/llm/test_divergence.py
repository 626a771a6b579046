"""Source divergence against a plain count over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from cohortlab.llm import divergence as D

SCHEMA = "doc_id long, text string, lang string, source string, rank string"


def brute(rows, least=10, top=10):
    docs, counts, groups = Counter(), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        text, lang, source = text or "", lang or "", source or ""
        groups[lang].add(source)
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        docs.update((lang, w) for w in set(words))
        counts[lang, source].update(words)
    out = set()
    for lang, sources in groups.items():
        kept = [w for (of, w), n in docs.items() if of == lang and n >= least]
        whole = sum((counts[lang, s] for s in sources), Counter())
        total = {s: sum(counts[lang, s][w] for w in kept) for s in sources}
        share = lambda count, n: 1 + 10 ** 9 * (count + 2) // (n + 2 * len(kept))
        price = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            p = {w: share(counts[lang, s][w], total[s]) for w in kept}
            pairs = [(r, sum(price(p[w], share(counts[lang, r][w], total[r])) for w in kept)) for r in sources - {s}]
            q = {w: share(whole[w], sum(total.values())) for w in kept}
            terms = [(w, price(p[w], q[w])) for w in kept if counts[lang, s][w] and p[w] > q[w]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda f: (-f[1], f[0].encode()))[:most]
                out |= {(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)}
    return out


def made_up():
    pick = random.Random(3)
    words = ["Alpha", "beta", "Über", "über", "naïve", "ÉTÉ", "x", "don't", "a1b", "-", "東京", *[f"w{chr(97 + k)}" for k in range(26)]]
    rows = [(k, pick.choice([" ", ".\n"]).join(pick.choices(words, range(1, len(words) + 1), k=pick.randrange(0, 60))),
             pick.choice(["en", "en", "de", None]), pick.choice(["a", "b", "c", "ü", None, ""]), "own") for k in range(400)]
    return rows + [(500, None, "en", "silent", ""), (501, "one of a kind", "fr", "a", ""), (502, "", "fr", "b", ""), rows[0], rows[0]]


def test_equals_a_plain_count(spark):
    found = D.source_divergence(spark.createDataFrame(made_up(), SCHEMA))
    assert {tuple(r) for r in found.collect()} == brute(made_up())


def test_small_blocks_and_products_change_nothing(spark, monkeypatch):
    levels = np.sort(np.random.default_rng(0).integers(0, 30, (200, 6)) ** 2, axis=0)
    share = np.stack([D.shares(levels[:, k], int(levels[:, k].sum()), 200) for k in range(6)], axis=1)
    expected = D.price(share[:, :, None], share[:, None, :]).sum(0)
    for columns in (2048, 50, 4):
        monkeypatch.setattr(D, "COLUMNS", columns)
        assert (D.distances(levels, share) == expected).all()


def test_no_documents(spark):
    assert D.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
