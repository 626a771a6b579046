"""Rules against plain patterns, the tagger's slopes against differences, and its accuracy on held-out text.

All addresses and numbers are made up for the tests.
"""

import random
import re

import numpy as np

from cohortlab.llm import jobs, personal_data
from cohortlab.llm.tagger import Tagger


def slow_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    patterns = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
                (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
                (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))),
                (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(patterns) for m in re.finditer(p, text) if ok(m))


def test_rules():
    rng = random.Random(9)
    for alphabet in ("a@.b-", "12.", "0123456789 -", "+1 ()23-4", "a1@.+- é"):
        for _ in range(3000):
            text = "".join(rng.choices(alphabet, k=rng.randrange(0, 40)))
            assert personal_data.rule_spans(text) == slow_spans(text), text


def test_slopes():
    rng = np.random.default_rng(10)
    own = Tagger.new(6, 3, 4, 1)
    own.w = {k: v.astype(np.float64) + rng.normal(size=v.shape) * .1 for k, v in own.w.items()}
    x, y = rng.integers(0, 6, (7, 5)), rng.integers(0, 3, (7, 5))
    _, slopes = own.gradients(x, y)
    for name, slope in slopes.items():
        at = tuple(rng.integers(0, n) for n in slope.shape)
        loss = []
        for way in (1, -1):
            own.w[name][at] += way * 1e-2
            loss.append(own.gradients(x, y)[0])
            own.w[name][at] -= way * 1e-2
        assert abs((loss[0] - loss[1]) / 2e-2 - slope[at]) < 1e-3


def test_tagger_finds_other_forms_and_leaves_clean_text(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("aeinrst", k=rng.randrange(2, 8)))
    words = lambda n: " ".join(word() for _ in range(n))
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    kinds = [lambda: f"+1 {number()}", lambda: f"{word()}.{rng.randrange(10, 99)}@mail.example.com", lambda: f"10.{rng.randrange(256)}.7.{rng.randrange(256)}",
             lambda: f"token={rng.randrange(1 << 90):x}", lambda: str(rng.randrange(1000, 99999))]
    rows = [(k, f"{words(rng.randrange(1, 60))} {kinds[k % 5]()} {words(rng.randrange(0, 60))}") for k in range(600)]
    held = {1000 + k: f"{words(rng.randrange(1, 80))} {number()} {words(9)}" for k in range(60)}
    odd = [(2000, None), (2001, ""), (2002, words(30000) + " a@b.cd " + words(9))]
    found = {r.doc_id: r for r in jobs.personal_data_digests(spark.createDataFrame([*rows, *held.items(), *odd], "doc_id long, text string")).collect()}
    assert np.mean([found[k].spans == f"phone:{t.index('(')}:{t.index('(') + 14}" for k, t in held.items()]) > .8
    assert all(found[k].spans == "" for k, _ in rows if k % 5 > 2)
    assert found[2000].spans == found[2001].spans == "" and found[2002].n_email == 1
    assert sum(found[k].n_phone for k, _ in rows) == 120


def test_tagger_learns_from_rare_numbers_among_prices_and_copies(spark):
    rng = random.Random(13)
    words = lambda n: " ".join("".join(rng.choices("aeinrst", k=rng.randrange(2, 8))) for _ in range(n))
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    clean = [" ".join(f"{words(16)} {rng.randrange(1000, 99999)}" for _ in range(8)) for _ in range(5000)]
    known = [f"{words(20)} +1 {number()} {words(20)}" for _ in range(100)]
    held = [f"{words(20)} {number()} {words(9)}" for _ in range(60)]
    texts = held + known + clean + ["copied passage of 1999 " + "and so on " * 9] * 5000
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in jobs.personal_data_digests(table).filter("doc_id < 1000").collect()}
    assert np.mean([found[k] == f"phone:{t.index('(')}:{t.index('(') + 14}" for k, t in enumerate(held)]) > .8
