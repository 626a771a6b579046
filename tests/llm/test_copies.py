"""Exact copies, SimHash near copies and components against brute force on small rows, odd ones included."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import xxhash

from cohortlab.llm import exact_dedup, simhash
from cohortlab.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, fingerprint string"
#: Made-up texts: null, empty, white space only, copies up to white space, a very long one and near copies.
LONG = " ".join(f"word{k % 977}" for k in range(30000))
TEXTS = [None, "", " \n\t ", "a b  c", "a\nb c", "a b c ", "same text here now", "Same text here now", LONG, LONG + " tail",
         "same text here now", "x", " ", "a b c"]


def table(spark, texts=TEXTS):
    return spark.createDataFrame([(k, t, None, "s", 0, "mine", "mine") for k, t in enumerate(texts)], SCHEMA)


def components(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_exact_copies(spark):
    normal = [re.sub(r"[ \t-\r]+", " ", t or "") for t in TEXTS]
    found = {r.doc_id: r for r in exact_dedup.exact_copies(table(spark)).collect()}
    for k, t in enumerate(normal):
        same = [j for j, u in enumerate(normal) if u == t]
        assert found[k][1:] == (same[0], len(same), k == same[0], hashlib.sha256(t.encode()).hexdigest())
    kept = exact_dedup.drop_exact_copies(table(spark))
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert sorted(r.doc_id for r in kept.collect()) == sorted({normal.index(t) for t in normal})


def test_exact_copies_of_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (1, "b"), (None, "c"), (None, "c"), (None, "a")], "doc_id long, text string")
    assert exact_dedup.exact_copies(rows).filter("kept").count() == 3
    assert sorted(r.text for r in exact_dedup.drop_exact_copies(rows).collect()) == ["a", "b", "c"]
    assert exact_dedup.exact_copies(rows.limit(0)).count() == 0


def test_copies_are_dropped_by_id_and_text(spark):
    rows = spark.createDataFrame([(3, "a"), (5, "a"), (5, "b"), (None, "a"), (None, "c")], "doc_id long, text string")
    for drop in (exact_dedup.drop_exact_copies, simhash.drop_near_copies):
        assert sorted(r.text for r in drop(rows).collect()) == ["a", "b", "c"]


def test_columns_with_any_name_stay(spark):
    """Also where rows repeat as a whole. A near copy with the kept id and text is an exact copy, and stays."""
    rows = [(1, "a b", "mine", "own", 7), (1, "a b", "mine", "own", 7), (2, "a  b", "x", "y", 8), (3, "c", "mine", "own", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_id string, row_sha256 string, row_number long")
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [rows[0], rows[3]]
    assert sorted(r.doc_id for r in simhash.drop_near_copies(docs).collect()) == [1, 1, 3]


def test_small_filters_are_small():
    f = exact_dedup.CountingQuotientFilter.build(np.array([5 << 60], np.uint64), np.ones(1, np.int64), 10)
    assert f.quotients.nbytes + f.runs.nbytes + f.remainders.nbytes + f.counts.nbytes < 50


def test_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    parts = [rng.integers(0, 50, 200).astype(np.uint64) * np.uint64(0x0123456789ABCDEF) for _ in range(3)]
    build = lambda x: exact_dedup.CountingQuotientFilter.build(x, np.ones(len(x), np.int64), 8)
    merged = build(parts[0]).merge(*map(build, parts[1:]))
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    assert (merged.fingerprints() == values).all() and (merged.counts == counts).all()


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    texts = TEXTS + ["ÄB Ü ö c D E", "one two three four five"]
    assert simhash.fingerprints(pa.array(texts)).tolist() == [slow_fingerprint(t) for t in texts]


def test_close_pairs():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = np.concatenate([base, *(base ^ (np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64)) for _ in range(3)),
                             base ^ np.uint64(0b11111), base ^ np.uint64(0b1111)])
    for radius in (0, 1, 3, 4):
        pairs = set(zip(*map(np.ndarray.tolist, simhash.close_pairs(values[:70], values, radius))))
        assert pairs == {(i, j) for i in range(70) for j in range(len(values)) if (int(values[i]) ^ int(values[j])).bit_count() <= radius}


def test_near_copies_in_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 7)
    rng = np.random.default_rng(3)
    values = {int(v) for b in rng.integers(0, 1 << 63, 12) for v in [b, b ^ 3, b ^ (7 << 20), b ^ (31 << 40), b ^ 1 << 50]}
    values |= {int(1 << k) for k in range(40)}
    rows = spark.createDataFrame([(v, v) for v in values], "node long, fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.linked_fingerprints(rows)).collect()}
    links = [(a, b) for a in values for b in values if (a ^ b).bit_count() <= 4]
    assert {n: found.get(n, n) for n in values} == components(links, values)


def test_keys_grow_with_the_rows_and_miss_no_close_pair():
    """Any four bits that differ leave one mask untouched, and a bucket holds a bounded number of random rows."""
    rng = np.random.default_rng(4)
    for rows in (10, 10 ** 7, 10 ** 9, 10 ** 11):
        masks = simhash.key_masks(rows)
        assert rows / 2 ** min(m.bit_count() for m in masks) <= simhash.BUCKET_ROWS
        for _ in range(300):
            differ = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
            assert any(not m & differ for m in masks)


def test_near_copies_with_longer_keys(spark, monkeypatch):
    masks = simhash.key_masks(10 ** 9)
    assert len(masks) > 5
    monkeypatch.setattr(simhash, "key_masks", lambda rows, radius: masks)
    rng = np.random.default_rng(5)
    values = {int(v) for b in rng.integers(0, 1 << 63, 20) for v in [b, b ^ 3, b ^ (15 << 20), b ^ (31 << 40), b ^ (1 << 50)]}
    rows = spark.createDataFrame([(v, v) for v in values], "node long, fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.linked_fingerprints(rows)).collect()}
    links = [(a, b) for a in values for b in values if (a ^ b).bit_count() <= 4]
    assert {n: found.get(n, n) for n in values} == components(links, values)


def test_near_copies(spark):
    signs = [slow_fingerprint(t) for t in TEXTS]
    expected = components([(a, b) for a in range(len(TEXTS)) for b in range(a) if (signs[a] ^ signs[b]).bit_count() <= 4], range(len(TEXTS)))
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_copies(table(spark)).collect()}
    assert found == {k: (f"{signs[k]:016x}", expected[k]) for k in range(len(TEXTS))}
    assert sorted(r.doc_id for r in simhash.drop_near_copies(table(spark)).collect()) == sorted(set(expected.values()))
    assert simhash.near_copies(table(spark).limit(0)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(60)] + [(200, k) for k in range(100, 160)] + [(300, 300), (5, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = components(links, {n for link in links for n in link})
    assert found == {n: c for n, c in expected.items() if n != 300}
