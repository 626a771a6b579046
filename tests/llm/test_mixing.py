"""Mixing, permutations, shards and language profiles on small made-up tables."""

import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from cohortlab.llm import language, mixing, sharding
from cohortlab.llm.permutation import permute, restore


def test_permutation():
    for n in (1, 2, 7, 16, 17, 1000):
        for seed in (0, 3):
            place = permute(np.arange(n), n, seed)
            assert sorted(place) == list(range(n)) and (restore(place, n, seed) == np.arange(n)).all()
    assert (np.abs(np.diff(permute(np.arange(1000), 1000, 1))) == 1).mean() < .05


def test_shards(spark):
    rows = [(k * 7, "x") for k in range(101)] + [(7, "x"), (None, "y"), (None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, shard string")
    placed = sharding.shuffle_into_shards(docs.drop("shard"), "doc_id", 8).collect()
    slots = [sorted(r.slot for r in placed if r.shard == k) for k in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} <= {13}
    back = sharding.row_at([r.shard for r in placed], [r.slot for r in placed], 104, 8, 0)
    assert (back == [r.row_number for r in placed]).all()
    assert sharding.shuffle_into_shards(docs.drop("shard").limit(0), "doc_id", 8).count() == 0


def test_rows_with_one_id_keep_their_places(spark):
    docs = spark.createDataFrame([(k % 3 or None, f"text {k}") for k in range(60)], "doc_id long, text string")
    places = [{r.text: (r.shard, r.slot) for r in sharding.shuffle_into_shards(rows, "doc_id", 8).collect()}
              for rows in (docs, docs.orderBy(docs.text.desc()), docs.repartition(7))]
    assert places[0] == places[1] == places[2]


def test_highest_quotients():
    rng = np.random.default_rng(6)
    for _ in range(50):
        targets, limits = rng.integers(1, 50, 6).astype(float), rng.integers(0, 20, 6)
        seats = np.zeros(6, int)
        for _ in range(min(30, limits.sum())):
            seats[np.argmax(np.where(seats < limits, targets / (2 * seats + 1), -1))] += 1
        assert (mixing.highest_quotients(targets, limits, 30) == seats).all()


def test_capped_shares():
    assert mixing.capped_shares(np.array([3., 1, 2]), np.array([10., 100, 100]), 60).tolist() == pytest.approx([10, 50 / 3, 100 / 3])


def test_mix(spark):
    rng = np.random.default_rng(7)
    texts = {k: " ".join(f"d{k}w{j}" for j in range(rng.integers(0, 400))) for k in range(120)} | {120: None, 121: " \n", 122: "ä " * 9000}
    source = {k: [None, "b", "c", "d", "é"][k % 5] for k in texts}
    docs = spark.createDataFrame([(k, t, None, source[k], 0, "mine") for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long, target string")
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    rows = {r.doc_id: r for r in mixing.mix_sources(mixing.with_sizes(docs)).collect()}
    assert rows == {r.doc_id: r for r in mixing.mix_sources(mixing.with_sizes(docs.repartition(7))).collect()}
    assert all(r.size == len(words(texts[k])) and r.taken <= 2 * r.size for k, r in rows.items())
    for s in set(source.values()):
        own = [r for k, r in rows.items() if source[k] == s]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=.02)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    taken = {}
    for r in mixed.collect():
        assert set(words(r.text)) <= set(words(texts[r.doc_id])) and r.n_chars == len(r.text) and r.target == "mine"
        taken[r.doc_id] = taken.get(r.doc_id, 0) + len(words(r.text))
    assert taken == {k: r.taken for k, r in rows.items() if r.taken}
    assert mixing.mixed_documents(docs.limit(0)).count() == mixing.mix_sources(mixing.with_sizes(docs.limit(0))).count() == 0


def test_mix_of_small_and_large_sources(spark):
    words = {"large": [200_000] * 5, "middle": [3000] * 4, "small": [40, 35, 25], "tiny": [2, 1]}
    docs = [(f"{s}{k}", " ".join(["ab"] * n), s) for s, sizes in words.items() for k, n in enumerate(sizes)]
    docs = spark.createDataFrame(docs, "doc_id string, text string, source string")
    rows = mixing.mix_sources(mixing.with_sizes(docs)).collect()
    for s in words:
        own = [r for r in rows if r.source == s]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=.02), s
    assert {r.doc_id for r in mixing.mixed_documents(docs).collect()} == {r.doc_id for r in rows}


def test_language(spark):
    rng = np.random.default_rng(8)
    made = {"aa": ["ban", "lor", "tis", "mek"], "bb": ["öst", "üng", "sch", "ein"], "cc": ["日本", "語文", "漢字"]}
    text = lambda lang: " ".join("".join(rng.choice(made[lang], 2)) for _ in range(rng.integers(3, 60)))
    rows = [(k, text(lang), lang, "mine") for k in range(100) for lang in made]
    docs = spark.createDataFrame(rows + [(0, None, "aa", ""), (0, "", None, ""), (0, "x", None, "")], "doc_id long, text string, lang string, score string")
    learned = language.learn_prototypes(docs.filter("doc_id < 80"))
    assert sorted(learned) == sorted(made)
    tested = [(k, t, lang, "") for k, t, lang, _ in rows if k >= 80] + [(-1, None, "und", ""), (-1, "12 !?", "und", ""), (-1, "", "und", "")]
    found = language.predict_language(spark.createDataFrame(tested, docs.schema), learned).collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > .98 and all(0 <= r.score <= 1 for r in found)
    assert all(r.lang_pred == "und" for r in found if r.doc_id < 0)
    assert {r.lang_pred for r in language.predict_language(docs, language.learn_prototypes(docs.limit(0))).collect()} == {"und"}


def test_many_short_texts_take_little_memory():
    """Ten thousand texts of fifty random letters, as tables of counts that are small each."""
    rng = np.random.default_rng(9)
    texts = ["".join(t) for t in rng.choice(list("abcdefghijklmnopqrstuvwxyz "), (10_000, 50))]
    sizes, rows = [], 0
    for part, codes, counts, _ in language.counted(pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])):
        sizes.append(counts.nbytes)
        rows += part.num_rows
    assert rows == 10_000 and max(sizes) <= 8 * language.CELLS


def test_language_stage_keeps_columns_with_any_name(spark):
    docs = spark.createDataFrame([(1, "ban lor tis", "aa", "mine", "own")], "doc_id long, text string, lang string, score string, lang_pred string")
    assert [tuple(r) for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [(1, "ban lor tis", "aa", "mine", "own")]


def test_language_stage(spark):
    """Made-up documents: without labels those with a letter stay; with labels a wrong one is corrected."""
    texts = {k: ["ban lor tis mek " * 9, "öst üng sch ein " * 9][k % 2] for k in range(40)} | {40: "12 !?", 41: None, 42: ""}
    stage = lambda lang: {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, spark.createDataFrame(
        [(k, t, lang(k)) for k, t in texts.items()], "doc_id long, text string, lang string"), "").collect()}
    assert stage(lambda k: None) == dict.fromkeys(range(40))
    assert stage(lambda k: "bb" if k == 0 else None if k == 1 else ["aa", "bb"][k % 2]) == {k: ["aa", "bb"][k % 2] for k in range(40)}
