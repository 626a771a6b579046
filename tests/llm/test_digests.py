"""Digests of the corpus jobs against plain Python, on made-up documents with null, empty, repeated and long texts."""

import hashlib
import os
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from cohortlab.llm import jobs

TEXTS = [None, "", " \n\t", "ban lor tis mek", "ban lor tis mek", "öst üng 日本語 🙂", "a" * 5000, "it's  12,345 \r\n words " * 400]
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, TEXTS[k % len(TEXTS)], [None, "aa", "bb"][k % 3], ["s", None, "é"][k % 3], 0) for k in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def text_of(doc_id: int) -> str:
    return TEXTS[doc_id % len(TEXTS)] or ""


def test_shards_carry_size_and_checksum(spark, folder):
    rows = jobs.sharded_documents(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(60))
    for r in rows:
        data = text_of(r.doc_id).encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
    slots = [sorted(r.slot for r in rows if r.shard == k) for k in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {7, 8}
    assert sorted(rows) == sorted(jobs.sharded_documents(spark, folder).collect())


def test_held_out_documents(spark, folder):
    rows = {r.doc_id: r for r in jobs.document_languages(spark, folder).collect()}
    assert {k: r.held_out for k, r in rows.items()} == {k: zlib.crc32(str(k).encode()) % 5 == 0 for k in range(60)}
    assert {r.lang_pred for r in rows.values()} <= {"aa", "bb", "und"}
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in text_of(k))) for k, r in rows.items())


@pytest.mark.skipif(not os.path.exists(f"{TOKENIZERS}/byte_bpe_50k.json"), reason="TOKENIZER_DIR names no folder with byte_bpe_50k.json")
def test_token_digests(spark, folder):
    library = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    library.no_padding()
    library.no_truncation()
    rows = jobs.encoded_documents(spark, folder, TOKENIZERS).collect()
    assert sorted(r.doc_id for r in rows) == list(range(60))
    for r in rows:
        ids = library.encode(text_of(r.doc_id), add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
