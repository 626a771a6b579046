"""Tree concatenation against the tokenizers library, on made-up texts that are hard to cut."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer as Library

from cohortlab.llm import tokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no folder with byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    own = Library.from_file(FILE)
    own.no_padding()
    own.no_truncation()
    return own


def test_equals_library_for_any_cut(library):
    definition = open(FILE, encoding="utf-8").read()
    rng = random.Random(4)
    alphabets = ["a", "ab", "'srelt !", " ", " \n\tx", "0123456789", "!?'.", "thein ", "äöé日本語", "🙂🙃a ", "'re'll's", "aeiou", "=-", "  a"]
    for leaf in (1, 2, 7, 16, 64):
        own = tokens.Tokenizer(definition, leaf)
        for _ in range(600):
            text = "".join("".join(rng.choices(rng.choice(alphabets), k=rng.randrange(1, 60))) for _ in range(rng.randrange(1, 5)))
            text += rng.choice(["", "", "<|endoftext|>", "<|endof"]) + rng.choice(["", text[:9]])
            ids = library.encode(text, add_special_tokens=False).ids
            assert own.encode(text) == ids, (leaf, text)
            assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_documents(spark, library):
    texts = [None, "", "short", "word " * 3000, "a" * 20000, "<|endoftext|>x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'mine' decoded", "1 token_ids")
    rows = tokens.decode_documents(tokens.encode_documents(docs, FILE), FILE).collect()
    for r in rows:
        assert r.decoded == (texts[r.doc_id] or "")
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
    assert tokens.encode_documents(docs.limit(0), FILE).count() == 0
