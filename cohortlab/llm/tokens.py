"""Byte-pair encoding of long texts by tree concatenation, and decoding.

A long text is cut into leaves, which are encoded on their own. Neighbours are then joined pairwise, up to the whole
text: a window around the join is encoded again, and grows until its first and last tokens are those that the two
sides have there. Two tokens that stand next to each other in an encoding stand so in any text that splits there
alike, so the joined tokens are exactly those of the whole text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortlab.llm.buffers import slices

LEAF_CHARS = 2048
#: How byte-level vocabularies split text before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokenizer:
    """Encoder and decoder of one byte-level BPE file in the JSON format of the tokenizers library."""

    def __init__(self, definition: str, leaf: int = LEAF_CHARS):
        content = json.loads(definition)
        if content["model"]["type"] != "BPE" or content["pre_tokenizer"]["type"] != "ByteLevel" or content["normalizer"]:
            raise ValueError("only byte-level BPE without a normaliser can be encoded")
        of = _byte_of_character()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(of[c] for c in token): k for token, k in content["model"]["vocab"].items() if token not in self.special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        if any(content["model"]["vocab"]["".join(m)] != 256 + k for k, m in enumerate(merges)):
            raise ValueError("token ids must follow the order of the merges")
        self.leaf = leaf
        self.bytes_of = {k: b for b, k in ranks.items()} | {k: t.encode() for t, k in self.special.items()}
        self._encode = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text; special tokens that are written out in it get their own id."""
        if self._marks is None or not any(mark in text for mark in self.special):
            return self._tree(text)
        out: list[int] = []
        for part in self._marks.split(text):
            out += [self.special[part]] if part in self.special else self._tree(part)
        return out

    def _tree(self, text: str) -> list[int]:
        parts = [self._encode(text[a: a + self.leaf]) for a in range(0, len(text), self.leaf)]
        while len(parts) > 1:
            parts = [self.join(*parts[k: k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
        return parts[0] if parts else []

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring texts together, from their own encodings."""
        size = 4
        while True:
            start, stop = max(0, len(left) - size), min(len(right), size)
            while start > 0 and 128 <= self.bytes_of[left[start]][0] < 192:  # never cut a character
                start -= 1
            while stop < len(right) and 128 <= self.bytes_of[right[stop]][0] < 192:
                stop += 1
            around = b"".join(map(self.bytes_of.__getitem__, left[start:] + right[:stop]))
            window = self._encode(around.decode())
            if ((start == 0 or window[:2] == left[start: start + 2])
                    and (stop == len(right) or window[-2:] == right[stop - 2: stop])):
                return left[:start] + window + right[stop:]
            size *= 2

    def decode(self, ids) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _tokenizer(definition: str, leaf: int) -> Tokenizer:
    return Tokenizer(definition, leaf)


def _definition(file: str) -> str:
    with open(file, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer_file: str, leaf: int = LEAF_CHARS, keep: Sequence[str] | None = None,
                     decode: bool = False) -> DataFrame:
    """Add `token_ids`: the ids of each whole text as little-endian unsigned 32-bit integers; null counts as empty.

    `tokenizer_file` is read on the driver and sent to the tasks. `keep` names
    the columns to return besides, all by default. With `decode`, the ids are
    decoded again in the same pass, as `decoded`. Columns that have the name of
    an added one are replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer_file))
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("token_ids", "decoded")]
    schema = T.StructType([*docs.select(*kept).schema, T.StructField("token_ids", T.BinaryType()),
                           *[T.StructField("decoded", T.StringType())] * decode])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizer(definition.value, leaf)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                ids, texts = [], []
                for text in part.column("text"):
                    tokens = own.encode(text.as_py() or "")
                    ids.append(np.array(tokens, "<u4").tobytes())
                    if decode:
                        texts.append(own.decode(tokens))
                added = [pa.array(ids, pa.binary()), *[pa.array(texts, pa.string())] * decode]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *added], schema.names)

    return docs.select("text", *[c for c in kept if c != "text"]).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `decoded`, the text of `token_ids`; null ids give an empty text. A column named `decoded` is replaced."""
    definition = encoded.sparkSession.sparkContext.broadcast(_definition(tokenizer_file))
    encoded = encoded.drop("decoded")
    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizer(definition.value, LEAF_CHARS)
        for batch in batches:
            for part in slices(batch, "token_ids"):
                texts = [own.decode(np.frombuffer(b or b"", "<u4").tolist()) for b in part.column("token_ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], schema.names)

    return encoded.mapInArrow(decode, schema)
