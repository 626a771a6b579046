"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A letter triple is bound by multiplying the vectors of its
letters, permuted by their place in the triple, and the triples of a text are bundled by adding them up.
A language's prototype bundles its training documents; a document gets the language of the closest prototype.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.buffers import slices

DIMENSIONS = 1024
SYMBOLS = 64
UNKNOWN = "und"
#: Cells of a table of counts, texts by distinct triples.
CELLS = 1 << 23


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """Symbol of each code point: 0 for what is no letter, 1-26 for a-z in either case, others spread over 27-63."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return table


@lru_cache(maxsize=4)
def _letters(seed: int) -> tuple[np.ndarray, ...]:
    """Letter vectors as the first, second and third letter of a triple: permuted by two, one and no places."""
    letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    return np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters


def triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the code of every letter triple, and which texts have a letter at all.

    Runs of other characters count as one gap, and every text starts and ends with one.
    """
    texts = [f" {t} " for t in pc.fill_null(texts.cast(pa.large_string()), "").to_pylist()]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    symbol = _symbols()[points].astype(np.int32)
    kept = np.ones(len(symbol), bool)
    kept[1:] = (symbol[1:] > 0) | (symbol[:-1] > 0) | (row[1:] != row[:-1])
    symbol, row = symbol[kept], row[kept]
    inside = row[2:] == row[:-2]
    code = ((symbol[:-2] * SYMBOLS + symbol[1:-1]) * SYMBOLS + symbol[2:])[inside]
    return row[2:][inside].astype(np.int64), code, np.bincount(row, weights=symbol > 0, minlength=len(texts)) > 0


def counted(rows: pa.RecordBatch) -> Iterator[tuple]:
    """Rows with the triple counts of their texts (rows, codes, counts, lettered), in parts that keep the tables small."""
    for part in slices(rows, "text", 1 << 19):
        yield from _counted(part)


def _counted(part: pa.RecordBatch) -> Iterator[tuple]:
    row_of, code, lettered = triples(part.column("text"))
    seen = np.zeros(SYMBOLS ** 3, bool)
    seen[code] = True
    codes = np.flatnonzero(seen)
    if part.num_rows > 1 and part.num_rows * len(codes) > CELLS:
        yield from _counted(part.slice(0, part.num_rows // 2))
        yield from _counted(part.slice(part.num_rows // 2))
        return
    place = (np.cumsum(seen) - 1)[code]
    counts = np.bincount(row_of * len(codes) + place, minlength=part.num_rows * len(codes))
    yield part, codes, counts.reshape(part.num_rows, len(codes)), lettered


def bundle(codes: np.ndarray, counts: np.ndarray, seed: int) -> np.ndarray:
    """One vector for each row of counts: the sum of its triples' vectors."""
    first, second, third = _letters(seed)
    vectors = first[codes // SYMBOLS ** 2] * second[codes // SYMBOLS % SYMBOLS] * third[codes % SYMBOLS]
    return counts.astype(np.float32) @ vectors.astype(np.float32)


def learn_prototypes(docs: DataFrame, seed: int = 0) -> dict[str, np.ndarray]:
    """A vector for each language, from the text and lang of all given documents; those without lang are left out.

    Tasks add up whole vectors, so only one vector of fixed length per language and task is shuffled, and one per
    language comes to the driver.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, codes, counts, _ in counted(batch):
                coded = part.column("lang").dictionary_encode()
                names = coded.dictionary.to_pylist()
                of = coded.indices.to_numpy(zero_copy_only=False)
                by_name = np.stack([counts[of == k].sum(0) for k in range(len(names))])
                for name, vector in zip(names, bundle(codes, by_name, seed)):
                    sums[name] = sums.get(name, 0) + np.rint(vector).astype(np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()])], ["lang", "vector"])

    parts = docs.filter("lang is not null and text is not null").select("lang", "text").mapInArrow(add_up, "lang string, vector array<long>")
    sums = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    found = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("vector")).collect()
    return {r["lang"]: np.array([v["value"] for v in r["vector"]], np.float64) for r in sorted(found, key=lambda r: r["lang"])}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], seed: int = 0) -> DataFrame:
    """Add `lang_pred` and `score`, the cosine with the language's prototype (0 if negative).

    Only the text is looked at. A text that is null or has no letter gets `und` and 0, and so does every text if
    no language was learned. Columns that have the name of an added one are replaced.
    """
    names = [n for n, v in prototypes.items() if v.any()]
    unit = np.array([prototypes[n] / np.linalg.norm(prototypes[n]) for n in names]).T.astype(np.float32)
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, codes, counts, lettered in counted(batch):
                label, score = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
                if names and lettered.any():
                    vectors = bundle(codes, counts, seed)
                    cosine = (vectors @ unit) / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
                    best = cosine.argmax(1)
                    label[lettered] = np.array(names, object)[best[lettered]]
                    score[lettered] = np.clip(cosine[np.arange(len(best)), best], 0, 1)[lettered]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(label, pa.string()), pa.array(score)],
                                                 schema.names)

    return docs.mapInArrow(predict, schema)
