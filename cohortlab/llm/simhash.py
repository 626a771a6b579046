"""SimHash near-deduplication with bit-sliced comparison.

If the 64 bits are cut into b blocks, fingerprints that differ in r bits agree in b - r blocks or more. So only those
that agree in some b - r blocks are compared, and b grows with the number of fingerprints, which keeps buckets small. A comparison keeps the fingerprints of a block as 64 bit planes: one machine word holds the same
bit of 64 fingerprints. Bitwise counters with carries add up 64 distances at once, plane by plane, and words whose
fingerprints are all beyond the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.buffers import SPACE_BYTES, marked, slices, text_buffer, word_spans
from cohortlab.llm.components import connected_components, spanning_forest
from cohortlab.llm.frames import split_buckets, stored, whole_groups

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints that are compared with each other in one piece.
BLOCK = 2048
#: Fingerprints that a bucket may have on average before more blocks are taken.
BUCKET_ROWS = 1024
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Planes after which words that can't link any more are left out.
_PRUNE_AFTER = (16, 24, 32, 48)


def fingerprints(texts: pa.Array, words: int = SHINGLE_WORDS, seed: int = SEED) -> np.ndarray:
    """64-bit SimHash of every text: a bit is set if more than half of the shingle hashes have it."""
    data, offsets = text_buffer(texts)
    starts, ends, of = word_spans(data, offsets, marked(SPACE_BYTES))
    out = np.zeros(len(offsets) - 1, np.uint64)
    if not len(starts):
        return out
    # Copy the lower-cased words to a buffer with one space after each, so that every shingle is one slice.
    lengths = ends - starts + 1
    places = np.cumsum(lengths) - lengths
    source = np.arange(lengths.sum()) + np.repeat(starts - places, lengths)
    joined = _LOWER[data[np.minimum(source, len(data) - 1)]]
    joined[places + lengths - 1] = 32
    view, hashed = memoryview(joined.tobytes()), xxhash.xxh64_intdigest
    count = np.diff(of)
    shingles = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
    row = np.repeat(np.arange(len(count)), shingles)
    first = of[:-1][row] + np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    last = np.minimum(first + words, of[1:][row]) - 1
    begin, end = places[first].tolist(), (places + lengths - 1)[last].tolist()
    values = np.array([hashed(view[a:b], seed) for a, b in zip(begin, end)], np.uint64)
    cuts = np.flatnonzero(shingles)
    at = (np.cumsum(shingles) - shingles)[cuts]
    for bit in range(64):
        ones = np.add.reduceat((values >> np.uint64(bit)) & np.uint64(1), at)
        out[cuts] |= (2 * ones > shingles[cuts].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows of words; bit k of word w in row p is bit p of value 64 w + k. The end is padded with zeros."""
    words = -(-len(values) // 64)
    padded = np.zeros(words * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all left and right values that differ in at most `radius` bits."""
    none = np.zeros(0, np.int64)
    if not len(left) or not len(right):
        return none, none
    planes, words = bit_planes(right), -(-len(right) // 64)
    found_i, found_j = [none], [none]
    levels = radius.bit_length()
    offset = np.uint64((1 << levels) - 1 - radius)  # counters start here, so that they overflow beyond the radius
    for low in range(0, len(left), 512):
        own = left[low: low + 512]
        query, word = np.repeat(np.arange(len(own)), words), np.tile(np.arange(words), len(own))
        full = np.uint64(0xFFFFFFFFFFFFFFFF)
        counters = [np.full(len(query), full if offset >> np.uint64(k) & np.uint64(1) else 0, np.uint64) for k in range(levels)]
        beyond = np.zeros(len(query), np.uint64)
        for plane in range(64):
            bit = np.where(own >> np.uint64(plane) & np.uint64(1), full, np.uint64(0))
            carry = planes[plane][word] ^ bit[query]
            for k in range(levels):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            beyond |= carry
            if plane + 1 in _PRUNE_AFTER:
                alive = beyond != full
                query, word, beyond = query[alive], word[alive], beyond[alive]
                counters = [c[alive] for c in counters]
                if not len(query):
                    break
        close = np.flatnonzero(beyond != full)
        bits = np.unpackbits((~beyond[close]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, lane = np.nonzero(bits)
        i, j = query[close][at] + low, word[close][at] * 64 + lane
        found_i.append(i[j < len(right)])
        found_j.append(j[j < len(right)])
    return np.concatenate(found_i), np.concatenate(found_j)


def key_masks(rows: int, radius: int = RADIUS) -> list[int]:
    """Bits that make up the keys of a fingerprint. Two within the radius agree in all bits of one mask at least.

    There are as few as keep the average bucket of `rows` random fingerprints
    below `BUCKET_ROWS`.
    """
    for blocks in range(radius + 1, 65):
        edges = np.linspace(0, 64, blocks + 1).astype(int).tolist()
        single = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
        masks = [sum(chosen) for chosen in combinations(single, blocks - radius)]
        if rows <= BUCKET_ROWS * 2 ** min(m.bit_count() for m in masks) or blocks == 2 * radius + 2:
            return masks


def linked_fingerprints(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within the radius, from rows (node, fingerprint) that don't repeat.

    Every close pair is found; of the links among the fingerprints of a task
    only a spanning forest is returned, so a dense group gives no more links
    than it has members. Buckets with very many fingerprints are compared in
    parts by several tasks.
    """
    signed = lambda mask: mask - (mask >> 63 << 64)
    bands = [F.struct(F.lit(k).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(signed(mask)).cast("long")).alias("bits"))
             for k, mask in enumerate(key_masks(distinct.count(), radius))]
    banded = distinct.select("node", "fingerprint", F.explode(F.array(*bands)).alias("b")).select("node", "fingerprint", "b.*")
    keys = ["band", "bits", "part_i", "part_j"]
    dealt = split_buckets(banded, ["band", "bits"], "node", BLOCK).repartition(*keys).sortWithinPartitions(*keys)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, keys):
            node, value, part, i, j = (group.column(c).to_numpy() for c in ("node", "fingerprint", "part", "part_i", "part_j"))
            bucket = np.flatnonzero(np.r_[True, np.any([np.diff(group.column(c).to_numpy()) != 0 for c in keys], axis=0)])
            value = value.view(np.uint64)
            start = 0
            while start < len(node):  # small buckets are compared together; what else is close is a link all the same
                stop = bucket[np.searchsorted(bucket, start + BLOCK):][:1]
                stop = int(stop[0]) if len(stop) else len(node)
                if i[start] != j[start]:
                    stop = int(np.r_[bucket, len(node)][np.searchsorted(bucket, start, side="right")])
                own = np.arange(start, stop)
                first = own[part[own] == i[own]] if i[start] != j[start] else own
                second = own[part[own] == j[own]] if i[start] != j[start] else own
                a, b = close_pairs(value[first], value[second], radius)
                member, root = spanning_forest(first[a] - start, second[b] - start, stop - start)
                yield pa.RecordBatch.from_arrays([pa.array(node[start + member]), pa.array(node[start + root])], ["a", "b"])
                start = stop

    return dealt.select("node", "fingerprint", "part", *keys).mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """For every document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked if their fingerprints differ in at most `radius` bits;
    the component is the smallest doc_id that links lead to. Texts without
    words, null included, have fingerprint zero. Equal fingerprints are compared
    once. Rows with a null doc_id link others but can't name a component, unless
    all have none.
    """
    return _with_components(docs, words, radius).drop("text_hash")


def _with_components(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """The near copies with `text_hash`, which tells rows of one doc_id apart."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_hash"),
                                                  pa.array(fingerprints(part.column("text"), words).view(np.int64))],
                                                 ["doc_id", "text_hash", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
                    .mapInArrow(sign, f"doc_id {id_type}, text_hash long, fingerprint long"))
    distinct = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    # The fingerprint itself names a node, so that ids may be null or repeat.
    links = stored(linked_fingerprints(distinct.select(F.col("fingerprint").alias("node"), "fingerprint"), radius))
    parts = connected_components(links).select(F.col("node").alias("fingerprint"), "component")
    placed = distinct.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = placed.join(names, "component").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                                                    "component_id", "text_hash")


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents with the smallest doc_id of each component; all columns stay.

    Rows with a null doc_id stay only where their component has no other id.
    Rows that have the kept doc_id and text all stay: exact copies are not
    looked for here.
    """
    found = stored(_with_components(docs, words, radius))
    dropped = found.filter(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "text_hash")
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (F.xxhash64(docs["text"]) == dropped["text_hash"]), "left_anti")
