"""Substring deduplication with fixed-block anchors.

Every text is cut into reference blocks of fixed length, which are indexed by their hash. All rolling windows of
block length probe the index. A repeated passage of at least twice the block length less one word holds a whole
reference block wherever its copy was cut, so each copy gets a hit in every window. Hits are then extended: the
windows of full length around them are compared, and neighbouring ones that repeat make up the longest exact repeat.

Hashes travel in packed arrays, one row for each slice of texts and hash bucket, and not one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.buffers import HASH_BASE, SPACE_BYTES, byte_hashes, marked, mix, slices, span_hashes, text_buffer, word_spans
from cohortlab.llm.frames import stored

SLICE_BYTES = 1 << 20
#: Bytes of text for which there is one hash bucket.
BUCKET_BYTES = 12_000_000
#: Hashes that are matched at once.
CHUNK = 1 << 19
_PACKED = "bucket long, kind int, slice long, hashes binary, places binary"


def window_hashes(texts: pa.Array, block: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the `block` words that start at each word of the texts, and n + 1 word offsets per text.

    The hashes of the last words, where no whole block follows in all texts together, are zero.
    """
    data, offsets = text_buffer(texts)
    starts, ends, of = word_spans(data, offsets, marked(SPACE_BYTES))
    words = byte_hashes(data, starts, ends)
    first = np.arange(max(0, len(words) - block + 1))
    out = np.zeros(len(words), np.uint64)
    out[:len(first)] = span_hashes(words, first, first + block)
    return out, of


def _pack(places: np.ndarray) -> bytes:
    """Rising numbers as the byte planes of their gaps; the high planes are zeros and compress away."""
    return np.ascontiguousarray(np.diff(places, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64))


def _rows(bucket, kind, number, hashes, places) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(bucket, pa.int64()), pa.array(kind, pa.int32()), pa.array(number, pa.int64()),
                                       pa.array(hashes, pa.binary()), pa.array(places, pa.binary())],
                                      ["bucket", "kind", "slice", "hashes", "places"])


def _dealt(bucket: np.ndarray, hashes: np.ndarray, places: np.ndarray, kind: int, number: int) -> pa.RecordBatch:
    """One row for each bucket that occurs, with its hashes and places in rising order."""
    order = np.argsort(bucket, kind="stable")
    bucket, hashes, places = bucket[order], hashes[order], places[order]
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, int)
    ends = np.r_[cuts[1:], len(bucket)]
    return _rows(bucket[cuts].astype(np.int64), [kind] * len(cuts), [number] * len(cuts),
                 [hashes[a:b].tobytes() for a, b in zip(cuts, ends)], [_pack(places[a:b]) for a, b in zip(cuts, ends)])


_REFERENCE, _PROBE, _TEXTS = 0, 1, 2


def _index_and_probes(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Reference blocks, rolling windows and, for each slice, its texts' keys and word offsets, all packed by bucket."""
    block = (window + 1) // 2

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                hashes, of = window_hashes(part.column("text"), block)
                length, place = np.diff(of), np.arange(len(hashes))
                within = place - np.repeat(of[:-1], length)
                whole = (within + block <= np.repeat(length, length)) & (np.repeat(length, length) >= window)
                reference = whole & (within % block == 0)
                bucket, rest = hashes % np.uint64(buckets), (hashes // np.uint64(buckets)).astype(np.uint32)
                for kind, rows in ((_REFERENCE, reference), (_PROBE, whole & ~reference)):
                    yield _dealt(bucket[rows], rest[rows], place[rows], kind, number)
                yield _rows([number % buckets], [_TEXTS], [number], [part.column("row_key").to_numpy().astype(np.int64).tobytes()],
                            [of.astype(np.int64).tobytes()])
                number += 1

    return docs.select("row_key", "text").mapInArrow(cut, _PACKED)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Unpack rows sorted by bucket and kind: (bucket, kind, slice, hash, place) with arrays of up to about CHUNK entries.

    Rows that describe texts come through one by one as they are.
    """
    held: list[tuple] = []
    size, current = 0, None

    def joined() -> tuple:
        number, hashes, places = zip(*held)
        wide = np.uint64 if len(hashes[0]) == 8 * len(places[0]) else np.uint32
        return (*current, np.repeat(number, [len(p) for p in places]), np.frombuffer(b"".join(hashes), wide), np.concatenate(places))

    for batch in batches:
        for bucket, kind, number, hashes, places in zip(*(c.to_pylist() for c in batch.columns)):
            if kind == _TEXTS:
                yield bucket, kind, number, hashes, places
                continue
            if held and ((bucket, kind) != current or size >= CHUNK):
                yield joined()
                held, size = [], 0
            current = bucket, kind
            held.append((number, hashes, _unpack(places)))
            size += len(held[-1][2])
    if held:
        yield joined()


def _found(number: np.ndarray, place: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Places that were found, one row for each slice."""
    if len(number):
        order = np.lexsort((place, number))
        number, place = number[order], place[order]
        cuts = np.flatnonzero(np.r_[True, number[1:] != number[:-1]])
        yield _rows([0] * len(cuts), [_PROBE] * len(cuts), number[cuts], [b""] * len(cuts),
                    [_pack(p) for p in np.split(place, cuts[1:])])


def _hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Probe the reference blocks of each bucket. Takes rows by bucket and kind; returns the places hit in each slice.

    Of the blocks only the distinct ones of a bucket are held, each with its first place, which is found when a second
    comes: a block is no hit for itself.
    """
    current, blocks = None, FirstPlaces()
    for bucket, kind, number, hashes, places in _chunks(batches):
        if kind == _TEXTS:
            yield _rows([0], [_TEXTS], [number], [hashes], [places])
            continue
        if bucket != current:
            current, blocks = bucket, FirstPlaces()
        if kind == _REFERENCE:
            yield from _found(*blocks.repeated(hashes, number, places))
        elif len(blocks.known):
            found = np.flatnonzero(blocks.marks()[hashes & np.uint32(0xFFFFF)])
            at = np.minimum(np.searchsorted(blocks.known, hashes[found]), len(blocks.known) - 1)
            found = found[blocks.known[at] == hashes[found]]
            yield from _found(number[found], places[found])


class FirstPlaces:
    """Distinct hashes, sorted, with the first place of each that has come once so far."""

    def __init__(self):
        self.known = np.zeros(0, np.uint64)
        self.number = self.place = np.zeros(0, np.int64)
        self._marks = None

    def marks(self) -> np.ndarray:
        """Which values the low 20 bits of the hashes have."""
        if self._marks is None:
            self._marks = np.zeros(1 << 20, bool)
            self._marks[self.known & self.known.dtype.type(0xFFFFF)] = True
        return self._marks

    def repeated(self, hashes: np.ndarray, number: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Add hashes; returns slice and place of all that have now come twice and were not returned before."""
        hashes = np.concatenate([self.known.astype(hashes.dtype), hashes])
        number, place = np.concatenate([self.number, number]), np.concatenate([self.place, place])
        order = np.argsort(hashes, kind="stable")
        hashes, number, place = hashes[order], number[order], place[order]
        first = np.r_[True, hashes[1:] != hashes[:-1]]
        alone = first & np.r_[first[1:], True]
        found = ~alone & (number >= 0)
        # A slice of -1 marks hashes whose first place has been returned.
        self.known, self.place, self._marks = hashes[first], place[first], None
        self.number = np.where(alone, number, -1)[first]
        return number[found], place[found]


def _by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places in slices to places in texts. Takes rows by slice, the slice's texts last."""
    places: list[np.ndarray] = []
    for batch in batches:
        for _, kind, _, hashes, packed in zip(*(c.to_pylist() for c in batch.columns)):
            if kind == _PROBE:
                places.append(_unpack(packed))
                continue
            if places:
                keys, of = np.frombuffer(hashes, np.int64), np.frombuffer(packed, np.int64)
                place = np.unique(np.concatenate(places))
                text = np.searchsorted(of, place, side="right") - 1
                cuts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
                ends = np.r_[cuts[1:], len(text)]
                yield pa.RecordBatch.from_arrays([pa.array(keys[text[cuts]]), pa.array(
                    [_pack(place[a:b] - of[text[a]]) for a, b in zip(cuts, ends)], pa.binary())], ["row_key", "places"])
            places = []


def _windows(candidates: DataFrame, window: int, buckets: int) -> DataFrame:
    """Extend the hits of each text to the windows around them, and pack the windows' hashes by bucket."""
    block = (window + 1) // 2
    far = window - block

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                hashes, of = window_hashes(part.column("text"), block)
                near = np.zeros(len(hashes) + 1, np.int64)
                for k, packed in enumerate(part.column("places").to_pylist()):
                    place = of[k] + _unpack(packed)
                    np.add.at(near, np.maximum(place - far, of[k]), 1)
                    np.add.at(near, place + 1, -1)
                place = np.arange(len(hashes))
                start = place[(np.cumsum(near)[:-1] > 0) & (place + window <= np.repeat(of[1:], np.diff(of)))]
                one, two = hashes[start], hashes[start + far]
                # Bucket and hash mix the two halves differently, so that windows are told apart by more than 64 bits.
                bucket = mix(two + np.uint64(3) * mix(one)) % np.uint64(buckets)
                yield _dealt(bucket, mix(one * np.uint64(HASH_BASE) + two), start, _PROBE, number)
                yield _rows([number % buckets], [_TEXTS], [number], [part.column("row_key").to_numpy().astype(np.int64).tobytes()],
                            [of.astype(np.int64).tobytes()])
                number += 1

    return candidates.select("row_key", "text", "places").mapInArrow(extend, _PACKED)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows whose hash occurs twice or more in a bucket. Takes rows by bucket; returns the places in each slice."""
    current, windows = None, FirstPlaces()
    for bucket, kind, number, hashes, places in _chunks(batches):
        if kind == _TEXTS:
            yield _rows([0], [_TEXTS], [number], [hashes], [places])
            continue
        if bucket != current:
            current, windows = bucket, FirstPlaces()
        yield from _found(*windows.repeated(hashes, number, places))


def _gathered(packed: DataFrame, match) -> DataFrame:
    """Match packed rows bucket by bucket, and give the places found in each text: row_key, places."""
    found = packed.repartition("bucket").sortWithinPartitions("bucket", "kind").mapInArrow(match, _PACKED)
    return found.repartition("slice").sortWithinPartitions("slice", "kind").mapInArrow(_by_text, "row_key long, places binary")


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that a repeated window covers: doc_id, n_words, n_removed, kept_text (null if nothing goes).

    A window is `window` consecutive words of one text; it repeats if the same
    words start anywhere else, in the same text too. Windows are judged on the
    texts as they come in. Texts with fewer words than a window, null and empty
    ones included, stay whole. Repeated rows remove each other.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = 1 + size // BUCKET_BYTES
    # Repeated rows have one key; their hits and windows are the same.
    hits = stored(_gathered(_index_and_probes(keyed, window, buckets), _hits)).dropDuplicates(["row_key"])
    candidates = stored(keyed.join(hits, "row_key"))
    windows = stored(_gathered(_windows(candidates, window, buckets), _repeated)).dropDuplicates(["row_key"])
    schema = "row_key long, n_removed long, kept_text string"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                removed, kept = [], []
                data, offsets = text_buffer(part.column("text"))
                starts, ends, of = word_spans(data, offsets, marked(SPACE_BYTES))
                view = data.tobytes()
                for k, packed in enumerate(part.column("places").to_pylist()):
                    cover = np.zeros(of[k + 1] - of[k] + 1, np.int64)
                    place = _unpack(packed)
                    cover[place] += 1
                    cover[place + window] -= 1
                    stay = np.flatnonzero(np.cumsum(cover)[:-1] == 0) + of[k]
                    removed.append(int(of[k + 1] - of[k] - len(stay)))
                    kept.append(b" ".join(view[a:b] for a, b in zip(starts[stay].tolist(), ends[stay].tolist())).decode())
                yield pa.RecordBatch.from_arrays([part.column("row_key"), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                                 ["row_key", "n_removed", "kept_text"])

    texts = candidates.drop("places").dropDuplicates(["row_key"])
    return texts.join(windows, "row_key").select("row_key", "text", "places").mapInArrow(remove, schema)


def repeat_digests(docs: DataFrame, window: int = 35) -> DataFrame:
    """For every row: doc_id, n_words, n_removed and kept_sha256 (of the kept words, joined by one space)."""
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    all_rows = stored(docs.select("doc_id", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("row_key"), words.alias("words"))
                      .select("doc_id", "row_key", F.when(F.col("words") == "", 0).otherwise(
                          F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1).cast("long").alias("n_words"),
                          F.sha2("words", 256).alias("whole_sha256")))
    changed = remove_repeats(docs, window).select("row_key", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
    return all_rows.join(changed, "row_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
