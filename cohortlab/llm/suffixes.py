"""Removal of byte strings that stand elsewhere too, by a depth-limited radix sort of suffixes.

Suffixes are ordered only through the window length, most significant digit first, and a group of one leaves the sort
after each pass. What is still together after the last pass are exactly the windows that repeat.

The first digit is wide, and it isn't read at the start of a suffix: it is the string with the smallest hash in the
window. Equal windows have it at the same place, and so do most neighbouring windows, which then travel as one run.
Runs without a second of their digit are done, and those equal as a whole to another one repeat as a whole. Only the
others, mostly at the ends of copied passages, are sorted suffix by suffix in the further passes of eight bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.buffers import byte_hashes, mix, slices, text_buffer
from cohortlab.llm.frames import stored, whole_groups

#: Bytes that are hashed at once.
PIECE = (1 << 20) - 4096
#: Runs that a task gathers before it looks for equal ones among them.
GATHERED = 1 << 20
#: Different runs of one digit that are sorted in one task.
CROWD = 1 << 14
_RUN = "digit long, run long, row_key long, start long, windows long, copies long"


def runs(data: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Runs of neighbouring windows with the same first digit: digit, hash of the whole run, text, start in it, windows."""
    width = window // 3
    span = window - width + 1
    found = [np.zeros((5, 0), np.uint64)]
    for low in range(0, len(data) - window + 1, PIECE):
        own = data[low: low + PIECE + window - 1]
        place = np.arange(len(own) - width + 1)
        digit = byte_hashes(own, place, place + width)
        least = (digit & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
        reach = 1
        while 2 * reach <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        least = np.minimum(least[: len(least) - (span - reach)], least[span - reach:])
        start = np.arange(len(least))
        text = np.searchsorted(offsets, low + start, side="right") - 1
        inside = low + start + window <= offsets[text + 1]
        start, text, at = start[inside], text[inside], (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        if len(start):
            first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])])
            last = np.r_[first[1:], len(start)] - 1
            found.append(np.stack([digit[at[first]], byte_hashes(own, start[first], start[last] + window), text[first].astype(np.uint64),
                                   (low + start[first] - offsets[text[first]]).astype(np.uint64), (last - first + 1).astype(np.uint64)]))
    return np.concatenate(found, axis=1)


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Which of the suffixes that start at `starts` share their first `depth` bytes with another one of them."""
    width = min(8, depth)
    digits = np.zeros(max(0, len(data) - width + 1), np.uint64)
    for k in range(width):
        digits = digits << np.uint64(8) | data[k: len(digits) + k]
    left, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in [*range(0, depth - width, width), depth - width]:
        digit = digits[starts[left] + at]
        order = np.lexsort((digit, group))
        left, group, digit = left[order], group[order], digit[order]
        new = np.r_[True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])][:len(left)]
        together = ~(new & np.r_[new[1:], True][:len(left)])
        left, group = left[together], np.cumsum(new)[together]
    out = np.zeros(len(starts), bool)
    out[left] = True
    return out


def _all_runs(keyed: DataFrame, window: int) -> DataFrame:
    """The runs of all texts with the number of equal ones in their task.

    Of equal runs in a task only the first asks for others under its digit; the
    rest are known to repeat and get a digit of their own. So a passage that a
    third of all texts share brings one row per task to its digit.
    """
    def ask(held: list[np.ndarray]) -> pa.RecordBatch:
        digit, run, key, start, windows = np.concatenate(held, axis=1)
        order = np.lexsort((run, digit))
        digit, run, key, start, windows = (x[order] for x in (digit, run, key, start, windows))
        new = np.r_[True, (digit[1:] != digit[:-1]) | (run[1:] != run[:-1])]
        copies = np.diff(np.r_[np.flatnonzero(new), len(new)])[np.cumsum(new) - 1]
        digit = np.where(new, digit, mix(key + mix(start)))
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (digit, run, key, start, windows, copies)],
                                          ["digit", "run", "row_key", "start", "windows", "copies"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch, "text", PIECE):
                found = runs(*text_buffer(part.column("text")), window)
                found[2] = part.column("row_key").to_numpy().view(np.uint64)[found[2].astype(np.int64)]
                held.append(found)
                if sum(h.shape[1] for h in held) > GATHERED:
                    yield ask(held)
                    held = []
        if sum(h.shape[1] for h in held):
            yield ask(held)

    return keyed.select("row_key", "text").mapInArrow(cut, _RUN)


def _buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All byte strings of a column back to back, and the offsets between them."""
    texts = column.to_pylist()
    return np.frombuffer(b"".join(texts), np.uint8), np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64)


def _sorted_apart(unclear: DataFrame, window: int) -> DataFrame:
    """Windows that repeat among runs of one digit: row_key, starts. Takes digit, row_key, start, sure and text."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["digit"]):
            data, offsets = _buffer(group["text"])
            windows = np.diff(offsets) - window + 1
            run = np.repeat(np.arange(len(windows)), windows)
            nth = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
            found = repeated_suffixes(data, offsets[run] + nth, window) & ~group["sure"].to_numpy()[run]
            yield pa.RecordBatch.from_arrays([pa.array(group["row_key"].to_numpy()[run[found]]),
                                              pa.array(group["start"].to_numpy()[run[found]] + nth[found])], ["row_key", "start"])

    return unclear.repartition("digit").sortWithinPartitions("digit").mapInArrow(sort, "row_key long, start long")


def _counted_apart(crowded: DataFrame, window: int) -> DataFrame:
    """The same for digits with very many different runs: their windows are counted by hash, wherever they are."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _buffer(batch.column("text"))
            count = np.diff(offsets) - window + 1
            run = np.repeat(np.arange(len(count)), count)
            nth = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
            low = offsets[run] + nth
            yield pa.RecordBatch.from_arrays(
                [pa.array(byte_hashes(data, low, low + window).view(np.int64)), pa.array(batch.column("row_key").to_numpy()[run]),
                 pa.array(batch.column("start").to_numpy()[run] + nth), pa.array(batch.column("sure").to_numpy(zero_copy_only=False)[run])],
                ["hash", "row_key", "start", "sure"])

    every = stored(crowded.select("row_key", "start", "sure", "text").mapInArrow(windows, "hash long, row_key long, start long, sure boolean"))
    often = every.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1")
    return every.filter(~F.col("sure")).join(often, "hash").select("row_key", "start")


def _unclear(candidates: DataFrame, window: int) -> DataFrame:
    """The bytes of all runs that have to be sorted."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", PIECE):
                rows = []
                for key, text, own in zip(*(part.column(c).to_pylist() for c in ("row_key", "text", "runs"))):
                    text = text.encode()
                    rows += [(r["digit"], key, r["start"], r["sure"], r["crowded"], text[r["start"]: r["start"] + r["windows"] + window - 1])
                             for r in own if r["unclear"]]
                if rows:
                    types = pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.binary()
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                     ["digit", "row_key", "start", "sure", "crowded", "text"])

    return candidates.select("row_key", "text", "runs").mapInArrow(
        cut, "digit long, row_key long, start long, sure boolean, crowded boolean, text binary")


def remove_repeated_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove every byte that a repeated string of `window` bytes covers.

    A string repeats if the same bytes start anywhere else, in the same text
    too; strings don't reach from one text into the next, and are judged on the
    texts as they come in. One row for each document in which something may
    repeat: doc_id, row_key (a hash of doc_id and text), n_removed, n_spans
    (removed stretches) and `kept`, the other bytes, which need not be whole
    characters. Documents without a row stay as they are, as do null, empty and
    short ones. Repeated rows remove each other.
    """
    keyed = with_row_key(docs)
    same = Window.partitionBy("digit", "run")
    judged = (_all_runs(keyed, window).repartition("digit")
              .withColumn("nth", F.row_number().over(same.orderBy("row_key", "start")))
              .withColumn("sure", F.sum("copies").over(same) > 1)
              .withColumn("different", F.count_if(F.col("nth") == 1).over(Window.partitionBy("digit")))
              .withColumn("unclear", (F.col("nth") == 1) & (F.col("different") > 1)).filter("sure or unclear")
              .withColumn("crowded", F.col("different") > CROWD))
    by_row = judged.groupBy("row_key").agg(F.collect_list(F.struct("start", "windows", "sure", "unclear", "crowded", "digit")).alias("runs"))
    candidates = stored(keyed.join(by_row, "row_key"))
    unclear = stored(_unclear(candidates, window))
    found = _sorted_apart(unclear.filter(~F.col("crowded")), window).unionByName(_counted_apart(unclear.filter("crowded"), window))
    starts = found.groupBy("row_key").agg(F.collect_list("start").alias("starts"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", PIECE):
                removed, spans, kept = [], [], []
                for text, own, single in zip(*(part.column(c).to_pylist() for c in ("text", "runs", "starts"))):
                    text = np.frombuffer(text.encode(), np.uint8)
                    cover = np.zeros(len(text) + 1, np.int64)
                    low = np.array([r["start"] for r in own if r["sure"]] + (single or []), np.int64)
                    high = np.array([r["start"] + r["windows"] - 1 for r in own if r["sure"]] + (single or []), np.int64) + window
                    np.add.at(cover, low, 1)
                    np.add.at(cover, high, -1)
                    gone = np.cumsum(cover)[:-1] > 0
                    removed.append(int(gone.sum()))
                    spans.append(int((gone & ~np.r_[False, gone[:-1]]).sum()))
                    kept.append(text[~gone].tobytes())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("row_key"), pa.array(removed, pa.int64()),
                                                  pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                                 ["doc_id", "row_key", "n_removed", "n_spans", "kept"])

    return candidates.join(starts, "row_key", "left").select("doc_id", "row_key", "text", "runs", "starts").mapInArrow(
        remove, f"doc_id {id_type}, row_key long, n_removed long, n_spans long, kept binary")


def with_row_key(docs: DataFrame) -> DataFrame:
    """doc_id, text (null becomes empty) and a hash of both."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.withColumn("row_key", F.xxhash64("doc_id", "text"))
