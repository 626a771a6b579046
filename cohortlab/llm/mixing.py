"""Mix sources to target weights by dealing out equal blocks of words.

Each source's documents form one stream of words, cut into blocks of equal length; small sources have shorter
blocks, so that they too come near their target. The output shards get blocks by the Sainte-Laguë rule: the next
block always goes to the source with the highest quotient target / (2 * blocks so far + 1), its target counted in
its own blocks. A source's blocks are then drawn in a seeded order, each once before any twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.buffers import slices
from cohortlab.llm.frames import running_totals
from cohortlab.llm.permutation import permute

WORD = r"[^\x20\x09-\x0D]+"
#: Into how many blocks the mix is cut for each source, on average.
SOURCE_BLOCKS = 256
#: Blocks that a source has at least, unless it has fewer words.
LEAST_BLOCKS = 50
ROWS_PER_BUCKET = 20_000
_WORDS = re.compile(WORD)
RUNS = T.ArrayType(T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("first_word", T.LongType()),
                                 T.StructField("words", T.LongType())]))


def capped_shares(weights: np.ndarray, caps: np.ndarray, total: float) -> np.ndarray:
    """Share `total` by weight; no share passes its cap, and what is cut off is shared again among the rest."""
    shares, free = np.zeros(len(weights)), np.ones(len(weights), bool)
    while free.any():
        left = total - shares[~free].sum()
        shares[free] = left * weights[free] / weights[free].sum()
        over = free & (shares > caps)
        if not over.any():
            break
        shares[over] = caps[over]
        free &= ~over
    return shares


def highest_quotients(targets: np.ndarray, limits: np.ndarray, blocks: int) -> np.ndarray:
    """How many of `blocks` each source gets when every block goes to the highest quotient target / (2k + 1).

    No source gets more than its limit; equal quotients go to the earlier source.
    """
    targets = np.asarray(targets, float)
    limits = np.where(targets > 0, limits, 0).astype(np.int64)
    blocks = min(blocks, int(limits.sum()))
    counts = lambda level: np.fmin(limits, np.floor((targets / level + 1) / 2)).astype(np.int64)
    low, high = 0.0, float(targets.max(initial=0)) * 2 + 1
    for _ in range(200):  # the highest level at which at most `blocks` quotients lie above it
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (low, middle) if counts(middle).sum() <= blocks else (middle, high)
    seats = counts(high)
    while seats.sum() < blocks:
        quotients = np.where(seats < limits, targets / (2 * seats + 1), -1)
        seats[np.argmax(quotients)] += 1
    return seats


def shard_quotas(targets: np.ndarray, limits: np.ndarray, blocks: int, shards: int) -> np.ndarray:
    """Blocks of each source (row) in each shard (column); every shard goes on where the one before it stopped."""
    upto = [highest_quotients(targets, limits, blocks * (k + 1) // shards) for k in range(shards)]
    return np.diff(np.array([np.zeros(len(targets), np.int64), *upto]), axis=0).T


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> list[dict]:
    """Size and target of every source, in code point order with null last; weights repeat in that order.

    The mix holds `share` times all words, and no source more than `most` times
    its own. One small record per source comes to the driver, no documents.
    """
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    found = sorted(found, key=lambda r: (r["source"] is None, r["source"] or ""))
    size = np.array([r["source_size"] for r in found], float)
    by_rank = np.array([weights[k % len(weights)] for k in range(len(found))], float)
    targets = capped_shares(by_rank, most * size, share * size.sum())
    return [{"source": r["source"], "source_size": int(r["source_size"]), "target": float(t)} for r, t in zip(found, targets)]


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add `size`, the number of words of each text; null has none. A column of that name is replaced."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


@dataclass
class Mix:
    """What every source gives to each shard: its words, the blocks they are cut into, and those given up to each shard."""

    sizes: np.ndarray
    blocks: np.ndarray
    upto: np.ndarray
    seed: int

    def pieces(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Row, shard, first word and word count of every piece that the mix takes, by row and word."""
        size, before, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("size", "before", "source_rank"))
        words_of, blocks_of = np.maximum(self.sizes[rank], 1), self.blocks[rank]
        # Block k starts at word k * words // blocks, so that the blocks of a source differ by one word at most.
        first, last = ((before + 1) * blocks_of - 1) // words_of, ((before + size) * blocks_of - 1) // words_of
        n = np.where(size > 0, last - first + 1, 0)
        row = np.repeat(np.arange(len(n)), n)
        block = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        held = blocks_of[row]
        start = np.maximum(block * words_of[row] // held, before[row])
        words = np.minimum((block + 1) * words_of[row] // held, (before + size)[row]) - start
        draw = permute(block, held, self.seed) if len(row) else block
        # A block comes up once in every round of draws of its source; the quota ends in the second at the latest.
        draws = np.stack([draw, draw + held], 1).ravel()
        row, start, words = (np.repeat(x, 2) for x in (row, start, words))
        drawn = draws < self.upto[rank[row], -1]
        row, start, words, draws = row[drawn], start[drawn], words[drawn], draws[drawn]
        return row, (draws[:, None] >= self.upto[rank[row]]).sum(1), start - before[row], words


def _placed(sized: DataFrame, weights: Sequence[float], share: float, shards: int, seed: int, source_blocks: int) -> tuple[DataFrame, Mix]:
    """The documents with their place in their source's stream of words, and the plan of the mix."""
    plan = source_targets(sized, weights, share)
    sizes = np.array([p["source_size"] for p in plan], np.int64)
    width = max(1, round(share * int(sizes.sum()) / (source_blocks * max(1, len(plan)))))
    held = np.minimum(np.maximum(-(-sizes // width), LEAST_BLOCKS), sizes)
    wanted = np.array([p["target"] for p in plan]) * held / np.maximum(sizes, 1)
    quotas = shard_quotas(wanted, 2 * held, round(wanted.sum()), shards)
    ranked = sized.sparkSession.createDataFrame(
        [(k, p["source"], p["source_size"], p["target"]) for k, p in enumerate(plan)],
        "source_rank int, named_source string, source_size long, target double")
    ranked = sized.join(F.broadcast(ranked), F.col("source").eqNullSafe(F.col("named_source"))).drop("named_source")
    placed = running_totals(ranked, ["source_rank"], "doc_id", "size", max(1, sized.count() // ROWS_PER_BUCKET))
    return placed, Mix(sizes, held, np.cumsum(quotas, axis=1), seed)


def mix_sources(sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, shards: int = 8,
                seed: int = 0, source_blocks: int = SOURCE_BLOCKS) -> DataFrame:
    """What the mix takes of every document: doc_id, source, size, source_size, target, taken and runs.

    Takes documents with their `size` (see `with_sizes`). `runs` lists the
    pieces (shard, first_word, words) in the order of the document's words; a
    piece taken twice is listed twice, one after the other. Documents without
    words, null texts included, have no runs. Repeated rows count each on their
    own. No document is taken more than twice, and the same input gives the
    same mix.
    """
    placed, mix = _placed(sized.select("doc_id", "source", "size"), weights, share, shards, seed, source_blocks)
    kept = ["doc_id", "source", "size", "source_size", "target"]
    schema = T.StructType([*placed.select(*kept).schema, T.StructField("taken", T.LongType()), T.StructField("runs", RUNS)])

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, shard, first, words = mix.pieces(batch)
            taken = np.bincount(row, weights=words, minlength=batch.num_rows).astype(np.int64)
            pieces = pa.StructArray.from_arrays([pa.array(shard.astype(np.int32)), pa.array(first), pa.array(words)],
                                                ["shard", "first_word", "words"])
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)), pieces)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(taken), runs], schema.names)

    return placed.select(*kept, "before", "source_rank").mapInArrow(take, schema)


def _cut(text: str, runs: list[tuple[int, int]]) -> str:
    """The words of the runs (first word, words), with the white space between neighbours as it is in the text."""
    spans = [m.span() for m in _WORDS.finditer(text)]
    if sum(words for _, words in runs) == len(spans):
        return text
    pieces: list[str] = []
    upto = None
    for first, words in runs:
        last = first + words - 1
        if upto == first:
            pieces.append(text[spans[first - 1][1]: spans[last][1]])
        else:
            pieces += ["\n"] * bool(pieces) + [text[spans[first][0]: spans[last][1]]]
        upto = last + 1
    return "".join(pieces)


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, shards: int = 8,
                    seed: int = 0, source_blocks: int = SOURCE_BLOCKS) -> DataFrame:
    """The mix as documents with the columns of `docs`, holding the text that is taken (see `mix_sources`).

    There is one row for each document and pass that takes words of it. Words
    that the mix takes once are in the first pass; those taken twice are also
    in the second, which repeats the doc_id in a row of its own.
    """
    columns = ["doc_id", "text", "source", *(c for c in docs.columns if c not in ("doc_id", "text", "source", "n_chars"))]
    # Other columns travel as one, so that their names can't clash.
    packed = docs.select("doc_id", "text", "source", F.struct(*[docs[c] for c in columns[3:]], F.lit(0).alias("_")).alias("others"))
    placed, mix = _placed(with_sizes(packed), weights, share, shards, seed, source_blocks)
    kept = ["doc_id", "text", "source", "others"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                row, _, first, words = mix.pieces(batch)
                again = np.zeros(len(row), bool)
                again[1:] = (row[1:] == row[:-1]) & (first[1:] == first[:-1])
                rows, texts = [], []
                for second in (False, True):
                    of, runs = row[again == second], list(zip(first[again == second].tolist(), words[again == second].tolist()))
                    cuts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]]) if len(of) else np.zeros(0, int)
                    for a, b in zip(cuts, [*cuts[1:], len(of)]):
                        rows.append(of[a])
                        texts.append(_cut(batch.column("text")[int(of[a])].as_py(), runs[a:b]))
                at = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch.column(c).take(at) for c in kept], kept)

    taken = placed.select(*kept, "size", "before", "source_rank").mapInArrow(cut, placed.select(*kept).schema)
    new = {"n_chars": F.length("text").cast("long"), "doc_id": F.col("doc_id"), "text": F.col("text"), "source": F.col("source")}
    return taken.select(*[new[c].alias(c) if c in new else F.col("others")[c].alias(c) for c in docs.columns])
