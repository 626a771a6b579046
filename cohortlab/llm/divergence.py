"""How far the sources of a language are apart in the words they use, and which words give each source away.

Every source has a smoothed share for each term that its language keeps. The distance of two sources is a sum over all
these terms, but a term only enters it by its two counts. So the terms of a language are dealt into blocks, and each
block into a matrix with one row for each term and an indicator column for each source and count level. The product of
the matrix with its transpose holds, for any two sources, how many terms have which pair of levels. These joint tables
are then priced, cell by cell. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.buffers import byte_hashes, slices, text_buffer, word_spans
from cohortlab.llm.frames import stored

#: Shares are parts of this number.
WHOLE = 1_000_000_000
#: Added to every count, so that no share is zero.
SMOOTHING = 2
#: Cells of a block: its terms by the sources of their language.
BLOCK_CELLS = 1 << 19
#: Indicator columns that are multiplied at once.
COLUMNS = 2048

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.array([chr(b).isalpha() or b >= 128 for b in range(128)] + [True] * 128)


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans of a buffer as an array of strings."""
    lengths = ends - starts
    offsets = np.r_[0, np.cumsum(lengths)]
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places]))


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences `n` and documents `docs` of every term per lang and source.

    Terms are runs of letters, where all but ASCII counts as a letter; A-Z are
    lower-cased.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                # Documents come by group, so that after a stable sort by term so do the words of each term.
                part = pa.Table.from_batches([part]).sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
                data, offsets = text_buffer(part["text"])
                data = _LOWER[data]
                starts, ends, of = word_spans(data, offsets, _IS_WORD)
                if not len(starts):
                    continue
                names = [part[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in ("lang", "source")]
                group = np.cumsum(np.r_[False, np.any([n[1:] != n[:-1] for n in names], axis=0)])
                doc = np.repeat(np.arange(len(of) - 1), np.diff(of))
                hashes = byte_hashes(data, starts, ends)
                order = np.argsort(hashes, kind="stable")
                hashes, doc = hashes[order], doc[order]
                term = np.r_[True, (hashes[1:] != hashes[:-1]) | (group[doc[1:]] != group[doc[:-1]])]
                first = np.flatnonzero(term)
                fresh = np.add.reduceat((term | np.r_[True, doc[1:] != doc[:-1]]).astype(np.int64), first)
                row, at = pa.array(doc[first]), order[first]
                yield pa.RecordBatch.from_arrays(
                    [part["lang"].combine_chunks().take(row), part["source"].combine_chunks().take(row), _strings(data, starts[at], ends[at]),
                     pa.array(np.diff(np.r_[first, len(doc)])), pa.array(fresh)], ["lang", "source", "term", "n", "docs"])

    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed shares of a source that has `total` occurrences of the language's `terms`."""
    level, place = np.unique(counts, return_inverse=True)
    return np.array([1 + WHOLE * (int(n) + SMOOTHING) // (total + SMOOTHING * terms) for n in level], np.int64)[place]


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The part of a distance that shares p and q of one term make up."""
    return (p - q) * (p - q) // (p + q)


def distances(levels: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Distances of all pairs of sources over the terms of a block: rows of `levels` (counts) and of their `share`.

    Rows come by rising counts. A block with too many different levels is cut
    in two, so that rare terms, which are alike, are multiplied together.
    """
    terms, sources = levels.shape
    keys = levels + np.arange(sources) * (levels.max(initial=0) + 1)
    columns, first, place = np.unique(keys, return_index=True, return_inverse=True)
    if terms > 1 and (len(columns) > COLUMNS or len(columns) * terms > COLUMNS ** 2):
        return distances(levels[: terms // 2], share[: terms // 2]) + distances(levels[terms // 2:], share[terms // 2:])
    source, column_share = first % sources, share.ravel()[first]
    hot = np.zeros((terms, len(columns)), np.float32)
    hot[np.repeat(np.arange(terms), sources), place.ravel()] = 1
    out = np.zeros((sources, sources), np.int64)
    for low in range(0, len(columns), COLUMNS):
        joint = hot[:, low: low + COLUMNS].T @ hot
        i, j = np.nonzero(joint)
        np.add.at(out, (source[low + i], source[j]), joint[i, j].astype(np.int64) * price(column_share[low + i], column_share[j]))
    return out


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare all sources of each lang by the terms that at least `least_docs` of the lang's documents have.

    Rows (lang, source, part, item, value, rank): with part `pair`, `item` is
    another source of the lang and `value` their distance; with part `term`, it
    is one of the `top` terms that set the source off from its whole lang. Ranks
    go by falling value, then by item. Null text, lang and source count as
    empty. A source without terms is compared too, a lang without terms has
    distances of zero, and a lang with one source has no pairs.
    """
    terms = stored(term_counts(docs).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts")).filter(F.col("docs") >= least_docs))
    totals = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    # The result has a row for each two sources of a lang, so their list is short beside it.
    langs = stored(groups.join(totals, ["lang", "source"], "left").groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("sources"))
        .join(kept, "lang", "left").select("lang", "sources", F.coalesce("terms", F.lit(0)).alias("terms")))
    parts = F.ceil(F.col("terms") * F.size("sources") / BLOCK_CELLS)
    dealt = (terms.join(langs.select("lang", parts.alias("parts")), "lang")
             .groupBy("lang", F.pmod(F.xxhash64("term"), F.col("parts")).alias("part"))
             .agg(F.collect_list(F.struct("term", "counts")).alias("block")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield from _compare(*(batch.column(c)[k].as_py() for c in ("lang", "sources", "terms", "block")), top)

    found = langs.join(dealt, "lang", "left").select("lang", "sources", "terms", "block").mapInArrow(
        compare, "lang string, source string, part string, item string, value long")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).filter((F.col("part") == "pair") | (F.col("rank") <= top))


def _compare(lang: str, sources: list[dict], terms: int, block: list[dict] | None, top: int) -> Iterator[pa.RecordBatch]:
    """Distances of all sources over one block of terms, and the block's terms that set each source off most."""
    names = [s["source"] for s in sources]
    number = {name: k for k, name in enumerate(names)}
    block = sorted(block or [], key=lambda t: t["term"].encode())
    levels = np.zeros((len(block), len(names)), np.int64)
    for k, term in enumerate(block):
        for c in term["counts"]:
            levels[k, number[c["source"]]] = c["n"]
    share = np.stack([shares(levels[:, k], s["n"], terms) for k, s in enumerate(sources)], axis=1)
    rows = []
    whole = shares(levels.sum(1), sum(s["n"] for s in sources), terms)
    for k, name in enumerate(names):
        own = np.flatnonzero((levels[:, k] > 0) & (share[:, k] > whole))
        value = price(share[own, k], whole[own])
        rows += [(name, "term", block[own[i]]["term"], int(value[i])) for i in np.argsort(-value, kind="stable")[:top]]
    rising = np.argsort(levels.sum(1), kind="stable")
    value = distances(levels[rising], share[rising]) if len(block) else np.zeros((len(names),) * 2, np.int64)
    rows += [(a, "pair", b, int(value[i, j])) for i, a in enumerate(names) for j, b in enumerate(names) if i != j]
    if rows:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.string(), pa.int64()))]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows)), *columns], ["lang", "source", "part", "item", "value"])
