"""Exact deduplication with counting quotient filters.

A fingerprint is split into a quotient (its high bits) and a remainder. A filter keeps the
quotients that occur, how many remainders each has, the sorted remainders and their counts, so that no fingerprint is
lost and filters merge like sorted lists. Only texts whose fingerprint counts more than one are compared by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.frames import stored

SPACES = r"[\x20\x09-\x0D]+"
#: Fingerprints in a filter range at most, about.
RANGE_ROWS = 1 << 17


@dataclass
class CountingQuotientFilter:
    """Fingerprints of one range: the quotients that occur, how many remainders each has, the remainders and their counts."""

    quotients: np.ndarray
    runs: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray
    quotient_bits: int

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray, quotient_bits: int) -> CountingQuotientFilter:
        """From 64-bit fingerprints in any order; equal ones add up their counts."""
        order = np.argsort(fingerprints, kind="stable")
        fingerprints, counts = fingerprints[order], counts[order]
        first = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]][:len(fingerprints)])
        counts = np.add.reduceat(counts, first) if len(first) else counts
        shift = np.uint64(64 - quotient_bits)
        quotients, runs = np.unique((fingerprints[first] >> shift).astype(np.uint32), return_counts=True)
        return cls(quotients, runs.astype(np.uint32), fingerprints[first] & ((np.uint64(1) << shift) - np.uint64(1)), counts, quotient_bits)

    def fingerprints(self) -> np.ndarray:
        quotients = np.repeat(self.quotients.astype(np.uint64), self.runs)
        return (quotients << np.uint64(64 - self.quotient_bits)) | self.remainders

    def merge(self, *others: CountingQuotientFilter) -> CountingQuotientFilter:
        """One filter that counts what all of them count."""
        every = [self, *others]
        return self.build(np.concatenate([f.fingerprints() for f in every]), np.concatenate([f.counts for f in every]),
                          self.quotient_bits)


def repeated_fingerprints(rows: DataFrame, fingerprint: str, total: int, quotient_bits: int = 10) -> DataFrame:
    """The values of a long column that occur more than once, with their counts.

    Every task builds one filter for each range of fingerprints; the filters of
    a range are then merged. A value that fills a third of all rows is one entry
    of each filter.
    """
    ranges = max(1, -(-total // RANGE_ROWS))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = [b.column(0).to_numpy().astype(np.int64).view(np.uint64) for b in batches]
        values = np.concatenate(values) if values else np.zeros(0, np.uint64)
        of = values % np.uint64(ranges)
        order = np.argsort(of, kind="stable")
        cuts = np.searchsorted(of[order], np.arange(ranges + 1, dtype=np.uint64))
        for k in np.flatnonzero(np.diff(cuts)):
            own = values[order[cuts[k]: cuts[k + 1]]]
            f = CountingQuotientFilter.build(own, np.ones(len(own), np.int64), quotient_bits)
            yield pa.RecordBatch.from_arrays([pa.array([int(k)]), *(pa.array([x.tobytes()], pa.binary()) for x in (
                f.quotients, f.runs, f.remainders, f.counts))], ["part", "quotients", "runs", "remainders", "counts"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        filters = [CountingQuotientFilter(np.frombuffer(r.quotients, np.uint32), np.frombuffer(r.runs, np.uint32),
                                          np.frombuffer(r.remainders, np.uint64), np.frombuffer(r.counts, np.int64), quotient_bits) for r in group.itertuples()]
        merged = filters[0].merge(*filters[1:])
        often = merged.counts > 1
        return pd.DataFrame({"fingerprint": merged.fingerprints()[often].view(np.int64), "copies": merged.counts[often]})

    parts = rows.select(fingerprint).mapInArrow(build, "part long, quotients binary, runs binary, remainders binary, counts binary")
    return parts.groupBy("part").applyInPandas(merge, "fingerprint long, copies long")


def with_normal_text(docs: DataFrame) -> DataFrame:
    """Add `normal_text`, each run of white space replaced by one space and null by nothing, and its `fingerprint`."""
    return (docs.withColumn("normal_text", F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " "))
            .withColumn("fingerprint", F.xxhash64("normal_text")))


def exact_copies(docs: DataFrame) -> DataFrame:
    """For every row: doc_id, keep_id, group_size, kept and text_sha256 (of the normalised text).

    The row with the smallest doc_id of equal texts is kept; a null doc_id
    comes last. If that doc_id occurs more than once among them, one of its
    rows is kept. Null and empty texts are equal. Only texts that may have
    copies are compared, and equal ones are counted before they are shuffled.
    """
    normal = with_normal_text(docs.select("doc_id", "text"))
    digests = stored(normal.select("doc_id", "fingerprint", F.sha2("normal_text", 256).alias("text_sha256")))
    repeated = stored(repeated_fingerprints(digests, "fingerprint", digests.count()))
    # Grouping by the text itself compares bytes, so texts that only share a fingerprint stay apart.
    groups = (normal.join(repeated.select("fingerprint"), "fingerprint", "left_semi")
              .groupBy("normal_text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .filter("group_size > 1")
              .select(F.sha2("normal_text", 256).alias("text_sha256"), "keep_id", "group_size"))
    # Rows with the same id and text are counted first, so that any number of them crosses the join as one.
    alike = digests.groupBy("doc_id", "text_sha256").agg(F.count("*").cast("int").alias("alike"))
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)
    return (alike.join(groups, "text_sha256", "left")
            .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
            .withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("alike"))))
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), stays.alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without those whose text an earlier doc_id has (see `exact_copies`); all columns stay as they are."""
    copies = stored(exact_copies(docs))
    dropped = copies.filter(~F.col("kept"))
    # An id may be missing or repeat, so rows are matched by id and text.
    text_sha256 = F.sha2(F.regexp_replace(F.coalesce(docs["text"], F.lit("")), SPACES, " "), 256)
    if dropped.filter(F.col("doc_id").eqNullSafe(F.col("keep_id"))).isEmpty():
        return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (text_sha256 == dropped["text_sha256"]), "left_anti")
    # Rows with the same id and text can't be told apart by a join: keep the kept ones, and one of those that are alike.
    kept = copies.filter("kept")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), text_sha256.alias("row_sha256"))
    return (rows.join(kept, rows["row_id"].eqNullSafe(kept["doc_id"]) & (rows["row_sha256"] == kept["text_sha256"]), "left_semi")
            .dropDuplicates(["row_id", "row_sha256"]).select("row.*"))
