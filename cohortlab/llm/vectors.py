"""Near-duplicate vectors with a pivot-permutation index.

A vector is described by its nearest pivots, in order of their distance. Inverted lists hold, for each pivot, the
vectors that have it among their nearest. Two vectors are candidates if their descriptions share enough pivots, and
links if their cosine is high enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.buffers import mix
from cohortlab.llm.components import connected_components, spanning_forest
from cohortlab.llm.frames import stored, whole_groups

#: Nearest pivots that describe a vector, and how many of them two candidates share at least.
DESCRIBED_BY = 8
SHARED = 2
#: Vectors of one pivot list that are compared in one piece.
BLOCK = 1024
#: Share of the links within a sample that the pivots must find, and the vectors of that sample at most.
SAMPLE_RECALL = 0.995
SAMPLE = 4096


def pivot_count(rows: int) -> int:
    """Pivots for so many distinct vectors: as lists grow no faster than the square root, so does their number."""
    return max(32, math.ceil(4 * math.sqrt(rows)))


def unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of length one in double precision; shorter vectors are padded with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks)
    flat, ends = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64), vectors.offsets.to_numpy().astype(np.int64)
    length = np.diff(ends)
    out = np.zeros((len(vectors), width))
    out[np.repeat(np.arange(len(length)), length), np.arange(length.sum()) - np.repeat(ends[:-1] - ends[0], length)] = flat
    out /= np.abs(out).max(1, initial=0, keepdims=True)  # very large or small numbers must not overflow
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def describe(unit: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    near = unit @ pivots.T
    nearest = min(nearest, len(pivots))
    own = np.argpartition(-near, nearest - 1, axis=1)[:, :nearest]
    return np.take_along_axis(own, np.argsort(-np.take_along_axis(near, own, 1), axis=1, kind="stable"), 1).astype(np.int32)


def shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many pivots each pair of descriptions has in common."""
    shared = np.zeros((len(left), len(right)), np.uint8)
    for a in left.T:
        for b in right.T:
            shared += a[:, None] == b[None, :]
    return shared


def spread(vectors: np.ndarray, count: int, cosine: float) -> np.ndarray:
    """The first `count` unit vectors, leaving out those whose cosine with an earlier one is `cosine` or more."""
    kept = vectors[:0]
    for low in range(0, len(vectors), 512):
        part = vectors[low: low + 512]
        part = part[(part @ kept.T).max(1, initial=-1) < cosine]
        near, free = part @ part.T >= cosine, np.ones(len(part), bool)
        for k in range(len(part)):
            if free[k]:
                free[k + 1:] &= ~near[k, k + 1:]
        kept = np.concatenate([kept, part[free]])
        if len(kept) >= count:
            break
    return kept[:count]


def choose_pivots(sample: np.ndarray, count: int, cosine: float, described_by: int = DESCRIBED_BY, shared: int = SHARED) -> np.ndarray:
    """Pivots from a sample of unit vectors, no two of them linked; random directions fill up what is missing.

    Many pivots inside one dense group would order its members by their noise,
    and linked members would share none. So the pivots are put farther apart
    until they find the links among the last vectors of the sample.
    """
    tested = sample[-min(count, SAMPLE):]
    a, b = np.nonzero(np.triu(tested @ tested.T >= cosine, 1))
    filling = np.random.default_rng(0).normal(size=(count, sample.shape[1]))
    offered = np.concatenate([sample[:2 * count], filling / np.linalg.norm(filling, axis=1, keepdims=True)])
    best, most = offered[:0], -1.0
    for radii in (1, 1.5, 2, 3):
        pivots = spread(offered, count, math.cos(min(radii * math.acos(cosine), math.pi)))
        near = describe(tested, pivots, described_by)
        common = sum((near[a, k][:, None] == near[b]).sum(1) for k in range(near.shape[1]))
        recall = np.mean(common >= min(shared, near.shape[1])) if len(a) else 1.0
        if recall > most:
            best, most = pivots, recall
        if most >= SAMPLE_RECALL:
            break
    return best


def linked_vectors(distinct: DataFrame, cosine: float, width: int, described_by: int = DESCRIBED_BY, shared: int = SHARED) -> DataFrame:
    """Links among vectors (node, copies, vector) that don't repeat: rows (a, b, linked).

    `linked` adds up to the number of vectors that a links to, copies counted.
    Of the links themselves only a spanning forest of each task is given, as
    rows with b; a pair is counted in the list of the lowest pivot it shares.
    Pivots come from a sample that grows with the square root of the rows; every
    vector is indexed. A long list is compared in parts by several tasks.
    """
    count = pivot_count(distinct.count())
    sample = distinct.orderBy(F.xxhash64("node")).limit(2 * count + min(count, SAMPLE)).select("vector").toArrow().column("vector")
    chosen = choose_pivots(unit_vectors(sample, width), count, cosine, described_by, shared) if len(sample) else np.zeros((1, width))
    pivots = distinct.sparkSession.sparkContext.broadcast(chosen)
    value_type = distinct.schema["vector"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 2048):
                batch = whole.slice(low, 2048)
                near = describe(unit_vectors(batch.column("vector"), width), pivots.value, described_by)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in near], pa.binary()),
                                                  pa.array(near.tolist(), pa.list_(pa.int32()))],
                                                 ["node", "copies", "vector", "description", "near"])

    described = stored(distinct.select("node", "copies", "vector").mapInArrow(
        index, f"node long, copies long, vector {value_type}, description binary, near array<int>"))
    # There are as many list lengths as pivots.
    lengths = np.ones(len(chosen), np.int64)
    for row in described.select(F.explode("near").alias("pivot")).groupBy("pivot").count().collect():
        lengths[row["pivot"]] = row["count"]
    parts_of = distinct.sparkSession.sparkContext.broadcast(-(-lengths // BLOCK))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors to the lists of their pivots, and there to every task that compares their part with another one.

        The lowest pivot that a pair shares is never the last of either vector if they must share more, so vectors
        stay out of the lists of their last pivots.
        """
        for whole in batches:
            for low in range(0, whole.num_rows, 512):
                batch = whole.slice(low, 512)
                near = np.sort(np.frombuffer(b"".join(batch.column("description").to_pylist()), np.int32).reshape(batch.num_rows, -1), axis=1)
                near = near[:, : near.shape[1] - min(shared, near.shape[1]) + 1]
                row, pivot = np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()
                parts = parts_of.value[pivot]
                part = (mix(batch.column("node").to_numpy().view(np.uint64))[row] % parts.astype(np.uint64)).astype(np.int64)
                row, pivot, part = (np.repeat(c, parts) for c in (row, pivot, part))
                other = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(at) for c in ("node", "copies", "vector", "description")),
                     *(pa.array(c.astype(np.int32)) for c in (part, pivot, np.minimum(part, other), np.maximum(part, other)))],
                    ["node", "copies", "vector", "description", "part", "pivot", "part_i", "part_j"])

    keys = ["pivot", "part_i", "part_j"]
    dealt = described.select("node", "copies", "vector", "description").mapInArrow(
        post, f"node long, copies long, vector {value_type}, description binary, part int, pivot int, part_i int, part_j int"
    ).repartition(*keys).sortWithinPartitions(*keys)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            columns = [table.column(k).to_numpy() for k in keys]
            cuts = np.flatnonzero(np.r_[True, np.any([np.diff(c) != 0 for c in columns], axis=0)])
            for low, high in zip(cuts, [*cuts[1:], table.num_rows]):
                group = table.slice(low, high - low).combine_chunks()
                pivot, i, j = (int(c[low]) for c in columns)
                node, copies, part = (group.column(c).to_numpy() for c in ("node", "copies", "part"))
                unit = unit_vectors(group.column("vector"), width)
                near = np.frombuffer(b"".join(group.column("description").to_pylist()), np.int32).reshape(len(node), -1)
                first, second = np.flatnonzero(part == i), np.flatnonzero(part == j)
                candidates = shared_pivots(near[first], near[second]) >= min(shared, near.shape[1])
                a, b = np.nonzero(candidates & (unit[first] @ unit[second].T >= cosine))
                a, b = first[a], second[b]
                once = a < b if i == j else np.ones(len(a), bool)
                a, b = a[once], b[once]
                lowest = np.full(len(a), np.iinfo(np.int32).max)
                for slot in near.T:
                    own = (slot[a][:, None] == near[b]).any(1)
                    lowest[own] = np.minimum(lowest[own], slot[a][own])
                counted = lowest == pivot
                a, b = a[counted], b[counted]
                linked = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
                member, root = spanning_forest(a, b, len(node))
                has = np.flatnonzero(linked)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.r_[node[has], node[member]]), pa.array(np.r_[node[has], node[root]]),
                    pa.array(np.r_[linked[has], np.zeros(len(member))].astype(np.int64))], ["a", "b", "linked"])

    return dealt.select("node", "copies", "vector", "description", "part", *keys).mapInArrow(compare, "a long, b long, linked long")


def near_duplicates(rows: DataFrame, row_id: str = "vec_id", vector: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """For every vector: row_id, n_links, component_id and kept.

    Vectors link if their cosine is at least `cosine`. Null and zero vectors and
    those with null or non-finite components link with nothing; their component
    is their own id. Equal vectors are compared once and count as links of each
    other. Shorter vectors count as padded with zeros. Row ids that repeat count
    as vectors of their own.
    """
    usable = (F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    # Single precision stays so until vectors are compared; it takes half the room.
    kept = "array<float>" if rows.schema[vector].dataType.simpleString() == "array<float>" else "array<double>"
    given = rows.select(F.col(row_id).alias("id"), F.col(vector).cast(kept).alias("vector"))
    good = given.withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = good.filter("usable").groupBy("vector").agg(F.min("id").alias("smallest"), F.count("*").alias("copies"))
    # The vector's hash names a node, so that ids may be null or repeat.
    distinct = stored(distinct.withColumn("node", F.xxhash64("vector")))
    width = distinct.agg(F.coalesce(F.max(F.size("vector")), F.lit(1))).first()[0]
    found = stored(linked_vectors(distinct, cosine, width))
    counts = found.groupBy("a").agg(F.sum("linked").alias("linked")).withColumnRenamed("a", "node")
    parts = connected_components(found.select("a", "b"))
    placed = (distinct.select("node", "smallest", "copies").join(counts, "node", "left").join(parts, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    names = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = placed.join(names, "component").select("node", "component_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    hashed = good.select("id", F.when(F.col("usable"), F.xxhash64("vector")).alias("node"))
    return (hashed.join(named, "node", "left").withColumn("component_id", F.coalesce("component_id", "id"))
            .select(F.col("id").alias(row_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
