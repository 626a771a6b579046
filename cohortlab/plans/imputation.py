"""Multiple imputation of missing readings by chained regressions.

Missing readings are first set to their mean.  Then each reading in turn is
regressed on all others and the complete columns, and its missing values are
drawn anew from that regression, for a few rounds.  Every copy has draws of its
own, for the coefficients as well as for the noise, so that the spread between
copies shows how uncertain the filled values are.

A regression needs only sums of products.  Each task adds up those of its rows
with numpy, for all copies at once, and Spark adds up the tasks.  A filled value
follows from its row and the regressions drawn so far, so tasks work it out again
when they need it, and no copy of the table is stored between regressions.  Noise
is made from a hash of the row's key, so a rerun fills in the same values however
the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.sources.store import Store

COPIES = 5
ROUNDS = 4
READINGS = ["precholhdl", "sbp", "bmi"]
PREDICTORS = ["age", "male", "ckd45", "cvd", "bp_meds"]
# Decimals of filled values; sums of products differ by less between reruns.
DECIMALS = 6


def noise(keys: np.ndarray, *parts: int) -> np.ndarray:
    """Standard normal numbers that depend on the rows' hashed keys and the given parts only."""
    def uniform(start: np.uint64) -> np.ndarray:
        x = keys ^ start
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return (((x ^ (x >> np.uint64(31))) >> np.uint64(11)) + 0.5) / float(1 << 53)
    first, second = np.random.SeedSequence(parts).generate_state(2, np.uint64)
    return np.sqrt(-2 * np.log(uniform(first))) * np.cos(2 * math.pi * uniform(second))


def drawn_regression(products: np.ndarray, generator: np.random.Generator) -> tuple[np.ndarray, float]:
    """Coefficients and noise level drawn from their distribution, given the products of (1, predictors, reading)."""
    xx, xy, yy = products[:-1, :-1], products[:-1, -1], products[-1, -1]
    inverse = np.linalg.pinv(xx, hermitian=True)
    best = inverse @ xy
    freedom = max(1.0, products[0, 0] - np.linalg.matrix_rank(xx, hermitian=True))
    level = math.sqrt(max(0.0, yy - best @ xy) / generator.chisquare(freedom))
    values, vectors = np.linalg.eigh(inverse)
    # The symmetric root is the same whichever way the eigenvectors point.
    root = (vectors * np.sqrt(np.maximum(values, 0))) @ vectors.T
    return best + level * root @ generator.standard_normal(len(best)), level


@dataclass
class Chain:
    """The regressions drawn so far, and what they make of some rows."""

    columns: list[str]
    means: np.ndarray
    copies: int
    seed: int
    # Round, row of the reading in the matrix, and weights and noise level of every copy.
    drawn: list[tuple[int, int, np.ndarray, np.ndarray]] = field(default_factory=list)

    def order(self, place: int) -> list[int]:
        """Rows of the matrix with that of a reading last."""
        return [k for k in range(len(self.columns) + 1) if k != place] + [place]

    def values(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """For every copy a matrix of ones and the columns, taken from their means and without gaps; and where the gaps were."""
        # Distances from the means keep the sums of products well apart.
        columns = np.array([batch.column(c).to_numpy(zero_copy_only=False) for c in self.columns]) - self.means[:, None]
        rows = np.vstack([np.ones((1, batch.num_rows)), columns])
        gaps, keys = np.isnan(rows), batch.column("_key").to_numpy().view(np.uint64)
        values = np.repeat(np.where(gaps, 0.0, rows)[None], self.copies, axis=0)
        for turn, place, weights, levels in self.drawn:
            at, mean = np.flatnonzero(gaps[place]), self.means[place - 1]
            for copy in range(self.copies):
                found = weights[copy] @ values[copy][self.order(place)[:-1]][:, at] + levels[copy] * noise(keys[at], self.seed, turn, place, copy)
                values[copy, place, at] = np.round(found + mean, DECIMALS) - mean
        return values, gaps

    def products(self, batches: Iterator[pa.RecordBatch], place: int) -> Iterator[pa.RecordBatch]:
        """Sums of products over the rows that have a reading, which comes last."""
        total = np.zeros((self.copies, len(self.columns) + 1, len(self.columns) + 1))
        for batch in batches:
            values, gaps = self.values(batch)
            own = values[:, self.order(place)][:, :, ~gaps[place]]
            total += own @ own.transpose(0, 2, 1)
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    def filled(self, batches: Iterator[pa.RecordBatch], keys: Sequence[str], readings: Sequence[str]) -> Iterator[pa.RecordBatch]:
        """All copies of the rows, with their gaps filled."""
        for batch in batches:
            values, gaps = self.values(batch)
            count = pa.array(gaps[[k for k, c in enumerate(self.columns, 1) if c in readings]].sum(axis=0), pa.int32())
            for copy in range(self.copies):
                out = {k: batch.column(k) for k in keys} | {"copy": pa.array(np.full(batch.num_rows, copy + 1, np.int32))}
                for c in readings:
                    out[c] = batch.column(c)
                    if c in self.columns:
                        place = self.columns.index(c) + 1
                        found = np.round(values[copy, place] + self.means[place - 1], DECIMALS)
                        out[c] = pa.array(np.where(gaps[place], found, out[c].to_numpy(zero_copy_only=False)))
                yield pa.RecordBatch.from_pydict(out | {"filled": count})


def impute(rows: DataFrame, keys: Sequence[str], readings: Sequence[str], predictors: Sequence[str], copies: int = COPIES,
           rounds: int = ROUNDS, seed: int = 0) -> DataFrame:
    """Fill in the missing ``readings`` of every row, once for each copy: keys, copy, the readings, and how many were ``filled``.

    ``keys`` tell rows apart.  A missing predictor counts as its mean.  A reading
    that no row has stays NULL.  Readings that are there are never changed.
    """
    store = Store.for_session(rows.sparkSession)
    wanted = [F.col(c).cast("double").alias(c) for c in (*readings, *predictors)]
    rows = store.write("imputation_inputs", "rows", rows.select(*keys, *wanted))
    means = rows.agg(*[F.avg(c).alias(c) for c in (*readings, *predictors)]).first().asDict()
    known = [c for c in readings if means[c] is not None]
    columns = [*[c for c in predictors if means[c] is not None], *known]
    chain = Chain(columns, np.array([means[c] for c in columns]), copies, seed)
    keyed, size = rows.withColumn("_key", F.xxhash64(*keys)), len(columns) + 1
    for turn in range(rounds):
        for reading in known:
            place = columns.index(reading) + 1
            sums = (keyed.filter(F.col(reading).isNotNull()).select("_key", *columns)
                    .mapInArrow(lambda batches: chain.products(batches, place), "place long, value double"))
            products = np.zeros(copies * size * size)
            for k, value in sums.groupBy("place").agg(F.sum("value")).collect():
                products[k] = value
            drawn = [drawn_regression(p, np.random.default_rng([seed, turn, readings.index(reading), copy + 1]))
                     for copy, p in enumerate(products.reshape(copies, size, size))]
            chain.drawn.append((turn, place, np.array([weights for weights, _ in drawn]), np.array([level for _, level in drawn])))
    schema = T.StructType([*rows.select(*keys).schema, T.StructField("copy", T.IntegerType()),
                           *rows.select(*readings).schema, T.StructField("filled", T.IntegerType())])
    return keyed.mapInArrow(lambda batches: chain.filled(batches, keys, readings), schema) if known else (
        rows.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy"), *readings, F.lit(0).alias("filled")))
