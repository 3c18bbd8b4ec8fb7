"""Whitening embeddings: uncorrelated directions, each of variance one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.tables import stored


@dataclass(frozen=True)
class Fit:
    """What whitening was fitted on, and how well it turned out.

    n               weight of all vectors: their number, or that of distinct ones
    explained       each component's share of the variance
    identity_error  largest difference between the covariance of the whitened
                    vectors and the identity matrix; null without components
    """

    n: int
    explained: list[float]
    identity_error: float | None


def on_grid(vector: Column, steps: int, origin: int = 0) -> Column:
    """A vector with its entries rounded down to multiples of ``1 / steps``.

    Entries become whole numbers of steps, counted from ``-origin``, so that
    vectors in the same cell are identical. Null for a vector that is null or
    holds null or non-finite entries.
    """
    sound = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long") + origin))


def _matrix(batch: pa.RecordBatch, column: str, size: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sums(vectors: DataFrame, column: str) -> list:
    """Weighted sum of each entry; exact for whole numbers."""
    entries = vectors.select("weight", F.posexplode(column).alias("i", "entry"))
    return [r.total for r in entries.groupBy("i").agg(F.sum(F.col("entry") * F.col("weight")).alias("total")).orderBy("i").collect()]


def _covariance(vectors: DataFrame, column: str, n: int, sums: list) -> np.ndarray:
    """Weighted covariance with divisor ``n``.

    Entries are centred before they are multiplied: first by the whole part of
    the mean, which is exact for whole numbers, then by the rest. Each task
    multiplies whole matrices and hands over one matrix of sums.
    """
    size = len(sums)
    whole = np.array([s // n for s in sums])
    rest = np.array([s % n / n for s in sums])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = (_matrix(batch, column, size) - whole) - rest
            total += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        i, j = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "total"])

    found = np.zeros((size, size))
    parts = vectors.select(column, "weight").mapInArrow(products, "i int, j int, total double")
    for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        found[r.i, r.j] = r.total
    return found / n


def _directions(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances and unit vectors of the main components, one a column.

    Directions without variance, but for rounding, can't be whitened.
    """
    variance, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    variance, directions = variance[::-1][:components], directions[:, ::-1][:, :components]
    sound = variance > len(covariance) * np.finfo(float).eps * max(variance[0], 0)
    return variance[sound], directions[:, sound]


def whiten(rows: DataFrame, vector: str, components: int = 32, by_count: bool = True) -> tuple[DataFrame, Fit]:
    """Project vectors of whole numbers on their main components, at variance one.

    rows: any columns, among them ``vector``, an array of longs (``on_grid``
    makes them). Returns the rows that have a vector, with ``whitened``, its
    values from the first component on, and ``deviation``, the squared distance
    of ``n`` times the vector from the sum of all, exact. Input columns of
    these names are replaced. There are at most ``components`` components;
    those without variance are left out, so equal vectors alone have none.

    Identical vectors are grouped. Each distinct one is fitted once, weighted
    by its number of rows or, unless ``by_count``, by one, and is whitened
    once; the rows then take it over by a join, whose sides hold a short key in
    place of the vector. Only sums by entry and pair of entries reach the
    driver. Vectors of different lengths are an error.
    """
    given = rows.where(F.col(vector).isNotNull())
    weight = F.count(F.lit(1)) if by_count else F.lit(1).cast("long")
    distinct = stored(given.groupBy(F.col(vector).alias("vector")).agg(weight.alias("weight")), "distinct-vectors")
    n, least, most = distinct.agg(F.sum("weight"), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if least != most:
        raise ValueError(f"vectors have from {least} to {most} entries")

    size, n = most or 0, n or 0
    variance, directions, sums, explained = np.zeros(0), np.zeros((size, 0)), [], []
    if size:
        sums = _sums(distinct, "vector")
        covariance = _covariance(distinct, "vector", n, sums)
        variance, directions = _directions(covariance, components)
        explained = (variance / np.trace(covariance)).tolist() if len(variance) else []
    whole, rest = np.array([s // n for s in sums]), np.array([s % n / n for s in sums])
    scaled = directions / np.sqrt(variance)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, "vector", size) if size else np.zeros((batch.num_rows, 0), np.int64)
            apart = n * x - np.array(sums, np.int64)
            if np.abs(apart).max(initial=0) ** 2.0 * size >= 2**62:
                apart = apart.astype(object)  # beyond 64 bits
            deviation = pa.array([int(d) for d in (apart * apart).sum(axis=1)], pa.decimal128(38))
            values = ((x - whole) - rest) @ scaled
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("weight"), deviation, lists], names)

    def key(of: str) -> Column:
        return F.unhex(F.sha2(F.array_join(F.col(of).cast("array<string>"), ","), 256))

    names = ["key", "weight", "deviation", "whitened"]
    keyed = distinct.select(key("vector").alias("key"), "vector", "weight")
    made = keyed.mapInArrow(whitened, "key binary, weight long, deviation decimal(38,0), whitened array<double>")
    made = stored(made, "whitened-vectors")
    error = None
    if len(variance):
        spread = _covariance(made, "whitened", n, _sums(made, "whitened"))
        error = float(np.abs(spread - np.eye(len(variance))).max())
    own = given.drop("whitened", "deviation").withColumn("_key", key(vector))
    joined = own.join(made.select(F.col("key").alias("_key"), "deviation", "whitened"), "_key").drop("_key")
    return joined, Fit(n, explained, error)
