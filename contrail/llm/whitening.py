"""Whiten embeddings with statistics that are exact in integers.

Entries become integers on a grid of ``GRID`` steps per unit. Sums and products of
all pairs of dimensions are counted by a bit-sliced scatter: the rows' values of a
dimension, less their smallest, are cut into bit planes, and each plane packs one
bit of many rows into machine words. The ones in ``plane & other plane``, weighted
by both planes' powers of two, add up to the exact sum of products. The covariance
is centred in integers and only then turned into floating point, so its quality
does not depend on the number of rows or on how far the data lie from the origin.

Statistics cover each distinct vector once, so copies do not pull the axes towards
themselves. What reaches Spark's driver is one number for each pair of dimensions.

A vector is left out when it is null, has a null or non-finite entry, an entry
beyond ``LARGEST`` in size, or fewer entries than the longest one. Repeated rows and
ids each get their results. Directions without any variance have no component; an
empty table, or one with a single distinct vector, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tables import read_table

GRID = 64
LARGEST = 2.0**32
COMPONENTS = 16
BLOCK_ROWS = 2**16


def _on_grid(vector: Column) -> Column:
    """The vector's entries as integers around 0; null if it is left out."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID)))


def _planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit planes of non-negative ``values`` (rows by dimensions), their powers of
    two, and where each dimension's planes begin."""
    bits = np.array([max(int(top).bit_length(), 1) for top in values.max(0)])
    planes = np.zeros((bits.sum(), -(-len(values) // 64) * 8), np.uint8)
    powers, row = [], 0
    for column, count in zip(values.T, bits):
        for bit in range(count):
            packed = np.packbits((column >> bit & 1).astype(np.uint8))
            planes[row, : len(packed)] = packed
            powers.append(2**bit)
            row += 1
    return planes.view(np.uint64), np.array(powers, object), np.cumsum(bits) - bits


def cross_products(values: np.ndarray) -> np.ndarray:
    """The exact sum over rows of the products of each pair of columns, in Python
    integers. The last row and column hold plain sums, the corner the row count."""
    low = np.append(values.min(0), 0).astype(object)
    ones = np.ones((len(values), 1), np.int64)
    planes, powers, starts = _planes(np.hstack([values - values.min(0), ones]))
    total = np.zeros((len(low), len(low)), object)
    for i, (start, end) in enumerate(zip(starts, [*starts[1:], len(planes)])):
        # Of each later plane, what its rows hold of dimension i.
        held = sum(np.bitwise_count(planes[start:] & planes[k]).sum(1, dtype=np.int64) << np.int64(k - start)
                   for k in range(start, end))
        total[i, i:] = total[i:, i] = np.add.reduceat(held.astype(object) * powers[start:], starts[i:] - start)
    sums, n = total[-1], total[-1, -1]
    return total + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(i, j, total)``: the task's cross products, upper half."""
    total, waiting, rows = 0, [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            waiting.append(_matrix(batch.column(0).slice(start, BLOCK_ROWS)))
            rows += len(waiting[-1])
            if rows >= BLOCK_ROWS:
                total, waiting, rows = total + cross_products(np.concatenate(waiting)), [], 0
    if waiting:
        total = total + cross_products(np.concatenate(waiting))
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j].tolist(), pa.decimal128(38, 0))],
                                         ["i", "j", "total"])


@dataclass
class Whitening:
    """``n`` distinct vectors, their sums ``n * middle + rest``, and a column of
    ``axes`` for each component, already divided by its standard deviation."""

    n: int
    middle: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def whitening(n: int, sums: list[int], products: np.ndarray, components: int = COMPONENTS) -> Whitening:
    """The whitening transform of exact sums and products over ``n`` vectors."""
    sums = np.array(sums, object)
    centred = n * products - np.outer(sums, sums)  # n * n times the covariance, without rounding
    covariance = (centred / (n * n)).astype(float)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varied = values > len(covariance) * np.finfo(float).eps * max(values[0], 0)
    values, axes = values[varied], axes[:, varied] / np.sqrt(values[varied])
    error = np.abs(axes.T @ covariance @ axes - np.eye(len(values))).max(initial=0.0)
    middle = sums // n
    return Whitening(n, middle.astype(np.int64), (sums - n * middle).astype(np.int64), axes,
                     values / np.trace(covariance), float(error))


def _projected(fit: Whitening):
    """Per vector and component the whitened value, with the vector's deviation."""
    k = len(fit.explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows if k else 0, BLOCK_ROWS // 8):
                part = batch.slice(start, BLOCK_ROWS // 8)
                apart = _matrix(part.column(1)) - fit.middle
                # Sums of 64-bit products wrap around, so they are right whenever the result fits.
                scaled = apart * fit.n - fit.rest
                deviation = (scaled * scaled).sum(1)
                centred = apart - fit.rest / fit.n
                fits = ((centred * fit.n) ** 2).sum(1) < 2.0**63
                row = np.repeat(np.arange(part.num_rows), k)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), part.num_rows)),
                     pa.array(deviation[row], mask=~fits[row]), pa.array((centred @ fit.axes).ravel()),
                     pa.array(np.tile(fit.explained, part.num_rows))],
                    ["id", "component", "deviation", "whitened", "explained"])
    return run


def whitened_vectors(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding",
                     components: int = COMPONENTS) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)``.

    ``deviation`` is the squared distance from the mean in grid steps, times ``n``
    squared (null beyond 64 bits). ``explained`` is the component's share of the
    variance, ``identity_error`` how far the covariance of whitened vectors is from
    the identity.
    """
    rows = vectors.select(F.col(vector_id).alias("id"), _on_grid(F.col(vector)).alias("x")).where("size(x) > 0")
    size = rows.agg(F.coalesce(F.max(F.size("x")), F.lit(0))).first()[0]
    rows = rows.where(F.size("x") == size)
    totals = (rows.select("x").distinct().mapInArrow(_summed, "i int, j int, total decimal(38,0)")
              .groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).toPandas())
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, deviation long, whitened double, explained double"
    if totals.empty:
        found, n, error = vectors.sparkSession.createDataFrame([], schema), 0, 0.0
    else:
        products = np.zeros((int(totals["i"].max()) + 1,) * 2, object)
        for i, j, total in totals.itertuples(index=False):
            products[i, j] = products[j, i] = int(total)
        fit = whitening(products[-1, -1], products[-1, :-1].tolist(), products[:-1, :-1], components)
        found, n, error = rows.mapInArrow(_projected(fit), schema), fit.n, fit.identity_error
    return found.select("id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
                        F.lit(error).alias("identity_error"))


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every usable embedding."""
    return whitened_vectors(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")
