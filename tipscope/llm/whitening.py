"""Whitening of embeddings: uncorrelated components of equal spread.

Copies of a text give copies of its vector, which would pull the covariance
towards whatever is repeated most. So equal vectors are grouped first; each
group counts once in the fit, or as often as it occurs, and is whitened once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipscope.llm.components import stored
from tipscope.llm.copies import join_groups
from tipscope.llm.vector_search import integer_vectors

#: Products of integers below this size can be summed exactly in 64 bits.
SMALL = 1 << 24
#: Spreads below this part of the largest one are rounding errors.
LEAST_SPREAD = 1e-12

_WHITENED = "values array<long>, copies long, weight long, whitened array<double>, deviation decimal(38,0)"


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors of one length."""

    #: Vectors fitted, each as often as it counted.
    n: int
    #: Sum of the fitted vectors, exact.
    sums: tuple[int, ...]
    #: One row for each component: its direction over its standard deviation.
    axes: np.ndarray
    #: Each component's part of the whole variance.
    explained: tuple[float, ...]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _fit(groups: DataFrame, length: int, n: int, components: int) -> Whitening:
    """Fit ``groups``, which has ``values`` (all of ``length``) and ``weight``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, object)
        for batch in batches:
            values, weight = _matrix(batch.column("values")), batch.column("weight").to_numpy()
            if len(values):
                small = np.abs(values).max() < SMALL and weight.sum() < SMALL
                total += (weight[:, None] * (values if small else values.astype(object))).sum(axis=0)
        places = pa.array(np.arange(length, dtype=np.int32))
        yield pa.record_batch([places, pa.array(total.tolist(), pa.decimal128(38, 0))], names=["place", "total"])

    partial = groups.select("values", "weight").mapInArrow(add_up, "place int, total decimal(38,0)")
    sums = tuple(int(r[1]) for r in sorted(partial.groupBy("place").agg(F.sum("total")).collect()))
    mean = np.array([s / n for s in sums])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            centred = _matrix(batch.column("values")) - mean
            total += centred.T @ (centred * batch.column("weight").to_numpy()[:, None])
        rows = pa.array(list(total), pa.list_(pa.float64()))
        yield pa.record_batch([pa.array(np.arange(length, dtype=np.int32)), rows], names=["row", "products"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, products in zip(batch.column("row").to_pylist(), _matrix(batch.column("products")), strict=True):
                total[row] = total.get(row, 0.0) + products
        yield pa.record_batch([pa.array(total, pa.int32()), pa.array(list(total.values()), pa.list_(pa.float64()))], names=["row", "products"])

    schema = "row int, products array<double>"
    # As many rows and columns as a vector has components, however many vectors there are.
    found = groups.select("values", "weight").mapInArrow(multiply, schema).repartition("row").mapInArrow(add, schema).collect()
    covariance = np.array([r.products for r in sorted(found, key=lambda r: r.row)]) / n
    spreads, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-spreads)[:components]
    order = order[spreads[order] > LEAST_SPREAD * max(spreads.max(), LEAST_SPREAD)]
    axes = directions[:, order].T
    # Either sign is right; this one doesn't change from run to run.
    axes = axes * np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    explained = tuple((spreads[order] / np.trace(covariance)).tolist())
    return Whitening(n, sums, axes / np.sqrt(spreads[order])[:, None], explained)


def _apply(groups: DataFrame, fit: Whitening) -> DataFrame:
    """Whiten each row's ``values``; ``deviation`` is the squared distance of n times it from the sum, exact."""
    mean = np.array([s / fit.n for s in fit.sums])
    squares = sum(s * s for s in fit.sums)
    small_sums = max(map(abs, fit.sums)) < (1 << 62) // SMALL // len(fit.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("values"))
            if not len(values):
                continue
            exact = values if small_sums and np.abs(values).max() < SMALL else values.astype(object)
            own, shared = (exact * exact).sum(axis=1).tolist(), (exact * np.array(fit.sums, exact.dtype)).sum(axis=1).tolist()
            deviation = [fit.n * fit.n * a - 2 * fit.n * b + squares for a, b in zip(own, shared, strict=True)]
            whitened = pa.array(list((values - mean) @ fit.axes.T), pa.list_(pa.float64()))
            # Beyond 38 digits there is no type for it.
            deviation = pa.array([d if d < 10**38 else None for d in deviation], pa.decimal128(38, 0))
            yield batch.append_column("whitened", whitened).append_column("deviation", deviation)

    return groups.select("values", "copies", "weight").mapInArrow(run, _WHITENED)


def _identity_error(whitened: DataFrame, n: int, components: int) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    w = [F.col("whitened")[k] for k in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    sums = whitened.agg(*[F.sum(x * F.col("weight")) for x in w], *[F.sum(w[i] * w[j] * F.col("weight")) for i, j in pairs]).first()
    mean, products = sums[:components], sums[components:]
    return max(abs(p / n - mean[i] / n * mean[j] / n - (i == j)) for (i, j), p in zip(pairs, products, strict=True))


def whiten(vectors: DataFrame, components: int = 4, weigh_copies: bool = False) -> DataFrame:
    """Project integer vectors on the directions in which they differ most, each scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``values`` (array of long, without nulls; see
    :func:`tipscope.llm.vector_search.integer_vectors`). The fit takes equal
    vectors once, or as often as they occur with ``weigh_copies``. Vectors of
    each length are fitted by themselves. Directions in which nothing varies
    are left out, so that fewer than ``components`` may return, and none where
    all vectors are equal. An empty table gives an empty result; repeated rows
    return once each.

    Returns ``vec_id``, ``whitened`` (array of double, by falling variance),
    ``n`` (vectors fitted), ``deviation`` (sum of (n * value - sum of the
    fitted vectors)^2, exact), ``explained`` (each component's part of the
    variance) and ``identity_error`` (how far the whitened vectors' covariance
    is from the identity, at most).
    """
    rows = stored(vectors.select("vec_id", "values"))
    groups = stored(rows.groupBy("values").agg(F.count("*").alias("copies")))
    groups = groups.withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("long"))
    lengths = groups.groupBy(F.size("values").alias("length")).agg(F.sum("weight").alias("n"), F.sum("copies").alias("rows")).collect()
    found = []
    for length, n, total in lengths:
        same = groups.where(F.size("values") == length)
        fit = _fit(same, length, n, components)
        whitened = stored(_apply(same, fit))
        error = _identity_error(whitened, n, len(fit.axes)) if len(fit.axes) else 0.0
        whitened = whitened.select("values", "copies", "whitened", "deviation")
        found.append(
            join_groups(rows.where(F.size("values") == length), whitened, "values", "copies", total).select(
                "vec_id",
                "whitened",
                F.lit(n).cast("long").alias("n"),
                "deviation",
                F.lit(list(fit.explained)).cast("array<double>").alias("explained"),
                F.lit(error).alias("identity_error"),
            )
        )
    empty = "vec_id long, whitened array<double>, n long, deviation decimal(38,0), explained array<double>, identity_error double"
    return reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame([], empty)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``embeddings`` table whitened to four components, in steps of 1/256.

    Returns a row for each vector and component: ``vec_id``, ``component``
    (from 1), ``n``, ``deviation``, ``whitened``, ``explained`` and
    ``identity_error``. ``deviation`` is null where it exceeds 64 bits.
    """
    found = whiten(integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), 256))
    parts = found.select("*", F.posexplode("whitened").alias("place", "value"))
    return parts.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.col("explained")[F.col("place")].alias("explained"),
        "identity_error",
    )
