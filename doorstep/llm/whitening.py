"""PCA whitening of embeddings, with components invariant to partitioning and translation.

Values are quantized to an integer grid, so the scatter matrix is a sum of integers. Each dimension
is shifted to start at zero and split into bit planes, each packing one bit of 64 rows per word:

    sum of x[i] * x[j] over rows = sum over planes a, b of 2^(a + b) * popcount(i's a AND j's b)

The sums are centred in integer arithmetic, so the covariance is exact up to one final rounding,
regardless of the data's distance from the origin or the order in which tasks finish.
"""

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm.vectors import as_lists, as_matrix, most_common_length, is_bounded
from doorstep.sources.storage import materialize_to_storage

# Maximum grid steps from the origin, so that products summed over 10^13 rows fit in 38 digits.
MAX_STEPS = 2**40

# Components below this fraction of the largest eigenvalue are treated as having zero variance.
MIN_VARIANCE = 1e-11

SCATTER_SCHEMA = pa.schema(
    {"i": pa.int32(), "j": pa.int32(), "product": pa.decimal128(38, 0)}
)


class QuantizationGrid(NamedTuple):
    """Maps a value c to the integer floor(steps_per_unit * c) + origin."""

    steps_per_unit: int = 64
    origin: int = 1_000_000

    def locate(self, vector: Column) -> Column:
        """Quantize a vector; null if it is empty or has a null, NaN or out-of-range element."""
        quantized = F.transform(
            vector,
            lambda x: F.floor(x.cast("double") * self.steps_per_unit) + self.origin,
        )
        return F.when(is_bounded(vector, MAX_STEPS / self.steps_per_unit), quantized)


class WhiteningModel(NamedTuple):
    """A fitted transform. The mean of the `n` points is exactly `centre + remainders / n`."""

    grid: QuantizationGrid
    n: int
    centre: np.ndarray
    remainders: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float
    identity_error: float

    def project(self, points: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of a matrix of quantized points."""
        centred = (points - self.centre) - self.remainders / self.n
        return centred @ self.components / np.sqrt(self.eigenvalues)


def _bit_planes(shifted: np.ndarray, n_bits: int) -> np.ndarray:
    """Pack non-negative rows into 64-bit words by bit and dimension, padding with zero rows."""
    columns = np.zeros(
        (shifted.shape[1], -(-len(shifted) // 64) * 64), np.min_scalar_type(2**n_bits)
    )
    columns[:, : len(shifted)] = shifted.T
    planes = [np.packbits(columns >> bit & 1 != 0, axis=1) for bit in range(n_bits)]
    return np.stack(planes).view(np.uint64)


def compute_scatter_matrix(
    points: DataFrame, mins: np.ndarray, n_bits: int
) -> np.ndarray:
    """Sum the outer products of each `point` minus `mins`, with a 1 appended, as Python integers.

    The appended 1 makes the last row hold the per-dimension sums, followed by the row count.
    """
    size = len(mins) + 1
    upper = np.triu_indices(size)

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Accumulate popcounts separately for each power of two to avoid overflow.
        counts = np.zeros((2 * n_bits - 1, size, size), np.int64)
        for batch in batches:
            shifted = as_matrix(batch["point"], size - 1) - mins
            planes = _bit_planes(
                np.column_stack([shifted, np.ones(len(shifted), int)]), n_bits
            )
            for bit, i in np.argwhere(planes.any(axis=2)):
                popcounts = np.bitwise_count(planes[bit, i] & planes[:, i:])
                counts[bit : bit + n_bits, i, i:] += popcounts.sum(
                    axis=2, dtype=np.int64
                )
        if counts.any():
            products = sum(
                count[upper].astype(object) << shift
                for shift, count in enumerate(counts)
            )
            yield pa.record_batch(
                [*upper, list(map(Decimal, products))], SCATTER_SCHEMA
            )

    totals = (
        points.mapInArrow(
            compute_partial_scatter, "i int, j int, product decimal(38, 0)"
        )
        .groupBy("i", "j")
        .agg(F.sum("product").alias("product"))
        .toArrow()
    )
    matrix = np.zeros((size, size), object)
    i = totals["i"].to_numpy()
    j = totals["j"].to_numpy()
    matrix[i, j] = matrix[j, i] = np.array(
        list(map(int, totals["product"].to_pylist())), object
    )
    return matrix


def _identity_error(points: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity."""
    size = len(model.eigenvalues) + 1

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            whitened = model.project(as_matrix(batch["point"], len(model.centre)))
            augmented = np.column_stack([whitened, np.ones(len(whitened))])
            total += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(size * size), "moment": total.ravel()})

    sums = (
        points.mapInArrow(compute_moments, "cell long, moment double")
        .groupBy("cell")
        .sum("moment")
    )
    means = np.array(sorted(sums.collect()))[:, 1].reshape(size, size) / model.n
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    return float(np.abs(covariance - np.eye(size - 1)).max(initial=0))


def fit_whitening(
    embeddings: DataFrame,
    max_components: int = 16,
    grid: QuantizationGrid = QuantizationGrid(),
) -> WhiteningModel:
    """Fit a PCA whitening model to the distinct quantized vectors of the `embedding` column.

    Points are deduplicated, so duplicate rows don't bias the result. A vector is excluded if it is
    null or empty, has an element that is null, non-finite or more than `MAX_STEPS` from the origin,
    or differs from the most common length among distinct points. Other columns are ignored. The
    driver holds one dimensions x dimensions matrix, regardless of the row count.

    Components are sorted by descending eigenvalue, with their largest entry positive; tied
    components form an arbitrary orthogonal basis of their eigenspace. Zero-variance directions
    can't be whitened, so low-rank input yields fewer components and empty input yields none.
    """
    quantized = embeddings.select(
        grid.locate(F.col("embedding")).alias("point")
    ).distinct()
    points = materialize_to_storage(quantized, "grid-points").dropna()
    dimensions, n = most_common_length(points, "point")
    if n == 0:
        empty = np.zeros(0, np.int64)
        return WhiteningModel(
            grid, 0, empty, empty, np.zeros((0, 0)), np.zeros(0), 0.0, 0.0
        )
    points = points.filter(F.size("point") == dimensions)

    bounds = (
        points.select(F.posexplode("point"))
        .groupBy("pos")
        .agg(F.min("col"), F.max("col"))
    )
    _, mins, maxs = np.array(sorted(bounds.collect())).T
    scatter = compute_scatter_matrix(
        points, mins, max(int((maxs - mins).max()).bit_length(), 1)
    )
    sums = scatter[-1, :-1]
    centred = n * scatter[:-1, :-1] - np.outer(sums, sums)

    eigenvalues, eigenvectors = np.linalg.eigh((centred / n**2).astype(float))
    top_indices = np.flatnonzero(eigenvalues > MIN_VARIANCE * eigenvalues[-1])[::-1][
        :max_components
    ]
    components = eigenvectors[:, top_indices]
    signs = np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(len(top_indices))]
    )
    model = WhiteningModel(
        grid,
        n,
        centre=mins + (sums // n).astype(np.int64),
        remainders=(sums % n).astype(np.int64),
        components=components * signs,
        eigenvalues=eigenvalues[top_indices],
        total_variance=centred.trace() / n**2,
        identity_error=0.0,
    )
    return model._replace(identity_error=_identity_error(points, model))


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add each row's quantized `point` and its `whitened` coordinates, without a shuffle.

    Every row is returned. Both columns are null for vectors that `fit_whitening` would exclude.
    Existing columns with these two names are overwritten; all others pass through.
    """
    dimensions = len(model.centre)
    n_components = len(model.eigenvalues)

    @F.arrow_udf("array<double>")
    def project(points: pa.Array) -> pa.Array:
        null_mask = np.asarray(points.is_null())
        values = (
            np.zeros(0)
            if null_mask.all()
            else model.project(as_matrix(points, dimensions))
        )
        return as_lists(values.ravel(), np.where(null_mask, 0, n_components), null_mask)

    vector = F.col("embedding")
    point = F.when(F.size(vector) == dimensions, model.grid.locate(vector))
    return embeddings.withColumn("point", point).withColumn(
        "whitened", project("point")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings, returning one row per valid embedding and component (up to 16).

    `deviation` is the squared distance from the mean, scaled by n squared to make it an integer; it
    is null if it overflows a long. `explained` is the component's explained variance ratio, and
    `identity_error` is the largest error in the covariance of the whitened distinct points.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
    model = fit_whitening(embeddings)
    n = F.lit(model.n).cast("long")
    centre, remainders = [
        F.lit(values.tolist()).cast("array<long>")
        for values in (model.centre, model.remainders)
    ]
    scaled_diffs = F.transform(
        "point",
        lambda x, i: F.try_subtract(F.try_multiply(n, x - centre[i]), remainders[i]),
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    variance_ratios = F.lit(
        [value / model.total_variance for value in model.eigenvalues.tolist()]
    )
    # With a non-outer posexplode, Spark would infer a filter that runs the whitening UDF twice.
    return (
        whiten(embeddings, model)
        .select("vec_id", deviation.alias("deviation"), "whitened")
        .select(
            "vec_id",
            "deviation",
            F.posexplode_outer("whitened").alias("place", "whitened"),
        )
        .filter(F.col("place").isNotNull())
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            variance_ratios.cast("array<double>")[F.col("place")].alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )
