"""PCA whitening for embeddings: a linear transform that gives them zero mean and identity covariance.

Spark first sums the vectors and then the products of their deviations from the mean, so a large offset causes no loss
of precision. The second pass also sums the deviations to correct for rounding error in the mean; see Chan, Golub and
LeVeque, "Algorithms for Computing the Sample Variance" (1983).

Only the scatter matrix is collected to the driver, where :mod:`abasto.llm.eigen` computes its eigenvectors; its size
depends only on the number of dimensions.

A vector is *valid* if it is not null, has only finite, non-null elements, and has the most common length among such
vectors. Other rows are excluded from the fit and whitened to null. Rows are not deduplicated, and only the vector
column is read. Zero-variance directions cannot be scaled and are dropped, so a table with fewer than two distinct
valid vectors has no components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_size,
    arrow_udf,
    col,
    desc,
    expr,
    when,
)

from abasto.llm.arrays import lengths_to_bounds
from abasto.llm.eigen import compute_eigenpairs
from abasto.llm.tasks import Columns, map_partitions, ship_library


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix (sum of outer products of deviations from the mean) of a set of vectors.

    The mean is ``centre`` plus a small ``residual``. They are stored separately to avoid losing precision.
    """

    count: int
    centre: np.ndarray
    residual: np.ndarray
    scatter: np.ndarray

    def distance_from_white(self) -> float:
        """Return the maximum absolute difference between the covariance matrix and the identity."""
        return float(
            np.abs(self.scatter / max(self.count, 1) - np.eye(len(self.centre))).max(
                initial=0
            )
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform. The principal ``components`` are unit columns sorted by descending ``variances``."""

    count: int
    centre: np.ndarray
    residual: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(
        self, df: DataFrame, input_col: str = "embedding", output_col: str = "whitened"
    ) -> DataFrame:
        """Add ``output_col`` with each vector projected onto the components and scaled to unit variance."""
        ship_library(df.sparkSession)
        centre = self.centre
        residual = self.residual
        projection = self.components / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            is_null = vectors.is_null()
            projected = (
                _to_matrix(vectors.drop_null(), len(centre)) - centre - residual
            ) @ projection
            bounds = lengths_to_bounds(np.where(is_null, 0, projection.shape[1]))
            return pa.ListArray.from_arrays(
                bounds.astype(np.int32), projected.ravel(), mask=is_null
            )

        return df.withColumn(
            output_col, whiten(_valid_vector_or_null(input_col, len(centre)))
        )


def fit_whitening(
    df: DataFrame, input_col: str = "embedding", max_components: int | None = None
) -> WhiteningModel:
    """Fit the top components (all by default) on the valid vectors, using the population covariance (divisor ``n``)."""
    moments = compute_moments(df, input_col)
    eigenvalues, eigenvectors = compute_eigenpairs(moments.scatter)
    n = max(moments.count, 1)
    total_variance = float(np.trace(moments.scatter)) / n
    top_eigenpairs = eigenvectors[:, :max_components], eigenvalues[:max_components] / n
    return WhiteningModel(
        moments.count, moments.centre, moments.residual, *top_eigenpairs, total_variance
    )


def compute_moments(
    df: DataFrame, input_col: str = "embedding", centre: np.ndarray | None = None
) -> Moments:
    """Compute the moments of the valid vectors. Each task sums its outer products, and Spark merges the partial sums.

    Passing an approximate mean as ``centre`` skips the first pass and sets the expected vector length.
    """
    centre = compute_clipped_mean(df, input_col) if centre is None else centre
    width = len(centre)
    if not width:
        return Moments(0, centre, centre, np.zeros((0, 0)))

    def sum_outer_products(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Append a 1 to each centred vector so that the Gram matrix's last column holds the sums and the count."""
        gram = np.zeros((width + 1, width + 1))
        for batch in batches:
            centred = np.insert(
                _to_matrix(batch["vector"].drop_null(), width) - centre,
                width,
                1,
                axis=1,
            )
            gram += centred.T @ centred
        upper_indices = np.nonzero(np.triu(gram))
        yield *upper_indices, gram[upper_indices]

    partial_sums_df = map_partitions(
        df.select(_valid_vector_or_null(input_col, width).alias("vector")),
        sum_outer_products,
        "i long, j long, x double",
    )
    i, j, sums = (
        values.to_numpy()
        for values in partial_sums_df.groupBy("i", "j").sum("x").toArrow().columns
    )
    gram = np.zeros((width + 1, width + 1))
    gram[i, j] = gram[j, i] = sums
    count = int(gram[-1, -1])
    residual = gram[-1, :-1] / max(count, 1)
    return Moments(
        count, centre, residual, gram[:-1, :-1] - count * np.outer(residual, residual)
    )


def compute_clipped_mean(df: DataFrame, input_col: str = "embedding") -> np.ndarray:
    """Return the valid vectors' mean, clipped to each dimension's range so constant dimensions have zero variance."""
    return np.array(
        aggregate_per_dimension(
            df.select(_finite_vector_or_null(input_col)),
            "least(greatest(avg(x), min(x)), max(x))",
        )[1],
        float,
    )


def aggregate_per_dimension(vectors_df: DataFrame, agg_expr: str) -> tuple[int, list]:
    """Return the count and per-dimension aggregates of the vectors with the most common length, in a single pass.

    ``vectors_df`` must have one column. Ties go to the greater length. ``agg_expr`` refers to an element as ``x``.
    """
    exploded_df = vectors_df.toDF("vector").selectExpr(
        "size(vector) AS width", "posexplode_outer(vector) AS (place, x)"
    )
    per_dimension_df = exploded_df.groupBy("width", "place").agg(
        expr("count(place) AS n"), expr(f"{agg_expr} AS value")
    )
    ordered_values = expr("sort_array(collect_list(struct(place, value))).value")
    ranked_df = (
        per_dimension_df.filter("n > 0")
        .groupBy("n", "width")
        .agg(ordered_values)
        .orderBy(desc("n"), desc("width"))
    )
    return tuple(ranked_df.drop("width").first() or (0, []))


def _finite_vector_or_null(input_col: str) -> Column:
    """Cast the vector to doubles, or return null if any element is null or non-finite.

    Spark orders NaN above infinity, and ``array_contains`` returns null if there is no match and an element is null.
    """
    vector = col(input_col).cast("array<double>")
    return when((array_max(vector) < inf) & ~array_contains(vector, -inf), vector)


def _valid_vector_or_null(input_col: str, width: int) -> Column:
    return when(array_size(input_col) == width, _finite_vector_or_null(input_col))


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), width)
