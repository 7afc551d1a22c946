"""PCA whitening: centre embeddings, project onto the principal axes and scale to unit variance.

Vectors are deduplicated first, so a heavily repeated embedding does not bias the axes. Tasks
accumulate the covariance from centred vectors, and only that matrix is collected to the driver,
where ``eigen_refinement`` decomposes it. Applying the model is a single pass with no shuffle.

An embeddings table has a ``vec_id`` and a numeric array ``embedding``. A vector is valid if all its
entries are finite and it has the most common dimension. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.llm.eigen_refinement import refined_eigensystem, rounding_tolerance
from triplemill.llm.vectors import (
    as_lists,
    as_matrix,
    most_common_dimension,
    finite_vector,
)
from triplemill.scratch import materialize, release
from triplemill.session import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted to ``n`` vectors whose element-wise sum is ``sums``.

    The columns of ``axes`` are the principal axes, in descending order of ``variances``.
    ``identity_error`` is the measured maximum absolute difference between the whitened vectors'
    covariance and the identity matrix.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance

    def centre(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean without rounding it first, so the subtraction is exact for integers."""
        return (self.n * vectors - self.sums) / self.n

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centre(vectors) @ self.axes / np.sqrt(self.variances)


def fit_whitening(
    embeddings: DataFrame, n_components: int | None = None
) -> WhiteningModel:
    """Fit a model to the distinct valid vectors, using the population covariance (divisor ``n``).

    The top ``n_components`` axes are kept (all by default). Zero-variance directions cannot be
    scaled and are dropped, so empty input or a single vector yields no axes. Axes of equal variance
    form an arbitrary basis of their eigenspace. Each axis's largest-magnitude entry is positive.
    """
    finite_vectors = embeddings.select(finite_vector().alias("vector"))
    dimension = most_common_dimension(finite_vectors)
    if not dimension:
        return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    vectors = materialize(
        finite_vectors.where(F.array_size("vector") == dimension).distinct()
    )

    by_position = vectors.select(F.posexplode("vector")).groupBy("pos")
    totals = by_position.agg(F.count("*"), F.sum("col")).toArrow().sort_by("pos")
    model = WhiteningModel(
        totals[1][0].as_py(), totals[2].to_numpy(), np.zeros((0, 0)), np.zeros(0)
    )
    covariance = _compute_covariance(vectors, dimension, model.centre)

    eigenvalues, axes, _ = refined_eigensystem(covariance)
    tolerance = rounding_tolerance(dimension) * np.linalg.norm(covariance)
    variances = eigenvalues[eigenvalues > tolerance][:n_components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(dimension)])
    model = replace(
        model,
        axes=axes[:, : len(variances)],
        variances=variances,
        total_variance=eigenvalues.sum(),
    )
    residual = _compute_covariance(vectors, dimension, model.apply) - np.eye(
        len(variances)
    )
    release(vectors)
    return replace(model, identity_error=float(np.abs(residual).max(initial=0)))


def whitened(
    spark: SparkSession, model: WhiteningModel, col_name: str = "embedding"
) -> Column:
    """Return a column of whitened vectors, with null where the input is invalid for the model."""
    broadcast_model = spark.sparkContext.broadcast(model)
    dimension = len(model.sums)

    @F.arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        is_valid = np.asarray(vectors.is_valid())
        results = as_lists(
            broadcast_model.value.apply(as_matrix(vectors.drop_null(), dimension))
        )
        return results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    return whiten(F.when(F.array_size(col_name) == dimension, finite_vector(col_name)))


def whiten_embeddings(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Replace ``embedding`` with its whitened vector, or null if the vector is invalid.

    All rows and columns are kept, including duplicates and null ids. Empty input returns no rows.
    """
    return embeddings.withColumn("embedding", whitened(embeddings.sparkSession, model))


def whitening_report(embeddings: DataFrame, n_components: int) -> DataFrame:
    """Fit a model to integer-valued vectors and return one row per valid input row and component.

    The columns are ``vec_id``, ``component`` (1-based), the model's ``n``, ``deviation``,
    ``whitened``, ``explained`` and ``identity_error``. ``deviation`` is an integer: the row's
    squared distance from the mean times ``n`` squared, or null if that overflows a long.
    """
    model = fit_whitening(embeddings, n_components)

    def add_square(acc: Column, x: Column) -> Column:
        return F.try_add(acc, F.try_multiply(x, x))

    def compute_scaled_diff(value: Column, total: Column) -> Column:
        return F.try_subtract(
            F.try_multiply(value.try_cast("long"), F.lit(model.n)), total
        )

    scaled_diffs = F.zip_with(
        "embedding", F.lit(model.sums).try_cast("array<long>"), compute_scaled_diff
    )
    transformed = embeddings.select(
        "vec_id",
        F.aggregate(scaled_diffs, F.lit(0).cast("long"), add_square).alias("deviation"),
        whitened(embeddings.sparkSession, model).alias("values"),
    )
    # With a non-outer explode, Spark would evaluate the UDF again just to check for empty arrays.
    return (
        transformed.select("*", F.posexplode_outer("values").alias("axis", "whitened"))
        .dropna(subset="axis")
        .select(
            "vec_id",
            (F.col("axis") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(F.lit(model.explained).cast("array<double>"), "axis").alias(
                "explained"
            ),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def _compute_covariance(
    vectors: DataFrame, dimension: int, transform: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the covariance of the vectors after a transform that approximately centres them.

    Appending a column of ones adds the count and sums to the Gram matrix, and these correct for any
    residual mean. Each task emits one upper triangle, regardless of its row count.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = 0
        for batch in batches:
            centred = transform(as_matrix(batch["vector"], dimension))
            augmented = np.column_stack([centred, np.ones(len(centred))])
            gram += augmented.T @ augmented
        if np.ndim(gram):
            i, j = np.triu_indices(len(gram))
            yield pa.record_batch({"i": i, "j": j, "product": gram[i, j]})

    partial_grams = vectors.mapInArrow(
        compute_partial_gram, "i long, j long, product double"
    )
    i, j, sums = map(
        np.asarray, partial_grams.groupBy("i", "j").sum("product").toArrow()
    )
    gram = np.zeros((i.max() + 1,) * 2)
    gram[i, j] = gram[j, i] = sums
    moments = gram / gram[-1, -1]
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
