"""PCA whitening: center vectors, project them onto their principal components and scale to unit variance.

Spark sums the vectors, and then the outer products of the centered vectors. The size of the resulting
scatter matrix is quadratic in the dimension and independent of the row count. It is factored by pivoted
Cholesky, which stops at its rank, and the columns of the triangular factor are orthogonalized by
one-sided Jacobi rotations (Veselić and Hari, Numerische Mathematik 56, 1989). Their squared norms are
then the eigenvalues and their directions the components. Unlike most solvers, this keeps the small
eigenvalues accurate when the dimensions differ widely in scale.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.types import IntegralType

from reelmill.llm.arrays import (
    list_array,
    lengths_to_offsets,
    segment_positions,
    segment_sums,
)
from reelmill.llm.columns import with_struct_fields
from reelmill.sources.folders import join_path, read_text, write_text

MAX_DIMENSIONS = 4096
MAX_SWEEPS = 60
EPSILON = np.finfo(float).eps

# Residuals below these fractions of a dimension's scatter or magnitude are treated as rounding error.
SCATTER_TOLERANCE = 1e-12
MAGNITUDE_TOLERANCE = 1e-14

DECIMAL_PRECISION = 38

# The vector count is aggregated alongside the per-dimension sums, under this sentinel index.
COUNT_INDEX = -1

COMPONENTS_FOLDER = "components"
TOTALS_FILE = "totals.json"


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on `count` vectors with per-dimension `sums` (exact for integers).

    `variances` holds population variances in descending order, and `components` a unit column for each.
    """

    count: int
    sums: tuple[int | float, ...]
    total_variance: float
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def leading(self, max_components: int) -> "Whitening":
        """Return a copy of the model truncated to the first `max_components` components."""
        return replace(
            self,
            variances=self.variances[:max_components],
            components=self.components[:, :max_components],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly, so that future vectors are whitened identically.

        Fails if `path` already holds a model. The totals file is written last, as a commit marker.
        """
        width, rank = self.components.shape
        directions = list_array(np.arange(rank + 1) * width, self.components.T.ravel())
        columns = {
            "component": np.arange(rank) + 1,
            "variance": self.variances,
            "direction": directions,
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(
            join_path(path, COMPONENTS_FOLDER)
        )
        totals = {
            "count": self.count,
            "sums": self.sums,
            "total_variance": self.total_variance,
        }
        write_text(spark, join_path(path, TOTALS_FILE), json.dumps(totals))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        if not (text := read_text(spark, join_path(path, TOTALS_FILE))):
            raise FileNotFoundError(f"{path} holds no finished whitening model")
        totals = json.loads(text)
        table = (
            spark.read.parquet(join_path(path, COMPONENTS_FOLDER))
            .toArrow()
            .sort_by("component")
        )
        sums = tuple(totals["sums"])
        variances = table["variance"].to_numpy()
        components = _to_padded_matrix(table["direction"].combine_chunks(), len(sums)).T
        return cls(
            totals["count"], sums, totals["total_variance"], variances, components
        )


def pivoted_cholesky(scatter: np.ndarray, noise_floor: np.ndarray) -> np.ndarray:
    """Return L such that `scatter` = L Lᵀ, with as many columns as its rank, triangular in pivot order.

    Each step pivots on the dimension with the largest residual scatter above its `noise_floor`.
    """
    factor = np.zeros_like(scatter)
    residual = scatter.diagonal().copy()
    is_pivot = np.zeros(len(scatter), bool)
    for rank in range(len(scatter)):
        candidates = np.where(is_pivot | (residual <= noise_floor), 0, residual)
        if not candidates.any():
            return factor[:, :rank]
        pivot = candidates.argmax()
        column = scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[:, rank] = np.where(is_pivot, 0, column / np.sqrt(residual[pivot]))
        residual -= np.square(factor[:, rank])
        is_pivot[pivot] = True
    return factor


def _round_robin_pairs(num_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every pair of column indices once, in round-robin rounds of disjoint pairs."""
    indices = np.arange(num_columns + num_columns % 2)
    for _ in range(len(indices) - 1):
        left = indices[: len(indices) // 2]
        right = indices[::-1][: len(indices) // 2]
        in_bounds = np.maximum(left, right) < num_columns
        yield left[in_bounds], right[in_bounds]
        indices[1:] = np.roll(indices[1:], 1)


def one_sided_jacobi(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal, preserving the product L Lᵀ."""
    columns = factor.T.copy()
    tolerance = 2 * len(factor) * EPSILON
    dot = partial(np.einsum, "ij,ij->i")
    for _ in range(MAX_SWEEPS):
        is_orthogonal = True
        for left_idx, right_idx in _round_robin_pairs(len(columns)):
            left = columns[left_idx]
            right = columns[right_idx]
            sq_norms = (dot(left, left), dot(right, right))
            product = dot(left, right)
            is_orthogonal &= (
                np.abs(product) <= tolerance * np.sqrt(sq_norms).prod(axis=0)
            ).all()
            # Rotate pairs within tolerance too, since a much shorter column can still be inaccurate.
            sq_norm_diff = sq_norms[1] - sq_norms[0]
            angle = (
                np.arctan2(
                    2 * product * np.copysign(1, sq_norm_diff), np.abs(sq_norm_diff)
                )[:, None]
                / 2
            )
            columns[left_idx] = np.cos(angle) * left - np.sin(angle) * right
            columns[right_idx] = np.cos(angle) * right + np.sin(angle) * left
        if is_orthogonal:
            return columns.T
    raise ArithmeticError(f"the columns aren't orthogonal after {MAX_SWEEPS} sweeps")


def _vector_lengths(vectors: pa.ListArray) -> np.ndarray:
    return vectors.value_lengths().fill_null(0).to_numpy()


def _nullify_non_finite(vectors: pa.ListArray) -> pa.ListArray:
    """Replace each vector that contains a null or non-finite element with null."""
    is_invalid = (
        ~pc.is_finite(vectors.flatten()).fill_null(False).to_numpy(zero_copy_only=False)
    )
    if not is_invalid.any():
        return vectors
    has_invalid = (
        segment_sums(is_invalid, lengths_to_offsets(_vector_lengths(vectors))) > 0
    )
    return vectors.take(pa.array(np.arange(len(vectors)), mask=has_invalid))


def _to_padded_matrix(
    vectors: pa.ListArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack the vectors as zero-padded matrix rows. A null vector becomes a row of zeros."""
    lengths = _vector_lengths(vectors)
    if lengths.max(initial=0) > width:
        raise ValueError(
            f"a vector has more than the {width} dimensions that were fitted"
        )
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.repeat(np.arange(len(vectors)), lengths), segment_positions(lengths)] = (
        vectors.flatten()
    )
    return matrix


def _mean(count: int, sums: tuple) -> np.ndarray:
    return np.array([total / count for total in sums], float)


def _exact_column_sums(matrix: np.ndarray) -> np.ndarray:
    """Return column sums as Python ints, summing the 32-bit halves separately to avoid overflow."""
    high, low = (half.sum(axis=0).astype(object) for half in np.divmod(matrix, 1 << 32))
    return (high << 32) + low


def _compute_partition_totals(
    batches: Iterator[pa.RecordBatch], is_whole: bool, most_dimensions: int
):
    """Yield a partition's vector count and per-dimension sums as (`place`, `total`) rows.

    Oversized vectors are truncated to `most_dimensions + 1`, enough for the caller to detect them.
    """
    count, sums = 0, np.zeros(0, object)
    for batch in batches:
        vectors = _nullify_non_finite(batch["vector"]).drop_null()
        if _vector_lengths(vectors).max(initial=0) > most_dimensions:
            vectors = pc.list_slice(vectors, 0, most_dimensions + 1)
        width = max(len(sums), _vector_lengths(vectors).max(initial=0))
        matrix = _to_padded_matrix(vectors, width, np.int64 if is_whole else np.float64)
        new_sums = (
            _exact_column_sums(matrix)
            if is_whole
            else matrix.sum(axis=0).astype(object)
        )
        new_sums[: len(sums)] += sums
        count, sums = count + len(vectors), new_sums
    totals = pa.array(
        [count, *sums], pa.decimal128(DECIMAL_PRECISION) if is_whole else pa.float64()
    )
    yield pa.record_batch({"place": np.arange(COUNT_INDEX, len(sums)), "total": totals})


def _compute_totals(df: DataFrame, most_dimensions: int) -> tuple[int, tuple]:
    """Compute the count and per-dimension sums of the finite vectors in a single pass."""
    is_integral = isinstance(df.schema["vector"].dataType.elementType, IntegralType)
    sql_type, python_type = (
        (f"decimal({DECIMAL_PRECISION})", int) if is_integral else ("double", float)
    )
    sum_partition = partial(
        _compute_partition_totals, is_whole=is_integral, most_dimensions=most_dimensions
    )
    partition_totals = df.mapInArrow(sum_partition, f"place bigint, total {sql_type}")
    totals = dict(partition_totals.groupBy("place").sum("total").collect())
    count = int(totals.pop(COUNT_INDEX, 0))
    if len(totals) > most_dimensions:
        raise ValueError(
            f"a vector has more dimensions than most_dimensions, {most_dimensions}"
        )
    return count, tuple(python_type(totals[dim]) for dim in range(len(totals)))


def _compute_moments(
    vectors: DataFrame, vector_col: str, most_dimensions: int
) -> tuple[int, tuple, np.ndarray]:
    """Compute the count, per-dimension sums and centered scatter matrix of the finite vectors."""
    df = vectors.select(col(vector_col).alias("vector"))
    count, sums = _compute_totals(df, most_dimensions)
    mean, width = _mean(count, sums), len(sums)

    def compute_partition_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((width, width))
        for batch in batches:
            centered = (
                _to_padded_matrix(
                    _nullify_non_finite(batch["vector"]).drop_null(), width
                )
                - mean
            )
            scatter += centered.T @ centered
        flat_indices = np.flatnonzero(np.tril(scatter))
        yield pa.record_batch(
            {"cell": flat_indices, "product": scatter.ravel()[flat_indices]}
        )

    products = df.mapInArrow(compute_partition_scatter, "cell bigint, product double")
    flat_indices, values = products.groupBy("cell").sum("product").toArrow().columns
    lower = np.zeros((width, width))
    lower.flat[flat_indices.to_numpy()] = values.to_numpy()
    if not np.isfinite(lower).all():
        raise ValueError(
            "the vectors are so large that their scatter doesn't fit a double"
        )
    return count, sums, lower + np.tril(lower, -1).T


def fit_whitening(
    vectors: DataFrame,
    *,
    vector_col: str = "vector",
    most_dimensions: int = MAX_DIMENSIONS,
) -> Whitening:
    """Fit the mean and principal components in two passes over all rows.

    Vectors that are null or contain a null or non-finite element are skipped. Shorter vectors,
    including empty ones, are zero-padded. Duplicate rows all count, and other columns are ignored.
    The number of components equals the rank of the centered data, which is zero for empty input or a
    single distinct vector. Each component's largest-magnitude element is positive, and components with
    equal variance form an arbitrary orthogonal basis of their eigenspace. A vector longer than
    `most_dimensions` raises an error, because the driver holds a square matrix of that dimension.
    """
    count, sums, scatter = _compute_moments(vectors, vector_col, most_dimensions)
    noise_floor = SCATTER_TOLERANCE * scatter.diagonal() + count * np.square(
        MAGNITUDE_TOLERANCE * _mean(count, sums)
    )
    columns = one_sided_jacobi(pivoted_cholesky(scatter, noise_floor))
    norms = np.linalg.norm(columns, axis=0)
    order = np.argsort(-norms, kind="stable")
    signs = np.array([np.sign(column[np.abs(column).argmax()]) for column in columns.T])
    variances = np.square(norms[order]) / count
    components = (columns * signs / norms)[:, order]
    return Whitening(
        count, sums, float(scatter.trace()) / max(count, 1), variances, components
    )


def _transform_vectors(
    vector_col: str, width: int, transform: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a matrix `transform` to a vector column in batches. Null or non-finite vectors yield null."""

    def transform_batch(batch: pa.Array) -> pa.Array:
        batch = _nullify_non_finite(batch)
        matrix = transform(_to_padded_matrix(batch, width))
        lists = list_array(
            lengths_to_offsets(np.full(len(batch), matrix.shape[1])), matrix.ravel()
        )
        return pa.ListArray.from_arrays(
            lists.offsets, lists.values, mask=batch.is_null()
        )

    return arrow_udf(transform_batch, "array<double>").asNondeterministic()(vector_col)


def whiten(
    vectors: DataFrame, model: Whitening, *, vector_col: str = "vector"
) -> DataFrame:
    """Add `whitened`: the centered vector's projection onto each component, in standard deviations.

    The result is null if the vector is null or contains a null or non-finite element. Shorter vectors
    are zero-padded, and vectors longer than the fitted dimension raise an error. All rows, including
    duplicates, and all columns are preserved, except that an existing `whitened` column is replaced.
    Empty input produces empty output.
    """
    mean = _mean(model.count, model.sums)
    projection = model.components / np.sqrt(model.variances)
    whitened = _transform_vectors(
        vector_col, len(mean), lambda matrix: (matrix - mean) @ projection
    )
    return with_struct_fields(vectors, struct(whitened.alias("whitened")))


def unwhiten(
    df: DataFrame, model: Whitening, *, whitened_col: str = "whitened"
) -> DataFrame:
    """Add `restored`: the whitened vector mapped back to the original feature space.

    With all components, this inverts `whiten` for the training rows. With a truncated model or a
    shorter array, it gives the nearest point in the subspace that the leading components span around
    the mean. A longer array raises an error. The result is null if the array is null or contains a null
    or non-finite element. All rows, including duplicates, and all columns are preserved, except that an
    existing `restored` column is replaced. Empty input produces empty output.
    """
    mean = _mean(model.count, model.sums)
    inverse_projection = (model.components * np.sqrt(model.variances)).T
    restored = _transform_vectors(
        whitened_col,
        len(inverse_projection),
        lambda matrix: matrix @ inverse_projection + mean,
    )
    return with_struct_fields(df, struct(restored.alias("restored")))


def identity_error(
    vectors: DataFrame, model: Whitening, *, vector_col: str = "vector"
) -> float:
    """Return the max absolute difference between the whitened covariance and the identity (0 if empty)."""
    whitened = whiten(vectors.select(vector_col), model, vector_col=vector_col)
    count, _, scatter = _compute_moments(whitened, "whitened", len(model.variances))
    return float(np.abs(scatter / max(count, 1) - np.eye(len(scatter))).max(initial=0))


def squared_deviation(vector: Column, model: Whitening) -> Column:
    """Return the sum of (count * x - sum)² over an integer vector's dimensions, as an exact decimal.

    This equals the squared distance from the mean, multiplied by the squared count. The result is null
    if the vector is null or the value overflows 38 digits.
    """
    count = model.count
    sums = [int(total) for total in model.sums]

    def compute_deviations(batch: pa.Array) -> pa.Array:
        batch = _nullify_non_finite(batch)
        matrix = _to_padded_matrix(batch, len(sums), np.int64)
        max_abs = max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
        if max_abs * max([max_abs, *map(abs, sums)]) * len(sums) >= 1 << 63:
            matrix = matrix.astype(object)
        sq_norms = np.square(matrix).sum(axis=1)
        cross_terms = matrix @ np.array(sums, matrix.dtype)
        deviations = count**2 * sq_norms.astype(
            object
        ) - 2 * count * cross_terms.astype(object)
        deviations += sum(total * total for total in sums)
        null_mask = (deviations >= 10**DECIMAL_PRECISION) | batch.is_null().to_numpy(
            zero_copy_only=False
        )
        return pa.array(
            np.where(null_mask, None, deviations), pa.decimal128(DECIMAL_PRECISION)
        )

    return arrow_udf(
        compute_deviations, f"decimal({DECIMAL_PRECISION})"
    ).asNondeterministic()(vector)
