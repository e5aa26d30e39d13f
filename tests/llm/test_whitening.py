import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmill.llm import queries
from reelmill.llm.whitening import (
    Whitening,
    fit_whitening,
    identity_error,
    one_sided_jacobi,
    pivoted_cholesky,
    squared_deviation,
    unwhiten,
    whiten,
)
from reelmill.sources.tables import table
from tests.llm.corpora import make_df, add_conflicting_columns


def vectors_df(spark, vectors, element_type=pa.float64()):
    return make_df(
        spark, enumerate(vectors), vec_id=pa.int64(), vector=pa.list_(element_type)
    )


def write_vectors_dir(path, rows) -> str:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    rows = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(rows, schema), path / "embeddings.parquet")
    return str(path)


def assert_equals_brute_force(result, rows):
    valid_rows = [
        (vec_id, tuple(math.floor(256 * float(np.float32(c))) for c in vector))
        for vec_id, vector in rows
        if vector is not None
        and all(c is not None and math.isfinite(c) for c in vector)
    ]
    distinct_vectors = np.array(sorted({x for _, x in valid_rows}))
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0).tolist()
    covariance = np.cov(distinct_vectors.T, bias=True)
    variances, components = np.linalg.eigh(covariance)
    num_components = min(4, np.linalg.matrix_rank(covariance))
    actual = sorted(result.collect(), key=lambda row: (row.component, row.vec_id))
    assert len(actual) == num_components * len(valid_rows)
    ids, vectors = zip(*sorted(valid_rows))
    deviations = [sum((n * c - s) ** 2 for c, s in zip(x, sums)) for x in vectors]
    for component in range(1, num_components + 1):
        component_rows, variance = [
            row for row in actual if row.component == component
        ], variances[-component]
        whitened = np.array([row.whitened for row in component_rows])
        expected = (
            (vectors - distinct_vectors.mean(axis=0))
            @ components[:, -component]
            / math.sqrt(variance)
        )
        assert whitened == pytest.approx(
            expected * np.sign(whitened @ expected), abs=1e-9
        )
        assert [(row.vec_id, row.deviation) for row in component_rows] == list(
            zip(ids, deviations)
        )
        assert component_rows[0].explained == pytest.approx(
            variance / covariance.trace(), rel=1e-12
        )
    assert all(row.n == n and row.identity_error < 1e-12 for row in actual)


@pytest.mark.parametrize("rows, width", [(200, 31), (6, 10), (2, 2), (50, 1)])
def test_cholesky_factor_is_triangular_and_jacobi_yields_eigenvectors(rows, width):
    vectors = np.random.default_rng(rows).normal(size=(rows, width))
    centred = vectors - vectors.mean(axis=0)
    scatter = centred.T @ centred
    factor = pivoted_cholesky(scatter, 1e-12 * scatter.diagonal())
    rank = min(rows - 1, width)
    assert np.count_nonzero(factor, axis=0).tolist() == list(
        range(width, width - rank, -1)
    )
    columns = one_sided_jacobi(factor)
    eigenvalues = np.square(columns).sum(axis=0)
    assert np.allclose(factor @ factor.T, scatter)
    assert np.allclose(scatter @ columns, columns * eigenvalues)
    assert np.sort(eigenvalues) == pytest.approx(
        np.linalg.eigvalsh(scatter)[-rank:], rel=1e-12
    )


def test_sample_embeddings_match_brute_force(spark, small_dir):
    rows = table(spark, small_dir, "embeddings").select("vec_id", "embedding").collect()
    assert_equals_brute_force(queries.whitened_embeddings(spark, small_dir), rows)


def test_handles_invalid_duplicate_and_low_rank_vectors(spark, tmp_path):
    plane = [
        [x, y, x + y, 7.0, -0.0]
        for x, y in [(0.0, 1.0), (2.0, 0.5), (-3.0, 4.0), (1.0, 1.0)]
    ]
    invalid_vectors = [
        None,
        [None, *plane[0][1:]],
        [math.nan] * 5,
        [math.inf, *plane[0][1:]],
    ]
    rows = [*enumerate(plane + [plane[0]] * 30 + invalid_vectors), (1, plane[1])]
    result = queries.whitened_embeddings(spark, write_vectors_dir(tmp_path, rows))
    assert_equals_brute_force(result, rows)
    assert result.agg(F.max("component")).first()[0] == 2


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, [])], [(1, [0.1, 2.0]), (2, [0.1, 2.0])]]
)
def test_zero_variance_produces_no_components(spark, tmp_path, rows):
    assert queries.whitened_embeddings(
        spark, write_vectors_dir(tmp_path, rows)
    ).isEmpty()


def test_whitens_dimensions_with_extreme_scales_and_large_means(spark):
    samples = np.random.default_rng(0).normal(size=(500, 5)) @ np.triu(np.ones((5, 5)))
    vectors = vectors_df(
        spark, (samples * [1e-7, 1, 1e7, 1e3, 0] + [0, 1e6, 0, 1e9, 0.1]).tolist()
    )
    model = fit_whitening(vectors.repartition(7))
    assert len(model.variances) == 4 and identity_error(vectors, model) < 1e-8


def test_handles_tied_variances_ragged_vectors_and_conflicting_columns(spark):
    rows = [
        [1.0],
        [-1.0, 0.0],
        [0.0, 1.0],
        [0.0, -1.0],
        [],
        None,
        [math.nan, 0.0],
        [None, 1.0],
    ]
    vectors = add_conflicting_columns(vectors_df(spark, rows), "whitened", "pos", "col")
    model = fit_whitening(vectors)
    actual = whiten(vectors, model).collect()
    assert model.variances == pytest.approx([0.4, 0.4]) and actual[0].pos == "extra"
    assert [np.square(row.whitened).sum() for row in actual[:5]] == pytest.approx(
        [2.5] * 4 + [0]
    )
    assert [row.whitened for row in actual[5:]] == [None] * 3
    with pytest.raises(ValueError, match="most_dimensions"):
        fit_whitening(vectors, most_dimensions=1)


def test_sums_are_exact_across_batches_with_ragged_and_invalid_vectors(spark, setting):
    int64_max = 2**63 - 1
    rows = [
        None,
        [None],
        [int64_max],
        [int64_max - 2],
        [int64_max, None, 7, 7],
        [int64_max, -int64_max],
        [1, -int64_max, 3],
        [],
    ]
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        model = fit_whitening(
            vectors_df(spark, rows, pa.int64()).coalesce(1), most_dimensions=3
        )
    assert (model.count, model.sums) == (5, (3 * int64_max - 1, -2 * int64_max, 3))


def test_deviations_are_exact_beyond_64_bits(spark):
    rows = [[10**17 + 1, 3], [-(10**17), 4], [5, 6]]
    vectors = vectors_df(spark, rows, pa.int64())
    actual = vectors.select(
        squared_deviation(col("vector"), fit_whitening(vectors))
    ).collect()
    assert [int(value) for (value,) in actual] == [
        (3 * x - 6) ** 2 + (3 * y - 13) ** 2 for x, y in rows
    ]


@pytest.mark.parametrize("rows", [0, 1, 30])
def test_model_save_load_round_trip_is_exact(spark, tmp_path, rows):
    vectors = np.random.default_rng(0).integers(2**58, 2**59, (rows, 5)).tolist()
    model = fit_whitening(vectors_df(spark, vectors, pa.int64())).leading(3)
    with pytest.raises(FileNotFoundError):
        Whitening.load(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    loaded = Whitening.load(spark, str(tmp_path))
    assert loaded.sums == model.sums == tuple(map(sum, zip(*vectors)))
    assert (loaded.count, loaded.total_variance) == (rows, model.total_variance)
    assert np.array_equal(loaded.variances, model.variances)
    assert np.array_equal(loaded.components, model.components)
    with pytest.raises(AnalysisException):
        model.save(spark, str(tmp_path))


def test_unwhiten_restores_vectors_or_their_projections(spark):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5)) + 100
    vectors = vectors_df(spark, [*matrix.tolist(), None, [1.0, math.inf]])
    full_model = fit_whitening(vectors)
    centred = matrix - matrix.mean(axis=0)
    basis = np.linalg.svd(centred).Vh[:2]
    projected = matrix.mean(axis=0) + centred @ basis.T @ basis
    for model, expected in (full_model, matrix), (full_model.leading(2), projected):
        whitened = add_conflicting_columns(whiten(vectors, model), "restored")
        restored = [
            row.restored
            for row in unwhiten(whitened, model).orderBy("vec_id").collect()
        ]
        np.testing.assert_allclose(restored[:-2], expected, rtol=1e-12)
        assert restored[-2:] == [None, None]
    assert unwhiten(whiten(vectors_df(spark, []), full_model), full_model).isEmpty()
