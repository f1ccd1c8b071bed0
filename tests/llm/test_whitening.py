"""Test whitening against integer-sum and NumPy reference results. All vectors are synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from doorstep.llm import whitening

NAN, INF = float("nan"), float("inf")


def write_embeddings(data_dir, rows):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    extra_columns = {
        name: pa.nulls(len(rows), pa.string())
        for name in ("point", "whitened", "n", "col")
    }
    (data_dir / "embeddings.parquet").mkdir()
    for part in range(3):
        part_table = pa.table(columns | extra_columns).take(
            np.arange(part, len(rows), 3)
        )
        pq.write_table(part_table, data_dir / "embeddings.parquet" / f"{part}.parquet")
    return str(data_dir)


def test_all_columns_match_reference(spark, tmp_path):
    rng = np.random.default_rng(0)
    valid_vectors = (
        rng.normal(size=(300, 20)) * np.linspace(0.1, 3, 20) + 4000
    ).tolist()
    rows = [
        *enumerate(valid_vectors),
        *[(7, valid_vectors[7])] * 150,
        (None, valid_vectors[1]),
        (8, valid_vectors[9]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        *([bad] + valid_vectors[0][1:] for bad in (None, NAN, INF, -INF, 1e300)),
    ]
    result_df = whitening.whitened_embeddings(
        spark,
        write_embeddings(tmp_path, rows + [(-1, vector) for vector in invalid_vectors]),
    )
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,"
        "explained:double,identity_error:double>"
    )

    points = [
        tuple(math.floor(64 * c) + 1_000_000 for c in vector) for _, vector in rows
    ]
    distinct_points = np.array(sorted(set(points)))
    n = len(distinct_points)
    sums = distinct_points.sum(axis=0).tolist()
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct_points.T, bias=True))
    eigenvectors *= np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(20)]
    )
    expected, expected_counts = {}, Counter()
    for (vec_id, _), point in zip(rows, points):
        deviation = sum((n * x - total) ** 2 for x, total in zip(point, sums))
        whitened = (
            (point - distinct_points.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
        )
        for component in range(1, 17):
            expected_counts[key := (vec_id, component, n, deviation)] += 1
            expected[key] = (
                whitened[-component],
                eigenvalues[-component] / eigenvalues.sum(),
            )
    actual = result_df.collect()
    assert Counter(row[:4] for row in actual) == expected_counts
    assert np.allclose(
        [row[4:6] for row in actual], [expected[row[:4]] for row in actual], atol=1e-8
    )
    (error,) = {row.identity_error for row in actual}
    assert 0 < error < 1e-10


@pytest.mark.parametrize("bits", [1, 8, 41])
def test_popcount_scatter_matrix_is_exact(spark, bits):
    points = np.random.default_rng(bits).integers(0, 2**bits, (201, 5)) - 77
    points_df = spark.createDataFrame(
        zip(points.tolist()), "point array<long>"
    ).repartition(3)
    augmented = np.column_stack([points + 77, np.ones(201, int)]).astype(object)
    scatter = whitening.compute_scatter_matrix(points_df, np.full(5, -77), bits)
    assert scatter.tolist() == (augmented.T @ augmented).tolist()


def test_zero_variance_components_are_dropped(spark, tmp_path):
    collinear_rows = [(step, [step / 64, step / 32, 5.0]) for step in range(9)]
    actual = whitening.whitened_embeddings(
        spark, write_embeddings(tmp_path, collinear_rows)
    ).collect()
    assert {(row.component, round(row.explained, 9)) for row in actual} == {(1, 1.0)}
    assert np.allclose(
        [row.whitened for row in sorted(actual)], np.arange(-4, 5) / np.std(range(9))
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]])
def test_fewer_than_two_distinct_points_return_no_rows(spark, tmp_path, rows):
    assert (
        whitening.whitened_embeddings(spark, write_embeddings(tmp_path, rows)).collect()
        == []
    )


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    rows = [(1, [-1e10]), (2, [0.0]), (3, [1e10])]
    result_df = whitening.whitened_embeddings(spark, write_embeddings(tmp_path, rows))
    assert sorted(result_df.select("vec_id", "deviation").collect()) == [
        (1, None),
        (2, 0),
        (3, None),
    ]


def test_fitted_model_whitens_new_rows_and_preserves_other_columns(spark):
    schema = "embedding array<float>, whitened string, note string"
    training_rows = [([x, 2 * y], "old", "fit") for x in (0.0, 2.0) for y in (0.0, 2.0)]
    model = whitening.fit_whitening(spark.createDataFrame(training_rows, schema))
    rows = [([3.0, 8.0], "old", "a"), (None, "old", "b"), ([1.0], None, "c")]
    result_df = whitening.whiten(spark.createDataFrame(rows, schema), model).select(
        "note", "whitened"
    )
    assert sorted(result_df.collect()) == [("a", [3.0, 2.0]), ("b", None), ("c", None)]
