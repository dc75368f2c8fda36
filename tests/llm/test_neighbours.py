"""Tests for cross-polytope LSH and nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gridform.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from gridform.llm.neighbours import find_nearest_neighbours
from gridform.sources.literals import create_literal_df

NAN, INFINITY = float("nan"), float("inf")


def table(spark, rows, element_type: str = "float"):
    vectors_df = create_literal_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )
    return vectors_df.withColumns(
        {name: lit("x") for name in ("score", "rank", "bucket", "n")}
    )


def test_hadamard_transform_matches_matrix_product():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    vectors = np.random.default_rng(0).normal(size=(5, 16))
    assert np.allclose(hadamard_transform(vectors), vectors @ matrix)


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    vectors = np.random.default_rng(1).normal(size=(20, 6))
    lsh = CrossPolytopeHash(np.zeros(6), tables=2, bits=10)
    probes = lsh.probes(vectors, 1024)
    assert (np.sort(probes.reshape(20, -1)) == np.arange(2048)).all()
    # Scale by a power of two to avoid rounding error, which could break a tie between two axes.
    assert (probes[:, :, 0] == lsh.buckets(8 * vectors)).all()
    assert (probes[:, :, :9] == lsh.probes(vectors, 9)).mean() > 0.9


@pytest.mark.parametrize("shape", ["sphere", "lopsided", "crowded"])
def test_recall_is_at_least_90_percent(spark, shape):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3_000, 24))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if shape == "lopsided":
        points = points * rng.lognormal(size=(3_000, 1)) + 50
    if shape == "crowded":
        points[:1_000] = points[0] + points[:1_000] / 1_000
        points[1_000:1_500] = points[1_000]
    points = points.astype(np.float32).astype(float)
    vectors_df = table(spark, enumerate(points.tolist()))
    neighbours = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 50 = 0"), piece_rows=100
    ).toPandas()
    hits = 0
    for query_id, rows in neighbours.sort_values("rank").groupby("query_id"):
        distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1))
        distances[query_id] = np.inf
        assert list(rows["rank"]) == list(range(1, 11))
        expected = zip(distances[rows.vec_id], rows.vec_id)
        assert list(zip(rows.score, rows.vec_id)) == sorted(expected)
        hits += len({*rows.vec_id} & {*np.argsort(distances, kind="stable")[:10]})
    assert hits >= 0.9 * 600


def test_finds_neighbours_for_outlier_queries(spark):
    rng = np.random.default_rng(3)
    points = (
        np.repeat(rng.normal(size=(2, 64)), 30, axis=0)
        + rng.normal(size=(60, 64)) / 1e4
    )
    outliers = rng.normal(size=(3, 64))
    vectors_df = table(spark, enumerate(points.tolist()), "double")
    queries_df = vectors_df.union(
        table(spark, enumerate(outliers.tolist(), 100), "double")
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, queries_df, sampled_queries=5
    ).where("query_id >= 100")
    expected_ids = np.linalg.norm(outliers[:, None] - points, axis=2).argsort()[:, :10]
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == list(
        expected_ids.ravel()
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (3, [1, 2]),
        (2, [1, -2]),
        (4, [4, 4]),
        (4, [9, 9]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [NAN, 1], [1, -INFINITY], [1, 0, 0]]
    vectors_df = table(
        spark, [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)], "double"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1 OR vec_id >= 10")
    )
    assert sorted(neighbours_df.collect()) == [(1, 1, 2, 2), (1, 2, 3, 2), (1, 3, 4, 5)]


def test_returns_empty_result_without_queries_or_candidates(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(0, [1.0])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert find_nearest_neighbours(vectors_df, queries_df).isEmpty()


def test_more_queries_use_more_tables_and_fewer_probes_with_long_hash_keys(
    spark, caplog
):
    points = np.random.default_rng(5).normal(size=(2_000, 16))
    vectors_df = table(spark, enumerate(points.tolist()), "double")
    tuned_params = []
    for step in (200, 2):
        queries_df = vectors_df.where(col("vec_id") % step == 0)
        with caplog.at_level("INFO", "gridform.llm.neighbours"):
            neighbours_df = find_nearest_neighbours(
                vectors_df, queries_df, max_tables=8, bucket_rows=4
            )
        tuned_params.append(caplog.records[-1].args)
        ground_truth = {
            (query_id, vec_id)
            for query_id in range(0, len(points), step)
            for vec_id in np.linalg.norm(points - points[query_id], axis=1)
            .argsort()[1:11]
            .tolist()
        }
        assert len(
            ground_truth & set(neighbours_df.select("query_id", "vec_id").collect())
        ) >= 0.9 * len(ground_truth)
    (few_tables, many_probes), (many_tables, few_probes) = tuned_params
    assert few_tables < many_tables and few_probes < many_probes
