import math

import numpy as np
import pytest

from loanloom.llm.cross_polytope import CrossPolytopes, hadamard_transform
from loanloom.llm.neighbours import SearchPlan, nearest_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import frame, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_hadamard_transform_is_orthogonal_with_equal_magnitude_entries():
    matrix = hadamard_transform(np.eye(16))
    assert (
        matrix @ matrix.T == pytest.approx(np.eye(16))
        and (np.abs(matrix) == 0.25).all()
    )


def test_probing_starts_at_query_bucket_and_covers_all_buckets():
    vectors = np.random.default_rng(0).normal(size=(20, 6))
    lsh = CrossPolytopes.draw(dimension=6, tables=3, bucket_bits=6, seed=0)
    probes = lsh.probes(vectors, 1_000)
    assert (probes[:, :, 0] == lsh.buckets(vectors)).all()
    assert (probes[:, :, :9] == lsh.probes(vectors, 9)).all()
    assert (np.sort(probes.reshape(20, -1)) == np.arange(3 * 64)).all()


def test_meets_recall_target_out_of_sample_and_breaks_ties_by_id_in_skewed_bucket(
    spark,
):
    embeddings = np.random.default_rng(0).normal(size=(3_000, 24))
    embeddings[2_000:] = embeddings[2_000]
    vectors_df = frame(
        spark, VECTORS_SCHEMA, enumerate(embeddings.tolist())
    ).repartition(4)
    plan = SearchPlan(bucket_size=32, tile_size=64, sample_queries=100)
    neighbours = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5, plan
    ).collect()

    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    similarities = (unit_vectors @ unit_vectors.T).round(12) - 9 * np.eye(
        len(unit_vectors)
    )
    exact_top_k = np.argsort(-similarities, axis=1, kind="stable")[:, :5]
    assert len(neighbours) == 300 * 5
    assert (
        np.mean(
            [
                row.vec_id in exact_top_k[row.query_id]
                for row in neighbours
                if row.query_id < 2_000
            ]
        )
        >= 0.9
    )
    assert all(
        row.vec_id == exact_top_k[row.query_id, row.rank - 1]
        for row in neighbours
        if row.query_id >= 2_000
    )
    assert all(
        math.isclose(row.score, similarities[row.query_id, row.vec_id], abs_tol=1e-11)
        for row in neighbours
    )


def test_multi_pass_search_matches_single_pass(spark):
    vectors_df = frame(
        spark,
        VECTORS_SCHEMA,
        enumerate(np.random.default_rng(1).normal(size=(600, 12)).tolist()),
    )
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    single_pass_rows, multi_pass_rows = (
        collect_rows(
            nearest_neighbours(
                vectors_df,
                queries_df,
                3,
                SearchPlan(3, bucket_size=64, copies_at_once=copies),
            )
        )
        for copies in (1_000, 1)
    )
    assert len(single_pass_rows) == 60 * 3 and multi_pass_rows == single_pass_rows


def test_returns_neighbours_for_query_far_from_all_vectors(spark):
    vectors_df = frame(
        spark, VECTORS_SCHEMA, [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(40)]
    )
    queries_df = frame(spark, VECTORS_SCHEMA, [(99, [-1.0, -2.0, -3.0, -4.0])])
    neighbours_df = nearest_neighbours(
        vectors_df, queries_df, 2, SearchPlan(tables=2, bucket_size=8, sample_queries=0)
    )
    assert collect_rows(neighbours_df) == [
        (99, 1, 0, pytest.approx(-1)),
        (99, 2, 1, pytest.approx(-1)),
    ]


def test_ignores_invalid_vectors(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [3e300, 4e300]), (2, [-1e-300]), (2, [-1e-300])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    vectors_df = with_conflicting_columns(
        frame(
            spark,
            VECTORS_SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0])],
        )
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2)"), 5
    )
    assert collect_rows(neighbours_df) == [(0, 1, 1, pytest.approx(0.6)), (0, 2, 2, -1)]


def test_duplicate_id_is_ranked_once_by_best_matching_vector(spark):
    duplicate_id_rows = [(1, [1.0, i / 100]) for i in range(9)]
    vectors_df = frame(
        spark,
        VECTORS_SCHEMA,
        [(1, [-1.0, 0.0]), *duplicate_id_rows, (2, [3.0, 4.0]), (3, [0.0, 1.0])],
    )
    queries_df = frame(
        spark, VECTORS_SCHEMA, [(8, [1.0, 0.0]), (9, [0.0, 1.0]), (9, [1.0, 0.0])]
    )
    neighbours_df = nearest_neighbours(vectors_df, queries_df, 2, SearchPlan(tables=2))
    assert collect_rows(neighbours_df) == [
        (8, 1, 1, 1),
        (8, 2, 2, pytest.approx(0.6)),
        (9, 1, 1, 1),
        (9, 2, 3, 1),
    ]


def test_meets_recall_target_with_duplicate_ids(spark):
    embeddings = np.random.default_rng(2).normal(size=(1_500, 16))
    vectors_df = frame(
        spark,
        VECTORS_SCHEMA,
        [(i // 3, vector) for i, vector in enumerate(embeddings.tolist())],
    )
    plan = SearchPlan(tables=4, bucket_size=32, tile_size=16)
    neighbours = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5, plan
    ).collect()

    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    similarities = (unit_vectors @ unit_vectors.T).reshape(500, 3, 500, 3).max(
        axis=(1, 3)
    ) - 9 * np.eye(500)
    exact_top_k = np.argsort(-similarities, axis=1)[:, :5]
    correctly_scored = [
        row
        for row in neighbours
        if math.isclose(row.score, similarities[row.query_id, row.vec_id])
    ]
    assert (
        len({(row.query_id, row.vec_id) for row in neighbours})
        == len(neighbours)
        == 50 * 5
    )
    assert sum(
        row.vec_id in exact_top_k[row.query_id] for row in correctly_scored
    ) >= 0.9 * len(neighbours)


def test_empty_tables(spark):
    empty_df = frame(spark, VECTORS_SCHEMA, [])
    single_row_df = frame(spark, VECTORS_SCHEMA, [(0, [1.0])])
    assert (
        nearest_neighbours(empty_df, single_row_df, 5).count()
        == nearest_neighbours(single_row_df, empty_df, 5).count()
        == 0
    )
