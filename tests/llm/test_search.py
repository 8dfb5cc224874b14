"""Tests for approximate and exact vector search, validated against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcart.llm import queries
from starcart.llm.exact_search import exact_top_k
from starcart.llm.neighbours import build_index, search_index
from tests.llm.support import assert_matches_sql, read_table_rows, write_corpus
from tests.support import make_df, rows, sorted_rows

SEARCH_QUERIES = [queries.nearest_neighbours, queries.exact_top_matches]
INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, math.inf], [-math.inf]]


def brute_force_top_k(vectors, query_ids, k):
    results = []
    for query_id in sorted(query_ids):
        scores = dict.fromkeys(vectors.keys() - {query_id}, 0)
        for vec_id in scores:
            for x, y in zip(vectors[query_id], vectors[vec_id]):
                scores[vec_id] += x * y
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def recall(actual, expected):
    actual, expected = (
        {(row[0], row[2]) for row in matches} for matches in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def with_clashing_columns(df):
    return df.withColumns(
        dict.fromkeys(["score", "rank", "shard", "tile", "low"], F.lit("x"))
    )


def test_search_is_exact_at_relaxation_one_and_approximate_at_high_relaxation(
    spark, like_a_cluster
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(900, 4)) * rng.uniform(0.5, 2, size=(900, 1))
    points[::3] = points[0]
    valid_vectors = dict(enumerate(points.tolist(), -300)) | {
        700: [2.0],
        720: [0.0] * 5 + [1.0],
    }
    invalid_rows = list(
        zip(range(800, 1_000, 20), [*INVALID_VECTORS, [], [0.0, -0.0]])
    ) + [(None, [9.0])]
    records = [*valid_vectors.items(), *invalid_rows, (20, valid_vectors[20])]
    vectors_df = with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<double>", records)
    )
    index = build_index(vectors_df, shard_rows=400, leaf_size=4)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    expected = brute_force_top_k(
        valid_vectors, [i for i in valid_vectors if i % 20 == 0], 7
    )

    assert sorted_rows(index, "vec_id") == [
        (vec_id,) for vec_id in sorted(valid_vectors)
    ]
    assert (
        sorted_rows(search_index(index, query_df, 7, relaxation=1, block_rows=30))
        == expected
    )
    assert (
        recall(rows(search_index(index, query_df, 7, relaxation=1_000)), expected) < 1
    )


def test_production_relaxation_meets_recall_threshold(spark, medium_shop):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(medium_shop, "embeddings")
    }
    expected = brute_force_top_k(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert (
        recall(rows(queries.nearest_neighbours(spark, medium_shop)), expected) >= 0.98
    )


def test_histogram_selection_breaks_many_ties_by_id(spark, like_a_cluster):
    points = np.random.default_rng(2).integers(-3, 4, size=(300, 3))
    points[::3] = [2, 2, -1]
    valid_vectors = dict(enumerate(points.tolist(), -100)) | {
        200: [],
        210: [0, 0],
        220: [1, 1, 1, 5],
    }
    records = [
        *valid_vectors.items(),
        (230, None),
        (240, [1, None]),
        (None, [3, 3, 3]),
        (10, valid_vectors[10]),
    ]
    vectors_df = with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<long>", records)
    )
    query_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = exact_top_k(
        query_df, vectors_df, 25, bits_per_pass=2, shard_rows=100, block_rows=20
    )
    assert sorted_rows(result_df) == brute_force_top_k(
        valid_vectors, [i for i in valid_vectors if i % 10 == 0], 25
    )


def test_preserves_large_score_precision_and_returns_all_when_fewer_than_k(spark):
    vectors = {
        1: [2**30 + 1],
        2: [2**31 + 1],
        3: [2**31 + 2],
        4: [-(2**40)],
        5: [2**40],
        6: [-3],
    }
    vectors_df = make_df(spark, "vec_id long, embedding array<long>", vectors.items())
    clipped = [
        (*r[:3], min(max(r[3], -(2**63)), 2**63 - 1))
        for r in brute_force_top_k(vectors, [1], 20)
    ]
    assert (
        sorted_rows(
            exact_top_k(vectors_df.filter("vec_id = 1"), vectors_df, bits_per_pass=16)
        )
        == clipped
    )


def test_exact_search_matches_reference_sql(spark, medium_shop, tmp_path):
    vectors = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(medium_shop, "embeddings")
    ]
    edge_cases = zip(
        range(1_000, 2_000, 20),
        [*INVALID_VECTORS, [0.0] * 64, [-1e-9] * 64, vectors[0][1]],
    )
    data_dir = write_corpus(tmp_path, embeddings=[*vectors, *edge_cases])
    assert_matches_sql(
        queries.exact_top_matches(spark, data_dir), "exact_top_matches", data_dir
    )


@pytest.mark.parametrize("search", SEARCH_QUERIES)
def test_handles_extreme_float_values(spark, tmp_path, search):
    data_dir = write_corpus(
        tmp_path, embeddings=enumerate([[1.0], [-3e38], [3e38], [0.5]])
    )
    assert sorted_rows(search(spark, data_dir), "rank", "vec_id") == [
        (1, 2),
        (2, 3),
        (3, 1),
    ]


@pytest.mark.parametrize("search", SEARCH_QUERIES)
@pytest.mark.parametrize("vectors", [[], [(0, [1.0]), (1, None)]])
def test_returns_no_rows_without_candidates(spark, tmp_path, search, vectors):
    result_df = search(spark, write_corpus(tmp_path, embeddings=vectors))
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.isEmpty()
    )
