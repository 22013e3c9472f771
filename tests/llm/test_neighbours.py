import re

import numpy as np
import pytest

from tallyhouse.llm import plans
from tallyhouse.llm.bit_codes import Quantizer
from tallyhouse.llm.neighbours import build_index, nearest_neighbours
from tests.llm.support import read_stored_rows, with_clashing_columns
from tests.support import bag, create_df, get_physical_plan

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def assert_close_to_brute_force(results, matrix, query_ids):
    similarities = dict(
        zip(query_ids, normalize_rows(matrix[query_ids]) @ normalize_rows(matrix).T)
    )
    true_neighbours = {
        (query_id, vec_id)
        for query_id, scores in similarities.items()
        for vec_id in np.argsort(-scores)[1:6]
    }
    assert bag(row[:2] for row in results) == bag(
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    )
    assert len(
        true_neighbours & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.98 * len(true_neighbours)
    exact_scores = [similarities[row.query_id][row.vec_id] for row in results]
    assert [row.score for row in results] == pytest.approx(exact_scores, abs=1e-14)


def test_estimates_are_unbiased_with_calibrated_errors():
    vectors = normalize_rows(np.random.default_rng(0).normal(0.5, size=(2000, 48)))
    quantizer = Quantizer.around(vectors.mean(axis=0), 256, seed=1)
    codes = quantizer.encode(vectors[100:])
    estimates, standard_errors = quantizer.estimate(vectors[:100], codes)
    z_scores = (estimates - vectors[:100] @ vectors[100:].T) / standard_errors
    assert codes.bits.shape == (1900, 32) and standard_errors.max() < 0.08
    assert abs(z_scores.mean()) < 0.05 and 0.9 < z_scores.std() < 1.1


@pytest.mark.parametrize("block_values", [2**21, 16 * 50])
def test_recall_on_clusters(spark, block_values):
    rng = np.random.default_rng(1)
    n_vectors = 20_000 if block_values > 1000 else 400
    matrix = (
        rng.normal(size=(n_vectors, 16))
        + 2 * rng.normal(size=(10, 16))[np.arange(n_vectors) % 10]
    )
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    queries_df = vectors_df.filter("vec_id < 120")
    results = nearest_neighbours(
        build_index(vectors_df), queries_df, block_values=block_values
    ).collect()
    assert_close_to_brute_force(results, matrix, range(120))


def test_shuffle_partition_count_is_capped_with_many_cells(spark):
    matrix = np.random.default_rng(3).normal(size=(120, 8))
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    result_df = nearest_neighbours(
        build_index(vectors_df), vectors_df, block_values=8 * 10
    )
    partition_counts = re.findall(
        r"Exchange .*cell#\d+\)?, (\d+)\)", get_physical_plan(result_df)
    )
    assert partition_counts == [str(8 * spark.sparkContext.defaultParallelism)] * 2
    assert_close_to_brute_force(result_df.collect(), matrix, range(120))


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    vectors_df = create_df(
        spark, VECTORS_SCHEMA, [(n, [0.3, 0.7, -0.1]) for n in range(300)]
    )
    result_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 2")
    )
    assert bag(result_df.select("rank", "vec_id")) == bag(enumerate([0, 1, 3, 4, 5], 1))


def test_handles_high_proportion_of_duplicate_vectors(spark):
    matrix = np.random.default_rng(2).normal(size=(900, 16))
    matrix[::3] = matrix[0]
    matrix[1] = matrix[0] + 0.01
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    result_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id IN (1, 3, 897)"), k=3
    )
    expected = {1: [0, 3, 6], 3: [0, 6, 9], 897: [0, 3, 6]}
    assert bag(result_df.drop("score")) == bag(
        (query_id, *rank_and_id)
        for query_id, neighbour_ids in expected.items()
        for rank_and_id in enumerate(neighbour_ids, 1)
    )


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1e-200]),
        (2, [0.0, 1e200]),
        (3, [3.0, 4.0]),
        (3, [3.0, 4.0]),
        (3, [9.0, 0.0]),
    ]
    rows += [(None, [1.0, 1.0]), *enumerate(invalid_embeddings, 10)]
    vectors_df = with_clashing_columns(create_df(spark, VECTORS_SCHEMA, rows))
    expected = [(1, 1, 3, 0.6), (1, 2, 2, 0.0), (2, 1, 3, 0.8), (2, 2, 1, 0.0)]
    expected += [(3, 1, 2, 0.8), (3, 2, 1, 0.6)]
    assert bag(nearest_neighbours(build_index(vectors_df), vectors_df)) == bag(expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    assert nearest_neighbours(build_index(vectors_df), vectors_df).collect() == []


def test_plan_recall(spark, larger_sample_dir):
    rows = sorted(
        read_stored_rows(larger_sample_dir, "embeddings", "vec_id", "embedding")
    )
    results = plans.similar_vectors(spark, larger_sample_dir).collect()
    assert_close_to_brute_force(
        results, np.array([row[1] for row in rows]), range(0, len(rows), 50)
    )
