"""Tests for the Voronoi top-k join, compared with a brute-force sort of all inner products."""

import math
from collections import Counter
from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm import neighbours, queries
from tests.llm.corpus import row_multiset, with_clashing_columns
from tests.support.checks import table


def brute_force_top_k(query_rows, candidate_rows, k):
    results = Counter()
    for query_id, query in query_rows:
        scores = [
            (-sum(map(mul, query, v)), vec_id)
            for vec_id, v in candidate_rows
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            results[query_id, rank, vec_id, -score] += 1
    return results


def run_search(spark, query_rows, candidate_rows, k):
    schema = "vec_id bigint, vector array<bigint>"
    input_dfs = (
        with_clashing_columns(spark.createDataFrame(rows, schema))
        for rows in (query_rows, candidate_rows)
    )
    return row_multiset(neighbours.find_top_inner_products(*input_dfs, k), "*")


def test_clustered_vectors_give_exact_results_with_low_replication(spark, monkeypatch):
    rng = np.random.default_rng(0)
    replicated_counts = []
    original_needed_by = neighbours._needed_by

    def spy_needed_by(*args):
        replicated_df = original_needed_by(*args)
        replicated_counts.append(replicated_df.count())
        return replicated_df

    monkeypatch.setattr(neighbours, "_needed_by", spy_needed_by)
    monkeypatch.setattr(neighbours, "MIN_PIVOTS", 32)
    vectors = 1000 * np.eye(6, dtype=int)[rng.integers(6, size=1500)] + rng.integers(
        -3, 4, (1500, 6)
    )
    rows = list(enumerate(vectors.tolist()))
    assert run_search(spark, rows[::5], rows, 7) == brute_force_top_k(
        rows[::5], rows, 7
    )
    assert replicated_counts[0] < 32 * len(rows) / 4


@pytest.mark.parametrize("spread", [2, 50, 10**9])
def test_handles_ties_skew_and_multiple_blocks(spark, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 16)
    monkeypatch.setattr(neighbours, "BLOCK_CANDIDATES", 64)
    vectors = np.random.default_rng(1).integers(-spread, spread + 1, (400, 3)).tolist()
    rows = list(enumerate([[0, 0, 0], *vectors, *[vectors[0]] * 200]))
    assert run_search(spark, rows[::6], rows, 5) == brute_force_top_k(
        rows[::6], rows, 5
    )


def test_skips_invalid_rows_and_pads_short_vectors(spark):
    rows = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
    ]
    rows += [(6, [2**40, 0])]
    valid_rows = [(1, [1, 2]), (2, [3, 0]), (2, [3, 0]), (3, [0, 0])]
    assert run_search(spark, rows, rows, 5) == brute_force_top_k(
        dict(valid_rows).items(), valid_rows, 5
    )


def test_returns_no_rows_for_empty_inputs_or_self_matches(spark):
    assert not run_search(spark, [], [(1, [1])], 3) and not run_search(
        spark, [(1, [1])], [], 3
    )
    assert not run_search(spark, [(1, [1])], [(1, [1])], 3)


def test_quantize_floors_values_and_nulls_non_finite_or_out_of_range_ones(spark):
    values = [0.5, -0.001, None, math.nan, math.inf, -math.inf, 1e30]
    df = spark.createDataFrame([(values,)], "v array<float>")
    assert df.select(neighbours.quantize(F.col("v"), 64)).first()[0] == [
        32,
        -1,
        *[None] * 5,
    ]


def test_nearest_embeddings_on_sample_data(spark, samples):
    embeddings_pdf = table(f"{samples}/sf0.1", "embeddings")
    vectors = np.floor(64 * np.stack(embeddings_pdf.embedding).astype(float)).astype(
        int
    )
    rows = list(zip(embeddings_pdf.vec_id.tolist(), vectors.tolist()))
    expected = brute_force_top_k([row for row in rows if row[0] % 20 == 0], rows, 20)
    assert (
        row_multiset(queries.nearest_embeddings(spark, f"{samples}/sf0.1"), "*")
        == expected
    )
