"""Tests for top-k vector search against a brute-force reference."""

import math
import random

import pytest

from tests.builders import make_df
from tests.llm import plain
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan
from tiffin.llm import jobs, search


def make_vectors_df(spark, rows, element_type: str = "long"):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return make_df(spark, f"vec_id long, embedding array<{element_type}>", rows)


@pytest.mark.parametrize("largest", [1, 50_000, 10**9])
def test_tiled_and_sharded_search_matches_brute_force_scores_and_ties(
    spark, monkeypatch, largest
):
    monkeypatch.setattr(search, "TILE_SCORES", 40)
    rng = random.Random(largest)
    corpus = {
        i: [rng.randint(-largest, largest) for _ in range(4)] if i % 3 else [1, 1, 0, 0]
        for i in range(-9, 150)
    }
    queries = {i: vector for i, vector in corpus.items() if i % 4 == 0}
    neighbors_df = search.top_k(
        make_vectors_df(spark, queries.items()),
        make_vectors_df(spark, corpus.items()),
        7,
        part_rows=16,
        fan_in=3,
    )
    assert_rows_equal(neighbors_df, plain.top_k(queries, corpus, 7))


def test_top_k_handles_edge_case_vectors_and_empty_input(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows = [(1, [1.0, -0.3]), (2, [0.5]), (2, [0.5]), (3, []), *invalid_rows]
    corpus_df = with_conflicting_columns(make_vectors_df(spark, rows, "double"))
    quantized_df = corpus_df.withColumn("embedding", search.quantize("embedding", 4))
    assert_rows_equal(
        search.top_k(quantized_df, quantized_df, 5, part_rows=1),
        plain.top_k(*[{1: [4, -2], 2: [2], 3: []}] * 2, 5),
    )
    assert_rows_equal(
        search.top_k(corpus_df.where("vec_id = 1"), corpus_df, 1, skip_own=False),
        [(1, 1, 1, 1.09)],
    )
    assert search.top_k(corpus_df.limit(0), corpus_df, 5).collect() == []
    assert search.top_k(corpus_df, corpus_df.limit(0), 5).collect() == []


def test_scores_saturate_instead_of_overflowing(spark):
    corpus_df = make_vectors_df(
        spark, [(1, [1e30]), (2, [1e30]), (3, [-1e30])], "float"
    )
    corpus_df = corpus_df.withColumn("embedding", search.quantize("embedding", 64))
    assert_rows_equal(
        search.top_k(corpus_df.where("vec_id = 1"), corpus_df, 2),
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, 1 - 2**63)],
    )


def test_job_searches_all_rows_without_a_join(spark, sample_dir):
    rows = jobs.read_table(spark, sample_dir, "embeddings").collect()
    corpus = {row.vec_id: [math.floor(64 * x) for x in row.embedding] for row in rows}
    neighbors_df = jobs.nearest_embeddings(spark, sample_dir)
    assert_rows_equal(
        neighbors_df,
        plain.top_k(
            {i: vector for i, vector in corpus.items() if i % 20 == 0}, corpus, 20
        ),
    )
    assert "Join" not in get_executed_plan(neighbors_df)
