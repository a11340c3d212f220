"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tests.builders import make_df
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    replace_words,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal
from tiffin.llm import jobs, minhash, near_duplicates
from tiffin.llm.components import connected_components
from tiffin.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tiffin.llm.prefix_filter import bridge_candidates, build_rare_prefixes
from tiffin.workspace import materialize


def crowd(size: int) -> list[str]:
    """Generate a dense cluster of variants of one text, with most pairs just below the similarity threshold."""
    rng = random.Random(0)
    original = words(150, "crowd")
    return [
        " ".join(replace_words(original, rng.sample(range(150), rng.randint(3, 5)), n))
        for n in range(size)
    ]


def test_components_are_exact_for_dense_clusters_chains_and_shared_passages(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    long_text = words(400, "chain")
    passage = make_text(60, "passage")
    chain = [" ".join(long_text[start : start + 100]) for start in range(0, 300, 10)]
    texts = [
        *crowd(400),
        *chain,
        *(f"{passage} {make_text(n % 40, n)}" for n in range(200)),
        *[make_text(50, "copy")] * 300,
    ]
    texts = dict(zip(random.Random(1).sample(range(-500, 5000), len(texts)), texts))
    assert_rows_equal(
        near_duplicate_groups(documents(spark, texts)), plain.duplicate_groups(texts)
    )


def test_variants_linked_only_through_original_are_merged_before_exact_step(
    spark, monkeypatch
):
    rng = random.Random(0)
    original = words(150, "family")
    component_counts = []
    variants = [
        replace_words(original, rng.sample(range(4, 146), 4), seed)
        for seed in range(500)
    ]
    texts = dict(enumerate(map(" ".join, [*variants[:250], original, *variants[250:]])))

    def spy_bridge_candidates(prefixes, percent):
        component_counts.append(prefixes.select("component").distinct().count())
        return bridge_candidates(prefixes, percent)

    monkeypatch.setattr(near_duplicates, "bridge_candidates", spy_bridge_candidates)
    assert_rows_equal(
        near_duplicate_groups(documents(spark, texts)), plain.duplicate_groups(texts)
    )
    assert component_counts == [1]


def test_handles_threshold_boundary_short_texts_and_edge_case_rows(spark):
    base = [f"w{i}" for i in range(104)]
    long_text = words(200_000, 0)
    texts = [
        " ".join(base),
        " ".join(base[:79]),
        " ".join(base[26:]),
        None,
        "",
        " \n",
        " \n",
        "a B",
        "A\tb ",
        "a b c",
    ]
    texts += [
        "É",
        "é",
        "a\N{NO-BREAK SPACE}b",
        "x " * 5,
        "x " * 50,
        " ".join(long_text),
        " ".join(long_text[9000:]),
    ]
    expected = plain.duplicate_groups(dict(enumerate(texts)))
    assert [component for _, _, component, _ in expected[:3]] == [0, 0, 2]

    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (1, texts[1]), (None, "a b")])
    )
    assert_rows_equal(
        near_duplicate_groups(docs), [*expected, expected[1], (None, 1, None, True)]
    )


def test_deduplication_keeps_smallest_id_once_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [(3, "a"), (3, "a"), (2, "A"), (2, "A"), (None, "a"), (4, None)]
        )
    )
    assert_rows_equal(
        drop_near_duplicates(docs), docs.where("NOT doc_id <=> 3").distinct()
    )
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_lsh_forest_deepens_in_dense_clusters_and_keeps_pair_count_linear(spark):
    texts = dict(
        enumerate(
            [
                make_text(100, "pair"),
                make_text(100, "pair") + " more words",
                *crowd(300),
            ]
        )
    )
    sketches_df = (
        documents(spark, texts)
        .select("doc_id", minhash.minhash_sketch(5).alias("s"))
        .select("doc_id", "s.*")
    )
    pairs = minhash.find_lsh_neighbours(sketches_df, 75).dropna().collect()
    assert (1, 0) in {(pair.a, pair.b) for pair in pairs if not pair.crowded}
    assert len(pairs) < minhash.NUM_TREES * len(texts)
    depths = sorted(pair.depth for pair in pairs if pair.crowded)
    assert depths[len(depths) // 2] > minhash.ROOT_DEPTH + 1


@pytest.mark.parametrize("percent", [50, 75])
def test_exact_filters_keep_all_cross_component_edges(spark, percent):
    rng = random.Random(percent)
    hash_pool = [rng.getrandbits(64) - 2**63 for _ in range(14)]
    sets = {
        doc_id: set(rng.sample(hash_pool, rng.randint(1, 12))) for doc_id in range(150)
    }
    rows = [
        {"doc_id": doc_id, "set": sorted(hashes), "component": doc_id % 40}
        for doc_id, hashes in sets.items()
    ]
    members_df = make_df(spark, "doc_id long, set array<long>, component long", rows)
    candidates = bridge_candidates(
        materialize(build_rare_prefixes(members_df, percent)), percent
    ).collect()
    expected_edges = {
        (a, b)
        for a, b in combinations(sets, 2)
        if (a - b) % 40
        and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    assert expected_edges <= {tuple(sorted(pair[:2])) for pair in candidates}
    assert len(candidates) < 3 * len(expected_edges)


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        (300, 301),
        (301, 302),
        (302, 300),
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, (400, 400), edges[0]], "a long, b long")
    )
    assert_rows_equal(
        components_df,
        [
            (node, node // 100 * 100)
            for node in (*range(1, 100), *range(201, 300), 301, 302)
        ],
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(
        jobs.near_duplicate_groups(spark, sample_dir), plain.duplicate_groups(texts)
    )
