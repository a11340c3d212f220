"""Tests for decontamination against a brute-force comparison of every window at every alignment."""

import random
from itertools import combinations

import pytest

from tests.llm import plain
from tests.llm.corpus import (
    documents,
    replace_words,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal
from tiffin.llm import decontamination, jobs, selection
from tiffin.llm.decontamination import MASKS, SUBSTITUTIONS, WINDOW


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_masks_tolerate_every_substitution_pattern():
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in MASKS
        for start in range(WINDOW - len(mask) + 1)
    ]
    for substituted in combinations(range(WINDOW), SUBSTITUTIONS):
        assert any(placement.isdisjoint(substituted) for placement in placements)


@pytest.mark.parametrize(
    "filter_bits", [64, 1 << 28], ids=["overfilled filter", "roomy filter"]
)
def test_overlaps_match_brute_force(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng = random.Random(0)
    items = {
        item_id: words(size, item_id)
        for item_id, size in enumerate((7, 8, 12, 13, 14, 20, 30, 30))
    }
    docs = {}
    for doc_id in range(240):
        item = items[doc_id % 8]
        passage = replace_words(
            item, rng.sample(range(len(item)), rng.choice((0, 1, 2, 3, 6))), doc_id
        )
        prefix, suffix = (
            words(rng.choice((0, 3, 50)), (doc_id, side)) for side in "ab"
        )
        docs[doc_id] = " ".join(prefix + passage[rng.choice((0, 0, 4)) :] + suffix)
    items = {item_id: " ".join(item) for item_id, item in items.items()}
    expected = plain.overlaps(docs, items)
    assert 80 < len(expected) < 160
    assert_rows_equal(
        decontamination.find_overlaps(documents(spark, docs), benchmark(spark, items)),
        expected,
    )


def test_handles_edge_case_rows(spark, monkeypatch):
    item = make_text(20, "item")
    cjk_text = "春夏秋冬東西南北上下左右前後"
    contaminated = [
        (1, item.upper().replace(" ", ",\n")),
        (2, f"{make_text(600_000, 0)} {item}"),
        (3, item),
        (3, item),
    ]
    clean = [(4, None), (5, ""), (6, "?!"), (None, item)]
    docs = with_conflicting_columns(
        documents(spark, [*contaminated, *clean, (7, f"日{cjk_text}月")])
    )
    benchmark_df = with_conflicting_columns(
        benchmark(spark, [(1, item), (1, item), (None, cjk_text), (2, None), (3, "")])
    )

    expected = [
        (7, True, 1, 14),
        *((i, True, 1, 20) for i, _ in contaminated),
        *((i, False, 0, 0) for i, _ in clean),
    ]
    assert_rows_equal(
        decontamination.contamination_report(docs, benchmark_df), expected
    )
    monkeypatch.setattr(selection, "MAX_BROADCAST_RUNS", 0)
    assert_rows_equal(
        decontamination.drop_contaminated(docs, benchmark_df),
        with_conflicting_columns(documents(spark, clean)),
    )
    assert decontamination.drop_contaminated(docs, benchmark_df.limit(0)).count() == 9
    assert (
        decontamination.contamination_report(docs.limit(0), benchmark_df).collect()
        == []
    )


def test_duplicates_are_verified_once_and_reported_individually(spark):
    first_item = make_text(20, "first")
    second_item = make_text(30, "second")
    filler = make_text(60, "gap")
    items = {**dict.fromkeys(range(40), first_item), 40: second_item}
    both_items, repeated_item = (
        f"{filler} {first_item} {filler} {last_item} {filler}"
        for last_item in (second_item, first_item)
    )
    texts = {
        **dict.fromkeys(range(300), both_items),
        300: repeated_item,
        301: f"{make_text(7, 'lead')} {both_items}",
        302: filler,
    }
    docs = documents(spark, texts)
    benchmark_df = benchmark(spark, items)

    assert decontamination._search_overlaps(docs, benchmark_df).overlaps.count() == 2
    expected = [
        *((i, True, 41, 30) for i in (*range(300), 301)),
        (300, True, 40, 20),
        (302, False, 0, 0),
    ]
    assert_rows_equal(
        decontamination.contamination_report(docs, benchmark_df), expected
    )
    overlaps_df = decontamination.find_overlaps(docs, benchmark_df).where(
        "doc_id >= 300 AND item_id = 7"
    )
    assert_rows_equal(
        overlaps_df.select("doc_id", "doc_start"), [(300, 60), (300, 140), (301, 67)]
    )


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    docs, items = (
        jobs.read_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    passages = [" ".join(item.text.split()) for item in items]
    expected = [
        (doc.doc_id, any(passage in " ".join(doc.text.split()) for passage in passages))
        for doc in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        jobs.benchmark_contamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
