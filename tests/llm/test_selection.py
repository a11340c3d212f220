"""Tests for filtering documents by id, with and without a broadcast join."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import documents
from tests.support import assert_rows_equal, get_executed_plan
from tiffin.llm import selection


@pytest.mark.parametrize("limit", [0, 100])
def test_filters_include_or_exclude_exactly_the_listed_ids(
    spark, monkeypatch, settings, limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(selection, "MAX_BROADCAST_RUNS", limit)
    listed_ids = [-(2**63), -65, -1, 0, 0, 31, 63, 64, 2**63 - 1]
    unlisted_ids = [None, -64, -33, 1, 32, 62, 127, 2**63 - 2]
    docs_df = documents(spark, [(doc_id, "") for doc_id in listed_ids + unlisted_ids])
    docs_df = docs_df.withColumns({"run": lit("mine"), "bits": lit("mine")})
    ids_df = documents(spark, [(doc_id, "") for doc_id in (*listed_ids, None)])
    for filter_fn, expected_ids in (
        (selection.with_ids, listed_ids),
        (selection.without_ids, unlisted_ids),
    ):
        assert_rows_equal(
            filter_fn(docs_df, ids_df),
            [(doc_id, "", "mine", "mine") for doc_id in expected_ids],
        )


@pytest.mark.parametrize(("step", "is_broadcast"), [(1, True), (64, False)])
def test_dense_ids_fit_broadcast_limit_but_sparse_ids_do_not(
    spark, monkeypatch, settings, step, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(selection, "MAX_BROADCAST_RUNS", 10)
    filtered_df = selection.without_ids(
        documents(spark, {-1: "a", 64: "b"}),
        spark.range(0, 640 * step, step).toDF("doc_id"),
    )
    assert ("BroadcastHashJoin" in get_executed_plan(filtered_df)) == is_broadcast
