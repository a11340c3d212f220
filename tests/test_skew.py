"""Tests for data skew: hot-key splitting preserves results, and physical plans remain scalable."""

import random
from collections import Counter
from itertools import accumulate, permutations

import pytest
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis, when

from tests.builders import at, event, make_df
from tests.support import assert_rows_equal, get_executed_plan, run_sql
from tiffin.operators import baskets, catalog, couriers, enrich, facts, lifecycle, skew
from tiffin.operators.percentiles import compute_duration_stats
from tiffin.plans.catalog_sql import CATALOG_VERSION_HISTORY
from tiffin.plans.index import JOBS
from tiffin.plans.inputs import Inputs
from tiffin.plans.statuses_sql import STATUS_DURATION_STATS


@pytest.fixture(autouse=True)
def as_if_large(settings):
    """Simulate large inputs by disabling automatic broadcast joins and shuffle partition coalescing."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def make_skewed_feed(spark, num_rows: int):
    """Build timestamped records, a third of which share the same order ID."""
    return spark.range(num_rows, numPartitions=8).select(
        col("id").alias("seq"),
        when(col("id") % 3 == 0, "hot")
        .otherwise((col("id") % 5000).cast("string"))
        .alias("order_id"),
        timestamp_millis(unix_millis(lit(at(0))) - col("id")).alias("ts"),
        *(lit("13").alias(name) for name in ("status", "delivery_lat", "delivery_lon")),
        *(col("id").alias(name) for name in ("user_id", "price", "items")),
    )


def test_detects_hot_keys(spark):
    assert skew.find_hot_keys(make_skewed_feed(spark, 300_000), "order_id") == ["hot"]


@pytest.mark.parametrize(("max_rows", "kept"), [(4, ["a"]), (3, ["a", "b"])])
def test_prefilter_applies_only_to_small_batches(spark, max_rows, kept):
    table_df, batch_df = (
        make_df(spark, "id string", [{"id": key} for key in keys])
        for keys in ("ab", [*"aac", None])
    )
    assert_rows_equal(
        skew.prefilter_by_keys(table_df, batch_df, "id", max_rows),
        [(key,) for key in kept],
    )


def test_forward_fill_spans_all_null_ranges(spark):
    values = [i if i in (3, 4, 170) else None for i in range(200)]
    df = make_df(
        spark,
        "key string, seq bigint, value int",
        [{"key": key, "value": v} for key in "ab" for v in values],
    )
    expected = [
        None,
        *accumulate(values[:-1], lambda acc, value: acc if value is None else value),
    ]
    result_df = skew.carry_forward_split(df, "key", ["seq"], col("value"), "carried")
    assert_rows_equal(
        result_df.select("seq", "carried"), list(enumerate(expected * 2, 1))
    )


def test_global_row_number_spans_partitions(spark):
    df = spark.range(1000).select((col("id") % 3 == 0).alias("hot"), "id")
    sorted_rows = sorted((i % 3 == 0, i) for i in range(1000))
    assert_rows_equal(
        skew.add_global_row_number(df, ["hot", "id"], "n"),
        [(*row, n) for n, row in enumerate(sorted_rows, 1)],
    )


def test_hot_key_splitting_preserves_transition_stats_and_version_history(
    spark, odd_dir
):
    inputs = Inputs(spark, odd_dir)
    assert_rows_equal(
        lifecycle.compute_transition_stats(inputs.statuses, ["order-00", "order-01"]),
        run_sql(STATUS_DURATION_STATS, odd_dir),
    )
    assert_rows_equal(
        catalog.build_version_history(inputs.table("product_changes"), ["1"]),
        run_sql(CATALOG_VERSION_HISTORY, odd_dir),
    )


@pytest.mark.parametrize(
    ("folder", "max_compared"), [("sample_dir", 0), ("sample_dir", 3), ("odd_dir", 64)]
)
def test_asof_join_strategies_return_same_rows(spark, request, folder, max_compared):
    inputs = Inputs(spark, request.getfixturevalue(folder))
    lines = facts.explode_items(inputs.orders)
    changes = inputs.table("product_changes")
    assert_rows_equal(
        enrich.join_catalog_asof(lines, changes, max_compared),
        enrich.join_catalog_asof(lines, changes),
    )


def test_percentiles_are_exact_for_every_group_size(spark):
    rng = random.Random(0)
    groups = {
        size: sorted(rng.randrange(-2, 9) * 10 ** rng.randrange(7) for _ in range(size))
        for size in range(1, 202)
    }
    df = make_df(
        spark,
        "size int, ms bigint",
        [{"size": size, "ms": ms} for size in groups for ms in [*groups[size], None]],
    )
    stats_df = compute_duration_stats(df, ["size"], col("ms"), (50, 99)).select(
        "n", "p50_s", "p99_s"
    )
    assert_rows_equal(
        stats_df,
        [
            (n, values[n // 2] / 1000, values[n * 99 // 100] / 1000)
            for n, values in groups.items()
        ],
    )


def test_hot_key_on_both_sides_does_not_cause_join_explosion(spark):
    feed_df = make_skewed_feed(spark, 600_000)
    current_df = lifecycle.get_current_versions(feed_df, feed_df).where(
        "order_id = 'hot'"
    )
    assert_rows_equal(current_df.select("status_seq", "order_seq"), [(0, 599_997)])


def test_co_occurrence_counts_are_exact_for_large_baskets(spark):
    rng = random.Random(0)
    sizes = [2, 3, 5] * 30 + [129, 260, 300]
    random_baskets = [
        sorted(f"{i:05d}" for i in rng.sample(range(320), size)) for size in sizes
    ]
    full_catalog_basket = [f"{i:05d}" for i in range(50_000)]
    disjoint_baskets = [[f"{prefix}{i:05d}" for i in range(40_000)] for prefix in "abc"]
    all_baskets = [
        *random_baskets,
        random_baskets[0],
        full_catalog_basket,
        *disjoint_baskets,
    ]
    rows = [
        {"order_id": str(n), "products": basket} for n, basket in enumerate(all_baskets)
    ]

    pair_counts = Counter(
        pair
        for basket in [*random_baskets, random_baskets[0]]
        for pair in permutations(basket, 2)
    )
    result_df = baskets.count_co_occurrences(
        make_df(spark, "order_id string, products array<string>", rows), 3
    )
    assert_rows_equal(
        result_df,
        [(*pair, count + 1) for pair, count in pair_counts.items() if count >= 2],
    )


def test_aqe_splits_skewed_join_between_aggregations(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    pings_df = make_skewed_feed(spark, 100_000).withColumn(
        "delivery_lat", (col("seq") / 7919).cast("string")
    )
    assert "skew=true" in get_executed_plan(
        couriers.compute_route_deviation(pings_df, make_skewed_feed(spark, 10_000))
    )


@pytest.mark.parametrize(
    "job",
    [
        "user_order_lists",
        "order_status_timelines",
        "order_documents",
        "live_courier_map",
    ],
)
def test_top_k_applies_partial_limit_before_shuffle(spark, sample_dir, job):
    limits = [
        line
        for line in get_executed_plan(JOBS[job](spark, sample_dir)).splitlines()
        if "WindowGroupLimit" in line
    ]
    assert (
        0
        < sum(line.endswith("Partial") for line in limits)
        == sum(line.endswith("Final") for line in limits)
    )


@pytest.mark.parametrize(
    "job",
    [
        "recent_orders",
        "order_overview_kpis",
        "orders_per_minute",
        "popular_items",
        "latest_orders",
    ],
)
def test_time_filters_are_pushed_down_to_scan(spark, settings, sample_dir, job):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(JOBS[job](spark, sample_dir))
    assert "GreaterThanOrEqual(created_at,2024-01-30T19:" in plan
    assert plan.count("RLIKE(created_at") == 1


@pytest.mark.parametrize(
    "job",
    [
        "minute_kpi_history",
        "status_duration_stats",
        "courier_trip_summary",
        "hopping_order_totals",
    ],
)
def test_input_is_scanned_once(spark, sample_dir, job):
    assert get_executed_plan(JOBS[job](spark, sample_dir)).count("FileScan") == 1


@pytest.mark.parametrize("hot_events", [0, 60_000])
def test_null_key_skew_does_not_drop_valid_orders(spark, tables, hot_events):
    events = [event("a", 0, "X"), event("a", 4, "Y"), *[event(None, 0, "X")] * 60_000]
    events += [*[event("hot", 0, "X")] * hot_events, event("hot", 8, "Y")]
    stats_df = JOBS["status_duration_stats"](spark, tables(status_events=events))
    assert_rows_equal(
        stats_df.select("from_status", "to_status", "transitions"),
        [("X", "Y", 2 if hot_events else 1)],
    )
