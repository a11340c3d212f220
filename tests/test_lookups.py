"""Tests for lookups by ID, report parameters and the full dashboard."""

from datetime import timedelta

from pyspark.sql.functions import coalesce, col, get_json_object

from tests.builders import at, event, order
from tests.support import assert_rows_equal, to_sorted_rows
from tiffin import shop
from tiffin.functions.times import parse_time
from tiffin.operators import facts, lookups
from tiffin.plans import dashboard, orders, statuses, streams
from tiffin.sources.live import decode_feed
from tiffin.sources.tables import read_table


def test_order_documents_lookup_by_ids(spark, odd_dir):
    existing_df = orders.order_documents(spark, odd_dir).where(
        col("order_id").isin("order-00", "order-07")
    )
    actual_df = orders.order_documents(
        spark, odd_dir, ["order-00", "order-07", "order-00", "missing"]
    )
    assert_rows_equal(
        actual_df,
        [*to_sorted_rows(existing_df), ("missing", None, None, None, [], [], None)],
    )
    assert orders.order_documents(spark, odd_dir, []).isEmpty()


def test_order_pages_from_stored_tables_match_source_feeds(spark, sample_dir, tables):
    records_df = read_table(spark, sample_dir, "topic_records")
    # The streaming join drops records that arrive after its grace period, so exclude them from both results.
    event_time = parse_time(
        coalesce(
            *(
                get_json_object("record_value", f"$.{name}")
                for name in ("createdAt", "updatedAt")
            )
        )
    )
    on_time_df = facts.drop_late_records(
        records_df.withColumn("ts", event_time), shop.STATUS_GRACE
    ).drop("ts")
    menu_df = read_table(spark, sample_dir, "menu_products")
    data_dir = tables(
        topic_records=on_time_df.toArrow().to_pylist(),
        menu_products=menu_df.toArrow().to_pylist(),
    )

    event_dfs = (
        facts.parse_event_timestamps(decode_feed(on_time_df, name))
        for name in ("status_events", "courier_pings")
    )
    expected_df = lookups.get_order_detail(
        facts.parse_order_timestamps(decode_feed(on_time_df, "order_events")),
        menu_df,
        *event_dfs,
    )
    assert (
        expected_df.where(
            "delivery_status IS NOT NULL AND size(statuses) > 0 AND size(products) > 0"
        ).count()
        > 0
    )
    assert_rows_equal(streams.raw_topics_to_order_pages(spark, data_dir), expected_df)


def test_status_timelines_filter_by_order_id(spark, odd_dir):
    all_timelines_df = statuses.order_status_timelines(spark, odd_dir)
    assert_rows_equal(
        statuses.order_status_timelines(spark, odd_dir, "order-00"),
        all_timelines_df.where("order_id = 'order-00'"),
    )


def test_user_order_list_excludes_reassigned_orders(spark, tables):
    data_dir = tables(
        order_events=[
            order("kept", 0, user_id=0),
            order("handed-over", 0, user_id=0),
            order("handed-over", 1, user_id=2),
        ],
        status_events=[event("kept", 5), event("handed-over", 6)],
    )
    assert_rows_equal(
        orders.user_order_lists(spark, data_dir, user_id=0),
        [(0, 1, "kept", 10.0, at(5))],
    )


def test_stuck_orders_filter_by_status_and_threshold(spark, tables):
    status_offsets = {"exactly": -10, "longer": -10.001, "moved-on": -50}
    data_dir = tables(
        order_events=[order(order_id, -60) for order_id in status_offsets],
        status_events=[
            event("moved-on", -1, shop.COOKING),
            *(
                event(order_id, offset, shop.PREPARING)
                for order_id, offset in status_offsets.items()
            ),
        ],
    )
    actual_df = statuses.stuck_orders(
        spark, data_dir, status=shop.PREPARING, threshold=timedelta(seconds=10)
    )
    assert_rows_equal(actual_df, [(1, "longer", 10.0, at(-10.001), 10.001)])


def test_status_age_percentiles_are_not_interpolated(spark, tables):
    ages = (10, 20, 30, 40)
    data_dir = tables(
        order_events=[order(str(age), -age) for age in ages],
        status_events=[event(str(age), -age, shop.PLACED) for age in ages],
    )
    assert_rows_equal(
        statuses.status_age_stats(spark, data_dir),
        [(shop.PLACED, 4, 10, 25, 30, 40, 40, 40, 40)],
    )


def test_order_exactly_one_minute_old_is_in_the_previous_period(spark, tables):
    data_dir = tables(
        order_events=[
            order("a", -age) for age in (-1, -0.0009, 59.999, 60, 119.999, 120)
        ]
    )
    assert_rows_equal(dashboard.order_overview(spark, data_dir), [(5, 2, 2, 20, 20)])


def test_stored_windows_overlap_when_previous_minute_has_no_orders(spark, tables):
    actual_df = dashboard.overview_from_windows(
        spark, tables(order_events=[order("a", -10)])
    )
    assert_rows_equal(
        actual_df, [("current", at(-60), 1, 10), ("previous", at(-69), 1, 10)]
    )


def test_latest_orders_extend_lookback_when_volume_is_low(spark, tables):
    data_dir = tables(order_events=[order("new", -1), order("old", -200_000)])
    assert_rows_equal(
        dashboard.newest_order_users(spark, data_dir).select("place", "order_id"),
        [(1, "new"), (2, "old")],
    )


def test_dashboards_are_empty_without_recent_orders(spark, sample_dir):
    for refresh in (
        dashboard.refresh_basic_dashboard,
        dashboard.refresh_enriched_dashboard,
    ):
        empty_df = refresh(spark, sample_dir, as_of=at(86400))
        assert empty_df.isEmpty()
        assert empty_df.dtypes == refresh(spark, sample_dir).dtypes


def test_full_dashboard_matches_individual_reports(spark, sample_dir):
    cells = (
        dashboard.refresh_enriched_dashboard(spark, sample_dir)
        .toPandas()
        .sort_values(["place", "label"])
    )

    def get_panel_values(panel: str, metric: str) -> list[float]:
        return cells[(cells.panel == panel) & (cells.metric == metric)].amount.tolist()

    def get_report_values(job, column: str, order_by: str = "place") -> list[float]:
        return [
            row[column] for row in job(spark, sample_dir).orderBy(order_by).collect()
        ]

    assert get_panel_values("kpi", "revenue_change") == get_report_values(
        dashboard.order_overview_kpis, "revenue_change", "orders"
    )
    assert get_panel_values("popular_items", "quantity") == get_report_values(
        dashboard.popular_items, "quantity"
    )
    assert get_panel_values("popular_categories", "orders") == get_report_values(
        dashboard.popular_categories, "orders"
    )
    assert get_panel_values("status_ages", "p90_s") == get_report_values(
        statuses.status_age_stats, "p90_s", "status"
    )
    assert (
        get_panel_values("stuck", "time_in_status_s")
        == get_report_values(statuses.stuck_orders, "time_in_status_s")[:5]
    )
    assert get_panel_values("latest", "products_ordered") == get_report_values(
        dashboard.latest_orders, "products_ordered"
    )

    chart = (
        dashboard.order_series_chart(spark, sample_dir)
        .where("metric = 'orders'")
        .orderBy("bucket_start")
        .collect()
    )
    assert get_panel_values("series", "orders") == [
        point.amount for point in chart[:-1]
    ]
    assert get_panel_values("series_provisional", "orders") == [
        point.amount for point in chart[-2:]
    ]
