"""Tests for reports on small inputs with hand-computed expected results. The as-of time is 20:00:30."""

from tests.builders import at, change, event, line, order
from tests.support import assert_rows_equal
from tiffin.plans.index import JOBS
from tiffin.shop import CONFIRMED, COOKING, DELIVERED, PLACED

HOUR_START = at(-30)


def test_funnel_deduplicates_orders_and_ignores_events_outside_time_window(
    spark, tables
):
    data_dir = tables(
        order_events=[
            order("a", -4000),
            order("a", 0),
            order("b", 10),
            order("quiet", -40),
        ],
        status_events=[
            *(event("a", seconds, CONFIRMED) for seconds in (5, 6)),
            *(event("a", seconds, DELIVERED) for seconds in (100, 900)),
            event("b", 210, DELIVERED),
            event("b", 7211, COOKING),
        ],
    )
    expected = [
        (HOUR_START, 2, 1, 0, 0, 0, 2, 150.0),
        (at(-3630), 1, 0, 0, 0, 0, 0, None),
    ]
    assert_rows_equal(JOBS["order_funnel_by_hour"](spark, data_dir), expected)


def test_backlog_tracks_order_status_transitions(spark, tables):
    status_events = [
        event("a", -150, PLACED),
        event("a", -89, COOKING),
        event("b", -100, PLACED),
        event("b", -30, "CANCELLED"),
    ]
    backlog_df = JOBS["status_backlog_by_minute"](
        spark, tables(status_events=status_events)
    )
    assert_rows_equal(
        backlog_df.where("orders > 0"),
        [(at(-150), PLACED, 1), (at(-90), PLACED, 2), (at(-30), COOKING, 1)],
    )
    assert backlog_df.count() == 1440 * 5


def test_feed_health_counts_invalid_duplicate_and_late_records(spark, tables):
    late_orders = (
        order("b", -60, received_at=at(0)),
        order("c", -14401, received_at=at(0)),
    )
    data_dir = tables(
        order_events=[
            order("a", 0),
            order("a", 0, received_at=at(61)),
            order(None, 0),
            *late_orders,
        ]
    )
    assert_rows_equal(
        JOBS["feed_health_by_hour"](spark, data_dir),
        [("order_events", HOUR_START, 5, 1, 1, 2, 1, 14401.0)],
    )


def test_catalog_drift_reports_added_removed_and_changed_products(spark, tables):
    snapshot = [
        {"product_id": key, "name": key, "category": "pies", "price": 5.0}
        for key in ("same", "dearer", "gone")
    ]
    prices = {"same": 5.0, "dearer": 6.0, "gone": None, "new": 7.0}
    changes = [
        *(change(key, -5, price) for key, price in prices.items()),
        change("same", 5, 9.0),
    ]
    expected = [
        ("dearer", "changed", ["price"], 5.0, 6.0),
        ("gone", "removed", None, 5.0, None),
    ]
    drift_df = JOBS["catalog_drift"](
        spark, tables(menu_products=snapshot, product_changes=changes)
    )
    assert_rows_equal(drift_df, [*expected, ("new", "added", None, None, 7.0)])


def test_off_list_prices_use_price_as_of_order_time(spark, tables):
    orders = [
        order("a", 5, items=[line("p", 1, 10.0)]),
        order("b", 15, items=[line("p", 3, 10.0), line("p", 1, 12.0)]),
    ]
    data_dir = tables(
        order_events=orders,
        product_changes=[change("p", 0, 10.0), change("p", 10, 12.0)],
    )
    assert_rows_equal(JOBS["off_list_prices"](spark, data_dir), [("p", 3, 1, -6.0)])


def test_repeated_orders_distinguish_retries_from_amendments(spark, tables):
    data_dir = tables(
        order_events=[
            order("a", 0),
            order("a", 0),
            order("a", 0, price=15.0),
            order("once", 0),
        ]
    )
    assert_rows_equal(
        JOBS["repeated_orders"](spark, data_dir), [("a", 1, 1, 15.0, 20.0)]
    )


def test_tables_are_loaded_from_published_feeds(spark, tables):
    data_dir = tables(
        order_events=[order("a", 5, user_id=7, items=[line("p", 2), line("unknown")])],
        status_events=[event("a", 9, COOKING), event("a", 7206, DELIVERED)],
        product_changes=[change("p", 0, 4.0), change("p", 6, 5.0)],
    )
    item_row = ("order_items", "a", at(5), "p", "p", "pies", None, 4.0, 2, *[None] * 4)
    status_row = (
        "order_statuses",
        "a",
        at(9),
        *[None] * 6,
        COOKING,
        7,
        10.0,
        [("p", 2, 10.0), ("unknown", 1, 10.0)],
    )
    assert_rows_equal(
        JOBS["published_feeds_to_tables"](spark, data_dir), [item_row, status_row]
    )
