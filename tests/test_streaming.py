"""Tests for streaming jobs: published records, stored tables and state eviction."""

import itertools
import json
import threading
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    at,
    change,
    event,
    make_df,
    iso_at,
    line,
    message,
    order,
    ping_event,
)
from tests.support import assert_rows_equal, to_sorted_rows, run_sql, get_reference_sql
from tiffin import shop
from tiffin.operators import kitchen
from tiffin.plans import streams
from tiffin.plans.index import JOBS
from tiffin.plans.inputs import Inputs
from tiffin.schemas import USER_CHANGES_SCHEMA
from tiffin.sources import messages
from tiffin.sources.feeds import read_events, write_events
from tiffin.sources.store import Batch, Table
from tiffin.sources.tables import MAX_BATCH_FILES_KEY, read_stream, read_table
from tiffin.streaming import (
    aggregates,
    alerts,
    applications,
    delivery_service,
    dimensions,
    enrichment,
    ingest,
    product_feed,
    statuses,
)
from tiffin.streaming.runner import Job, Progress, start_batches
from tiffin.warehouse import Warehouse

HOURS = 3600


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def progress(tmp_path):
    return Progress(str(tmp_path / "checkpoints"))


@pytest.fixture
def live(progress):
    return Progress(progress.checkpoint, timedelta(milliseconds=100))


@pytest.fixture
def resuming(monkeypatch, warehouse, progress):
    """Make the built-in jobs reuse the same warehouse and checkpoints to simulate an application restart."""
    monkeypatch.setattr(
        Inputs,
        "new_warehouse",
        lambda self: (Warehouse(self.spark, warehouse.root), progress),
    )


def count_batches(feed_path: str) -> int:
    return len(list(Path(feed_path).glob("batch=*")))


def wait_until(condition) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_status_join_evicts_old_state_and_tolerates_clock_skew(
    spark, tables, resuming, warehouse
):
    def run_join(**rows_by_table):
        return streams.stream_join_order_statuses(spark, tables(**rows_by_table))

    max_timestamp = "9999-12-31T23:59:59"
    run_join(
        order_events=[order("a", 0), order("ahead", 1, created_at=max_timestamp)],
        status_events=[
            event("ahead", 1, "X", updated_at=max_timestamp),
            event("b", 4 * HOURS, "EARLY", received_at=at(2)),
        ],
    )
    run_join(
        order_events=[order("b", 6 * HOURS)], status_events=[event("c", 6 * HOURS)]
    )
    run_join(
        status_events=[event("a", 2 * HOURS, "LAST_CHANCE", received_at=at(6 * HOURS))]
    )
    joined_df = run_join(
        order_events=[order("d", 30 * HOURS)], status_events=[event("e", 30 * HOURS)]
    )

    assert_rows_equal(
        joined_df.select("order_id", "status"),
        [("a", "LAST_CHANCE"), ("ahead", "X"), ("b", "EARLY")],
    )
    state_df = warehouse.recent_records("enriched_orders").read()
    assert_rows_equal(
        state_df.select("order_id"), [("ahead",), ("ahead",), ("d",), ("e",)]
    )

    with pytest.raises(Exception, match="a record needs rows from before"):
        run_join(status_events=[event("a", 5, "DELIVERED_A_DAY_LATE")])


def test_status_join_reads_only_state_within_join_window(spark, warehouse):
    def make_records(orders=(), events=()):
        return statuses.union_order_and_status_events(
            make_df(spark, "order_events", orders),
            make_df(spark, "status_events", events),
        )

    join = statuses.create_warehouse_join(warehouse, "near")
    join(
        make_records(
            orders=[order("a", hours * HOURS) for hours in (-16, -12, -8, 0, 30)]
        ),
        Batch("q", 0),
    )
    batch_df = make_records(
        events=[
            event("a", -10 * HOURS),
            event("a", 0, updated_at="9999-12-31T23:59:59"),
        ]
    )
    assert_rows_equal(
        join._possible_partners(batch_df.drop("created_at"), Batch("q", 1)).select(
            "seq"
        ),
        [(2,), (3,)],
    )
    join(batch_df, Batch("q", 1))
    assert_rows_equal(warehouse.order_statuses.read().select("order_seq"), [(2,), (3,)])


def test_minute_ranking_includes_late_order_read_after_next_day_data(
    spark, tables, settings, resuming, warehouse
):
    settings({MAX_BATCH_FILES_KEY: "1"})
    tables(menu_products=[{"product_id": "p", "category": "pies"}])
    for orders in ({"a": 0, "b": 1}, {"tomorrow": 30 * HOURS}, {"c": 2}):
        data_dir = tables(
            order_events=[
                order(name, seconds, items=[line("p")])
                for name, seconds in orders.items()
            ]
        )
        time.sleep(0.02)
    expected = [(at(-30), 3), (at(30 * HOURS - 30), 1)]
    assert_rows_equal(
        streams.stream_popular_categories(spark, data_dir).select(
            "minute_start", "orders"
        ),
        expected,
    )
    assert_rows_equal(
        warehouse.category_tallies.read().select("order_id"), [("tomorrow",)]
    )

    with pytest.raises(Exception, match="a record needs rows from before"):
        streams.stream_popular_categories(
            spark, tables(order_events=[order("d", 3, items=[line("p")])])
        )
    assert_rows_equal(
        warehouse.category_rankings.read().select("minute_start", "orders"), expected
    )


def test_streaming_join_runs_until_stopped(spark, tables, warehouse, live):
    data_dir = tables(
        order_events=[order("a", 0)], status_events=[event("a", 1, "FIRST")]
    )
    sources = (
        read_stream(spark, data_dir, name) for name in ("order_events", "status_events")
    )
    job = statuses.start_status_tables(*sources, warehouse, live)
    try:
        wait_until(lambda: warehouse.current_orders.version() == 1)
        tables(status_events=[event("a", 2, "SECOND", seq=2)])
        wait_until(lambda: warehouse.current_orders.version() == 2)
        assert job.is_running()
    finally:
        job.stop()
    assert not job.is_running() and not spark.streams.active
    assert_rows_equal(
        warehouse.current_orders.read().select("status", "versions"), [("SECOND", 2)]
    )


def test_running_jobs_pick_up_product_feed_updates(spark, tables, warehouse, live):
    def write_order(order_id: str, seconds: int) -> str:
        orders = [
            order(
                order_id,
                seconds,
                seq=seconds,
                items=[line("old"), line("new")],
                product_id="new",
            )
        ]
        return tables(order_events=orders, legacy_orders=orders)

    tables(menu_products=[{"product_id": "old", "price": 1.0}])
    inputs = Inputs(spark, write_order("first", 1))
    products, *sinks = map(warehouse.feed, ("products", "legacy", "items", "complete"))
    order_streams = map(inputs.stream, ("order_events", "legacy_orders"))
    job = Job.of(
        lambda: product_feed.start_product_feed(
            inputs.products, inputs.stream("product_changes"), products, live
        ),
        lambda: product_feed.start_product_feed_jobs(
            *order_streams, products, warehouse, *sinks, live
        ),
    )
    try:
        wait_until(lambda: all(count_batches(sink) == 1 for sink in sinks))
        tables(product_changes=[change("new", 5, 2.0), change("old", 5, None)])
        wait_until(lambda: warehouse.published_products.version() == 2)
        write_order("second", 5)
        wait_until(lambda: all(count_batches(sink) == 2 for sink in sinks))
    finally:
        job.stop()

    legacy_df, items_df, complete_df = (read_events(spark, sink) for sink in sinks)
    columns = ("order_id", "catalog_price")
    assert_rows_equal(
        messages.decode_legacy_orders(legacy_df).select(*columns),
        [("first", None), ("second", 2.0)],
    )
    assert_rows_equal(
        messages.decode_enriched_lines(items_df).select(*columns),
        [("first", 1.0), ("second", 2.0)],
    )
    documents_df = messages.decode_complete_orders(complete_df).select(
        "order_id", "items.product.id"
    )
    assert_rows_equal(documents_df, [("first", ["old"]), ("second", ["new"])])


def test_running_jobs_pick_up_new_users(spark, tables, warehouse, live):
    home = {"user_id": 7, "lat": 13, "lon": 77}
    inputs = Inputs(
        spark, tables(shop_users=[], order_events=[order("first", 0, user_id=7)])
    )
    user_changes, acks, trips, estimates = map(
        warehouse.feed, ("moves", "acknowledged", "trips", "estimates")
    )
    sources = (
        inputs.stream("order_events"),
        inputs.users,
        spark.readStream.schema(USER_CHANGES_SCHEMA).parquet(user_changes),
    )
    job = Job.of(
        lambda: delivery_service.start_delivery_service(
            *sources, warehouse, acks, trips, live
        ),
        lambda: delivery_service.start_travel_estimates(
            sources[0], lambda: inputs.table("shop_users"), estimates, live
        ),
    )
    try:
        wait_until(lambda: count_batches(trips) == count_batches(estimates) == 1)
        tables(shop_users=[home])
        make_df(spark, USER_CHANGES_SCHEMA, [{**home, "received_at": at(5)}]).coalesce(
            1
        ).write.mode("append").parquet(user_changes)
        wait_until(lambda: warehouse.user_homes.version() == 1)
        tables(
            order_events=[
                order("same_instant", 5, user_id=7),
                order("second", 6, user_id=7),
            ]
        )
        wait_until(lambda: count_batches(trips) == count_batches(estimates) == 2)
    finally:
        job.stop()

    trips_df = messages.decode_trips(read_events(spark, trips)).selectExpr(
        "order_id", "lat", "int(distance_m / 1000)"
    )
    assert_rows_equal(
        trips_df,
        [("first", None, None), ("same_instant", None, None), ("second", 13.0, 64)],
    )
    estimates_df = messages.decode_travel_estimates(
        read_events(spark, estimates)
    ).dropna()
    assert_rows_equal(estimates_df.select("order_id"), [("same_instant",), ("second",)])
    assert_rows_equal(
        messages.decode_statuses(read_events(spark, acks)).select("status"),
        [(shop.PLACED,)] * 3,
    )


def test_batch_reads_only_candidate_product_versions(spark, warehouse):
    for day in range(5):
        changes_df = make_df(
            spark,
            "product_changes",
            [change("p", day * 24 * HOURS, float(day), seq=day)],
        )
        enrichment.log_changes(changes_df, Batch("q", day), warehouse)
    lines_df = make_df(
        spark,
        "product_id string, ts timestamp",
        [{"product_id": "p", "ts": at(90 * HOURS)}],
    )
    candidates_df = dimensions.get_candidate_changes(
        warehouse.product_log, lines_df, "product_id", "ts"
    )
    assert_rows_equal(candidates_df.select("after_row.price"), [(3.0,), (4.0,)])
    assert warehouse.product_log.read().count() == 5


def test_pipeline_serves_queries_from_warehouse_with_point_in_time_catalog(
    spark, tables, resuming, warehouse
):
    def make_order_messages(order_id: str, seconds: int, user_id: int) -> list[dict]:
        payload = {
            "id": order_id,
            "userId": user_id,
            "price": 30,
            "items": [{"productId": "pie", "quantity": 1}],
        }
        return [
            message("orders", json.dumps({**payload, "createdAt": iso_at(seconds)})),
            message(
                "order_statuses",
                json.dumps(
                    {
                        "id": order_id,
                        "updatedAt": iso_at(seconds),
                        "status": shop.COOKING,
                    }
                ),
            ),
        ]

    delivered = message(
        "order_statuses",
        json.dumps({"id": "a", "updatedAt": iso_at(9), "status": shop.DELIVERED}),
    )
    price_change = json.dumps(
        {"payload": {"after": {"price": 6}, "ts_ms": round(at(-15).timestamp() * 1000)}}
    )
    data_dir = tables(
        menu_products=[{"product_id": "pie", "price": 5.0}],
        topic_records=[
            *make_order_messages("a", -70, 1),
            *make_order_messages("b", -20, 1),
            *make_order_messages("c", -10, 2),
            delivered,
        ],
        catalog_records=[
            message("products_cdc", price_change, '{"payload": {"id": "pie"}}')
        ],
    )
    items_df = streams.raw_topics_to_order_items(spark, data_dir)
    assert_rows_equal(
        items_df.select("order_id", "product_price"),
        [("a", 5.0), ("b", 5.0), ("c", 6.0)],
    )
    overview_df = applications.read_overview(warehouse, at(0))
    assert_rows_equal(
        overview_df, [("current", at(-60), 2, 60.0), ("previous", at(-119), 1, 30.0)]
    )
    assert_rows_equal(
        applications.read_user_orders(warehouse, 1),
        [(1, 1, "a", 30.0, at(9)), (1, 2, "b", 30.0, at(-20))],
    )

    dashboard_df = applications.read_dashboard(
        warehouse, at(0), timedelta(seconds=30), timedelta(seconds=1)
    )
    series_df = dashboard_df.where("panel = 'series_provisional' AND metric = 'orders'")
    assert_rows_equal(
        series_df.select("label"), [("2024-01-30 20:00:10",), ("2024-01-30 20:00:20",)]
    )
    assert_rows_equal(
        dashboard_df.where("metric = 'time_in_status_s'").select("label", "amount"),
        [("a", 70.0)],
    )


@pytest.mark.parametrize("failing_write", [1, 2, 3])
def test_recovery_from_mid_batch_failure_is_exactly_once(
    spark, tables, resuming, warehouse, monkeypatch, failing_write
):
    def flaky_replace(*args):
        if next(write_counter) == failing_write:
            raise OSError("executor lost")
        return original_replace(*args)

    streams.upsert_order_status_table(
        spark,
        tables(order_events=[order("a", 0)], status_events=[event("a", 1, "FIRST")]),
    )
    data_dir = tables(status_events=[event("a", 2, "SECOND", seq=2)])
    original_replace = Table.replace
    write_counter = itertools.count(1)
    monkeypatch.setattr(Table, "replace", flaky_replace)
    with pytest.raises(Exception, match="executor lost"):
        streams.upsert_order_status_table(spark, data_dir)

    assert_rows_equal(
        streams.upsert_order_status_table(spark, data_dir).select("status", "versions"),
        [("SECOND", 2)],
    )
    assert_rows_equal(
        warehouse.order_statuses.read().select("status"), [("FIRST",), ("SECOND",)]
    )


def test_item_enrichment_picks_up_catalog_changes_and_stops_on_request(
    spark, tables, warehouse, tmp_path
):
    data_dir = tables(
        product_changes=[change("p", 0, 10.0)],
        order_events=[order("first", 5, items=[line("p")])],
    )
    sources = (
        read_stream(spark, data_dir, name)
        for name in ("order_events", "product_changes")
    )
    sink = warehouse.feed("items")
    config = Progress(str(tmp_path / "checkpoints"), timedelta(milliseconds=100))
    job = enrichment.start_item_enrichment(*sources, warehouse, sink, config)
    try:
        wait_until(lambda: len(list(Path(sink).glob("batch=*"))) == 1)
        tables(
            product_changes=[change("p", 10, 12.0, seq=2), change("p", 20, None, seq=3)]
        )
        wait_until(lambda: warehouse.product_log.version() == 2)
        tables(
            order_events=[
                order("second", 10, items=[line("p")]),
                order("third", 25, items=[line("p")]),
            ]
        )
        wait_until(lambda: len(list(Path(sink).glob("batch=*"))) == 2)
        assert job.is_running()
    finally:
        stop_event = threading.Event()
        stop_event.set()
        job.wait(stop_event)

    assert not job.is_running()
    lines_df = messages.decode_enriched_lines(read_events(spark, sink))
    assert_rows_equal(
        lines_df.select("order_id", "catalog_price"),
        [("first", 10.0), ("second", 12.0)],
    )


def test_query_failure_stops_all_queries_in_job(spark, tables, tmp_path):
    def fail_batch(df, batch):
        raise ValueError("out of order")

    orders_df = read_stream(spark, tables(order_events=[order("a", 0)]), "order_events")
    config = Progress(str(tmp_path / "checkpoints"), timedelta(seconds=1))
    job = Job.of(
        lambda: start_batches(orders_df, lambda df, batch: None, config, "healthy"),
        lambda: start_batches(orders_df, fail_batch, config, "broken"),
    )
    with pytest.raises(Exception, match="out of order"):
        job.wait()
    assert not any(query.isActive for query in job.queries)


def test_stale_change_does_not_restore_deleted_product_and_replay_is_idempotent(
    spark, tables, resuming, warehouse, tmp_path
):
    streams.stream_catalog_upsert(
        spark,
        tables(
            product_changes=[change("a", 0, None, seq=5), change("b", 0, 2.0, seq=6)]
        ),
    )
    data_dir = tables(
        product_changes=[change("a", 9, 1.0, seq=1), change("b", 9, 1.0, seq=2)]
    )
    assert_rows_equal(
        streams.stream_catalog_upsert(spark, data_dir).select("product_id", "price"),
        [("b", 2.0)],
    )

    rows_before_replay = to_sorted_rows(warehouse.products.read())
    replay_config = Progress(str(tmp_path / "other-checkpoints"))
    enrichment.start_catalog_upsert(
        read_stream(spark, data_dir, "product_changes"), warehouse, replay_config
    ).wait()
    assert to_sorted_rows(warehouse.products.read()) == rows_before_replay


def test_cooking_alert_is_opened_closed_and_withdrawn(
    spark, tables, warehouse, progress
):
    def process_event(status_event: dict) -> tuple:
        stream_df = read_stream(
            spark, tables(status_events=[status_event]), "status_events"
        )
        alerts.start_cooking_alerts(stream_df, warehouse, progress).wait()
        alerts_df = warehouse.cooking_alerts.read()
        return alerts_df.first().state, [
            alert.cooking_s
            for alert in kitchen.get_due_alerts(alerts_df, at(500)).collect()
        ]

    assert process_event(event("a", 0, shop.COOKING)) == ("open", [500.0])
    assert process_event(event("a", 90, shop.DELIVERED)) == ("closed", [90.0])
    assert process_event(event("a", 60, shop.DISPATCHED)) == ("withdrawn", [])


def test_late_ping_merges_two_sessions(spark, tables, warehouse, progress):
    def process_pings(*pings: dict) -> list:
        stream_df = read_stream(
            spark, tables(courier_pings=list(pings)), "courier_pings"
        )
        aggregates.start_signal_sessions(stream_df, warehouse, progress).wait()
        return to_sorted_rows(warehouse.signal_sessions.read().select("pings"))

    assert process_pings(ping_event("a", 0), ping_event("a", 60)) == [(1,), (1,)]
    assert process_pings(ping_event("a", 30)) == [(3,)]


@pytest.mark.parametrize(
    ("job", "key", "fields"),
    [
        (
            "stream_enrich_order_items",
            "p",
            ["orderId", "createdAt", "product", "orderItem"],
        ),
        (
            "stream_order_items_with_product",
            "p",
            ["orderId", "createdAt", "product", "orderItem"],
        ),
        ("stream_legacy_orders_with_product", "unknown", ["order", "product"]),
        (
            "stream_complete_orders",
            "a",
            ["id", "userId", "createdAt", "price", "items"],
        ),
        ("stream_placed_statuses", "a", ["id", "updatedAt", "status"]),
        (
            "stream_join_order_statuses",
            "a",
            ["id", "userId", "items", "price", "status", "createdAt"],
        ),
    ],
)
def test_published_records_have_expected_key_and_fields(
    spark, tables, resuming, warehouse, job, key, fields
):
    data_dir = tables(
        order_events=[order("a", 0, items=[line("p")])],
        legacy_orders=[order("a", 0, product_id="unknown")],
        status_events=[event("a", 1)],
        product_changes=[change("p", 0, 1.0)],
        menu_products=[{"product_id": "p"}],
    )
    JOBS[job](spark, data_dir)
    [feed_dir] = Path(warehouse.root, "feeds").iterdir()
    [record] = spark.read.parquet(str(feed_dir)).collect()
    assert (record.key, list(json.loads(record.value))) == (key, fields)


def test_ingest_quarantines_payload_with_reason_and_preserves_nested_items(
    spark, tables, warehouse, progress
):
    payload = json.dumps(
        {
            "id": "a",
            "createdAt": iso_at(0),
            "items": [{"productId": 7, "quantity": "2", "price": "1.5"}],
        }
    )
    # The second message is deliberately truncated to produce malformed JSON.
    data_dir = tables(
        topic_records=[
            message("orders", payload),
            message("orders", payload[:9]),
            message("other", "?"),
        ]
    )
    ingest.start_orders_ingest(
        read_stream(spark, data_dir, "topic_records"), warehouse, progress
    ).wait()

    assert_rows_equal(warehouse.orders.read().select("items"), [([("7", 2, 1.5)],)])
    assert warehouse.orders.periods() == [20240130]
    assert_rows_equal(
        warehouse.quarantine("orders").read().select("seq", "record_value", "reason"),
        [(2, payload[:9], "bad_json")],
    )


def test_published_feeds_populate_downstream_tables(
    spark, odd_dir, resuming, warehouse, progress
):
    feeds = warehouse.feed("enriched_items"), warehouse.feed("enriched_orders")
    ingest.start_feed_tables(*feeds, warehouse, progress).wait()
    streams.run_order_topology(spark, odd_dir)
    ingest.start_feed_tables(*feeds, warehouse, progress).wait()

    current_df = warehouse.current_orders.read().drop("order_seq", "status_seq")
    assert_rows_equal(
        current_df, run_sql(get_reference_sql("upsert_order_status_table"), odd_dir)
    )
    items_sql = f"""SELECT seq, pos, order_id, product_id, name, category, image, catalog_price, quantity, ts
        FROM ({get_reference_sql("stream_enrich_order_items")})"""
    assert_rows_equal(
        warehouse.order_items.read(), to_sorted_rows(run_sql(items_sql, odd_dir))
    )


def test_large_feed_is_written_as_one_compressed_file_per_scan_task(
    spark, settings, warehouse, progress
):
    settings({"spark.sql.files.maxPartitionBytes": "4m"})
    feeds = warehouse.feed("enriched_items"), warehouse.feed("enriched_orders")
    versions_df = spark.sql(
        f"""SELECT string(id) AS order_id, id AS user_id, NULL AS items, 1D AS price, 'NEW' AS status,
        '{iso_at(0)}' AS ts_text, id AS order_seq, id AS status_seq FROM range(0, 18000, 1, 3)"""
    )
    write_events(messages.encode_enriched_orders(versions_df), feeds[1], Batch("q", 0))
    ingest.start_feed_tables(*feeds, warehouse, progress).wait()

    for output_dir in (feeds[1], f"{warehouse.root}/order_statuses"):
        metadata = [
            pq.read_metadata(path) for path in Path(output_dir).rglob("*.parquet")
        ]
        assert [
            (meta.num_rows, meta.row_group(0).column(0).compression)
            for meta in metadata
        ] == [(6000, "ZSTD")] * 3
    assert warehouse.current_orders.read().count() == 18_000


def test_end_to_end_load_retention_and_restart(
    spark, tables, resuming, warehouse, progress
):
    def make_order_messages(order_id: str, seconds: int, product_id: str) -> list[dict]:
        items = [{"productId": product_id, "quantity": 2}]
        return [
            message(
                "orders",
                json.dumps(
                    {
                        "id": order_id,
                        "createdAt": iso_at(seconds),
                        "price": 30,
                        "items": items,
                    }
                ),
            ),
            message(
                "order_statuses",
                json.dumps(
                    {
                        "id": order_id,
                        "updatedAt": iso_at(seconds),
                        "status": shop.COOKING,
                    }
                ),
            ),
            message(
                "delivery_statuses",
                json.dumps({"id": order_id, "updatedAt": iso_at(seconds)}),
            ),
        ]

    expired = [
        {**record, "received_at": at(-25 * HOURS)}
        for record in make_order_messages("old", -25 * HOURS, "pie")
    ]
    menu = [{"product_id": "pie", "name": "Pie", "category": "pies"}]
    streams.raw_topics_to_dashboards(
        spark,
        tables(
            menu_products=menu,
            topic_records=expired + make_order_messages("slow", -90, "pie"),
        ),
    )

    new_product = json.dumps(
        {"payload": {"after": {"name": "Soup", "category": "soups"}, "ts_ms": 1}}
    )
    records = [
        message("products_cdc", new_product, '{"payload": {"id": 5}}'),
        message("order_statuses", None),
    ]
    data_dir = tables(topic_records=records + make_order_messages("new", -10, "5"))
    dashboard_df = streams.raw_topics_to_dashboards(spark, data_dir)

    metrics = {
        (row.panel, row.label, row.metric): row.amount for row in dashboard_df.collect()
    }
    assert metrics["kpi", "current", "orders"] == 1
    assert metrics["kpi", "current", "revenue_change"] == 0
    assert metrics["popular_items", "Soup", "quantity"] == 2
    assert metrics["status_ages", shop.COOKING, "orders"] == 2
    assert metrics["stuck", "slow", "time_in_status_s"] == 90
    for table in (
        *warehouse.history_tables().values(),
        warehouse.current_orders,
        warehouse.current_positions,
    ):
        assert_rows_equal(table.read().select("order_id"), [("new",), ("slow",)])
    assert_rows_equal(
        warehouse.quarantine("topics").read().select("reason"), [("null_value",)]
    )

    sources = read_stream(spark, data_dir, "topic_records"), read_table(
        spark, data_dir, "menu_products"
    )
    load_job = applications.start_warehouse_loads(*sources, warehouse, progress)
    applications.run_dashboard_refresh_loop(
        load_job, warehouse, timedelta(0), threading.Event(), clock=lambda: at(0)
    )
    assert_rows_equal(warehouse.dashboard.read(), dashboard_df)
