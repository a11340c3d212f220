"""Command-line interface: ``list`` jobs, ``run`` a batch job, ``stream`` until stopped, or ``expire`` old rows."""

import argparse
import inspect
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from tiffin.plans.index import JOBS
from tiffin.schemas import USER_CHANGES_SCHEMA
from tiffin.session import build_session
from tiffin.sources import topics
from tiffin.sources.feeds import Feed, parse_feed
from tiffin.sources.live import LiveSources
from tiffin.streaming import (
    aggregates,
    alerts,
    applications,
    delivery_service,
    enrichment,
    ingest,
    product_feed,
    statuses,
)
from tiffin.streaming.runner import Job, Progress
from tiffin.warehouse import Warehouse

STREAMS: dict[str, Callable[..., Job]] = {
    "system": applications.start_warehouse_loads,
    "order-topology": applications.start_order_topology,
    "enriched-items": enrichment.start_item_enrichment,
    "items-with-product": enrichment.start_items_with_product,
    "legacy-orders": enrichment.start_legacy_orders_with_product,
    "complete-orders": enrichment.start_complete_orders,
    "placed-statuses": enrichment.start_placed_statuses,
    "product-feed": product_feed.start_product_feed,
    "product-feed-jobs": product_feed.start_product_feed_jobs,
    "delivery-service": delivery_service.start_delivery_service,
    "travel-estimates": delivery_service.start_travel_estimates,
    "catalog": enrichment.start_catalog_upsert,
    "enriched-orders": statuses.start_status_join,
    "status-tables": statuses.start_status_tables,
    "orders-table": ingest.start_orders_ingest,
    "items-table": ingest.start_items_ingest,
    "status-log": ingest.start_status_log,
    "position-tables": ingest.start_position_tables,
    "feed-tables": ingest.start_feed_tables,
    "distinct-orders": ingest.start_order_dedupe,
    "window-totals": aggregates.start_window_totals,
    "category-rankings": aggregates.start_category_rankings,
    "signal-sessions": aggregates.start_signal_sessions,
    "cooking-alerts": alerts.start_cooking_alerts,
    "arrival-alerts": alerts.start_arrival_alerts,
}
# Map ``start_*`` parameter names to typed input feeds and to default published feed names.
_TYPED_FEEDS = {
    "order_events": "order_events",
    "status_events": "status_events",
    "pings": "courier_pings",
    "changes": "product_changes",
    "legacy_orders": "legacy_orders",
}
_PUBLISHED_FEEDS = {
    "items_feed": "enriched-items",
    "orders_feed": "enriched-orders",
    "product_feed": "products",
    "legacy_feed": "legacy-orders-from-feed",
    "complete_feed": "complete-orders",
    "statuses_feed": "acknowledged-orders",
    "estimates_feed": "trips",
}


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


# Job parameters exposed as ``run`` options, mapped to their argument parsers.
_JOB_OPTIONS = {
    "as_of": datetime.fromisoformat,
    "cutoff": datetime.fromisoformat,
    "folder": str,
    "order_id": str,
    "order_ids": lambda text: text.split(","),
    "user_id": int,
    "status": str,
    "threshold": _parse_seconds,
    "period": _parse_seconds,
    "grain": _parse_seconds,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for command, jobs in (("run", JOBS), ("stream", STREAMS)):
            for name, job in jobs.items():
                print(f"{command} {name}: {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "run":
        job_kwargs = {
            name: value
            for name, value in vars(args).items()
            if name in (*_JOB_OPTIONS, "strict")
        }
        parameters = inspect.signature(JOBS[args.job]).parameters
        if unknown := job_kwargs.keys() - parameters:
            parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
        if "as_of" in parameters:
            job_kwargs.setdefault("as_of", datetime.now(UTC))
        result_df = JOBS[args.job](build_session(args.master), args.data, **job_kwargs)
        if args.out:
            result_df.write.parquet(args.out)
        else:
            result_df.show(truncate=False)
    elif args.command == "expire":
        warehouse = Warehouse(build_session(args.master), args.warehouse)
        warehouse.apply_retention(args.as_of or datetime.now(UTC))
        for table in warehouse.expiring_tables():
            for folder in table.obsolete_folders():
                print(folder)
    else:
        _run_stream(build_session(args.master), args)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    sources = LiveSources(
        spark, args.data, args.kafka, dict(args.topic), dict(args.source_option)
    )
    warehouse = Warehouse(spark, args.warehouse, args.hourly)
    stream_config = Progress(
        args.checkpoint or f"{warehouse.root}/checkpoints",
        args.interval,
        args.delivery_lag,
    )
    # Providers for the remaining ``start_*`` parameters, injected by parameter name.
    providers = {
        "records": lambda: sources.records(
            topics.ORDERS,
            topics.STATUSES,
            topics.COURIER_PINGS,
            topics.PRODUCT_ENVELOPES,
        ),
        "products": lambda: sources.table("menu_products"),
        "users": lambda: sources.table("shop_users"),
        "read_users": lambda: partial(sources.table, "shop_users"),
        "user_changes": lambda: spark.readStream.schema(USER_CHANGES_SCHEMA).parquet(
            resolve_feed("user_changes", "users")
        ),
        "known_orders": lambda: sources.table("order_events"),
        "warehouse": lambda: warehouse,
        "target": lambda: resolve_feed("target", args.job),
        "progress": lambda: stream_config,
    }

    def resolve_feed(option: str, default_name: str) -> Feed:
        return getattr(args, option) or warehouse.feed(default_name)

    def start_quarantine_job(feed: str) -> Job:
        if (rejected_df := sources.undecodable(feed)) is None:
            return Job()
        return ingest.start_quarantine(
            rejected_df, warehouse, stream_config, f"{args.job}-{feed}"
        )

    providers |= {
        name: partial(sources.feed, feed) for name, feed in _TYPED_FEEDS.items()
    }
    providers |= {
        name: partial(resolve_feed, name, default)
        for name, default in _PUBLISHED_FEEDS.items()
    }
    start_job = STREAMS[args.job]
    job_kwargs = {
        name: providers[name]()
        for name in inspect.signature(start_job).parameters
        if name in providers
    }
    quarantine_starters = [
        partial(start_quarantine_job, feed)
        for name, feed in _TYPED_FEEDS.items()
        if name in job_kwargs
    ]
    with _stop_on_signal() as stop_event:
        job = Job.of(partial(start_job, **job_kwargs), *quarantine_starters)
        if args.job == "system":
            applications.run_dashboard_refresh_loop(
                job,
                warehouse,
                args.refresh,
                stop_event,
                period=args.period,
                grain=args.grain,
            )
        else:
            job.wait(stop_event)


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so the job can shut down gracefully."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--master", help="Spark master, if not started by spark-submit"
    )

    parser = argparse.ArgumentParser(
        prog="tiffin", description="Order and delivery analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a job over the input tables"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--out", help="new folder for the result; without it, the first rows are shown"
    )
    run_parser.add_argument("--strict", action="store_true", default=argparse.SUPPRESS)
    for name, parse_value in _JOB_OPTIONS.items():
        run_parser.add_argument(
            f"--{name.replace('_', '-')}", type=parse_value, default=argparse.SUPPRESS
        )

    stream_parser = subparsers.add_parser(
        "stream", parents=[common_parser], help="run a streaming job"
    )
    stream_parser.add_argument("job", choices=STREAMS, metavar="JOB")
    stream_parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    stream_parser.add_argument(
        "--hourly",
        action="store_true",
        help="lay new tables out by hour instead of by day",
    )
    stream_parser.add_argument(
        "--checkpoint",
        help="folder for the job's progress; by default inside the warehouse",
    )
    stream_parser.add_argument(
        "--interval",
        type=_parse_seconds,
        help="seconds between batches; without it, catch up and end",
    )
    stream_parser.add_argument(
        "--refresh",
        type=_parse_seconds,
        default="2",
        help="seconds between dashboard refreshes",
    )
    stream_parser.add_argument(
        "--period",
        type=_parse_seconds,
        default="3600",
        help="seconds that the dashboard's series covers",
    )
    stream_parser.add_argument(
        "--grain",
        type=_parse_seconds,
        default="60",
        help="seconds per point of the dashboard's series",
    )
    stream_parser.add_argument(
        "--delivery-lag",
        type=_parse_seconds,
        default="3600",
        help="seconds by which input may lag",
    )
    stream_parser.add_argument(
        "--user-changes", help="folder of Parquet files with new and moved customers"
    )
    stream_parser.add_argument(
        "--kafka", metavar="SERVERS", help="read the feeds from Kafka"
    )
    stream_parser.add_argument(
        "--topic",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="ROLE=NAME",
    )
    stream_parser.add_argument(
        "--source-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    for feed in ("target", *_PUBLISHED_FEEDS):
        feed_help = "folder or kafka://SERVERS/TOPIC; by default in the warehouse"
        stream_parser.add_argument(
            f"--{feed.replace('_', '-')}", type=parse_feed, help=feed_help
        )

    expire_parser = subparsers.add_parser(
        "expire",
        help="apply retention to an idle warehouse and list its obsolete folders",
    )
    expire_parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    expire_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the instant to count back from; by default now",
    )
    expire_parser.add_argument(
        "--master", help="Spark master, if not started by spark-submit"
    )
    return parser
