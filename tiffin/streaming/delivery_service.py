"""Jobs that publish delivery estimates for incoming orders."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct

from tiffin.operators import delivery, enrich, facts
from tiffin.operators.skew import prefilter_by_keys, skew_join
from tiffin.sources import messages
from tiffin.sources.feeds import Feed, write_events
from tiffin.sources.store import Batch
from tiffin.streaming import dimensions
from tiffin.streaming.runner import (
    Job,
    Progress,
    cached,
    start_and_catch_up,
    start_batches,
)
from tiffin.warehouse import Warehouse


def start_delivery_service(
    order_events: DataFrame,
    users: DataFrame,
    user_changes: DataFrame,
    warehouse: Warehouse,
    statuses_feed: Feed,
    estimates_feed: Feed,
    progress: Progress,
) -> Job:
    """Acknowledge each order, and publish a trip estimate to the customer's home as of the order's receive time.

    ``users`` is the initial user snapshot, and ``user_changes`` is a stream of address changes and new customers (see
    ``schemas.USER_CHANGES_SCHEMA``). Each order is joined to the highest-``seq`` change received strictly before it.
    """
    changelog = warehouse.user_homes
    initial_homes = users.select(
        lit(-1).alias("seq"),
        "user_id",
        *(col(c).cast("double") for c in ("lat", "lon"))
    )

    def write_user_changes(changes: DataFrame, batch: Batch) -> None:
        dimensions.write_changes(
            changelog, changes, "user_id", ["seq"], col("received_at"), batch
        )

    def process_orders(orders: DataFrame, batch: Batch) -> None:
        with cached(orders):
            write_events(
                messages.encode_statuses(facts.placed_statuses(orders)),
                statuses_feed,
                batch,
            )
            home_changes = dimensions.get_candidate_changes(
                changelog, orders, "user_id", "received_at"
            )
            homes = home_changes.unionByName(
                prefilter_by_keys(initial_homes, orders, "user_id"),
                allowMissingColumns=True,
            )
            orders_with_home = enrich.join_asof_received(
                orders,
                homes,
                "user_id",
                struct("lat", "lon"),
                "home",
                strictly_before=True,
            )
        trips = delivery.add_trip_estimates(
            orders_with_home.select(
                *orders.columns, isnotnull("home").alias("user_found"), "home.*"
            )
        )
        write_events(messages.encode_trips(trips), estimates_feed, batch)

    placed_orders = order_events.select(
        "seq", "order_id", "user_id", "created_at", "received_at"
    ).dropna(subset="order_id")
    return Job.of(
        lambda: start_and_catch_up(
            partial(start_batches, user_changes, write_user_changes, name="user_homes"),
            progress,
        ),
        lambda: start_batches(
            placed_orders, process_orders, progress, "delivery_service"
        ),
    )


def start_travel_estimates(
    order_events: DataFrame,
    read_users: Callable[[], DataFrame],
    target: Feed,
    progress: Progress,
) -> Job:
    """Publish the distance and travel time to the customer for each incoming order, or null if unknown.

    Use this when the user table has no change stream: the table is reloaded for every micro-batch.
    """

    def publish(orders: DataFrame, batch: Batch) -> None:
        trips = delivery.estimate_home_trips(
            prefilter_by_keys(read_users(), orders, "user_id")
        )
        write_events(
            messages.encode_travel_estimates(
                skew_join(orders, trips, "user_id", "left")
            ),
            target,
            batch,
        )

    placed_orders = order_events.select("seq", "order_id", "user_id").dropna(
        subset="order_id"
    )
    return start_batches(placed_orders, publish, progress, "travel_estimates")
