"""Jobs that raise alerts for the kitchen and for customers."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from tiffin import shop
from tiffin.operators import couriers, facts, kitchen
from tiffin.operators.skew import prefilter_by_keys
from tiffin.sources.store import Batch
from tiffin.streaming.runner import Job, Progress, start_batches
from tiffin.warehouse import Warehouse
from tiffin.workspace import materialize


def start_cooking_alerts(
    status_events: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    limit: timedelta = shop.COOKING_LIMIT,
    as_of: datetime | None = None,
) -> Job:
    """Open, close and retract alerts in ``warehouse.cooking_alerts``; ``kitchen.get_due_alerts`` reads them.

    The table is the job's only state, so an arbitrarily late event can correct an alert as long as the alert is
    within retention. ``as_of`` replays the stream as of a past point in time.
    """

    def upsert_alerts(events: DataFrame, batch: Batch) -> None:
        merge_states = partial(kitchen.merge_watches, limit=limit)
        warehouse.cooking_alerts.upsert(
            kitchen.compute_cooking_alert_states(events, limit), batch, merge_states
        )

    statuses = facts.parse_event_timestamps(status_events)
    statuses = statuses if as_of is None else facts.filter_as_of(statuses, as_of)
    return start_batches(
        statuses.select("order_id", "ts", "status"),
        upsert_alerts,
        progress,
        "cooking_alerts",
    )


def start_arrival_alerts(
    pings: DataFrame,
    known_orders: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    radius_m: float = couriers.ARRIVAL_RADIUS_M,
) -> Job:
    """Write one row per order to ``warehouse.arrival_alerts`` when its courier first enters the arrival radius.

    ``known_orders`` is a static table of order records. The alert table itself tracks which orders have an alert.
    If a ping from earlier in the log is read out of order, the order's existing row is corrected.
    """
    destinations = materialize(
        couriers.destinations(facts.parse_order_timestamps(known_orders)).where(
            isnotnull("to_lat")
        )
    )

    def upsert_arrivals(batch_pings: DataFrame, batch: Batch) -> None:
        arrivals = couriers.find_first_arrivals(
            batch_pings,
            prefilter_by_keys(destinations, batch_pings, "order_id"),
            radius_m,
        )
        warehouse.arrival_alerts.upsert(arrivals, batch)

    positions = facts.parse_event_timestamps(pings).select(
        "seq", "order_id", "ts", "delivery_lat", "delivery_lon"
    )
    return start_batches(positions, upsert_arrivals, progress, "arrival_alerts")
