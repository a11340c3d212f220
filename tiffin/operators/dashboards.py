"""Point-in-time dashboard panels in long format: rows of ``panel``, ``label``, ``metric`` and ``amount``.

A DataFrame's file listing is fixed when it is created, so all panels read a consistent snapshot even
while a stream appends to the tables.
"""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from tiffin.functions.columns import ColumnOrName, column, make_struct
from tiffin.functions.times import HOUR, MINUTE, format_utc
from tiffin.operators import lifecycle, metrics, popularity
from tiffin.operators.facts import recent
from tiffin.workspace import materialize

# A dashboard is empty unless an order was placed within this window.
LIVENESS_WINDOW = timedelta(minutes=2)
PANEL_COLUMN_TYPES = {
    "panel": "string",
    "place": "int",
    "label": "string",
    "detail": "string",
    "metric": "string",
    "amount": "double",
}
LATEST_ORDERS_SHOWN = 10
_STUCK_ORDERS_SHOWN = 5


def is_live(orders: DataFrame, as_of: datetime) -> bool:
    """Return whether any order was placed within ``LIVENESS_WINDOW`` before ``as_of``."""
    return not recent(orders, as_of, LIVENESS_WINDOW).isEmpty()


def build_basic_dashboard(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Build the ``kpi`` (current and previous minute), ``series`` (last hour by minute) and ``latest`` panels."""
    if not is_live(orders, as_of):
        return _empty_dashboard(orders).drop("place", "detail")

    def build_kpi_struct(period: str, default_average: float | None) -> Column:
        average = coalesce(
            try_divide(f"{period}_revenue", f"{period}_orders"), lit(default_average)
        )
        return make_struct(
            period=lit(period),
            orders=f"{period}_orders",
            revenue=f"{period}_revenue",
            average=average,
        )

    period_kpis = array(
        build_kpi_struct("current", None), build_kpi_struct("previous", 0.0)
    )
    kpis = metrics.compute_period_overview(orders, as_of).select(inline(period_kpis))
    panels = [
        _build_panel("kpi", kpis, ["orders", "revenue", "average"], label="period"),
        _build_panel(
            "series",
            metrics.orders_per_minute(orders, as_of),
            ["orders", "revenue"],
            format_utc("minute_start"),
        ),
        _build_panel(
            "latest",
            metrics.get_latest_orders(orders, as_of, LATEST_ORDERS_SHOWN),
            ["price"],
            label="place",
        ),
    ]
    return reduce(DataFrame.union, panels).drop("place", "detail")


def build_enriched_dashboard(
    orders: DataFrame,
    items: DataFrame,
    current_orders: DataFrame,
    as_of: datetime,
    period: timedelta = HOUR,
    grain: timedelta = MINUTE,
) -> DataFrame:
    """Build the full dashboard from timestamped orders, item facts and each order's version at ``as_of``.

    The panels are ``kpi``, ``series`` (complete buckets), ``series_provisional`` (the still-changing tail),
    ``popular_items``, ``popular_categories``, ``status_ages``, ``stuck`` and ``latest``. Ranked panels also
    have their rank in ``place``. ``detail`` holds the image for a popular item, the time a stuck order
    entered its status, or the user id for one of the latest orders.
    """
    if not is_live(orders, as_of):
        return _empty_dashboard(orders)

    kpis = metrics.compute_overview_kpis(
        metrics.compute_period_overview(orders, as_of)
    ).drop("revenue_text")
    demand_metrics = ["orders", "quantity", "quantity_per_order"]
    open_orders = materialize(lifecycle.get_open_orders(current_orders, as_of))
    status_ages = lifecycle.compute_status_age_stats(open_orders, as_of)
    stuck_orders = lifecycle.find_stuck_orders(
        open_orders, as_of, k=_STUCK_ORDERS_SHOWN
    )
    latest_orders = metrics.latest_orders(orders, as_of, LATEST_ORDERS_SHOWN)
    panels = [
        _build_panel("kpi", kpis, kpis.columns, label=lit("current")),
        _build_series_panels(metrics.build_order_series(orders, as_of, period, grain)),
        _build_panel(
            "popular_items",
            popularity.popular_items(items, as_of),
            demand_metrics,
            label="product",
            detail="image",
        ),
        _build_panel(
            "popular_categories",
            popularity.popular_categories(items, as_of),
            demand_metrics,
            label="category",
        ),
        _build_panel(
            "status_ages", status_ages, status_ages.columns[1:], label="status"
        ),
        _build_panel(
            "stuck",
            stuck_orders,
            ["price", "time_in_status_s"],
            label="order_id",
            detail=format_utc("ts"),
        ),
        _build_panel(
            "latest",
            latest_orders,
            ["price", "products_ordered", "total_quantity"],
            label="date_time",
            detail="user_id",
        ),
    ]
    return reduce(DataFrame.union, panels)


def _build_series_panels(series: DataFrame) -> DataFrame:
    points = metrics.mark_open_bucket(metrics.melt_series(series))
    panel_names = array(
        when(col("is_complete"), "series"),
        when(col("is_provisional"), "series_provisional"),
    )
    with_panel = points.withColumn("panel", explode(array_compact(panel_names)))
    return _conform_to_panel_schema(
        with_panel.withColumn("label", format_utc("bucket_start"))
    )


def _build_panel(
    name: str,
    df: DataFrame,
    metric_columns: list[str],
    label: ColumnOrName,
    detail: ColumnOrName | None = None,
) -> DataFrame:
    """Unpivot ``metric_columns`` into one panel row per input row and metric."""
    df = df.withColumns({"panel": lit(name), "label": column(label)})
    if detail is not None:
        df = df.withColumn("detail", column(detail))
    amounts = map_from_arrays(
        lit(metric_columns), array(*metric_columns).cast("array<double>")
    )
    return _conform_to_panel_schema(
        df.select("*", explode(amounts).alias("metric", "amount"))
    )


def _conform_to_panel_schema(df: DataFrame) -> DataFrame:
    """Select and cast exactly the columns in ``PANEL_COLUMN_TYPES``, filling missing ones with null."""
    values = {
        name: col(name) if name in df.columns else lit(None)
        for name in PANEL_COLUMN_TYPES
    }
    return df.select(
        [
            value.cast(PANEL_COLUMN_TYPES[name]).alias(name)
            for name, value in values.items()
        ]
    )


def _empty_dashboard(orders: DataFrame) -> DataFrame:
    return _conform_to_panel_schema(orders.select().limit(0))
