"""Hourly demand forecast per category: mean daily volume, distributed by the training days' hourly profile."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
)

from tiffin.functions.numbers import sum_or_zero
from tiffin.functions.times import (
    DAY,
    HOUR,
    hour_of_day,
    instant,
    to_millis,
    time_bucket_start,
    truncate,
)
from tiffin.operators.facts import explode_items, final_orders
from tiffin.operators.skew import skew_join
from tiffin.workspace import materialize

# Prior strength: at this many units sold, a category's hourly profile and the pooled profile have equal weight.
_POOLING_UNITS = 20_000


def hourly_demand(
    orders: DataFrame, products: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the ``quantity`` ordered per ``category`` and ``hour_start`` in ``[start, end)``."""
    in_range = final_orders(orders).where(
        (col("ts") >= instant(start)) & (col("ts") < instant(end))
    )
    lines = skew_join(
        explode_items(in_range),
        products.select("product_id", "category").dropna(),
        "product_id",
    )
    by_hour = lines.groupBy("category", truncate("ts", HOUR).alias("hour_start"))
    return by_hour.agg(sum_or_zero("quantity").alias("quantity"))


def fit(history: DataFrame, days: int) -> DataFrame:
    """Estimate ``forecast_quantity`` per ``category`` and ``hour`` of day from ``days`` of ``hourly_demand``.

    A low-volume category's hourly profile is mostly noise, so it is shrunk toward the pooled profile.
    """
    sales = history.groupBy("category", hour_of_day("hour_start").alias("hour")).agg(
        F.sum("quantity").alias("units")
    )
    grid = (
        history.select("category")
        .distinct()
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
    )
    grid = grid.join(sales, ["category", "hour"], "left").withColumn(
        "units", greatest("units", lit(0))
    )

    pooled = grid.groupBy("hour").agg(F.sum("units").alias("units"))
    pooled = pooled.select(
        "hour",
        try_divide("units", pooled.agg(F.sum("units")).scalar()).alias("pooled_share"),
    )
    total = F.sum("units").over(Window.partitionBy("category"))
    share = (col("units") + _POOLING_UNITS * coalesce("pooled_share", lit(0.0))) / (
        total + _POOLING_UNITS
    )
    # Broadcast the pooled profile, which has only 24 rows.
    joined = grid.join(broadcast(pooled), "hour")
    return joined.select(
        "category", "hour", (share * total / days).alias("forecast_quantity")
    )


def backtest(
    orders: DataFrame,
    products: DataFrame,
    cutoff: datetime,
    days: int = 3,
    hours_ahead: int = 18,
) -> DataFrame:
    """Train on the ``days`` before ``cutoff``, which must be hour-aligned, and join the forecast to actual demand."""
    demand = materialize(
        hourly_demand(
            orders, products, cutoff - days * DAY, cutoff + hours_ahead * HOUR
        )
    )
    model = fit(demand.where(col("hour_start") < instant(cutoff)), days)
    first_hour = to_millis(cutoff) // to_millis(HOUR)
    horizon_hours = sequence(lit(first_hour), lit(first_hour + hours_ahead - 1))
    matching_hours = F.filter(
        horizon_hours, lambda epoch_hour: epoch_hour % 24 == col("hour")
    )
    forecast = model.withColumn("number", explode(matching_hours)).withColumn(
        "hour_start", time_bucket_start("number", HOUR)
    )
    return forecast.join(demand, ["category", "hour_start"], "left").select(
        "category",
        "hour_start",
        coalesce("quantity", lit(0)).alias("actual_quantity"),
        "forecast_quantity",
    )
