"""Data quality checks on the input feeds: invalid, duplicate and late records, and price mismatches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from tiffin import shop
from tiffin.functions.columns import with_column_no_inline
from tiffin.functions.lines import line_total
from tiffin.functions.numbers import sum_money
from tiffin.functions.times import HOUR, parse_time, seconds_between, truncate
from tiffin.operators.facts import final_orders
from tiffin.schemas import LOG_COLUMNS

PRICE_TOLERANCE = 0.005


def get_dedup_columns(feed: DataFrame) -> list[str]:
    """Return the columns that identify duplicate records: all except the log metadata columns."""
    return [name for name in feed.columns if name not in LOG_COLUMNS]


def add_fingerprint(feed: DataFrame) -> DataFrame:
    """Add ``fingerprint``, a SHA-256 hash of the payload that is identical for duplicate messages."""
    payload_json = to_json(
        struct(*get_dedup_columns(feed)), {"ignoreNullFields": "false"}
    )
    return feed.withColumn("fingerprint", unhex(sha2(payload_json, 256)))


def compute_feed_health(feed: DataFrame, time_column: str) -> DataFrame:
    """Compute a raw feed's total, invalid, duplicate and late record counts and maximum lag per ingestion hour."""
    hour = truncate("received_at", HOUR).alias("hour_start")
    lag = when(
        isnotnull("order_id"), seconds_between(parse_time(time_column), "received_at")
    )
    hourly_stats = (
        with_column_no_inline(feed, "lag", lag)
        .groupBy(hour)
        .agg(
            count("*").alias("records"),
            count_if(isnull("lag")).alias("unusable"),
            count_if(col("lag") > shop.WINDOW_GRACE.total_seconds()).alias("late_60s"),
            count_if(col("lag") > shop.STATUS_GRACE.total_seconds()).alias("late_4h"),
            F.max("lag").alias("max_lag_s"),
        )
    )
    # Counting first occurrences avoids ranking the duplicates, whose number is unbounded.
    deduplicated = feed.groupBy(*get_dedup_columns(feed)).agg(
        min_by("received_at", "seq").alias("received_at")
    )
    duplicate_count = col("records") - coalesce("count", lit(0))
    return hourly_stats.join(
        deduplicated.groupBy(hour).count(), "hour_start", "left"
    ).select(
        "hour_start",
        "records",
        "unusable",
        duplicate_count.alias("resent"),
        "late_60s",
        "late_4h",
        "max_lag_s",
    )


def repeated_orders(orders: DataFrame) -> DataFrame:
    """Return orders with multiple records, with their ``retries``, ``amendments`` and overcounted revenue."""
    versions = orders.groupBy(*get_dedup_columns(orders)).agg(
        count("*").alias("copies"), F.max("seq").alias("seq")
    )
    final_price = max_by("price", "seq")
    per_order = versions.groupBy("order_id").agg(
        F.sum(col("copies") - 1).alias("retries"),
        (count("*") - 1).alias("amendments"),
        final_price.alias("final_price"),
        (sum_money("price", times="copies") - coalesce(final_price, lit(0))).alias(
            "excess_revenue"
        ),
    )
    return per_order.where(col("retries") + col("amendments") > 0)


def off_list_prices(enriched_lines: DataFrame) -> DataFrame:
    """Return products sold at a price other than the list price, with the revenue impact."""
    priced_lines = enriched_lines.where(
        isnotnull("paid_price") & isnotnull("product.price")
    )
    is_off_list = _differs_beyond_tolerance(col("paid_price"), col("product.price"))
    off_list_quantity = when(is_off_list, col("quantity"))
    per_product = priced_lines.groupBy("product_id").agg(
        count("*").alias("line_count"),
        count_if(is_off_list).alias("off_list_lines"),
        (
            sum_money("paid_price", off_list_quantity)
            - sum_money("product.price", off_list_quantity)
        ).alias("revenue_effect"),
    )
    return per_product.where(col("off_list_lines") > 0)


def find_total_mismatches(orders: DataFrame) -> DataFrame:
    """Return orders whose charged total cannot be reconciled with their lines, with the reason in ``problem``."""
    order_totals = orders.select(
        "order_id",
        "seq",
        col("price").alias("charged"),
        coalesce(array_size("items"), lit(0)).alias("lines"),
        line_total("items").alias("line_total"),
    )
    mismatch_reason = (
        when(col("lines") == 0, "no_lines")
        .when(isnull("line_total"), "incomplete_line")
        .when(isnull("charged"), "no_total")
        .when(_differs_beyond_tolerance(col("charged"), col("line_total")), "differs")
    )
    checked = final_orders(order_totals).select(
        "order_id", mismatch_reason.alias("problem"), "charged", "line_total"
    )
    return checked.where(isnotnull("problem"))


def _differs_beyond_tolerance(actual: Column, expected: Column) -> Column:
    """Check whether two amounts differ by more than half a cent, allowing for floating-point error."""
    return F.abs(actual - expected) > PRICE_TOLERANCE + 1e-9
