"""The product catalog as a snapshot, a CDC changelog and a version history (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    lit,
    struct,
    timestamp_millis,
    when,
)

from tiffin.operators.ranking import first_per_group, get_latest_records
from tiffin.operators.skew import ForwardFillFn, apply_with_forward_fill
from tiffin.schemas import PRODUCT_ATTRIBUTES


def product_struct() -> Column:
    """Pack a product row into the struct used by change records and enriched order lines."""
    return struct(col("product_id").alias("id"), *PRODUCT_ATTRIBUTES)


def product_attributes(struct_column: str = "after_row") -> list[Column]:
    """Return the fields of a product struct as columns, excluding its id."""
    return [col(struct_column)[name].alias(name) for name in PRODUCT_ATTRIBUTES]


def snapshot_to_changelog(products: DataFrame) -> DataFrame:
    """Convert a product table snapshot to change records that sort before every real change."""
    return products.select(
        lit(-1).cast("bigint").alias("seq"),
        "product_id",
        product_struct().alias("after_row"),
        lit(0).cast("bigint").alias("ts_ms"),
    )


def get_active_products(latest_changes: DataFrame) -> DataFrame:
    """Build the product table from each product's latest change, excluding deleted products."""
    return latest_changes.where(col("after_row").isNotNull()).select(
        "product_id", "seq", *product_attributes()
    )


def changelog_to_snapshot(changes: DataFrame) -> DataFrame:
    """Return the product table after applying all ``changes`` in log order, not event-time order."""
    return get_active_products(get_latest_records(changes, "product_id"))


def diff_catalogs(scanned: DataFrame, current: DataFrame) -> DataFrame:
    """Return each product ``added``, ``removed`` or ``changed`` between two snapshots, with its changed fields."""
    old, new = col("old"), col("new")
    joined = scanned.select("product_id", product_struct().alias("old")).join(
        current.select("product_id", product_struct().alias("new")),
        "product_id",
        "full",
    )
    changed_fields = array_compact(
        array(
            *(
                when(~old[name].eqNullSafe(new[name]), name)
                for name in PRODUCT_ATTRIBUTES
            )
        )
    )
    return joined.where(~old.eqNullSafe(new)).select(
        "product_id",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("difference"),
        when(old.isNotNull() & new.isNotNull(), changed_fields).alias("changed_fields"),
        old["price"].alias("scanned_price"),
        new["price"].alias("current_price"),
    )


def deduplicate_changes_by_timestamp(changes: DataFrame) -> DataFrame:
    """Keep each product's latest change per millisecond. Tombstones have no timestamp and are dropped."""
    timestamped = changes.where(col("ts_ms").isNotNull()).select(
        "product_id", "ts_ms", "seq", "after_row"
    )
    return first_per_group(timestamped, ["product_id", "ts_ms"], [desc("seq")]).drop(
        "seq"
    )


def build_version_history(changes: DataFrame, hot_products: Sequence[str]) -> DataFrame:
    """Return every product version with its half-open validity interval. A delete leaves a gap.

    Changes for ``hot_products`` (see ``skew.find_hot_keys``) are split across tasks to mitigate skew.
    """

    def add_next_change_time(df: DataFrame, forward_fill: ForwardFillFn) -> DataFrame:
        return forward_fill(df, "product_id", [desc("ts_ms")], col("ts_ms"), "next_ms")

    intervals = apply_with_forward_fill(
        deduplicate_changes_by_timestamp(changes),
        "product_id",
        hot_products,
        add_next_change_time,
    )
    return intervals.where(col("after_row").isNotNull()).select(
        "product_id",
        timestamp_millis("ts_ms").alias("valid_from"),
        timestamp_millis("next_ms").alias("valid_to"),
        *product_attributes(),
    )
