"""Latest-record and top-k selection. Each operator reduces groups map-side before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from tiffin.functions.columns import ColumnOrName


def get_latest_records(rows: DataFrame, *key: str, by: str = "seq") -> DataFrame:
    """Return the row with the highest ``by`` for each key. ``by`` must be unique within a key.

    Aggregating each column separately lets Spark prune unused columns and use hash aggregation without a sort.
    """
    return rows.groupBy(*key).agg(
        *(max_by(name, by).alias(name) for name in rows.columns if name not in key)
    )


def newest_row(
    rows: DataFrame,
    key: Sequence[str],
    recency: Sequence[str],
    added_up: Sequence[str] = (),
) -> DataFrame:
    """Return the full row with the highest ``recency`` per key, summing ``added_up`` columns over the key's rows.

    This is the merge rule for upsert tables: it can be applied incrementally, to rows arriving in any order.
    """
    overwrite_cols = [name for name in rows.columns if name not in (*key, *added_up)]
    latest = max_by(struct(*overwrite_cols), struct(*recency)).alias("newest")
    return (
        rows.groupBy(*key)
        .agg(latest, *(F.sum(name).alias(name) for name in added_up))
        .select(*key, "newest.*", *added_up)
    )


def first_per_group(
    rows: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``."""
    return get_top_k_per_group(rows, key, order, 1).drop("place")


def get_top_k_per_group(
    rows: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows for each key by ``order``, with a 1-based rank in ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the limit
    before the shuffle too, so each task shuffles at most ``k`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= k)


def top(rows: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``, with a 1-based rank in ``place``. The window runs after the limit."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )
