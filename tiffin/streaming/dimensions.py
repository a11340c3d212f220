"""Product and user changelogs, partitioned so that a micro-batch reads only the versions that may apply to it.

The latest change for each key is stored in the undated partition. Older changes are partitioned by
``superseded_at``, a time from which a later change is in effect. A lookup can therefore prune all partitions
before its earliest record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_millis, when

from tiffin.functions.times import from_millis
from tiffin.operators.skew import prefilter_by_keys, skew_join
from tiffin.sources.store import UNDATED_PARTITION, Batch, Table


def write_changes(
    changelog: Table,
    changes: DataFrame,
    key: str,
    order_by: Sequence[str],
    effective_from: Column,
    batch: Batch,
) -> None:
    """Write changes to ``changelog``. Each key's latest change by ``order_by`` takes effect at ``effective_from``."""
    columns = [name for name in changelog.schema.names if name != "superseded_at"]
    versions = changes.select(columns).union(
        changelog.read([UNDATED_PARTITION]).select(columns)
    )
    versions = versions.withColumn(
        "standing", struct(*order_by, effective_from.alias("since"))
    )
    latest_per_key = versions.groupBy(key).agg(F.max("standing").alias("newest"))
    superseded_at = when(col("standing") < col("newest"), col("newest.since"))
    changelog.replace(
        [UNDATED_PARTITION],
        skew_join(versions, latest_per_key, key).withColumn(
            "superseded_at", superseded_at
        ),
        batch,
    )


def get_candidate_changes(
    changelog: Table, records: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Return the stored changes that may be in effect for any of ``records``."""
    earliest_ms = records.agg(unix_millis(F.min(time_column))).first()[0]
    return prefilter_by_keys(
        changelog.read(
            []
            if earliest_ms is None
            else changelog.periods(start=from_millis(earliest_ms))
        ),
        records,
        key,
    )
