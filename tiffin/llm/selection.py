"""Filter documents by id, avoiding a shuffle of their texts when the ids are few or dense enough to broadcast.

Ids are stored as a sparse bitmap, with one row per non-empty bucket of 64 consecutive ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, shiftright

from tiffin.workspace import materialize

# Limits the broadcast hash table to 32 MB. This many buckets cover any subset of 32 million consecutive ids.
MAX_BROADCAST_RUNS = 500_000


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``."""
    return _join_on_ids(docs, ids, "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is null or not in ``ids``."""
    return _join_on_ids(docs, ids, "left_anti")


def _join_on_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to a bitmap of ``ids``, broadcasting the bitmap if it is small enough.

    The bitmap is counted up front because adaptive query execution would only learn its size after shuffling the texts.
    """
    doc_id = col("doc_id").cast("long")
    bucket = shiftright(doc_id, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), doc_id.bitwiseAND(63).cast("int")
    )
    bitmap = materialize(
        ids.groupBy(bucket.alias("run")).agg(bit_or(bit_mask).alias("bits"))
    )
    build_side = broadcast(bitmap) if bitmap.count() <= MAX_BROADCAST_RUNS else bitmap
    return docs.join(
        build_side,
        (bucket == bitmap["run"]) & (bit_mask.bitwiseAND(bitmap["bits"]) != 0),
        how,
    )
