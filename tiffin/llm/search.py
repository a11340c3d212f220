"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and the corpus into shards, both of bounded size. Each task multiplies one
block by one shard, tile by tile, and keeps k scores per query. The partial results of each query are then merged by
tree aggregation, so no step holds more than ``fan_in`` of them, and nothing is broadcast.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tiffin.functions.columns import ColumnOrName
from tiffin.llm.batches import Ragged
from tiffin.operators.skew import repartition_across_cluster
from tiffin.workspace import materialize

# Number of vector components per block or shard (8 MB), and number of scores per tile.
PART_COMPONENTS = 1 << 20
TILE_SCORES = 1 << 21
FAN_IN = 32
_MAX_PART_ROWS = 8192
_LARGEST_LONG = 2**63 - 1


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null or non-finite."""
    return when(
        _is_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own: bool = True,
    part_rows: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. ``skip_own`` excludes the corpus row with the query's own id.
    Ties are broken by the smaller id. Integer vectors produce exact integer scores, which saturate at the range of
    a long; other vectors produce doubles. Rows with a null id, a null vector or a null or non-finite component are
    ignored. Duplicate ids are deduplicated, keeping the greatest vector. Shorter vectors are zero-padded.
    Other columns are not read, and the result is empty if either input is empty.
    ``part_rows`` sets the number of rows per block or shard; by default it is derived from the dimension.
    """
    component_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    )
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in component_types)
        else "double"
    )
    queries, num_blocks = _partition_vectors(queries, score_type, "block", part_rows)
    corpus, num_shards = _partition_vectors(corpus, score_type, "shard", part_rows)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _compute_local_top_k(block, shard, k, skip_own)

    candidates = (
        _replicate_and_group(queries, "shard", num_shards)
        .cogroup(_replicate_and_group(corpus, "block", num_blocks))
        .applyInArrow(
            search_shard,
            f"query_id long, shard long, top array<struct<loss {score_type}, vec_id long>>",
        )
    )
    while num_shards > 1:
        merged = F.slice(sort_array(flatten(collect_list("top"))), 1, k)
        candidates = candidates.groupBy(
            "query_id", floor(col("shard") / fan_in).alias("shard")
        ).agg(merged.alias("top"))
        num_shards = -(-num_shards // fan_in)
    return candidates.select(
        "query_id", posexplode("top").alias("place", "hit")
    ).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "hit.vec_id",
        (0 - col("hit.loss")).alias("score"),
    )


def _is_finite(vector: ColumnOrName) -> Column:
    return forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )


def _partition_vectors(
    df: DataFrame, component_type: str, part: str, part_rows: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with their partition id in column ``part``, and the partition count."""
    valid_df = df.where(isnotnull("vec_id") & _is_finite("embedding"))
    max_vector = F.max(col("embedding").cast(f"array<{component_type}>"))
    vectors = materialize(
        valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
            max_vector.alias("embedding")
        )
    )
    num_vectors, dimension = vectors.agg(count("*"), F.max(size("embedding"))).first()
    part_rows = part_rows or min(
        _MAX_PART_ROWS, max(1, PART_COMPONENTS // (dimension or 1))
    )
    num_partitions = max(1, -(-num_vectors // part_rows))
    return (
        vectors.withColumn(part, pmod(xxhash64("vec_id"), lit(num_partitions))),
        num_partitions,
    )


def _replicate_and_group(vectors: DataFrame, replica_col: str, num_replicas: int):
    replicated = vectors.withColumn(
        replica_col, explode(sequence(lit(0).cast("long"), lit(num_replicas - 1)))
    )
    return repartition_across_cluster(replicated, "block", "shard").groupBy(
        "block", "shard"
    )


def _compute_local_top_k(
    block: pa.Table, shard: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    """Return the top ``k`` rows of ``shard`` for each query in ``block``, as ascending (negated score, id) pairs."""
    shard = shard.sort_by("vec_id")
    query_ids = np.asarray(block["vec_id"])
    corpus_ids = np.asarray(shard["vec_id"])
    left = _to_matrix(block["embedding"])
    right = _to_matrix(shard["embedding"])
    dimension = min(left.shape[1], right.shape[1])
    score_type = left.dtype
    compute_dtype = _select_exact_dtype(left, right, dimension)
    left = left[:, :dimension].astype(compute_dtype)
    right = right[:, :dimension].T.astype(compute_dtype)

    query_indices = [np.empty(0, np.int64)]
    losses = [np.empty(0, score_type)]
    neighbour_ids = [np.empty(0, np.int64)]
    tile_rows = max(1, TILE_SCORES // max(1, len(corpus_ids)))
    for tile_start in range(0, len(query_ids) if len(corpus_ids) else 0, tile_rows):
        scores = left[tile_start : tile_start + tile_rows] @ right
        if compute_dtype is object:
            scores = np.clip(scores, -_LARGEST_LONG, _LARGEST_LONG).astype(np.int64)
        cutoff_index = max(0, len(corpus_ids) - k - 1)
        rows, columns = np.nonzero(
            scores >= np.partition(scores, cutoff_index)[:, cutoff_index, None]
        )
        if skip_own:
            not_self = query_ids[tile_start + rows] != corpus_ids[columns]
            rows, columns = rows[not_self], columns[not_self]
        loss = -scores[rows, columns].astype(score_type)
        top_indices = np.lexsort((columns, loss, rows))[
            np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        ]
        query_indices.append(tile_start + rows[top_indices])
        losses.append(loss[top_indices])
        neighbour_ids.append(corpus_ids[columns[top_indices]])

    offsets = np.searchsorted(
        np.concatenate(query_indices), np.arange(len(query_ids) + 1)
    )
    hits = pa.StructArray.from_arrays(
        [np.concatenate(losses), np.concatenate(neighbour_ids)], ["loss", "vec_id"]
    )
    top_hits = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), hits)
    return pa.table(
        {"query_id": block["vec_id"], "shard": block["shard"], "top": top_hits}
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    rows = Ragged.of_lists(vectors.combine_chunks())
    value_mask = np.arange(rows.lengths.max(initial=0)) < rows.lengths[:, None]
    matrix = np.zeros(value_mask.shape, rows.values.dtype)
    matrix[value_mask] = rows.values
    return matrix


def _select_exact_dtype(left: np.ndarray, right: np.ndarray, dimension: int) -> type:
    """Return the fastest dtype that represents every partial sum of integer products exactly."""
    if left.dtype.kind == "f":
        return np.float64
    upper_bound = (
        dimension
        * np.abs(left.astype(float)).max(initial=0)
        * np.abs(right.astype(float)).max(initial=0)
    )
    return (
        np.float32
        if upper_bound < 2**24
        else np.float64 if upper_bound < 2**53 else object
    )
