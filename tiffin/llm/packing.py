"""Pack tokenized documents into fixed-length sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, into full-window chunks and a remainder. Chunks are
hash-partitioned into shards, so every shard has the same length distribution and packs about as efficiently as
the whole corpus would. Spark sorts each shard by decreasing length, and a task assigns its chunks in one pass.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    shiftleft,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from tiffin.functions.columns import collect_in_order, make_struct
from tiffin.llm.batches import Ragged, flat_map_texts
from tiffin.llm.tokens import TOKEN_CHUNK_BYTES, broadcast_encoder
from tiffin.operators.skew import repartition_across_cluster

CONTEXT_LENGTH = 1024
DOCS_PER_SHARD = 10_000
_SEQUENCE_BITS = 32
_CHUNKS_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class WindowSegmentTree:
    """Segment tree that indexes one shard's windows by remaining capacity."""

    def __init__(self, window: int) -> None:
        self._window = window
        self._opened = 0
        self._leaves = 1 << window.bit_length()
        # Each node stores the maximum remaining capacity in its subtree; leaf c represents capacity c.
        self._largest = [0] * (2 * self._leaves)
        self._with_capacity: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit window, opening a new one if needed; return the window index and offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {self._window}"
            )
        if self._largest[1] >= length:
            capacity = self._tightest(length)
            window_index = self._with_capacity[capacity].pop()
            self._refresh(capacity)
        else:
            capacity = self._window
            window_index = self._opened
            self._opened += 1
        if capacity > length:
            self._with_capacity.setdefault(capacity - length, []).append(window_index)
            self._refresh(capacity - length)
        return window_index, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._with_capacity[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def pack_documents(
    docs: DataFrame,
    tokenizer: str | Path,
    window: int = CONTEXT_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Chunk documents with ``tokenize_and_chunk`` and pack the chunks with ``assign_chunks_to_sequences``.

    A null or empty text produces one chunk, and texts are never truncated. Duplicate rows and rows with a null id
    are packed normally; ties go to the smaller id. Other columns are ignored, and empty input produces empty output.
    """
    return assign_chunks_to_sequences(
        tokenize_and_chunk(docs, tokenizer, window, eos_id),
        compute_shard_count(docs),
        window,
    )


def compute_shard_count(docs: DataFrame, docs_per_shard: int = DOCS_PER_SHARD) -> int:
    """Return the number of shards needed for about ``docs_per_shard`` documents each."""
    return max(1, -(-docs.count() // docs_per_shard))


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: str | Path,
    window: int = CONTEXT_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the token ids into full-window chunks and a remainder.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text produces one chunk containing only ``eos_id``.
    Duplicate rows and rows with a null id are treated as ordinary documents.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def chunk_batch(doc_ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        tokens = encoder().ids(texts)
        token_ids = np.insert(tokens.values, tokens.bounds[1:], eos_id).astype("<u4")
        doc_lengths = tokens.lengths + 1
        chunk_counts = -(-doc_lengths // window)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
        starts = window * (
            np.arange(len(doc_indices))
            - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
        )
        lengths = np.minimum(window, doc_lengths[doc_indices] - starts)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": Ragged.of_lengths(token_ids, lengths)
                .to_bytes()
                .cast(pa.binary()),
            }
        )

    return flat_map_texts(
        docs.select(col("doc_id").cast("long"), "text"),
        chunk_batch,
        _CHUNKS_SCHEMA,
        TOKEN_CHUNK_BYTES,
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, shards: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``start`` and a ``length`` of 1 to ``window``.

    Chunks in a sequence are contiguous from offset 0. Among chunks of equal length, the smaller ``doc_id`` is
    assigned first, so the result depends on ``shards`` but not on the cluster or the input order. Sequence ids
    are unique but not consecutive. All other columns are carried through the single shuffle.
    """
    chunks = chunks.drop("sequence_id", "offset")
    schema = (
        StructType(list(chunks.schema))
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_base_id, tree = None, None
        for batch in batches:
            base_ids = np.asarray(batch["sequence_id"])
            assignments = []
            for base_id, length in zip(
                base_ids.tolist(), np.asarray(batch["length"]).tolist()
            ):
                if base_id != current_base_id:
                    current_base_id = base_id
                    tree = WindowSegmentTree(window)
                assignments.append(tree.place(length))
            window_indices, offsets = np.array(assignments, np.int64).T
            batch = batch.set_column(
                batch.num_columns - 1,
                "sequence_id",
                pa.array(base_ids + window_indices),
            )
            yield batch.append_column("offset", pa.array(offsets))

    # Until a chunk is assigned, its sequence_id holds the base (first) sequence id of its shard.
    shard = pmod(xxhash64("doc_id", "start", "length"), lit(shards))
    sharded = repartition_across_cluster(
        chunks.withColumn("sequence_id", shiftleft(shard, _SEQUENCE_BITS)),
        "sequence_id",
    )
    return sharded.sortWithinPartitions(
        "sequence_id", desc("length"), "doc_id", "start"
    ).mapInArrow(pack_partition, schema)


def assemble_sequences(
    assigned_chunks: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``ids`` padded to ``window``, ``n_tokens`` and ``pieces``."""
    concatenated_ids = aggregate(
        collect_in_order("offset", col("ids")),
        lit(b""),
        lambda acc, ids: concat(acc, ids),
    )
    return assigned_chunks.groupBy("sequence_id").agg(
        rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        F.sum("length").alias("n_tokens"),
        collect_in_order(
            "offset", make_struct(doc_id="doc_id", start="start", length="length")
        ).alias("pieces"),
    )
