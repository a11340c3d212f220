"""Tests for the size limits on text batches passed to Python workers."""

import pyarrow as pa
import pyarrow.compute as pc

from tests.llm.corpus import documents
from tests.support import assert_rows_equal
from tiffin.llm.batches import BATCH_BYTES, BATCH_BYTES_CONF, flat_map_texts, map_texts

TEXT_BYTES = 100_000
NO_LIMIT = 1 << 40


def portion_sizes(texts: pa.Array) -> pa.Array:
    return pa.array([pc.sum(pc.binary_length(texts)).as_py()] * len(texts), pa.int64())


def measure_max_chunk_bytes(spark, limit: int) -> list[int]:
    """Return the largest chunk, in bytes, that ``map_texts`` and ``flat_map_texts`` each pass for a 12 MB partition."""
    docs = spark.range(120, numPartitions=1).selectExpr(
        "id", f"rpad(string(id), {TEXT_BYTES}, 'x') AS text"
    )
    mapped_df = docs.select(
        map_texts("text", portion_sizes, "long", limit).alias("size")
    )
    flat_mapped_df = flat_map_texts(
        docs,
        lambda _, chunk: [pa.record_batch({"size": portion_sizes(chunk)})],
        "size long",
        limit,
    )
    return [max(row.size for row in df.collect()) for df in (mapped_df, flat_mapped_df)]


def test_batches_and_chunks_respect_byte_limits(spark):
    assert all(
        abs(size - BATCH_BYTES) <= TEXT_BYTES
        for size in measure_max_chunk_bytes(spark, NO_LIMIT)
    )
    assert measure_max_chunk_bytes(spark, 3 * TEXT_BYTES) == [3 * TEXT_BYTES] * 2


def test_session_batch_limit_is_not_overridden(spark, settings):
    settings({BATCH_BYTES_CONF: "32m"})
    assert measure_max_chunk_bytes(spark, NO_LIMIT) == [120 * TEXT_BYTES] * 2


def test_chunking_keeps_keys_aligned_and_does_not_split_long_texts(spark):
    rows = [(1, "ba"), (None, "de"), (3, None), (4, "x" * 50), (5, ""), (1, "ba")]

    def passthrough(keys: pa.Array, texts: pa.Array) -> list[pa.RecordBatch]:
        return [pa.record_batch({"doc_id": keys, "text": texts})]

    result_df = flat_map_texts(
        documents(spark, rows), passthrough, "doc_id long, text string", 3
    )
    assert_rows_equal(result_df, [(doc_id, text or "") for doc_id, text in rows])
