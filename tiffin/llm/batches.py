"""Helpers for processing Arrow text batches as flat numpy arrays, in chunks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tiffin.functions.columns import ColumnOrName

# A batch is copied several times during transfer to the Python worker, all in off-heap memory.
BATCH_BYTES = 3 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Word-level processing allocates temporary arrays of up to 40 times the input text size.
CHUNK_BYTES = 1 << 20


class Ragged(NamedTuple):
    """A ragged array of variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list array without nulls."""
        return cls.of_lengths(
            np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build one row of bytes per value of an Arrow string or binary array without nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.bounds))

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights[value]`` over the values of each row."""
        return np.bincount(
            self.owners, weights[self.values], len(self.bounds) - 1
        ).astype(np.float64)

    def expand(self, lookup_table: "Ragged") -> "Ragged":
        """Replace each value with the row of ``lookup_table`` at that index, flattened within each row."""
        lengths = lookup_table.lengths[self.values]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        source_indices = np.repeat(
            lookup_table.bounds[self.values] - offsets[:-1], lengths
        ) + np.arange(offsets[-1])
        return type(self)(lookup_table.values[source_indices], offsets[self.bounds])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array with each row's raw bytes as one value."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``; an oversized item gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + limit,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def chunk_by_bytes(
    texts: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Split ``texts`` into ``(row_slice, chunk)`` pairs of about ``limit`` bytes, replacing nulls with empty strings."""
    for row_slice in slice_by_size(
        np.asarray(pc.binary_length(texts).fill_null(0)), limit
    ):
        yield row_slice, texts[row_slice].fill_null("")


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in chunks produced by ``chunk_by_bytes``."""

    def process_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in chunk_by_bytes(texts, limit)]
        )

    _limit_arrow_batch_bytes(SparkSession.active())
    return arrow_udf(process_chunks, result_type)(text)


def flat_map_texts(
    keyed_df: DataFrame,
    func: Callable[[pa.Array, pa.Array], Iterator[pa.RecordBatch]],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Flat-map ``func`` over a DataFrame of (key, text) rows, in chunks produced by ``chunk_by_bytes``."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in chunk_by_bytes(batch[1], limit):
                yield from func(batch[0][row_slice], texts)

    _limit_arrow_batch_bytes(keyed_df.sparkSession)
    return keyed_df.mapInArrow(process_chunks, schema)


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
