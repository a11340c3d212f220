"""Document shingling, MinHash signatures, and candidate pair generation with an LSH forest.

Each tree of the forest is one sort order of all signatures. Its label consists of four 16-bit values specific to
that tree, the ``root``, followed by a ``tail`` of eight more 8-bit values. Documents that share a root form a
bucket. Two sets with a Jaccard similarity of 0.75 share a bucket in at least one of the 32 trees with probability
1 - 5e-6.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from tiffin.llm.batches import Ragged, map_texts
from tiffin.llm.words import combine_hashes, hash_words, sorted_unique, split_words

NUM_TREES = 32
ROOT_DEPTH = 4
TAIL_DEPTH = 8
# In buckets of up to this many documents, all pairs are candidates. Larger buckets are marked as crowded.
LEAF_SIZE = 6

_MULTIPLIERS = np.array(
    [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(NUM_TREES * ROOT_DEPTH)],
    np.uint32,
).reshape(-1, 1)
_SHINGLE_BATCH_SIZE = 2048
_LABELS_SCHEMA = "root long, tail long, id long, size long"
_NEIGHBOURS_SCHEMA = "a long, b long, depth int, crowded boolean"


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct word shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words forms a single shingle.
    """
    words = hash_words(*split_words(pc.ascii_lower(texts)))
    ngrams = Ragged(combine_hashes(words.values, range(shingle_size)), words.bounds)
    for doc_words, doc_ngrams in zip(words.rows(), ngrams.rows()):
        if len(doc_words) >= shingle_size:
            yield sorted_unique(doc_ngrams[: len(doc_words) - shingle_size + 1])
        else:
            yield combine_hashes(doc_words, range(shingle_size))[:1]


def shingles(shingle_size: int) -> Column:
    """Compute the shingle set of column ``text``."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, shingle_size))
        return Ragged.of_lengths(
            np.concatenate(sets).view(np.int64), list(map(len, sets))
        ).to_lists()

    return map_texts("text", shingle_batch, "array<long>")


def minhash_sketch(shingle_size: int) -> Column:
    """Compute the ``size``, 128-bit ``fingerprint`` and MinHash ``signature`` of the shingle set of column ``text``."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, shingle_size))
        minima = np.full((len(sets), len(_MULTIPLIERS)), 2**32 - 1, np.uint32)
        for doc_minima, doc_shingles in zip(minima, sets):
            for start in range(0, len(doc_shingles), _SHINGLE_BATCH_SIZE):
                permuted = _MULTIPLIERS * doc_shingles[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                np.minimum(doc_minima, permuted.min(axis=1), out=doc_minima)
        # Minima are biased towards small values; multiplying again spreads them over the 16 bits that are kept.
        signatures = ((minima * _MULTIPLIERS.T) >> 16).astype("<u2")
        fields = {
            "size": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "signature": pa.array(
                [signature.tobytes() for signature in signatures], pa.binary()
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return map_texts(
        "text", sketch_batch, "size long, fingerprint binary, signature binary"
    )


def find_lsh_neighbours(
    sketches: DataFrame, threshold_pct: int, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Find candidate pairs ``a`` > ``b`` among rows of ``doc_id``, ``size`` and ``signature``.

    ``depth`` is the length of a pair's common prefix, and the required depth adapts to the bucket size. In a small
    bucket, all pairs are candidates. In an oversized bucket, a document is paired only with the two adjacent to it
    in sort order, which share the longest prefixes with it; such rows are marked ``crowded``, and each member also
    gets a row with a null ``b``. Pairs whose set sizes rule out a similarity of ``threshold_pct`` percent are pruned.

    The labels are range-partitioned into equal-sized partitions, so a large bucket is spread over many tasks. A
    bucket at a partition boundary may continue in another task, and is therefore treated as crowded.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.empty((4, 0), np.int64)
        is_partial = True
        for batch in batches:
            labels = np.hstack(
                [pending, np.array([np.asarray(column) for column in batch.columns])]
            )
            last_bucket_start = int(np.searchsorted(labels[0], labels[0, -1]))
            if last_bucket_start:
                yield _find_batch_neighbours(
                    labels[:, :last_bucket_start], is_partial, threshold_pct, leaf_size
                )
            pending = labels[:, last_bucket_start:]
            is_partial = is_partial and not last_bucket_start
            if pending.shape[1] > leaf_size:
                yield _find_batch_neighbours(pending, True, threshold_pct, leaf_size)
                pending, is_partial = pending[:, -1:], True
        if pending.size:
            yield _find_batch_neighbours(pending, True, threshold_pct, leaf_size)

    labels = sketches.select("doc_id", "size", "signature").mapInArrow(
        _compute_tree_labels, _LABELS_SCHEMA
    )
    sort_keys = ("root", "tail", "id")
    return (
        labels.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(scan_partition, _NEIGHBOURS_SCHEMA)
    )


def _compute_tree_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per document and tree. Roots of different trees do not collide, so one sort serves all trees."""
    tail_indices = (
        ROOT_DEPTH * np.arange(1, NUM_TREES + 1)[:, None] + np.arange(TAIL_DEPTH)
    ) % (NUM_TREES * ROOT_DEPTH)
    for batch in batches:
        signatures = (
            Ragged.of_bytes(batch["signature"])
            .values.view("<u2")
            .reshape(batch.num_rows, -1)
        )
        yield pa.record_batch(
            {
                "root": signatures.ravel().view(np.int64),
                "tail": signatures[:, tail_indices]
                .astype(np.uint8)
                .ravel()
                .view(">i8")
                .astype(np.int64),
                "id": np.repeat(batch["doc_id"], NUM_TREES),
                "size": np.repeat(batch["size"], NUM_TREES),
            }
        )


def _find_batch_neighbours(
    labels: np.ndarray, first_is_partial: bool, threshold_pct: int, leaf_size: int
) -> pa.RecordBatch:
    """Find the candidate pairs in a sorted batch of (root, tail, id, size) labels."""
    roots, tails, ids, sizes = labels
    bucket_ids = np.concatenate([[0], np.cumsum(roots[1:] != roots[:-1])])
    is_crowded = (np.bincount(bucket_ids) > leaf_size)[
        bucket_ids
    ] | first_is_partial & (bucket_ids == 0)
    left, right = [], []
    for distance in range(1, max(2, leaf_size)):
        pair_starts = np.flatnonzero(
            (roots[distance:] == roots[:-distance])
            & ((distance == 1) | ~is_crowded[distance:])
        )
        left.append(pair_starts)
        right.append(pair_starts + distance)
    left = np.concatenate(left)
    right = np.concatenate(right)
    passes_size_filter = 100 * np.minimum(
        sizes[left], sizes[right]
    ) >= threshold_pct * np.maximum(sizes[left], sizes[right])
    left = left[passes_size_filter]
    right = right[passes_size_filter]
    crowded_ids = ids[is_crowded]
    tail_matches = (tails[left] ^ tails[right]).astype(">i8").view(np.uint8).reshape(
        -1, TAIL_DEPTH
    ) == 0
    depths = ROOT_DEPTH + np.cumprod(tail_matches, axis=1).sum(axis=1)
    is_member_row = np.arange(len(left) + len(crowded_ids)) >= len(left)
    return pa.record_batch(
        {
            "a": np.concatenate([np.maximum(ids[left], ids[right]), crowded_ids]),
            "b": pa.array(
                np.concatenate([np.minimum(ids[left], ids[right]), crowded_ids]),
                mask=is_member_row,
            ),
            "depth": np.concatenate([depths, np.zeros(len(crowded_ids))]).astype(
                np.int32
            ),
            "crowded": np.concatenate(
                [is_crowded[left], np.ones(len(crowded_ids), bool)]
            ),
        }
    )
