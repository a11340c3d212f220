"""Detect benchmark passages in training documents using spaced seeds, tolerating word substitutions.

A document overlaps an item where 13 consecutive words of both match in all but at most two positions. Each mask
below hashes seven words and ignores the positions between them. Together they are lossless: for any two
mismatches among 13 words, some mask avoids both, so every overlap produces a seed hit.

Training seeds are prefiltered with a Bloom filter of the benchmark's seeds. The scan emits only the text segments
around the seeds that pass; these are joined with the benchmark on the seed and verified word by word along each
alignment. Segments on both sides are deduplicated before the join, so duplicates add nothing to its cost.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_remove,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    md5,
    sequence,
    shiftright,
    size,
    sort_array,
    to_json,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from tiffin.functions.columns import with_column_no_inline
from tiffin.llm.batches import Ragged, flat_map_texts
from tiffin.llm.selection import without_ids
from tiffin.llm.words import combine_hashes, hash_words, split_normalized_words
from tiffin.operators.skew import skew_join
from tiffin.workspace import materialize

MASKS = ("1111111", "1110100111", "11001110101")
WINDOW = 13
SUBSTITUTIONS = 2
MIN_ITEM_WORDS = 8

# The Bloom filter is capped at 32 MB. Saturating it slows the search but never loses matches.
_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (0, 18, 36)
_STRETCHES = "id long, start long, words array<long>, seeds array<struct<seed long, position long>>"


class _OverlapResult(NamedTuple):
    """Occurrences of each distinct document segment (``stretch``) and benchmark ``item``, and their overlaps."""

    in_docs: DataFrame
    in_benchmark: DataFrame
    overlaps: DataFrame


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per alignment at which a document overlaps an item (``item_id``, ``text``) of ``benchmark``.

    The columns are ``doc_id``, ``item_id``, ``doc_start`` and ``item_start`` (zero-based word offsets), the
    overlap's ``length`` in words and its ``matched_words``. Words are runs of letters and digits, compared
    case-insensitively. An item of 8 to 12 words must match exactly and in full; shorter, empty and null texts never
    match. Duplicate rows produce duplicate overlaps, and null ids are preserved. Texts are never truncated and
    other columns are not read. If either input is empty, so is the result.
    """
    in_docs, in_benchmark, overlaps = _search_overlaps(docs, benchmark)
    return skew_join(
        in_docs, skew_join(overlaps, in_benchmark, "item"), "stretch"
    ).select(
        "doc_id",
        "item_id",
        (col("start") + col("stretch_start")).alias("doc_start"),
        "item_start",
        "length",
        "matched_words",
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the maximum ``matched_words`` for each row of ``docs``.

    Rows with the same id get the same result. Rows with a null id cannot be told apart and are reported as clean.
    Documents with the same set of segments are deduplicated first, so the join with the matching items does not
    fan out for each duplicate.
    """
    in_docs, in_benchmark, overlaps = _search_overlaps(docs, benchmark)
    segment_set = sort_array(collect_set("stretch")).alias("stretches")
    profiles = in_docs.where(isnotnull("doc_id")).groupBy("doc_id").agg(segment_set)
    profiles = profiles.withColumn("profile", _digest("stretches"))
    profile_segments = profiles.select(
        "profile", explode("stretches").alias("stretch")
    ).distinct()
    profile_stats = (
        skew_join(
            profile_segments,
            skew_join(overlaps, in_benchmark.distinct(), "item"),
            "stretch",
        )
        .groupBy("profile", "item_id")
        .agg(F.max("matched_words").alias("matched"))
        .groupBy("profile")
        .agg(count("*").alias("items"), F.max("matched").alias("matched"))
    )
    doc_stats = skew_join(
        profiles.select("doc_id", "profile"), profile_stats, "profile"
    )
    return skew_join(docs.select("doc_id"), doc_stats, "doc_id", "left").select(
        "doc_id",
        isnotnull("items").alias("contaminated"),
        zeroifnull("items").alias("n_items"),
        zeroifnull("matched").alias("matched_words"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``contamination_report`` does not flag as contaminated."""
    in_docs, _, overlaps = _search_overlaps(docs, benchmark)
    contaminated = skew_join(
        in_docs, overlaps.select("stretch").distinct(), "stretch", "left_semi"
    )
    return without_ids(docs, contaminated)


def _search_overlaps(docs: DataFrame, benchmark: DataFrame) -> _OverlapResult:
    in_benchmark, items = _deduplicate_segments(
        _extract_segments(benchmark.select(col("item_id").cast("long"), "text"), None),
        "item",
    )
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items.select(inline("seeds")))
    )
    in_docs, segments = _deduplicate_segments(
        _extract_segments(docs.select(col("doc_id").cast("long"), "text"), bloom),
        "stretch",
    )

    item_seeds = items.select("item", inline("seeds")).withColumnRenamed(
        "position", "item_position"
    )
    alignments = (
        skew_join(segments.select("stretch", inline("seeds")), item_seeds, "seed")
        .groupBy(
            "stretch", "item", (col("position") - col("item_position")).alias("shift")
        )
        .agg(F.min("position").alias("first_hit"), F.max("position").alias("last_hit"))
    )
    slice_start = greatest(lit(0), "shift", col("first_hit") - WINDOW)
    candidates = skew_join(alignments, segments, "stretch").select(
        "stretch",
        "item",
        slice_start.alias("stretch_start"),
        (slice_start - col("shift")).alias("item_start"),
        _slice_array(
            "words", slice_start, col("last_hit") + WINDOW - slice_start
        ).alias("doc_words"),
    )
    return _OverlapResult(
        in_docs.select(col("id").alias("doc_id"), "start", "stretch"),
        in_benchmark.select(col("id").alias("item_id"), "item"),
        _verify_alignments(
            skew_join(candidates, items.select("item", "words"), "item")
        ),
    )


def _deduplicate_segments(
    segments: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    """Return all segments with a digest of their words in column ``name``, and the words and seeds per digest."""
    with_digest = materialize(segments.withColumn(name, _digest("words")))
    return with_digest, materialize(
        with_digest.select(name, "words", "seeds").distinct()
    )


def _digest(values: str) -> Column:
    """Hash a column to 128 bits; a 64-bit hash would collide across billions of segments."""
    return unhex(md5(to_json(values)))


def _extract_segments(texts: DataFrame, bloom) -> DataFrame:
    """Extract segments of hashed words around the seeds that pass ``bloom``, or whole texts if it is None."""

    def scan_batch(ids: pa.Array, text_batch: pa.Array) -> Iterator[pa.RecordBatch]:
        words = hash_words(*split_normalized_words(text_batch))
        seeds, positions = _compute_seeds(words, bloom and bloom.value)
        if len(seeds):
            yield _group_seeds_into_segments(ids, words, seeds, positions)

    return flat_map_texts(texts, scan_batch, _STRETCHES)


def _compute_seeds(
    words: Ragged, bloom: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seeds from all masks that pass ``bloom`` and their positions in the batch, sorted by position."""
    seeds_by_mask = []
    for mask in MASKS:
        seeds = combine_hashes(
            words.values, [offset for offset, bit in enumerate(mask) if bit == "1"]
        ).view(np.int64)
        positions = np.arange(len(seeds))
        for shift in _PROBE_SHIFTS if bloom is not None else ():
            bits = (seeds >> shift) & (8 * len(bloom) - 1)
            passed = np.flatnonzero(
                (bloom[bits >> 3] >> (bits.astype(np.uint8) & 7) & 1).view(bool)
            )
            seeds = seeds[passed]
            positions = positions[passed]
        in_bounds = (
            positions + len(mask)
            <= words.bounds[np.searchsorted(words.bounds, positions, "right")]
        )
        seeds_by_mask.append((seeds[in_bounds], positions[in_bounds]))
    seeds, positions = map(np.concatenate, zip(*seeds_by_mask))
    order = np.argsort(positions, kind="stable")
    return seeds[order], positions[order]


def _group_seeds_into_segments(
    ids: pa.Array, words: Ragged, seeds: np.ndarray, positions: np.ndarray
) -> pa.RecordBatch:
    """Group nearby seeds into segments that cover every window containing one of those seeds."""
    row_indices = np.searchsorted(words.bounds, positions, "right") - 1
    breaks = (
        np.flatnonzero((np.diff(row_indices) > 0) | (np.diff(positions) > 2 * WINDOW))
        + 1
    )
    group_offsets = np.concatenate([[0], breaks, [len(seeds)]])
    row_indices = row_indices[group_offsets[:-1]]
    starts = np.maximum(
        positions[group_offsets[:-1]] - WINDOW, words.bounds[row_indices]
    )
    ends = np.minimum(
        positions[group_offsets[1:] - 1] + WINDOW, words.bounds[row_indices + 1]
    )
    segment_words = np.concatenate(
        [words.values[start:end] for start, end in zip(starts, ends)]
    ).view(np.int64)
    seed_structs = pa.StructArray.from_arrays(
        [seeds, positions - np.repeat(starts, np.diff(group_offsets))],
        ["seed", "position"],
    )
    return pa.record_batch(
        {
            "id": ids.take(row_indices),
            "start": starts - words.bounds[row_indices],
            "words": Ragged.of_lengths(segment_words, ends - starts).to_lists(),
            "seeds": pa.ListArray.from_arrays(
                pa.array(group_offsets, pa.int32()), seed_structs
            ),
        }
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    num_bits = min(
        _MAX_FILTER_BITS, 1 << (64 + _FILTER_BITS_PER_SEED * seeds.count()).bit_length()
    )
    probes = (
        shiftright("seed", shift).bitwiseAND(num_bits - 1) for shift in _PROBE_SHIFTS
    )
    nonzero_words = (
        seeds.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[np.asarray(nonzero_words["word"])] = np.asarray(nonzero_words["bits"])
    return bitset.view(np.uint8)


def _verify_alignments(candidates: DataFrame) -> DataFrame:
    """Keep alignments with at least one matching window; the overlap spans the first such window to the last."""
    width = least(lit(WINDOW), size("words"))
    min_matches = when(width == WINDOW, WINDOW - SUBSTITUTIONS).otherwise(
        greatest(width, lit(MIN_ITEM_WORDS))
    )
    item_words = _slice_array("words", col("item_start"), size("doc_words"))
    match_flags = array_compact(
        zip_with(
            "doc_words",
            item_words,
            lambda doc_word, item_word: (doc_word == item_word).cast("int"),
        )
    )
    candidates = with_column_no_inline(candidates, "same", match_flags).where(
        size("same") >= width
    )
    match_starts = F.filter(
        sequence(lit(0), size("same") - width),
        lambda start: _count_matches(start, width) >= min_matches,
    )
    overlap_start = array_min("agreeing")
    length = array_max("agreeing") + width - overlap_start
    return (
        with_column_no_inline(candidates, "agreeing", match_starts)
        .where(size("agreeing") > 0)
        .select(
            "stretch",
            "item",
            (col("stretch_start") + overlap_start).alias("stretch_start"),
            (col("item_start") + overlap_start).alias("item_start"),
            length.alias("length"),
            _count_matches(overlap_start, length).alias("matched_words"),
        )
    )


def _count_matches(start: Column, length: Column) -> Column:
    return size(array_remove(_slice_array("same", start, length), 0))


def _slice_array(values: str, start: Column, length: Column) -> Column:
    return F.slice(values, (start + 1).cast("int"), length.cast("int"))
