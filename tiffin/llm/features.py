"""Sparse binary text features, and size-bounded sampling of labelled documents for training classifiers."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, size, xxhash64

from tiffin.llm.batches import Ragged, map_texts
from tiffin.llm.words import (
    hash_words,
    hash_ngrams,
    split_normalized_words,
    sorted_unique,
    split_words,
)
from tiffin.workspace import materialize

FEATURE_BITS = 21
FEATURES = 1 << FEATURE_BITS
# Cap on non-zero feature entries in a training sample (64 MB), regardless of text length.
MAX_SAMPLE_ENTRIES = 16_000_000
STEM_LENGTHS = (3, 5, 7)

Featurizer = Callable[[pa.Array], Sequence[Ragged]]

_DITTO = np.uint64(1)
_UPPER_HALF = np.uint64(1 << 63)
# Character class of each UTF-8 byte: A for uppercase, 9 for digits, a for other letters; other ASCII maps to itself.
_BYTE_CLASSES = np.array(
    [
        ord("A" if c.isupper() else "9" if c.isdigit() else "a" if c.isalpha() else c)
        for c in map(chr, range(128))
    ]
    + [ord("a")] * 128,
    np.uint8,
)


def style_ngrams(texts: pa.Array) -> list[Ragged]:
    """Hash unnormalized word 1- and 2-grams, and 1- to 4-grams of word shapes.

    A shape reduces "Hello," to "Aa,", and an immediately repeated word to a repeat marker. Shapes let the model
    generalize patterns of capitalization, symbols and repetition to unseen words. Words use the lower half of the
    feature index space, and shapes the upper half.
    """
    vocabulary, token_ids = split_words(texts)
    words, shapes = hash_words(vocabulary, token_ids), hash_words(
        *_remap_vocabulary(_word_shapes(vocabulary), token_ids)
    )
    is_repeat = np.concatenate(
        [[False], words.values[1:] == words.values[:-1], [False]]
    )
    is_repeat[words.bounds] = False
    shapes = Ragged(
        np.where(is_repeat[: len(words.values)], _DITTO, shapes.values), words.bounds
    )
    word_ngrams = (
        Ragged(hashes & ~_UPPER_HALF, bounds)
        for hashes, bounds in (hash_ngrams(words, n) for n in (1, 2))
    )
    shape_ngrams = (
        Ragged(hashes | _UPPER_HALF, bounds)
        for hashes, bounds in (hash_ngrams(shapes, n) for n in (1, 2, 3, 4))
    )
    return [*word_ngrams, *shape_ngrams]


def words_and_stems(texts: pa.Array) -> list[Ragged]:
    """Hash words with case and punctuation removed, plus their prefixes as stems shared by inflected forms."""
    vocabulary, token_ids = split_normalized_words(texts)
    stems = (
        _remap_vocabulary(pc.utf8_slice_codeunits(vocabulary, 0, length), token_ids)
        for length in STEM_LENGTHS
    )
    return [
        hash_words(vocabulary, token_ids),
        *(hash_ngrams(hash_words(*encoded), 1) for encoded in stems),
    ]


def build_binary_features(
    hash_groups: Sequence[Ragged], feature_mask: np.ndarray | None = None
) -> Ragged:
    """Convert groups of hashes to each text's distinct feature indices, optionally filtered by ``feature_mask``."""
    keys = []
    for hashes, bounds in hash_groups:
        features = Ragged(
            (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64), bounds
        )
        if feature_mask is not None:
            features = features.where(feature_mask[features.values])
        keys.append(features.owners << FEATURE_BITS | features.values)
    keys = sorted_unique(np.concatenate(keys))
    bounds = np.searchsorted(
        keys, np.arange(len(hash_groups[0].bounds)) << FEATURE_BITS
    )
    return Ragged((keys & (FEATURES - 1)).astype(np.int32), bounds)


def document_frequencies(features: Ragged, row_mask: np.ndarray) -> np.ndarray:
    """Count how many of the rows selected by ``row_mask`` contain each feature."""
    counts = np.zeros(FEATURES, np.int32)
    for row, is_selected in zip(features.rows(), row_mask):
        if is_selected:
            counts[row] += 1
    return counts


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, featurize: Featurizer, max_rows: int
) -> tuple[Ragged, np.ndarray]:
    """Collect the features and labels of up to ``max_rows`` documents, capped at ``MAX_SAMPLE_ENTRIES`` entries.

    Documents are sampled by a hash of their id, so the sample does not depend on row order. Only the sampled
    labels are broadcast, and no text is shuffled. Null labels are ignored. Rows are deduplicated by text and
    label so that a heavily duplicated document does not dominate the model.
    """
    valid_labels = labels.select(
        "doc_id", col(label).cast("int").alias("label")
    ).dropna()
    sampled_labels = (
        valid_labels.withColumn("draw", xxhash64("doc_id", "label"))
        .orderBy("draw")
        .limit(max_rows)
    )
    features = map_texts(
        "text",
        lambda texts: build_binary_features(featurize(texts)).to_lists(),
        "array<int>",
    )
    sample = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            xxhash64("text", "label").alias("content"),
            "label",
            features.alias("features"),
        )
        .dropDuplicates(["content"])
    )
    sizes = (
        sample.select("content", size("features").alias("size"))
        .orderBy("content")
        .limit(max_rows)
        .toArrow()
    )
    selected_hashes = np.asarray(sizes["content"])[
        np.cumsum(sizes["size"]) <= MAX_SAMPLE_ENTRIES
    ]
    if not len(selected_hashes):
        return Ragged.of_lengths(
            np.empty(0, np.int32), np.empty(0, np.int64)
        ), np.empty(0, np.int32)
    table = (
        sample.where(col("content") <= int(selected_hashes[-1]))
        .orderBy("content")
        .toArrow()
    )
    return Ragged.of_lists(table["features"]), np.array(table["label"])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _word_shapes(vocabulary: pa.Array) -> pa.Array:
    data, bounds = Ragged.of_bytes(vocabulary)
    classes = _BYTE_CLASSES[data]
    is_run_start = np.concatenate([[True], classes[1:] != classes[:-1], [True]])
    is_run_start[bounds] = True
    return Ragged(classes, bounds).where(is_run_start[: len(classes)]).to_bytes()


def _remap_vocabulary(
    new_forms: pa.Array, token_ids: Ragged
) -> tuple[pa.Array, Ragged]:
    """Given a new form for each vocabulary entry, return the distinct forms and the token ids remapped to them."""
    encoded = new_forms.dictionary_encode()
    return encoded.dictionary, Ragged(
        np.asarray(encoded.indices)[token_ids.values], token_ids.bounds
    )
