"""Split batches of texts into words and word n-grams, represented as 64-bit hashes.

Words are dictionary-encoded, so expensive operations run only once per distinct word in a batch.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tiffin.llm.batches import Ragged

_NON_WORD_PATTERN = r"[^\p{L}\p{N}\p{M}]+"
# Scripts written without spaces between words; each character is treated as one word.
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
# The 64-bit golden ratio constant, an odd multiplier with well-distributed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split texts on ASCII whitespace, and return the vocabulary and each text as indices into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    dict_encoded = pc.list_flatten(word_lists).dictionary_encode()
    words = Ragged.of_lengths(
        np.asarray(dict_encoded.indices), np.asarray(pc.list_value_length(word_lists))
    )
    return dict_encoded.dictionary, words.where(
        words.values != dict_encoded.dictionary.index("").as_py()
    )


def split_normalized_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Like ``split_words``, but extract alphanumeric words, ignoring case, Unicode form and punctuation."""
    raw_vocabulary, raw_words = split_words(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(raw_vocabulary, "NFKD"))
    space_delimited = pc.replace_substring_regex(
        pc.replace_substring_regex(normalized, _NON_WORD_PATTERN, " "),
        _UNSPACED_SCRIPT_PATTERN,
        r" \1 ",
    )
    vocabulary, raw_to_normalized = split_words(space_delimited)
    return vocabulary, raw_words.expand(raw_to_normalized)


def hash_words(vocabulary: pa.Array, words: Ragged) -> Ragged:
    """Replace each index into ``vocabulary`` with the hash of that entry."""
    entries = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
    )
    return Ragged(hashes[words.values], words.bounds)


def combine_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """For each position, combine the hashes at ``offsets`` from it into one hash, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(offsets[-1], np.uint64)])
    result = np.full(len(hashes), sum(1 << offset for offset in offsets), np.uint64)
    for offset in offsets:
        result ^= padded[offset : offset + len(hashes)]
        result *= _HASH_MULTIPLIER
    return result ^ (result >> np.uint64(32))


def ngram_start_mask(words: Ragged, ngram_size: int) -> np.ndarray:
    """Return a mask of the positions where an n-gram of ``ngram_size`` words can start without crossing texts."""
    return np.repeat(words.bounds[1:] - ngram_size, words.lengths) >= np.arange(
        len(words.values)
    )


def hash_ngrams(word_hashes: Ragged, ngram_size: int) -> Ragged:
    """Return the hashes of all n-grams of ``ngram_size`` words in each text."""
    return Ragged(
        combine_hashes(word_hashes.values, range(ngram_size)), word_hashes.bounds
    ).where(ngram_start_mask(word_hashes, ngram_size))


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is several times faster than hash-based ``np.unique``."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
