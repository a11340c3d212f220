"""Token ids and token counts for full texts, identical to the output of the tokenizer's own library.

Texts are split into segments at safe boundaries, where a word ends and whitespace or punctuation begins. Only
segments missing from the worker's cache are tokenized, in batches of similar byte size. The tokenizer's memory use
therefore does not grow with the longest text, and its runtime scales with the vocabulary more than the corpus.
"""

import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterable
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tiffin.llm.batches import BATCH_BYTES, Ragged, slice_by_size, map_texts

# Each distinct segment is looked up once per chunk, so larger chunks are faster.
TOKEN_CHUNK_BYTES = BATCH_BYTES
ENCODE_BYTES = 128 << 10
CACHE_BYTES = 96 << 20
_CACHE_ENTRY_OVERHEAD = 140
# Every character that at least one tokenizer treats as whitespace.
_WHITE_SPACE = [
    *filter(str.isspace, map(chr, range(0x3001))),
    *map(chr, (0x180E, 0x200B, 0xFEFF)),
]
# Maps each character that a text may be split before to the pattern that must precede it.
_BOUNDARIES = {" ": r"\S", "\n": r"\S", ".": "[A-Za-z]", ",": "[A-Za-z]"}
# Matches one UTF-8 encoded word of Latin-1 letters.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]+|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")
_LETTERS = "".join(
    letter for letter in map(chr, range(256)) if _PLAIN_WORD.fullmatch(letter.encode())
)
# The probe text pairs every word with every separator. An optimisation is enabled only if it changes no probe token.
_PROBE_WORDS = (
    "The",
    "ofThe",
    _LETTERS,
    "it's",
    "12",
    "?!",
    "e\N{COMBINING ACUTE ACCENT}",
    "語",
)
_PROBE_SEPARATORS = (
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    " \n ",
    "\t ",
    ". ",
    ",",
    "...",
    ".\n",
    " ",
)

EncodeFn = Callable[[list[bytes]], Iterable[list[int]]]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of recent text segments within a fixed memory budget."""

    def __init__(
        self, suffix: str, content: bytes, memo_bytes: int = CACHE_BYTES
    ) -> None:
        self._encode, self._probe = (
            _load_sentencepiece(content)
            if suffix == ".model"
            else _load_hf_tokenizer(content)
        )
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = self._room = memo_bytes
        self._is_boundary = np.array(
            [
                chr(byte) in _BOUNDARIES and self._may_cut(chr(byte))
                for byte in range(256)
            ]
        )
        self._is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
        self._ends_in_space = np.zeros((256, 256), bool)
        for *leading_bytes, last_byte in (space.encode() for space in _WHITE_SPACE):
            self._ends_in_space[
                leading_bytes[-1] if leading_bytes else slice(None), last_byte
            ] = True

    def ids(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        segments, token_ids = self._pieces(texts)
        return segments.expand(token_ids)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments, token_ids = self._pieces(texts)
        return segments.totals(token_ids.lengths).astype(np.int64)

    def _may_cut(self, separator: str) -> bool:
        segments = re.split(
            f"(?<={_BOUNDARIES[separator]})(?={re.escape(separator)})", self._probe
        )
        expected_ids, *segment_ids = self._encode(
            [text.encode() for text in (self._probe, *segments)]
        )
        return expected_ids == list(chain.from_iterable(segment_ids))

    def _pieces(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return each text as indices into the distinct segments, and the token ids of those segments."""
        data, offsets = Ragged.of_bytes(texts)
        candidates = np.flatnonzero(self._is_boundary[data[2:]]) + 2
        is_split = np.zeros(len(data) + 1, bool)
        follows_word = ~self._ends_in_space[data[candidates - 2], data[candidates - 1]]
        is_split[candidates] = np.where(
            data[candidates] <= ord(" "),
            follows_word,
            self._is_letter[data[candidates - 1]],
        )
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        dict_encoded = Ragged(data, split_points).to_bytes().dictionary_encode()
        packed = self._packed_ids(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        token_ids = Ragged.of_lengths(
            np.frombuffer(b"".join(packed), np.uint32), _lengths(packed) // 4
        )
        return (
            Ragged(
                np.asarray(dict_encoded.indices), np.searchsorted(split_points, offsets)
            ),
            token_ids,
        )

    def _packed_ids(self, segments: list[bytes]) -> list[bytes]:
        if self._room < 0:
            self._memo.clear()
            self._room = self._memo_bytes
        packed = list(map(self._memo.get, segments))
        miss_indices = [
            index for index, token_ids in enumerate(packed) if token_ids is None
        ]
        cache_misses = [segments[index] for index in miss_indices]
        for batch in slice_by_size(_lengths(cache_misses), ENCODE_BYTES):
            for index, segment, token_ids in zip(
                miss_indices[batch],
                cache_misses[batch],
                self._encode(cache_misses[batch]),
            ):
                packed[index] = self._memo[segment] = array("I", token_ids).tobytes()
                self._room -= len(segment) + 4 * len(token_ids) + _CACHE_ENTRY_OVERHEAD
        return packed


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | Path
) -> Callable[[], CachingEncoder]:
    """Broadcast the tokenizer file and return a function that gets the current worker's ``CachingEncoder``.

    Executors do not need access to the file.
    """
    path = Path(tokenizer_path)
    suffix = path.suffix
    broadcast_state = spark.sparkContext.broadcast({"content": path.read_bytes()})

    def get_encoder() -> CachingEncoder:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingEncoder(
                suffix, broadcast_state.value["content"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add ``n_tokens`` using a ``tokenizers`` JSON file or a ``sentencepiece`` model, without a shuffle.

    BOS, EOS and padding tokens are not counted, and texts are never truncated. Null and empty texts have 0 tokens;
    duplicate rows and rows without an id are counted like any other. Texts are tokenized unsplit if splitting
    between words would change the output. An existing ``n_tokens`` is overwritten, other columns are preserved, and
    empty input returns an empty result.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    counts = map_texts(
        "text",
        lambda texts: pa.array(get_encoder().counts(texts)),
        "long",
        TOKEN_CHUNK_BYTES,
    )
    return docs.withColumn("n_tokens", counts)


def _lengths(values: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, values), np.int64, len(values))


def _probe(special_tokens: Iterable[str]) -> str:
    return "".join(
        word + separator
        for word in (*_PROBE_WORDS, *special_tokens)
        for separator in _PROBE_SEPARATORS
    )


def _load_hf_tokenizer(content: bytes) -> tuple[EncodeFn, str]:
    from tokenizers import Tokenizer

    # Each task is allocated one core, but by default the library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe_text = _probe(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    fast_path = _build_word_fast_path(tokenizer, probe_text)

    def encode(segments: list[bytes]) -> Iterable[list[int]]:
        plain_mask = [
            bool(fast_path and _PLAIN_WORD.fullmatch(segment)) for segment in segments
        ]
        slow_path_texts = [
            segment.decode(errors="replace")
            for segment, is_plain in zip(segments, plain_mask)
            if not is_plain
        ]
        encoded = iter(
            tokenizer.encode_batch_fast(slow_path_texts, add_special_tokens=False)
        )
        return (
            fast_path(segment) if is_plain else next(encoded).ids
            for segment, is_plain in zip(segments, plain_mask)
        )

    return encode, probe_text


def _build_word_fast_path(
    tokenizer, probe_text: str
) -> Callable[[bytes], list[int]] | None:
    """Return a function that passes a plain word directly to a byte-level tokenizer's model.

    Normalisation and pre-tokenization take three quarters of the library's runtime, yet for a plain word they either
    do nothing or only lowercase it and strip the leading space. Returns None if neither variant reproduces the
    tokenizer's own ids for the plain words in ``probe_text``.
    """
    tokenize = tokenizer.model.tokenize
    spare_code_points = count(256)
    alphabet = "".join(
        c if c.isprintable() and c != " " else chr(next(spare_code_points))
        for c in map(chr, range(256))
    )

    def encode_verbatim(word: bytes) -> list[int]:
        return [
            token.id
            for token in tokenize(codecs.charmap_decode(word, "strict", alphabet)[0])
        ]

    def encode_lowercased(word: bytes) -> list[int]:
        return encode_verbatim(word.decode().lstrip().lower().encode())

    words = set(_PLAIN_WORD.findall(probe_text.encode()))
    expected_ids = [
        tokenizer.encode(word.decode(), add_special_tokens=False).ids for word in words
    ]
    return next(
        (
            fast_path
            for fast_path in (encode_verbatim, encode_lowercased)
            if list(map(fast_path, words)) == expected_ids
        ),
        None,
    )


def _load_sentencepiece(content: bytes) -> tuple[EncodeFn, str]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)

    def encode(segments: list[bytes]) -> Iterable[list[int]]:
        return processor.encode(
            [segment.decode(errors="replace") for segment in segments], num_threads=1
        )

    return encode, _probe(())
