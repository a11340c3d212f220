"""Tests for tokenization and token counts against the tokenizers and sentencepiece libraries."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_text, with_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan
from tiffin.llm import jobs
from tiffin.llm.batches import slice_by_size
from tiffin.llm.tokens import CachingEncoder, count_tokens, resolve_tokenizer_path

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")
EDGE_CASE_CHARACTERS = map(
    chr,
    (
        0,
        0x1C,
        0x85,
        0xA0,
        0xB5,
        0xD7,
        0x130,
        0x301,
        0x3A3,
        0x2003,
        0x2028,
        0x3000,
        0x1F336,
    ),
)
FRAGMENTS = [
    *"   \n\n\t\r..,'!7éÉßÿ語",
    *EDGE_CASE_CHARACTERS,
    "the",
    "The",
    "'s",
    "ll",
    "<|endoftext|>",
    "<|startoftext|>",
]


@cache
def library(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(
            model_file=str(resolve_tokenizer_path(name))
        ).encode
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def forgetful_encoder(name: str) -> CachingEncoder:
    return CachingEncoder(
        resolve_tokenizer_path(name).suffix,
        resolve_tokenizer_path(name).read_bytes(),
        memo_bytes=5000,
    )


@pytest.mark.parametrize("name", FILES)
@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_splitting_and_caching_preserve_token_ids(name, texts):
    expected = list(map(library(name), texts))
    encoder = forgetful_encoder(name)
    assert [ids.tolist() for ids in encoder.ids(pa.array(texts)).rows()] == expected
    assert encoder.counts(pa.array(["skipped", *texts])[1:]).tolist() == list(
        map(len, expected)
    )


def test_batches_are_balanced_by_bytes():
    slices = slice_by_size(np.array([4, 6, 1, 50, 0, 9, 2]), 10)
    assert [(batch.start, batch.stop) for batch in slices] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_count_tokens_handles_edge_case_rows_and_empty_input(spark):
    long_texts = [(4, make_text(600_000, 0)), (5, "x" * 50_000)]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "no id"),
        (6, "twice"),
        (6, "twice"),
        *long_texts,
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(FILES[1]),
    )
    expected = [
        (doc_id, "mine", len(library(FILES[1])(text or ""))) for doc_id, text in rows
    ]
    assert_rows_equal(counts_df.select("doc_id", "size", "n_tokens"), expected)
    assert (
        count_tokens(documents(spark, []), resolve_tokenizer_path(FILES[1])).collect()
        == []
    )


def test_job_counts_every_document_without_a_shuffle(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    expected_sizes = [
        (doc.doc_id, len(doc.text.encode()), len(library(FILES[1])(doc.text)))
        for doc in docs
    ]
    counts_df = jobs.token_counts(spark, sample_dir)
    assert_rows_equal(counts_df, [(*row, row[2] > 2048) for row in expected_sizes])
    assert "Exchange" not in get_executed_plan(counts_df)
