"""Tests for sequence packing: best-fit decreasing placement and a lossless round trip of token ids."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_text, with_conflicting_columns
from tests.support import assert_rows_equal
from tiffin.llm import jobs, packing
from tiffin.llm.tokens import resolve_tokenizer_path


def encode_texts(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(jobs.PACKING_TOKENIZER)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def check_sequence_lengths(chunks: list, window: int) -> list[int]:
    """Assert that each sequence's chunks are contiguous and fit the window, and return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= window
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("window", [16, 21])
@given(st.lists(st.integers(1, 16)))
def test_segment_tree_selects_best_fit_window(window, lengths):
    tree = packing.WindowSegmentTree(window)
    used_tokens = defaultdict(int)
    for length in lengths:
        best_fit_offset = max(
            (used for used in used_tokens.values() if used + length <= window),
            default=0,
        )
        window_id, offset = tree.place(length)
        assert offset == used_tokens[window_id] == best_fit_offset
        used_tokens[window_id] += length


def test_chunks_are_assigned_longest_first_with_ties_broken_by_doc_id(spark):
    lengths = {1: 3, 2: 6, 3: 7, 4: 4, 5: 6, 6: 10}
    chunks_df = spark.createDataFrame(
        [(i, 0, n) for i, n in lengths.items()], "doc_id long, start long, length long"
    )
    assigned_df = packing.assign_chunks_to_sequences(
        chunks_df, shards=1, window=10
    ).select("doc_id", "sequence_id", "offset")
    assert_rows_equal(
        assigned_df, [(6, 0, 0), (3, 1, 0), (2, 2, 0), (5, 3, 0), (4, 3, 6), (1, 1, 7)]
    )


def test_packing_round_trips_tokens_and_splits_only_long_documents(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    texts = {
        0: None,
        1: "",
        2: make_text(5000, 0),
        3: " a" * 63,
        4: " a" * 64,
        **{i: make_text(i, i) for i in range(5, 60)},
    }
    chunks_df = packing.tokenize_and_chunk(
        documents(spark, texts), resolve_tokenizer_path(jobs.PACKING_TOKENIZER), 64
    )
    assigned_df = packing.assign_chunks_to_sequences(chunks_df, shards=11, window=64)
    chunks_by_doc = defaultdict(dict)
    for sequence in packing.assemble_sequences(assigned_df, 64, pad_id=9).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        for chunk in sequence.pieces:
            chunks_by_doc[chunk.doc_id][chunk.start], ids = (
                ids[: chunk.length],
                ids[chunk.length :],
            )
        assert ids == [9] * (64 - sequence.n_tokens)
    for doc_id, ids in zip(texts, encode_texts(list(texts.values()))):
        assert chunks_by_doc[doc_id] == {
            start: ids[start : start + 64] for start in range(0, len(ids), 64)
        }


def test_packing_handles_null_ids_duplicates_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, "a"), (1, "a a"), (1, "a a")])
    )
    chunks_df = packing.pack_documents(
        docs_df, resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    )
    assert_rows_equal(
        chunks_df.select("doc_id", "length", "offset"),
        [(1, 3, 0), (1, 3, 3), (None, 2, 6)],
    )
    assert (
        packing.pack_documents(
            docs_df.limit(0), resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
        ).collect()
        == []
    )


def test_job_packs_all_tokens_with_minimal_padding(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    expected = [
        (doc.doc_id, start, len(chunk_ids), zlib.crc32(chunk_ids), len(ids))
        for doc, ids in zip(docs, encode_texts([doc.text for doc in docs]))
        for start in range(0, len(ids), 1024)
        for chunk_ids in [np.array(ids[start : start + 1024], "<u4")]
    ]
    chunks = jobs.packing_layout(spark, sample_dir).collect()
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    assert np.mean(check_sequence_lengths(chunks, 1024)) > 0.99 * 1024
