"""End-to-end tests on a synthetic corpus with junk text, duplicates, a leaked benchmark item and a fake password."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import concat, length, lit, raise_error
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import make_df
from tests.llm.corpus import documents, make_text, with_conflicting_columns
from tests.support import assert_rows_equal
from tiffin.llm.jobs import PACKING_TOKENIZER
from tiffin.llm.tokens import resolve_tokenizer_path


def write_corpus(
    spark, folder, texts: list[tuple], quality_labels: dict, benchmark_items: dict
) -> str:
    docs = with_conflicting_columns(documents(spark, texts)).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    label_rows = [
        {"doc_id": doc_id, "quality": label} for doc_id, label in quality_labels.items()
    ]
    make_df(spark, "doc_id long, quality int", label_rows).write.parquet(
        f"{folder}/labels.parquet"
    )
    documents(spark, benchmark_items).toDF("item_id", "text").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = {doc_id: make_text(30 + doc_id, doc_id) for doc_id in range(60)} | {
        60: make_text(20_000, 60),
        None: make_text(9, "x"),
    }
    low_quality = {
        doc_id: make_text(40, doc_id).upper().replace(" ", "!! ")
        for doc_id in range(100, 120)
    }
    item = make_text(25, "item")
    secret_text = f"{make_text(50, 'leak')} password=madeup123 ba"
    special_cases = {
        200: clean[50],
        201: f"{clean[51]} ba de",
        202: f"{make_text(80, 'quote')} {item}",
        203: secret_text,
        204: None,
    }
    quality_labels = {
        **dict.fromkeys([*range(40), 204], 1),
        **dict.fromkeys(range(100, 115), 0),
    }
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*(clean | low_quality | special_cases).items(), (200, clean[50])],
        quality_labels,
        {1: item},
    )

    token_ids_by_doc = defaultdict(list)
    for chunk in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded == clean | {
        203: secret_text.replace("password=madeup123", "[REDACTED]"),
        204: "",
    }


def test_recomputes_n_chars_only_for_redacted_documents(spark):
    rows = [
        (1, "token=madeup1 ba", 16),
        (2, "clean", None),
        (3, None, 7),
        (None, "", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert_rows_equal(
        corpus_pipeline.redact_secrets(spark, docs, ""),
        [(1, "[REDACTED] ba", 13), *rows[1:]],
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    data_dir = write_corpus(spark, tmp_path, [(1, "")], {}, {})
    work_dir = str(tmp_path / "work")
    calls = []

    def make_append_stage(letter: str):
        def stage(spark, docs, data_dir):
            calls.append(letter)
            suffix = (
                raise_error("cut short").cast("string")
                if calls == ["a", "b"]
                else lit(letter)
            )
            return docs.withColumn("text", concat("text", suffix))

        return letter, stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_append_stage, "abc")))
    with pytest.raises(Exception, match="cut short"):
        corpus_pipeline.run(spark, data_dir, work_dir)
    for _ in range(2):
        assert_rows_equal(
            corpus_pipeline.run(spark, data_dir, work_dir).select("text"), [("abc",)]
        )
    assert calls == ["a", "b", "b", "c"]


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], {}, {})).collect()
        == []
    )
