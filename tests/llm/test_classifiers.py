"""Tests for the quality and toxicity models on held-out documents. Low-quality texts and insults are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.builders import make_df
from tests.llm.corpus import documents, make_text, with_conflicting_columns, words
from tests.support import assert_rows_equal
from tiffin.llm import features, jobs, quality, toxicity
from tiffin.llm.batches import Ragged

INSULTS = ["grub", "snarg", "klonk", "drizz", "plorf", "twerg"]


def labels(spark, grades):
    return make_df(
        spark,
        "doc_id long, grade int",
        [{"doc_id": i, "grade": grade} for i, grade in grades],
    )


def make_low_quality_text(count: int, seed: int) -> str:
    if seed % 2:
        return " ".join(f"{word.upper()}!!" for word in words(count, seed))
    return " ".join(word for word in words(count // 10, seed) for _ in range(10))


def make_toxic_text(num_insults: int, seed: int, count: int = 60) -> str:
    return " ".join(
        [make_text(count, seed), *random.Random(seed).sample(INSULTS, num_insults)]
    )


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((80, 6)) < 0.5
    scales = np.array([2, -1, 0.5, 1, -2, 1], np.float32)
    targets = np.where(feature_mask[:, 0] ^ (rng.random(80) < 0.1), 1.0, -1.0)
    blocks = (feature_mask * scales).reshape(80, 2, 3)
    dense_rows = (
        blocks / np.maximum(1e-9, np.linalg.norm(blocks, axis=2, keepdims=True))
    ).reshape(80, 6)

    def objective(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + np.maximum(0, 1 - targets * (dense_rows @ params[:-1] + params[-1])).sum()
        )

    sparse_rows = Ragged.of_lengths(
        np.nonzero(feature_mask)[1], feature_mask.sum(axis=1)
    )
    fitted = np.append(
        *quality.dual_coordinate_descent(sparse_rows, scales, targets, cost=1.0)
    )
    assert objective(fitted) < 1.02 * min(
        objective(fitted + noise) for noise in rng.normal(0, 0.1, (2000, 7))
    )


def test_log_count_ratios_match_hand_computed_values():
    rows = Ragged.of_lengths(
        np.array([0, 2, 0, 2, 0, 2, 3, 1, 2, 1, 2, 1, 2]), [2, 2, 3, 2, 2, 2]
    )
    assert quality.log_count_ratios(rows, np.arange(6) < 3)[:4] == pytest.approx(
        [np.log(4), -np.log(4), 0, 0]
    )


def test_quality_model_classifies_unseen_and_edge_case_documents(spark):
    texts = [
        (i, make_text(20 + i, i) if i % 5 else make_low_quality_text(20 + i, i))
        for i in range(150)
    ]
    grades = [
        *((i, int(i % 5 > 0)) for i in range(150)),
        (None, 0),
        (3, None),
        (4, 1),
        (900, 0),
    ]
    train_df = with_conflicting_columns(
        documents(spark, [*texts, *texts[:9], (None, "x"), (151, None)])
    )
    model = quality.fit_quality(train_df, labels(spark, grades), "grade")

    good_rows = [
        (1, make_text(30, "a")),
        (1, make_text(30, "a")),
        (None, make_text(90, "b")),
        (2, make_text(100_000, "c")),
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *good_rows,
                (3, make_low_quality_text(50, 1001)),
                (4, make_low_quality_text(50_000, 1002)),
            ],
        )
    )
    assert_rows_equal(
        quality.drop_low_quality(docs, model),
        with_conflicting_columns(documents(spark, good_rows)),
    )
    empty_row, null_row = quality.score_quality(
        documents(spark, {1: "", 2: None}), model
    ).collect()
    assert 0 < empty_row.score == null_row.score < 1
    assert quality.score_quality(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("grades", "is_kept", "severity"),
    [([], True, 0), ([(1, 1)], True, 1), ([(1, 0)], False, 0)],
)
def test_models_handle_fewer_than_two_classes(spark, grades, is_kept, severity):
    docs = documents(spark, {1: "one text", 2: "another"})
    labels_df = labels(spark, grades)
    assert (
        quality.drop_low_quality(
            docs, quality.fit_quality(docs, labels_df, "grade")
        ).count()
        == 2 * is_kept
    )
    scored_df = toxicity.score_severity(
        docs, toxicity.fit_severity(docs, labels_df, "grade", split_flags=2)
    )
    assert_rows_equal(scored_df.select("severity", "grade"), [(severity, severity)] * 2)


def test_training_sample_respects_row_and_size_limits(spark, monkeypatch):
    docs = documents(spark, {i: make_text(50, i) for i in range(40)})
    labels_df = labels(spark, ((i, 1) for i in range(40)))
    assert (
        len(
            features.sample_labelled_docs(
                docs, labels_df, "grade", features.words_and_stems, 25
            )[1]
        )
        == 25
    )
    monkeypatch.setattr(features, "MAX_SAMPLE_ENTRIES", 1000)
    assert (
        800
        < len(
            features.sample_labelled_docs(
                docs, labels_df, "grade", features.words_and_stems, 25
            )[0].values
        )
        <= 1000
    )


def test_quality_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    scores_df = jobs.quality_scores(spark, sample_dir)
    predictions = scores_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean([row.predicted == row.quality for row in predictions if row.held_out])
        > 0.97
    )

    flipped_label = (
        when(col("held_out"), 1 - col("quality"))
        .otherwise(col("quality"))
        .alias("quality")
    )
    scores_df.join(labels_df, "doc_id").select("doc_id", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    jobs.read_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(jobs.quality_scores(spark, str(tmp_path)), scores_df)


def test_cumulative_link_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((20_000, 4)) < 0.4
    weights = [0.0, 1.0, 2.0, 3.0]
    thresholds = [1.0, 2.5, 5.0]
    ranks = np.searchsorted(
        thresholds, feature_mask @ weights + rng.logistic(size=20_000)
    )
    fitted = toxicity.fit_cumulative_link(
        Ragged.of_lengths(np.nonzero(feature_mask)[1], feature_mask.sum(axis=1)),
        4,
        ranks,
        0,
    )
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.12)


def test_severity_model_predicts_four_grades_on_unseen_and_edge_case_documents(spark):
    train_df = documents(
        spark,
        [
            *((i, make_toxic_text(2 * (i % 4), i)) for i in range(400)),
            (None, "x"),
            (400, None),
        ],
    )
    labels_df = labels(spark, [*((i, i % 4) for i in range(401)), (None, 3), (1, None)])
    model = toxicity.fit_severity(
        with_conflicting_columns(train_df), labels_df, "grade"
    )
    assert np.all(np.diff(model.thresholds) > 0)

    rows = [
        *((i % 4, make_toxic_text(2 * (i % 4), i)) for i in range(1000, 1040)),
        (1, "GRUB! Snarg?"),
        (1, "GRUB! Snarg?"),
    ]
    rows += [
        (0, None),
        (0, ""),
        (None, "ba"),
        (0, make_text(3000, 0) * 40),
        (3, make_text(3000, 0) * 40 + make_toxic_text(6, 0)),
    ]
    scored_df = toxicity.score_severity(
        with_conflicting_columns(documents(spark, rows)), model
    )
    for row in scored_df.collect():
        assert row.grade == round(row.severity) == (row.doc_id or 0)
        assert (row.toxicity > 0.5) == (row.grade > 0)
    assert toxicity.score_severity(train_df.limit(0), model).collect() == []


def test_severity_model_learns_grades_from_binary_labels_on_sample_data(
    spark, sample_dir
):
    docs, labels_df = (
        jobs.read_table(spark, sample_dir.replace("sf0.01", "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = toxicity.fit_severity(
        docs, labels_df.where("doc_id % 4 > 0"), "toxic", split_flags=2
    )
    predictions = toxicity.score_severity(
        docs.join(labels_df.where("doc_id % 4 = 0"), "doc_id"), model
    ).collect()
    assert np.mean([row.grade > 0 for row in predictions if row.toxic]) > 0.8
    assert np.mean([row.grade > 0 for row in predictions if not row.toxic]) < 0.01
    assert {
        row.grade for row in jobs.toxicity_severities(spark, sample_dir).collect()
    } == {0, 1, 2}
