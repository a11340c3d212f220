"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tests.llm import plain
from tests.llm.corpus import documents, make_text, with_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan
from tiffin.llm import boosting, jobs, personal_data

FRAGMENTS = [
    *"  ...--+@@_()é\n\U0001f336",
    "a",
    "b.c",
    "1",
    "25",
    "256",
    "007",
    "1.2.",
    "4111111111111111",
    "0000",
]
# Each # is replaced with a random digit. Braces mark the expected span.
PII_TEMPLATES = [
    "{+1 (5##) 555-####}",
    "{(5##) 555-####}",
    "call {5## ### ####}",
    "{4###############}",
    "{5###-####-####-####}",
    "{1##-##-####}",
    "{kim## [at] example [dot] org}",
    "{10.#.##.#}",
    "{2001:db8::#:##}",
    "{DE## #### #### #### #### ##}",
]
NON_PII_TEMPLATES = [
    "version #.#.#",
    "19##-0#-1#",
    "order 4###############",
    "ISBN 978##########",
    "$###.##",
    "in 19##",
    "a@b",
]


def generate_pii_samples(count: int, seed: int) -> list[tuple[str, tuple | None]]:
    rng, samples = random.Random(seed), []
    for i in range(count):
        value = re.sub(
            "#",
            lambda _: rng.choice("0123456789"),
            rng.choice(PII_TEMPLATES + NON_PII_TEMPLATES),
        )
        text = f"{make_text(8, (seed, i))} {value} {make_text(3, i)}"
        samples.append(
            (
                re.sub("[{}]", "", text),
                (text.index("{"), text.index("}") - 1) if "{" in text else None,
            )
        )
    return samples


@pytest.fixture(scope="module")
def model(spark):
    return personal_data.fit_span_model(
        documents(spark, [(None, text) for text, _ in generate_pii_samples(3000, 0)])
    )


def test_certain_spans_match_reference_on_random_and_edge_case_texts(spark, model):
    rng = random.Random(0)
    rows = [(doc_id, "".join(rng.choices(FRAGMENTS, k=50))) for doc_id in range(1500)]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "a@b.c_d@e.f"),
        rows[0],
        (-3, "1 " * 40_000),
        (-4, "a@b" + ".c" * 40_000),
    ]
    rows.append((-5, "é 1.2.3.4" * 5000))
    findings_df = personal_data.find_personal_data(
        with_conflicting_columns(documents(spark, rows)), model
    )
    expected = [
        (
            i,
            [
                (start, end, kind, True)
                for kind, start, end in plain.find_pii_spans(text)
            ],
        )
        for i, text in rows
    ]
    assert_rows_equal(
        findings_df.select("doc_id", F.filter("spans", lambda span: span["certain"])),
        expected,
    )


def test_model_improves_recall_over_strict_patterns_on_held_out_texts(spark, model):
    expected_spans = dict(generate_pii_samples(600, 1))
    findings = personal_data.find_personal_data(
        documents(spark, list(enumerate(expected_spans))), model
    ).collect()

    def recall(certain_only: bool) -> float:
        predictions = [
            (row, [s[:2] for s in row.spans if s.certain or not certain_only])
            for row in findings
            if expected_spans[row.text]
        ]
        return np.mean(
            [
                expected_spans[row.text] in predicted_spans
                for row, predicted_spans in predictions
            ]
        )

    assert recall(certain_only=True) < 0.3 and recall(certain_only=False) > 0.97
    assert not [
        row
        for row in findings
        if not expected_spans[row.text] and not all(span.certain for span in row.spans)
    ]


def test_redaction_replaces_spans_with_pii_type_placeholders(spark, model):
    docs_df = documents(
        spark, {1: "é kim@example.org or (512) 555-0100, version 1.2", 2: None}
    )
    assert_rows_equal(
        personal_data.redact_personal_data(docs_df, model),
        [(1, "é [EMAIL] or [PHONE], version 1.2"), (2, None)],
    )


def test_untrained_model_returns_only_certain_spans(spark):
    docs_df = with_conflicting_columns(
        documents(spark, {1: "1.2.3.4 or (512) 555-0100"})
    )
    untrained_model = personal_data.fit_span_model(docs_df.limit(0))
    assert_rows_equal(
        personal_data.find_personal_data(docs_df, untrained_model).select("spans"),
        [([(0, 7, "ip", True)],)],
    )
    assert (
        personal_data.find_personal_data(docs_df.limit(0), untrained_model).collect()
        == []
    )


@pytest.mark.parametrize("copies", [20, 400])
def test_rare_patterns_are_learned_when_collect_limit_is_exceeded(
    spark, monkeypatch, copies
):
    monkeypatch.setattr(personal_data, "_PATTERNS_PER_BLOCK", 3, raising=False)
    values = [
        "version 1.2.3",
        "version 1.2.3",
        "in 1984",
        "in 1984",
        "(512) 555-0100",
    ] * copies
    docs_df = documents(
        spark,
        [
            (doc_id, f"{make_text(8, doc_id)} {value}")
            for doc_id, value in enumerate(values)
        ],
    )
    distributed_model = personal_data.fit_span_model(docs_df, max_patterns=1)
    local_model = personal_data.fit_span_model(docs_df)

    held_out_df = documents(spark, {1: "or (512) 555-0199, version 4.5.6"})
    assert_rows_equal(
        personal_data.redact_personal_data(held_out_df, distributed_model),
        [(1, "or [PHONE], version 4.5.6")],
    )
    assert (distributed_model.slope, distributed_model.intercept) == pytest.approx(
        (local_model.slope, local_model.intercept)
    )
    assert distributed_model.thresholds == pytest.approx(local_model.thresholds)


def test_distributed_training_matches_local_trees_calibration_and_thresholds(spark):
    rng = np.random.default_rng(0)
    features = {"x": rng.integers(0, 40, 600), "y": rng.integers(0, 9, 600)}
    positives = rng.binomial(20, (features["x"] + features["y"]) / 48).astype(float)
    counts = np.array([positives, 20 - positives])
    partitions = [slice(0, 0), slice(0, 30), slice(30, 600)]

    blocks = [
        ({name: column[part] for name, column in features.items()}, *counts[:, part])
        for part in partitions
    ]
    trees = boosting.fit_trees_on_blocks(
        spark.sparkContext.parallelize(blocks, 3), trees=3
    )
    margins = boosting.predict(boosting.fit_trees(features, *counts, trees=3), features)
    assert boosting.predict(trees, features) == pytest.approx(margins)

    blocks = spark.sparkContext.parallelize(
        [(margins[part], *counts[:, part]) for part in partitions], 3
    )
    assert boosting.calibrate_on_blocks(blocks) == pytest.approx(
        boosting.calibrate(margins, *counts)
    )

    probabilities = 1 / (1 + np.exp(-margins))
    kinds = rng.choice(["ip", "card"], 600)
    rows = list(zip(kinds.tolist(), probabilities.tolist(), *counts.tolist()))
    scored_df = spark.createDataFrame(
        rows, "kind string, chance double, positives double, negatives double"
    )
    for precision in (0.5, 0.83, 0.999):
        expected = {
            kind: personal_data.find_precision_threshold(
                precision, probabilities[kinds == kind], *counts[:, kinds == kind]
            )
            for kind in personal_data.KINDS
        }
        assert personal_data.find_thresholds_by_kind(
            precision, scored_df
        ) == pytest.approx(expected)


def test_trees_learn_feature_interaction_and_spark_scores_match_numpy(spark):
    features = {"x": np.array([0, 0, 1, 1]), "y": np.array([0, 5, 0, 5])}
    trees = boosting.fit_trees(
        features, np.array([10.0, 90, 70, 20]), np.array([90.0, 10, 30, 80])
    )
    margins = boosting.predict(trees, features)
    assert 1 / (1 + np.exp(-margins)) == pytest.approx([0.1, 0.9, 0.7, 0.2], abs=0.01)
    features_df = spark.createDataFrame(
        [(0, 0), (0, 5), (1, 0), (1, 5)], "x int, y int"
    )
    assert_rows_equal(
        features_df.select(boosting.trees_to_column(trees, struct("x", "y"))),
        [(m,) for m in margins.tolist()],
    )


def test_calibration_corrects_overconfidence_and_thresholds_meet_target_precision():
    coefficients = boosting.calibrate(
        np.array([-8.0, 8.0]), np.array([1000.0, 9000]), np.array([9000.0, 1000])
    )
    assert coefficients == pytest.approx((np.log(9) / 8, 0), abs=0.01)
    examples = (
        np.array([0.2, 0.6, 0.8, 0.9]),
        np.array([0.0, 5, 9, 99]),
        np.array([50.0, 5, 1, 1]),
    )
    thresholds = [
        personal_data.find_precision_threshold(precision, *examples)
        for precision in (0.9, 0.98, 0.985, 0.999)
    ]
    assert thresholds == pytest.approx([0.5, 0.7, 0.85, 0.95])


def test_job_reports_every_document_without_python_udf_or_shuffle(spark, sample_dir):
    texts = dict(
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    findings_df = jobs.personal_data_findings(spark, sample_dir)
    rows = findings_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        certain_spans = [
            ":".join(map(str, span)) for span in plain.find_pii_spans(texts[row.doc_id])
        ]
        serialized_spans = ",".join(certain_spans)
        assert row[1:5] == tuple(
            map(serialized_spans.count, personal_data.CERTAIN_KINDS)
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span in certain_spans
        ] == certain_spans
    assert not re.search("Python|Exchange", get_executed_plan(findings_df))
