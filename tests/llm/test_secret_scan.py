"""Tests for secret scanning against a Python regex reference. All credentials are fake."""

import hashlib
import random

from pyspark.sql.functions import explode

from tests.llm import plain
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan
from tiffin.llm import jobs, secret_scan
from tiffin.llm.secret_scan import (
    BASE_RULES,
    Rule,
    read_ledger,
    redact_secrets,
    scan_secrets,
)

FRAGMENTS = [
    *"  ==:\"'\né\U0001f336",
    "token",
    "API_Key",
    "passwd",
    "abc12",
    "AKIA",
    "Q7" * 4,
    "0123456789ab",
]


def reference_spans(text: str | None) -> list[tuple]:
    return [(start, end, kind) for kind, start, end in plain.secrets(text)]


def test_spans_match_reference_on_random_and_edge_case_texts(spark, tmp_path):
    rng = random.Random(0)
    rows = [(doc_id, "".join(rng.choices(FRAGMENTS, k=60))) for doc_id in range(1500)]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "token=token =abcdefg"),
        rows[0],
        (-3, "é secret: 123456" * 20_000),
    ]
    findings_df = scan_secrets(
        with_conflicting_columns(documents(spark, rows)),
        str(tmp_path),
        rules=BASE_RULES,
    )
    assert_rows_equal(
        findings_df, [(doc_id, reference_spans(text)) for doc_id, text in rows]
    )
    assert scan_secrets(documents(spark, []), str(tmp_path / "other")).collect() == []


def test_incremental_scan_processes_only_new_blobs_and_rule_versions(spark, tmp_path):
    def scan(history: list[tuple], *rules: Rule) -> tuple[list, int]:
        versions_df = spark.createDataFrame(
            history, "file string, commit int, text string"
        )
        findings_df = scan_secrets(
            versions_df, str(tmp_path), ["file", "commit"], rules
        )
        scanned_pair_count = (
            read_ledger(spark, str(tmp_path)).select(explode("rule_versions")).count()
        )
        return (
            sorted(
                (row.file, row.commit, span.kind)
                for row in findings_df.collect()
                for span in row.spans
            ),
            scanned_pair_count,
        )

    history = [
        ("a", 1, "token=abcdef"),
        ("a", 2, "pin 1234"),
        ("copy", 2, "token=abcdef"),
    ]
    expected_findings = [("a", 1, "assign"), ("copy", 2, "assign")]
    assert (
        scan(history, *BASE_RULES)
        == scan(history, *BASE_RULES)
        == (expected_findings, 2 * 3)
    )
    history.append(("b", 3, "pin 12345"))
    assert scan(history, *BASE_RULES) == (expected_findings, 3 * 3)
    assert scan(history, BASE_RULES[2], Rule("pin", r"\d{4}")) == (
        [("a", 2, "pin"), ("b", 3, "pin")],
        3 * 4,
    )
    assert scan(history, Rule("pin", r"\d{5}")) == ([("b", 3, "pin")], 3 * 5)


def test_redacting_small_input_avoids_shuffle_with_large_ledger(
    spark, tmp_path, monkeypatch, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(secret_scan, "MAX_BROADCAST_SPANS", 5)
    scan_secrets(
        documents(spark, {doc_id: f"token=madeup{doc_id}" for doc_id in range(50)}),
        str(tmp_path),
    )
    redacted_df = redact_secrets(
        documents(spark, {1: "token=madeup1", 2: "a token=madeup2", 3: "a"}),
        str(tmp_path),
        "#",
    )
    assert_rows_equal(redacted_df, [(1, "#"), (2, "a #"), (3, "a")])
    assert "hashpartitioning" not in get_executed_plan(redacted_df)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(
    spark, tmp_path, monkeypatch
):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    mixed_secrets = f"{private_key} ghp_{'x' * 36} xoxb-made-up-token eyJmadeupone.eyJmadeuptwo.madeupthree db://me:madeup@host"
    cases = [
        (f"\U0001f336 token = {'ab' * 12}, AKIA{'A' * 16}", "\U0001f336 #, #"),
        (f"AKIA{'1' * 16}{'f' * 10}!", "#!"),
        (mixed_secrets, "# # # # db#host"),
        ("é passwd:123456\n" * 5000 + "end", "é #\n" * 5000 + "end"),
        *[("token=short", "token=short")] * 2,
        ("", ""),
        (None, None),
    ]
    docs_df, expected_df = (
        with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
        for texts in zip(*cases)
    )
    assert_rows_equal(redact_secrets(docs_df, str(tmp_path), "#"), expected_df)
    monkeypatch.setattr(secret_scan, "MAX_BROADCAST_SPANS", 0)
    assert_rows_equal(redact_secrets(docs_df, str(tmp_path), "#"), expected_df)


def test_job_reports_every_document_without_python_udf(spark, sample_dir):
    expected = []
    for doc in jobs.read_table(spark, sample_dir, "documents").collect():
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in plain.secrets(doc.text)
        )
        counts = (serialized_spans.count(rule.kind) for rule in BASE_RULES)
        expected.append(
            (
                doc.doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    findings_df = jobs.secret_findings(spark, sample_dir)
    assert_rows_equal(findings_df, expected)
    assert "Python" not in get_executed_plan(findings_df)
