"""Tests for running the jobs from the command line. All credentials are fake."""

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import documents
from tests.support import assert_rows_equal
from tiffin.llm.cli import main
from tiffin.llm.secret_scan import read_ledger


def test_incremental_scan_adds_only_new_content_to_ledger(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    initial_texts = {1: "token=madeup1", 2: "clean"}
    for day, texts in {
        "monday": initial_texts,
        "tuesday": initial_texts | {3: initial_texts[1], 4: "new and clean"},
    }.items():
        documents(spark, texts).write.parquet(f"{tmp_path}/{day}/documents.parquet")
        main(
            [
                "secret_findings",
                f"{tmp_path}/{day}",
                f"{tmp_path}/{day}/found",
                "--ledger",
                ledger_path,
            ],
            spark,
        )
    findings_df = spark.read.parquet(f"{tmp_path}/tuesday/found")
    assert_rows_equal(
        findings_df.select("doc_id", "spans"),
        [(1, "assign:0:13"), (2, ""), (3, "assign:0:13"), (4, "")],
    )
    assert read_ledger(spark, ledger_path).count() == 3


def test_does_not_overwrite_existing_output_dir(spark, tmp_path):
    table_path = f"{tmp_path}/documents.parquet"
    documents(spark, {1: "ba de"}).write.parquet(table_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["token_counts", str(tmp_path), table_path], spark)
    assert_rows_equal(spark.read.parquet(table_path), [(1, "ba de")])


def test_rejects_option_belonging_to_another_job(capsys):
    with pytest.raises(SystemExit):
        main(["page_texts", "in", "out", "--ledger", "somewhere"])
    assert "--ledger" in capsys.readouterr().err
