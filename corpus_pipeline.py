"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR [--work-dir FOLDER]

``DATA_DIR`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage's output is
checkpointed to shared storage and read back by the next stage, so losing an executor never recomputes an earlier
stage. With ``--work-dir``, an interrupted run also skips its completed stages when restarted.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, when

from tiffin.llm import (
    decontamination,
    near_duplicates,
    packing,
    quality,
    secret_scan,
    tokens,
)
from tiffin.llm.jobs import PACKING_TOKENIZER, read_table
from tiffin.session import build_session
from tiffin.sources.files import Folder
from tiffin.workspace import new_temp_path

_FINISHED = "_finished"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Null and empty texts get the same prediction, as do duplicate rows. A score of exactly 0.5, which is what
    documents get when there are no labels, passes the filter.
    """
    return quality.drop_low_quality(
        docs, quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    A repeated row stays once. Documents without words or without an id duplicate nothing and all stay.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Duplicate rows are either all dropped or all kept. Documents with no words or a null id are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for the redacted documents.

    No rows are dropped. Documents without secrets, including those with null or empty text, are unchanged.
    """
    redacted_df = secret_scan.redact_secrets(docs, new_temp_path(spark, "ledger"))
    if "n_chars" not in docs.columns:
        return redacted_df
    redacted_length = when(
        col("text").contains(secret_scan.PLACEHOLDER), length("text")
    )
    return redacted_df.withColumn("n_chars", coalesce(redacted_length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1,024-token sequence.

    Every row is packed; null or empty text yields only the EOS token. Chunks of equal length are placed in id order.
    """
    chunks_df = packing.pack_documents(
        docs, tokens.resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents. Use ``packing.assemble_sequences`` to turn the result into padded rows.

    Every stage processes texts of any length without truncation and returns empty output for empty input. Extra
    columns, regardless of name or value, pass through every stage except the last.

    Given the ``work_dir`` of an earlier run on the same input, the pipeline resumes after the last completed stage.
    Each stage attempt writes to its own directory, so nothing is overwritten.
    """
    work = Folder(spark, work_dir or new_temp_path(spark, "corpus"))
    docs, remaining_stages = _resume_from_checkpoint(spark, sf_dir, work)
    for name, stage in remaining_stages:
        attempt_dir = work.new_name(f"{name}-")
        stage(spark, docs, sf_dir).write.parquet(work / attempt_dir)
        work.mark(f"{attempt_dir}/{_FINISHED}")
        docs = spark.read.parquet(work / attempt_dir)
    return docs


def _resume_from_checkpoint(
    spark: SparkSession, sf_dir: str, work: Folder
) -> tuple[DataFrame, list]:
    """Return the last completed stage's output (or the raw documents if there is none) and the remaining stages."""
    for stage_number, (name, _) in reversed(list(enumerate(STAGES, 1))):
        if markers := work.names(f"{name}-*/{_FINISHED}"):
            return (
                spark.read.parquet(work / markers[0].removesuffix(_FINISHED)),
                STAGES[stage_number:],
            )
    return read_table(spark, sf_dir, "documents"), STAGES


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="new folder for the sequences")
    parser.add_argument(
        "--work-dir",
        help="shared folder for the stages' results; pass it again to resume the run",
    )
    args = parser.parse_args()
    chunks_df = run(build_session(), args.data_dir, args.work_dir)
    packing.assemble_sequences(chunks_df).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
