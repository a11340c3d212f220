"""Built-in jobs over the tables ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from tiffin.functions.columns import with_column_no_inline
from tiffin.llm import (
    decontamination,
    extraction,
    near_duplicates,
    packing,
    personal_data,
    quality,
    search,
    secret_scan,
    spans,
    tokens,
    toxicity,
)
from tiffin.workspace import new_temp_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document chunks to sequences of 1,024 tokens, with a checksum of each chunk's token ids."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.tokenize_and_chunk(
        docs, tokens.resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    chunk_metadata = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_chunks_to_sequences(
        chunk_metadata, packing.compute_shard_count(docs)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by inner product, after quantizing in steps of 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    corpus = embeddings.select(
        "vec_id", search.quantize("embedding", 64).alias("embedding")
    )
    return search.top_k(corpus.where(col("vec_id") % 20 == 0), corpus, 20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing a few word substitutions."""
    return decontamination.contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a context length of ``limit`` tokens."""
    docs = read_table(spark, data_dir, "documents")
    return tokens.count_tokens(
        docs, tokens.resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and label. A third of the labels is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(
        docs, read_table(spark, data_dir, "labels").where(~_is_holdout())
    )
    return quality.score_quality(docs, model).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def toxicity_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag toxic documents and score their expected severity on a scale of 0 (clean), 1 (mild) and 2 (severe)."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_severity(
        docs, read_table(spark, data_dir, "labels"), "toxic", split_flags=2
    )
    return toxicity.score_severity(docs, model).select(
        "doc_id", (col("grade") > 0).alias("toxic"), "toxicity", "severity", "grade"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Scan each document for secrets. Pass the ``ledger`` of a previous run to scan incrementally."""
    findings = secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"),
        ledger or new_temp_path(spark, "ledger"),
    )
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return _span_report(
        findings, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document: high-confidence matches, plus those found by a model trained on this corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    findings = personal_data.find_personal_data(
        docs, personal_data.fit_span_model(docs)
    )
    return _span_report(
        findings,
        F.filter("spans", lambda span: span["certain"]),
        personal_data.CERTAIN_KINDS,
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _span_report(
    findings: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Report counts by kind and a checksum of ``base_spans`` for comparing runs, plus all spans as text."""
    findings = with_column_no_inline(
        findings.select("doc_id", "spans"), "base", base_spans
    )
    counts = (size("base") - size(array_remove("base.kind", kind)) for kind in kinds)
    return findings.select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for count, kind in zip(counts, kinds)),
        sha2(spans.format_spans("base"), 256).alias("base_sha256"),
        spans.format_spans("spans").alias("spans"),
    )
