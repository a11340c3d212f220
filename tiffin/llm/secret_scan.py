"""Incremental secret scanning against a ledger of scanned content, using only built-in Spark functions.

Each file version is a content-addressed blob, keyed by the SHA-256 of its text. The ledger is an append-only Parquet
directory that records which rule versions each blob was scanned with, and where they matched. It stores no text,
and therefore no secrets. A run scans only the (blob, rule version) pairs missing from the ledger, and joins the
findings back to every path with the same content.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    sha2,
    size,
    struct,
    transform,
    zeroifnull,
)

from tiffin.functions.columns import coalesce_array, make_struct
from tiffin.llm.spans import (
    select_by_pattern,
    sort_spans,
    find_regex_matches,
    redact_spans,
    span,
)
from tiffin.operators.skew import prefilter_by_keys, skew_join
from tiffin.sources.files import Folder
from tiffin.workspace import materialize

PLACEHOLDER = "[REDACTED]"
# Limits the broadcast spans and their blob hashes to about 20 MB.
MAX_BROADCAST_SPANS = 100_000
_SPAN = "struct<start int, end int, kind string>"
_LEDGER = f"blob string, rule_versions array<string>, findings array<struct<rule_version string, span {_SPAN}>>"


@dataclass(frozen=True)
class Rule:
    """A Java regex ``pattern`` for one ``kind`` of secret. If set, the ``check`` regex must also occur in a match."""

    kind: str
    pattern: str
    check: str | None = None

    @property
    def version(self) -> str:
        """A hash of the rule definition, so that editing a rule triggers a rescan of all blobs with it."""
        return hashlib.sha256(
            repr((self.kind, self.pattern, self.check)).encode()
        ).hexdigest()[:12]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]+""",
        r"""^[^:=]++[:=] *+["']?[A-Za-z0-9+/_.=-]{6}""",
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++(?:-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_login", r"://[^\s/:@]{1,64}+:[^\s/@]{3,128}+@"),
)


def scan_secrets(
    file_versions: DataFrame,
    ledger: str,
    path: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return the ``path`` columns of each row of ``file_versions``, with the ``spans`` of secrets in its ``text``.

    ``path`` lists the key columns of a version, such as repository, file and commit. Spans are sorted by start and
    then by rule. Null and empty texts have no spans. Duplicate rows and rows with null paths are preserved. The
    ledger in directory ``ledger`` is created or appended to; findings of retired rules remain in it but are not
    reported. Texts are never truncated, other columns are not read, and empty input returns an empty result.
    """
    blob_hashes = _update_ledger(file_versions, ledger, path, rules)
    joined = skew_join(
        blob_hashes, _read_findings(ledger, blob_hashes, rules), "blob", "left"
    )
    return joined.select("path.*", coalesce_array("spans").alias("spans"))


def redact_secrets(
    file_versions: DataFrame,
    ledger: str,
    placeholder: str = PLACEHOLDER,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Replace each secret in the ``text`` of ``file_versions`` with ``placeholder``. Null texts remain null."""
    blob_hashes = _update_ledger(file_versions, ledger, (), rules)
    findings = materialize(_read_findings(ledger, blob_hashes, rules))
    if findings.agg(zeroifnull(F.sum(size("spans")))).first()[0] <= MAX_BROADCAST_SPANS:
        findings = broadcast(findings)
    joined = skew_join(
        file_versions.select(struct("*").alias("row"), _content_hash().alias("blob")),
        findings,
        "blob",
        "left",
    )
    redacted_text = redact_spans("row.text", "spans", lambda _: lit(placeholder))
    return joined.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Read the ledger, one row per blob and scan run: ``blob``, the ``rule_versions`` applied, and ``findings``."""
    return spark.read.schema(_LEDGER).parquet(Folder(spark, ledger).make("scans"))


def _content_hash() -> Column:
    return sha2(coalesce("text", lit("")), 256)


def _entries(ledger: str, blob_hashes: DataFrame) -> DataFrame:
    """Read the ledger prefiltered by ``blob_hashes``, so a small increment does not shuffle the full history."""
    return prefilter_by_keys(
        read_ledger(blob_hashes.sparkSession, ledger), blob_hashes, "blob"
    )


def _update_ledger(
    file_versions: DataFrame, ledger: str, path: Sequence[str], rules: Sequence[Rule]
) -> DataFrame:
    """Scan and append the (blob, rule version) pairs missing from the ledger, and return each ``path``'s ``blob``.

    A single ledger row both marks a blob as scanned and stores its findings, so the ledger stays consistent when a
    run is interrupted or retried.
    """
    blob_hashes = materialize(
        file_versions.select(struct(*path).alias("path"), _content_hash().alias("blob"))
    )
    scanned = (
        _entries(ledger, blob_hashes)
        .groupBy("blob")
        .agg(flatten(collect_set("rule_versions")).alias("done"))
    )
    missing_versions = array_except(
        lit([rule.version for rule in rules]), coalesce_array("done")
    )
    pending = (
        blob_hashes.select("blob")
        .distinct()
        .join(scanned, "blob", "left")
        .select("blob", missing_versions.alias("missing"))
    )
    pending = materialize(pending.where(size("missing") > 0))

    blobs = prefilter_by_keys(
        file_versions.select(_content_hash().alias("blob"), "text"), pending, "blob"
    ).dropDuplicates(["blob"])
    scans = blobs.join(pending, "blob").select(
        "blob", "missing", _apply_rules(rules, col("text"), col("missing"))
    )
    scans.toDF("blob", "rule_versions", "findings").write.mode("append").parquet(
        f"{ledger}/scans"
    )
    return blob_hashes


def _apply_rules(rules: Sequence[Rule], text: Column, rule_versions: Column) -> Column:
    """Return the findings in ``text`` for the ``rules`` whose version is in ``rule_versions``."""

    def passes_check(match: Column) -> Column:
        return select_by_pattern(
            match,
            (
                match["value"].rlike(rule.check) if rule.check else True
                for rule in rules
            ),
        )

    def to_finding(match: Column) -> Column:
        kind = select_by_pattern(match, (rule.kind for rule in rules))
        return make_struct(
            rule_version=select_by_pattern(match, (rule.version for rule in rules)),
            span=span(match, kind),
        )

    conditions = [array_contains(rule_versions, rule.version) for rule in rules]
    return transform(
        F.filter(
            find_regex_matches(text, [rule.pattern for rule in rules], conditions),
            passes_check,
        ),
        to_finding,
    )


def _read_findings(
    ledger: str, blob_hashes: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the ``spans`` of each blob matched by any of ``rules``. May include blobs not in ``blob_hashes``."""
    findings = _entries(ledger, blob_hashes).select("blob", inline("findings"))
    active_findings = findings.where(
        col("rule_version").isin([rule.version for rule in rules])
    )
    return active_findings.groupBy("blob").agg(
        sort_spans(collect_set("span"), [rule.kind for rule in rules]).alias("spans")
    )
