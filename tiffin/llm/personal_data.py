"""Detect personal data (PII) with boosted trees over candidate spans. Text search uses only built-in Spark functions.

Strict patterns with validators find the "certain" spans, which are always reported. Permissive generators produce
many more candidate spans, which may overlap. Boosted trees score each candidate on its format and context, and a
calibrated threshold for each kind selects the ones to redact.

Training is weakly supervised and needs no annotations. A candidate is labelled positive if it lies within a certain
span of the same kind, has an unambiguous format or follows a cue word. It is labelled negative if it is part of
another entity or token, has an invalid format or follows a word like "version". The features exclude checksums, so
the model generalizes to cases such as mistyped card numbers and phone numbers without a country code.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    forall,
    get,
    inline,
    left,
    length,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    tanh,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tiffin.functions.columns import coalesce_array, make_struct, with_column_no_inline
from tiffin.llm import boosting
from tiffin.llm.features import sigmoid
from tiffin.llm.spans import (
    select_by_pattern,
    sort_spans,
    let,
    find_regex_matches,
    drop_nested_spans,
    redact_spans,
    exclusive_scan,
    span,
)
from tiffin.operators.skew import add_running_sum, sort_into_range_partitions
from tiffin.workspace import materialize

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "ssn", "iban")
MAX_PATTERNS = 100_000
PRECISION = 0.95

_CONTEXT = 32
_CALIBRATION_FOLDS = 4
_MIN_CALIBRATION_EXAMPLES = 200
_PATTERNS_PER_BLOCK = 50_000
_LOCAL = r"[A-Za-z0-9._%+-]"
# Lookbehinds and possessive quantifiers don't change the matches here. On long character runs they keep matching
# linear-time and prevent stack overflows.
_EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_AT = r"(?: ?@ ?| ?[\[({](?i:at)[\])}] ?)"
_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?| dot )"
_HAS_DIGIT = r"[0-9]"
_HAS_AT = r"[@\[({](?:(?<=@)|(?i:at)[\])}])"
_COUNTED = {
    "digits": "[0-9]",
    "letters": r"\p{L}",
    "dots": r"\.",
    "dashes": "-",
    "spaces": " ",
    "brackets": r"[\[({]",
}
# Cue words indicating that the following number is not personal data.
_IMPERSONAL = r"version|v|release|build|isbn|doi|order|invoice|serial|sku|ticket|tracking|page|section|price|total"


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans of ``kind`` from matches of ``pattern``, in texts that match the ``sign`` prefilter.

    ``cues`` matches words that typically precede such data, ``typical`` matches an unambiguous format, and
    ``possible`` is the minimum format any valid value must satisfy. These three label training examples and do not
    affect which candidates are generated.
    """

    kind: str
    sign: str
    pattern: str
    cues: str
    typical: str
    possible: str


GENERATORS = (
    CandidateGenerator(
        "email",
        _HAS_AT,
        rf"(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]++{_AT}[\p{{L}}0-9-]++(?:{_DOT}[\p{{L}}0-9-]++)*+",
        r"e-?mail|mail|contact|write",
        rf".*[\[({{](?i:at)[\])}}].*{_DOT}\p{{L}}{{2,}}",
        rf".*{_DOT}\p{{L}}{{2,}}",
    ),
    CandidateGenerator(
        "ip",
        _HAS_DIGIT,
        r"(?<![0-9])[0-9]++(?:(?:\.|\[\.\])[0-9]++)++",
        r"ip|host|server|address|client",
        r"(?:[0-9]{1,3}\[\.\]){3}[0-9]{1,3}",
        r"(?:(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.|\[\.\]|$)){4}",
    ),
    CandidateGenerator(
        "ip",
        r":[0-9a-fA-F]{0,4}:",
        r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4}(?![\w:])",
        r"ip|ipv6|host|server|address|client",
        r"(?:\w{1,4}:){7}\w{1,4}|\w{4}:(?:\w{1,4}:)*:[\w:]+",
        r"(?:\w+:){7}\w+|.*::.*",
    ),
    CandidateGenerator(
        "card",
        _HAS_DIGIT,
        r"(?<![0-9])(?:[0-9]{12,}+|[0-9]{4}(?:[ .-][0-9]{4,6}+){2,3}+(?![0-9]))",
        r"card|visa|mastercard|amex|credit|debit",
        r"[3-6][0-9]{3}(?:[ .-][0-9]{4}){3}",
        r"[2-6](?:\D?[0-9]){11,18}",
    ),
    CandidateGenerator(
        "phone",
        _HAS_DIGIT,
        r"(?<![0-9])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ ./-])?[0-9]{3,}+(?:[ ./-][0-9]{2,}+){0,3}+",
        r"phone|tel|telephone|call|mobile|cell|fax|whatsapp",
        r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}",
        r"(?![0-9]{4}[./-][0-9]{2}[./-][0-9]{2}|[12][0-9]{3}-[12][0-9]{3}$)(?:\D{0,2}[0-9]){7,15}",
    ),
    CandidateGenerator(
        "ssn",
        _HAS_DIGIT,
        r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
        r"ssn|social security",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        r"(?!000|666|9).*",
    ),
    CandidateGenerator(
        "iban",
        _HAS_DIGIT,
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?",
        r"iban|account|bank",
        r"[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){3,7}(?: [0-9]{1,3})?|[A-Z]{2}[0-9]{2}(?:[A-Z]{4})?[0-9]{12,26}",
        r".{15,}",
    ),
)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, a linear calibration from their margin to log-odds, and a probability threshold per kind."""

    trees: list
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def selects(self, candidate: Column) -> Column:
        """Return whether a candidate's calibrated probability exceeds the threshold for its kind."""
        log_odds = (
            self.slope * boosting.trees_to_column(self.trees, candidate["features"])
            + self.intercept
        )
        logit_thresholds = [
            math.log(prob / (1 - prob)) if prob < 1 else math.inf
            for prob in self.thresholds.values()
        ]
        return (
            log_odds
            > map_from_arrays(lit(list(self.thresholds)), lit(logit_thresholds))[
                candidate["kind"]
            ]
        )


def fit_span_model(
    docs: DataFrame, precision: float = PRECISION, max_patterns: int = MAX_PATTERNS
) -> SpanModel:
    """Fit a model to the labelled candidates in ``docs``, aggregated by feature pattern without sampling.

    A quarter of the texts are held out to calibrate the scores and to find, for each kind, the lowest threshold of
    at least 0.5 that achieves ``precision``. If there are too few examples to calibrate, all of them are used for
    training and the thresholds default to 0.5. With no examples, the model selects nothing.

    Training runs on the driver for up to ``max_patterns`` patterns, and on the executors otherwise. The two paths
    differ only in floating-point rounding, which may break ties between equally good splits.
    """
    fold = pmod(xxhash64("row.text"), lit(_CALIBRATION_FOLDS))
    labelled = inline(_label_candidates(col("certain"), col("proposed")))
    examples = (
        _with_candidates(docs.select("text"))
        .withColumn("held_out", fold == 0)
        .select("held_out", labelled)
    )
    pattern_counts = examples.groupBy("held_out", "kind", "features").agg(
        count_if("label").alias("positives"), count_if(~col("label")).alias("negatives")
    )
    pattern_counts = materialize(pattern_counts)
    example_count = col("positives") + col("negatives")
    n_patterns, n_held_out = pattern_counts.agg(
        count("*"), zeroifnull(F.sum(when(col("held_out"), example_count)))
    ).first()
    feature_names = pattern_counts.schema["features"].dataType.names
    calibrate = n_held_out >= _MIN_CALIBRATION_EXAMPLES
    if n_patterns > max_patterns:
        return _fit_on_executors(
            pattern_counts,
            math.ceil(n_patterns / _PATTERNS_PER_BLOCK),
            feature_names,
            calibrate,
            precision,
        )
    return _fit_on_driver(
        pattern_counts.orderBy(example_count.desc(), "features", "held_out").collect(),
        feature_names,
        calibrate,
        precision,
    )


def find_precision_threshold(
    precision: float,
    probabilities: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
) -> float:
    """Return the lowest threshold of at least 0.5 such that the examples scoring above it achieve ``precision``."""
    scores, score_indices = np.unique(
        np.maximum(probabilities, 0.5), return_inverse=True
    )
    excess_positives = np.bincount(
        score_indices, positives - precision * (positives + negatives), len(scores)
    )
    cumulative_excess = np.cumsum(excess_positives[::-1])[::-1]
    threshold = 0.5
    for score, next_score, meets_precision in zip(
        scores, [*scores[1:], 1.0], cumulative_excess >= 0
    ):
        if score > 0.5 and meets_precision:
            break
        threshold = float(score + next_score) / 2 if score > 0.5 else 0.5
    return threshold


def find_thresholds_by_kind(precision: float, scored: DataFrame) -> dict[str, float]:
    """Compute the ``find_precision_threshold`` result for each ``kind`` without collecting the input rows.

    ``scored`` must have ``kind``, ``chance`` (the probability), ``positives`` and ``negatives`` columns.
    """
    excess_positives = F.sum(
        col("positives") - precision * (col("positives") + col("negatives"))
    ).alias("surplus")
    scores = (
        scored.where(col("chance") > 0.5)
        .groupBy("kind", "chance")
        .agg(excess_positives)
    )
    scores = sort_into_range_partitions(scores, ["kind", desc("chance")])
    passing_scores = add_running_sum(
        scores, "kind", col("surplus"), "from_level_up"
    ).where(col("from_level_up") >= 0)
    min_passing = passing_scores.groupBy("kind").agg(F.min("chance").alias("lowest"))
    rejected_scores = scores.join(broadcast(min_passing), "kind", "left").where(
        "lowest IS NULL OR chance < lowest"
    )
    thresholds = rejected_scores.groupBy("kind").agg(
        F.max((col("chance") + coalesce("lowest", lit(1.0))) / 2)
    )
    return dict.fromkeys(KINDS, 0.5) | dict(thresholds.collect())


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` column with the ``start``, ``end``, ``kind`` and ``certain`` flag of each detection.

    Spans are sorted by start, then by kind. All certain spans are kept, even if they overlap. A selected candidate
    is dropped if it is nested in another span; among identical spans, the first generator's is kept. Null and empty
    texts have no spans. Rows, including duplicates, are processed independently with no shuffle, and texts are
    never truncated. An existing ``spans`` column is replaced, other columns are preserved, and empty input produces
    empty output.
    """
    return (
        _with_spans(docs, model)
        .select(col("row").withField("spans", col("spans")).alias("row"))
        .select("row.*")
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each detected span in ``text`` with a placeholder such as ``[EMAIL]``. Null texts stay null."""
    redacted_text = redact_spans(
        "row.text", "spans", lambda kind: concat(lit("["), upper(kind), lit("]"))
    )
    return (
        _with_spans(docs, model)
        .select(col("row").withField("text", redacted_text).alias("row"))
        .select("row.*")
    )


def certain_spans(text: Column) -> Column:
    """Find well-formed email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers."""

    def is_valid(match: Column) -> Column:
        digits = regexp_replace(match["value"], r"[^0-9]", "")
        is_ip = forall(
            split(match["value"], r"\."), lambda octet: octet.try_cast("int") <= 255
        )
        is_card = length(digits).between(12, 19) & call_function("luhn_check", digits)
        return select_by_pattern(
            match, [True, is_ip, is_card, length(digits).between(9, 15)]
        )

    prefilters = [text.contains("@"), text.contains("."), lit(True), text.contains("+")]
    valid_matches = F.filter(
        find_regex_matches(text, [_EMAIL, _IP, _CARD, _PHONE], prefilters), is_valid
    )
    return sort_array(
        transform(
            valid_matches,
            lambda match: span(match, select_by_pattern(match, CERTAIN_KINDS)),
        )
    )


def proposals(text: Column) -> Column:
    """Return the candidate spans from all generators, with their ``features`` and a heuristic ``label``."""
    prefilters = [text.rlike(generator.sign) for generator in GENERATORS]
    return transform(
        find_regex_matches(
            text, [generator.pattern for generator in GENERATORS], prefilters
        ),
        _build_candidate,
    )


def _fit_on_driver(
    patterns: Sequence[Row],
    feature_names: Sequence[str],
    calibrate: bool,
    precision: float,
) -> SpanModel:
    features, train_counts, (positives, negatives) = _to_training_arrays(
        patterns, feature_names, calibrate
    )
    trees = boosting.fit_trees(features, *train_counts)
    margins = boosting.predict(trees, features)
    slope, intercept = boosting.calibrate(margins, positives, negatives)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {}
    for kind in KINDS:
        kind_mask = np.array([row.kind == kind for row in patterns], bool)
        thresholds[kind] = find_precision_threshold(
            precision,
            probabilities[kind_mask],
            positives[kind_mask],
            negatives[kind_mask],
        )
    return SpanModel(trees, slope, intercept, thresholds)


def _fit_on_executors(
    patterns: DataFrame,
    n_partitions: int,
    feature_names: Sequence[str],
    calibrate: bool,
    precision: float,
) -> SpanModel:
    # Partition and sort deterministically so that floating-point sums are reproducible on any cluster.
    partitioned = patterns.repartition(n_partitions, "features").sortWithinPartitions(
        "features", "held_out"
    )
    blocks = partitioned.rdd.mapPartitions(
        lambda rows: [_to_training_arrays(list(rows), feature_names, calibrate)]
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        trees = boosting.fit_trees_on_blocks(
            blocks.map(lambda block: (block[0], *block[1]))
        )
        held_out = blocks.map(
            lambda block: (boosting.predict(trees, block[0]), *block[2])
        )
        slope, intercept = boosting.calibrate_on_blocks(held_out)
    finally:
        blocks.unpersist()
    if not calibrate:
        return SpanModel(trees, slope, intercept, dict.fromkeys(KINDS, 0.5))
    log_odds = slope * boosting.trees_to_column(trees, col("features")) + intercept
    held_out_counts = (
        (col(name) * col("held_out").cast("int")).alias(name)
        for name in ("positives", "negatives")
    )
    scored = with_column_no_inline(
        patterns.select("kind", "features", *held_out_counts),
        "chance",
        0.5 + 0.5 * tanh(log_odds / 2),
    )
    return SpanModel(
        trees, slope, intercept, find_thresholds_by_kind(precision, scored)
    )


def _to_training_arrays(
    patterns: Sequence[Row], feature_names: Sequence[str], calibrate: bool
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Return the feature arrays, then the positive and negative counts for the training and held-out splits."""
    features = {
        name: np.array([row.features[name] for row in patterns])
        for name in feature_names
    }
    counts = np.array(
        [[row[name] for row in patterns] for name in ("positives", "negatives")], float
    )
    held_out_mask = np.array([calibrate and row.held_out for row in patterns], bool)
    return features, counts * ~held_out_mask, counts * held_out_mask


def _build_candidate(match: Column) -> Column:
    value = match["value"]
    before = right(match["before"], lit(_CONTEXT))
    after = left(match["after"], lit(2))
    has_cue = select_by_pattern(
        match,
        (
            before.rlike(rf"(?i)\b(?:{generator.cues})\b\D{{0,16}}$")
            for generator in GENERATORS
        ),
    )
    is_typical = select_by_pattern(
        match, (value.rlike(rf"^(?:{generator.typical})\z") for generator in GENERATORS)
    )
    is_possible = select_by_pattern(
        match,
        (value.rlike(rf"^(?:{generator.possible})\z") for generator in GENERATORS),
    )
    has_negative_cue = before.rlike(
        rf"(?i)(?:\b(?:{_IMPERSONAL})(?: no| number| id)?|[$€£])\W{{0,3}}$"
    )
    is_partial_token = before.rlike(r"[\p{L}0-9_]\z") | after.rlike(r"^[\p{L}0-9_]")
    features = make_struct(
        generator=match["pattern"],
        length=length(value),
        **{
            name: regexp_count(value, lit(pattern))
            for name, pattern in _COUNTED.items()
        },
        first_digit=F.ascii(regexp_extract(value, "[0-9]", 0)),
        first_group=length(regexp_extract(value, "[0-9]+", 0)),
        last_group=length(regexp_extract(reverse(value), r"^\w*", 0)),
        above_byte=value.rlike(r"[0-9]{4}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]").cast(
            "int"
        ),
        cued=has_cue.cast("int"),
        impersonal=has_negative_cue.cast("int"),
        glued=is_partial_token.cast("int"),
    )
    label = when(has_negative_cue | is_partial_token | ~is_possible, False).when(
        has_cue | is_typical, True
    )
    kind = select_by_pattern(match, (generator.kind for generator in GENERATORS))
    return make_struct(
        start=match["start"],
        end=match["end"],
        kind=kind,
        features=features,
        label=label,
    )


def _with_candidates(docs: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``certain`` and ``proposed`` spans. Texts that cannot match are scanned only once."""
    text = col("row.text")
    rows = with_column_no_inline(
        docs.select(struct("*").alias("row")), "promising", text.rlike(r"[0-9@:\[({]")
    )
    for name, find_spans in (("certain", certain_spans), ("proposed", proposals)):
        rows = with_column_no_inline(
            rows, name, coalesce_array(when(col("promising"), find_spans(text)))
        )
    return rows


def _label_candidates(certain: Column, candidates: Column) -> Column:
    """Return the candidates that can be labelled. An enclosing certain span overrides the heuristic label."""

    def build_entry(s: Column, is_candidate: bool, index: Column) -> Column:
        return make_struct(
            start=s["start"], is_proposal=lit(is_candidate), number=index
        )

    def build_example(entry: Column, n_certain_before: Column) -> Column:
        candidate = candidates[entry["number"]]
        prev_certain = get(certain, n_certain_before - 1)
        label = when(
            prev_certain["end"] >= candidate["end"],
            prev_certain["kind"] == candidate["kind"],
        ).otherwise(candidate["label"])
        return when(
            entry["is_proposal"],
            make_struct(
                kind=candidate["kind"], features=candidate["features"], label=label
            ),
        )

    def label_entries(entries: Column) -> Column:
        certain_counts = exclusive_scan(
            transform(entries, lambda entry: (~entry["is_proposal"]).cast("int")),
            operator.add,
        )
        return zip_with(entries, certain_counts, build_example)

    entries = concat(
        transform(certain, lambda s, i: build_entry(s, False, i)),
        transform(candidates, lambda s, i: build_entry(s, True, i)),
    )
    return F.filter(
        let(sort_array(entries), label_entries),
        lambda example: example["label"].isNotNull(),
    )


def _with_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    def with_certain_flag(spans: Column, is_certain: bool) -> Column:
        return transform(
            spans, lambda s: span(s, s["kind"]).withField("certain", lit(is_certain))
        )

    certain = with_certain_flag(col("certain"), True)
    selected = with_certain_flag(F.filter("proposed", model.selects), False)
    non_nested = F.filter(
        drop_nested_spans(concat(certain, "selected")), lambda s: ~s["certain"]
    )
    rows = with_column_no_inline(_with_candidates(docs), "selected", selected)
    return with_column_no_inline(
        rows,
        "spans",
        sort_spans(concat(certain, with_certain_flag(non_nested, False)), KINDS),
    )
