"""Exact filters that find the few pairs which may still link two components of near duplicates.

Take each document's shingles from the rarest to the most frequent. Two documents share no more than the ``rest`` of
either from their first common shingle on, which limits the size of a partner to its ``reach``. The smaller of two
linked documents reaches its own size there; documents that merely share a popular passage do not.

Each set also has a ``parity`` sketch, in which every shingle flips one of 1,024 bits. Two sets differ in at least as
many shingles as their sketches differ in bits. Neither filter can reject a pair that is similar enough.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bit_xor,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    shiftright,
    size,
    struct,
    when,
)

from tiffin.operators.skew import skew_join

_PARITY_WORDS = 16


def build_rare_prefixes(docs: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each document's prefix: the shingles that could be its first match with a document in another component.

    ``docs`` must have ``doc_id``, ``set`` and ``component`` columns. Prefixes remain valid after components are merged.
    """
    docs_with_size = docs.withColumn("size", size("set").cast("long"))
    postings = docs_with_size.select(
        "doc_id", "component", "size", explode("set").alias("shingle")
    )
    cross_component_shingles = (
        postings.groupBy("shingle")
        .agg(
            count("*").alias("frequency"),
            (F.min("component") < F.max("component")).alias("crosses"),
        )
        .where("crosses")
    )
    word_index = pmod(shiftright("shingle", 6), lit(_PARITY_WORDS))
    bit_mask = expr("shiftleft(1L, int(shingle & 63))")
    parity = _build_parity_array(
        lambda word: bit_xor(when(word_index == word, bit_mask).otherwise(0))
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("doc_id").orderBy(desc("frequency"), "shingle"))
        .cast("long")
    )
    return (
        skew_join(postings, cross_component_shingles, "shingle")
        .withColumn("rest", suffix_length)
        .where(100 * col("rest") >= threshold_pct * col("size"))
        .withColumn(
            "reach", expr(f"rest * {100 + threshold_pct} div {threshold_pct} - size")
        )
        .join(postings.groupBy("doc_id").agg(parity.alias("parity")), "doc_id")
    )


def find_hub_candidates(prefixes: DataFrame, threshold_pct: int) -> DataFrame:
    """For each document ``b`` from ``build_rare_prefixes``, return at most one likely match ``a`` in another component.

    A shingle's hub is the document with the largest fraction of its set remaining at that shingle. Among edited
    copies this is the original, which connects even copies that are too dissimilar to match each other. Each
    document is paired with its nearest hub by Hamming distance.
    """
    smaller, larger = _build_join_sides(prefixes)
    hub_rank_key = struct(
        (col("reach_a") / col("size_a")).alias("lead"),
        "a",
        "component_a",
        "size_a",
        "parity_a",
    )
    hubs = (
        smaller.groupBy("shingle")
        .agg(F.max(hub_rank_key).alias("hub"))
        .select("shingle", "hub.*")
    )
    hamming_distance = _total_bit_count(_parity_xor)
    is_close = (100 + threshold_pct) * hamming_distance <= (100 - threshold_pct) * (
        col("size_a") + col("size_b")
    )
    return (
        skew_join(
            larger,
            hubs,
            "shingle",
            condition=(col("component_a") != col("component_b")) & is_close,
        )
        .groupBy("b", "component_b")
        .agg(
            F.min(
                struct(hamming_distance.alias("differences"), "a", "component_a")
            ).alias("hub")
        )
        .select("hub.a", "b", "hub.component_a", "component_b")
    )


def bridge_candidates(prefixes: DataFrame, threshold_pct: int) -> DataFrame:
    """Return candidate pairs from ``build_rare_prefixes`` output that cover every edge between two components.

    Returns ``a``, ``b``, ``component_a`` and ``component_b``. Each document is checked against a summary of every
    other component before being joined to that component's members, so a component is never self-joined.
    """
    smaller, larger = _build_join_sides(prefixes)
    parity_a = col("parity_a")
    parity_b = col("parity_b")

    def passes_filters(differing_bits: Callable[[int], Column]) -> Column:
        sizes_compatible = (col("size_a") <= least("size_b", "reach_b")) & (
            col("size_b") <= col("reach_a")
        )
        return sizes_compatible & (
            (100 + threshold_pct) * _total_bit_count(differing_bits)
            <= 2 * (100 - threshold_pct) * col("size_b")
        )

    def bits_differing_from_all(word: int) -> Column:
        nearest = (
            parity_b[word]
            .bitwiseAND(col("in_some")[word])
            .bitwiseOR(col("in_all")[word])
        )
        return parity_b[word].bitwiseXOR(nearest)

    summaries = smaller.groupBy("shingle", col("component_a").alias("target")).agg(
        F.min("size_a").alias("size_a"),
        F.max("reach_a").alias("reach_a"),
        _build_parity_array(lambda word: bit_and(parity_a[word])).alias("in_all"),
        _build_parity_array(lambda word: bit_or(parity_a[word])).alias("in_some"),
    )
    matches_summary = (col("target") != col("component_b")) & passes_filters(
        bits_differing_from_all
    )
    candidates = skew_join(larger, summaries, "shingle", condition=matches_summary)
    candidates = candidates.select(*larger.columns, col("target").alias("component_a"))
    return (
        smaller.join(candidates, ["shingle", "component_a"])
        .where(passes_filters(_parity_xor))
        .select("a", "b", "component_a", "component_b")
        .distinct()
    )


def _build_join_sides(prefixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the prefix rows eligible as the smaller document of a pair (side ``a``) and as the larger (side ``b``)."""
    return _alias_join_side(
        prefixes.where(col("reach") >= col("size")), "a"
    ), _alias_join_side(prefixes, "b")


def _alias_join_side(prefixes: DataFrame, side: str) -> DataFrame:
    aliased_columns = (
        col(name).alias(f"{name}_{side}")
        for name in ("component", "size", "reach", "parity")
    )
    return prefixes.select("shingle", col("doc_id").alias(side), *aliased_columns)


def _parity_xor(word: int) -> Column:
    return col("parity_a")[word].bitwiseXOR(col("parity_b")[word])


def _total_bit_count(word_expr: Callable[[int], Column]) -> Column:
    return sum(bit_count(word_expr(word)) for word in range(_PARITY_WORDS))


def _build_parity_array(word_expr: Callable[[int], Column]) -> Column:
    return array(*map(word_expr, range(_PARITY_WORDS)))
