"""Near-duplicate document clustering with a MinHash LSH forest.

1. Documents with identical shingle sets are deduplicated to one representative, regardless of group size.
2. The forest (``minhash.py``) generates candidate pairs, and each pair is verified against its full shingle sets.
3. Verified pairs are grouped into connected components.
4. In dense regions the forest returns only the nearest neighbours. Each document there is compared with one hub
   (``prefix_filter.py``), which merges the outliers of a large cluster at linear cost.
5. An exact filter finds any remaining edges between those documents that are still in different components.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_and,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    row_number,
    size,
    when,
)

from tiffin.llm import minhash
from tiffin.llm.components import connected_components
from tiffin.llm.prefix_filter import (
    bridge_candidates,
    find_hub_candidates,
    build_rare_prefixes,
)
from tiffin.llm.selection import with_ids, without_ids
from tiffin.operators.skew import skew_join
from tiffin.workspace import materialize

SHINGLE_WORDS = 5
PERCENT = 75
# Number of dense-region neighbours to verify first, ranked by prefix depth. The exact filter covers the rest.
_CLOSEST = 4


def near_duplicate_groups(
    docs: DataFrame,
    threshold_pct: int = PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    leaf_size: int = minhash.LEAF_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold_pct`` percent. Shingles are compared as 64-bit hashes.
    A text with fewer than ``shingle_words`` words is a single shingle. Null, empty and blank texts have no shingles
    and are never linked.

    Each id must identify one text; duplicate rows produce duplicate results. Rows with a null id have no component
    and are kept. Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize(
        texts.select("doc_id", minhash.minhash_sketch(shingle_words).alias("s")).select(
            "doc_id", "s.*"
        )
    )
    unique_sketches = materialize(
        sketches.where(isnotnull("doc_id") & (col("size") > 0))
        .groupBy("fingerprint", "size", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    neighbours = materialize(
        minhash.find_lsh_neighbours(unique_sketches, threshold_pct, leaf_size)
    )
    candidates = materialize(_select_candidate_pairs(neighbours))
    dense_ids = neighbours.where(isnull("b")).select(col("a").alias("doc_id"))

    candidate_ids = (
        candidates.select(explode(array("a", "b")).alias("doc_id"))
        .union(dense_ids)
        .distinct()
    )
    shingle_sets = (
        with_ids(texts, candidate_ids)
        .distinct()
        .select("doc_id", minhash.shingles(shingle_words).alias("set"))
    )
    shingle_sets = materialize(shingle_sets)
    components = connected_components(
        _verify_pairs(candidates, shingle_sets, threshold_pct)
    )
    dense_docs = _relabel_components(
        with_ids(shingle_sets, dense_ids.distinct()).withColumn(
            "component", col("doc_id")
        ),
        components,
    )
    prefixes = materialize(build_rare_prefixes(dense_docs, threshold_pct))
    hub_merges = _find_component_merges(
        find_hub_candidates(prefixes, threshold_pct), shingle_sets, threshold_pct
    )
    bridge_merges = _find_component_merges(
        bridge_candidates(
            materialize(_relabel_components(prefixes, hub_merges)), threshold_pct
        ),
        shingle_sets,
        threshold_pct,
    )

    representatives = unique_sketches.select(
        "fingerprint", col("doc_id").alias("original")
    )
    rows = skew_join(
        sketches.drop("signature"), representatives, "fingerprint", "left"
    ).select(
        "doc_id",
        "size",
        when(isnotnull("doc_id"), coalesce("original", "doc_id")).alias("component"),
    )
    return reduce(
        _relabel_components, (components, hub_merges, bridge_merges), rows
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("component").alias("component_id"),
        col("doc_id").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold_pct: int = PERCENT, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per ``near_duplicate_groups`` group, keeping the smallest id."""
    by_id = (
        near_duplicate_groups(docs, threshold_pct, shingle_words)
        .where(isnotnull("doc_id"))
        .groupBy("doc_id", "kept")
    )
    duplicate_ids = materialize(by_id.count().where(~col("kept") | (col("count") > 1)))
    unique_docs = without_ids(docs, duplicate_ids)
    repeated_ids = duplicate_ids.where("kept")
    return (
        unique_docs
        if repeated_ids.count() == 0
        else unique_docs.union(with_ids(docs, repeated_ids).dropDuplicates(["doc_id"]))
    )


def _select_candidate_pairs(neighbours: DataFrame) -> DataFrame:
    """Select all pairs from small regions, plus each document's nearest preceding neighbours from dense regions."""
    pairs = neighbours.where(col("a") != col("b")).groupBy("a", "b")
    pairs = pairs.agg(
        F.sum("depth").alias("depth"), bool_and("crowded").alias("crowded")
    )
    rank = row_number().over(Window.partitionBy("a").orderBy(desc("depth"), "b"))
    return (
        pairs.withColumn("place", rank)
        .where(~col("crowded") | (col("place") <= _CLOSEST))
        .select("a", "b")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Filter ``pairs`` to rows where the exact Jaccard similarity of ``a`` and ``b`` meets the threshold."""
    joined = skew_join(
        skew_join(pairs, shingle_sets.toDF("a", "set_a"), "a"),
        shingle_sets.toDF("b", "set_b"),
        "b",
    )
    intersection_size = size(array_intersect("set_a", "set_b")).cast("long")
    total_size = size("set_a").cast("long") + size("set_b")
    return joined.where(
        (100 + threshold_pct) * intersection_size >= threshold_pct * total_size
    ).select(*pairs.columns)


def _find_component_merges(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Verify ``pairs`` and return the new root of each component that merges into one with a smaller id."""
    return connected_components(
        _verify_pairs(pairs, shingle_sets, threshold_pct)
        .select("component_a", "component_b")
        .toDF("a", "b")
    )


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``component`` with its root from ``components``, leaving unmatched values unchanged."""
    joined = skew_join(rows, components.toDF("component", "root"), "component", "left")
    return joined.withColumn("component", coalesce("root", "component")).drop("root")
