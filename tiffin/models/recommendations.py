"""Product recommendations from item-to-item collaborative filtering combined with a popularity baseline.

Users are never scored against the full catalog. Only products associated with their purchases have an affinity
score; all others rank by popularity alone, so only the top few unpurchased ones need to be candidates.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    sort_array,
)

from tiffin.functions.times import instant
from tiffin.operators.baskets import count_co_occurrences
from tiffin.operators.facts import explode_items, final_orders
from tiffin.operators.ranking import get_top_k_per_group
from tiffin.operators.skew import (
    add_global_row_number,
    skew_join,
    repartition_across_cluster,
)
from tiffin.workspace import materialize

# Association rule thresholds: the number of shared baskets, the lift over independence, and the gain
# (how much one product increases the probability of the other).
_MIN_COOCCURRENCES = 2
_MIN_LIFT = 3
_MIN_GAIN = 0.02
# Pseudo-count added to each product's basket count, to shrink the noisy gains of rare products.
_SHRINKAGE = 5
# Weight of user affinity relative to popularity, tuned on a held-out training day.
_AFFINITY_WEIGHT = 2
_RANKS_PER_CHUNK = 10_000


def purchase_baskets(
    orders: DataFrame, products: DataFrame, before: datetime
) -> DataFrame:
    """Return each order placed by a user prior to ``before``, with its sorted, distinct catalog ``products``."""
    user_orders = final_orders(orders).where(
        isnotnull("user_id") & (col("ts") < instant(before))
    )
    lines = skew_join(explode_items(user_orders), products, "product_id", "left_semi")
    product_ids = sort_array(collect_set("product_id"))
    return materialize(
        lines.groupBy("order_id", "user_id").agg(product_ids.alias("products"))
    )


def recommend(baskets: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` unpurchased products for each user in ``purchase_baskets``, ranked by ``place``."""
    total_baskets = max(baskets.count(), 1)
    lines = baskets.select("user_id", explode("products").alias("product_id"))
    purchases = materialize(
        lines.groupBy("user_id", "product_id").agg(count("*").alias("times"))
    )
    users = purchases.groupBy("user_id").agg(
        count("*").alias("known"), F.sum("times").alias("purchases")
    )
    ranked_products = _rank_products_by_popularity(purchases, products)

    matched_rules = skew_join(
        purchases,
        _build_association_rules(baskets, ranked_products, total_baskets),
        "product_id",
    )
    affinity_candidates = matched_rules.select(
        "user_id",
        col("other_id").alias("product_id"),
        "buyers",
        (col("times") * col("gain")).alias("taste"),
    )
    popular = skew_join(_candidate_popularity_ranks(users, k), ranked_products, "rank")
    popularity_candidates = popular.select(
        "user_id", "product_id", "buyers", lit(0.0).alias("taste")
    )

    candidates = (
        affinity_candidates.union(popularity_candidates)
        .groupBy("user_id", "product_id")
        .agg(F.max("buyers").alias("buyers"), F.sum("taste").alias("taste"))
    )
    unpurchased = skew_join(
        candidates.join(purchases, ["user_id", "product_id"], "left_anti"),
        users,
        "user_id",
    )
    score = col("buyers") / total_baskets + _AFFINITY_WEIGHT * col("taste") / col(
        "purchases"
    )
    # Casting to float masks rounding differences caused by summation order, so ties break deterministically.
    top_k = get_top_k_per_group(
        unpurchased, ["user_id"], [score.cast("float").desc(), "product_id"], k
    )
    return top_k.select("user_id", "place", "product_id")


def _rank_products_by_popularity(
    purchases: DataFrame, products: DataFrame
) -> DataFrame:
    sales = purchases.groupBy("product_id").agg(
        count("*").alias("buyers"), F.sum("times").alias("baskets")
    )
    product_stats = (
        products.select("product_id").join(sales, "product_id", "left").fillna(0)
    )
    return add_global_row_number(product_stats, [desc("buyers"), "product_id"], "rank")


def _candidate_popularity_ranks(users: DataFrame, k: int) -> DataFrame:
    """Generate the first ``known + k`` popularity ranks per user, at least ``k`` of which are unpurchased.

    A shared account may have bought most of the catalog, so its ranks are generated in chunks across tasks.
    """
    max_rank = col("known") + k
    chunks = users.withColumn(
        "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_CHUNK)))
    )
    ranks = sequence("first", least(max_rank, col("first") + (_RANKS_PER_CHUNK - 1)))
    return repartition_across_cluster(chunks, "user_id", "first").select(
        "user_id", explode(ranks).alias("rank")
    )


def _build_association_rules(
    baskets: DataFrame, ranked_products: DataFrame, total_baskets: int
) -> DataFrame:
    """Return ``product_id`` -> ``other_id`` rules with their probability ``gain`` and the consequent's ``buyers``."""
    pairs = skew_join(
        count_co_occurrences(baskets, _MIN_COOCCURRENCES),
        ranked_products.select("product_id", "baskets"),
        "product_id",
    )
    consequents = ranked_products.select(
        col("product_id").alias("other_id"),
        col("baskets").alias("other_baskets"),
        "buyers",
    )
    expected_count = col("baskets") * (col("other_baskets") / total_baskets)
    gain = (col("together") - expected_count) / (col("baskets") + _SHRINKAGE)
    is_strong = (col("together") > _MIN_LIFT * expected_count) & (gain >= _MIN_GAIN)
    strong_rules = skew_join(pairs, consequents, "other_id").where(is_strong)
    return strong_rules.select("product_id", "other_id", "buyers", gain.alias("gain"))
