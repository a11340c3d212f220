"""Distributed connected components, computed by alternating large-star and small-star steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tiffin.operators.skew import skew_join
from tiffin.workspace import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges between ids ``a`` and ``b``, map each ``node`` to its ``root``, the smallest id in its component.

    Roots themselves are not listed. The number of iterations is logarithmic in the component size, and the number
    of edges never grows. Minima are aggregated before the shuffle and joined back with a skew join, so no task has
    to hold all the neighbours of a node.
    """
    edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(edges.where(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest id among the node and its neighbours."""
    joined = skew_join(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = skew_join(edges, _min_neighbours(edges), "node")
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a root appears in no other edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "id"))
    return (
        endpoints.groupBy("id")
        .agg(((F.max("points") > 0) & (count("*") > 1)).alias("open"))
        .where("open")
        .count()
        == 0
    )
