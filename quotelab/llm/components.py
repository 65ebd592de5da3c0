"""Connected components by repeated connect, shortcut and alter steps (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.session import materialize


def _canonicalise_edges(raw_edges: DataFrame) -> DataFrame:
    """Deduplicate and materialize the edges, each directed from its larger endpoint `node` to the smaller `lower`."""
    edges = raw_edges.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lower")
    )
    return materialize(edges.distinct(), "component-edges")


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component. Roots themselves have no row.

    `raw_edges` has the columns `a` and `b`; duplicates, self-loops and edges with a null endpoint are ignored. A node's
    parent is the minimum of its smaller neighbours. Each iteration links a node to its grandparent and moves all other
    edges to the parents of their endpoints, until only stars remain. The iteration count is logarithmic in practice.

    Adjacency lists are never collected. The centre of a huge star is a skewed key only in a `min`, which is partially
    aggregated before the shuffle, and in joins between materialized tables, which adaptive query execution splits.
    """
    while True:
        edges = _canonicalise_edges(raw_edges)
        parents = materialize(
            edges.groupBy("node").agg(F.min("lower").alias("root")), "component-parents"
        )
        edges = edges.join(parents.toDF("lower", "beyond"), "lower", "left")
        num_edges, num_non_root_edges = edges.agg(
            F.count("*"), F.count("beyond")
        ).first()
        if not num_non_root_edges and num_edges == parents.count():
            return parents
        source = F.when(F.col("lower") == F.col("root"), F.col("node")).otherwise(
            F.col("root")
        )
        raw_edges = edges.join(parents, "node").select(
            source.alias("a"), F.coalesce("beyond", "lower").alias("b")
        )
