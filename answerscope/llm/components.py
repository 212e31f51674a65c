"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerscope.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for each node of ``edges`` (longs ``a``, ``b``) but the roots.

    The root is the smallest node of the component. Each round hangs every
    node's larger neighbours, then its smaller ones, under its smallest
    neighbour; the rounds end when all components are stars. Each round's edges
    are a table in the checkpoint folder, so lineage stays short.
    """
    edges = staged(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges")
    # Stars already: no root hangs under another node and no node under two.
    while edges.groupBy("a").count().where("count > 1").select("a").union(
            edges.select("a").intersect(edges.select("b"))).head(1):
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b != m").select("b", "m").union(lowest)
        edges = staged(small.toDF("a", "b").distinct(), "edges")
    return edges.toDF("node", "root")
