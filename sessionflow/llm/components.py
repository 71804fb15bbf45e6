"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.sources.workspace import materialize


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Per ``src`` the smallest ``dst``; ``part`` makes the later join deal both sides out anew.

    Without it the join would reuse the aggregate's partitioning, and Spark
    could not split the partition of a node with very many links.
    """
    return links.groupBy("src").agg(F.min("dst").alias("least")).withColumn("part", F.col("src") % 2)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is its smallest node.

    Rounds of two steps turn each component into a star around its smallest
    node: first every node links its larger neighbours to the smallest one it
    knows, then its smaller ones. The number of rounds grows with the logarithm
    of the number of nodes. Both steps are a partially aggregated minimum and a
    join that Spark can split, so a node linked to a third of all others is no
    hot spot. Each round is a written table: its lineage ends there.

    ``a`` and ``b`` are longs. Repeated links, links to itself and links given
    in both directions change nothing; a row with a NULL end is ignored.
    """
    links = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
    links = links.where("a != b").select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")).distinct()
    links = materialize(links, "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        both = both.withColumn("part", F.col("src") % 2)
        larger = (
            both.join(_least_neighbour(both), ["src", "part"])
            .where("dst > src")
            .select(F.col("dst").alias("src"), F.least("least", "src").alias("dst"))
            .distinct()
        )
        larger = larger.withColumn("part", F.col("src") % 2)
        smaller = (
            larger.join(_least_neighbour(larger), ["src", "part"])
            .select(F.explode(F.array("src", "dst")).alias("src"), F.col("least").alias("dst"))
            .where("src != dst")
            .distinct()
        )
        links = materialize(smaller, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)
