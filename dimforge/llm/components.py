"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.session import materialize


def _toward_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and it.

    ``both_ways`` looks at all neighbours and moves the larger ones; else only
    smaller neighbours count, and the node moves with them.
    """
    pairs = links.select(F.col("node").alias("at"), F.col("label").alias("other"))
    if both_ways:
        pairs = pairs.union(pairs.select("other", "at"))
    least = pairs.groupBy("at").agg(F.min("other").alias("least")).select("at", F.least("at", "least").alias("least"))
    met = pairs.join(least, "at")
    moved = met.where("other > at") if both_ways else met.union(least.select("at", F.col("at").alias("other"), "least"))
    return moved.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("label")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node but the smallest of its component, which is the
    label, from ``links`` of (node, label) in any direction.

    The two kinds of steps are taken in turn until nothing changes.  Each round's
    links are written out, so their number stays linear and lineage short; every
    step is an aggregation and a join that Spark can split for a crowded node.
    """
    now = materialize(links.select(F.greatest("node", "label").alias("node"), F.least("node", "label").alias("label"))
                      .where("node != label").distinct())
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first()
    seen = mark(now)
    while seen[0]:
        now = materialize(_toward_smallest(_toward_smallest(now, both_ways=True), both_ways=False))
        before, seen = seen, mark(now)
        if before == seen:
            break
    return now
