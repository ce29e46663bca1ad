"""Connected components of a sparse graph, by repeated re-linking to smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.runtime import materialise


def _relink(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    ``edges`` has each link once, with ``a > b``. Upwards, every larger neighbour of a
    node is linked to the smallest; otherwise its smaller neighbours and itself are. The
    smallest neighbour is an aggregate combined before the shuffle, so a node with very
    many links is no single task's work.
    """
    if upwards:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = around.groupBy("a").agg(F.min("b").alias("low"))
        smallest = smallest.select("a", F.least("a", "low").alias("low"))
        linked = around.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
        linked = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        linked = linked.union(smallest.select("a", F.col("low").alias("b")))
    return linked.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Root of every linked node: rows (node, root), where root is the smallest node reachable.

    ``edges`` has two columns of one orderable type, in any direction and with repeats.
    Nodes without a link to another node are left out, as are roots themselves. Each
    pass is kept in the shared checkpoint folder. The number of passes grows with the
    logarithm of the longest chain; the driver sees only two numbers per pass.
    """
    first, second = edges.columns
    links = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    links = materialise(links.where("a > b").distinct())
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
        links = materialise(_relink(_relink(links, upwards=True), upwards=False))
