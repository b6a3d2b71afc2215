"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.common import written

MOST_BROADCAST = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it reaches: columns node, component.

    ``links`` has two columns of one ordered type, in any direction. Repeated
    links, self-links and links with a null do no harm; nodes without a link to
    another node are absent. Each round points every node's larger neighbours,
    then its smaller ones, at the smallest node around it, until nothing
    changes: the number of rounds grows with the logarithm of the longest path.
    Links of one node are never gathered in a row, so a node may have any number.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    edges, seen = written(edges, "links"), None
    while (state := _state(edges)) != seen:
        seen = state
        how = "broadcast" if state[0] <= MOST_BROADCAST else "merge"
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = both.where(F.col("to") > F.col("node")).join(least.hint(how), "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        large = written(large.distinct(), "links")
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least.hint(how), "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
        edges = written(small.where("node != to").distinct(), "links")
    return edges.select("node", F.col("to").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())
