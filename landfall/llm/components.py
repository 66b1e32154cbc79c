"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.text import kept_table


def _hung_on_least(links: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours of each node to the least node among them and itself.

    ``upward`` does so for the neighbours above the node, else for those
    below it and the node. Minima are aggregated before they are joined back,
    so a node with very many links is never gathered into one task.
    """
    ends = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    if upward:
        ends = ends.unionByName(ends.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    hung = ends.join(least, "node")
    new = hung.where("other > node") if upward else hung
    new = new.select(F.col("other").alias("a"), F.col("least").alias("b"))
    if not upward:
        new = new.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return new.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node (``a`` or ``b`` of a link) can reach.

    Alternates the two steps of hanging neighbours on their least node until
    the links no longer change; then each hangs on the least of its
    component. Rounds grow with the logarithm of the longest chain. Returns
    ``node`` and ``component``; nodes without links don't occur.
    """
    links, before = links.select("a", "b").where("a <> b"), None
    while True:
        links = kept_table(_hung_on_least(_hung_on_least(links, upward=True), upward=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    hung = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return hung.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
