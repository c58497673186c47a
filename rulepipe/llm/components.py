"""Connected components of a large graph, with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulepipe.storage import shared_root


#: Links that one task holds. A graph that shrinks takes fewer tasks and files with every round.
TASK_LINKS = 1_000_000


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (columns a and b); a component is named by its least node.

    Each round hangs every node's neighbours below the least of them, first its larger neighbours,
    then its smaller ones. Long chains shorten by half a round, and what is left is one star per
    component. No step gathers a node's neighbours, however many there are; every round is written to
    the shared checkpoint folder. Loops and repeated links do no harm.
    """
    shared_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, count = None, edges.count()
    while True:
        tasks = count // TASK_LINKS + 1
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_least_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct().coalesce(tasks).checkpoint()
        smaller = larger.join(_least_neighbour(larger), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = smaller.where("a <> b").distinct().coalesce(tasks).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, count = state, state[0]
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
