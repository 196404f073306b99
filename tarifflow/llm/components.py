"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow.sources.snapshot import stage


def _towards_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the larger neighbours of each node (``both_ways``), or the node and
    its smaller neighbours, to the smallest node of its neighbourhood."""
    around = links.select(F.col("node").alias("at"), F.col("to").alias("other"))
    if both_ways:
        around = around.unionAll(links.select(F.col("to").alias("at"), F.col("node").alias("other")))
    smallest = around.groupBy("at").agg(F.min("other").alias("least"))
    if both_ways:
        smallest = smallest.withColumn("least", F.least("at", "least"))
        moved = around.where("other > at")
    else:
        moved = around.unionAll(smallest.select("at", F.col("at").alias("other")))
    return (moved.join(smallest, "at").where("other > least")
            .select(F.col("other").alias("node"), F.col("least").alias("to")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for each node
    of ``links`` (two long columns) that reaches a smaller one.

    Stars around the smallest neighbour replace the links again and again
    until they stay as they are, which takes about the logarithm of the
    longest path. No step gathers a node's neighbours in one place, so a node
    with very many links is an ordinary one. Null ends and links of a node to
    itself are ignored; without links the result is empty.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    links = stage(links.where(a != b).select(F.greatest(a, b).cast("long").alias("node"),
                                             F.least(a, b).cast("long").alias("to")).distinct(), "links")

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()

    before = state(links)
    while before[0]:
        links = stage(_towards_smallest(_towards_smallest(links, True), False), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select("node", F.col("to").alias("component"))
