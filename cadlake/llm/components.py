"""Connected components of a large set of links, by alternating star contractions.

Each round first links the larger neighbours of every node to its smallest
neighbour, then the smaller ones. Links never outnumber those of the start,
neighbour lists are never gathered, and the number of rounds grows with the
logarithm of the size of a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.llm.common import settled
from cadlake.operators.common import spread


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component.

    ``links`` has two columns of integers, in any order and with repeats. Links
    with a missing end, or from a node to itself, say nothing.
    """
    a, b = (F.col(c) for c in links.columns)
    links = settled(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct()
    )
    before = _state(links)
    while before[0]:
        both = links.union(links.select("parent", "node"))
        lowest = both.groupBy("node").agg(F.min("parent").alias("low"))
        lowest = lowest.select("node", F.least("node", "low").alias("low"))
        large = both.join(spread(lowest), "node").where("parent > node").select(F.col("parent").alias("node"), "low")
        large = large.distinct()
        lowest = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(spread(lowest), "node").select(
            F.when(F.col("low") == F.col("least"), F.col("node")).otherwise(F.col("low")).alias("node"),
            F.col("least").alias("parent"),
        )
        links = settled(small.distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select("node", F.col("parent").alias("component"))
