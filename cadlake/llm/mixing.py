"""Mixing sources to target weights by repeating documents.

Words are summed by source and shared out by weight; a source's repetition
rate is its target over its size. Each document is taken floor(rate) times,
and once more with a probability equal to the fraction, decided by a hash of
its id, so that reruns take the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadlake.llm.common import WORD, bounded_broadcast, settled, text_of

#: Largest table of sources (two strings' worth of bytes a row) sent to every executor.
BROADCAST_SOURCES = 200_000


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in the order of their names, the missing one last, get the
    ``weights`` in turn. Together they get ``share`` times the size of the
    corpus, but none more than ``most`` times its own size; what is left over
    goes to the others by weight.

    With the sources in the order of size over weight, those that reach their
    limit come first, so running sums tell where the limits end. The table has
    one row per source, which a single window can order at any corpus size.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.col("place"), F.lit(len(weights))) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("place", (F.row_number().over(by_name) - 1).cast("int")).withColumn("weight", weight)

    limit = F.col("source_size") * most
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    sources = sources.withColumn("per_weight", left / F.sum("weight").over(after))
    # The first source that stays under its limit sets the amount per weight of all that follow.
    under = F.when(F.col("per_weight") * F.col("weight") < limit, F.struct("source_size", "weight", "place", "per_weight"))
    first = F.min(F.when(under.isNotNull(), F.struct(F.col("source_size") / F.col("weight"), "place", "per_weight")))
    amount = first.over(everything)["per_weight"]
    target = F.least(limit, F.coalesce(amount * F.col("weight"), limit))
    return sources.select("source", "source_size", target.alias("target"))


#: Seeds tried for each source.
SEEDS = 32


def copies(rate: Column, doc_id: Column, seed: Column) -> Column:
    """How often to take a document: the whole part of ``rate``, and once more by the hash of its id."""
    draw = F.pmod(F.xxhash64(doc_id, seed), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("long")


def mix_plan(sizes: DataFrame, **settings) -> DataFrame:
    """(source, source_size, target, rate, seed) from the (doc_id, source, size) rows of a corpus.

    Few long documents can move a source far off its target, so several seeds
    are tried for each source, and the one whose copies come nearest is used.
    """
    targets = settled(source_targets(sizes, **settings))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    targets = bounded_broadcast(targets.withColumn("rate", rate).withColumnRenamed("source", "name"), BROADCAST_SOURCES)
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["name"]))
    taken = [F.sum(F.col("size") * copies(F.col("rate"), F.col("doc_id"), F.lit(seed))) for seed in range(SEEDS)]
    tried = F.array(*(F.struct(F.abs(F.col("target") - F.col(f"taken{k}")), F.lit(k).alias("seed")) for k in range(SEEDS)))
    found = rows.groupBy("name", "source_size", "target", "rate").agg(*(t.alias(f"taken{k}") for k, t in enumerate(taken)))
    return found.select(F.col("name").alias("source"), "source_size", "target", "rate", F.array_min(tried)["seed"].alias("seed"))


def sized(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size) of every row; ``size`` is the text's number of words, 0 for a missing one."""
    return settled(docs.select("doc_id", "source", word_count(text_of(docs)).alias("size")))


def with_copies(docs: DataFrame, plan: DataFrame, into: str) -> DataFrame:
    """``docs`` with a struct ``into`` of its source's size and target and the row's number of ``copies``.

    Rows without words are repeated like the others of their source; a source
    without any words keeps each row once. Rows that share an id are taken
    equally often, and rows without one together.
    """
    mix = F.struct("source_size", "target", "rate", "seed").alias("mix of a source")
    plan = bounded_broadcast(settled(plan.select(F.col("source").alias("name of a source"), mix)), BROADCAST_SOURCES)
    rows = docs.join(plan, docs["source"].eqNullSafe(plan["name of a source"]))
    mix = rows["mix of a source"]
    number = copies(mix["rate"], docs["doc_id"], mix["seed"])
    value = F.struct(mix["source_size"].alias("source_size"), mix["target"].alias("target"), number.alias("copies"))
    return rows.select(*docs, value.alias(into))


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The corpus of the mix: the rows of ``docs``, each as often as it is to be taken."""
    into = "mix of this row"
    rows = with_copies(docs, mix_plan(sized(docs), **settings), into)
    again = F.explode(F.sequence(F.lit(1), F.col(f"`{into}`.copies"))).alias("copy of this row")
    return rows.where(F.col(f"`{into}`.copies") > 0).select(*docs.columns, again).select(docs.columns)
