"""Sharding a corpus along a Hilbert curve through its metadata.

Language, source and text size are quantised and form a point in a small cube.
Rows are sorted by the point's position on a Hilbert curve and cut into runs of
equal length. A shard then covers a compact region of the cube, and readers that
filter by any of the dimensions can skip most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cadlake.llm.common import python_ready, settled, text_of

#: Bits per dimension: each is quantised into at most 32 levels.
BITS = 5


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of coordinates below ``2**bits``."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotations and reflections of each level
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(high, x[0] ^ (q - 1), x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip = np.where((x[n - 1] & q) > 0, flip ^ (q - 1), flip)
        q >>= 1
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for i in range(n):
            index = index << 1 | (x[i] >> bit & 1)
    return index


@F.pandas_udf(LongType())
def _on_curve(points: pd.Series) -> pd.Series:
    return pd.Series(hilbert_index(np.stack(points.to_numpy()), BITS) if len(points) else [], dtype="int64")


def _levels(values: DataFrame, name: str) -> list:
    """At most ``2**BITS - 1`` cuts that split the rows into about equal parts by ``name``.

    The running sum goes over distinct values, of which these columns have few.
    """
    counts = values.where(F.col(name).isNotNull()).groupBy(name).agg(F.count("*").alias("rows"))
    order, whole = Window.orderBy(name), Window.partitionBy()
    before = F.sum("rows").over(order) - F.col("rows")
    level = F.floor(before * (2**BITS - 1) / F.sum("rows").over(whole))
    cuts = counts.withColumn("level", level).groupBy("level").agg(F.min(name).alias("cut"))
    return sorted(r.cut for r in cuts.collect())


def _level(value: Column, cuts: list) -> Column:
    """The number of cuts up to ``value``; zero for a missing one."""
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= value))


#: A row's metadata: what the curve runs through, and what orders rows at the same point.
FACTS = ["lang", "source", "size", "text_crc32", "doc_id"]


def _facts(docs: DataFrame) -> dict[str, Column]:
    text = text_of(docs)
    return {
        "lang": docs["lang"].cast("string"),
        "source": docs["source"].cast("string"),
        "size": (F.octet_length(text) + 1).cast("long"),
        "text_crc32": F.crc32(text.cast("binary")),
        "doc_id": docs["doc_id"].cast("long"),
    }


def _magnitude(size: Column) -> Column:
    """Text size in steps of about 9 %, of which there are a few hundred at any corpus size."""
    return F.floor(F.log2(size) * 8)


def _place(facts: dict[str, Column], cuts: dict[str, list]) -> Column:
    """What the order goes by: the point's position on the curve, then checksum, id and size."""
    values = {"lang": facts["lang"], "source": facts["source"], "magnitude": _magnitude(facts["size"])}
    curve = _on_curve(F.array(*(_level(value, cuts[name]) for name, value in values.items())))
    return F.struct(curve.alias("curve"), *(facts[name].alias(name) for name in ("text_crc32", "doc_id", "size")))


def _ranked(docs: DataFrame) -> tuple[DataFrame, int, dict[str, list]]:
    """(place, rank) of every row, with ranks from 0 without gaps; the row count; the cuts of each dimension.

    Sorted partitions number their own rows; only the partitions' row counts
    are added up on the driver.
    """
    python_ready(docs.sparkSession)
    rows = settled(docs.select([column.alias(name) for name, column in _facts(docs).items()]))
    dimensions = rows.select("lang", "source", _magnitude(F.col("size")).alias("magnitude"))
    cuts = {name: _levels(dimensions, name) for name in dimensions.columns}
    placed = rows.select(_place({name: F.col(name) for name in FACTS}, cuts).alias("place"))
    ordered = placed.repartitionByRange("place").sortWithinPartitions("place")
    ordered = settled(ordered.withColumn("at", F.monotonically_increasing_id()))
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    starts, total = [], 0
    for r in ordered.groupBy(part.alias("part")).count().orderBy("part").toLocalIterator():
        starts.append((r.part, total))
        total += r["count"]
    offsets = docs.sparkSession.createDataFrame(starts, "part long, start long")
    ranked = ordered.withColumn("part", part).join(F.broadcast(offsets), "part")
    return ranked.select("place", (F.col("start") + within).alias("rank")), total, cuts


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, curve, shard, slot): runs of the curve order, row counts at most one apart.

    Copies of a text that share language and source are neighbours. ``size`` is
    the text's UTF-8 bytes plus one. A missing text counts as empty, a missing
    language or source as the lowest level, and a missing id sorts first.
    Repeated rows each get a slot. Other columns of ``docs`` are ignored.
    """
    ranked, total, _ = _ranked(docs)
    shard = F.expr(f"rank * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).select(
        "place.doc_id", "place.size", "place.text_crc32", "place.curve",
        F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot"),
    )


def in_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """All columns of ``docs`` and the row's ``shard``, in the order of the curve, ready to be written.

    The first place of each shard is known from the metadata alone, so texts
    are moved once, into their order. Rows that agree in id and text share a
    shard. A column ``shard`` of the input is replaced.
    """
    ranked, total, cuts = _ranked(docs)
    firsts = [(shard * total + shards - 1) // shards for shard in range(1, shards)]
    found = ranked.where(F.col("rank").isin(firsts)).select("place").sort("place").collect()
    here = "place of this row"
    rows = docs.withColumn(here, _place(_facts(docs), cuts))
    begins = [F.struct(*(F.lit(v).cast("long").alias(k) for k, v in x.place.asDict().items())) for x in found]
    shard = F.size(F.filter(F.array(*begins), lambda first: first <= F.col(f"`{here}`"))) if begins else F.lit(0)
    rows = rows.withColumn("shard", shard)
    columns = [c for c in docs.columns if c.lower() != "shard"]
    return rows.repartitionByRange(here).sortWithinPartitions(here).select(*columns, "shard")
