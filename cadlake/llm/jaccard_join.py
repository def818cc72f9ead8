"""Documents whose sets of word shingles overlap, found with R-trees over count vectors.

A document's shingles are hashed into groups, and the counts of the groups
make it a point. Two sets share at most the sum of the smaller count of each
group, so a box of points whose upper corner shares too little with a document
holds none of its partners. An R-tree packs points into such boxes; the pairs
that it leaves are compared shingle by shingle.

One tree over a large corpus would be searched too often. Two sets that
overlap enough share one of their first shingles in any common order, so there
is one tree for each such shingle, with rare shingles first in the order.
Copies of a set are one point. Groups of near copies would still give all
their pairs, so a first search links each set to one partner in each tree, and
the second one only looks for pairs that are not connected yet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadlake.llm.common import group_bounds, python_ready, settled, text_of, tokens_of, whole_groups
from cadlake.llm.components import connected_components
from cadlake.operators.common import materialize

#: Groups that shingles are hashed into, and the largest count of one; the rest counts in a group of its own.
GROUPS = 256
MAX_COUNT = 255
#: Shingles that the executors are told to be frequent, at most. Others stand first in the common order.
MAX_FREQUENT = 1_000_000
LEAST_FREQUENT = 16
#: Points of a tree, and of a box. Larger trees are split.
TREE_POINTS = 4096
BOX_POINTS = 16
#: Points that walk through a tree together; bounds the memory of a step.
SEARCH_POINTS = 512


def _mixed(values: np.ndarray) -> np.ndarray:
    """Numbers spread over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted hashes; fewer words are one shingle.

    Words are hashed once for all texts, and shingles are put together for all texts at once.
    """
    tokens, lengths = tokens_of(texts)
    coded = tokens.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    hashes = hashes[coded.indices.to_numpy()]
    last = np.cumsum(lengths) - 1  # where the end of each text stands
    counts = np.where(lengths > 1, np.maximum(lengths - size, 1), 0)
    ends = np.cumsum(counts)
    starts = np.arange(counts.sum()) + np.repeat(last + 1 - lengths - (ends - counts), counts)
    last = np.repeat(last, counts)
    total = np.zeros(len(starts), dtype=np.uint64)
    for i in range(size):
        # A shingle of fewer words is filled up with ends, which no other shingle holds.
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[np.minimum(starts + i, last)]
    total = _mixed(total)
    for start, end in zip((ends - counts).tolist(), ends.tolist(), strict=True):
        total[start:end].sort()
    new = np.ones(len(total), dtype=bool)
    new[1:] = total[1:] != total[:-1]
    new[(ends - counts)[counts > 0]] = True
    return np.split(total[new], np.concatenate([[0], np.cumsum(new)])[ends])[:-1]


def _first(count: int, percent: int) -> int:
    """How many shingles of a set to look at to meet every set that overlaps by ``percent``."""
    return count - -(-percent * count // 100) + 1


def _point(hashes: np.ndarray) -> bytes:
    counts = np.bincount((hashes >> np.uint64(8)).astype(np.int64) % GROUPS, minlength=GROUPS)
    return np.minimum(counts, MAX_COUNT).astype(np.uint8).tobytes()


def _set_id(hashes: np.ndarray) -> tuple[int, int]:
    digest = xxhash.xxh3_128_digest(hashes.tobytes())
    return int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True)


SETS = "doc_id long, a long, b long, size long, point binary"


def _as_sets(size: int) -> Callable:
    """Rows (doc_id, text) as the name, size and point of their shingle set."""

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shingle_sets(batch.column(1), size)
            a, b = zip(*map(_set_id, found), strict=True) if found else ((), ())
            columns = [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(map(len, found), pa.int64())]
            points = pa.array(map(_point, found), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, points], ["doc_id", "a", "b", "size", "point"])

    return convert


def _leading(size: int, percent: int) -> Callable:
    """Twice the shingles of each text that would be looked at if none was frequent."""

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading = [s[: 2 * _first(len(s), percent)].view(np.int64) for s in shingle_sets(batch.column(0), size)]
            if leading:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(leading))], ["shingle"])

    return convert


def _frequent(texts: DataFrame, size: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, texts with each): the most frequent ones, sorted by hash."""
    counts = texts.mapInArrow(_leading(size, percent), "shingle long").groupBy("shingle").agg(F.count("*").alias("n"))
    counts = settled(counts.where(F.col("n") > LEAST_FREQUENT))
    bounds = [LEAST_FREQUENT << i for i in range(48)]
    above = counts.agg(*(F.count_if(F.col("n") > b).alias(str(b)) for b in bounds)).first()
    bound = next(b for b, rows in zip(bounds, above, strict=True) if rows <= MAX_FREQUENT)
    table = counts.where(F.col("n") > bound).toArrow()
    hashes, n = table["shingle"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], n[order]


def _first_shingles(size: int, percent: int, frequent) -> Callable:
    """The shingles by which each text's set meets others, rarest first."""

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n = frequent.value
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            first, names = [], []
            for found in shingle_sets(batch.column(0), size):
                name = _set_id(found)
                if not len(found) or name in seen:
                    continue
                seen.add(name)
                if len(known):
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    found = found[np.argsort(np.where(known[at] == found, n[at], 0), kind="stable")]
                first.append(found[: _first(len(found), percent)].view(np.int64))
                names.append(name)
            if first:
                a, b = np.repeat(np.array(names, dtype=np.int64), [len(f) for f in first], axis=0).T
                columns = [pa.array(np.concatenate(first)), pa.array(np.ascontiguousarray(a)), pa.array(np.ascontiguousarray(b))]
                yield pa.RecordBatch.from_arrays(columns, ["tree", "a", "b"])

    return convert


class CountTree:
    """Points in boxes, boxes in larger boxes, by the largest count of each group and the smallest set below."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, parts: np.ndarray) -> None:
        #: From the points themselves up to a single box: (upper corners, smallest sizes, first and last part).
        self.levels = [(points, sizes, parts, parts)]
        while len(self.levels[-1][1]) > 1:
            corners, least, low, high = self.levels[-1]
            starts = np.arange(0, len(least), BOX_POINTS)
            self.levels.append((
                np.maximum.reduceat(corners, starts), np.minimum.reduceat(least, starts),
                np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts),
            ))

    def search(self, points: np.ndarray, sizes: np.ndarray, parts: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int]]:
        """(searching points, found point) that may overlap by ``percent`` and lie in different parts."""
        top, everyone = len(self.levels) - 1, np.arange(len(sizes))
        todo = [(top, 0, everyone[i : i + SEARCH_POINTS]) for i in range(0, len(sizes), SEARCH_POINTS)]
        while todo:
            level, first, who = todo.pop()
            corners, least, low, high = (side[first : first + BOX_POINTS, None] for side in self.levels[level])
            # No sum exceeds the size of a searching set, which the type of the points can hold.
            shared = np.minimum(points[who], corners).sum(axis=2, dtype=points.dtype).astype(np.int64)
            near = (100 + percent) * shared >= percent * (sizes[who] + least)
            near &= (low != parts[who]) | (high != parts[who])
            for i in np.flatnonzero(near.any(axis=1)).tolist():
                if level == 0:
                    yield who[near[i]], first + i
                else:
                    todo.append((level - 1, (first + i) * BOX_POINTS, who[near[i]]))


def _points(counts: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """A row of counts for each set, in the smallest type that holds the sizes. The last count is what the others leave out."""
    counts = np.frombuffer(b"".join(counts.to_pylist()), np.uint8).reshape(-1, GROUPS)
    points = np.empty((len(counts), GROUPS + 1), np.min_scalar_type(sizes.max()))
    points[:, :GROUPS] = counts
    points[:, GROUPS] = sizes - counts.sum(axis=1, dtype=np.int64)
    return points


def _searcher(percent: int, one_each: bool) -> Callable:
    """Pairs of sets from rows (tree, id, size, point, part, home); with ``one_each`` one partner for each set."""

    def pairs_of(ids, sizes, parts, home, points) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        inside = np.flatnonzero(home)
        inside = inside[np.lexsort((sizes[inside], parts[inside]))]
        tree, best = CountTree(points[inside], sizes[inside], parts[inside]), ids.copy()
        for who, found in tree.search(points, sizes, parts, percent):
            other = ids[inside[found]]
            if one_each:
                best[who] = np.minimum(best[who], other)
            else:
                yield ids[who], np.full(len(who), other)
        if one_each:
            linked = best < ids
            yield ids[linked], best[linked]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            sets = [table[c].to_numpy() for c in ("id", "size", "part", "home")]
            sets.append(_points(table["point"], sets[1]))
            found = [
                pair
                for start, end in group_bounds(table.column(0).to_numpy())
                if end - start > 1
                for pair in pairs_of(*(column[start:end] for column in sets))
            ]
            if found:
                a, b = (np.concatenate(side) for side in zip(*found, strict=True))
                ends = [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))]
                yield pa.RecordBatch.from_arrays(ends, ["low", "high"])

    return search


def _candidates(members: DataFrame, points: DataFrame, percent: int, one_each: bool) -> DataFrame:
    """(low, high): sets that may overlap, from (tree, id, part, block, home)."""
    rows = members.join(points, "id").select(
        F.xxhash64("tree", "block").alias("tree"), "id", "size", "point", "part", F.col("home").cast("int").alias("home")
    )
    rows = rows.repartition("tree").sortWithinPartitions("tree")
    return rows.mapInArrow(_searcher(percent, one_each), "low long, high long").distinct()


def _hashed(size: int) -> Callable:
    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    return convert


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (low, high) whose sets overlap enough, compared shingle by shingle."""
    pairs = materialize(pairs)
    named = pairs.select(F.explode(F.array("low", "high")).alias("doc_id")).distinct()
    sets = materialize(docs.join(named, "doc_id", "left_semi").mapInArrow(_hashed(size), "id long, shingles array<long>"))
    low, high = sets.toDF("low", "low_set"), sets.toDF("high", "high_set")
    both = F.size(F.array_intersect("low_set", "high_set"))
    enough = (100 + percent) * both >= percent * (F.size("low_set") + F.size("high_set"))
    return settled(pairs.join(low, "low").join(high, "high").where(enough).select("low", "high"))


def _trees(docs: DataFrame, points: DataFrame, size: int, percent: int) -> DataFrame:
    """(tree, id, n): the sets that share each of their first shingles, and their number.

    Of trees with the same sets, only one is kept.
    """
    texts = docs.select("text")
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(texts, size, percent))
    first = texts.mapInArrow(_first_shingles(size, percent, frequent), "tree long, a long, b long")
    first = first.repartition("tree").groupBy("tree", "a", "b").agg(F.count("*").alias("texts"))
    shared = first.withColumn("n", F.count("*").over(Window.partitionBy("tree"))).where("n > 1")
    members = settled(shared.join(points.select("a", "b", "id"), ["a", "b"]).select("tree", "id"))
    names = [F.bit_xor(F.xxhash64(F.lit(seed), "id")).alias(f"name{seed}") for seed in (1, 2)]
    alike = members.groupBy("tree").agg(F.count("*").alias("n"), *names).groupBy("n", "name1", "name2")
    return materialize(members.join(alike.agg(F.min("tree").alias("tree")).select("tree", "n"), "tree"))


def _unconnected(members: DataFrame, parts: DataFrame) -> DataFrame:
    """``members`` of trees that hold several parts, with their block of the tree and whether it is their own.

    In a tree too large for one task, the sets outside its main part visit
    every block; those of the main part are connected and stay in one.
    """
    rows = members.join(parts, "id", "left").select("tree", "id", "n", F.coalesce("part", "id").alias("part"))
    rows = materialize(rows)
    mixed = rows.groupBy("tree").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    large = rows.where(F.col("n") > TREE_POINTS).groupBy("tree", "part").agg(F.count("*").alias("sets"))
    main = large.groupBy("tree").agg(F.max_by("part", F.struct("sets", "part")).alias("main"))
    blocks = F.ceil(F.col("n") / TREE_POINTS).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    visits = F.when(F.col("main").isNull() | (F.col("main") == F.col("part")), F.array(own))
    visits = visits.otherwise(F.sequence(F.lit(0), blocks - 1))
    rows = rows.join(mixed.select("tree"), "tree").join(main, "tree", "left")
    rows = rows.select("tree", "id", "part", own.alias("own"), F.explode(visits).alias("block"))
    return rows.withColumn("home", F.col("own") == F.col("block"))


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when the sets of their word shingles share at
    least ``percent`` of the shingles in either. ``component_id`` is the
    smallest doc_id that links lead to, the document's own included.

    Fewer words than a shingle has are one shingle. A text that is missing or
    has no words has an empty set and is linked with nothing. Rows without a
    doc_id get no component and link nothing; rows that repeat one count as one
    document. Other columns of ``docs`` are ignored.
    """
    spark: SparkSession = docs.sparkSession
    python_ready(spark)
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text"))
    sets = settled(docs.mapInArrow(_as_sets(shingle_words), SETS))
    of_set = [F.min("doc_id").alias("id"), F.any_value("size").alias("size"), F.any_value("point").alias("point")]
    points = materialize(sets.where("size > 0 AND doc_id IS NOT NULL").groupBy("a", "b").agg(*of_set))

    trees = _trees(docs, points, shingle_words, percent)
    point = points.select("id", "size", "point")
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / TREE_POINTS)).cast("int")
    apart = trees.select("tree", "id", F.col("id").alias("part"), block.alias("block"), F.lit(True).alias("home"))
    links = _verified(_candidates(apart, point, percent, one_each=True), docs, shingle_words, percent)
    parts = connected_components(links).toDF("id", "part")
    others = _candidates(_unconnected(trees, parts), point, percent, one_each=False)
    links = links.union(_verified(others, docs, shingle_words, percent))

    groups = connected_components(links)
    known = points.join(groups, points["id"] == groups["node"], "left")
    known = materialize(known.select("a", "b", F.coalesce("component", "id").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sets.join(known, ["a", "b"], "left").select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))
