"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; a bit is set if it is set in over half the hashes
of the document's word shingles. Documents whose fingerprints differ in at
most ``radius`` bits are linked, and linked documents form groups.

Comparing all fingerprints would not scale, and neither would one tree on
every executor. Two fingerprints that differ in at most two bits differ in at
most two of their eight bytes, so they agree on the other six. Each distinct
fingerprint therefore goes to one shard for every choice of the bytes left
out. A shard holds at most 65,536 fingerprints by construction (two free
bytes), each with at most 137 others within two bits. One BK-tree serves a
shard, and it travels to a task by the shuffle, not by a broadcast, because
all trees together grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.llm.common import as_bytes, python_ready, settled, text_of
from cadlake.llm.components import connected_components

HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a text in UTF-8; a text of fewer words is one shingle, and one without words gives zero."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype=">u8", count=len(words) - size + 1
    )
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


class BKTree:
    """Values by Hamming distance: each child is keyed by its distance to its parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        self.values.append(value)
        self.children.append({})
        at, new = 0, len(self.values) - 1
        while at != new:
            at = self.children[at].setdefault((value ^ self.values[at]).bit_count(), new)

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Positions of the values within ``radius``, by following only edges that can lead to one."""
        todo = [0] if self.values else []
        while todo:
            at = todo.pop()
            distance = (value ^ self.values[at]).bit_count()
            if distance <= radius:
                yield at
            todo += [child for edge, child in self.children[at].items() if abs(edge - distance) <= radius]


def _shard_links(prints: list[int], ids: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the same ids as all pairs within ``radius``, at most one for each id."""
    tree, root = BKTree(), list(range(len(ids)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, value in enumerate(prints):
        for j in tree.near(value, radius):
            if (a := top(i)) != (b := top(j)):
                root[a] = b
                yield ids[i], ids[j]
        tree.add(value)


def _linker(radius: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (shard, fingerprint, id) come sorted by shard; the last shard of a batch waits for the next one."""
        rows = np.empty((0, 3), dtype=np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                rows = np.concatenate([rows, np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])])
            bounds = np.flatnonzero(np.diff(rows[:, 0])) + 1
            bounds = np.concatenate([[0], bounds, [len(rows)] if batch is None else []]).astype(int)
            prints = rows[:, 1].view(np.uint64)
            pairs = [
                pair
                for s, e in pairwise(bounds.tolist())
                if e - s > 1
                for pair in _shard_links(prints[s:e].tolist(), rows[s:e, 2].tolist(), radius)
            ]
            rows = rows[bounds[-1] :]
            if pairs:
                a, b = zip(*pairs, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=schema)

    return link


def _printer(shingle_words: int):
    schema = pa.schema([("doc_id", pa.int64()), ("bits", pa.int64())])

    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array([fingerprint(t, shingle_words) for t in as_bytes(batch.column(1))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], schema=schema)

    return prints


def _groups_of_prints(prints: DataFrame, radius: int) -> DataFrame:
    """(bits, group, keep_id, keep_bits) for every fingerprint of a named document in stored (doc_id, bits).

    Fingerprints within ``radius`` bits are linked. ``keep_id`` is the smallest
    doc_id of the group, ``keep_bits`` its fingerprint.
    """
    distinct = prints.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("id"))
    full = 2**64 - 1
    masks = [full - sum(255 << 8 * i for i in free) for free in combinations(range(8), radius)]
    signed = [m - 2**64 if m >> 63 else m for m in masks]
    shards = F.array(*(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    sharded = distinct.select(F.explode(shards).alias("shard"), "bits", F.col("bits").alias("id"))
    sharded = sharded.repartition("shard").sortWithinPartitions("shard")
    links = sharded.mapInArrow(_linker(radius), "a long, b long")

    groups = connected_components(links)
    grouped = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "id", F.coalesce("component", "bits").alias("group")
    )
    first = grouped.groupBy("group").agg(F.min(F.struct("id", "bits")).alias("first"))
    return grouped.join(first, "group").select("bits", F.col("first.id").alias("keep_id"), F.col("first.bits").alias("keep_bits"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links of
    at most ``radius`` differing bits, the document's own included.

    A missing text counts as empty. Empty texts share the fingerprint zero and
    form a group. Rows without doc_id get their fingerprint but no group, and
    never link others. Rows that repeat a doc_id are each returned, and grouped
    by their own texts. Other columns of ``docs`` are ignored, whatever their
    names.
    """
    python_ready(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text"))
    prints = settled(rows.mapInArrow(_printer(shingle_words), "doc_id long, bits long"))
    return prints.join(_groups_of_prints(prints, radius), "bits", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("keep_id")).alias("component_id"),
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` with one row of each near-duplicate group, that of the smallest doc_id.

    Groups follow from the texts alone: rows that share a doc_id but not their
    text are different documents. Of rows that share both doc_id and
    fingerprint one stays. Rows without doc_id belong to no group and all stay.
    """
    python_ready(docs.sparkSession)

    @F.arrow_udf("long")
    def print_of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in as_bytes(texts)], pa.int64())

    # Otherwise the join's check for missing fingerprints would compute each once more.
    print_of = print_of.asNondeterministic()
    row = F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row")
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), print_of(text_of(docs)).alias("bits"), row)
    prints = settled(rows.select("doc_id", "bits"))
    kept = _groups_of_prints(prints, radius).select(F.col("keep_id").alias("doc_id"), F.col("keep_bits").alias("bits")).distinct()
    named = rows.where("doc_id IS NOT NULL").join(kept, ["doc_id", "bits"], "left_semi").dropDuplicates(["doc_id", "bits"])
    return named.select("row.*").union(docs.where("doc_id IS NULL"))
