"""Benchmark passages in training documents, by Wu-Manber search over words.

A passage is a window of consecutive words of a benchmark item. The search
looks at the block of two words that ends where a passage could end. A shift
table says how far the search may move on when no passage has this block near
its end; most positions are never looked at. Where the shift is zero, a passage
ends in this block. The hash of all words there then selects the passages to
compare word by word, so common last words make no search longer.

Benchmarks are read in parts of a bounded number of words, one search table at
a time on the executors, so neither they nor the driver hold more than a part.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.llm.common import as_bytes, python_ready, settled, text_of

#: Benchmark words searched for at once; their tables take about 200 MB.
PART_WORDS = 1_000_000

#: Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a space.
_FOLD = bytes(
    b if b >= 128 or chr(b) in string.ascii_lowercase + string.digits else ord(chr(b).lower()) if 65 <= b <= 90 else 32
    for b in range(256)
)

HITS = "struct<n_words:bigint,n_hit:bigint,item_ids:array<string>,spans:array<struct<start:bigint,stop:bigint>>>"


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and digits and of characters beyond ASCII."""
    return text.translate(_FOLD).split()


class WuManber:
    """Finds passages of one length in words."""

    def __init__(self, passages: dict[tuple[bytes, ...], frozenset[str]], length: int) -> None:
        self.passages = passages
        self.length, self.block = length, min(2, length)
        self.skip = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        for passage in passages:
            for end in range(self.block, length + 1):
                key = passage[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.skip), length - end)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, frozenset[str]]]:
        """(first word, items) of every occurrence."""
        end, block, length, skip = self.length, self.block, self.length, self.skip
        shift = self.shift.get
        while end <= len(words):
            key = tuple(words[end - block : end])
            if move := shift(key, skip):
                end += move
                continue
            items = self.passages.get(tuple(words[end - length : end]))
            if items is not None:
                yield end - length, items
            end += 1


def search_tables(items: list[tuple[str | None, str]], window: int) -> list[WuManber]:
    """Tables for the windows of all items, one for each length that occurs.

    Equal words, and the windows of one item, share their memory.
    """
    passages: dict[int, dict[tuple[bytes, ...], frozenset[str]]] = defaultdict(dict)
    known: dict[bytes, bytes] = {}
    for item_id, text in items:
        words = [known.setdefault(word, word) for word in words_of(text.encode())]
        length, own = min(window, len(words)), frozenset({item_id} - {None})
        for start in range(len(words) - length + 1 if length else 0):
            passage = tuple(words[start : start + length])
            before = passages[length].get(passage, own)
            passages[length][passage] = before if own <= before else before | own
    return [WuManber(found, length) for length, found in sorted(passages.items())]


def _runs(hit: bytearray) -> list[dict[str, int]]:
    out, stop = [], 0
    while (start := hit.find(1, stop)) >= 0:
        stop = hit.find(0, start)
        stop = len(hit) if stop < 0 else stop
        out.append({"start": start, "stop": stop})
    return out


def _scanner(tables) -> Callable[..., Column]:
    """Column function over (text, what earlier parts of the benchmark hit)."""

    @F.arrow_udf(HITS)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for text, old in zip(as_bytes(texts), before.to_pylist(), strict=True):
            words, found, hit = words_of(text), set(old["item_ids"]), None
            for table in tables.value:
                for start, items in table.find(words):
                    hit = hit or bytearray(len(words))
                    hit[start : start + table.length] = b"\x01" * table.length
                    found |= items
            if hit:
                for span in old["spans"]:
                    hit[span["start"] : span["stop"]] = b"\x01" * (span["stop"] - span["start"])
            spans = _runs(hit) if hit else old["spans"]
            n_hit = sum(s["stop"] - s["start"] for s in spans)
            out.append({"n_words": len(words), "n_hit": n_hit, "item_ids": sorted(found), "spans": spans})
        return pa.array(out, _HITS_ARROW)

    return scan


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_HITS_ARROW = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())), ("spans", _SPANS)]
)


def _parts(spark: SparkSession, benchmark: DataFrame, part_words: int) -> Iterator[list[tuple[str | None, str]]]:
    """The items in lists of about ``part_words`` words each."""
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), text_of(benchmark).alias("body"))
    total = items.agg(F.sum(F.length("body"))).first()[0] or 0
    parts = 1 + total // (5 * part_words)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("id", "body"), F.lit(parts)) == part)
        yield [(r.id, r.body) for r in own.distinct().toLocalIterator()]


def with_hits(
    docs: DataFrame, benchmark: DataFrame, into: str, window: int = 10, part_words: int = PART_WORDS
) -> DataFrame:
    """``docs`` with a column ``into``: words, hit words, items and the hit runs of words of each text.

    A word is hit if it lies in any occurrence of ``window`` consecutive words
    of a benchmark item; an item of fewer words counts as one window. A missing
    text has no words, and items without words are never found. Repeated items
    count once. An item without an id hits words but isn't listed.
    """
    spark = docs.sparkSession
    python_ready(spark)
    nothing = F.from_json(F.lit('{"n_words":0,"n_hit":0,"item_ids":[],"spans":[]}'), HITS)
    out = docs.withColumn(into, nothing)
    for number, items in enumerate(_parts(spark, benchmark, part_words)):
        if number:
            out = settled(out)
        scan = _scanner(spark.sparkContext.broadcast(search_tables(items, window)))
        out = out.withColumn(into, scan(text_of(docs) if not number else F.coalesce("text", F.lit("")), F.col(into)))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage; see ``with_hits``."""
    hits = "benchmark hits of this text"
    return with_hits(docs, benchmark, hits, window).where(F.col(f"`{hits}`.n_hit") == 0).select(docs.columns)
