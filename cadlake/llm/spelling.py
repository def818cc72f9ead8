"""Spelling variants: words one edit apart, grouped under their most frequent form.

Letters are dealt into groups, and a word becomes the vector of its counts in
each group. One inserted, deleted or replaced letter raises at most one count
by one and lowers at most one by one. A trie over these vectors, one level for
each group, therefore finds every word one edit away by a depth-first search
that may spend one surplus and one deficit; the words at the leaves are then
compared letter by letter.

The vocabulary grows with the corpus, so the upper levels of the trie are
shards: a word is stored in the shard of its own leading counts and searches
those that its budget can reach. Each pair of shards is searched from one side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadlake.llm.common import group_bounds, python_ready, settled, whole_groups

#: Letters counted together, one group for each level; all others, accented ones included, form the last group.
LETTER_GROUPS = ["er", "ai", "no", "ts", "lb", "ucx", "dg", "mpk", "hvjq"]
LEVELS = len(LETTER_GROUPS) + 1
#: Levels of the trie that make up the shard.
UPPER = 4
#: Counts beyond this are equal; only words of hundreds of letters have them.
MAX_COUNT = 255
#: Words up to this length are compared many at a time.
SHORT = 48
#: Searches carried down the trie together.
BLOCK = 1 << 16

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def misspelled(word: Column, doc_id: Column, one_in: int = 31) -> Column:
    """``word`` without one letter in one of ``one_in`` cases, chosen by a checksum of document and word."""
    checksum = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word).cast("binary"))
    at = (checksum % F.length(word)).cast("int")
    shorter = F.concat(word.substr(F.lit(1), at), word.substr(at + 2, F.length(word)))
    return F.when(checksum % one_in == 0, shorter).otherwise(word)


def word_counts(docs: DataFrame, min_letters: int = 7, min_count: int = 2, one_in: int | None = None) -> DataFrame:
    """(word, n): runs of Latin letters with A-Z in lower case, and how often they occur.

    Shorter and rarer words are left out. With ``one_in`` one of so many words
    loses a letter first, which tests how well misspelled words find their form.
    """
    runs = F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{min_letters},}}"), F.lit(0))
    words = docs.select(docs["doc_id"], docs["text"]).select("doc_id", F.explode(runs).alias("run"))
    word = F.translate("run", UPPER_CASE, UPPER_CASE.lower())
    words = words.select("doc_id", word.alias("word"))
    if one_in:
        words = words.select(misspelled(F.col("word"), F.col("doc_id"), one_in).alias("word"))
    counts = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _letter_counts(word: Column) -> list[Column]:
    """The counts of the trie's upper levels."""
    return [
        F.least(F.length(word) - F.length(F.translate(word, letters, "")), F.lit(MAX_COUNT))
        for letters in LETTER_GROUPS[:UPPER]
    ]


def _steps() -> list[tuple[int, ...]]:
    """Changes of the upper counts that one edit can make, one of each pair of opposites, none first."""
    steps = [s for s in product((0, 1, -1), repeat=UPPER) if s.count(1) <= 1 and s.count(-1) <= 1]
    return [s for s in steps if s >= (0,) * UPPER]


class CountTrie:
    """Words by successive letter-group counts: the children of a node are the next counts that occur below it."""

    def __init__(self, vectors: np.ndarray) -> None:
        #: Positions of the words in the order of the leaves.
        self.order = np.lexsort(vectors.T[::-1])
        ranked = vectors[self.order].astype(np.int64)
        node = np.zeros(len(vectors), dtype=np.int64)
        #: For each level, the sorted keys (parent, count) of its nodes.
        self.nodes = []
        for counts in ranked.T:
            keys, node = np.unique(node * (MAX_COUNT + 2) + counts, return_inverse=True)
            self.nodes.append(keys)
        self.first = np.searchsorted(node, np.arange(len(self.nodes[-1]) + 1))

    def search(self, vectors: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(searches, leaves) within the budgets, depth first; many searches take each step together."""
        start = np.arange(len(vectors))
        todo = [(0, start, np.zeros(len(vectors), dtype=np.int64), surplus, deficit)]
        while todo:
            level, who, node, more, less = todo.pop()
            if level == len(self.nodes):
                yield who, node
                continue
            keys = self.nodes[level]
            for step in (0, 1, -1):
                able = slice(None) if step == 0 else np.flatnonzero(more if step > 0 else less)
                who_, more_, less_ = who[able], more[able], less[able]
                if not len(who_):
                    continue
                count = vectors[who_, level] + step
                wanted = node[able] * (MAX_COUNT + 2) + count
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                found = np.flatnonzero((keys[at] == wanted) & (count >= 0))
                if len(found):
                    spent = (more_[found] & (step <= 0), less_[found] & (step >= 0))
                    todo.append((level + 1, who_[found], at[found], *spent))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one letter is inserted, deleted or replaced."""
    longer = max(len(a), len(b))
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    shorter = min(len(a), len(b))
    ahead = next((i for i in range(shorter) if a[i] != b[i]), shorter)
    behind = next((i for i in range(shorter) if a[-1 - i] != b[-1 - i]), shorter)
    return ahead + behind >= longer - 1


class Letters:
    """Words as rows of bytes, aligned at either end, to compare many pairs at once."""

    def __init__(self, words: list[bytes]) -> None:
        self.words = words
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        width = min(int(self.length.max(initial=1)), SHORT)
        self.ahead = np.array([w[:width] for w in words], dtype=f"S{width}").view(np.uint8).reshape(len(words), width)
        self.behind = np.array([w[::-1][:width] for w in words], dtype=f"S{width}").view(np.uint8).reshape(len(words), width)

    def vectors(self) -> np.ndarray:
        """Counts of each word in the lower levels' letter groups."""
        level = np.full(256, LEVELS - 1)
        for group in range(len(LETTER_GROUPS) - 1, -1, -1):
            level[list(LETTER_GROUPS[group].encode())] = group
        level[0] = LEVELS
        near = level[self.ahead]
        counts = np.stack([(near == group).sum(1) for group in range(UPPER, LEVELS)], axis=1)
        for i in np.flatnonzero(self.length > SHORT):
            counts[i] = np.bincount(level[np.frombuffer(self.words[i], np.uint8)], minlength=LEVELS)[UPPER:LEVELS]
        return np.minimum(counts, MAX_COUNT)

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the words at ``a`` and ``b`` are one edit apart, pair by pair."""
        longer = np.maximum(self.length[a], self.length[b])
        near = np.zeros(len(a), dtype=bool)
        fits = np.flatnonzero((longer <= SHORT) & (np.abs(self.length[a] - self.length[b]) <= 1))
        a_, b_, longer_ = a[fits], b[fits], longer[fits]
        width = self.ahead.shape[1]

        def same(side: np.ndarray) -> np.ndarray:
            differs = side[a_] != side[b_]
            return np.where(differs.any(1), differs.argmax(1), width)

        ahead, behind = same(self.ahead), same(self.behind)
        near[fits] = (ahead < width) & (ahead + behind >= longer_ - 1)
        for i in np.flatnonzero(longer > SHORT):
            near[i] = one_edit_apart(self.words[a[i]].decode("latin-1"), self.words[b[i]].decode("latin-1"))
        return near


PAIRS = "word string, other string, other_n long"


def _pairs_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among rows (shard, word, n, home, surplus, deficit), both ways; only home rows are searched for."""
    names = [field.split()[0] for field in PAIRS.split(", ")]
    for table in whole_groups(batches):
        shards = table.column("shard").to_numpy()
        for start, end in group_bounds(shards):
            group = table.slice(start, end - start).combine_chunks()
            home = np.flatnonzero(group["home"].to_numpy(zero_copy_only=False))
            if not len(home) or end - start < 2:
                continue
            words, n = group["word"].combine_chunks(), group["n"].combine_chunks()
            letters = Letters([w.encode("latin-1") for w in words.to_pylist()])
            vectors = letters.vectors()
            trie = CountTrie(vectors[home])
            leaves = home[trie.order]
            is_home, *budgets = (group[c].to_numpy(zero_copy_only=False) for c in ("home", "surplus", "deficit"))
            for begin in range(0, end - start, BLOCK):
                block = slice(begin, begin + BLOCK)
                for who, leaf in trie.search(vectors[block], *(b[block] for b in budgets)):
                    size = trie.first[leaf + 1] - trie.first[leaf]
                    a = np.repeat(who + begin, size)
                    b = leaves[np.repeat(trie.first[leaf] - np.cumsum(size) + size, size) + np.arange(len(a))]
                    once = (a < b) | ~is_home[a]
                    a, b = a[once], b[once]
                    near = letters.near(a, b)
                    a, b = pa.array(np.append(a[near], b[near])), pa.array(np.append(b[near], a[near]))
                    if len(a):
                        yield pa.RecordBatch.from_arrays([words.take(a), words.take(b), n.take(b)], names)


def near_words(counts: DataFrame) -> DataFrame:
    """(word, other, other_n) for every ordered pair of words one edit apart, from stored (word, n)."""
    python_ready(counts.sparkSession)
    levels = _letter_counts(F.col("word"))

    def target(step: tuple[int, ...]) -> Column:
        reached = [c + d for c, d in zip(levels, step, strict=True)]
        left = {"home": not any(step), "surplus": 1 not in step, "deficit": -1 not in step}
        to = F.struct(F.xxhash64(*reached).alias("shard"), *(F.lit(v).alias(k) for k, v in left.items()))
        return F.when(F.least(*reached) >= 0, to)

    rows = counts.select("word", "n", F.explode(F.array_compact(F.array(*map(target, _steps())))).alias("to"))
    rows = rows.select("to.shard", "word", "n", "to.home", "to.surplus", "to.deficit")
    return rows.repartition("shard").sortWithinPartitions("shard").mapInArrow(_pairs_of, PAIRS)


def spelling_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``counts``, a table (word, n) with each word once.

    ``n_near`` counts the words one edit apart. The most frequent of them, the
    first in code-point order among equals, is the word's ``form`` if it occurs
    at least ``times`` as often. ``root`` follows forms to the last one; a word
    without a form is its own root. Words hold letters up to U+00FF. An empty
    table gives an empty result.
    """
    counts = settled(counts)
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best)
    other_n = -F.col("best.rank")
    has_form = other_n >= times * F.col("n")
    words = settled(
        counts.join(near, "word", "left").select(
            "word",
            F.when(has_form, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, other_n).alias("form_n"),
        )
    )
    return words.join(_roots(words), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(words: DataFrame) -> DataFrame:
    """(word, root) for words with a form. Each round doubles how far a row has followed the forms."""
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = settled(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = further.select("word", "root")
        if further.where("next IS NOT NULL").isEmpty():
            return roots
