"""Toxic documents, by boosted trees over dense features of the text.

The lexicon comes from the labelled documents: words, and beginnings of words,
that occur in toxic ones far more often than chance allows. The features are
densities of lexicon terms, their nearness to words that address the reader,
and rates of capitals, punctuation and disguised words. An isotonic map turns
the trees' margins into shares of toxic documents.

A document's own label would make its words look more telling than they are in
new documents. So the labelled documents are dealt into folds, and each is
measured by a lexicon of the other folds; new ones are measured by that of all.
The isotonic map is fitted to documents that the trees haven't seen.
"""

from __future__ import annotations

import math
import re
import string
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadlake.llm.boosting import BoostedTrees, Isotonic
from cadlake.llm.common import in_part, python_ready, settled, text_of

#: Most labelled documents that the model learns from.
SAMPLE_ROWS = 40_000
#: Most terms in the lexicon.
LEXICON_TERMS = 3_000
#: Parts of the labelled documents, each measured by a lexicon of the others.
FOLDS = 4
#: Score from which a document counts as toxic.
THRESHOLD = 0.3

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch ihr tu toi te ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros".encode().split()
)
#: Signs that stand for letters in disguised words.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi", "*._-")
STEM_LENGTHS = (3, 5, 7)
NEAR_WORDS = 5

_CAPITALS = string.ascii_uppercase.encode()
_MARKS = string.punctuation.encode()
#: Leaves letters, the bytes of characters beyond ASCII included, and turns all else into spaces.
_LETTERS = bytes(b if b >= 128 or chr(b) in string.ascii_letters else 32 for b in range(256))
#: Quotation marks, dashes, spaces and other signs beyond ASCII; accents written as characters of their own are among them.
_FOREIGN_SIGN = re.compile(r"[^\w\x00-\x7F]")
_INNER_MARK = re.compile(r"[0-9@$!*._-]++(?=[^\W\d_])")
_DISGUISED = re.compile(r"[^\W\d_]++(?:[0-9@$!*._-]++[^\W\d_]++)+")


def kept_for_tests(doc_id: Column) -> Column:
    """The quarter of all documents whose labels no model learns from, so that its quality can be measured."""
    return in_part(doc_id, 4, 2)


def _space_for(sign: re.Match) -> str:
    return sign[0] if unicodedata.category(sign[0])[0] == "M" else " "


def _words(lowered: str) -> list[bytes]:
    if not lowered.isascii():
        lowered = _FOREIGN_SIGN.sub(_space_for, lowered)
    return lowered.encode().translate(_LETTERS).split()


def _disguised(lowered: str) -> list[bytes]:
    """Words with signs between their letters, the signs read as the letters they stand for."""
    inside = any(m.start() and lowered[m.start() - 1].isalpha() for m in _INNER_MARK.finditer(lowered))
    return [x.translate(LOOKALIKES).encode() for x in _DISGUISED.findall(lowered)] if inside else []


def terms_of(text: str) -> set[str]:
    """The distinct words of a text and their beginnings, the latter ending in an asterisk."""
    lowered = text.lower()
    words = [w.decode(errors="replace") for w in {*_words(lowered), *_disguised(lowered)}]
    return {*words, *(w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) > n)}


class Lexicon:
    """Terms with the weight of each."""

    def __init__(self, terms: dict[str, float]) -> None:
        self.terms = terms
        self.__setstate__({"terms": terms})

    def __getstate__(self) -> dict:
        return {"terms": self.terms}

    def __setstate__(self, state: dict) -> None:
        self.terms = state["terms"]
        self.weight = lru_cache(maxsize=1 << 18)(self._weight)

    def _weight(self, word: bytes) -> float:
        """Zero for a word that is no term and begins like none."""
        w = word.decode(errors="replace")
        return max(self.terms.get(x, 0.0) for x in (w, *(w[:n] + "*" for n in STEM_LENGTHS if len(w) > n)))


def features(text: str, lexicon: Lexicon) -> list[float]:
    """Numbers that describe a text; all are defined for an empty one."""
    data, lowered = text.encode(), text.lower()
    words, disguised = _words(lowered), _disguised(lowered)
    n, length = len(words) + 1, len(data) + 1
    distinct = set(words)
    weights = {w: x for w in distinct.union(disguised) if (x := lexicon.weight(w))}
    hits = [i for i, w in enumerate(words) if w in weights] if weights else []
    readers = [i for i, w in enumerate(words) if w in SECOND_PERSON] if not SECOND_PERSON.isdisjoint(distinct) else []
    near = 0
    if hits and readers:
        at = np.searchsorted(readers, hits)
        before, after = np.array([-(10**9), *readers])[at], np.array([*readers, 10**9])[at]
        near = int((np.minimum(np.array(hits) - before, after - np.array(hits)) <= NEAR_WORDS).sum())
    strong = sorted(weights.values(), reverse=True)[:3] + [0.0] * 3
    rate = lambda signs: (len(data) - len(data.translate(None, signs))) / length
    return [
        len(hits) / n, math.log1p(len(hits)), len(weights), sum(weights.values()) / math.sqrt(n), *strong[:3],
        len(readers) / n, near / n, math.log1p(near), rate(_CAPITALS), rate(_MARKS), rate(b"!"),
        len(disguised) / n, math.log(n),
    ]


def _counter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, fold, toxic documents, clean documents) of each batch of (text, toxic, fold) rows."""
    for batch in batches:
        counts: dict[int, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        for text, toxic, fold in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            counts[fold][toxic].update(terms_of(text))
        for fold, (clean, toxic) in counts.items():
            terms = list(clean.keys() | toxic.keys())
            columns = {"term": terms, "fold": [fold] * len(terms), "toxic": [toxic[t] for t in terms], "clean": [clean[t] for t in terms]}
            yield pa.RecordBatch.from_pydict(columns)


def learn_lexicons(sample: DataFrame, most: int = LEXICON_TERMS) -> list[Lexicon]:
    """A lexicon for each fold, from the rows of all others, and last one from all rows.

    ``sample`` has text, toxic (0 or 1) and fold. A lexicon holds the terms whose
    odds are raised in toxic documents even at the low end of their error;
    weights are that end.
    """
    sizes = {r.fold: (r.toxic, r.clean) for r in sample.groupBy("fold").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).collect()}
    counts = sample.select("text", "toxic", "fold").mapInArrow(_counter, "term string, fold long, toxic long, clean long")
    of_fold = [F.sum(F.when(F.col("fold") == fold, F.col(c)).otherwise(0)).alias(f"{c}{fold}") for fold in range(FOLDS) for c in ("toxic", "clean")]
    counts = settled(counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), *of_fold).where("toxic >= 4"))
    lexicons = []
    for fold in range(FOLDS + 1):
        toxic, clean = (1 + sum(n[k] for own, n in sizes.items() if own != fold) for k in (0, 1))
        a, b = (F.col(c) - F.col(f"{c}{fold}") if fold < FOLDS else F.col(c) for c in ("toxic", "clean"))
        own = counts.select("term", a.alias("a"), b.alias("b")).where("a >= 4")
        odds = F.log((F.col("a") + 0.5) / toxic) - F.log((F.col("b") + 0.5) / clean)
        error = F.sqrt(1 / (F.col("a") + 0.5) + 1 / (F.col("b") + 0.5))
        scored = own.select("term", (odds - 1.5 * error).alias("weight"), "a").where("weight > 0.3")
        best = scored.orderBy(F.desc(F.col("weight") * F.sqrt("a")), "term").limit(most)
        lexicons.append(Lexicon({r.term: r.weight for r in best.collect()}))
    return lexicons


class ToxicityModel:
    """A fitted lexicon, its trees and their calibration."""

    def __init__(self, lexicon: Lexicon, x: np.ndarray, y: np.ndarray) -> None:
        self.lexicon, self.constant = lexicon, None
        if len(np.unique(y)) < 2:
            self.constant = float(y.mean()) if len(y) else 0.0
            return
        apart = np.arange(len(y)) % 4 == 0
        if len(np.unique(y[~apart])) < 2 or len(np.unique(y[apart])) < 2:
            apart = np.ones(len(y), dtype=bool)
            self.trees = BoostedTrees().fit(x, y)
        else:
            self.trees = BoostedTrees().fit(x[~apart], y[~apart])
        self.calibration = Isotonic().fit(self.trees.margin(x[apart]), y[apart])

    def scores(self, texts: list[str]) -> np.ndarray:
        if self.constant is not None or not texts:
            return np.full(len(texts), self.constant or 0.0)
        x = np.array([features(t, self.lexicon) for t in texts])
        return self.calibration.map(self.trees.margin(x))


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model from at most ``rows`` labelled documents, chosen by the hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1); rows in which either is missing
    are left out, as are those for which ``learn_from`` (a condition on
    ``labels``) doesn't hold. Repeated texts count once. Without both labels
    the score is the share of toxic ones.
    """
    python_ready(docs.sparkSession)
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    known = known if learn_from is None else known.where(learn_from)
    known = known.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", text_of(docs).alias("text"))
    sample = texts.join(F.broadcast(known), "doc_id").select("text", "toxic")
    distinct = sample.groupBy(F.xxhash64("text").alias("key"))
    sample = settled(distinct.agg(F.max_by("text", "toxic").alias("text"), F.max("toxic").alias("toxic")))
    sample = sample.withColumn("fold", F.pmod("key", F.lit(FOLDS)).cast("int"))
    lexicons = learn_lexicons(sample)
    shared = docs.sparkSession.sparkContext.broadcast(lexicons)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, text, toxic, fold in (batch.columns for batch in batches):
            values = [features(t, shared.value[f]) for t, f in zip(text.to_pylist(), fold.to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([key, toxic, pa.array(values, pa.list_(pa.float64()))], ["key", "toxic", "x"])

    table = sample.select("key", "text", "toxic", "fold").mapInArrow(measure, "key long, toxic int, x array<double>").toArrow()
    table = table.sort_by("key")
    x = np.array(table["x"].to_pylist(), dtype=float)
    return ToxicityModel(lexicons[-1], x, table["toxic"].to_numpy().astype(float))


def score(model: ToxicityModel, text: Column, docs: DataFrame) -> Column:
    """The share of toxic documents among those like this one, from 0 to 1."""
    python_ready(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts.to_pylist()), pa.float64())

    return scores(F.coalesce(text, F.lit("")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, learn_from: Column | None = None) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``; a missing text counts as empty."""
    return docs.where(score(fit(docs, labels, learn_from), docs["text"], docs) < threshold)
