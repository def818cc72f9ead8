"""Personal data in texts, found by form and by context.

E-mail and IP addresses, card and phone numbers are found by their form. They
also serve as seeds: the words around them become patterns, and patterns and the
identifiers they surround form a graph. Confidence spreads through it in rounds,
from seeds to patterns and on to other identifiers. Identifiers in a context of
high confidence are reported although no form describes them: user names,
account numbers, disguised addresses. Plain words are never taken for one.

Texts are read once. What follows works on the few identifiers found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadlake.llm.common import settled, text_of

#: The kinds with a form, in the order of the report, and the kind found by context.
KINDS = ("email", "ip", "card", "phone")
CONTEXT_KIND = "identifier"

#: Each form in a variant that never reads a character more than a few times: a
#: match starts where a run of its characters does, or right after another match.
_FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Words of four characters or more with a digit, "_", "@" or "(at)", without what follows the last letter or digit.
    CONTEXT_KIND: r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D]{4})"
    r"(?:[^\x20\x09-\x0D0-9_@]*+[0-9_@]|[^\x20\x09-\x0D(]++\(at\))(?:[^\x20\x09-\x0D]*[\p{L}\p{N}])?",
}
#: A character that every match holds; texts without it are left alone.
_SIGNS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+", CONTEXT_KIND: r"[0-9_@]|\(at\)"}

#: Characters around an identifier in which its context lies.
AROUND = 48
ROUNDS = 3
#: Confidence from which a pattern reports identifiers, and the seeds it needs at least.
CONFIDENCE, SEEDS = 0.6, 3


def _finds(text: Column, kind: str) -> Column:
    """Each match with the length of the text since the match before, and the text around it."""
    form = F.lit(_FORMS[kind])
    between, matches = F.split(text, _FORMS[kind], -1), F.regexp_extract_all(text, form, F.lit(0))
    found = F.transform(
        F.arrays_zip(matches.alias("value"), F.slice(between, F.lit(1), F.size(matches)).alias("before"), F.slice(between, F.lit(2), F.size(matches)).alias("after")),
        lambda x: F.struct(
            F.lit(kind).alias("kind"), x["value"].alias("value"), F.length(x["before"]).cast("long").alias("gap"),
            F.right(x["before"], F.lit(AROUND)).alias("before"), F.left(x["after"], F.lit(AROUND)).alias("after"),
        ),
    )
    return F.when(text.rlike(_SIGNS[kind]), found)


def _luhn(digits: Column) -> Column:
    """Whether the checksum of a card number holds."""
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid() -> Column:
    """Whether a match keeps to the rules of its kind."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    count, kind = F.length(digits), F.col("kind")
    parts = F.forall(F.split("value", r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))
    return (
        F.when(kind == "ip", parts)
        .when(kind == "card", F.when(count.between(16, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", count.between(8, 15))
        .otherwise(True)
    )


def _patterns() -> Column:
    """The contexts of an identifier: the two words before it, and the words on both sides."""
    words = F.split(F.trim(F.lower("before")), r"\s+")
    after = F.regexp_extract(F.lower("after"), r"^\s*(\S+)", 1)
    last, second = F.try_element_at(words, F.lit(-1)), F.try_element_at(words, F.lit(-2))
    return F.array_compact(F.array(F.concat(second, F.lit(" "), last, F.lit(" _")), F.when(after != "", F.concat(last, F.lit(" _ "), after))))


def _confident_patterns(finds: DataFrame) -> DataFrame:
    """Patterns of high confidence, from the graph of patterns and the distinct values they surround.

    A pattern is as confident as its values are on average, with one doubtful
    value added; a value without a form is as confident as its best pattern.
    """
    edges = finds.select(F.explode("patterns").alias("pattern"), "value", "seed").groupBy("pattern", "value")
    edges = settled(edges.agg(F.max("seed").alias("seed")))
    sure = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("trust", F.lit(0.0)))
    values = edges.where("false").select("value", F.lit(0.0).alias("trust"))
    for turn in range(ROUNDS):
        weighed = edges.join(values, "value", "left")
        patterns = weighed.groupBy("pattern").agg(
            (F.sum(sure) / (F.count("*") + 1)).alias("confidence"), F.count_if("seed").alias("seeds")
        )
        patterns = settled(patterns.where(F.col("seeds") >= SEEDS))
        if turn + 1 < ROUNDS:
            values = edges.where(~F.col("seed")).join(patterns, "pattern").groupBy("value").agg(F.max("confidence").alias("trust"))
    return patterns.where(F.col("confidence") >= CONFIDENCE).select("pattern")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``; a span has kind, start, stop and value.

    Positions count characters from 0, and ``stop`` is exclusive. Spans come in
    the order of the kinds, then of the text. Identifiers found by their context
    never overlap those found by their form. A missing text counts as empty.
    Repeated rows are each returned. Other columns of ``docs`` are ignored.
    """
    text = text_of(docs)
    found = [F.coalesce(_finds(text, kind), F.array()) for kind in _FORMS]
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.flatten(F.array(*found)).alias("finds"))
    rows = settled(rows)
    finds = rows.select("row", F.posexplode("finds").alias("place", "find")).select("row", "place", "find.*")
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    finds = finds.repartition("row").withColumn("stop", F.sum(F.col("gap") + F.length("value")).over(so_far))
    finds = finds.withColumn("start", F.col("stop") - F.length("value")).withColumn("valid", _valid())
    seed = F.col("kind") != CONTEXT_KIND
    finds = finds.where("valid").withColumn("seed", seed).withColumn("patterns", _patterns())
    # Identifiers that touch a seed are part of it.
    before = Window.partitionBy("row").orderBy("start", "stop")
    reach = F.max(F.when(seed, F.col("stop"))).over(before.rowsBetween(Window.unboundedPreceding, -1))
    following = F.min(F.when(seed, F.col("start"))).over(before.rowsBetween(1, Window.unboundedFollowing))
    apart = (F.coalesce(reach, F.lit(0)) <= F.col("start")) & (F.coalesce(following, F.col("stop")) >= F.col("stop"))
    finds = settled(finds.withColumn("apart", apart).where("seed OR apart").drop("gap", "before", "after", "valid", "apart", "place"))

    known = _confident_patterns(finds)
    others = finds.where(~seed).select("row", "start", F.explode("patterns").alias("pattern")).join(known, "pattern", "left_semi")
    others = finds.where(~seed).join(others.select("row", "start").distinct(), ["row", "start"], "left_semi")
    order = F.array_position(F.array(*map(F.lit, [*KINDS, CONTEXT_KIND])), F.col("kind"))
    span = F.struct(order.alias("order"), "start", "stop", "kind", "value")
    spans = finds.where(seed).unionByName(others).groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    plain = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), s["value"].alias("value")))
    return rows.select("doc_id", "row").join(spans, "row", "left").select("doc_id", F.coalesce(plain, F.array()).alias("spans"))
