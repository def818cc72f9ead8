"""Each corpus operator applied to its whole table, with its usual settings.

Every function takes the session and the folder of the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.llm import archive, decontamination, exact_dedup, jaccard_join, language_model, license_scan, mixing
from cadlake.llm import sharding, simhash, spelling, toxicity, whitening
from cadlake.llm import personal_data as forms
from cadlake.sources.sinks import new_output_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def curve_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 16 shards of equal row counts along the metadata curve."""
    placed = sharding.assign_shards(_table(spark, sf_dir, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(_table(spark, sf_dir, "documents"), shingle_words=3, radius=2)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    sizes = mixing.sized(_table(spark, sf_dir, "documents"))
    rows = mixing.with_copies(sizes, mixing.mix_plan(sizes), "mix")
    taken = (F.col("size") * F.col("mix.copies")).alias("taken")
    return rows.select("doc_id", "size", "mix.source_size", "mix.target", taken, "source", "mix.copies")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words that lie in passages of benchmark items."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    hits = decontamination.with_hits(docs, _table(spark, sf_dir, "benchmark"), "hits", window=10)
    return hits.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.item_ids", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"), "hits.item_ids", "hits.spans",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, from a model that never saw the labels of a held-out quarter."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = toxicity.kept_for_tests(F.col("doc_id"))
    model = toxicity.fit(docs, _table(spark, sf_dir, "labels"), learn_from=~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(model, F.col("text"), docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of equal texts, and whether it is the one that stays."""
    return exact_dedup.exact_duplicates(_table(spark, sf_dir, "documents"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log-probability, from a model that never saw a held-out seventh."""
    held_out = language_model.kept_for_tests(F.col("doc_id"))
    scored = language_model.log_likelihoods(_table(spark, sf_dir, "documents"), learn_from=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's record, read back from a new archive of all pages."""
    path = new_output_path(spark, "page_archive")
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archive.write_archive(_table(spark, sf_dir, "pages"), path, now)
    records = archive.read_archive(spark, path)
    refers_to = F.regexp_extract(archive.header_field("WARC-Refers-To"), "<urn:page:(.*)>", 1).cast("long")
    return records.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        archive.base32_sha1(F.col("payload")).alias("payload_digest"),
        archive.header_field("WARC-Type").alias("record_type"), refers_to.alias("refers_to"),
        archive.header_field("WARC-Target-URI").alias("url"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind, and all spans."""
    found = forms.find_personal_data(_table(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != forms.CONTEXT_KIND)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in forms.KINDS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's licenses, by the notices in its text."""
    found = license_scan.find_licenses(_table(spark, sf_dir, "documents"), license_scan.notices(spark))
    names = F.array_join(F.transform("licenses", lambda x: x["license"]), ",")
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), names.alias("names"), "licenses")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whitening.whiten(_table(spark, sf_dir, "embeddings"), components=4)


def overlapping_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of texts that share most of their word shingles."""
    return jaccard_join.similar_documents(_table(spark, sf_dir, "documents"), shingle_words=5, percent=80)


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every frequent word's usual form, after one word in 31 lost a letter."""
    counts = spelling.word_counts(_table(spark, sf_dir, "documents"), min_letters=7, min_count=2, one_in=31)
    return spelling.spelling_variants(counts, times=10)
