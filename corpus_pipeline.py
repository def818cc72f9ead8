"""From raw documents to training shards, in five stages.

Each stage reads the whole output of the one before and writes its own as
Parquet, so a run can be taken up at any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadlake.llm.decontamination import drop_contaminated
from cadlake.llm.mixing import mixed
from cadlake.llm.sharding import in_shards
from cadlake.llm.simhash import keep_one_per_group
from cadlake.llm.toxicity import drop_toxic, kept_for_tests
from cadlake.sources.sinks import write_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops toxic documents, by a classifier fitted to the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_toxic(docs, labels, learn_from=~kept_for_tests(labels["doc_id"]))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents so that the sources meet their target weights."""
    return mixed(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Orders the corpus along the metadata curve and cuts it into shards."""
    return in_shards(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded corpus made from the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), spark, f"corpus_{name}")
    return docs
