"""Frame-level building blocks shared by the operators.

``first_per_key`` keeps one whole row per key with a total order. It is
written as ``row_number() == 1`` so Spark plans a partial ``WindowGroupLimit``
before the shuffle: each map task forwards at most one row per key, so a hot
key that holds a third of all rows still moves only one row per task.

``lookup_join`` joins a large fact table to a derived lookup table. Nothing is
computed before a result is asked for; adaptive execution broadcasts a lookup
that turns out small and splits hot keys of a large one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadlake.sources.sinks import checkpoint_dir

# Largest fixed dimension table (estimated bytes) that is broadcast: official
# city lists and metro catalogs hold a few thousand rows, well under 1 MB.
MAX_DIMENSION_BYTES = 64 * 1024 * 1024


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row by ``order`` (which must be total)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes, taken without running a job.

    For scans of files it is derived from the file sizes, and filters,
    projections and explosions of a scan never raise it above what the scan
    reads, so it bounds small dimension tables from above.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_dimension(df: DataFrame, max_bytes: int = MAX_DIMENSION_BYTES) -> DataFrame:
    """Broadcast hint for a small dimension, after checking its size.

    The size comes from plan statistics, so the check costs no job. A
    dimension estimated above ``max_bytes`` is returned without a hint, and
    the join falls back to a shuffle join (adaptive execution may still
    broadcast it once its real size is known).
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the session's checkpoint folder and read it back.

    Used for registry records that a row-level lookup joins: read from a table,
    they get a shuffle of their own, so Spark can split a hot ID. The result no
    longer depends on its lineage, so a lost executor re-reads the table
    instead of recomputing it, and the plan is computed exactly once.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "cadlake-lookups", uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def spread(lookup: DataFrame) -> DataFrame:
    """``lookup`` dealt out evenly, so that a join gives it a shuffle of its own.

    A lookup that an aggregation made is already dealt out by its key. A join
    relies on this, and Spark can't split its hot keys; after ``spread`` it can.
    """
    return lookup.repartition(int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def lookup_join(facts: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join of facts to a derived lookup with one row per ``on``; hot keys are split among tasks."""
    return facts.join(spread(lookup), list(on), "left")
