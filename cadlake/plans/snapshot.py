"""Incremental registry snapshot: fold new answers in, one answer per (source, ID).

Applying a batch merges the held snapshot with the batch's usable answers and
keeps, per (source, cnpj), the one with the latest ``fetched_at`` (then the
largest ``response_id``). The merge is a union followed by a keep-first
window, so it is associative and idempotent: applying a batch twice, or two
batches as one, gives the same snapshot, and an older answer that arrives
late never replaces a newer one. The snapshot is a keyed table, so a batch
rewrites only the parts that hold its IDs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.operators.common import first_per_key
from cadlake.sources.registry import usable
from cadlake.sources.keyed import KeyedTable

SNAPSHOT_COLUMNS = ["source", "cnpj", "response_id", "fetched_at", "body"]


def merge_snapshot(held: DataFrame | None, arrivals: DataFrame) -> DataFrame:
    """The snapshot after folding ``arrivals`` (raw answers) into ``held``."""
    fresh = usable(arrivals).select(*SNAPSHOT_COLUMNS)
    both = fresh if held is None else held.select(*SNAPSHOT_COLUMNS).unionByName(fresh)
    return first_per_key(both, ["source", "cnpj"], [F.col("fetched_at").desc(), F.col("response_id").desc()])


def snapshot_table(spark: SparkSession, name: str) -> KeyedTable:
    return KeyedTable(spark, f"{name}/parts", ["cnpj"])


def apply_batch(table: KeyedTable, batch: DataFrame, upto: int) -> None:
    """Upsert one batch (answers with response_id <= ``upto``) and record progress.

    Answers at or below the last applied ``response_id`` are skipped, so a
    restart after a stop resumes where the last commit ended.
    """
    done = table.meta().get("last_response_id")
    if done is not None:
        if upto <= done:
            return
        batch = batch.where(F.col("response_id") > done)
    table.update(usable(batch), merge_snapshot, {"last_response_id": upto})


def refresh_registry_snapshot(spark: SparkSession, responses: DataFrame, table_name: str, n_batches: int = 4) -> DataFrame:
    """Fold ``responses`` into the snapshot in ``n_batches`` response_id ranges, in order."""
    table = snapshot_table(spark, table_name)
    bounds = responses.agg(F.min("response_id"), F.max("response_id")).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return table.read() if table.meta() else merge_snapshot(None, responses)
    step = max(1, (hi - lo + n_batches) // n_batches)
    cuts = sorted({min(hi, lo - 1 + step * (i + 1)) for i in range(n_batches)} | {hi})
    start = lo - 1
    for cut in cuts:
        batch = responses.where((F.col("response_id") > start) & (F.col("response_id") <= cut))
        apply_batch(table, batch, cut)
        start = cut
    return table.read().select(*SNAPSHOT_COLUMNS)
