"""Streaming operators: registry snapshot, v2 report, quality counts and fetch list."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.operators.branches import counts_of_sheet_ids, establishment_counts, other_establishments
from cadlake.operators.common import first_per_key, materialize
from cadlake.operators.ids import valid_id_rows
from cadlake.plans.enrich_v2 import DEFAULT_AS_OF, QUALITY_COLUMNS, enrich_rows_v2, source_location_quality
from cadlake.plans.snapshot import merge_snapshot, snapshot_table
from cadlake.sources.keyed import PART, KeyedTable
from cadlake.sources.registry import FALLBACK, PRIMARY, company_groups, usable
from cadlake.sources.sinks import output_root
from cadlake.sources.tables import SCHEMAS
from cadlake.sources.versioned import VersionedTable

FIRST_ROW_FIELDS = ["row_ord", "empresa", "uf_preco", "municipio"]


def stream_source_path(path: str) -> str:
    """The path to give a file stream for a table stored as a folder or as one file.

    A file stream watches a folder; a table landed as a single Parquet file is
    watched through a glob that matches exactly that file.
    """
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")
    return path


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def run_to_end(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through ``handler(batch_df, epoch)`` and stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def checkpoint_of(spark: SparkSession, name: str) -> str:
    return os.path.join(output_root(spark), name, "_checkpoint")


def stream_latest_responses(spark: SparkSession, responses_path: str, name: str) -> DataFrame:
    """Keep the registry snapshot current while answers stream in."""
    table = snapshot_table(spark, name)

    def upsert(batch: DataFrame, epoch: int) -> None:
        table.update(usable(batch), merge_snapshot, {"epoch": epoch})

    run_to_end(read_stream(spark, responses_path, "registry_responses"), upsert, checkpoint_of(spark, name))
    return table.read()


def first_rows_stream(sheet_rows: DataFrame) -> DataFrame:
    """Streaming first row per valid ID, when it is new or changes: ``cnpj_limpo`` and a struct ``first``.

    A streaming aggregation: Spark's state store keeps the smallest row_ord
    per ID, so each micro-batch touches only the state of the IDs it carries,
    and a row that arrives late but sorts earlier replaces the held one. Each
    row carries the time of its micro-batch, which the current one compares
    with its own; IDs whose first row came earlier are not handed over again.
    """
    stamped = valid_id_rows(sheet_rows).withColumn("since", F.current_timestamp())
    row = F.struct(*FIRST_ROW_FIELDS, "since")
    firsts = stamped.groupBy("cnpj_limpo").agg(F.min_by(row, F.col("row_ord")).alias("first"))
    return firsts.where(F.col("first.since") == F.current_timestamp())


def current_report(spark: SparkSession, log_path: str) -> DataFrame | None:
    """The report held by an append-only log: per ID, the row of its smallest row_ord.

    A micro-batch replayed after a stop appends the same rows again under
    the same epoch; keeping one row per ID removes them.
    """
    try:
        log = spark.read.parquet(log_path)
    except AnalysisException:
        return None
    return first_per_key(log, ["cnpj_limpo"], [F.col("row_ord"), F.col("_epoch").desc()]).drop("_epoch")


def stream_enrich_v2(
    spark: SparkSession,
    sheet_path: str,
    responses: DataFrame,
    gazetteer: DataFrame,
    metro_clean: DataFrame,
    name: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    on_rows=None,
) -> DataFrame:
    """Enrich sheet rows as they arrive; the report holds one row per valid ID.

    The first row per ID is a streaming aggregation in update mode, so each
    micro-batch hands over only the IDs whose first row is new or changed.
    Those rows are enriched and appended to the report log tagged with
    the epoch; the write per batch is proportional to the batch, not to the
    report. ``on_rows(rows, epoch)`` gets the new report rows of every batch.
    """
    log_path = os.path.join(output_root(spark), name, "report_log")

    def process(batch: DataFrame, epoch: int) -> None:
        # The enrichment reads its rows several times, and each time would run the streaming aggregation and its state again.
        rows = materialize(batch.select("cnpj_limpo", "first.*").drop("since"))
        enriched = enrich_rows_v2(rows, responses, gazetteer, metro_clean, as_of)
        if on_rows is not None:
            enriched = materialize(enriched)
        enriched.withColumn("_epoch", F.lit(epoch)).write.mode("append").parquet(log_path)
        if on_rows is not None:
            on_rows(enriched, epoch)

    firsts = first_rows_stream(read_stream(spark, sheet_path, "sheet_rows"))
    run_to_end(firsts, process, checkpoint_of(spark, f"{name}/first_seen"), output_mode="update")
    report = current_report(spark, log_path)
    if report is None:
        empty = spark.createDataFrame([], SCHEMAS["sheet_rows"]).withColumn("cnpj_limpo", F.lit(None).cast("string"))
        report = enrich_rows_v2(empty.select("cnpj_limpo", *FIRST_ROW_FIELDS), responses, gazetteer, metro_clean, as_of)
    return report


def _lowest_row(held: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Per ID, the report row of its smallest row_ord."""
    both = rows if held is None else held.unionByName(rows)
    return first_per_key(both, ["cnpj_limpo"], [F.col("row_ord")])


def stream_quality_counts(
    spark: SparkSession, sheet_path: str, responses: DataFrame, gazetteer: DataFrame, metro_clean: DataFrame, name: str
) -> DataFrame:
    """Per-source location quality counts, republished after every micro-batch.

    A keyed table holds what is counted of each ID. A micro-batch changes some
    of its parts; only these are counted again and replace their old counts,
    so an ID whose first row changed leaves its old group, and a replayed batch
    changes nothing.
    """
    counted = KeyedTable(spark, f"{name}/counted", ["cnpj_limpo"])
    by_part, totals = VersionedTable(spark, f"{name}/part_counts"), VersionedTable(spark, f"{name}/counts")

    def publish(rows: DataFrame, epoch: int) -> None:
        changed = counted.update(rows.select("cnpj_limpo", "row_ord", *QUALITY_COLUMNS), _lowest_row)
        changed = source_location_quality(changed.withColumn(PART, counted.part()), PART)
        held = by_part.read()
        if held is not None:
            changed = materialize(changed)
            changed = held.join(changed.select(PART).distinct(), PART, "left_anti").unionByName(changed)
        counts = by_part.commit(changed.coalesce(1), {"epoch": epoch})  # a row for each part and source
        figures = [c for c in counts.columns if c not in (PART, "fonte")]
        totals.commit(counts.groupBy("fonte").agg(*(F.sum(c).alias(c) for c in figures)), {"epoch": epoch})

    stream_enrich_v2(spark, sheet_path, responses, gazetteer, metro_clean, name, on_rows=publish)
    return totals.read()


def stream_branch_stats(spark: SparkSession, sheet_rows: DataFrame, responses_path: str, name: str) -> DataFrame:
    """Branch counts of every sheet ID, kept current while fallback answers stream in.

    The state store keeps the counts of each ID's latest answer. A micro-batch
    appends the counts of the IDs it touched to the counts table, so its cost
    follows the batch; readers take the last counts of each ID. A batch
    replayed after a stop appends the same counts again, which changes nothing.
    """
    table = os.path.join(output_root(spark), name, "counts")

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.select("cnpj_consultado", "counts.*", F.lit(epoch).alias("_epoch")).write.mode("append").parquet(table)

    answers = read_stream(spark, responses_path, "registry_responses").where(F.col("source") == FALLBACK)
    lists = company_groups(usable(answers), "fetched_at", "response_id")
    others = other_establishments(F.col("cnpj"), F.coalesce(F.col("branches"), F.array()))
    counts = F.struct(*establishment_counts(F.col("others")))
    latest = lists.withColumn("others", others).groupBy(F.col("cnpj").alias("cnpj_consultado")).agg(
        F.max_by(counts, F.struct("fetched_at", "response_id")).alias("counts")
    )
    run_to_end(latest, publish, checkpoint_of(spark, f"{name}/latest"), output_mode="update")
    try:
        stored = spark.read.parquet(table)
    except AnalysisException:  # no answer has arrived yet
        columns = "cnpj_consultado string, establishments long, active long, branches long, states long, _epoch long"
        stored = spark.createDataFrame([], columns)
    return counts_of_sheet_ids(sheet_rows, first_per_key(stored, ["cnpj_consultado"], [F.col("_epoch").desc()]))


def _add_up(held: DataFrame | None, news: DataFrame) -> DataFrame:
    """Per ID, its sheet rows, the first of them, and whether it was answered."""
    both = news if held is None else held.unionByName(news)
    return both.groupBy("cnpj").agg(
        F.sum("n_rows").alias("n_rows"), F.min("first_row_ord").alias("first_row_ord"), F.bool_or("answered").alias("answered")
    )


def stream_pending_lookups(spark: SparkSession, sheet_path: str, responses_path: str, name: str) -> DataFrame:
    """Fetch list kept current while sheet rows and registry answers both stream in.

    Both streams update one keyed table of IDs, which holds how many sheet rows
    name an ID and whether the primary source answered it; the list is what is
    named and not answered. A micro-batch rewrites only the parts of its IDs,
    in the state and in the published list.
    """
    state, fetch_list = KeyedTable(spark, f"{name}/ids", ["cnpj"]), KeyedTable(spark, f"{name}/fetch_list", ["cnpj"])

    def publish(ids: DataFrame) -> None:
        """Replace the list's parts by what is pending of ``ids``, all IDs of these parts."""
        fetch_list.update(ids, lambda _, now: now.where("n_rows > 0 AND NOT answered").drop("answered"))

    def on_rows(batch: DataFrame, epoch: int) -> None:
        if state.meta().get("rows_epoch", -1) >= epoch:
            publish(state.read())  # a replayed batch: its rows are counted, but perhaps not published
            return
        rows = valid_id_rows(batch).select(F.col("cnpj_limpo").alias("cnpj"), F.lit(1).cast("long").alias("n_rows"),
                                           F.col("row_ord").alias("first_row_ord"), F.lit(False).alias("answered"))
        publish(state.update(_add_up(None, rows), _add_up, {"rows_epoch": epoch}))

    def on_answers(batch: DataFrame, epoch: int) -> None:
        answers = batch.where(F.col("source") == PRIMARY).select(
            "cnpj", F.lit(0).cast("long").alias("n_rows"), F.lit(None).cast("long").alias("first_row_ord"), F.lit(True).alias("answered")
        )
        publish(state.update(_add_up(None, answers), _add_up))

    run_to_end(read_stream(spark, sheet_path, "sheet_rows"), on_rows, checkpoint_of(spark, f"{name}/ids_rows"))
    run_to_end(read_stream(spark, responses_path, "registry_responses"), on_answers, checkpoint_of(spark, f"{name}/ids_answers"))
    pending = fetch_list.read()
    return spark.createDataFrame([], "cnpj string, n_rows long, first_row_ord long") if pending is None else pending
