"""Per-batch enrichment kept in one results table.

A batch is the sheet rows uploaded on one calendar date. Rows are deduplicated
per (batch, ID), so an ID seen in two batches appears once in each, exactly as
separate runs would produce.

Each stored row remembers what it was made from: a checksum of the sheet row
and of the answer that its ID resolved to, and one of the official places of
its state. A run compares these with the current ones and enriches only the
rows that are new or differ, so results follow new sheets, new answers and new
city lists, and nothing else is computed again. A run's rows form one version,
which counts once its name is in the list of runs, written last.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.operators.common import broadcast_dimension, first_per_key, materialize
from cadlake.operators.ids import valid_id_rows
from cadlake.plans.enrich_v2 import DEFAULT_AS_OF, enrich_rows_v2
from cadlake.sources.registry import answers_of, resolved_answers
from cadlake.sources.sinks import output_root

#: A stored row that its batch no longer has.
GONE = "_gone"
MADE_FROM = ["_content", "_places"]


def first_rows(sheet_rows: DataFrame) -> DataFrame:
    """The first sheet row of every ID in every upload date."""
    rows = valid_id_rows(sheet_rows).withColumn("batch_date", F.to_date("uploaded_at"))
    return first_per_key(rows, ["batch_date", "cnpj_limpo"], [F.col("row_ord")]).select(
        "batch_date", "row_ord", "cnpj_limpo", "empresa", "uf_preco", "municipio"
    )


def _checksum(*values: str) -> Column:
    return F.xxhash64(*(F.coalesce(F.col(v).cast("string"), F.lit("\0")) for v in values))


def _with_content(rows: DataFrame, responses: DataFrame) -> DataFrame:
    """``rows`` with a checksum of each and of the answer that its ID resolves to."""
    answers = resolved_answers(responses.withColumn("text", F.xxhash64("body")), "text").withColumnRenamed("cnpj", "cnpj_limpo")
    content = _checksum("row_ord", "empresa", "uf_preco", "municipio", "source", "response_id", "text")
    return rows.join(answers, "cnpj_limpo", "left").select(*rows.columns, content.alias("_content"))


def _places_by_state(gazetteer: DataFrame, metro_clean: DataFrame) -> DataFrame:
    """(_state, _now): a checksum of each state's official cities and metro members."""
    cities = gazetteer.select("uf", _checksum("ord", "name_folded").alias("place"))
    members = metro_clean.select("uf", _checksum("catalog", "city", "region").alias("place"))
    total = F.sum(F.col("place").cast("decimal(20,0)")).cast("decimal(38,0)")
    return cities.union(members).groupBy(F.col("uf").alias("_state")).agg(total.alias("_now"))


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _current(spark: SparkSession, table_name: str) -> DataFrame | None:
    """The latest version of every stored row, or None before the first run."""
    root = os.path.join(output_root(spark), table_name)
    runs, rows = _read(spark, os.path.join(root, "runs")), _read(spark, os.path.join(root, "rows"))
    if runs is None or rows is None:
        return None
    whole = rows.join(F.broadcast(runs), "version", "left_semi")  # one short name for each run
    return first_per_key(whole, ["batch_date", "cnpj_limpo"], [F.col("version").desc()]).where(~F.col(GONE))


def current_results(spark: SparkSession, table_name: str) -> DataFrame | None:
    """The latest report of every upload date, or None before the first run."""
    current = _current(spark, table_name)
    return None if current is None else current.drop("version", GONE, *MADE_FROM)


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["batch_date"].eqNullSafe(b["batch_date"]) & (a["cnpj_limpo"] == b["cnpj_limpo"])


def append_results(
    spark: SparkSession, sheet_rows: DataFrame, responses: DataFrame, gazetteer: DataFrame, metro_clean: DataFrame,
    table_name: str, as_of: dt.datetime = DEFAULT_AS_OF, again: Collection[dt.date] = (),
) -> DataFrame:
    """Bring the stored reports of all upload dates up to date and return them.

    Only rows whose sheet row, answer or official places changed are enriched;
    rows that left their date are dropped. Dates in ``again`` are enriched
    anew in any case, for example to renew the time of their lookup.
    """
    places = broadcast_dimension(_places_by_state(gazetteer, metro_clean))
    wanted = _with_content(first_rows(sheet_rows), responses)
    held = _current(spark, table_name)
    if held is None:
        due, gone = materialize(wanted), None
    else:
        held = held.join(places, held["UF_API_V2"] == places["_state"], "left")
        stale = ~F.col("_places").eqNullSafe(F.col("_now"))
        held = materialize(held.select("batch_date", "cnpj_limpo", F.col("_content").alias("_held"), stale.alias("_stale")))
        new = F.col("_held").isNull() | (F.col("_content") != F.col("_held")) | F.col("_stale")
        due = wanted.join(held, _same_row(wanted, held), "left").where(new | wanted["batch_date"].isin(list(again)))
        due = materialize(due.select(wanted["*"]))
        gone = held.join(wanted, _same_row(held, wanted), "left_anti").select("batch_date", "cnpj_limpo", F.lit(True).alias(GONE))
        if due.isEmpty() and gone.isEmpty():
            return current_results(spark, table_name)
    answers = answers_of(responses, due.select("cnpj_limpo"))
    reports = enrich_rows_v2(due, answers, gazetteer, metro_clean, as_of).withColumn(GONE, F.lit(False))
    reports = reports.join(places, reports["UF_API_V2"] == places["_state"], "left").drop("_state").withColumnRenamed("_now", "_places")
    if gone is not None:
        reports = reports.unionByName(gone, allowMissingColumns=True)
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + uuid.uuid4().hex[:6]
    root = os.path.join(output_root(spark), table_name)
    reports.write.parquet(os.path.join(root, "rows", f"version={version}"))
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(os.path.join(root, "runs"))
    return current_results(spark, table_name)
