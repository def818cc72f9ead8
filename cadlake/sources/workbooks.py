"""Landing uploaded spreadsheets as typed item rows.

Files are decoded in parallel: each Spark task parses its files' bytes with
``cadlake.sources.xlsx`` inside ``mapInPandas`` (there is no Spark reader for
``.xlsx``), emitting one output row per sheet row, so no workbook passes
through the driver. Row order is made explicit: ``row_ord`` orders rows by
path, then sheet row, from ranks that sorted partitions give the paths.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql import types as T

from cadlake.operators.common import first_per_key, materialize
from cadlake.runtime import ship_package
from cadlake.sources.sinks import output_root
from cadlake.sources.xlsx import ROLE_ALIASES, read_sheet, resolve_roles

ROLES = list(ROLE_ALIASES)
#: Sheet rows that a task hands over at once.
PART_ROWS = 10_000
ROLE_COLUMNS = {"cnpj": "cnpj", "empresa": "empresa", "uf": "uf_preco", "municipio": "municipio", "item": "item"}

BINDING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("status", T.StringType()),
])

PARSED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("cnpj", T.StringType()),
    T.StructField("empresa", T.StringType()),
    T.StructField("uf_preco", T.StringType()),
    T.StructField("municipio", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _binding_rows(overrides: dict[str, str] | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    header = read_sheet(bytes(content)).get(1, {})
                except ValueError:
                    out.extend((path, role, None, None, "ilegivel") for role in ROLES)
                    continue
                bound = resolve_roles(header, overrides)
                status = "ok" if bound["cnpj"] else "sem_cnpj"
                for role in ROLES:
                    b = bound[role]
                    out.append((path, role, b[0] if b else None, b[1] if b else None, status))
            yield pd.DataFrame(out, columns=[f.name for f in BINDING_SCHEMA.fields])

    return run


def resolve_columns(workbook_files: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Per file and role: the bound header text and 0-based position, with the file status.

    ``overrides`` (role -> header text) replaces the alias search for a role.
    """
    ship_package(workbook_files.sparkSession)
    return workbook_files.select("path", "content").mapInPandas(_binding_rows(overrides), BINDING_SCHEMA)


def _sheet_rows(overrides: dict[str, str] | None):
    cols = [f.name for f in PARSED_SCHEMA.fields]

    def rows_of(path: str, content: bytes) -> Iterator[tuple]:
        try:
            cells = read_sheet(content)
        except ValueError as e:
            yield path, None, None, None, None, None, None, str(e)
            return
        bound = resolve_roles(cells.get(1, {}), overrides)
        if bound["cnpj"] is None:
            yield path, None, None, None, None, None, None, "no ID column"
            return
        positions = [bound[role][1] if bound[role] else None for role in ROLES]
        for r in sorted(cells):
            if r > 1 and any(v != "" for v in cells[r].values()):
                yield path, r, *(cells[r].get(p) if p is not None else None for p in positions), None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = rows_of(path, bytes(content))
                while part := list(islice(rows, PART_ROWS)):
                    yield pd.DataFrame(part, columns=cols)

    return run


def parse_workbooks(workbook_files: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Every data row of every file (``error`` NULL) plus one row per unusable file (``error`` set)."""
    ship_package(workbook_files.sparkSession)
    return workbook_files.select("path", "content").mapInPandas(_sheet_rows(overrides), PARSED_SCHEMA)


def file_order(paths: DataFrame) -> DataFrame:
    """``path, file_index``: 0-based rank of each distinct path.

    Sorted partitions number their own paths, and a window over one row per
    partition adds up how many paths come before each.
    """
    ordered = paths.select("path").distinct().repartitionByRange("path").sortWithinPartitions("path")
    ordered = materialize(ordered.withColumn("at", F.monotonically_increasing_id()))
    ordered = ordered.select("path", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND(F.lit((1 << 33) - 1)).alias("place"))
    before = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    starts = ordered.groupBy("part").count().select("part", before.alias("before"))
    return ordered.join(starts, "part").select("path", (F.col("before") + F.col("place")).alias("file_index"))


# A sheet holds at most 2**20 rows, so (file_index, sheet_row) packs into one long.
ROW_BITS = 21


def land_rows(parsed: DataFrame) -> DataFrame:
    """The readable rows of parsed files, as stored (``row_ord`` is assigned on read)."""
    return parsed.where(F.col("error").isNull()).select(
        "path", "sheet_row", "cnpj", "empresa", "uf_preco", "municipio", "item"
    )


def ingest_workbooks(
    spark: SparkSession, workbook_files: DataFrame, name: str, overrides: dict[str, str] | None = None
) -> DataFrame:
    """Land new workbooks: rows table, quarantine of unusable files, manifest of landed files.

    Files already in the manifest with the same path and ``modified_at`` are
    skipped, so a restart lands only what is missing. Each run's rows carry a
    run id and only runs recorded in the manifest are read, so rows of a run
    that stopped before recording are ignored and landed again.
    """
    root = os.path.join(output_root(spark), name)
    rows_path, quarantine_path, manifest_path = (os.path.join(root, p) for p in ("rows", "quarantine", "manifest"))
    manifest = _read(spark, manifest_path)
    todo = workbook_files
    if manifest is not None:
        todo = todo.join(manifest.select("path", "modified_at"), ["path", "modified_at"], "left_anti")
    run_id = uuid.uuid4().hex
    parsed = parse_workbooks(todo, overrides).cache()
    try:
        land_rows(parsed).withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(rows_path)
        parsed.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason")).withColumn(
            "run_id", F.lit(run_id)
        ).write.mode("append").parquet(quarantine_path)
    finally:
        parsed.unpersist()
    todo.select("path", "modified_at", F.lit(run_id).alias("run_id")).write.mode("append").parquet(manifest_path)
    return landed_rows(spark, name)


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


LANDED_SCHEMA = (
    "row_ord long, path string, sheet_row int, cnpj string, empresa string, uf_preco string, "
    "municipio string, item string"
)


def landed_rows(spark: SparkSession, name: str) -> DataFrame:
    """Rows of every recorded landing run, numbered by path, then sheet row.

    A path landed again (a newer ``modified_at``) keeps only its latest run.
    ``row_ord`` is computed here over all landed paths, so files landed by
    different runs never share a number and order stays path, then row.
    """
    root = os.path.join(output_root(spark), name)
    rows = _read(spark, os.path.join(root, "rows"))
    if rows is None:
        return spark.createDataFrame([], LANDED_SCHEMA)
    manifest = spark.read.parquet(os.path.join(root, "manifest"))
    current = first_per_key(manifest, ["path"], [F.col("modified_at").desc(), F.col("run_id").desc()])
    kept = rows.join(current.select("path", "run_id"), ["path", "run_id"], "left_semi").drop("run_id")
    order = file_order(kept)
    return kept.join(order, ["path"], "inner").select(
        (F.shiftleft(F.col("file_index"), ROW_BITS) + F.col("sheet_row")).alias("row_ord"),
        "path", "sheet_row", "cnpj", "empresa", "uf_preco", "municipio", "item",
    )
