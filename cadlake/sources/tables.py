"""Declared schemas of the input tables and a reader that applies them.

Schemas are declared, never inferred: IDs and postcodes are text (leading
zeros matter) and times are naive timestamps. Reading with an explicit schema
keeps column pruning and predicate pushdown at the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHEET_ROWS = T.StructType([
    T.StructField("row_ord", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("cnpj", T.StringType()),
    T.StructField("empresa", T.StringType()),
    T.StructField("uf_preco", T.StringType()),
    T.StructField("municipio", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
])

REGISTRY_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("cnpj", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

REGISTRY_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("cnpj", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

WORKBOOK_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

DASHBOARD_SUPPLIERS = T.StructType([
    T.StructField("supplier_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("cnpj", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("items", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("category", T.StringType()),
])

CITY_LISTS = T.StructType([
    T.StructField("uf", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

UF_STATES = T.StructType([
    T.StructField("sigla", T.StringType()),
    T.StructField("nome", T.StringType()),
])

METRO_CATALOG = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("catalog", T.StringType()),
    T.StructField("uf", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "sheet_rows": SHEET_ROWS,
    "registry_responses": REGISTRY_RESPONSES,
    "registry_pages": REGISTRY_PAGES,
    "workbook_files": WORKBOOK_FILES,
    "dashboard_suppliers": DASHBOARD_SUPPLIERS,
    "city_lists": CITY_LISTS,
    "uf_states": UF_STATES,
    "metro_catalog": METRO_CATALOG,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a folder of ``<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
