"""Roll item lines up to one row per raw company ID."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_known(column: str):
    """Value of ``column`` on the earliest row (by row_ord) where it is not NULL."""
    return F.min_by(F.col(column), F.when(F.col(column).isNotNull(), F.col("row_ord")))


def rollup_companies(sheet_rows: DataFrame) -> DataFrame:
    """Per non-null raw ID text: first known company and state (each on its own) and item count.

    A plain aggregation: partial aggregates are combined map-side, so a hot ID
    costs one row per task in the shuffle.
    """
    return (
        sheet_rows.where(F.col("cnpj").isNotNull())
        .groupBy("cnpj")
        .agg(
            first_known("empresa").alias("empresa"),
            first_known("uf_preco").alias("uf_preco"),
            F.count("item").alias("itens"),
        )
    )


def company_worklist(sheet_rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One pending work row per raw ID for manual city research."""
    rolled = rollup_companies(sheet_rows)
    return rolled.select(
        F.col("cnpj").alias("CNPJ"),
        F.col("empresa").alias("Empresa"),
        F.col("uf_preco").alias("UF_Preco"),
        F.col("itens").alias("Total_Itens"),
        F.lit("Pendente").alias("Cidade"),
        F.lit("Manual").alias("Fonte"),
        F.lit(as_of).cast("timestamp_ntz").alias("Data_Busca"),
    )
