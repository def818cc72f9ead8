"""Exact location checks of any table: validity and metro membership by equality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadlake.operators.geo import attach_metro_exact, attach_valid_exact


def enrich_locations(sheet_rows: DataFrame, gazetteer: DataFrame, metro_catalog: DataFrame) -> DataFrame:
    """Append ``valid``, ``metropolitan`` and ``metropolitan_name`` to every row (row count kept).

    Both dimensions are small and joined by broadcast equi-joins; accents count.
    """
    out = attach_valid_exact(sheet_rows, F.col("uf_preco"), F.col("municipio"), gazetteer, "valid")
    out = attach_metro_exact(out, F.col("uf_preco"), F.col("municipio"), metro_catalog)
    return out.select("row_ord", "valid", "metropolitan", F.col("metro_region").alias("metropolitan_name"))


def enrich_table_locations(
    table: DataFrame, gazetteer: DataFrame, metro_catalog: DataFrame, city_column: str = "Cidade", uf_column: str = "UF do preço"
) -> DataFrame:
    """All columns of ``table``, then ``valid``, ``metropolitan`` and ``metropolitan_name``.

    The checks are those of ``enrich_locations`` on the two named columns. A
    table without one of them has no place to check, so its rows get false,
    false and null, like rows with a missing city or state. The row travels as
    one value, so its column names can't clash with those of the joins.
    """

    def named(name: str) -> Column:
        return table[f"`{name.replace('`', '``')}`"].cast("string") if name in table.columns else F.lit(None).cast("string")

    rows = table.select(F.struct("*").alias("row"), named(uf_column).alias("uf_preco"), named(city_column).alias("municipio"))
    out = attach_valid_exact(rows, F.col("uf_preco"), F.col("municipio"), gazetteer, "valid")
    out = attach_metro_exact(out, F.col("uf_preco"), F.col("municipio"), metro_catalog)
    return out.select("row.*", "valid", "metropolitan", F.col("metro_region").alias("metropolitan_name"))
