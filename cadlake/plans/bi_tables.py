"""Item lines and what they refer to, as linked tables for a BI tool.

Item lines point to companies by ID, to places by state and folded city name,
and to activities by code. Each of these stands once in its table, so joining
them never multiplies or drops a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.functions.ids import digits_only
from cadlake.functions.text import fold, upper_trim
from cadlake.operators.common import lookup_join
from cadlake.operators.geo import CITY, UF, attach_city, attach_metro_contains


def _activity_code(companies: DataFrame) -> DataFrame:
    """The companies that have a main activity, with its code."""
    code = F.col("CNAE_Principal_Codigo_V2")
    return companies.where(code != "N/A").withColumn("cnae_codigo", code)


def activities(companies: DataFrame) -> DataFrame:
    """Every activity code of the company report with its most frequent description."""
    named = _activity_code(companies).groupBy("cnae_codigo", F.col("CNAE_Principal_V2").alias("descricao")).count()
    # A missing description gives way to any other; of equally frequent ones the first by name stays.
    rank = F.struct(F.col("descricao") == "N/A", -F.col("count"), F.col("descricao"))
    return named.groupBy("cnae_codigo").agg(F.min_by("descricao", rank).alias("descricao"))


def places(gazetteer: DataFrame, metro_clean: DataFrame) -> DataFrame:
    """Every official city, once, with its metropolitan region if it has one."""
    cities = gazetteer.groupBy(F.col("uf").alias(UF), F.col("name_folded").alias(CITY)).agg(F.min_by("name", "ord").alias("name"))
    return attach_metro_contains(cities, metro_clean).select(F.col(UF).alias("uf"), F.col(CITY).alias("cidade"), "name", "regiao")


def item_lines(sheet_rows: DataFrame, companies: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every sheet row with the keys of its company, declared place and main activity, null where unknown."""
    digits = digits_only(F.col("cnpj"))
    lines = sheet_rows.select(
        "row_ord", F.when(F.length(digits) == 14, digits).alias("cnpj_limpo"), upper_trim(F.col("uf_preco")).alias(UF),
        fold(F.col("municipio")).alias(CITY), "item", F.to_date("uploaded_at").alias("upload_date"),
    )
    located = attach_city(lines, gazetteer)
    active = lookup_join(located, _activity_code(companies).select("cnpj_limpo", "cnae_codigo"), ["cnpj_limpo"])
    uf = F.when(F.col("cidade").isNotNull(), F.col(UF))
    return active.select("row_ord", "cnpj_limpo", uf.alias("uf"), "cidade", "cnae_codigo", "item", "upload_date")
