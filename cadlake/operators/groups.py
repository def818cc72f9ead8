"""Company groups: head office and branches share the first eight digits of their IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.functions.ids import cnpj_root, digits_only
from cadlake.functions.text import upper_trim
from cadlake.operators.ids import valid_id_rows
from cadlake.sources.registry import fallback_groups, resolved_records


def supplier_groups(sheet_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per company group on the sheets, and the establishments of it that they lack.

    The group's name is that of its smallest ID whose record has one.
    ``listed`` counts the establishments that the registry names for any ID of
    the group; ``missing`` holds those that are on no sheet.
    """
    members = valid_id_rows(sheet_rows).groupBy(F.col("cnpj_limpo").alias("cnpj")).agg(F.count("*").alias("item_rows"))
    members = members.withColumn("cnpj_raiz", cnpj_root(F.col("cnpj")))
    records = resolved_records(responses).select("cnpj", "razao_social", upper_trim(F.col("uf")).alias("uf"))
    groups = members.join(records, "cnpj", "left").groupBy("cnpj_raiz").agg(
        F.count("*").alias("sheet_ids"),
        F.sum("item_rows").alias("item_rows"),
        F.min(F.when(F.col("razao_social") != "", F.struct("cnpj", "razao_social")))["razao_social"].alias("razao_social"),
        F.array_sort(F.collect_set(F.when(F.col("uf") != "", F.col("uf")))).alias("ufs"),
    )

    named = members.join(fallback_groups(responses), "cnpj").select("cnpj_raiz", F.explode("branches.taxId").alias("id"))
    named = named.select("cnpj_raiz", digits_only(F.col("id")).alias("cnpj"))
    named = named.where((F.length("cnpj") == 14) & (cnpj_root(F.col("cnpj")) == F.col("cnpj_raiz"))).distinct()
    on_sheets = members.select("cnpj", F.lit(True).alias("on_sheets"))
    establishments = named.join(on_sheets, "cnpj", "left").groupBy("cnpj_raiz").agg(
        F.count("*").alias("listed"),
        F.array_sort(F.collect_list(F.when(F.col("on_sheets").isNull(), F.col("cnpj")))).alias("missing"),
    )
    return groups.join(establishments, "cnpj_raiz", "left").select(
        "cnpj_raiz", "sheet_ids", "item_rows", "razao_social", "ufs",
        F.coalesce("listed", F.lit(0)).cast("long").alias("listed"),
        F.coalesce("missing", F.array().cast("array<string>")).alias("missing"),
    )
