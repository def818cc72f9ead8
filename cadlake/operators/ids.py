"""ID cleaning, validation and keep-first deduplication over sheet rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.functions.ids import cnpj_root, digits_only, mask_cnpj, strip_mask
from cadlake.functions.text import trim_ws
from cadlake.operators.common import first_per_key


def clean_ids(sheet_rows: DataFrame) -> DataFrame:
    """Every raw ID reduced to its ASCII digits (NULL gives '')."""
    return sheet_rows.select("row_ord", digits_only(F.col("cnpj")).alias("cnpj_limpo"))


def clean_ids_legacy(sheet_rows: DataFrame) -> DataFrame:
    """Legacy cleaning: trim and drop '.', '/', '-' only; letters and inner spaces survive."""
    return sheet_rows.select("row_ord", strip_mask(F.col("cnpj")).alias("cnpj_limpo"))


def format_ids(sheet_rows: DataFrame) -> DataFrame:
    """IDs in the standard mask when they clean to 14 digits, else as given."""
    return sheet_rows.select("row_ord", mask_cnpj(F.col("cnpj")).alias("cnpj_formatado"))


def company_root(sheet_rows: DataFrame) -> DataFrame:
    """The 8-digit root shared by a head office and its branches."""
    return sheet_rows.select("row_ord", cnpj_root(digits_only(F.col("cnpj"))).alias("cnpj_raiz"))


def with_clean_id(sheet_rows: DataFrame) -> DataFrame:
    """Sheet rows plus ``cnpj_limpo`` (digits only)."""
    return sheet_rows.withColumn("cnpj_limpo", digits_only(F.col("cnpj")))


def valid_id_rows(sheet_rows: DataFrame) -> DataFrame:
    """Whole sheet rows whose ID cleans to exactly 14 digits, plus ``cnpj_limpo``."""
    return with_clean_id(sheet_rows).where(F.length("cnpj_limpo") == 14)


def filter_valid_ids(sheet_rows: DataFrame) -> DataFrame:
    """Rows whose ID cleans to exactly 14 digits; repeats are all kept."""
    return valid_id_rows(sheet_rows).select("row_ord", "cnpj_limpo")


def rejected_id_rows(sheet_rows: DataFrame) -> DataFrame:
    """Rows whose ID cannot be used, with the reason (nulo, vazio, curto, longo)."""
    digits = F.length(digits_only(F.col("cnpj")))
    reason = (
        F.when(F.col("cnpj").isNull(), "nulo")
        .when(digits == 0, "vazio")
        .when(digits < 14, "curto")
        .when(digits > 14, "longo")
    )
    return sheet_rows.select(
        "row_ord", "source_file", "sheet_row", "cnpj", reason.alias("reason"), digits.cast("int").alias("digits")
    ).where(F.col("reason").isNotNull())


def dedupe_first(sheet_rows: DataFrame) -> DataFrame:
    """The first sheet row (smallest row_ord) per cleaned 14-digit ID."""
    first = first_per_key(valid_id_rows(sheet_rows), ["cnpj_limpo"], [F.col("row_ord")])
    return first.select("cnpj_limpo", "row_ord", "cnpj", "empresa", "uf_preco", "municipio", "item")


def dedupe_first_raw(sheet_rows: DataFrame) -> DataFrame:
    """Legacy: the first row per trimmed raw ID text, so two spellings stay apart."""
    keyed = sheet_rows.where(F.col("cnpj").isNotNull()).withColumn("cnpj_texto", trim_ws(F.col("cnpj")))
    first = first_per_key(keyed, ["cnpj_texto"], [F.col("row_ord")])
    return first.select("cnpj_texto", "row_ord", "empresa", "uf_preco", "municipio", "item")
