"""Declared-versus-registered comparisons and state-code checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadlake.functions.text import fold, trim_ws, upper_trim
from cadlake.operators.common import broadcast_dimension, materialize
from cadlake.operators.geo import CITY, UF, attach_city
from cadlake.operators.ids import valid_id_rows
from cadlake.sources.registry import answers_of, resolved_records


def attach_state_valid(df: DataFrame, uf: Column, uf_states: DataFrame, out: str) -> DataFrame:
    """Add boolean ``out``: ``uf`` is one of the official codes (case and spaces count)."""
    codes = broadcast_dimension(
        uf_states.select(F.col("sigla").alias("_sigla")).distinct().withColumn("_ok", F.lit(True))
    )
    joined = df.join(codes, uf == F.col("_sigla"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_ok"), F.lit(False))).drop("_sigla", "_ok")


def valid_state(sheet_rows: DataFrame, uf_states: DataFrame) -> DataFrame:
    """Flag rows whose declared state is an official state code."""
    return attach_state_valid(sheet_rows, trim_ws(F.col("uf_preco")), uf_states, "uf_valida").select("row_ord", "uf_valida")


def _records(sheet_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """The registry's records of the IDs in the sheets."""
    return resolved_records(answers_of(responses, valid_id_rows(sheet_rows).select("cnpj_limpo")))


def _with_record(sheet_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Sheet rows with a valid ID and what ``records`` knows of it."""
    rows = valid_id_rows(sheet_rows).select("row_ord", "cnpj_limpo", "uf_preco", "municipio")
    return rows.join(materialize(records), ["cnpj_limpo"], "left")


def match_state(sheet_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Declared state equals the registered state (upper-cased, trimmed; missing never matches)."""
    records = _records(sheet_rows, responses).select(F.col("cnpj").alias("cnpj_limpo"), upper_trim(F.col("uf")).alias("registered"))
    declared = upper_trim(F.col("uf_preco"))
    match = F.coalesce((declared != "") & (declared == F.col("registered")), F.lit(False))
    return _with_record(sheet_rows, records).select("row_ord", match.alias("match_uf"))


def match_city(sheet_rows: DataFrame, responses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Declared city equals the validated registered city, ignoring case and accents.

    The registered city is normalized once per record, before the rows join it.
    """
    keyed = _records(sheet_rows, responses).select(
        F.col("cnpj").alias("cnpj_limpo"), F.col("municipio").alias("r_municipio"),
        upper_trim(F.col("uf")).alias(UF), fold(F.col("municipio")).alias(CITY),
    )
    located = attach_city(keyed, gazetteer, folded=True)
    records = located.select("cnpj_limpo", fold(F.coalesce(F.col("cidade"), F.col("r_municipio"))).alias("registered"))
    declared = fold(F.col("municipio"))
    match = F.coalesce((declared != "") & (declared == F.col("registered")), F.lit(False))
    return _with_record(sheet_rows, records).select("row_ord", match.alias("match_municipio"))
