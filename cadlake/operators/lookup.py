"""Registry lookups of sheet IDs against stored answers, and fetch lists.

Lookups are left joins on the cleaned ID against one record per ID, so a
miss keeps its row. The record side is unique per key; when the sheet side
carries a hot ID, adaptive execution splits that partition (skew join) or
broadcasts the record side when it is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.functions.ids import digits_only, mask_by_position, strip_mask
from cadlake.functions.json import is_json_object
from cadlake.operators.common import first_per_key, materialize
from cadlake.operators.ids import valid_id_rows
from cadlake.sources.registry import PRIMARY, answers_of, primary_records, resolved_records


def na(c):
    """Missing text prints as ``N/A``."""
    return F.coalesce(c, F.lit("N/A"))


LOOKUP_LABELS = {"primary": "brasilapi_v2", "fallback": "consulta_publica_v2"}


def lookup_registry(sheet_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Every sheet row left-joined to its primary record by the legacy-cleaned ID."""
    rec = primary_records(responses).select(
        F.col("cnpj").alias("cnpj_limpo"), F.lit(True).alias("_found"),
        "razao_social", "municipio", "uf", "situacao",
    )
    rows = sheet_rows.select("row_ord", strip_mask(F.col("cnpj")).alias("cnpj_limpo"))
    return rows.join(rec, ["cnpj_limpo"], "left").select(
        "row_ord", "cnpj_limpo", F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        "razao_social", "municipio", "uf", "situacao",
    )


def lookup_with_fallback(sheet_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Every sheet row resolved against the primary source, else the fallback.

    The whole record comes from one source. IDs that do not clean to 14
    digits are ``cnpj_invalido``; IDs with no usable answer ``nao_encontrado``.
    """
    wanted = answers_of(responses, valid_id_rows(sheet_rows).select("cnpj_limpo"))
    rec = resolved_records(wanted).select(
        F.col("cnpj").alias("cnpj_limpo"), "fonte", "razao_social", "nome_fantasia", "municipio", "uf",
        "cnae", "situacao", "capital_social",
    ).withColumnRenamed("fonte", "_src")
    rows = sheet_rows.select("row_ord", digits_only(F.col("cnpj")).alias("cnpj_limpo"))
    joined = rows.join(materialize(rec), ["cnpj_limpo"], "left")
    valid = F.length("cnpj_limpo") == 14
    label = F.create_map(*[F.lit(x) for kv in LOOKUP_LABELS.items() for x in kv])[F.col("_src")]
    status = (
        F.when(~valid, "cnpj_invalido").when(F.col("_src").isNotNull(), "encontrado").otherwise("nao_encontrado")
    )
    fonte = F.when(~valid, "validacao_v2").when(F.col("_src").isNotNull(), label).otherwise("nenhuma")
    fields = ["razao_social", "nome_fantasia", "municipio", "uf", "cnae", "situacao", "capital_social"]
    return joined.select(
        "row_ord", "cnpj_limpo", status.alias("status_busca"), fonte.alias("fonte"),
        *[F.when(valid, F.col(c)).alias(c) for c in fields],
    )


def classify_company(sheet_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Per distinct valid ID: ATIVO/INATIVO and MATRIZ/FILIAL, or ERRO without a record."""
    ids = valid_id_rows(sheet_rows).select("cnpj_limpo").distinct()
    rec = primary_records(responses).select(F.col("cnpj").alias("cnpj_limpo"), "situacao", "matriz_filial",
                                            F.lit(True).alias("_found"))
    joined = ids.join(rec, ["cnpj_limpo"], "left")
    found = F.col("_found").isNotNull()
    status = F.when(~found, "ERRO").when(F.col("situacao") == "ATIVA", "ATIVO").otherwise("INATIVO")
    tipo = F.when(found, F.when(F.col("matriz_filial") == 1, "MATRIZ").otherwise("FILIAL"))
    return joined.select("cnpj_limpo", status.alias("status"), tipo.alias("tipo"))


def pending_lookups(
    sheet_rows: DataFrame, responses: DataFrame, source: str = PRIMARY, retry_failures: bool = False
) -> DataFrame:
    """Valid sheet IDs that still need fetching from ``source``.

    An ID is stored once it has any answer of that source; with
    ``retry_failures`` only a usable answer (200 and a JSON object) counts.
    """
    candidates = (
        valid_id_rows(sheet_rows)
        .groupBy(F.col("cnpj_limpo").alias("cnpj"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("row_ord").alias("first_row_ord"))
    )
    stored = responses.where(F.col("source") == source)
    if retry_failures:
        stored = stored.where((F.col("http_status") == 200) & is_json_object(F.col("body")))
    stored = stored.select("cnpj").distinct()
    return candidates.join(stored, ["cnpj"], "left_anti")


def lookup_pages_with_fallback(sheet_rows: DataFrame, labelled: DataFrame, lines: DataFrame) -> DataFrame:
    """Each distinct sheet ID resolved from stored pages: labelled page first, line page second.

    ``labelled`` and ``lines`` are the outputs of the two page extractors.
    """
    fields = ["razao_social", "municipio", "uf", "logradouro", "numero", "cep"]
    lab = labelled.select("cnpj", "page_id", "fetched_at", *fields, F.lit(0).alias("_prio"), F.lit("receita_federal").alias("fonte"))
    lin = lines.select(
        "cnpj", "page_id", "fetched_at", "razao_social", "municipio", "uf",
        *[F.lit(None).cast("string").alias(c) for c in ("logradouro", "numero", "cep")],
        F.lit(1).alias("_prio"), F.lit("sintegra").alias("fonte"),
    )
    best = first_per_key(
        lab.unionByName(lin), ["cnpj"], [F.col("_prio"), F.col("fetched_at").desc(), F.col("page_id").desc()]
    ).withColumnRenamed("cnpj", "cnpj_limpo")
    ids = (
        sheet_rows.select(strip_mask(F.col("cnpj")).alias("cnpj_limpo"))
        .where(F.col("cnpj_limpo").isNotNull() & (F.col("cnpj_limpo") != ""))
        .distinct()
    )
    joined = ids.join(best, ["cnpj_limpo"], "left")
    found = F.col("fonte").isNotNull()
    formatted = F.when(F.length("cnpj_limpo") == 14, mask_by_position(F.col("cnpj_limpo"))).otherwise(F.col("cnpj_limpo"))
    return joined.select(
        "cnpj_limpo",
        formatted.alias("cnpj"),
        na(F.col("razao_social")).alias("razao_social"),
        F.lit("N/A").alias("nome_fantasia"),
        na(F.col("municipio")).alias("cidade"),
        na(F.col("uf")).alias("uf"),
        na(F.col("logradouro")).alias("logradouro"),
        na(F.col("numero")).alias("numero"),
        na(F.col("cep")).alias("cep"),
        F.when(found, "encontrado").otherwise("nao_encontrado").alias("status"),
        F.coalesce(F.col("fonte"), F.lit("nenhuma")).alias("fonte"),
    )


def pending_page_lookups(sheet_rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Sheet IDs (legacy-cleaned, non-empty) with no stored page from either page source.

    Any stored page counts, failed fetches included, so an ID is not queued
    again until its pages are cleared for a retry.
    """
    candidates = (
        sheet_rows.select("row_ord", strip_mask(F.col("cnpj")).alias("cnpj"))
        .where(F.col("cnpj").isNotNull() & (F.col("cnpj") != ""))
        .groupBy("cnpj")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("row_ord").alias("first_row_ord"))
    )
    stored = pages.where(F.col("source").isin("receita_federal", "sintegra")).select("cnpj").distinct()
    return candidates.join(stored, ["cnpj"], "left_anti")
