"""Flagship enrichment: one report row per distinct valid company ID.

Plan: clean IDs -> keep 14-digit ones -> first row per ID (partial
window-group-limit before the shuffle) -> join the resolved registry record
(primary, else fallback; both ranked in one shuffle on the ID, so the join is
co-partitioned) -> validate the registered city and tag its metro region on
distinct (state, city) keys -> compare declared and registered location ->
29-column report with ``SIM``/``NAO`` flags and ``N/A`` for missing text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadlake.functions.ids import mask_cnpj
from cadlake.functions.text import fold, upper_trim
from cadlake.operators.common import first_per_key
from cadlake.operators.geo import CITY, UF, attach_city_and_metro
from cadlake.operators.ids import valid_id_rows
from cadlake.sources.registry import RECORD_FIELDS, resolved_records

DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)

SOURCE_LABELS = {"primary": "brasilapi_v2", "fallback": "consulta_publica_v2"}

REPORT_V2_COLUMNS = [
    "CNPJ_V2", "Empresa_Original_V2", "UF_Origem_V2", "Municipio_Origem_V2", "Razao_Social_V2",
    "Nome_Fantasia_V2", "Municipio_API_V2", "UF_API_V2", "Validacao_Municipio_V2",
    "Regiao_Metropolitana_V2", "Match_UF_V2", "Match_Municipio_V2", "Logradouro_V2", "Numero_V2",
    "Complemento_V2", "Bairro_V2", "CEP_V2", "CNAE_Principal_V2", "CNAE_Principal_Codigo_V2",
    "Natureza_Juridica_V2", "Situacao_Cadastral_V2", "Data_Inicio_Atividade_V2", "Porte_V2",
    "Capital_Social_V2", "Email_V2", "Telefone_V2", "Status_Busca_V2", "Fonte_V2", "Data_Consulta_V2",
]


def na(c: Column) -> Column:
    """Missing text prints as ``N/A``."""
    return F.coalesce(c, F.lit("N/A"))


def sim_nao(flag: Column) -> Column:
    return F.when(F.coalesce(flag, F.lit(False)), F.lit("SIM")).otherwise(F.lit("NAO"))


def as_of_literal(as_of: dt.datetime) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def first_rows_per_id(sheet_rows: DataFrame) -> DataFrame:
    """The first sheet row per cleaned 14-digit ID."""
    return first_per_key(valid_id_rows(sheet_rows), ["cnpj_limpo"], [F.col("row_ord")]).select(
        "row_ord", "cnpj_limpo", "empresa", "uf_preco", "municipio"
    )


def records_by_id(responses: DataFrame) -> DataFrame:
    """Resolved records keyed by ``cnpj_limpo`` with fields prefixed ``r_``."""
    rec = resolved_records(responses)
    return rec.select(
        F.col("cnpj").alias("cnpj_limpo"),
        F.col("fonte").alias("r_fonte"),
        *[F.col(n).alias(f"r_{n}") for n in RECORD_FIELDS],
    )


def r(name: str) -> Column:
    """A field of the joined registry record."""
    return F.col(f"r_{name}")


def enrich_rows_v2(
    rows: DataFrame,
    responses: DataFrame,
    gazetteer: DataFrame,
    metro_clean: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Report columns for rows carrying ``row_ord, cnpj_limpo, empresa, uf_preco, municipio``.

    Rows must already be one per ID; extra input columns are kept in front.
    """
    joined = rows.join(records_by_id(responses), ["cnpj_limpo"], "left")
    keyed = joined.withColumn(UF, upper_trim(F.col("r_uf"))).withColumn(CITY, fold(F.col("r_municipio")))
    located = attach_city_and_metro(keyed, gazetteer, metro_clean, "v2")

    found = F.col("r_fonte").isNotNull()
    final_city = F.coalesce(F.col("cidade"), F.col("r_municipio"))
    uf_origem = upper_trim(F.col("uf_preco"))
    uf_api = F.col(UF)
    declared_fold = fold(F.col("municipio"))
    fonte = F.coalesce(
        F.create_map(*[F.lit(x) for kv in SOURCE_LABELS.items() for x in kv])[F.col("r_fonte")],
        F.lit("nenhuma"),
    )
    keep = [c for c in rows.columns if c not in ("empresa", "uf_preco", "municipio")]
    return located.select(
        *keep,
        mask_cnpj(F.col("cnpj_limpo")).alias("CNPJ_V2"),
        na(F.col("empresa")).alias("Empresa_Original_V2"),
        na(uf_origem).alias("UF_Origem_V2"),
        na(F.col("municipio")).alias("Municipio_Origem_V2"),
        na(r("razao_social")).alias("Razao_Social_V2"),
        na(r("nome_fantasia")).alias("Nome_Fantasia_V2"),
        na(final_city).alias("Municipio_API_V2"),
        na(uf_api).alias("UF_API_V2"),
        sim_nao(F.col("cidade").isNotNull()).alias("Validacao_Municipio_V2"),
        na(F.col("regiao")).alias("Regiao_Metropolitana_V2"),
        sim_nao((uf_api != "") & (uf_origem == uf_api)).alias("Match_UF_V2"),
        sim_nao((declared_fold != "") & (declared_fold == fold(final_city))).alias("Match_Municipio_V2"),
        na(r("logradouro")).alias("Logradouro_V2"),
        na(r("numero")).alias("Numero_V2"),
        na(r("complemento")).alias("Complemento_V2"),
        na(r("bairro")).alias("Bairro_V2"),
        na(r("cep")).alias("CEP_V2"),
        na(r("cnae")).alias("CNAE_Principal_V2"),
        na(r("cnae_codigo")).alias("CNAE_Principal_Codigo_V2"),
        na(r("natureza_juridica")).alias("Natureza_Juridica_V2"),
        na(r("situacao")).alias("Situacao_Cadastral_V2"),
        r("data_inicio_atividade").alias("Data_Inicio_Atividade_V2"),
        na(r("porte")).alias("Porte_V2"),
        r("capital_social").alias("Capital_Social_V2"),
        na(r("email")).alias("Email_V2"),
        na(r("telefone")).alias("Telefone_V2"),
        F.when(found, F.lit("encontrado")).otherwise(F.lit("nao_encontrado")).alias("Status_Busca_V2"),
        fonte.alias("Fonte_V2"),
        as_of_literal(as_of).alias("Data_Consulta_V2"),
    )


def enrich_report_v2(
    sheet_rows: DataFrame,
    responses: DataFrame,
    gazetteer: DataFrame,
    metro_clean: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """The 29-column report, one row per distinct valid ID (from its first sheet row)."""
    return enrich_rows_v2(first_rows_per_id(sheet_rows), responses, gazetteer, metro_clean, as_of)


#: The columns that ``source_location_quality`` counts.
QUALITY_COLUMNS = ["Fonte_V2", "Validacao_Municipio_V2", "Regiao_Metropolitana_V2", "Match_UF_V2", "Match_Municipio_V2"]


def source_location_quality(report: DataFrame, *by: str) -> DataFrame:
    """Per registry source, and per ``by``: companies, valid city, metro, state and city matches."""
    return report.groupBy(*by, F.col("Fonte_V2").alias("fonte")).agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(F.col("Validacao_Municipio_V2") == "SIM").alias("valid_city"),
        F.count_if(F.col("Regiao_Metropolitana_V2") != "N/A").alias("metro"),
        F.count_if(F.col("Match_UF_V2") == "SIM").alias("state_match"),
        F.count_if(F.col("Match_Municipio_V2") == "SIM").alias("city_match"),
    )


def pct(part: Column, total: Column) -> Column:
    """100 * part / total rounded half up to one decimal; NULL when total is 0."""
    return F.round(F.try_divide(part * F.lit(100.0), total), 1)


def location_quality_by_state(report: DataFrame) -> DataFrame:
    """Per declared state: companies found, validated, in a metro region and matching."""
    agg = report.groupBy(F.col("UF_Origem_V2").alias("uf_origem")).agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(F.col("Status_Busca_V2") == "encontrado").alias("found"),
        F.count_if(F.col("Validacao_Municipio_V2") == "SIM").alias("valid_city"),
        F.count_if(F.col("Regiao_Metropolitana_V2") != "N/A").alias("metro"),
        F.count_if(F.col("Match_UF_V2") == "SIM").alias("state_match"),
        F.count_if(F.col("Match_Municipio_V2") == "SIM").alias("city_match"),
    )
    return agg.withColumn("pct_city_match", pct(F.col("city_match"), F.col("companies")))
