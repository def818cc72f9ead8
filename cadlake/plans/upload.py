"""Per-upload enrichment and company profiles.

Work that depends only on the ID (record, city validation, activities text)
is done once per distinct ID and joined back to the rows, so a hot ID is
enriched once; only the row-level comparison runs per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.functions.ids import cnpj_root, digits_only, strip_mask
from cadlake.functions.text import activities_text, compose_address, trim_ws
from cadlake.operators.common import materialize
from cadlake.operators.compare import attach_state_valid
from cadlake.operators.geo import CITY, UF, attach_city
from cadlake.plans.enrich_v2 import DEFAULT_AS_OF, sim_nao
from cadlake.sources.registry import primary_records


def _validated_city(records: DataFrame, gazetteer: DataFrame) -> DataFrame:
    keyed = records.withColumn(UF, trim_ws(F.col("uf"))).withColumn(
        CITY, F.coalesce(F.upper(F.col("municipio")), F.lit(""))
    )
    return attach_city(keyed, gazetteer, folded=False).drop(UF, CITY)


def upload_rows(
    sheet_rows: DataFrame, responses: DataFrame, gazetteer: DataFrame, uf_states: DataFrame, more: Sequence[str] = ()
) -> DataFrame:
    """Every uploaded row with its record, city validation, state comparison, activities text and the record's ``more`` fields."""
    rows = sheet_rows.select("row_ord", "cnpj", "uf_preco", strip_mask(F.col("cnpj")).alias("cnpj_limpo"))
    ids = rows.select("cnpj_limpo").where(F.col("cnpj_limpo").isNotNull()).distinct()
    rec = primary_records(responses, extra=True).withColumnRenamed("cnpj", "cnpj_limpo")
    per_id = ids.join(rec, ["cnpj_limpo"], "inner")
    per_id = attach_state_valid(per_id, F.col("uf"), uf_states, "_state_ok")
    per_id = _validated_city(per_id, gazetteer).select(
        "cnpj_limpo", F.lit(True).alias("_found"), "razao_social", "municipio", "uf", "cnae",
        F.when(F.upper(F.col("situacao")) == "ATIVA", "ATIVO").otherwise("INATIVO").alias("_status"),
        F.when(F.col("matriz_filial") == 1, "MATRIZ").otherwise("FILIAL").alias("matriz_filial"),
        (F.col("_state_ok") & F.col("cidade").isNotNull()).alias("_valid"),
        activities_text(F.col("cnaes_secundarios")).alias("cnaes_secundarios_txt"),
        *more,
    )
    joined = rows.join(materialize(per_id), ["cnpj_limpo"], "left")
    found = F.col("_found").isNotNull()
    uf_base = trim_ws(F.col("uf_preco"))
    return joined.select(
        "row_ord", "cnpj", "cnpj_limpo",
        cnpj_root(F.col("cnpj_limpo")).alias("cnpj_raiz"),
        "razao_social", "municipio", "uf", "cnae",
        F.when(found, F.col("_status")).otherwise("ERRO").alias("status"),
        "matriz_filial",
        sim_nao(F.col("_valid")).alias("Validacao_Municipio"),
        uf_base.alias("UF_Base"),
        sim_nao((uf_base != "") & (uf_base == F.col("uf"))).alias("Match_UF"),
        F.coalesce(F.col("cnaes_secundarios_txt"), F.lit("N/A")).alias("cnaes_secundarios_txt"),
        *more,
    )


def enrich_upload(sheet_rows: DataFrame, responses: DataFrame, gazetteer: DataFrame, uf_states: DataFrame) -> DataFrame:
    """Every uploaded row with its record, city validation, state comparison and activities text."""
    return upload_rows(sheet_rows, responses, gazetteer, uf_states)


#: Layout of the upload report that spreadsheet users get.
UPLOAD_SHEET_COLUMNS = [
    "cnpj", "cnpj_limpo", "cnpj_raiz", "razao_social", "nome_fantasia", "municipio", "uf", "logradouro", "numero",
    "bairro", "complemento", "cep", "cnae", "cnae_codigo", "natureza_juridica", "status", "matriz_filial",
    "data_consulta", "email", "telefone", "data_inicio_atividade", "capital_social", "porte", "Validacao_Municipio",
    "UF_Base", "Match_UF", "cnaes_secundarios_txt",
]


def upload_sheet(
    sheet_rows: DataFrame, responses: DataFrame, gazetteer: DataFrame, uf_states: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The upload report as it is printed: 27 text columns, one row per uploaded row, in input order.

    Missing values print as ``N/A``, a missing ``complemento`` empty. An empty
    email or company size counts as missing.
    """
    more = [
        "nome_fantasia", "logradouro", "numero", "bairro", "complemento", "cep", "cnae_codigo", "natureza_juridica",
        "email", "telefone", "data_inicio_atividade", "capital_social", "porte", "descricao_porte",
    ]
    rows = upload_rows(sheet_rows, responses, gazetteer, uf_states, more)
    filled = lambda name: F.nullif(F.col(name), F.lit(""))
    printed = {
        "cnpj": trim_ws(F.col("cnpj")),
        "complemento": F.coalesce("complemento", F.lit("")),
        "data_consulta": F.lit(as_of.isoformat(timespec="seconds")),
        "email": filled("email"),
        "porte": F.coalesce(filled("descricao_porte"), filled("porte")),
    }
    text = lambda name: F.coalesce(printed.get(name, F.col(name)).cast("string"), F.lit("N/A")).alias(name)
    return rows.orderBy("row_ord").select(*map(text, UPLOAD_SHEET_COLUMNS))


def company_profiles(sheet_rows: DataFrame, responses: DataFrame, gazetteer: DataFrame, stats: DataFrame) -> DataFrame:
    """One profile per distinct valid sheet ID with a primary record.

    ``stats`` is the per-ID branch statistics table (``branch_stats``).
    """
    ids = (
        sheet_rows.select(digits_only(F.col("cnpj")).alias("cnpj"))
        .where(F.length("cnpj") == 14)
        .distinct()
    )
    rec = ids.join(primary_records(responses), ["cnpj"], "inner")
    rec = _validated_city(rec, gazetteer)
    joined = rec.join(stats.withColumnRenamed("cnpj_consultado", "cnpj"), ["cnpj"], "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "cnpj", "razao_social", "situacao",
        F.when(F.col("matriz_filial") == 1, "MATRIZ").otherwise("FILIAL").alias("tipo"),
        cnpj_root(F.col("cnpj")).alias("cnpj_raiz"),
        compose_address(*[F.col(c) for c in ("logradouro", "numero", "complemento", "bairro", "municipio", "uf", "cep")]).alias("endereco"),
        F.col("cidade").alias("cidade_validada"),
        F.size("cnaes_secundarios").alias("n_secundarios"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("establishments", "active", "branches", "states")],
    )
