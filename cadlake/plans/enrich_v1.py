"""Legacy enrichment: single-source lookup and the 22-column report.

One row per distinct trimmed raw ID text (two spellings of one ID both stay),
looked up in the primary source only. The registered city is validated with
upper-cased, accent-sensitive names, gated by an official state code, and
only validated cities are tagged with a (v1 catalog) metro region. The
summary statistics, region counts, top activities and discrepancies are
derived from this report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.functions.ids import strip_mask
from cadlake.functions.text import fold, trim_ws, upper_trim
from cadlake.operators.common import first_per_key
from cadlake.operators.compare import attach_state_valid
from cadlake.operators.geo import CITY, UF, attach_city, attach_metro_contains
from cadlake.plans.enrich_v2 import DEFAULT_AS_OF, as_of_literal, na, sim_nao
from cadlake.sources.registry import primary_records

def enrich_report_v1(
    sheet_rows: DataFrame,
    responses: DataFrame,
    gazetteer: DataFrame,
    metro_clean: DataFrame,
    uf_states: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """The 22-column legacy report."""
    keyed = sheet_rows.where(F.col("cnpj").isNotNull()).withColumn("CNPJ", trim_ws(F.col("cnpj")))
    first = first_per_key(keyed, ["CNPJ"], [F.col("row_ord")]).select(
        "row_ord", "CNPJ", "empresa", "uf_preco", "municipio", strip_mask(F.col("CNPJ")).alias("_key")
    )
    rec = primary_records(responses, extra=True)
    rec = rec.select(F.col("cnpj").alias("_key"), F.lit(True).alias("_found"),
                     *[F.col(c).alias(f"r_{c}") for c in rec.columns if c != "cnpj"])
    joined = first.join(rec, ["_key"], "left")
    joined = attach_state_valid(joined, F.col("r_uf"), uf_states, "_state_ok")

    city_keyed = joined.withColumn(UF, trim_ws(F.col("r_uf"))).withColumn(
        CITY, F.coalesce(F.upper(F.col("r_municipio")), F.lit(""))
    )
    with_city = attach_city(city_keyed, gazetteer, folded=False).drop(UF, CITY)
    validated = F.col("_state_ok") & F.col("cidade").isNotNull()
    with_city = with_city.withColumn("_validated", validated).withColumn(
        "_final_city", F.when(F.col("_validated"), F.col("cidade")).otherwise(F.col("r_municipio"))
    )
    metro_keyed = with_city.withColumn(UF, upper_trim(F.col("r_uf"))).withColumn(
        CITY, F.when(F.col("_validated"), fold(F.col("_final_city"))).otherwise(F.lit(""))
    )
    tagged = attach_metro_contains(metro_keyed, metro_clean, "v1")

    found = F.col("_found").isNotNull()
    uf_origem = trim_ws(F.col("uf_preco"))
    uf_api = F.col("r_uf")
    declared = upper_trim(F.col("municipio"))
    status = F.when(~found, "ERRO_CONSULTA").when(F.col("r_situacao") == "ATIVA", "ATIVO").otherwise("INATIVO")

    def rf(name):
        return na(F.col(f"r_{name}"))

    return tagged.select(
        "row_ord", "CNPJ",
        na(F.col("empresa")).alias("Empresa_Original"),
        na(uf_origem).alias("UF_Origem"),
        na(F.col("municipio")).alias("Municipio_Origem"),
        rf("razao_social").alias("Razao_Social"),
        rf("nome_fantasia").alias("Nome_Fantasia"),
        na(F.col("_final_city")).alias("Municipio_API"),
        na(uf_api).alias("UF_API"),
        sim_nao(F.col("_validated")).alias("Validacao_Municipio"),
        F.when(F.col("_validated"), na(F.col("regiao"))).otherwise(F.lit("N/A")).alias("Regiao_Metropolitana"),
        sim_nao((uf_api != "") & (uf_origem == uf_api)).alias("Match_UF"),
        sim_nao((declared != "") & F.upper(F.col("_final_city")).contains(declared)).alias("Match_Municipio"),
        rf("logradouro").alias("Logradouro"),
        rf("numero").alias("Numero"),
        rf("bairro").alias("Bairro"),
        rf("cep").alias("CEP"),
        rf("cnae").alias("CNAE"),
        rf("cnae_codigo").alias("CNAE_Codigo"),
        rf("natureza_juridica").alias("Natureza_Juridica"),
        status.alias("Status"),
        rf("data_situacao").alias("Data_Situacao"),
        as_of_literal(as_of).alias("Data_Consulta"),
    )
