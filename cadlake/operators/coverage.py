"""Which suppliers cover an item, and where the registry's sources contradict each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.functions.text import fold, trim_ws, upper_trim
from cadlake.operators.common import first_per_key, lookup_join
from cadlake.operators.ids import valid_id_rows
from cadlake.sources.registry import answers_of, resolved_records

#: What is compared between sources.
COMPARED = ["razao_social", "municipio", "uf"]


def item_coverage(sheet_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """For every item and price state: sheet rows, suppliers, active and local ones, and the only active one.

    A supplier is active if its registered situation is ATIVA, and local if it
    is also registered in the price state. Items are compared without case and
    accents. Rows are first summed for each supplier, so a frequent ID meets
    its record once for each item and state.
    """
    rows = valid_id_rows(sheet_rows).where((trim_ws(F.col("item")) != "") & (trim_ws(F.col("uf_preco")) != ""))
    keys = [fold(F.col("item")).alias("item"), upper_trim(F.col("uf_preco")).alias("uf"), "cnpj_limpo"]
    suppliers = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    records = resolved_records(answers_of(responses, suppliers.select("cnpj_limpo"))).select(
        F.col("cnpj").alias("cnpj_limpo"), (upper_trim(F.col("situacao")) == "ATIVA").alias("active"), upper_trim(F.col("uf")).alias("registered")
    )
    known = lookup_join(suppliers, records, ["cnpj_limpo"])
    active = F.count_if("active")
    return known.groupBy("item", "uf").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("suppliers"),
        active.alias("active"),
        F.count_if(F.col("active") & (F.col("registered") == F.col("uf"))).alias("local"),
        F.when(active == 1, F.max(F.when(F.col("active"), F.col("cnpj_limpo")))).alias("sole_supplier"),
    )


def registry_conflicts(primary: DataFrame, fallback: DataFrame, labelled: DataFrame, lines: DataFrame) -> DataFrame:
    """Names, cities and states on which the sources of a company's record differ, one row for each.

    The first two are records of the JSON sources, the others the fields taken
    from pages, of which the latest counts. Values are compared and shown
    without case and accents; a missing one contradicts nothing.
    """
    latest = [F.col("fetched_at").desc(), F.col("page_id").desc()]
    sources = {
        "primary": primary,
        "fallback": fallback,
        "receita_federal": first_per_key(labelled, ["cnpj"], latest),
        "sintegra": first_per_key(lines, ["cnpj"], latest),
    }
    values = None
    for name, records in sources.items():
        fields = F.array(*(F.struct(F.lit(c).alias("campo"), fold(F.col(c)).alias("valor")) for c in COMPARED))
        rows = records.select("cnpj", F.lit(name).alias("fonte"), F.explode(fields).alias("f")).select("cnpj", "fonte", "f.*")
        values = rows if values is None else values.unionByName(rows)
    values = values.where(F.col("valor") != "")
    table = values.groupBy("cnpj", "campo").agg(
        F.min("valor").alias("low"), F.max("valor").alias("high"),
        *(F.max(F.when(F.col("fonte") == name, F.col("valor"))).alias(name) for name in sources),
    )
    return table.where("low < high").select("cnpj", "campo", *sources)
