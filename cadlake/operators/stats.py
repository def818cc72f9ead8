"""Summary statistics over reports and enriched sheets.

Every statistic is one aggregation with partial (map-side) combination, so
the shuffle carries one small row per task and group, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadlake.functions.ids import digits_only
from cadlake.operators.geo import CITY, UF, attach_metro_contains
from cadlake.functions.text import fold, upper_trim
from cadlake.operators.ids import valid_id_rows
from cadlake.sources.registry import resolved_records


def pct(part: Column, total: Column) -> Column:
    """100 * part / total rounded half up to one decimal; NULL when total is 0."""
    return F.round(F.try_divide(part * F.lit(100.0), total), 1)


def quality_summary(report_v1: DataFrame) -> DataFrame:
    """Totals, complete and failed lookups, valid cities, state agreement and metro share."""
    counts = report_v1.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("Status") != "ERRO_CONSULTA").alias("completos"),
        F.count_if(F.col("Status") == "ERRO_CONSULTA").alias("erros"),
        F.count_if(F.col("Validacao_Municipio") == "SIM").alias("validos"),
        F.count_if(F.col("Validacao_Municipio") == "NAO").alias("invalidos"),
        F.count_if(F.col("Match_UF") == "SIM").alias("uf_iguais"),
        F.count_if(F.col("Match_UF") == "NAO").alias("uf_diferentes"),
        F.count_if(F.col("Regiao_Metropolitana") != "N/A").alias("metro"),
    )
    total = F.col("total")
    return counts.select(
        "total", "completos", "erros",
        "validos", pct(F.col("validos"), total).alias("pct_validos"),
        "invalidos", pct(F.col("invalidos"), total).alias("pct_invalidos"),
        "uf_iguais", pct(F.col("uf_iguais"), total).alias("pct_uf_iguais"),
        "uf_diferentes", pct(F.col("uf_diferentes"), total).alias("pct_uf_diferentes"),
        "metro", pct(F.col("metro"), total).alias("pct_metro"),
    )


def metro_distribution(report_v1: DataFrame) -> DataFrame:
    """Rows per metro region, untagged rows excluded, largest first."""
    return (
        report_v1.where(F.col("Regiao_Metropolitana") != "N/A")
        .groupBy(F.col("Regiao_Metropolitana").alias("regiao"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.col("n_rows").desc(), F.col("regiao"))
    )


def top_k_ranked(counts: DataFrame, key: str, count: str, k: int, rank: str) -> DataFrame:
    """The ``k`` largest counts (ties by key ascending) numbered 1..k.

    ``orderBy().limit()`` plans as a per-task top-k merged once, so only k rows
    per task move; the rank window runs over those k rows only.
    """
    top = counts.orderBy(F.col(count).desc(), F.col(key)).limit(k)
    w = Window.orderBy(F.col(count).desc(), F.col(key))
    return top.select(F.row_number().over(w).alias(rank), key, count)


def top_activities(report_v1: DataFrame, k: int = 10) -> DataFrame:
    """The ten most frequent main activity descriptions."""
    counts = (
        report_v1.where(F.col("CNAE") != "N/A")
        .groupBy(F.col("CNAE").alias("cnae"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return top_k_ranked(counts, "cnae", "n_rows", k, "activity_rank")


def state_discrepancies(report_v1: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in input order whose declared state differs from the registered one."""
    return preview_rows(report_v1.where(F.col("Match_UF") == "NAO"), n).select("row_ord", "CNPJ", "UF_Origem", "UF_API")


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in input order (``row_ord``), for a quick look at a sheet or report."""
    return df.orderBy("row_ord").limit(n)


def file_previews(sheet_rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of every uploaded file, in input order, numbered 1..n per file.

    A per-file top-n: Spark plans a partial window-group limit before the
    shuffle, so a large file forwards at most ``n`` rows per task.
    """
    w = Window.partitionBy("source_file").orderBy("row_ord")
    return (
        sheet_rows.withColumn("preview_row", F.row_number().over(w))
        .where(F.col("preview_row") <= n)
        .select("source_file", "preview_row", "row_ord", "sheet_row", "cnpj", "empresa", "uf_preco", "municipio", "item")
    )


def regional_stats(locations: DataFrame) -> DataFrame:
    """Totals over location-enriched rows plus the per-region count map (counts rows)."""
    per_region = locations.groupBy("metropolitan_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("metropolitan")).alias("m"),
        F.count_if(~F.col("metropolitan")).alias("nm"),
        F.count_if(F.col("valid")).alias("v"),
        F.count_if(~F.col("valid")).alias("nv"),
        F.count_if(F.col("metropolitan") & F.col("metropolitan_name").isNotNull()).alias("mr"),
    )
    zero = F.lit(0).cast("long")
    entry = F.when(
        F.col("metropolitan_name").isNotNull() & (F.col("mr") > 0), F.struct("metropolitan_name", "mr")
    )
    return per_region.agg(
        F.coalesce(F.sum("n"), zero).alias("total_companies"),
        F.coalesce(F.sum("m"), zero).alias("metropolitan_companies"),
        F.coalesce(F.sum("nm"), zero).alias("non_metropolitan"),
        F.coalesce(F.sum("v"), zero).alias("validated_cities"),
        F.coalesce(F.sum("nv"), zero).alias("unvalidated_cities"),
        F.map_from_entries(F.collect_list(entry)).alias("distribution_by_metropolitan"),
    )


def lookup_outcomes_by_source(classified: DataFrame) -> DataFrame:
    """Fetch attempts and distinct IDs per (source, outcome)."""
    return classified.groupBy("source", "outcome").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("cnpj").alias("ids")
    )


def page_outcomes_by_source(classified_pages: DataFrame) -> DataFrame:
    """Page fetches and distinct IDs per (source, outcome)."""
    return classified_pages.groupBy("source", "outcome").agg(
        F.count(F.lit(1)).alias("pages"), F.count_distinct("cnpj").alias("ids")
    )


def metro_items_by_region(sheet_rows: DataFrame, metro_clean: DataFrame, catalog: str = "v2") -> DataFrame:
    """Item lines, distinct valid companies and rows per metro region of the declared place."""
    keyed = sheet_rows.select(
        "item", "cnpj",
        upper_trim(F.col("uf_preco")).alias(UF), fold(F.col("municipio")).alias(CITY),
    )
    tagged = attach_metro_contains(keyed, metro_clean, catalog).where(F.col("regiao").isNotNull())
    d = digits_only(F.col("cnpj"))
    return tagged.groupBy("regiao").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("item").alias("items"),
        F.count_distinct(F.when(F.length(d) == 14, d)).alias("companies"),
    )


def approx_distinct_ids_by_state(sheet_rows: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per declared state: exact row count and an HLL sketch estimate of distinct valid IDs.

    Sketches (``lg_k`` = 14: about 0.8% relative standard error) are built per
    task and merged, so the work is one pass and the shuffle carries one small
    sketch per task and state. Small groups stay in the sketch's exact list
    and set modes, so they are counted exactly.
    """
    rows = valid_id_rows(sheet_rows).withColumn("uf", upper_trim(F.col("uf_preco")))
    return rows.groupBy("uf").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("cnpj_limpo", lg_k)).alias("ids_estimate"),
    )


def approx_top_activities(sheet_rows: DataFrame, responses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent main activities over all sheet rows.

    Rows are first counted per valid ID (partial aggregation collapses hot
    IDs), the per-ID counts join the resolved records one-to-one, and the
    activity totals are summed. The counts it returns are exact, which is
    within any stated error bound.
    """
    per_id = valid_id_rows(sheet_rows).groupBy(F.col("cnpj_limpo").alias("cnpj")).agg(
        F.count(F.lit(1)).alias("n")
    )
    rec = resolved_records(responses).select("cnpj", "cnae").where(F.col("cnae").isNotNull())
    counts = per_id.join(rec, ["cnpj"], "inner").groupBy("cnae").agg(F.sum("n").alias("rows_estimate"))
    return counts.orderBy(F.col("rows_estimate").desc(), F.col("cnae")).limit(k)
