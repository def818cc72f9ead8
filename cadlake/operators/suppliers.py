"""Supplier dashboard: its list, search, headline figures and per-state breakdown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.functions.ids import digits_only, mask_by_position
from cadlake.functions.text import trim_ws, upper_trim
from cadlake.operators.common import first_per_key
from cadlake.operators.ids import valid_id_rows
from cadlake.sources.registry import answers_of, resolved_records


def search_companies(suppliers: DataFrame, term: str = "pedreira", state: str = "") -> DataFrame:
    """Suppliers whose stored ID, name or state contains ``term`` (case-insensitive literal),
    optionally restricted to one exact ``state``. An empty term matches all."""
    out = suppliers
    if term:
        t = F.lit(term.lower())
        hit = F.lit(False)
        for c in ("cnpj", "name", "state"):
            hit = hit | F.coalesce(F.contains(F.lower(F.col(c)), t), F.lit(False))
        out = out.where(hit)
    if state:
        out = out.where(F.col("state") == state)
    return out.select("supplier_id", "name", "cnpj", "state", "items", "status", "category")


def supplier_kpis(suppliers: DataFrame, state: str = "PR") -> DataFrame:
    """Suppliers, total items, distinct states and ``state``'s share of suppliers (percent)."""
    agg = suppliers.agg(
        F.count(F.lit(1)).alias("companies"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("long").alias("total_items"),
        F.count_distinct("state").alias("states"),
        F.count_if(F.col("state") == state).alias("_in_state"),
    )
    share = F.round(F.try_divide(F.col("_in_state") * F.lit(100.0), F.col("companies")), 1)
    return agg.select("companies", "total_items", "states", share.alias("share_pct"))


def supplier_items_by_state(suppliers: DataFrame) -> DataFrame:
    """Per state (NULL its own group): suppliers, items and distinct categories."""
    return suppliers.groupBy("state").agg(
        F.count(F.lit(1)).alias("suppliers"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("long").alias("items"),
        F.count_distinct("category").alias("categories"),
    )


def refresh_dashboard(sheet_rows: DataFrame, responses: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The dashboard's list made anew from the sheets: one row per company ID, however it is spelled.

    Name and state are the first ones given, each on its own; ``items`` counts
    the rows with an item. Companies already on the list keep their status and
    category. New ones have no status, and their main activity as category;
    only their registry answers are parsed.
    """
    first = lambda value: F.min_by(value, F.when(value != "", F.col("row_ord")))
    companies = valid_id_rows(sheet_rows).groupBy("cnpj_limpo").agg(
        first(trim_ws(F.col("empresa"))).alias("name"), first(upper_trim(F.col("uf_preco"))).alias("state"),
        F.count("item").alias("items"),
    )
    listed = first_per_key(
        suppliers.select("supplier_id", digits_only(F.col("cnpj")).alias("cnpj_limpo"), "status", "category"),
        ["cnpj_limpo"], [F.col("supplier_id")],
    )
    both = companies.join(listed, "cnpj_limpo", "left")
    is_new = F.col("supplier_id").isNull()
    new_ids = companies.join(listed, "cnpj_limpo", "left_anti").select("cnpj_limpo")
    activity = resolved_records(answers_of(responses, new_ids)).select(F.col("cnpj").alias("cnpj_limpo"), "cnae")
    return both.join(activity, "cnpj_limpo", "left").select(
        mask_by_position(F.col("cnpj_limpo")).alias("cnpj"), "name", "state", "items", "status",
        F.when(is_new, F.col("cnae")).otherwise(F.col("category")).alias("category"), is_new.alias("is_new"),
    )


def unlisted_suppliers(sheet_rows: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Entries of the dashboard's list whose company is in no sheet."""
    ids = valid_id_rows(sheet_rows).select("cnpj_limpo").distinct()
    return suppliers.join(ids, digits_only(suppliers["cnpj"]) == F.col("cnpj_limpo"), "left_anti")
