"""Company groups: the other establishments listed by the fallback source.

A group list holds at most a few dozen establishments, so filtering,
de-duplicating and counting happen inside each row with array functions; no
shuffle is needed beyond the one that picks the latest answer per ID.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadlake.functions.ids import mask_by_position, strip_mask
from cadlake.functions.text import compose_address, trim_ws
from cadlake.operators.ids import valid_id_rows
from cadlake.sources.registry import fallback_groups


def other_establishments(queried: Column, branches: Column) -> Column:
    """Entries with a non-empty ID other than the queried one, first occurrence of each ID kept."""
    indexed = F.transform(branches, lambda b, i: F.struct(i.alias("i"), b.alias("b")))
    return F.transform(
        F.filter(
            indexed,
            lambda e: e["b"]["taxId"].isNotNull()
            & (e["b"]["taxId"] != "")
            & (e["b"]["taxId"] != queried)
            & ~F.exists(F.slice(branches, 1, e["i"]), lambda y: y["taxId"].eqNullSafe(e["b"]["taxId"])),
        ),
        lambda e: e["b"],
    )


def branch_lists(sheet_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Per distinct valid sheet ID with a fallback answer: parent name and other establishments."""
    ids = valid_id_rows(sheet_rows).select(F.col("cnpj_limpo").alias("cnpj")).distinct()
    groups = fallback_groups(responses)
    joined = ids.join(groups, ["cnpj"], "inner")
    return joined.select(
        F.col("cnpj").alias("cnpj_consultado"),
        "company_name",
        other_establishments(F.col("cnpj"), F.coalesce(F.col("branches"), F.array())).alias("others"),
    )


def expand_branches(lists: DataFrame) -> DataFrame:
    """One row per other establishment of each queried company (13 columns plus the queried ID)."""
    exploded = lists.select("cnpj_consultado", "company_name", F.explode("others").alias("b"))
    a = F.col("b.address")
    parts = {
        "logradouro": a["street"], "numero": a["number"], "complemento": a["details"],
        "bairro": a["district"], "municipio": a["city"], "uf": a["state"], "cep": a["zip"],
    }
    return exploded.select(
        "cnpj_consultado",
        F.col("b.taxId").alias("cnpj"),
        F.when(F.col("b.head"), "MATRIZ").otherwise("FILIAL").alias("tipo"),
        F.col("company_name").alias("razao_social"),
        F.col("b.alias").alias("nome_fantasia"),
        F.col("b.status.text").alias("situacao"),
        *[v.alias(k) for k, v in parts.items()],
        compose_address(*parts.values()).alias("endereco_completo"),
    )


def _is_active(b: Column) -> Column:
    return F.coalesce(F.upper(trim_ws(b["status"]["text"])) == "ATIVA", F.lit(False))


def _known_states(others: Column) -> Column:
    return F.array_distinct(
        F.filter(F.transform(others, lambda b: b["address"]["state"]), lambda s: s.isNotNull() & (s != ""))
    )


def establishment_counts(others: Column) -> list[Column]:
    """How many other establishments a list holds, how many are active, are branches, and in how many states."""
    counts = {
        "establishments": others,
        "active": F.filter(others, _is_active),
        "branches": F.filter(others, lambda b: ~F.coalesce(b["head"], F.lit(False))),
        "states": _known_states(others),
    }
    return [F.size(part).cast("long").alias(name) for name, part in counts.items()]


def counts_of_sheet_ids(sheet_rows: DataFrame, counts: DataFrame) -> DataFrame:
    """The ``counts`` of every distinct valid sheet ID, 0 for those without any."""
    ids = valid_id_rows(sheet_rows).select(F.col("cnpj_limpo").alias("cnpj_consultado")).distinct()
    zero = F.lit(0).cast("long")
    return ids.join(counts, ["cnpj_consultado"], "left").select(
        "cnpj_consultado",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("establishments", "active", "branches", "states")],
    )


def branch_stats(sheet_rows: DataFrame, lists: DataFrame) -> DataFrame:
    """Per distinct valid ID: other establishments, active ones, branches, distinct states."""
    return counts_of_sheet_ids(sheet_rows, lists.select("cnpj_consultado", *establishment_counts(F.col("others"))))


def branch_facets(lists: DataFrame) -> DataFrame:
    """Sorted distinct states and situations of each group's other establishments."""
    situations = F.array_distinct(
        F.filter(F.transform("others", lambda b: b["status"]["text"]), lambda s: s.isNotNull())
    )
    return lists.where(F.size("others") > 0).select(
        "cnpj_consultado",
        F.array_sort(_known_states(F.col("others"))).alias("ufs"),
        F.array_sort(situations).alias("situacoes"),
    )


def filter_branches(
    expanded: DataFrame,
    states: Sequence[str] = (),
    types: Sequence[str] = ("FILIAL",),
    situations: Sequence[str] = (),
) -> DataFrame:
    """Establishments whose uf, tipo and situacao are in the given lists (empty list: no filter)."""
    out = expanded
    for column, values in (("uf", states), ("tipo", types), ("situacao", situations)):
        if values:
            out = out.where(F.col(column).isin(list(values)))
    return out.select("cnpj_consultado", "cnpj", "tipo", "uf", "situacao")


def branch_report(establishments: DataFrame) -> DataFrame:
    """Expanded establishments as they are printed: IDs of 14 characters masked, missing values as ``N/A``.

    A missing ``complemento`` prints empty.
    """
    stripped = strip_mask(F.col("cnpj"))
    printed = {
        "cnpj": F.when(F.length(stripped) == 14, mask_by_position(stripped)).otherwise(F.col("cnpj")),
        "complemento": F.coalesce("complemento", F.lit("")),
    }
    return establishments.select([printed.get(c, F.coalesce(c, F.lit("N/A"))).alias(c) for c in establishments.columns])
