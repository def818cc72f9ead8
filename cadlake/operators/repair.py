"""Lists that let data owners repair their sheets: places to correct and IDs to fill in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadlake.functions.ids import digits_only
from cadlake.functions.text import fold, upper_trim
from cadlake.operators.common import broadcast_dimension
from cadlake.operators.geo import unmatched_cities
from cadlake.operators.ids import valid_id_rows
from cadlake.sources.registry import primary_records


def correction_list(sheet_rows: DataFrame, report: DataFrame) -> DataFrame:
    """Declared states and cities that differ from those of the company report, with the value to enter.

    One row per ID, field and declared value. Values are compared, and listed,
    in upper case without outer spaces, cities without accents too. Fields that
    the registry doesn't know are left out. Rows are counted before they meet
    the report, so an ID with many rows stays cheap.
    """
    declared = {"uf": upper_trim(F.col("uf_preco")), "municipio": fold(F.col("municipio"))}
    fields = [F.struct(F.lit(k).alias("campo"), F.coalesce(v, F.lit("")).alias("declarado")) for k, v in declared.items()]
    rows = valid_id_rows(sheet_rows).select("cnpj_limpo", "row_ord", "source_file", "sheet_row", F.inline(F.array(*fields)))
    counted = rows.groupBy("cnpj_limpo", "campo", "declarado").agg(
        F.count("*").alias("n_rows"), F.min(F.struct("row_ord", "source_file", "sheet_row")).alias("first")
    )
    known = lambda name: F.when(F.col(name) != "N/A", F.col(name))
    registered = report.select("cnpj_limpo", known("UF_API_V2").alias("uf"), fold(known("Municipio_API_V2")).alias("municipio"))
    value = F.when(F.col("campo") == "uf", F.col("uf")).otherwise(F.col("municipio"))
    compared = counted.join(registered, "cnpj_limpo").withColumn("registrado", value)
    return compared.where((F.col("registrado") != "") & (F.col("declarado") != F.col("registrado"))).select(
        "cnpj_limpo", "campo", "declarado", "registrado", "n_rows",
        F.col("first.row_ord").alias("first_row_ord"), "first.source_file", "first.sheet_row",
    )


def recover_rejected_ids(sheet_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """For every row without a usable ID, the registered ID that it most likely stands for.

    A candidate has the row's company name and fits what is left of the ID: one
    contains the other. Where no digit is left, the state must agree. Among
    several candidates the city decides; if it can't, nothing is proposed.
    Equal rows are looked up once.
    """
    digits = digits_only(F.col("cnpj"))
    state = F.when(digits == "", F.coalesce(upper_trim(F.col("uf_preco")), F.lit(""))).otherwise("")
    rows = sheet_rows.where(F.length(digits) != 14).select(
        "row_ord", "cnpj", fold(F.col("empresa")).alias("name"), digits.alias("digits"), state.alias("state"),
        fold(F.col("municipio")).alias("city"),
    )
    keys = ["name", "digits", "state", "city"]
    records = primary_records(responses).where(F.col("cnpj").rlike("^[0-9]{14}$")).select(
        F.col("cnpj").alias("id"), fold(F.col("razao_social")).alias("name"),
        upper_trim(F.col("uf")).alias("r_state"), fold(F.col("municipio")).alias("r_city"),
    )
    left = F.col("digits")
    fits = F.when(left != "", F.col("id").contains(left) | left.contains(F.col("id"))).otherwise(
        (F.col("state") != "") & (F.col("state") == F.col("r_state"))
    )
    here = (F.col("city") != "") & (F.col("city") == F.col("r_city"))
    found = rows.where(F.col("name") != "").select(keys).distinct().join(records, "name").where(fits).groupBy(keys).agg(
        F.count("*").alias("candidates"), F.min("id").alias("any"),
        F.count_if(here).alias("near"), F.min(F.when(here, F.col("id"))).alias("nearest"),
    )
    proposal = F.when(F.col("candidates") == 1, F.col("any")).when(F.col("near") == 1, F.col("nearest"))
    return rows.join(found, keys, "left").select(
        "row_ord", "cnpj", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), proposal.alias("cnpj_sugerido")
    )


def suggest_places(sheet_rows: DataFrame, gazetteer: DataFrame, max_edits: int = 2) -> DataFrame:
    """Official places for declared ones that match none.

    ``grafia``: the cities of the declared state that are the fewest single
    characters away, ``max_edits`` at most. ``estado``: the same name in another
    state. Equally near cities are all proposed. Each distinct place is compared
    once, with the cities of one state whose names are about as long.
    """
    places = unmatched_cities(sheet_rows, gazetteer).where(F.col("municipio_fold") != "").select("uf", "municipio_fold", "n_rows")
    cities = broadcast_dimension(
        gazetteer.where(F.col("name_folded") != "").select(F.col("uf").alias("uf_sugerida"), F.col("name_folded").alias("cidade_sugerida")).distinct()
    )
    declared, official = F.col("municipio_fold"), F.col("cidade_sugerida")
    alike = F.abs(F.length(declared) - F.length(official)) <= max_edits
    near = places.join(cities, (F.col("uf") == F.col("uf_sugerida")) & alike).withColumn(
        "edits", F.levenshtein(declared, official, max_edits)
    ).where(F.col("edits") >= 0)
    fewest = F.min("edits").over(Window.partitionBy("uf", "municipio_fold"))
    spelling = near.withColumn("fewest", fewest).where(F.col("edits") == F.col("fewest")).withColumn("motivo", F.lit("grafia"))
    elsewhere = places.join(cities, (declared == official) & (F.col("uf") != F.col("uf_sugerida"))).select(
        "*", F.lit(0).alias("edits"), F.lit("estado").alias("motivo")
    )
    columns = ["uf", "municipio_fold", "uf_sugerida", "cidade_sugerida", "motivo", "edits", "n_rows"]
    return spelling.select(columns).unionByName(elsewhere.select(columns))
