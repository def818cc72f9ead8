"""City validation, normalisation and metro-region tagging.

Fuzzy matching (exact name, else the first official name in list order that
contains the input or is contained in it) is a theta join. Its cost is
"distinct inputs x cities of the state", so the operators first reduce the
facts to distinct (state, city) keys -- a partial aggregation that collapses
hot keys map-side -- resolve those against the broadcast dimension, and join
the answers back with ``lookup_join``. The per-row work stays an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadlake.functions.text import fold, trim_ws, upper_trim
from cadlake.operators.common import broadcast_dimension, lookup_join

UF = "_uf"
CITY = "_city"


def resolve_contains(pairs: DataFrame, candidates: DataFrame, value: str = "key") -> DataFrame:
    """For distinct ``(_uf, _city)`` keys, the best candidate of the same state.

    ``candidates`` has ``uf, ord, key`` plus the column ``value`` to return.
    The exact key wins; else the smallest ``ord`` whose key contains the city
    or is contained in it. Empty cities and empty keys never match. Returns
    ``_uf, _city, match``; keys without a candidate are absent.
    """
    cand = broadcast_dimension(
        candidates.where(F.col("key") != "").select(
            F.col("uf").alias("_cuf"), "ord", "key", F.col(value).alias("_value")
        )
    )
    city = F.col(CITY)
    key = F.col("key")
    joined = pairs.where(city != "").join(
        cand,
        (F.col(UF) == F.col("_cuf")) & ((key == city) | key.contains(city) | city.contains(key)),
        "inner",
    )
    rank = F.when(key == city, F.lit(-1)).otherwise(F.col("ord"))
    return joined.groupBy(UF, CITY).agg(F.min_by("_value", rank).alias("match"))


def _distinct_keys(keyed: DataFrame) -> DataFrame:
    return keyed.select(UF, CITY).where(F.col(UF).isNotNull() & (F.col(CITY) != "")).distinct()


def attach_city(keyed: DataFrame, gazetteer: DataFrame, folded: bool = True) -> DataFrame:
    """Add ``cidade`` to a frame carrying ``_uf`` and ``_city`` keys.

    ``folded`` compares folded names and returns the folded official name;
    otherwise upper-cased names with accents kept are compared and returned.
    """
    key = F.col("name_folded") if folded else F.upper(F.col("name"))
    candidates = gazetteer.select("uf", "ord", key.alias("key"))
    resolved = resolve_contains(_distinct_keys(keyed), candidates).withColumnRenamed("match", "cidade")
    return lookup_join(keyed, resolved, [UF, CITY])


def normalize_city(sheet_rows: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Official folded name of each row's declared city within its declared state."""
    keyed = sheet_rows.select(
        "row_ord", upper_trim(F.col("uf_preco")).alias(UF), fold(F.col("municipio")).alias(CITY)
    )
    out = attach_city(keyed, gazetteer, folded=True)
    return out.select("row_ord", "cidade", F.col("cidade").isNotNull().alias("valida"))


def normalize_city_unfolded(sheet_rows: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Legacy normalisation: upper-cased names, accents kept, state case-sensitive."""
    keyed = sheet_rows.select(
        "row_ord",
        trim_ws(F.col("uf_preco")).alias(UF),
        F.coalesce(F.upper(F.col("municipio")), F.lit("")).alias(CITY),
    )
    out = attach_city(keyed, gazetteer, folded=False)
    return out.select("row_ord", "cidade", F.col("cidade").isNotNull().alias("valida"))


def metro_members(metro_clean: DataFrame, catalog: str) -> DataFrame:
    """Members of one cleaned catalog as contains-join candidates."""
    return metro_clean.where(F.col("catalog") == catalog).select(
        "uf", F.lit(0).alias("ord"), F.col("city").alias("key"), "region"
    )


def attach_metro_contains(keyed: DataFrame, metro_clean: DataFrame, catalog: str = "v2") -> DataFrame:
    """Add ``regiao`` to a frame carrying ``_uf`` and folded ``_city`` keys.

    A catalog holds at most one region per state, so every matching member of
    the state gives the same region.
    """
    resolved = resolve_contains(
        _distinct_keys(keyed), metro_members(metro_clean, catalog), value="region"
    ).withColumnRenamed("match", "regiao")
    return lookup_join(keyed, resolved, [UF, CITY])


def tag_metro_contains(sheet_rows: DataFrame, metro_clean: DataFrame, catalog: str = "v2") -> DataFrame:
    """Metro region whose member list contains the declared city, or which it contains."""
    keyed = sheet_rows.select(
        "row_ord", upper_trim(F.col("uf_preco")).alias(UF), fold(F.col("municipio")).alias(CITY)
    )
    return attach_metro_contains(keyed, metro_clean, catalog).select("row_ord", "regiao")


def exact_metro_dimension(metro_catalog: DataFrame, catalog: str = "loc") -> DataFrame:
    """Catalog entries keyed by upper-cased trimmed state and city, duplicates removed."""
    keyed = metro_catalog.where(F.col("catalog") == catalog).select(
        upper_trim(F.col("uf")).alias("_muf"),
        upper_trim(F.col("city")).alias("_mcity"),
        "entry_id",
        "region",
    ).where(F.col("_mcity") != "")
    return keyed.groupBy("_muf", "_mcity").agg(F.min_by("region", "entry_id").alias("_region"))


def attach_metro_exact(df: DataFrame, uf: Column, city: Column, metro_catalog: DataFrame) -> DataFrame:
    """Add ``metropolitan`` and ``metro_region`` by exact upper-cased, trimmed equality."""
    dim = broadcast_dimension(exact_metro_dimension(metro_catalog))
    keyed = df.withColumn("_kuf", upper_trim(uf)).withColumn("_kcity", upper_trim(city))
    joined = keyed.join(
        dim, (F.col("_kuf") == F.col("_muf")) & (F.col("_kcity") == F.col("_mcity")), "left"
    )
    return joined.withColumn("metropolitan", F.col("_region").isNotNull()).withColumnRenamed(
        "_region", "metro_region"
    ).drop("_kuf", "_kcity", "_muf", "_mcity")


def tag_metro_exact(sheet_rows: DataFrame, metro_catalog: DataFrame) -> DataFrame:
    """Flag rows whose declared city is an exact member of a location-catalog region."""
    out = attach_metro_exact(sheet_rows, F.col("uf_preco"), F.col("municipio"), metro_catalog)
    return out.select("row_ord", "metropolitan", F.col("metro_region").alias("regiao"))


def exact_city_dimension(gazetteer: DataFrame) -> DataFrame:
    """Distinct official (state, upper-cased trimmed name) keys."""
    return gazetteer.select(
        F.col("uf").alias("_guf"), upper_trim(F.col("name")).alias("_gname")
    ).where(F.col("_gname") != "").distinct()


def attach_valid_exact(df: DataFrame, uf: Column, city: Column, gazetteer: DataFrame, out: str) -> DataFrame:
    """Add boolean ``out``: the upper-cased trimmed city is an official name of the state."""
    dim = broadcast_dimension(exact_city_dimension(gazetteer)).withColumn("_hit", F.lit(True))
    keyed = df.withColumn("_kuf", upper_trim(uf)).withColumn("_kcity", upper_trim(city))
    joined = keyed.join(
        dim, (F.col("_kuf") == F.col("_guf")) & (F.col("_kcity") == F.col("_gname")), "left"
    )
    return joined.withColumn(out, F.coalesce(F.col("_hit"), F.lit(False))).drop(
        "_kuf", "_kcity", "_guf", "_gname", "_hit"
    )


def validate_city_exact(sheet_rows: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Flag rows whose declared city is, exactly as spelled, an official city of the state."""
    out = attach_valid_exact(sheet_rows, F.col("uf_preco"), F.col("municipio"), gazetteer, "valida")
    return out.select("row_ord", "valida")


def unmatched_cities(sheet_rows: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Declared city spellings that find no official city, with counts, for data stewards."""
    keyed = sheet_rows.select(
        "row_ord", "municipio",
        upper_trim(F.col("uf_preco")).alias(UF), fold(F.col("municipio")).alias(CITY),
    )
    matched = attach_city(keyed, gazetteer, folded=True).where(F.col("cidade").isNull())
    grouped = matched.groupBy(F.coalesce(F.col(UF), F.lit("")).alias("uf"), F.col(CITY).alias("municipio_fold")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by("municipio", "row_ord").alias("first_spelling"),
    )
    states = broadcast_dimension(gazetteer.select(F.col("uf").alias("_known_uf")).distinct())
    return grouped.join(states, F.col("uf") == F.col("_known_uf"), "left").select(
        "uf", "municipio_fold", "n_rows", "first_spelling",
        F.col("_known_uf").isNotNull().alias("state_known"),
    )


def attach_city_and_metro(
    keyed: DataFrame, gazetteer: DataFrame, metro_clean: DataFrame, catalog: str = "v2"
) -> DataFrame:
    """Add ``cidade`` (folded official name) and ``regiao`` in one lookup join.

    The metro tag is taken on the final city -- the official name when one was
    found, else the input -- both of which derive from the ``(_uf, _city)`` key,
    so both answers are resolved on the distinct keys and joined back once.
    """
    pairs = _distinct_keys(keyed)
    cities = resolve_contains(
        pairs, gazetteer.select("uf", "ord", F.col("name_folded").alias("key"))
    ).withColumnRenamed("match", "cidade")
    with_city = pairs.join(cities, [UF, CITY], "left").withColumn(
        "_final", F.coalesce(F.col("cidade"), F.col(CITY))
    )
    final_keys = with_city.select(UF, F.col("_final").alias(CITY)).distinct()
    regions = resolve_contains(final_keys, metro_members(metro_clean, catalog), value="region").select(
        UF, F.col(CITY).alias("_final"), F.col("match").alias("regiao")
    )
    resolved = with_city.join(regions, [UF, "_final"], "left").select(UF, CITY, "cidade", "regiao")
    return lookup_join(keyed, resolved, [UF, CITY])
