"""Official city lists, state codes and metro-region catalogs (dimension tables).

These tables do not grow with the sheets: 27 states, a few thousand cities and
a few hundred metro entries. Operators receive them as arguments and join them
by broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadlake.functions.text import fold, upper_trim
from cadlake.operators.common import first_per_key

CITY_LIST = T.ArrayType(T.StructType([T.StructField("nome", T.StringType())]))


def load_gazetteer(city_lists: DataFrame) -> DataFrame:
    """Ordered official cities per state: ``uf, ord, name, name_folded``.

    Only answers with status 200 whose body is a JSON array contribute; a
    failed state gives no rows, so its cities are all unknown. ``ord`` is the
    0-based position in the official list and decides first-match ties.
    """
    ok = city_lists.where(
        (F.col("http_status") == 200) & F.json_array_length("body").isNotNull()
    )
    exploded = ok.select("uf", F.posexplode(F.from_json("body", CITY_LIST)).alias("ord", "city"))
    return exploded.select(
        "uf",
        F.col("ord").cast("int").alias("ord"),
        F.col("city.nome").alias("name"),
        fold(F.col("city.nome")).alias("name_folded"),
    )


def metro_catalog_clean(metro_catalog: DataFrame) -> DataFrame:
    """Each catalog as distinct folded members: ``catalog, uf, city, region``.

    ``uf`` is trimmed and upper-cased and ``city`` folded; repeated entries
    collapse to the one with the smallest ``entry_id``. Doubtful entries are
    kept as given.
    """
    keyed = metro_catalog.select(
        "entry_id",
        "catalog",
        upper_trim(F.col("uf")).alias("uf"),
        fold(F.col("city")).alias("city"),
        "region",
    )
    return first_per_key(keyed, ["catalog", "uf", "city"], [F.col("entry_id")]).select(
        "catalog", "uf", "city", "region"
    )
