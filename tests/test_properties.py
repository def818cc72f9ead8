"""Properties of the text and ID expressions on generated input."""

from __future__ import annotations

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadlake.functions.ids import digits_only, mask_cnpj
from cadlake.functions.text import fold, trim_ws


def python_fold(v: str | None) -> str:
    v = "" if v is None else v.strip()
    d = unicodedata.normalize("NFKD", v)
    return "".join(ch for ch in d if not unicodedata.combining(ch)).upper()


# Latin letters with and without accents, combining marks, spaces, digits and punctuation.
TEXT = st.text(
    alphabet=st.one_of(
        st.characters(min_codepoint=0x20, max_codepoint=0x7E),
        st.characters(min_codepoint=0xA0, max_codepoint=0x24F),
        st.characters(min_codepoint=0x300, max_codepoint=0x36F),
        st.sampled_from(["\t", " ", " ", "ﬁ", "½", "①"]),
    ),
    max_size=20,
)


@settings(max_examples=1, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), TEXT), min_size=200, max_size=200))
def test_fold_matches_python_nfkd(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = df.select("s", fold(F.col("s")).alias("f"), fold(fold(F.col("s"))).alias("ff")).collect()
    for r in out:
        assert r["f"] == python_fold(r["s"]), (r["s"], r["f"])
        assert r["ff"] == r["f"]


@settings(max_examples=1, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="0123456789", min_size=14, max_size=14), min_size=50, max_size=50),
       st.lists(TEXT, min_size=50, max_size=50))
def test_mask_then_clean_returns_the_id_and_cleaning_is_idempotent(spark, ids, noise):
    df = spark.createDataFrame(list(zip(ids, noise)), "d string, t string")
    out = df.select(
        "d", digits_only(mask_cnpj(F.col("d"))).alias("back"),
        digits_only(F.col("t")).alias("c1"), digits_only(digits_only(F.col("t"))).alias("c2"),
        trim_ws(F.col("t")).alias("t1"), "t",
    ).collect()
    for r in out:
        assert r["back"] == r["d"]
        assert r["c1"] == r["c2"]
        assert r["t1"] == r["t"].strip()


def test_flagship_report_does_not_depend_on_partitioning(spark, odd_dir):
    from cadlake.plans import enrich_v2
    from cadlake.sources.gazetteer import load_gazetteer, metro_catalog_clean
    from cadlake.sources.tables import read_table

    sheet = read_table(spark, odd_dir, "sheet_rows")
    resp = read_table(spark, odd_dir, "registry_responses")
    gaz = load_gazetteer(read_table(spark, odd_dir, "city_lists"))
    cat = metro_catalog_clean(read_table(spark, odd_dir, "metro_catalog"))
    a = enrich_v2.enrich_report_v2(sheet.repartition(7), resp.repartition(5), gaz, cat).collect()
    b = enrich_v2.enrich_report_v2(sheet.coalesce(1), resp.coalesce(1), gaz, cat).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_summary_laws(spark, sf0001, odd_dir):
    from cadlake import jobs

    for root in (sf0001, odd_dir):
        s = jobs.quality_summary(spark, root).first()
        assert s["completos"] + s["erros"] == s["validos"] + s["invalidos"] == s["uf_iguais"] + s["uf_diferentes"] == s["total"]
        q = jobs.source_location_quality(spark, root).collect()
        assert sum(r["companies"] for r in q) == jobs.dedupe_first(spark, root).count()
        assert all(r["valid_city"] <= r["companies"] and r["metro"] <= r["companies"] for r in q)


def test_city_normalization_ignores_case_accents_and_padding(spark, odd_dir):
    from cadlake.operators import geo
    from cadlake.sources.gazetteer import load_gazetteer
    from cadlake.sources.tables import read_table

    sheet = read_table(spark, odd_dir, "sheet_rows")
    gaz = load_gazetteer(read_table(spark, odd_dir, "city_lists"))
    base = {r["row_ord"]: r["cidade"] for r in geo.normalize_city(sheet, gaz).collect()}
    for change in (
        F.lower(F.col("municipio")),
        F.concat(F.lit(" \t"), F.col("municipio"), F.lit("  ")),
        fold(F.col("municipio")),
    ):
        variant = sheet.withColumn("municipio", change).withColumn("uf_preco", F.lower(F.col("uf_preco")))
        assert {r["row_ord"]: r["cidade"] for r in geo.normalize_city(variant, gaz).collect()} == base


def test_rejected_and_valid_rows_partition_the_sheet(spark, odd_dir):
    from cadlake.operators import ids
    from cadlake.sources.tables import read_table

    sheet = read_table(spark, odd_dir, "sheet_rows")
    valid = {r[0] for r in ids.filter_valid_ids(sheet).select("row_ord").collect()}
    rejected = {r[0] for r in ids.rejected_id_rows(sheet).select("row_ord").collect()}
    assert not valid & rejected
    assert valid | rejected == {r[0] for r in sheet.select("row_ord").collect()}


def test_unusable_answers_never_change_the_snapshot(spark, odd_dir):
    from cadlake.sources import registry
    from cadlake.sources.tables import read_table

    resp = read_table(spark, odd_dir, "registry_responses")
    top = resp.agg(F.max("response_id")).first()[0]
    # Made-up failed and corrupt answers, fetched later than everything else.
    noise = resp.select(
        (F.col("response_id") + F.lit(top + 1)).alias("response_id"), "source", "cnpj",
        F.when(F.col("response_id") % 2 == 0, F.lit(500)).otherwise(F.lit(200)).alias("http_status"),
        F.when(F.col("response_id") % 2 == 0, F.lit(None)).otherwise(F.lit('{"razao_social": "TRUNC')).alias("body"),
        F.lit("made up").alias("error"),
        (F.col("fetched_at") + F.expr("INTERVAL 400 DAYS")).alias("fetched_at"),
    )
    a = sorted(map(tuple, registry.latest_responses(resp).collect()))
    b = sorted(map(tuple, registry.latest_responses(resp.unionByName(noise)).collect()))
    assert a == b
