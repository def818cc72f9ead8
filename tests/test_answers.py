"""Jobs on a few rows made up for the test, with answers worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadlake import jobs
from cadlake.operators import compare, geo, lookup, stats
from cadlake.plans import locations, upload
from cadlake.sources import registry
from cadlake.sources import pages as page_src
from cadlake.sources.gazetteer import load_gazetteer, metro_catalog_clean
from helpers import city_lists, metro, pages, responses, sheet, states

A, B, C = "11111111000111", "22222222000122", "33333333000133"


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


@pytest.fixture()
def places(spark):
    return load_gazetteer(city_lists(spark, {"SP": ["Guarulhos", "São Paulo"], "RS": ["Alvorada"]}))


def test_state_codes_are_trimmed_but_case_counts(spark):
    declared = [" SP ", "sp", None, "EX", ""]
    df = sheet(spark, [(i, A, None, uf, None, None) for i, uf in enumerate(declared)])
    assert rows(compare.valid_state(df, states(spark, ["SP", "PR"]))) == [(0, True), (1, False), (2, False), (3, False), (4, False)]


def test_registry_lookup_keeps_misses_and_other_characters(spark):
    answers = responses(spark, [
        (1, "primary", A, 200, {"razao_social": "OLD"}, 0), (2, "primary", A, 200, {"razao_social": "ACME", "uf": "SP"}, 2),
        (3, "primary", A, 500, None, 3), (4, "fallback", B, 200, {"company": {"name": "B"}}, 0),
    ])
    df = sheet(spark, [(i, x, None, None, None, None) for i, x in enumerate([" 11.111.111/0001-11 ", None, f"CNPJ {A}", B, A])])
    assert rows(lookup.lookup_registry(df, answers), "row_ord", "cnpj_limpo", "found", "razao_social", "uf") == [
        (0, A, True, "ACME", "SP"), (1, None, False, None, None), (2, f"CNPJ {A}", False, None, None),
        (3, B, False, None, None), (4, A, True, "ACME", "SP"),
    ]


def test_companies_are_classified_once_per_id(spark):
    answers = responses(spark, [
        (1, "primary", A, 200, {"descricao_situacao_cadastral": "ATIVA", "identificador_matriz_filial": 1}, 0),
        (2, "primary", B, 200, {"razao_social": "B"}, 0), (3, "primary", C, 404, {"message": "none"}, 0),
    ])
    df = sheet(spark, [(i, x, None, None, None, None) for i, x in enumerate([A, A, B, C, "123"])])
    assert rows(lookup.classify_company(df, answers)) == [(A, "ATIVO", "MATRIZ"), (B, "INATIVO", "FILIAL"), (C, "ERRO", None)]


def test_pending_lookups_and_retries(spark):
    answers = responses(spark, [
        (1, "fallback", A, 200, {}, 0), (2, "primary", B, 500, None, 0), (3, "primary", C, 200, {}, 0), (4, "primary", C, 500, None, 1),
    ])
    df = sheet(spark, [(i, x, None, None, None, None) for i, x in [(5, A), (2, "11.111.111/0001-11"), (3, B), (4, C), (6, "1"), (7, None)]])
    assert rows(lookup.pending_lookups(df, answers)) == [(A, 2, 2)]
    assert rows(lookup.pending_lookups(df, answers, retry_failures=True)) == [(A, 2, 2), (B, 1, 3)]
    assert rows(lookup.pending_lookups(df, answers, source="fallback")) == [(B, 1, 3), (C, 1, 4)]


def test_bad_bodies_and_outcomes_by_source(spark):
    answers = responses(spark, [
        (1, "primary", A, 200, None, 0), (2, "primary", A, 200, "{bad", 0), (3, "primary", B, 200, [1], 0),
        (4, "primary", B, 200, {}, 0), (5, "primary", B, 200, {"uf": "SP"}, 1), (6, "fallback", A, 429, None, 0),
        (7, "fallback", A, None, None, 0),
    ])
    assert rows(registry.quarantine_bad_bodies(answers), "response_id", "body_length") == [(1, None), (2, 4), (3, 3)]
    assert rows(stats.lookup_outcomes_by_source(registry.classify_responses(answers))) == [
        ("fallback", "error", 1, 1), ("fallback", "rate_limited", 1, 1), ("primary", "corrupt", 3, 2), ("primary", "found", 2, 1),
    ]


def test_secondary_activities_one_per_row(spark, tmp_path):
    answers = responses(spark, [
        (1, "primary", A, 200, {"cnaes_secundarios": [{"codigo": 101, "descricao": "x"}, {"codigo": 102, "descricao": None}]}, 0),
        (2, "primary", B, 200, {"cnaes_secundarios": []}, 0), (3, "primary", C, 200, {}, 0),
    ])
    answers.write.parquet(str(tmp_path / "registry_responses.parquet"))
    assert rows(jobs.explode_activities(spark, str(tmp_path))) == [(A, 0, "101", "x", 2), (A, 1, "102", None, 2)]


def test_page_lookup_prefers_the_labelled_source(spark):
    label = "<tr><td>Razao Social: {}</td></tr><tr><td>Municipio: Y</td></tr>"
    html = pages(spark, [
        (1, "receita_federal", A, label.format("FIRST")), (2, "receita_federal", A, label.format("LATER")),
        (3, "sintegra", A, "RAZAO SOCIAL: LINE"), (4, "sintegra", "ABCDE123456789", "RAZAO SOCIAL: LINE\nUF: PR"), (5, "other", C, "x"),
    ])
    df = sheet(spark, [(i, x, None, None, None, None) for i, x in enumerate([A, A, "ABCDE123456789", C, "", None])])
    found = lookup.lookup_pages_with_fallback(df, page_src.extract_labelled_fields(html), page_src.extract_line_fields(html))
    assert rows(found, "cnpj", "razao_social", "cidade", "uf", "cep", "status", "fonte") == [
        ("11.111.111/0001-11", "LATER", "Y", "N/A", "N/A", "encontrado", "receita_federal"),
        ("33.333.333/0001-33", "N/A", "N/A", "N/A", "N/A", "nao_encontrado", "nenhuma"),
        ("AB.CDE.123/4567-89", "LINE", "N/A", "PR", "N/A", "encontrado", "sintegra"),
    ]
    assert rows(lookup.pending_page_lookups(df, html)) == [(C, 1, 3)]
    assert rows(stats.page_outcomes_by_source(page_src.classify_pages(html))) == [("receita_federal", "found", 2, 1), ("sintegra", "found", 2, 2)]


def test_location_checks_and_their_totals(spark, places):
    catalog = metro(spark, [(1, "loc", "SP", "RM SP", "Guarulhos"), (2, "loc", "RS", "RM POA", "Alvorada"), (3, "loc", "SP", "RM SP", "Elsewhere")])
    df = sheet(spark, [
        (1, A, None, "SP", "Guarulhos", None), (2, A, None, "SP", "Elsewhere", None), (3, A, None, "SP", "São Paulo", None),
        (4, A, None, None, None, None), (5, A, None, "RS", "Alvorada", None),
    ])
    found = locations.enrich_locations(df, places, catalog)
    assert rows(found) == [
        (1, True, True, "RM SP"), (2, False, True, "RM SP"), (3, True, False, None), (4, False, False, None), (5, True, True, "RM POA"),
    ]
    assert rows(stats.regional_stats(found)) == [(5, 3, 2, 3, 2, {"RM SP": 2, "RM POA": 1})]
    assert rows(stats.regional_stats(found.where("false"))) == [(0, 0, 0, 0, 0, {})]


def test_report_statistics_order_ties_by_name(spark):
    report = spark.createDataFrame(
        [(7, "g", "RM B", "b", "NAO", "SP", "PR"), (2, "b", "RM A", "a", "NAO", "SP", "N/A"), (3, "c", "N/A", "N/A", "SIM", "SP", "SP"),
         (4, "d", "RM A", "a", "NAO", "", "PR"), (5, "e", "RM B", "b", "NAO", "RS", "PR"), (6, "f", "RM C", "c", "NAO", "RS", "PR"),
         (1, "a", "N/A", "c", "NAO", "RS", "PR"), (8, "h", "N/A", "c", "NAO", "RS", "PR")],
        "row_ord long, CNPJ string, Regiao_Metropolitana string, CNAE string, Match_UF string, UF_Origem string, UF_API string",
    )
    assert [tuple(r) for r in stats.metro_distribution(report).collect()] == [("RM A", 2), ("RM B", 2), ("RM C", 1)]
    assert rows(stats.top_activities(report)) == [(1, "c", 3), (2, "a", 2), (3, "b", 2)]
    assert rows(stats.top_activities(report, k=2)) == [(1, "c", 3), (2, "a", 2)]
    assert rows(stats.state_discrepancies(report)) == [
        (1, "a", "RS", "PR"), (2, "b", "SP", "N/A"), (4, "d", "", "PR"), (5, "e", "RS", "PR"), (6, "f", "RS", "PR"),
    ]


def test_unmatched_cities_by_spelling(spark, places):
    df = sheet(spark, [
        (3, A, None, "SP", "Atlântida", None), (1, A, None, "sp ", " ATLANTIDA", None), (2, A, None, "SP", "Guarulhos", None),
        (4, A, None, None, None, None), (5, A, None, "EX", "Atlântida", None),
    ])
    assert rows(geo.unmatched_cities(df, places)) == [
        ("", "", 1, None, False), ("EX", "ATLANTIDA", 1, "Atlântida", False), ("SP", "ATLANTIDA", 2, " ATLANTIDA", True),
    ]


def test_items_by_region_count_distinct_valid_ids(spark):
    catalog = metro_catalog_clean(metro(spark, [(1, "v2", "RS", "RM POA", "ALVORADA")]))
    df = sheet(spark, [
        (1, A, None, "RS", "Alvorada", "x"), (2, "1", None, "rs", "ALVORADA", None), (3, A, None, "RS", "Nova Alvorada", "y"),
        (4, B, None, "SP", "Alvorada", "z"), (5, B, None, "RS", None, "z"),
    ])
    assert rows(stats.metro_items_by_region(df, catalog)) == [("RM POA", 3, 2, 1)]


def test_uploaded_rows_without_a_record_stay(spark, places):
    answers = responses(spark, [(1, "primary", A, 200, {"razao_social": "ACME", "uf": "SP", "municipio": "Guarulhos"}, 0)])
    df = sheet(spark, [(1, A, None, " SP ", None, None), (2, A, None, None, None, None), (3, B, None, "SP", None, None), (4, None, None, "SP", None, None)])
    found = upload.enrich_upload(df, answers, places, states(spark, ["SP"]))
    assert rows(found, "row_ord", "razao_social", "status", "Validacao_Municipio", "Match_UF", "cnaes_secundarios_txt") == [
        (1, "ACME", "INATIVO", "SIM", "SIM", "N/A"), (2, "ACME", "INATIVO", "SIM", "NAO", "N/A"),
        (3, None, "ERRO", "NAO", "NAO", "N/A"), (4, None, "ERRO", "NAO", "NAO", "N/A"),
    ]


def test_profiles_need_a_record(spark, places):
    answers = responses(spark, [
        (1, "primary", A, 200, {"razao_social": "ACME", "uf": "SP", "municipio": "GUARULHOS", "identificador_matriz_filial": 1,
                                "cnaes_secundarios": [{"codigo": 1, "descricao": "x"}]}, 0),
        (2, "primary", C, 200, {"razao_social": "C"}, 0),
    ])
    df = sheet(spark, [(i, x, None, None, None, None) for i, x in enumerate([A, A, B, C])])
    branch_counts = spark.createDataFrame([(A, 3, 2, 1, 1)], "cnpj_consultado string, establishments long, active long, branches long, states long")
    found = upload.company_profiles(df, answers, places, branch_counts)
    columns = ["cnpj", "tipo", "cnpj_raiz", "cidade_validada", "n_secundarios", "establishments", "active", "branches", "states"]
    assert rows(found, *columns) == [(A, "MATRIZ", A[:8], "GUARULHOS", 1, 3, 2, 1, 1), (C, "FILIAL", C[:8], None, 0, 0, 0, 0, 0)]


def test_previews_are_numbered_per_file(spark):
    df = sheet(spark, [(i, A, None, None, None, None) for i in range(8)]).withColumn("source_file", F.expr("if(row_ord < 6, 'a', 'b')"))
    assert rows(stats.file_previews(df), "source_file", "preview_row", "row_ord") == [
        *(("a", i + 1, i) for i in range(5)), ("b", 1, 6), ("b", 2, 7),
    ]
