"""Operators on small hand-built tables, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadlake.functions.ids import digits_only, mask_cnpj
from cadlake.functions.text import activities_text, fold
from cadlake.operators import branches, compare, geo, ids, lookup, rollup, stats, suppliers
from cadlake.plans import enrich_v1, enrich_v2
from cadlake.sources import pages as page_src
from cadlake.sources import registry
from cadlake.sources.gazetteer import load_gazetteer, metro_catalog_clean
from helpers import city_lists, metro, pages, responses, sheet, states


def one_col(df, col):
    return [r[col] for r in df.collect()]


def test_clean_format_and_root(spark):
    df = sheet(spark, [(1, "01.234.567/0001-89", None, None, None, None), (2, "12-3", None, None, None, None),
                       (3, None, None, None, None, None), (4, " CNPJ 01234567000189 ", None, None, None, None)])
    got = {r["row_ord"]: r for r in ids.clean_ids(df).join(ids.format_ids(df), "row_ord")
           .join(ids.company_root(df), "row_ord").collect()}
    assert got[1]["cnpj_limpo"] == "01234567000189"
    assert got[1]["cnpj_formatado"] == "01.234.567/0001-89"
    assert got[1]["cnpj_raiz"] == "01234567"
    assert got[2]["cnpj_formatado"] == "12-3" and got[2]["cnpj_raiz"] is None
    assert got[3]["cnpj_limpo"] == "" and got[3]["cnpj_formatado"] is None
    assert got[4]["cnpj_formatado"] == "01.234.567/0001-89"
    legacy = {r["row_ord"]: r["cnpj_limpo"] for r in ids.clean_ids_legacy(df).collect()}
    assert legacy[4] == "CNPJ 01234567000189" and legacy[3] is None


def test_clean_then_mask_round_trip(spark):
    df = spark.createDataFrame([("01234567000189",), ("99999999999999",)], "d string")
    back = df.select(digits_only(mask_cnpj(F.col("d"))).alias("x"), "d").collect()
    assert all(r["x"] == r["d"] for r in back)


def test_fold_cases_and_idempotence(spark):
    df = spark.createDataFrame([(" São Gonçalo ",), (None,), ("\tNiterói\u00a0",), ("são gonçalo",),
                                ("Jose\u0301 ",), ("ﬁm ½",), ("plain ascii",)], "s string")
    out = df.select(fold(F.col("s")).alias("f"), fold(fold(F.col("s"))).alias("ff")).collect()
    assert [r["f"] for r in out] == ["SAO GONCALO", "", "NITEROI", "SAO GONCALO", "JOSE", "FIM 1\u20442", "PLAIN ASCII"]
    assert all(r["f"] == r["ff"] for r in out)


def test_reject_reasons_partition_the_sheet(spark):
    df = sheet(spark, [(1, None, None, None, None, None), (2, "abc", None, None, None, None),
                       (3, "123", None, None, None, None), (4, "1234567890123456", None, None, None, None),
                       (5, "12345678000190", None, None, None, None)])
    rej = {r["row_ord"]: r["reason"] for r in ids.rejected_id_rows(df).collect()}
    assert rej == {1: "nulo", 2: "vazio", 3: "curto", 4: "longo"}
    assert one_col(ids.filter_valid_ids(df), "row_ord") == [5]


def test_dedupe_v2_collapses_spellings_v1_keeps_them(spark):
    df = sheet(spark, [(2, "01.234.567/0001-89", "A", "SP", "X", "i"), (5, "01234567000189", "B", "SP", "Y", "j")])
    v2 = ids.dedupe_first(df).collect()
    assert len(v2) == 1 and v2[0]["row_ord"] == 2
    assert len(ids.dedupe_first_raw(df).collect()) == 2


def test_dedupe_first_does_not_depend_on_partitioning(spark):
    rows = [(i, "01234567000189" if i % 3 else "11111111000111", f"E{i}", "SP", "C", None) for i in range(200, 0, -1)]
    df = sheet(spark, rows)
    a = sorted(tuple(r) for r in ids.dedupe_first(df.repartition(7)).collect())
    b = sorted(tuple(r) for r in ids.dedupe_first(df.coalesce(1)).collect())
    assert a == b and {r[1] for r in a} == {1, 3}


def test_rollup_takes_first_known_value_per_column(spark):
    df = sheet(spark, [(1, "X1", None, "PR", None, "a"), (2, "X1", "X", "SP", None, None)])
    r = rollup.rollup_companies(df).collect()[0]
    assert (r["empresa"], r["uf_preco"], r["itens"]) == ("X", "PR", 1)
    w = rollup.company_worklist(df, dt.datetime(2025, 1, 1)).collect()[0]
    assert (w["Cidade"], w["Fonte"], w["Total_Itens"]) == ("Pendente", "Manual", 1)


PRIMARY_OK = {"razao_social": "ACME", "municipio": None, "uf": "SP", "descricao_situacao_cadastral": "ATIVA",
              "identificador_matriz_filial": 1, "capital_social": 1234.5, "cnae_fiscal": 4711302,
              "cnaes_secundarios": [{"codigo": 1, "descricao": "a"}, {"codigo": 2, "descricao": "b"}]}
FALLBACK_OK = {"alias": "ACME FB", "status": {"text": "Ativa"}, "address": {"city": "Curitiba", "state": "PR"},
               "company": {"name": None, "equity": 10, "size": "big"}, "mainActivity": "oops"}


def test_whole_record_comes_from_one_source(spark):
    # Made-up registry answers for the test.
    resp = responses(spark, [
        (1, "primary", "11111111000111", 200, PRIMARY_OK, 0),
        (2, "fallback", "11111111000111", 200, FALLBACK_OK, 1),
        (3, "primary", "22222222000122", 200, '{"razao_social": "BROKEN', 2),
        (4, "fallback", "22222222000122", 200, FALLBACK_OK, 0),
        (5, "primary", "33333333000133", 404, {"message": "nao encontrado"}, 0),
    ])
    df = sheet(spark, [(1, "11.111.111/0001-11", None, None, None, None), (2, "22222222000122", None, None, None, None),
                       (3, "33333333000133", None, None, None, None), (4, "12-3", None, None, None, None),
                       (5, "11111111000111", None, None, None, None)])
    got = {r["row_ord"]: r for r in lookup.lookup_with_fallback(df, resp).collect()}
    assert (got[1]["fonte"], got[1]["municipio"]) == ("brasilapi_v2", None)
    assert got[5]["fonte"] == "brasilapi_v2"
    assert (got[2]["fonte"], got[2]["razao_social"], got[2]["municipio"]) == ("consulta_publica_v2", "ACME FB", "Curitiba")
    assert (got[3]["status_busca"], got[3]["fonte"]) == ("nao_encontrado", "nenhuma")
    assert (got[4]["status_busca"], got[4]["fonte"]) == ("cnpj_invalido", "validacao_v2")


def test_fallback_mistyped_objects_turn_null_and_siblings_survive(spark):
    resp = responses(spark, [(1, "fallback", "22222222000122", 200, FALLBACK_OK, 0)])
    r = registry.fallback_records(resp).collect()[0]
    assert r["cnae"] is None and r["porte"] is None
    assert r["razao_social"] == "ACME FB" and r["situacao"] == "Ativa" and float(r["capital_social"]) == 10.0


def test_latest_answer_by_fetch_time_not_arrival(spark):
    resp = responses(spark, [
        (1, "primary", "11111111000111", 200, {"razao_social": "NEW"}, 5),
        (2, "primary", "11111111000111", 200, {"razao_social": "OLD"}, 1),
        (3, "primary", "11111111000111", 500, None, 9),
        (4, "primary", "11111111000111", 200, "<html>", 9),
    ])
    snap = registry.latest_responses(resp).collect()
    assert len(snap) == 1 and snap[0]["response_id"] == 1
    rec = registry.primary_records(resp).collect()[0]
    assert rec["razao_social"] == "NEW"


def test_primary_fields_types(spark):
    resp = responses(spark, [(1, "primary", "11111111000111", 200, PRIMARY_OK, 0)])
    r = registry.primary_records(resp).collect()[0]
    assert r["cnae_codigo"] == "4711302" and r["matriz_filial"] == 1
    assert [tuple(a) for a in r["cnaes_secundarios"]] == [("1", "a"), ("2", "b")]
    txt = registry.primary_records(resp).select(activities_text(F.col("cnaes_secundarios")).alias("t")).first()["t"]
    assert txt == "1 - a | 2 - b"


def test_activities_text_empty_is_na(spark):
    df = spark.createDataFrame([([],)], "a array<struct<codigo:string,descricao:string>>")
    assert df.select(activities_text(F.col("a")).alias("t")).first()["t"] == "N/A"


def test_classify_responses(spark):
    resp = responses(spark, [(1, "primary", "1", None, None, 0), (2, "primary", "1", 200, {"a": 1}, 0),
                             (3, "primary", "1", 200, "{trunc", 0), (4, "primary", "1", 429, "x", 0),
                             (5, "primary", "1", 404, "x", 0), (6, "primary", "1", 502, "x", 0),
                             (7, "primary", "1", 301, "x", 0)])
    got = {r["response_id"]: (r["outcome"], r["retryable"]) for r in registry.classify_responses(resp).collect()}
    assert got == {1: ("error", True), 2: ("found", False), 3: ("corrupt", True), 4: ("rate_limited", True),
                   5: ("not_found", False), 6: ("http_error", True), 7: ("http_error", False)}


@pytest.fixture()
def gaz(spark):
    return load_gazetteer(city_lists(spark, {
        "SP": ["Guarulhos", "Santo André", "São Paulo", "Campinas", "Fernandópolis"],
        "PR": ["Curitiba", "Pinhais", "São José dos Pinhais", "Londrina"],
        "RS": ["Alvorada", "Nova Alvorada", "Porto Alegre"],
        "RJ": ["Niterói"],
        "MG": None,
    }))


def test_normalize_city_rules(spark, gaz):
    df = sheet(spark, [(0, None, None, "SP", "SAO PAULO", None), (1, None, None, "sp ", "Guarulhos", None),
                       (3, None, None, "PR", "São José dos Pinhais", None), (4, None, None, "RS", "NOVA ALVORADA", None),
                       (5, None, None, "RS", "ALVORAD", None), (6, None, None, "RJ", "NITEROI - CENTRO", None),
                       (10, None, None, "PR", "ATLANTIDA", None), (11, None, None, "EX", "EXTERIOR", None),
                       (12, None, None, "SP", "", None), (13, None, None, "MG", "Belo Horizonte", None)])
    got = {r["row_ord"]: r["cidade"] for r in geo.normalize_city(df, gaz).collect()}
    assert got == {0: "SAO PAULO", 1: "GUARULHOS", 3: "SAO JOSE DOS PINHAIS", 4: "NOVA ALVORADA", 5: "ALVORADA",
                   6: "NITEROI", 10: None, 11: None, 12: None, 13: None}
    unfolded = {r["row_ord"]: r["cidade"] for r in geo.normalize_city_unfolded(df, gaz).collect()}
    assert unfolded[0] is None and unfolded[4] == "NOVA ALVORADA"


def test_exact_validation_keeps_accents(spark, gaz):
    df = sheet(spark, [(1, None, None, "SP", " são paulo ", None), (2, None, None, "SP", "SAO PAULO", None),
                       (3, None, None, None, "São Paulo", None)])
    got = {r["row_ord"]: r["valida"] for r in geo.validate_city_exact(df, gaz).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_metro_tags(spark):
    cat = metro(spark, [(1, "v2", "RS", "RM_PORTO_ALEGRE_V2", "ALVORADA"), (2, "loc", "RJ", "RM Rio", "Sao Goncalo"),
                        (3, "loc", "RJ", "RM Rio", "Sao Goncalo"), (4, "loc", "RJ", "RM Rio", "Niterói")])
    df = sheet(spark, [(1, None, None, "RS", "Nova Alvorada", None), (2, None, None, "RJ", "sao goncalo", None),
                       (3, None, None, "RJ", "", None), (4, None, None, "RJ", None, None)])
    cont = {r["row_ord"]: r["regiao"] for r in geo.tag_metro_contains(df, metro_catalog_clean(cat)).collect()}
    assert cont == {1: "RM_PORTO_ALEGRE_V2", 2: None, 3: None, 4: None}
    exact = geo.tag_metro_exact(df, cat).collect()
    assert len(exact) == 4
    assert {r["row_ord"]: r["metropolitan"] for r in exact} == {1: False, 2: True, 3: False, 4: False}
    assert metro_catalog_clean(cat).where("catalog = 'loc'").count() == 2


def test_match_state_and_city_missing_never_matches(spark, gaz):
    resp = responses(spark, [(1, "primary", "11111111000111", 200, {"uf": "SP", "municipio": "SAO PAULO"}, 0),
                             (2, "primary", "22222222000122", 200, {"uf": None, "municipio": None}, 0)])
    df = sheet(spark, [(1, "11111111000111", None, "sp", "PAULO", None), (2, "22222222000122", None, None, None, None),
                       (3, "11111111000111", None, "SP", "são paulo", None)])
    st = {r["row_ord"]: r["match_uf"] for r in compare.match_state(df, resp).collect()}
    ct = {r["row_ord"]: r["match_municipio"] for r in compare.match_city(df, resp, gaz).collect()}
    assert st == {1: True, 2: False, 3: True}
    assert ct == {1: False, 2: False, 3: True}


def test_branches_exclude_self_empty_null_and_repeats(spark):
    group = {"company": {"name": "ACME", "branches": [
        {"taxId": "11111111000111", "head": True, "status": {"text": "Ativa"}},
        {"taxId": "", "head": False},
        {"taxId": None, "head": False},
        {"taxId": "11111111000222", "head": False, "status": {"text": "INATIVA"}, "address": {"state": "PR"}},
        {"taxId": "11111111000222", "head": False, "status": {"text": "Baixada"}},
        {"taxId": "11111111000333", "head": True, "status": {"text": " ativa "}, "address": {"state": ""}},
    ]}}
    resp = responses(spark, [(1, "fallback", "11111111000111", 200, group, 0)])
    df = sheet(spark, [(1, "11111111000111", None, None, None, None), (2, "99999999000199", None, None, None, None)])
    lists = branches.branch_lists(df, resp)
    exp = {r["cnpj"]: r for r in branches.expand_branches(lists).collect()}
    assert set(exp) == {"11111111000222", "11111111000333"}
    assert exp["11111111000222"]["situacao"] == "INATIVA" and exp["11111111000333"]["tipo"] == "MATRIZ"
    assert exp["11111111000222"]["endereco_completo"] == "N/A, N/A - N/A - N/A/PR - CEP: N/A"
    st = {r["cnpj_consultado"]: tuple(r)[1:] for r in branches.branch_stats(df, lists).collect()}
    assert st == {"11111111000111": (2, 1, 1, 1), "99999999000199": (0, 0, 0, 0)}
    facets = branches.branch_facets(lists).collect()
    assert [(list(r["ufs"]), list(r["situacoes"])) for r in facets] == [(["PR"], [" ativa ", "INATIVA"])]
    assert one_col(branches.filter_branches(branches.expand_branches(lists)), "cnpj") == ["11111111000222"]


def test_page_extractors(spark):
    # Made-up registry pages for the test.
    labelled = ("<table><tr><td>razao social:</td><td> ACME LTDA </td></tr><tr><td>Municipio:</td><td>são paulo</td></tr>"
                "<tr><td>UF:</td><td>SP</td></tr></table>")
    lines = "<pre>RAZAO SOCIAL: OLD\nRAZAO SOCIAL: X\nMUNICIPIO: CURITIBA\nUF: PR\n</pre>"
    pg = pages(spark, [(1, "receita_federal", "1", labelled), (2, "receita_federal", "2", "<p>CNPJ nao foi encontrado</p>"),
                       (3, "sintegra", "3", lines), (4, "sintegra", "4", "<pre>Contribuinte NAO LOCALIZADO</pre>"),
                       (5, "receita_federal", "5", "<p>Municipio: X</p>"), (6, "sintegra", "6", "<pre>RAZAO SOCIAL sem dois pontos\nUF: SP</pre>")])
    lab = page_src.extract_labelled_fields(pg).collect()
    assert [(r["page_id"], r["razao_social"], r["municipio"], r["uf"], r["cep"]) for r in lab] == [(1, "ACME LTDA", "SÃO PAULO", "SP", None)]
    lin = page_src.extract_line_fields(pg).collect()
    assert [(r["page_id"], r["razao_social"], r["municipio"], r["uf"]) for r in lin] == [(3, "X", "CURITIBA", "PR")]


def test_page_outcomes(spark):
    from cadlake.sources.tables import REGISTRY_PAGES
    from helpers import T0

    # Made-up registry pages for the test.
    rows = [(1, "receita_federal", "1", 200, "<p>Razao Social: A</p>", T0), (2, "receita_federal", "2", 200, "<p>CNPJ nao foi encontrado</p>", T0),
            (3, "sintegra", "3", 200, "<pre>MUNICIPIO: X</pre>", T0), (4, "sintegra", "4", None, None, T0),
            (5, "sintegra", "5", 404, "gone", T0), (6, "receita_federal", "6", 503, None, T0), (7, "sintegra", "7", 200, None, T0)]
    got = {r["page_id"]: (r["outcome"], r["retryable"]) for r in page_src.classify_pages(spark.createDataFrame(rows, REGISTRY_PAGES)).collect()}
    assert got == {1: ("found", False), 2: ("not_found", False), 3: ("no_name", False), 4: ("error", True),
                   5: ("not_found", False), 6: ("http_error", True), 7: ("no_name", False)}


def test_quality_summary_on_no_rows(spark):
    empty = spark.createDataFrame([], "Status string, Validacao_Municipio string, Match_UF string, Regiao_Metropolitana string")
    r = stats.quality_summary(empty).collect()[0]
    assert r["total"] == 0 and r["completos"] == 0 and r["pct_validos"] is None and r["pct_metro"] is None


def test_supplier_search_and_kpis(spark):
    # Made-up suppliers for the test.
    rows = [(1, "Pedreira Alfa", "01.234.567/0001-89", "PR", 10, "PO", "brita"),
            (2, "Areia Beta", "11.111.111/0001-11", "SP", None, "AG", "areia"),
            (3, "PEDREIRA GAMA", "22.222.222/0001-22", "PR", 5, "N0", "brita"),
            (4, "Cal Delta", "33.333.333/0001-33", None, 7, "RE", "cal")]
    df = spark.createDataFrame(rows, "supplier_id long, name string, cnpj string, state string, items long, status string, category string")
    assert sorted(one_col(suppliers.search_companies(df), "supplier_id")) == [1, 3]
    assert one_col(suppliers.search_companies(df, "pedreira", "SP"), "supplier_id") == []
    assert sorted(one_col(suppliers.search_companies(df, "0001-1", ""), "supplier_id")) == [2]
    assert len(suppliers.search_companies(df, "", "").collect()) == 4
    k = suppliers.supplier_kpis(df).collect()[0]
    assert (k["companies"], k["total_items"], k["states"], k["share_pct"]) == (4, 22, 2, 50.0)
    by = {r["state"]: (r["suppliers"], r["items"]) for r in suppliers.supplier_items_by_state(df).collect()}
    assert by == {"PR": (2, 15), "SP": (1, 0), None: (1, 7)}


def test_flagship_report_on_hand_rows(spark, gaz):
    cat = metro_catalog_clean(metro(spark, [(1, "v2", "SP", "RM_SAO_PAULO_V2", "SAO PAULO"),
                                            (2, "v1", "SP", "RM SP", "SÃO PAULO")]))
    resp = responses(spark, [(1, "primary", "11111111000111", 200, {"razao_social": "A", "uf": " sp", "municipio": "são paulo"}, 0),
                             (2, "fallback", "22222222000122", 200, {"company": {"name": "B"}, "address": {"city": "Nowhere", "state": "PR"}}, 0)])
    df = sheet(spark, [(1, "11.111.111/0001-11", "x", "SP", "Sao Paulo", None), (2, "11111111000111", "y", "RJ", None, None),
                       (3, "22222222000122", None, None, "nowhere", None), (4, "33333333000133", "z", "SP", "X", None),
                       (5, "1", "w", "SP", "X", None)])
    rep = {r["cnpj_limpo"]: r for r in enrich_v2.enrich_report_v2(df, resp, gaz, cat).collect()}
    assert set(rep) == {"11111111000111", "22222222000122", "33333333000133"}
    a = rep["11111111000111"]
    assert (a["row_ord"], a["CNPJ_V2"], a["Municipio_API_V2"], a["UF_API_V2"], a["Validacao_Municipio_V2"],
            a["Regiao_Metropolitana_V2"], a["Match_UF_V2"], a["Match_Municipio_V2"], a["Fonte_V2"]) == (
        1, "11.111.111/0001-11", "SAO PAULO", "SP", "SIM", "RM_SAO_PAULO_V2", "SIM", "SIM", "brasilapi_v2")
    b = rep["22222222000122"]
    assert (b["Municipio_API_V2"], b["Validacao_Municipio_V2"], b["Match_Municipio_V2"], b["UF_Origem_V2"], b["Fonte_V2"]) == (
        "Nowhere", "NAO", "SIM", "N/A", "consulta_publica_v2")
    c = rep["33333333000133"]
    assert (c["Status_Busca_V2"], c["Fonte_V2"], c["Razao_Social_V2"], c["Capital_Social_V2"]) == ("nao_encontrado", "nenhuma", "N/A", None)
    q = {r["fonte"]: tuple(r)[1:] for r in enrich_v2.source_location_quality(enrich_v2.enrich_report_v2(df, resp, gaz, cat)).collect()}
    assert q == {"brasilapi_v2": (1, 1, 1, 1, 1), "consulta_publica_v2": (1, 0, 0, 0, 1), "nenhuma": (1, 0, 0, 0, 0)}


def test_legacy_report_keeps_spellings_and_gates_by_state(spark, gaz):
    cat = metro_catalog_clean(metro(spark, [(1, "v1", "SP", "RM SP", "SÃO PAULO")]))
    resp = responses(spark, [(1, "primary", "11111111000111", 200, {"uf": "SP", "municipio": "SÃO PAULO", "status": "ATIVA",
                                                                   "cnae_fiscal_descricao": "Pedras"}, 0),
                             (2, "primary", "22222222000122", 200, {"uf": "XX", "municipio": "SÃO PAULO"}, 0)])
    df = sheet(spark, [(1, "11.111.111/0001-11", "a", "SP", "paulo", None), (2, "11111111000111", "b", "sp", None, None),
                       (3, "22222222000122", "c", "XX", "SÃO PAULO", None), (4, "44444444000144", "d", "SP", "X", None)])
    rep = {r["row_ord"]: r for r in enrich_v1.enrich_report_v1(df, resp, gaz, cat, states(spark, ["SP", "PR"])).collect()}
    assert set(rep) == {1, 2, 3, 4}
    assert (rep[1]["Validacao_Municipio"], rep[1]["Regiao_Metropolitana"], rep[1]["Match_Municipio"], rep[1]["Status"]) == (
        "SIM", "RM SP", "SIM", "ATIVO")
    assert rep[2]["Match_UF"] == "NAO"
    assert (rep[3]["Validacao_Municipio"], rep[3]["Match_UF"], rep[3]["Status"]) == ("NAO", "SIM", "INATIVO")
    assert (rep[4]["Status"], rep[4]["UF_API"], rep[4]["Match_UF"]) == ("ERRO_CONSULTA", "N/A", "NAO")


def test_v1_statistics_bundle_agrees_with_each_statistic(spark, odd_dir):
    from cadlake import jobs

    bundle = jobs.v1_batch_statistics(spark, odd_dir).collect()
    by = {}
    for r in bundle:
        by.setdefault(r["section"], {})[r["name"]] = r["value"]
    summary = jobs.quality_summary(spark, odd_dir).first().asDict()
    assert by["summary"] == {k: (None if v is None else str(v)) for k, v in summary.items()}
    assert by.get("top_activities", {}) == {r["cnae"]: str(r["n_rows"]) for r in jobs.top_activities(spark, odd_dir).collect()}
    assert by.get("metro_distribution", {}) == {r["regiao"]: str(r["n_rows"]) for r in jobs.metro_distribution(spark, odd_dir).collect()}
    assert len(by.get("state_discrepancies", {})) == jobs.state_discrepancies(spark, odd_dir).count()


def test_preview_keeps_input_order(spark):
    df = sheet(spark, [(i, str(i), None, None, None, None) for i in (9, 3, 7, 1, 5, 2)])
    assert one_col(stats.preview_rows(df, 3), "row_ord") == [1, 2, 3]


def test_page_text_entities_and_odd_labels(spark):
    # Made-up registry pages for the test.
    labelled = ("<table><tr><td>Razao Social:</td><td>A &amp; B &lt;LTDA&gt; &amp;lt;</td></tr>"
                "<tr><td>CEP:</td><td>   </td></tr><tr><td>UF:</td><td>SP</td></tr><tr><td>uf:</td><td>RJ</td></tr></table>")
    lines = "<pre>RAZAO SOCIAL: FIRST\nrazao social: SECOND: PART\nUF PR\nMUNICIPIO sem valor\n</pre>"
    pg = pages(spark, [(1, "receita_federal", "1", labelled), (2, "sintegra", "2", lines)])
    lab = page_src.extract_labelled_fields(pg).first()
    assert (lab["razao_social"], lab["cep"], lab["uf"]) == ("A & B <LTDA> &lt;", None, "SP")
    lin = page_src.extract_line_fields(pg).first()
    assert (lin["razao_social"], lin["municipio"], lin["uf"]) == ("PART", None, "PR")
