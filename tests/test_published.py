"""Company history, dashboard list, place proposals and linked tables, with worked-out answers on made-up rows."""

from __future__ import annotations

import datetime as dt

from cadlake.operators.history import company_history
from cadlake.operators.repair import suggest_places
from cadlake.operators.suppliers import refresh_dashboard, unlisted_suppliers
from cadlake.plans import bi_tables
from cadlake.sources.gazetteer import load_gazetteer, metro_catalog_clean
from cadlake.sources.tables import DASHBOARD_SUPPLIERS
from helpers import T0, city_lists, metro, responses, sheet

A, B, C = "11111111000111", "22222222000122", "33333333000133"


def body(name, city="X", uf="SP", status="ATIVA"):
    return {"razao_social": name, "municipio": city, "uf": uf, "descricao_situacao_cadastral": status}


def test_history_orders_by_fetch_and_merges_equal_values(spark):
    month = 24 * 31
    rows = [
        (9, "primary", A, 200, body("Ação"), 0), (1, "primary", A, 200, body("ACAO "), month),
        (2, "primary", A, 200, body("acao", status="BAIXADA"), 2 * month), (3, "primary", A, 500, None, 2 * month + 1),
        (5, "primary", A, 200, body("Ação"), 3 * month), (4, "primary", A, 200, body("lost"), 3 * month),
        (6, "fallback", A, 200, {"alias": "other"}, 5), (7, "primary", A, 200, "no object", 6),
        (8, "primary", B, 200, body("B", city=None), 0), (10, "primary", B, 200, body("B", city=""), 1),
    ]
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    want = {
        (A, 1, "Ação", "X", "SP", "ATIVA", at(0), at(2 * month), 2),
        (A, 2, "acao", "X", "SP", "BAIXADA", at(2 * month), at(3 * month), 1),
        (A, 3, "Ação", "X", "SP", "ATIVA", at(3 * month), None, 1),
        (B, 1, "B", None, "SP", "ATIVA", at(0), None, 2),
    }
    for order in (rows, rows[::-1]):
        assert {tuple(r) for r in company_history(responses(spark, order)).collect()} == want


def test_dashboard_keeps_what_it_showed(spark):
    rows = sheet(spark, [
        (1, A, " ", None, None, "x"), (2, "11.111.111/0001-11", " Ana ", "sp", None, None), (3, A, "Eva", "RJ", None, "y"),
        (4, B, None, None, None, None), (5, "12", "z", "SP", None, "x"),
    ])
    answers = responses(spark, [(1, "primary", A, 200, {"cnae_fiscal_descricao": "a"}, 0), (2, "primary", B, 200, {"cnae_fiscal_descricao": "b"}, 0)])
    entry = lambda number, cnpj, status: {"supplier_id": number, "name": "n", "cnpj": cnpj, "state": "SP", "items": 1, "status": status, "category": "c"}
    old = spark.createDataFrame([entry(2, A, "late"), entry(1, "11.111.111/0001-11", "ok"), entry(3, C, "gone")], DASHBOARD_SUPPLIERS)
    got = {tuple(r) for r in refresh_dashboard(rows, answers, old).collect()}
    assert got == {
        ("11.111.111/0001-11", "Ana", "SP", 2, "ok", "c", False), ("22.222.222/0001-22", None, None, 0, None, "b", True),
    }
    assert [r.supplier_id for r in unlisted_suppliers(rows, old).collect()] == [3]


def test_places_are_proposed_by_spelling_and_by_state(spark):
    official = load_gazetteer(city_lists(spark, {"SP": ["Santos", "Sandos", "Bauru"], "RJ": ["Niterói", "Bauru"], "MG": ["Niterói"]}))
    rows = sheet(spark, [
        (1, A, "a", "SP", " sanxos", "x"), (2, A, "a", " sp", "SANXOS", "x"), (3, A, "a", "SP", "Niteroi", "x"),
        (4, A, "a", "SP", "Bahuruh", "x"), (5, A, "a", "SP", "Recife", "x"), (6, A, "a", None, "bauru", "x"), (7, A, "a", "SP", None, "x"),
    ])
    assert {tuple(r) for r in suggest_places(rows, official).collect()} == {
        ("SP", "SANXOS", "SP", "SANTOS", "grafia", 1, 2), ("SP", "SANXOS", "SP", "SANDOS", "grafia", 1, 2),
        ("SP", "NITEROI", "RJ", "NITEROI", "estado", 0, 1), ("SP", "NITEROI", "MG", "NITEROI", "estado", 0, 1),
        ("SP", "BAHURUH", "SP", "BAURU", "grafia", 2, 1),
        ("", "BAURU", "SP", "BAURU", "estado", 0, 1), ("", "BAURU", "RJ", "BAURU", "estado", 0, 1),
    }


def test_item_lines_find_their_company_place_and_activity_once(spark):
    official = load_gazetteer(city_lists(spark, {"SP": ["Santos", "SANTOS", "Bauru"]}))
    regions = metro_catalog_clean(metro(spark, [(1, "v2", "SP", "Baixada", "Santos")]))
    rows = sheet(spark, [(1, A, "a", "sp", "santos", "x"), (2, "11.111.111/0001-11", "a", "SP", "?", None), (3, "1", "a", None, None, "x"), (4, B, "b", "SP", "Bauru", "x")])
    report = "cnpj_limpo string, CNAE_Principal_Codigo_V2 string, CNAE_Principal_V2 string"
    companies = spark.createDataFrame([(A, "10", "N/A"), (B, "N/A", "N/A"), (C, "10", "stone")], report)
    lines = bi_tables.item_lines(rows, companies, official)
    day = T0.date()
    assert sorted(map(tuple, lines.collect())) == [
        (1, A, "SP", "SANTOS", "10", "x", day), (2, A, None, None, "10", None, day),
        (3, None, None, None, None, "x", day), (4, B, "SP", "BAURU", None, "x", day),
    ]
    activities, places = bi_tables.activities(companies), bi_tables.places(official, regions)
    assert [tuple(r) for r in activities.collect()] == [("10", "stone")]
    assert {tuple(r) for r in places.collect()} == {("SP", "SANTOS", "Santos", "Baixada"), ("SP", "BAURU", "Bauru", None)}
    assert lines.join(companies, "cnpj_limpo", "left").join(places, ["uf", "cidade"], "left").join(activities, "cnae_codigo", "left").count() == 4
