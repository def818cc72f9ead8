"""Correction lists, recovered IDs, company groups, report changes and the printed upload report, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadlake import jobs
from cadlake.operators import groups, repair
from cadlake.plans import changes, enrich_v2, locations, upload
from cadlake.sources.gazetteer import load_gazetteer, metro_catalog_clean
from cadlake.sources.sinks import read_csv, write_csv
from helpers import T0, city_lists, metro, responses, sheet, states

A, B, C = "11111111000111", "11111111000222", "22222222000122"


@pytest.fixture(scope="module")
def places(spark):
    gaz = load_gazetteer(city_lists(spark, {"SP": ["São Paulo", "Campinas"], "PR": ["Curitiba"]}))
    return gaz, metro(spark, [(1, "v2", "SP", "RM SP", "SAO PAULO"), (2, "loc", "SP", "RM SP", "São Paulo"), (3, "loc", "PR", "RM C", "Colombo")])


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_corrections_name_the_value_to_enter(spark, places):
    gaz, cat = places
    # Made-up registry answers for the test.
    resp = responses(spark, [(1, "primary", A, 200, {"uf": "SP", "municipio": "são paulo"}, 0), (2, "primary", C, 200, {"uf": None, "municipio": "Campinas"}, 0)])
    df = sheet(spark, [
        (1, A, None, " sp", "SAO PAULO ", None), (2, "11.111.111/0001-11", None, "PR", None, None), (3, A, None, "pr", " ", None),
        (4, C, None, "SP", "campinas", None), (5, C, None, None, "Itu", None), (6, B, None, "RJ", "X", None), (7, "1", None, "RJ", "X", None),
    ])
    report = lambda d: enrich_v2.enrich_report_v2(d, resp, gaz, metro_catalog_clean(cat))
    assert rows(repair.correction_list(df, report(df))) == [
        (A, "municipio", "", "SAO PAULO", 2, 2, "f.xlsx", 3), (A, "uf", "PR", "SP", 2, 2, "f.xlsx", 3),
        (C, "municipio", "ITU", "CAMPINAS", 1, 5, "f.xlsx", 6),
    ]
    right = sheet(spark, [(1, A, None, "SP", "SAO PAULO", None), (2, C, None, None, "CAMPINAS", None)])
    assert rows(repair.correction_list(right, report(right))) == []


def test_ids_are_recovered_only_without_doubt(spark):
    # Made-up companies for the test.
    resp = responses(spark, [
        (1, "primary", A, 200, {"razao_social": "Ação Ltda", "uf": "SP", "municipio": "Itu"}, 0),
        (2, "primary", B, 200, {"razao_social": "ACAO LTDA", "uf": "SP", "municipio": "Campinas"}, 0),
        (3, "primary", C, 200, {"razao_social": "Beta", "uf": "PR", "municipio": None}, 0),
    ])
    df = sheet(spark, [
        (1, "1111111000111", "acao ltda ", None, None, None),  # a lost first digit leaves one candidate
        (2, "11111111", "AÇÃO LTDA", None, "ITU", None), (3, "11111111", "Ação Ltda", None, "Santos", None),
        (4, None, "beta", "pr", None, None), (5, "x", "Beta", None, None, None), (6, "9" + C, "Beta", None, None, None),
        (7, "22222222", None, "PR", None, None), (8, A, "Beta", "PR", None, None), (9, "777", "Beta", "PR", None, None),
        (10, None, "beta", "pr", None, None),
    ])
    got = {r.row_ord: (r.candidates, r.cnpj_sugerido) for r in repair.recover_rejected_ids(df, resp).collect()}
    assert got == {1: (1, A), 2: (2, A), 3: (2, None), 4: (1, C), 5: (0, None), 6: (1, C), 7: (0, None), 9: (0, None), 10: (1, C)}


def test_groups_show_missing_establishments(spark):
    # Made-up company groups for the test.
    listed = lambda *ids: {"company": {"name": "G", "branches": [{"taxId": i} for i in ids]}, "address": {"state": " pr"}}
    resp = responses(spark, [
        (1, "primary", A, 200, {"razao_social": "", "uf": "sp "}, 0), (2, "fallback", A, 200, listed(A, "11.111.111/0003-33", None, "", C), 0),
        (3, "fallback", B, 200, listed("11111111000333", "11111111000444"), 0),
    ])
    df = sheet(spark, [(1, A, None, None, None, None), (2, "11.111.111/0001-11", None, None, None, None), (3, B, None, None, None, None),
                       (4, C, None, None, None, None), (5, "1", None, None, None, None)])
    assert rows(groups.supplier_groups(df, resp)) == [
        ("11111111", 2, 3, "G", ["PR", "SP"], 3, ["11111111000333", "11111111000444"]), ("22222222", 1, 1, None, [], 0, []),
    ]


def test_report_changes_are_labelled(spark, places):
    gaz, cat = places
    # Made-up registry answers for the test.
    resp = responses(spark, [
        (1, "primary", A, 200, {"razao_social": "OLD", "uf": "SP"}, 0), (2, "primary", A, 200, {"razao_social": "NEW", "uf": "PR"}, 9),
        (3, "primary", B, 200, {"razao_social": "B"}, 9), (4, "primary", C, 200, {"razao_social": "C"}, 0), (5, "primary", C, 200, {"razao_social": "C"}, 9),
    ])
    df = sheet(spark, [(1, A, None, "SP", None, None), (2, B, None, None, None, None), (3, C, None, None, None, None), (4, "33333333000133", None, None, None, None)])
    run = lambda hours: changes.refresh_report(spark, df, resp, gaz, metro_catalog_clean(cat), T0 + dt.timedelta(hours=hours))
    got = {r.cnpj_limpo: (r.Razao_Social_V2, r.mudanca, r.campos_alterados) for r in run(5).collect()}
    assert got == {
        A: ("NEW", "alterado", ["Match_UF_V2", "Razao_Social_V2", "UF_API_V2"]), B: ("B", "novo", []), C: ("C", "igual", []),
        "33333333000133": ("N/A", "nao_encontrado", []),
    }
    assert {r.mudanca for r in run(10).collect()} == {"igual", "nao_encontrado"}
    full = enrich_v2.enrich_report_v2(df, resp, gaz, metro_catalog_clean(cat))
    assert rows(run(5).select(full.columns)) == rows(full)


def test_any_table_gets_location_checks(spark, places):
    gaz, cat = places
    table = spark.createDataFrame(
        [(1, " são paulo", "sp"), (1, " são paulo", "sp"), (2, "SAO PAULO", "SP"), (3, "Colombo", "PR"), (4, None, "SP"), (5, "Campinas", None)],
        "`_hit` int, Cidade string, `UF do preço` string",
    )
    got = locations.enrich_table_locations(table, gaz, cat)
    assert got.columns == [*table.columns, "valid", "metropolitan", "metropolitan_name"]
    assert sorted((r[0], *r[3:]) for r in got.collect()) == [
        (1, True, True, "RM SP"), (1, True, True, "RM SP"), (2, False, False, None), (3, False, True, "RM C"), (4, False, False, None), (5, False, False, None),
    ]
    unnamed = locations.enrich_table_locations(table.drop("Cidade"), gaz, cat).collect()
    assert len(unnamed) == 6 and {tuple(r[2:]) for r in unnamed} == {(False, False, None)}


def test_upload_report_prints_missing_values(spark, places, tmp_path):
    gaz, _ = places
    # Made-up registry answers for the test.
    body = {"razao_social": 'A; "x"\nB', "uf": "SP", "municipio": "São Paulo", "numero": "", "email": "", "porte": "3", "descricao_porte": "",
            "capital_social": 10, "data_inicio_atividade": "2001-02-03", "status": "ativa", "identificador_matriz_filial": 1}
    df = sheet(spark, [(2, None, None, None, None, None), (1, " 11.111.111/0001-11 ", None, "SP", None, None)])
    report = upload.upload_sheet(df, responses(spark, [(1, "primary", A, 200, body, 0)]), gaz, states(spark, ["SP"]))
    write_csv(report, str(tmp_path / "upload"))
    back = read_csv(spark, str(tmp_path / "upload"))
    assert back.columns == upload.UPLOAD_SHEET_COLUMNS
    found, missing = (r.asDict() for r in sorted(back.collect(), key=lambda r: r.cnpj))
    assert found["cnpj"] == "11.111.111/0001-11" and found["razao_social"] == 'A; "x"\nB'
    assert (found["numero"], found["email"], found["porte"], found["complemento"]) == ("", "N/A", "3", "")
    assert (found["capital_social"], found["data_inicio_atividade"], found["data_consulta"]) == ("10.00", "2001-02-03", "2025-01-01T00:00:00")
    assert (found["status"], found["matriz_filial"], found["Validacao_Municipio"], found["Match_UF"]) == ("ATIVO", "MATRIZ", "SIM", "SIM")
    told = {"status": "ERRO", "Validacao_Municipio": "NAO", "Match_UF": "NAO", "data_consulta": "2025-01-01T00:00:00", "complemento": ""}
    assert missing == {c: told.get(c, "N/A") for c in upload.UPLOAD_SHEET_COLUMNS}


def test_laws_on_odd_tables(spark, odd_dir):
    sheet_rows = spark.read.parquet(f"{odd_dir}/sheet_rows.parquet")
    assert jobs.export_upload_csv(spark, odd_dir).count() == sheet_rows.count()
    found = jobs.supplier_groups(spark, odd_dir).agg(F.sum("item_rows")).first()[0]
    assert found == jobs.filter_valid_ids(spark, odd_dir).count()
    assert jobs.recover_rejected_ids(spark, odd_dir).count() == jobs.rejected_id_rows(spark, odd_dir).count()
    records = jobs.parse_primary_registry(spark, odd_dir)
    assert jobs.enrich_table_locations(spark, odd_dir).count() == records.count()
