"""Item coverage and contradicting sources, with worked-out answers on made-up rows."""

from __future__ import annotations

import datetime as dt

from cadlake.operators.coverage import item_coverage, registry_conflicts
from helpers import responses, sheet

A, B, C = "11111111000111", "22222222000122", "33333333000133"


def test_item_coverage_counts_active_and_local_suppliers(spark):
    rows = sheet(spark, [
        (1, A, "a", "sp", None, "Areia Média"), (2, "11.111.111/0001-11", "a", " SP ", None, "AREIA MEDIA"),
        (3, B, "b", "SP", None, "areia média"), (4, C, "c", "SP", None, "areia media "), (5, B, "b", "RJ", None, "brita"),
        (6, C, "c", "RJ", None, " "), (7, C, "c", None, None, "brita"), (8, "123", "x", "RJ", None, "brita"),
    ])
    answers = responses(spark, [
        (1, "primary", A, 200, {"descricao_situacao_cadastral": " ativa ", "uf": "SP"}, 0),
        (2, "fallback", B, 200, {"status": {"text": "ATIVA"}, "address": {"state": "RJ"}}, 0),
        (3, "primary", C, 200, {"descricao_situacao_cadastral": "BAIXADA", "uf": "SP"}, 0),
    ])
    got = {(r.item, r.uf): tuple(r)[2:] for r in item_coverage(rows, answers).collect()}
    assert got == {("AREIA MEDIA", "SP"): (4, 3, 2, 1, None), ("BRITA", "RJ"): (1, 1, 1, 1, B)}


def test_sources_conflict_only_in_values_that_differ(spark):
    record = "cnpj string, razao_social string, municipio string, uf string"
    page = f"{record}, page_id long, fetched_at timestamp_ntz"
    day = lambda d: dt.datetime(2024, 1, d)
    got = registry_conflicts(
        spark.createDataFrame([(A, "Ação", "X", "SP"), (B, "B", None, "SP"), (C, "C", "X", "SP")], record),
        spark.createDataFrame([(A, "ACAO ", "Y", "SP"), (B, "B", "Z", "")], record),
        spark.createDataFrame([(A, "Old", "X", "RJ", 9, day(1)), (A, "acao", "X", None, 2, day(2)), (A, "acao", " ", "MG", 3, day(2))], page),
        spark.createDataFrame([(B, "b", "z", "PR", 1, day(1))], page),
    )
    assert {tuple(r) for r in got.collect()} == {
        (A, "municipio", "X", "Y", None, None), (A, "uf", "SP", "SP", "MG", None), (B, "uf", "SP", None, None, "PR"),
    }
