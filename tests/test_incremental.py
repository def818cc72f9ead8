"""Incremental and streaming jobs: reruns, restarts, split batches and late data."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pandas as pd
from pyspark.sql import functions as F

from cadlake import jobs
from cadlake.plans import append, enrich_v2, snapshot
from cadlake.sources import registry, workbooks
from cadlake.sources.gazetteer import load_gazetteer, metro_catalog_clean
from cadlake.sources.tables import read_table
from cadlake.streaming import jobs as streams
from helpers import city_lists, metro, responses, sheet
from xlsx_builder import workbook


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def name() -> str:
    return f"test/{uuid.uuid4().hex}"


def test_snapshot_batches_reruns_and_restart(spark, odd_dir):
    resp = read_table(spark, odd_dir, "registry_responses")
    want = rows_of(registry.latest_responses(resp), snapshot.SNAPSHOT_COLUMNS)
    for n in (1, 3, 7):
        assert rows_of(snapshot.refresh_registry_snapshot(spark, resp, name(), n_batches=n)) == want
    table_name = name()
    first = snapshot.refresh_registry_snapshot(spark, resp, table_name, n_batches=5)
    again = snapshot.refresh_registry_snapshot(spark, resp, table_name, n_batches=2)
    assert rows_of(first) == rows_of(again) == want
    # A run that stopped after its first batch resumes from the recorded response_id.
    table = snapshot.snapshot_table(spark, name())
    cut = resp.agg(F.expr("percentile_disc(0.3) WITHIN GROUP (ORDER BY response_id)")).first()[0]
    snapshot.apply_batch(table, resp.where(F.col("response_id") <= cut), cut)
    hi = resp.agg(F.max("response_id")).first()[0]
    snapshot.apply_batch(table, resp, hi)
    assert rows_of(table.read(), snapshot.SNAPSHOT_COLUMNS) == want


def test_keyed_table_rewrites_only_the_parts_it_touches(spark):
    from cadlake.sources.keyed import KeyedTable

    def add_up(held, changes):
        both = changes if held is None else held.unionByName(changes)
        return both.groupBy("k").agg(F.sum("n").alias("n"))

    table_name = name()
    table = KeyedTable(spark, table_name, ["k"], parts=16)
    assert table.read() is None
    table.update(spark.range(100).selectExpr("id AS k", "1L AS n"), add_up)
    before = table.meta()["folders"]
    touched = table.update(spark.createDataFrame([(3, 5), (3, 1), (200, 1)], "k long, n long"), add_up, {"seen": 2})
    again = KeyedTable(spark, table_name, ["k"])  # keeps its number of parts
    after = again.meta()
    assert again.parts == 16 and after["seen"] == 2
    assert 1 <= sum(before.get(p) != f for p, f in after["folders"].items()) <= 2
    assert dict(rows_of(again.read())) == dict.fromkeys(range(100), 1) | {3: 7, 200: 1}
    assert dict(rows_of(touched))[3] == 7 and touched.count() < 50
    table.update(table.read().limit(0), add_up)
    assert again.read().count() == 101


def test_append_follows_sheets_answers_and_places_and_computes_nothing_else(spark):
    from cadlake.sources.sinks import output_root

    first, second = "11111111000111", "22222222000122"
    march = sheet(spark, [(1, first, "A", "SP", "X", None), (2, second, "B", "SP", "X", None), (3, first, "C", "SP", "X", None)])
    april = march.where("row_ord = 1").withColumns(
        {"row_ord": F.lit(9).cast("long"), "uploaded_at": F.lit(dt.datetime(2024, 4, 1)).cast("timestamp_ntz")}
    )
    cat = metro_catalog_clean(metro(spark, [(1, "v2", "SP", "RM", "Y")]))
    few, more = (load_gazetteer(city_lists(spark, {"SP": cities, "RJ": ["Z"]})) for cities in (["X"], ["X", "Y"]))
    answers = [(1, "primary", first, 200, {"razao_social": "OLD", "uf": "SP", "municipio": "Y"}, 0)]
    old = responses(spark, answers)
    new = responses(spark, [*answers, (2, "primary", first, 200, {"razao_social": "NEW", "uf": "SP", "municipio": "Y"}, 1)])
    late = responses(spark, [*answers, (3, "fallback", first, 200, {"alias": "LATE"}, 2)])
    table_name = name()
    stored = []

    def run(rows, known, gaz=few, **how):
        out = append.append_results(spark, rows, known, gaz, cat, table_name, **how)
        got = {(r.batch_date.month, r.row_ord): (r.Razao_Social_V2, r.Validacao_Municipio_V2) for r in out.collect()}
        total = spark.read.parquet(os.path.join(output_root(spark), table_name, "rows")).count()
        stored.append(total - sum(stored))
        return got

    assert run(march, old) == {(3, 1): ("OLD", "NAO"), (3, 2): ("N/A", "NAO")}
    run(march, late)  # a fallback answer never replaces a primary one
    assert run(march.union(april), new) == {(3, 1): ("NEW", "NAO"), (3, 2): ("N/A", "NAO"), (4, 9): ("NEW", "NAO")}
    last = march.where("row_ord = 2").union(april)
    assert run(last, new, more) == {(3, 2): ("N/A", "NAO"), (4, 9): ("NEW", "SIM")}
    # Rows that each run wrote: all; none; the new answer's and the new date's; the one in the state and one that left.
    assert stored == [2, 0, 2, 2]
    whole = append.append_results(spark, last, new, more, cat, name())
    assert rows_of(append.current_results(spark, table_name), whole.columns) == rows_of(whole)


def _split_to_folder(spark, df, parts: int, order_desc: str) -> tuple[str, list]:
    """Write ``df`` as ``parts`` files, latest ``order_desc`` first, into a new folder; return it and the tables."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    table = df.orderBy(F.col(order_desc).desc()).toArrow()
    return folder, [table.take(pa.array(range(i, table.num_rows, parts))) for i in range(parts)]


def _land(folder, tables, upto):
    for i, t in enumerate(tables[:upto]):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(t, path)


def test_stream_enrich_restart_and_late_rows(spark, odd_dir):
    sheet = read_table(spark, odd_dir, "sheet_rows")
    resp = read_table(spark, odd_dir, "registry_responses")
    gaz = load_gazetteer(read_table(spark, odd_dir, "city_lists"))
    cat = metro_catalog_clean(read_table(spark, odd_dir, "metro_catalog"))
    batch = enrich_v2.enrich_report_v2(sheet, resp, gaz, cat)
    cols = ["row_ord", "cnpj_limpo", "CNPJ_V2", "Municipio_API_V2", "Fonte_V2", "Match_UF_V2"]
    folder, tables = _split_to_folder(spark, sheet, 3, "row_ord")
    state = name()
    _land(folder, tables, 1)
    streams.stream_enrich_v2(spark, folder, resp, gaz, cat, state)
    _land(folder, tables, 3)
    out = streams.stream_enrich_v2(spark, folder, resp, gaz, cat, state)
    again = streams.stream_enrich_v2(spark, folder, resp, gaz, cat, state)
    assert rows_of(out, cols) == rows_of(again, cols) == rows_of(batch, cols)
    counts = streams.stream_quality_counts(spark, folder, resp, gaz, cat, name())
    assert rows_of(counts) == rows_of(enrich_v2.source_location_quality(batch))


def test_stream_report_hands_over_an_id_only_when_its_first_row_changes(spark):
    from cadlake.sources.sinks import output_root

    first, second = "11111111000111", "22222222000122"
    gaz, cat = load_gazetteer(city_lists(spark, {"SP": ["X"]})), metro_catalog_clean(metro(spark, [(1, "v2", "SP", "RM", "Y")]))
    answers = responses(spark, [(1, "primary", first, 200, {"razao_social": "A"}, 0)])
    arrivals = [[(5, first), (6, second)], [(7, first), (8, second)], [(3, first), (9, second)]]
    tables = [sheet(spark, [(i, x, None, None, None, None) for i, x in rows]).toArrow() for rows in arrivals]
    folder, state, logged = tempfile.mkdtemp(prefix="stream-src-"), name(), []
    for upto in (1, 2, 3):
        _land(folder, tables, upto)
        out = streams.stream_enrich_v2(spark, folder, answers, gaz, cat, state)
        logged.append(spark.read.parquet(os.path.join(output_root(spark), state, "report_log")).count())
    assert logged == [2, 2, 3]
    assert rows_of(out, ["row_ord", "cnpj_limpo"]) == [(3, first), (6, second)]


def test_stream_report_enriches_stored_rows_not_the_running_aggregation(spark, monkeypatch):
    known, missing = "11111111000111", "22222222000122"
    gaz, cat = load_gazetteer(city_lists(spark, {"SP": ["X"]})), metro_catalog_clean(metro(spark, [(1, "v2", "SP", "RM", "Y")]))
    answers = responses(spark, [(1, "primary", known, 200, {"razao_social": "A", "uf": "SP", "municipio": "X"}, 0)])
    rows = [(1, None, "N", None, None, None), (2, known, None, None, None, None), (2, known, None, None, None, None), (3, missing, "", "SP", "", None)]
    folder, plans, enrich = tempfile.mkdtemp(prefix="stream-src-"), [], streams.enrich_rows_v2

    def enriched(rows, *rest):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return enrich(rows, *rest)

    monkeypatch.setattr(streams, "enrich_rows_v2", enriched)
    _land(folder, [sheet(spark, rows).toArrow()], 1)
    counts = streams.stream_quality_counts(spark, folder, answers, gaz, cat, name())
    assert rows_of(counts) == [("brasilapi_v2", 1, 1, 0, 0, 0), ("nenhuma", 1, 0, 0, 0, 0)]
    assert plans and all(p.startswith("Relation [") and "parquet" in p for p in plans), plans


def test_stream_snapshot_never_lets_an_older_answer_win(spark, odd_dir):
    resp = read_table(spark, odd_dir, "registry_responses")
    folder, tables = _split_to_folder(spark, resp, 4, "response_id")
    state = name()
    _land(folder, tables, 2)
    streams.stream_latest_responses(spark, folder, state)
    _land(folder, tables, 4)
    out = streams.stream_latest_responses(spark, folder, state)
    assert rows_of(out, snapshot.SNAPSHOT_COLUMNS) == rows_of(registry.latest_responses(resp), snapshot.SNAPSHOT_COLUMNS)


def test_stream_pending_lookups_both_streams(spark, odd_dir):
    from cadlake.operators import lookup

    sheet = read_table(spark, odd_dir, "sheet_rows")
    resp = read_table(spark, odd_dir, "registry_responses")
    sfolder, stables = _split_to_folder(spark, sheet, 2, "row_ord")
    rfolder, rtables = _split_to_folder(spark, resp, 2, "response_id")
    state = name()
    _land(sfolder, stables, 1)
    _land(rfolder, rtables, 1)
    streams.stream_pending_lookups(spark, sfolder, rfolder, state)
    _land(sfolder, stables, 2)
    _land(rfolder, rtables, 2)
    out = streams.stream_pending_lookups(spark, sfolder, rfolder, state)
    assert rows_of(out, ["cnpj", "n_rows", "first_row_ord"]) == rows_of(lookup.pending_lookups(sheet, resp))


def test_stream_branch_stats_equal_the_batch(spark, odd_dir):
    from cadlake.operators import branches

    sheet = read_table(spark, odd_dir, "sheet_rows")
    resp = read_table(spark, odd_dir, "registry_responses")
    want = rows_of(branches.branch_stats(sheet, branches.branch_lists(sheet, resp)))
    folder, tables = _split_to_folder(spark, resp, 3, "response_id")
    state = name()
    counts = streams.stream_branch_stats(spark, sheet, folder, state)
    assert {r[1:] for r in rows_of(counts)} == {(0, 0, 0, 0)}
    _land(folder, tables, 2)
    streams.stream_branch_stats(spark, sheet, folder, state)
    _land(folder, tables, 3)
    for _ in range(2):
        assert rows_of(streams.stream_branch_stats(spark, sheet, folder, state)) == want


def _files(spark, items):
    t = dt.datetime(2024, 5, 1)
    return spark.createDataFrame(
        [(p, t + dt.timedelta(minutes=m), len(c), bytearray(c)) for p, m, c in items],
        "path string, modified_at timestamp_ntz, length long, content binary",
    )


def test_workbooks_bind_headers_land_rows_and_skip_landed(spark):
    # Made-up spreadsheets for the test.
    a = workbook({"Planilha1": [["x"]], "Mapeamento": [
        [" cnpj ", "Razão Social", "UF", "UF do preço", "Cidade", "Item"],
        ["01.234.567/0001-89", "ACME", "SP", "PR", "Curitiba", "brita"],
        [1234567000189, None, None, "sp", None, None],
        [None, None, None, None, None, None],
        ["12-3", ("shared", "Beta"), "", "RS", "", "areia"],
    ]})
    b = workbook({"Sheet": [["Empresa", "CNPJ", "UF origem", "Extra"], ["Z", "99999999000199", "MG", "q"]]})
    no_id = workbook({"S": [["Empresa", "Item"], ["Q", "x"]]})
    files = _files(spark, [("in/a.xlsx", 0, a), ("in/b.xlsx", 0, b), ("in/bad.xlsx", 0, a[: len(a) // 2]),
                           ("in/noid.xlsx", 0, no_id)])
    bind = {(r["path"], r["role"]): (r["header"], r["position"], r["status"]) for r in workbooks.resolve_columns(files).collect()}
    assert bind[("in/a.xlsx", "uf")] == ("UF do preço", 3, "ok")
    assert bind[("in/a.xlsx", "cnpj")] == (" cnpj ", 0, "ok")
    assert bind[("in/a.xlsx", "empresa")][0] == "Razão Social"
    assert bind[("in/b.xlsx", "municipio")] == (None, None, "ok")
    assert bind[("in/bad.xlsx", "cnpj")] == (None, None, "ilegivel")
    assert bind[("in/noid.xlsx", "item")] == ("Item", 1, "sem_cnpj")

    table_name = name()
    landed = workbooks.ingest_workbooks(spark, files, table_name).orderBy("row_ord").collect()
    assert [(r["path"], r["sheet_row"]) for r in landed] == [("in/a.xlsx", 2), ("in/a.xlsx", 3), ("in/a.xlsx", 5), ("in/b.xlsx", 2)]
    assert landed[1]["cnpj"] == "1234567000189" and landed[1]["municipio"] is None
    assert (landed[2]["empresa"], landed[2]["municipio"]) == ("Beta", "")
    assert landed[3]["municipio"] is None and landed[3]["uf_preco"] == "MG"
    c = workbook({"S": [["CNPJ"], ["11111111000111"]]})
    more = _files(spark, [("in/a.xlsx", 0, a), ("in/b.xlsx", 0, b), ("in/bad.xlsx", 0, a[: len(a) // 2]),
                          ("in/noid.xlsx", 0, no_id), ("in/0first.xlsx", 5, c)])
    again = workbooks.ingest_workbooks(spark, more, table_name).orderBy("row_ord").collect()
    assert [(r["path"], r["sheet_row"]) for r in again] == [("in/0first.xlsx", 2)] + [(r["path"], r["sheet_row"]) for r in landed]
    assert len({r["row_ord"] for r in again}) == len(again)


def test_workbook_rows_are_handed_over_in_parts(monkeypatch):
    monkeypatch.setattr(workbooks, "PART_ROWS", 2)
    # Made-up spreadsheets for the test.
    long = workbook({"S": [["CNPJ"], *([str(n)] for n in range(5))]})
    files = pd.DataFrame({"path": ["long", "bad", "long again"], "content": [long, b"", long]})
    taken = []

    def batches():
        taken.append(1)
        yield files

    parts = workbooks._sheet_rows(None)(batches())
    first = next(parts)
    assert len(first) == 2 and taken == [1]
    rest = list(parts)
    assert [len(p) for p in rest] == [2, 1, 1, 2, 2, 1]
    assert list(pd.concat([first, *rest])["cnpj"].dropna()) == list("0123401234")


def test_workbooks_straight_to_the_report(spark, tmp_path):
    # Made-up spreadsheet and registry answer for the test.
    rows = [["CNPJ", "Empresa", "UF", "Cidade"], ["12", "bad", "SP", "Santos"], ["11.111.111/0001-11", "Ana", "SP", "santos"], ["11111111000111", "Eva", "RJ", "x"]]
    tables = {
        "workbook_files": _files(spark, [("in/a.xlsx", 0, workbook({"S": rows}))]),
        "registry_responses": responses(spark, [(1, "primary", "11111111000111", 200, {"razao_social": "Ana SA", "municipio": "Santos", "uf": "SP"}, 0)]),
        "city_lists": city_lists(spark, {"SP": ["Santos"]}),
        "metro_catalog": metro(spark, [(1, "v2", "SP", "Baixada", "Santos")]),
    }
    for table, df in tables.items():
        df.write.parquet(str(tmp_path / f"{table}.parquet"))
    got = jobs.enrich_workbooks(spark, str(tmp_path)).select(
        "path", "sheet_row", "cnpj_limpo", "Empresa_Original_V2", "Razao_Social_V2", "Regiao_Metropolitana_V2", "Match_UF_V2", "Match_Municipio_V2"
    )
    assert [tuple(r) for r in got.collect()] == [("in/a.xlsx", 3, "11111111000111", "Ana", "Ana SA", "Baixada", "SIM", "SIM")]


def test_stream_enrich_replayed_batch_is_not_repeated(spark, odd_dir):
    sheet = read_table(spark, odd_dir, "sheet_rows")
    resp = read_table(spark, odd_dir, "registry_responses")
    gaz = load_gazetteer(read_table(spark, odd_dir, "city_lists"))
    cat = metro_catalog_clean(read_table(spark, odd_dir, "metro_catalog"))
    folder, tables = _split_to_folder(spark, sheet, 2, "row_ord")
    state = name()
    _land(folder, tables, 2)
    out = streams.stream_enrich_v2(spark, folder, resp, gaz, cat, state)
    # A batch written again under its epoch, as after a stop before the checkpoint commit.
    from cadlake.sources.sinks import output_root

    log = os.path.join(output_root(spark), state, "report_log")
    spark.read.parquet(log).write.mode("append").parquet(log)
    again = streams.current_report(spark, log)
    cols = ["row_ord", "cnpj_limpo", "Fonte_V2"]
    want = rows_of(enrich_v2.enrich_report_v2(sheet, resp, gaz, cat), cols)
    assert rows_of(out, cols) == rows_of(again, cols) == want


def test_report_csv_dialect_and_round_trip(spark, odd_dir):
    import glob

    from cadlake.sources.sinks import read_csv, write_csv

    sheet = read_table(spark, odd_dir, "sheet_rows")
    resp = read_table(spark, odd_dir, "registry_responses")
    gaz = load_gazetteer(read_table(spark, odd_dir, "city_lists"))
    cat = metro_catalog_clean(read_table(spark, odd_dir, "metro_catalog"))
    report = enrich_v2.enrich_report_v2(sheet, resp, gaz, cat).select(*enrich_v2.REPORT_V2_COLUMNS)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "report")
    assert write_csv(report, out, sep=";", bom=True)
    parts = sorted(glob.glob(os.path.join(out, "part-*.csv")))
    with open(parts[0], "rb") as f:
        head = f.readline()
    assert head.startswith(b"\xef\xbb\xbf")
    assert head[3:].decode("utf-8").rstrip("\r\n").split(";") == enrich_v2.REPORT_V2_COLUMNS
    back = read_csv(spark, out, sep=";", bom=True)
    assert back.columns == enrich_v2.REPORT_V2_COLUMNS
    as_text = report.select([F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ["CNPJ_V2", "Razao_Social_V2", "Empresa_Original_V2"]])
    assert rows_of(back, ["CNPJ_V2", "Razao_Social_V2", "Empresa_Original_V2"]) == rows_of(as_text)
    assert not write_csv(report.limit(0), os.path.join(out, "empty"), sep=",", skip_empty=True)
