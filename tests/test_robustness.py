"""Damaged files, awkward text, and state that outlives an application."""

from __future__ import annotations

import io
import os
import subprocess
import sys
import unicodedata
import zipfile

import pytest
from pyspark.sql import functions as F

from cadlake.functions.ids import mask_by_position
from cadlake.functions.text import fold
from cadlake.operators.branches import branch_report
from cadlake.sources.sinks import read_csv, write_csv
from cadlake.sources.xlsx import read_sheet
from xlsx_builder import workbook

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_fold_follows_compatibility_decomposition_in_all_of_unicode(spark):
    samples = [chr(cp) for cp in range(0xA1, 0x110000, 37) if not chr(cp).isspace()]
    # Surrogates can't stand alone, and code points without a character here may have one in the JVM.
    samples = [c for c in samples if unicodedata.category(c) not in ("Cs", "Cn")]
    # The runtimes know different letters of young scripts, so letters with two cases count only if they decompose.
    samples = [c for c in samples if c.upper() == c.lower() or unicodedata.normalize("NFKD", c) != c]
    samples += ["10㎡", "㈱ABC", "𝐀CME", "한국", "ﬁn"]
    rows = spark.createDataFrame([(f"a{s}b",) for s in samples], "s string").select("s", fold(F.col("s")).alias("f"))
    for r in rows.collect():
        plain = "".join(c for c in unicodedata.normalize("NFKD", r.s) if not unicodedata.combining(c))
        assert r.f.lower() == plain.upper().lower() or r.f.lower() == plain.lower()


def test_damaged_workbooks_raise_one_kind_of_error():
    good = workbook({"Mapeamento": [["CNPJ"], ["1"]]})
    assert read_sheet(good)[1] == {0: "CNPJ"}
    start = good.index(b"PK\x03\x04", 10)
    for damaged in (good[: len(good) // 2], good[:start] + bytes(200) + good[start + 200 :], b"", b"text"):
        with pytest.raises(ValueError, match="unreadable"):
            read_sheet(damaged)
    # A cell that names a shared string which the file doesn't hold.
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            data = old.read(name)
            if "worksheets/" in name:
                data = data.replace(b"<sheetData>", b'<sheetData><row r="9"><c r="A9" t="s"><v>99</v></c></row>')
            new.writestr(name, data)
    with pytest.raises(ValueError, match="IndexError"):
        read_sheet(out.getvalue())


def test_exports_keep_line_breaks_quotes_and_separators(spark, tmp_path):
    values = ["ACME\nFILIAL SUL", 'a "quoted" one', "x;y", "  outer  ", "", '"', "a\r\nb", "é"]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "i string, v string")
    for bom in (False, True):
        path = str(tmp_path / f"csv-{bom}")
        write_csv(df, path, bom=bom)
        assert {r.i: r.v for r in read_csv(spark, path, bom=bom).collect()} == {str(i): v for i, v in enumerate(values)}


def test_branch_report_prints_ids_and_missing_values(spark):
    rows = [("1", " 12.345.678/0001-90", None, None), ("2", "12ABC34501DE35", "x", ""), ("3", "123", "", "s")]
    got = branch_report(spark.createDataFrame(rows, "cnpj_consultado string, cnpj string, complemento string, uf string"))
    assert [tuple(r) for r in got.collect()] == [
        ("1", "12.345.678/0001-90", "", "N/A"), ("2", "12.ABC.345/01DE-35", "x", ""), ("3", "123", "", "s"),
    ]


def test_ids_with_letters_are_masked_by_position(spark):
    got = spark.sql("SELECT 'ABCDE123456789' c").select(mask_by_position(F.col("c"))).first()[0]
    assert got == "AB.CDE.123/4567-89"


def test_the_next_application_finds_what_was_stored(tmp_path):
    code = (
        "import sys; from pyspark.sql import SparkSession; from cadlake.sources.versioned import VersionedTable\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
        ".config('spark.checkpoint.dir', sys.argv[1]).getOrCreate()\n"
        "t = VersionedTable(s, 'kept'); old = t.read()\n"
        "print('rows', old.count() if old else 0); t.commit(s.range(3))"
    )
    env = os.environ | {"PYTHONPATH": os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])}
    run = lambda: subprocess.run([sys.executable, "-c", code, str(tmp_path)], env=env, capture_output=True, text=True, timeout=200).stdout
    assert "rows 0" in run() and "rows 3" in run()
