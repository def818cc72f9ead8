"""Estimating queries against exact brute-force answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cadlake import jobs
from cadlake.functions.text import upper_trim
from cadlake.operators import ids, lookup
from cadlake.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_id_estimates(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    sheet = read_table(spark, root, "sheet_rows")
    exact = {
        r["uf"]: (r["n_rows"], r["ids"])
        for r in ids.valid_id_rows(sheet).groupBy(upper_trim(F.col("uf_preco")).alias("uf"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("cnpj_limpo").alias("ids")).collect()
    }
    got = jobs.approx_distinct_ids_by_state(spark, root).collect()
    assert len(got) == len(exact) == len({r["uf"] for r in got})
    for r in got:
        n_rows, n_ids = exact[r["uf"]]
        assert r["n_rows"] == n_rows
        if n_ids <= 100:
            assert r["ids_estimate"] == n_ids
        else:
            assert abs(r["ids_estimate"] - n_ids) <= 0.05 * n_ids


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_top_activity_estimates(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = lookup.lookup_with_fallback(read_table(spark, root, "sheet_rows"), read_table(spark, root, "registry_responses"))
    exact = {r["cnae"]: r["n"] for r in rows.where(F.col("cnae").isNotNull()).groupBy("cnae").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    got = {r["cnae"]: r["rows_estimate"] for r in jobs.approx_top_activities(spark, root).collect()}
    assert len(got) == min(10, len(exact))
    for cnae, est in got.items():
        assert abs(est - exact[cnae]) <= 0.005 * n
        assert exact[cnae] >= tenth - 0.01 * n
    for cnae, c in exact.items():
        if c > tenth + 0.01 * n:
            assert cnae in got
