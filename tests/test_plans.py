"""Physical plans: no cartesian products, no Python per row, pruned scans."""

from __future__ import annotations

import pytest

from cadlake import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

LAZY_QUERIES = [
    "clean_ids", "dedupe_first", "normalize_city", "tag_metro_contains", "enrich_locations", "lookup_with_fallback",
    "match_city", "expand_branches", "branch_stats", "rollup_companies", "extract_labelled_fields",
    "extract_line_fields", "lookup_pages_with_fallback", "report_v2", "report_v1", "enrich_upload",
    "company_profiles", "unmatched_cities", "metro_items_by_region", "approx_distinct_ids_by_state",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_cross_join_and_no_python(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not any(n in plan for n in CROSS_NODES), plan
    assert not any(n in plan for n in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(jobs.clean_ids(spark, sf0001))
    assert "ReadSchema: struct<row_ord:bigint,cnpj:string>" in plan


def test_source_filter_reaches_the_scan(spark, sf0001):
    plan = plan_text(jobs.parse_fallback_registry(spark, sf0001))
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,fallback)" in plan or "EqualTo(source,fallback)" in plan


def test_top_n_per_file_limits_before_the_shuffle(spark, sf0001):
    plan = plan_text(jobs.sheet_preview(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2, plan


def test_appending_finds_changed_answers_without_moving_their_bodies(spark, sf0001):
    from cadlake.plans import append

    rows, answers = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("sheet_rows", "registry_responses"))
    checked = append._with_content(append.first_rows(rows), answers)
    lines = checked._jdf.queryExecution().optimizedPlan().toString().splitlines()
    ranked = max(i for i, line in enumerate(lines) if "Window [" in line)
    assert all("body#" not in line for line in lines[: ranked + 1]), "\n".join(lines)


def test_only_workbook_decoding_runs_python(spark, sf0001):
    assert "MapInPandas" in plan_text(jobs.resolve_columns(spark, sf0001))


def test_lookup_join_of_a_large_lookup_shuffles_and_agrees(spark):
    from cadlake.operators.common import lookup_join

    facts = spark.range(0, 2000).selectExpr("id % 50 AS k", "id AS v")
    lookup = spark.range(0, 50).selectExpr("id AS k", "id * 10 AS w")
    small = lookup_join(facts, lookup, ["k"])
    assert "BroadcastHashJoin" in plan_text(small)
    # No hint forces a broadcast: with Spark's size threshold off, the join shuffles both sides.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = lookup_join(facts, lookup, ["k"])
        initial = big._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" in initial or "ShuffledHashJoin" in initial
        big_rows = sorted(map(tuple, big.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert sorted(map(tuple, small.collect())) == big_rows


def test_a_hot_city_is_split_when_its_lookup_is_not_broadcast(spark):
    from pyspark.sql import functions as F

    from cadlake.operators import geo
    from cadlake.sources.gazetteer import load_gazetteer
    from helpers import city_lists

    cities = [f"CIDADE {i:03d}" for i in range(200)]
    rows = spark.range(0, 60_000, numPartitions=8).select(
        F.xxhash64("id").alias("row_ord"), F.when(F.col("id") % 3 == 0, "RJ").otherwise("SP").alias("uf_preco"),
        F.when(F.col("id") % 2 == 0, F.lit(cities[0])).otherwise(F.format_string("CIDADE %03d", F.col("id") % 200)).alias("municipio"),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        out = geo.normalize_city(rows, load_gazetteer(city_lists(spark, {"SP": cities, "RJ": cities})))
        found = [r.valida for r in out.collect()]
        assert len(found) == 60_000 and all(found)
        assert "SortMergeJoin(skew=true)" in plan_text(out)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
