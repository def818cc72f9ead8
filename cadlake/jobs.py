"""Runnable jobs: each takes a Spark session and the folder holding the tables.

Every job reads the landed tables it needs (``<root>/<table>.parquet``), runs
one operator or plan over the whole tables and returns the result as a
DataFrame. Jobs whose result is a deliverable (reports, snapshots, fetch
lists, quarantines, exports) also write it as a new table version under the
output folder (see ``cadlake.sources.sinks``) and return what was written.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.functions.text import activities_text, compose_address as address_expr, fold
from cadlake.operators import branches, compare, coverage, geo, groups, history, ids, lookup, repair, rollup, stats, suppliers
from cadlake.plans import append, bi_tables, changes, enrich_v1, enrich_v2, locations, snapshot, upload
from cadlake.sources import pages, registry, workbooks
from cadlake.sources.gazetteer import load_gazetteer as gazetteer_of, metro_catalog_clean as clean_catalog
from cadlake.sources.sinks import checkpoint_dir, new_output_path, read_csv, write_csv, write_table
from cadlake.sources.tables import Tables, table_path
from cadlake.streaming import jobs as streams

AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


def _t(spark: SparkSession, root: str) -> Tables:
    checkpoint_dir(spark)
    return Tables(spark, root)


def _gaz(t: Tables) -> DataFrame:
    return gazetteer_of(t.city_lists)


def _metro(t: Tables) -> DataFrame:
    return clean_catalog(t.metro_catalog)


# --- IDs and text -----------------------------------------------------------

def clean_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every raw sheet ID reduced to its digits."""
    return ids.clean_ids(_t(spark, root).sheet_rows)


def clean_ids_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Legacy ID cleaning that removes only the mask punctuation."""
    return ids.clean_ids_legacy(_t(spark, root).sheet_rows)


def format_ids(spark: SparkSession, root: str) -> DataFrame:
    """Sheet IDs in the standard mask when they clean to 14 digits."""
    return ids.format_ids(_t(spark, root).sheet_rows)


def company_root(spark: SparkSession, root: str) -> DataFrame:
    """The 8-digit company root of each sheet ID."""
    return ids.company_root(_t(spark, root).sheet_rows)


def fold_text(spark: SparkSession, root: str) -> DataFrame:
    """Declared company and city names folded for comparison."""
    s = _t(spark, root).sheet_rows
    return s.select("row_ord", fold(F.col("empresa")).alias("empresa_fold"), fold(F.col("municipio")).alias("municipio_fold"))


def filter_valid_ids(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows whose ID cleans to exactly 14 digits."""
    return ids.filter_valid_ids(_t(spark, root).sheet_rows)


def rejected_id_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of sheet rows whose ID cannot be used, written as a table."""
    return write_table(ids.rejected_id_rows(_t(spark, root).sheet_rows), spark, "rejected_id_rows")


def sheet_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five rows of every uploaded file, in input order."""
    return stats.file_previews(_t(spark, root).sheet_rows)


def dedupe_first(spark: SparkSession, root: str) -> DataFrame:
    """First sheet row per cleaned 14-digit ID."""
    return ids.dedupe_first(_t(spark, root).sheet_rows)


def dedupe_first_raw(spark: SparkSession, root: str) -> DataFrame:
    """First sheet row per raw ID text."""
    return ids.dedupe_first_raw(_t(spark, root).sheet_rows)


# --- registry answers -------------------------------------------------------

def latest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot of the latest usable answer per (source, ID), written as a table."""
    return write_table(registry.latest_responses(_t(spark, root).registry_responses), spark, "latest_responses")


def parse_primary_registry(spark: SparkSession, root: str) -> DataFrame:
    """Typed company records from the primary source."""
    return registry.primary_records(_t(spark, root).registry_responses)


def parse_fallback_registry(spark: SparkSession, root: str) -> DataFrame:
    """Typed company records from the nested fallback source."""
    return registry.fallback_records(_t(spark, root).registry_responses)


def classify_responses(spark: SparkSession, root: str) -> DataFrame:
    """Outcome label of every raw registry fetch."""
    return registry.classify_responses(_t(spark, root).registry_responses)


def lookup_outcomes_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Fetch outcome counts per registry source."""
    return stats.lookup_outcomes_by_source(registry.classify_responses(_t(spark, root).registry_responses))


def quarantine_bad_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Success answers with unreadable bodies, written as a quarantine table."""
    return write_table(registry.quarantine_bad_bodies(_t(spark, root).registry_responses), spark, "quarantine_bad_bodies")


def compose_address(spark: SparkSession, root: str) -> DataFrame:
    """One-line postal address of each primary record."""
    r = registry.primary_records(_t(spark, root).registry_responses)
    parts = [F.col(c) for c in ("logradouro", "numero", "complemento", "bairro", "municipio", "uf", "cep")]
    return r.select("cnpj", address_expr(*parts).alias("endereco"))


def explode_activities(spark: SparkSession, root: str) -> DataFrame:
    """One row per secondary activity of each primary record."""
    r = registry.primary_records(_t(spark, root).registry_responses)
    return r.select(
        "cnpj", F.size("cnaes_secundarios").alias("n_secundarios"),
        F.posexplode("cnaes_secundarios").alias("pos", "a"),
    ).select("cnpj", "pos", F.col("a.codigo").alias("codigo"), F.col("a.descricao").alias("descricao"), "n_secundarios")


def activities_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Secondary activities of each primary record as one text cell."""
    r = registry.primary_records(_t(spark, root).registry_responses)
    return r.select("cnpj", activities_text(F.col("cnaes_secundarios")).alias("cnaes_secundarios_txt"))


# --- lookups ------------------------------------------------------------------

def lookup_registry(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet row left-joined to its primary record."""
    t = _t(spark, root)
    return lookup.lookup_registry(t.sheet_rows, t.registry_responses)


def lookup_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet row resolved against the primary source, else the fallback."""
    t = _t(spark, root)
    return lookup.lookup_with_fallback(t.sheet_rows, t.registry_responses)


def classify_company(spark: SparkSession, root: str) -> DataFrame:
    """Active/inactive and head office/branch per looked-up ID."""
    t = _t(spark, root)
    return lookup.classify_company(t.sheet_rows, t.registry_responses)


def pending_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Valid sheet IDs still to fetch from the primary source, written as a fetch list."""
    t = _t(spark, root)
    return write_table(lookup.pending_lookups(t.sheet_rows, t.registry_responses), spark, "pending_lookups")


def extract_labelled_fields(spark: SparkSession, root: str) -> DataFrame:
    """Company fields from labelled registry pages."""
    out = pages.extract_labelled_fields(_t(spark, root).registry_pages)
    return out.drop("fetched_at")


def extract_line_fields(spark: SparkSession, root: str) -> DataFrame:
    """Legal name, city and state from line-oriented registry pages."""
    return pages.extract_line_fields(_t(spark, root).registry_pages).drop("fetched_at")


def page_outcomes_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Page fetch outcome counts per page source."""
    return stats.page_outcomes_by_source(pages.classify_pages(_t(spark, root).registry_pages))


def pending_page_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Sheet IDs with no stored page yet, written as a page fetch list."""
    t = _t(spark, root)
    return write_table(lookup.pending_page_lookups(t.sheet_rows, t.registry_pages), spark, "pending_page_lookups")


def lookup_pages_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sheet IDs resolved from stored pages, written as the page lookup report."""
    t = _t(spark, root)
    p = t.registry_pages
    out = lookup.lookup_pages_with_fallback(t.sheet_rows, pages.extract_labelled_fields(p), pages.extract_line_fields(p))
    return write_table(out, spark, "page_lookup_report")


# --- locations ---------------------------------------------------------------

def load_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    """Ordered official city table per state."""
    return gazetteer_of(_t(spark, root).city_lists)


def metro_catalog_clean(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated, folded metro-region members of each catalog."""
    return clean_catalog(_t(spark, root).metro_catalog)


def validate_city_exact(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows whose declared city is exactly an official city of the state."""
    t = _t(spark, root)
    return geo.validate_city_exact(t.sheet_rows, _gaz(t))


def normalize_city(spark: SparkSession, root: str) -> DataFrame:
    """Official name of each declared city, tolerating case, accents and partial names."""
    t = _t(spark, root)
    return geo.normalize_city(t.sheet_rows, _gaz(t))


def normalize_city_unfolded(spark: SparkSession, root: str) -> DataFrame:
    """Legacy city normalisation with accents kept."""
    t = _t(spark, root)
    return geo.normalize_city_unfolded(t.sheet_rows, _gaz(t))


def tag_metro_contains(spark: SparkSession, root: str) -> DataFrame:
    """Metro region of each declared city by containment (v2 catalog)."""
    t = _t(spark, root)
    return geo.tag_metro_contains(t.sheet_rows, _metro(t), "v2")


def tag_metro_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact metro membership of each declared city (location catalog)."""
    t = _t(spark, root)
    return geo.tag_metro_exact(t.sheet_rows, t.metro_catalog)


def unmatched_cities(spark: SparkSession, root: str) -> DataFrame:
    """Declared city spellings that find no official city."""
    t = _t(spark, root)
    return geo.unmatched_cities(t.sheet_rows, _gaz(t))


def valid_state(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows whose declared state is an official code."""
    t = _t(spark, root)
    return compare.valid_state(t.sheet_rows, t.uf_states)


def match_state(spark: SparkSession, root: str) -> DataFrame:
    """Declared state versus registered state."""
    t = _t(spark, root)
    return compare.match_state(t.sheet_rows, t.registry_responses)


def match_city(spark: SparkSession, root: str) -> DataFrame:
    """Declared city versus validated registered city."""
    t = _t(spark, root)
    return compare.match_city(t.sheet_rows, t.registry_responses, _gaz(t))


def enrich_locations(spark: SparkSession, root: str) -> DataFrame:
    """Exact city validity and metro membership of every sheet row."""
    t = _t(spark, root)
    return locations.enrich_locations(t.sheet_rows, _gaz(t), t.metro_catalog)


def enrich_table_locations(spark: SparkSession, root: str) -> DataFrame:
    """Location checks of the places where companies are registered, beside their records."""
    t = _t(spark, root)
    records = registry.primary_records(t.registry_responses)
    return locations.enrich_table_locations(records, _gaz(t), t.metro_catalog, city_column="municipio", uf_column="uf")


def regional_stats(spark: SparkSession, root: str) -> DataFrame:
    """Location statistics over the location-enriched sheet."""
    return stats.regional_stats(enrich_locations(spark, root))


def metro_items_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Item lines, companies and rows per metro region of the declared place."""
    t = _t(spark, root)
    return stats.metro_items_by_region(t.sheet_rows, _metro(t), "v2")


# --- branches ----------------------------------------------------------------

def _branch_lists(t: Tables) -> DataFrame:
    return branches.branch_lists(t.sheet_rows, t.registry_responses)


def expand_branches(spark: SparkSession, root: str) -> DataFrame:
    """Other establishments of each queried company's group."""
    return branches.expand_branches(_branch_lists(_t(spark, root)))


def branch_stats(spark: SparkSession, root: str) -> DataFrame:
    """Establishment counts per queried company."""
    t = _t(spark, root)
    return branches.branch_stats(t.sheet_rows, _branch_lists(t))


def branch_facets(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct states and situations per queried company's group."""
    return branches.branch_facets(_branch_lists(_t(spark, root)))


def filter_branches(spark: SparkSession, root: str) -> DataFrame:
    """Establishments filtered by state, type and situation (default: branches only)."""
    return branches.filter_branches(expand_branches(spark, root))


def company_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile per queried ID with record, address, city and branch counts."""
    t = _t(spark, root)
    bstats = branches.branch_stats(t.sheet_rows, _branch_lists(t))
    return upload.company_profiles(t.sheet_rows, t.registry_responses, _gaz(t), bstats)


def supplier_groups(spark: SparkSession, root: str) -> DataFrame:
    """Sheet companies by group, with the establishments of each group that the sheets lack."""
    t = _t(spark, root)
    return groups.supplier_groups(t.sheet_rows, t.registry_responses)


# --- roll-ups and suppliers --------------------------------------------------------

def rollup_companies(spark: SparkSession, root: str) -> DataFrame:
    """Item rows rolled up per raw company ID."""
    return rollup.rollup_companies(_t(spark, root).sheet_rows)


def company_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Pending work row per raw company ID, exported as ','-separated CSV."""
    out = write_table(rollup.company_worklist(_t(spark, root).sheet_rows, AS_OF), spark, "company_worklist")
    write_csv(out, new_output_path(spark, "company_worklist_csv"), sep=",", skip_empty=True)
    return out


def search_companies(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard search for 'pedreira' in any state."""
    return suppliers.search_companies(_t(spark, root).dashboard_suppliers)


def supplier_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard headline figures with PR's share of suppliers."""
    return suppliers.supplier_kpis(_t(spark, root).dashboard_suppliers)


def supplier_items_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers, items and categories per state."""
    return suppliers.supplier_items_by_state(_t(spark, root).dashboard_suppliers)


def refresh_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's list made anew from the sheets, written with its headline figures and the entries that left it."""
    t = _t(spark, root)
    out = write_table(suppliers.refresh_dashboard(t.sheet_rows, t.registry_responses, t.dashboard_suppliers), spark, "dashboard")
    write_table(suppliers.supplier_kpis(out), spark, "dashboard_figures")
    write_table(suppliers.unlisted_suppliers(t.sheet_rows, t.dashboard_suppliers), spark, "dashboard_left")
    return out


# --- enrichment reports ------------------------------------------------------------

def report_v2(spark: SparkSession, root: str) -> DataFrame:
    """The flagship report as a lazy plan (not written)."""
    t = _t(spark, root)
    return enrich_v2.enrich_report_v2(t.sheet_rows, t.registry_responses, _gaz(t), _metro(t), AS_OF)


def enrich_report_v2(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report: written as a table and exported as ';'-separated UTF-8 CSV."""
    out = write_table(report_v2(spark, root), spark, "report_v2")
    write_csv(out.select(*enrich_v2.REPORT_V2_COLUMNS), new_output_path(spark, "report_v2_csv"), sep=";")
    return out


def export_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report exported as ';' CSV with BOM, read back with the same dialect."""
    path = new_output_path(spark, "report_v2_export")
    write_csv(report_v2(spark, root).select(*enrich_v2.REPORT_V2_COLUMNS), path, sep=";", bom=True)
    back = read_csv(spark, path, sep=";", bom=True)
    return back.select("CNPJ_V2", "Razao_Social_V2", "Municipio_API_V2", "UF_API_V2", "Capital_Social_V2", "Fonte_V2")


def enrich_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded workbooks straight to the flagship report: written as a table and as ';' CSV with BOM.

    ``path`` and ``sheet_row`` name the row that each company was taken from.
    """
    t = _t(spark, root)
    landed = ingest_workbooks(spark, root)
    report = enrich_v2.enrich_report_v2(landed, t.registry_responses, _gaz(t), _metro(t), AS_OF)
    origin = landed.select("row_ord", "path", "sheet_row")
    columns = ["path", "sheet_row", "cnpj_limpo", *enrich_v2.REPORT_V2_COLUMNS]
    out = write_table(report.join(origin, "row_ord").select(columns), spark, "workbook_report")
    path = new_output_path(spark, "workbook_report_csv")
    write_csv(out.select(*enrich_v2.REPORT_V2_COLUMNS), path, sep=";", bom=True)
    return out


def export_branches_csv(spark: SparkSession, root: str) -> DataFrame:
    """The other establishments of every queried company as ';' CSV, read back as text."""
    path = new_output_path(spark, "branches_csv")
    write_csv(branches.branch_report(expand_branches(spark, root)), path, sep=";")
    return read_csv(spark, path, sep=";")


def refresh_report(spark: SparkSession, root: str) -> DataFrame:
    """The flagship report rerun from stored snapshots, with what changed since the middle of 2024."""
    t = _t(spark, root)
    out = changes.refresh_report(spark, t.sheet_rows, t.registry_responses, _gaz(t), _metro(t), as_of=AS_OF)
    return out.select("cnpj_limpo", "row_ord", "CNPJ_V2", "Razao_Social_V2", "Municipio_API_V2", "UF_API_V2",
                      "Situacao_Cadastral_V2", "Match_UF_V2", "Match_Municipio_V2", "Status_Busca_V2", "Fonte_V2",
                      "mudanca", "campos_alterados")


def correction_list(spark: SparkSession, root: str) -> DataFrame:
    """Declared states and cities that contradict the registry, with the value to enter."""
    return repair.correction_list(_t(spark, root).sheet_rows, report_v2(spark, root))


def recover_rejected_ids(spark: SparkSession, root: str) -> DataFrame:
    """Proposed IDs for the sheet rows whose own ID cannot be used."""
    t = _t(spark, root)
    return repair.recover_rejected_ids(t.sheet_rows, t.registry_responses)


def suggest_places(spark: SparkSession, root: str) -> DataFrame:
    """Official cities and states for declared places that match nothing."""
    t = _t(spark, root)
    return repair.suggest_places(t.sheet_rows, _gaz(t))


def company_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each company's registered name, place and situation, written as a table."""
    return write_table(history.company_history(_t(spark, root).registry_responses), spark, "company_history")


def publish_bi_tables(spark: SparkSession, root: str) -> DataFrame:
    """Item lines, with the companies, places and activities that they refer to, as linked tables."""
    t = _t(spark, root)
    companies = write_table(report_v2(spark, root), spark, "bi_companies")
    write_table(bi_tables.activities(companies), spark, "bi_activities")
    write_table(bi_tables.places(_gaz(t), _metro(t)), spark, "bi_places")
    return write_table(bi_tables.item_lines(t.sheet_rows, companies, _gaz(t)), spark, "bi_item_lines")


def item_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Active and local suppliers of every item and price state."""
    t = _t(spark, root)
    return coverage.item_coverage(t.sheet_rows, t.registry_responses)


def registry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Companies on which the four registry sources contradict each other."""
    t = _t(spark, root)
    answers, p = t.registry_responses, t.registry_pages
    return coverage.registry_conflicts(
        registry.primary_records(answers), registry.fallback_records(answers),
        pages.extract_labelled_fields(p), pages.extract_line_fields(p),
    )


def source_location_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per registry source, companies with a valid city, in a metro region and where the sheet says."""
    return enrich_v2.source_location_quality(report_v2(spark, root))


def location_quality_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per declared state, validation, metro and match counts of deduplicated companies."""
    return enrich_v2.location_quality_by_state(report_v2(spark, root))


def report_v1(spark: SparkSession, root: str) -> DataFrame:
    """The legacy report as a lazy plan (not written)."""
    t = _t(spark, root)
    return enrich_v1.enrich_report_v1(t.sheet_rows, t.registry_responses, _gaz(t), _metro(t), t.uf_states, AS_OF)


def enrich_report_v1(spark: SparkSession, root: str) -> DataFrame:
    """Legacy report, exported as ';'-separated UTF-8 CSV and returned as written."""
    out = write_table(report_v1(spark, root), spark, "report_v1")
    write_csv(out.drop("row_ord"), new_output_path(spark, "report_v1_csv"), sep=";")
    return out


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of a legacy run."""
    return stats.quality_summary(report_v1(spark, root))


def metro_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Legacy report rows per metro region, largest first."""
    return stats.metro_distribution(report_v1(spark, root))


def top_activities(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent main activities of the legacy report."""
    return stats.top_activities(report_v1(spark, root))


def state_discrepancies(spark: SparkSession, root: str) -> DataFrame:
    """First five legacy report rows whose declared state differs."""
    return stats.state_discrepancies(report_v1(spark, root))


def v1_batch_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Legacy whole run: write the report once, then derive every statistic from the written table.

    Returns the statistics in long form: ``section, name, value``.
    """
    report = enrich_report_v1(spark, root)
    summary = stats.quality_summary(report)
    summary_long = summary.select(
        F.lit("summary").alias("section"),
        F.explode(F.create_map(*[x for c in summary.columns for x in (F.lit(c), F.col(c).cast("string"))])).alias("name", "value"),
    )
    regions = stats.metro_distribution(report).select(
        F.lit("metro_distribution").alias("section"), F.col("regiao").alias("name"), F.col("n_rows").cast("string").alias("value")
    )
    top = stats.top_activities(report).select(
        F.lit("top_activities").alias("section"), F.col("cnae").alias("name"), F.col("n_rows").cast("string").alias("value")
    )
    disc = stats.state_discrepancies(report).select(
        F.lit("state_discrepancies").alias("section"), F.col("CNPJ").alias("name"),
        F.concat_ws(" -> ", "UF_Origem", "UF_API").alias("value"),
    )
    return write_table(summary_long.unionByName(regions).unionByName(top).unionByName(disc), spark, "v1_statistics")


def enrich_upload(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded row with record, city validation, state comparison and activities text."""
    t = _t(spark, root)
    return upload.enrich_upload(t.sheet_rows, t.registry_responses, _gaz(t), t.uf_states)


def export_upload_csv(spark: SparkSession, root: str) -> DataFrame:
    """The upload report as ';' CSV in input order, read back as text."""
    t = _t(spark, root)
    path = new_output_path(spark, "upload_csv")
    write_csv(upload.upload_sheet(t.sheet_rows, t.registry_responses, _gaz(t), t.uf_states, AS_OF), path, sep=";")
    return read_csv(spark, path, sep=";")


def approx_distinct_ids_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct valid IDs per declared state."""
    return stats.approx_distinct_ids_by_state(_t(spark, root).sheet_rows)


def approx_top_activities(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent main activities over all sheet rows."""
    t = _t(spark, root)
    return stats.approx_top_activities(t.sheet_rows, t.registry_responses)


# --- incremental and streaming ------------------------------------------------------

def _state_name(kind: str, root: str) -> str:
    """Name of a stateful table for one input folder, as its address is given (state never mixes two inputs)."""
    return f"{kind}/{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"


def resolve_columns(spark: SparkSession, root: str) -> DataFrame:
    """Header bindings of every uploaded workbook."""
    return workbooks.resolve_columns(_t(spark, root).workbook_files)


def ingest_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Land uploaded workbooks as item rows (skipping files already landed)."""
    t = _t(spark, root)
    return workbooks.ingest_workbooks(spark, t.workbook_files, _state_name("landed_workbooks", root))


def refresh_registry_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Fold the answers that arrived since the last run into the stored snapshot.

    Each run applies everything after the last recorded ``response_id`` as one
    batch; any split of the answers into batches gives the same snapshot.
    """
    t = _t(spark, root)
    return snapshot.refresh_registry_snapshot(
        spark, t.registry_responses, _state_name("registry_snapshot", root), n_batches=1
    )


def append_results(spark: SparkSession, root: str) -> DataFrame:
    """Reports of new and changed upload dates, appended into one results table (re-runs replace)."""
    t = _t(spark, root)
    out = append.append_results(
        spark, t.sheet_rows, t.registry_responses, _gaz(t), _metro(t), _state_name("upload_results", root), AS_OF
    )
    return out.select("batch_date", "cnpj_limpo", "row_ord", "CNPJ_V2", "UF_Origem_V2", "Match_UF_V2",
                      "Match_Municipio_V2", "Fonte_V2")


def stream_latest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Registry snapshot maintained by a stream over the answers."""
    _t(spark, root)
    return streams.stream_latest_responses(
        spark, table_path(root, "registry_responses"), _state_name("stream_snapshot", root)
    )


def stream_enrich_v2(spark: SparkSession, root: str) -> DataFrame:
    """v2 report maintained by a stream over the sheet rows."""
    t = _t(spark, root)
    out = streams.stream_enrich_v2(
        spark, table_path(root, "sheet_rows"), t.registry_responses, _gaz(t), _metro(t),
        _state_name("stream_report", root), AS_OF,
    )
    return out.select("row_ord", "cnpj_limpo", "CNPJ_V2", "Municipio_API_V2", "UF_API_V2", "Validacao_Municipio_V2",
                      "Regiao_Metropolitana_V2", "Match_UF_V2", "Match_Municipio_V2", "Status_Busca_V2", "Fonte_V2")


def stream_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-source quality counts maintained by a stream over the sheet rows."""
    t = _t(spark, root)
    return streams.stream_quality_counts(
        spark, table_path(root, "sheet_rows"), t.registry_responses, _gaz(t), _metro(t), _state_name("stream_quality", root)
    )


def stream_branch_stats(spark: SparkSession, root: str) -> DataFrame:
    """Branch counts per queried company maintained by a stream over the answers."""
    t = _t(spark, root)
    return streams.stream_branch_stats(
        spark, t.sheet_rows, table_path(root, "registry_responses"), _state_name("stream_branch_stats", root)
    )


def stream_pending_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Fetch list maintained by streams over both sheet rows and answers."""
    _t(spark, root)
    return streams.stream_pending_lookups(
        spark, table_path(root, "sheet_rows"), table_path(root, "registry_responses"), _state_name("stream_pending", root)
    )
