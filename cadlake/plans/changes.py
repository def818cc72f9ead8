"""What a rerun of the company report changed since the previous run.

Each run looks companies up in a stored snapshot of the registry: the latest
usable answer per source and ID that the run knew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.operators.common import materialize
from cadlake.plans.enrich_v2 import DEFAULT_AS_OF, REPORT_V2_COLUMNS, enrich_rows_v2, first_rows_per_id
from cadlake.sources.registry import latest_responses
from cadlake.sources.sinks import write_table

#: The report's columns that tell about a company, by name; the time of the run does not.
COMPARED = sorted(set(REPORT_V2_COLUMNS) - {"Data_Consulta_V2"})


def label_changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """``current`` with ``mudanca`` and, for changed companies, the names of the columns that differ.

    Both are reports over the same IDs. A company not found now is
    'nao_encontrado', one found for the first time 'novo'; others are
    'alterado' or 'igual'. Two missing values are equal.
    """
    before = previous.select("cnpj_limpo", F.struct("Status_Busca_V2", *(c for c in COMPARED if c != "Status_Busca_V2")).alias("before"))
    differs = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in COMPARED)))
    found = F.lit("encontrado")
    change = (
        F.when(F.col("Status_Busca_V2") != found, "nao_encontrado")
        .when(~F.col("before.Status_Busca_V2").eqNullSafe(found), "novo")
        .when(F.size("differs") > 0, "alterado")
        .otherwise("igual")
    )
    rows = current.join(before, "cnpj_limpo", "left").withColumn("differs", differs).withColumn("mudanca", change)
    fields = F.when(F.col("mudanca") == "alterado", F.col("differs")).otherwise(F.array().cast("array<string>"))
    return rows.select(*current.columns, "mudanca", fields.alias("campos_alterados"))


def refresh_report(
    spark: SparkSession,
    sheet_rows: DataFrame,
    responses: DataFrame,
    gazetteer: DataFrame,
    metro_clean: DataFrame,
    previous_until: dt.datetime = dt.datetime(2024, 7, 1),
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """The company report from all answers, with what changed against the answers fetched before ``previous_until``.

    Writes both snapshots and the current report as tables.
    """
    companies = materialize(first_rows_per_id(sheet_rows))

    def report(known: DataFrame) -> DataFrame:
        stored = write_table(latest_responses(known), spark, "report_snapshot")
        return enrich_rows_v2(companies, stored, gazetteer, metro_clean, as_of)

    current = write_table(report(responses), spark, "refreshed_report")
    return label_changes(current, report(responses.where(F.col("fetched_at") < F.lit(previous_until).cast("timestamp_ntz"))))
