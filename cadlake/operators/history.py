"""What the registry had on record for each company, and when."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadlake.functions.text import fold
from cadlake.sources.registry import PRIMARY, parse_primary, primary_fields, usable

VALUES = ["razao_social", "municipio", "uf", "situacao"]


def _merge_equal_neighbours(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for each run of spans with the same folded values, in the order of their start."""
    in_time = Window.partitionBy(*keys).orderBy("valid_from")
    begins = F.coalesce(F.lag("folded").over(in_time) != F.col("folded"), F.lit(True))
    numbered = spans.withColumn("begins", begins.cast("int")).withColumn("version", F.sum("begins").over(in_time).cast("int"))
    return numbered.groupBy(*keys, "version").agg(
        F.min_by("values", "valid_from").alias("values"), F.min_by("folded", "valid_from").alias("folded"),
        F.min("valid_from").alias("valid_from"), F.sum("answers").alias("answers"),
    )


def company_history(responses: DataFrame) -> DataFrame:
    """Every version of a company's name, place and situation, with the time for which it held.

    Usable primary answers count, in the order in which they were fetched; of
    several fetched at once, the one with the largest ``response_id``. A version
    ends with the first answer whose values differ by more than case, accents
    and outer spaces, and the last one has no end. A value that comes back
    begins a new version.

    Answers are merged within each month first, so the months of a company that
    is asked for all the time are spread over tasks.
    """
    parsed = usable(responses.where(F.col("source") == PRIMARY)).select(
        "cnpj", "fetched_at", "response_id", parse_primary(F.col("body")).alias("record")
    )
    fields = primary_fields(F.col("record"))
    answer = F.struct("response_id", F.struct(*[fields[v].alias(v) for v in VALUES]).alias("values"))
    moments = parsed.groupBy("cnpj", F.col("fetched_at").alias("valid_from")).agg(F.max(answer).alias("answer"))
    spans = moments.select(
        "cnpj", F.date_trunc("month", "valid_from").alias("month"), "valid_from", F.col("answer.values").alias("values"),
        F.array(*[fold(F.col(f"answer.values.{v}")) for v in VALUES]).alias("folded"), F.lit(1).cast("long").alias("answers"),
    )
    monthly = _merge_equal_neighbours(spans, ["cnpj", "month"]).drop("month", "version")
    versions = _merge_equal_neighbours(monthly, ["cnpj"])
    end = F.lead("valid_from").over(Window.partitionBy("cnpj").orderBy("version"))
    return versions.select("cnpj", "version", "values.*", "valid_from", end.alias("valid_to"), "answers")
