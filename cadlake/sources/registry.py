"""Stored registry answers: usable rows, latest snapshot, parsed company records.

Each row of ``registry_responses`` is one fetch attempt against one of two JSON
sources: ``primary`` answers with a flat object, ``fallback`` with a nested one.
An answer is *usable* when its status is 200 and its body is a JSON object.
Lookups join against the latest usable answer per (source, ID): the largest
``fetched_at``, ties broken by the largest ``response_id``, so an older answer
that arrives late never wins.

Bodies are parsed with ``from_json`` against declared schemas after the
latest row is chosen, so each ID's body is parsed once. A value of the wrong
JSON type (a string where an object is expected) turns NULL and leaves its
sibling fields intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadlake.functions.json import is_json_object
from cadlake.operators.common import first_per_key

PRIMARY = "primary"
FALLBACK = "fallback"

ACTIVITY = T.StructType([
    T.StructField("codigo", T.StringType()),
    T.StructField("descricao", T.StringType()),
])

_TEXT_KEYS = [
    "razao_social", "nome_fantasia", "municipio", "uf", "logradouro", "numero", "complemento",
    "bairro", "cep", "cnae_fiscal_descricao", "natureza_juridica", "natureza_juridica_descricao",
    "descricao_situacao_cadastral", "status", "data_situacao_cadastral", "data_inicio_atividade",
    "porte", "descricao_porte", "email", "ddd_telefone_1", "cnpj_matriz", "cnae_fiscal",
]

PRIMARY_BODY = T.StructType(
    [T.StructField(k, T.StringType()) for k in _TEXT_KEYS]
    + [
        T.StructField("identificador_matriz_filial", T.IntegerType()),
        T.StructField("capital_social", T.DecimalType(18, 2)),
        T.StructField("cnaes_secundarios", T.ArrayType(ACTIVITY)),
    ]
)

TEXT_OBJECT = T.StructType([T.StructField("text", T.StringType())])

ADDRESS = T.StructType([
    T.StructField(k, T.StringType())
    for k in ("street", "number", "details", "district", "city", "state", "zip")
])

BRANCH = T.StructType([
    T.StructField("taxId", T.StringType()),
    T.StructField("head", T.BooleanType()),
    T.StructField("alias", T.StringType()),
    T.StructField("status", TEXT_OBJECT),
    T.StructField("address", ADDRESS),
])

FALLBACK_BODY = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("founded", T.StringType()),
    T.StructField("status", TEXT_OBJECT),
    T.StructField("mainActivity", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
    ])),
    T.StructField("address", ADDRESS),
    T.StructField("company", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("equity", T.DecimalType(18, 2)),
        T.StructField("nature", TEXT_OBJECT),
        T.StructField("size", TEXT_OBJECT),
        T.StructField("branches", T.ArrayType(BRANCH)),
    ])),
])

# Company record columns shared by both sources, in output order.
RECORD_FIELDS = [
    "razao_social", "nome_fantasia", "municipio", "uf", "logradouro", "numero", "complemento",
    "bairro", "cep", "cnae", "cnae_codigo", "natureza_juridica", "situacao",
    "data_inicio_atividade", "porte", "capital_social", "email", "telefone",
]
# Fields only the primary source carries.
PRIMARY_ONLY_FIELDS = ["matriz_filial", "cnaes_secundarios", "data_situacao", "cnpj_matriz", "descricao_porte"]


def to_date_strict(c: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; NULL when it is not one."""
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def usable(responses: DataFrame) -> DataFrame:
    """Answers with status 200 whose body is a JSON object."""
    return responses.where((F.col("http_status") == 200) & is_json_object(F.col("body")))


def latest_usable(responses: DataFrame, source: str | None = None) -> DataFrame:
    """The latest usable answer per (source, cnpj), optionally of one source."""
    if source is not None:
        responses = responses.where(F.col("source") == source)
    return first_per_key(
        usable(responses), ["source", "cnpj"], [F.col("fetched_at").desc(), F.col("response_id").desc()]
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """Snapshot every lookup joins against: one latest usable answer per (source, cnpj)."""
    return latest_usable(responses).select(
        "source", "cnpj", "response_id", "http_status", "body", "fetched_at"
    )


def parse_primary(body: Column) -> Column:
    """Parsed primary body; project it once as a column so each body is parsed once."""
    return F.from_json(body, PRIMARY_BODY)


def parse_fallback(body: Column) -> Column:
    """Parsed fallback body; project it once as a column so each body is parsed once."""
    return F.from_json(body, FALLBACK_BODY)


def primary_fields(p: Column) -> dict[str, Column]:
    """Company record fields of a parsed primary body."""
    return {
        "razao_social": p["razao_social"],
        "nome_fantasia": p["nome_fantasia"],
        "municipio": p["municipio"],
        "uf": p["uf"],
        "logradouro": p["logradouro"],
        "numero": p["numero"],
        "complemento": p["complemento"],
        "bairro": p["bairro"],
        "cep": p["cep"],
        "cnae": p["cnae_fiscal_descricao"],
        "cnae_codigo": p["cnae_fiscal"],
        "natureza_juridica": F.coalesce(p["natureza_juridica_descricao"], p["natureza_juridica"]),
        "situacao": F.coalesce(p["descricao_situacao_cadastral"], p["status"]),
        "data_inicio_atividade": to_date_strict(p["data_inicio_atividade"]),
        "porte": p["porte"],
        "capital_social": p["capital_social"],
        "email": p["email"],
        "telefone": p["ddd_telefone_1"],
        "matriz_filial": p["identificador_matriz_filial"],
        "cnaes_secundarios": F.coalesce(p["cnaes_secundarios"], F.array().cast(T.ArrayType(ACTIVITY))),
        "data_situacao": p["data_situacao_cadastral"],
        "cnpj_matriz": p["cnpj_matriz"],
        "descricao_porte": p["descricao_porte"],
    }


def fallback_fields(b: Column) -> dict[str, Column]:
    """Company record fields of a parsed fallback body."""
    a = b["address"]
    c = b["company"]
    return {
        "razao_social": F.coalesce(c["name"], b["alias"]),
        "nome_fantasia": b["alias"],
        "municipio": a["city"],
        "uf": a["state"],
        "logradouro": a["street"],
        "numero": a["number"],
        "complemento": a["details"],
        "bairro": a["district"],
        "cep": a["zip"],
        "cnae": b["mainActivity"]["text"],
        "cnae_codigo": b["mainActivity"]["id"],
        "natureza_juridica": c["nature"]["text"],
        "situacao": b["status"]["text"],
        "data_inicio_atividade": to_date_strict(b["founded"]),
        "porte": c["size"]["text"],
        "capital_social": c["equity"],
        "email": F.lit(None).cast("string"),
        "telefone": F.lit(None).cast("string"),
    }


def _project(df: DataFrame, fields: dict[str, Column], names: list[str]) -> DataFrame:
    return df.select("cnpj", *[fields[n].alias(n) for n in names])


def primary_records(responses: DataFrame, extra: bool = False) -> DataFrame:
    """One typed company record per ID from its latest usable primary answer.

    With ``extra`` the primary-only fields (head-office flag, secondary
    activities, situation date, head-office ID, size in words) are included.
    """
    names = RECORD_FIELDS + (PRIMARY_ONLY_FIELDS if extra else ["matriz_filial", "cnaes_secundarios"])
    latest = latest_usable(responses, PRIMARY).select("cnpj", parse_primary(F.col("body")).alias("_pj"))
    return _project(latest, primary_fields(F.col("_pj")), names)


def fallback_records(responses: DataFrame) -> DataFrame:
    """One typed company record per ID from its latest usable fallback answer."""
    latest = latest_usable(responses, FALLBACK).select("cnpj", parse_fallback(F.col("body")).alias("_fj"))
    return _project(latest, fallback_fields(F.col("_fj")), RECORD_FIELDS)


def resolved_answers(responses: DataFrame, content: str = "body") -> DataFrame:
    """(cnpj, source, response_id, ``content``): the answer that each ID resolves to, not parsed yet.

    That is the latest usable primary answer, else the latest usable fallback
    answer. Both sources are ranked in one window per ID, so the choice costs a
    single shuffle. It moves the bodies only if ``content`` names them.
    """
    return first_per_key(
        usable(responses.where(F.col("source").isin(PRIMARY, FALLBACK))),
        ["cnpj"],
        [
            F.when(F.col("source") == PRIMARY, 0).otherwise(1),
            F.col("fetched_at").desc(),
            F.col("response_id").desc(),
        ],
    ).select("cnpj", "source", "response_id", content)


def answers_of(responses: DataFrame, ids: DataFrame) -> DataFrame:
    """The answers for the IDs in the only column of ``ids``, so that others are neither ranked nor parsed."""
    return responses.join(ids.toDF("cnpj").distinct(), "cnpj", "left_semi")


def resolved_records(responses: DataFrame) -> DataFrame:
    """The record each ID resolves to, taken whole from one answer.

    Adds ``fonte`` ('primary' or 'fallback').
    """
    ranked = resolved_answers(responses)
    is_primary = F.col("source") == PRIMARY
    parsed = ranked.select(
        "cnpj",
        "source",
        parse_primary(F.when(is_primary, F.col("body"))).alias("_pj"),
        parse_fallback(F.when(~is_primary, F.col("body"))).alias("_fj"),
    )
    p = primary_fields(F.col("_pj"))
    f = fallback_fields(F.col("_fj"))
    return parsed.select(
        "cnpj",
        F.col("source").alias("fonte"),
        *[F.when(is_primary, p[n]).otherwise(f[n]).alias(n) for n in RECORD_FIELDS],
    )


def company_groups(answers: DataFrame, *keep: str) -> DataFrame:
    """Parent company name and establishment list in each usable fallback answer, with the columns to ``keep``."""
    parsed = answers.select("cnpj", *keep, parse_fallback(F.col("body")).alias("_fj"))
    company = F.col("_fj")["company"]
    return parsed.select("cnpj", *keep, company["name"].alias("company_name"), company["branches"].alias("branches"))


def fallback_groups(responses: DataFrame) -> DataFrame:
    """Per ID, the parent company name and establishment list of its latest usable fallback answer."""
    return company_groups(latest_usable(responses, FALLBACK))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Outcome of every fetch: error, found, corrupt, rate_limited, not_found or http_error."""
    status = F.col("http_status")
    outcome = (
        F.when(status.isNull(), "error")
        .when((status == 200) & is_json_object(F.col("body")), "found")
        .when(status == 200, "corrupt")
        .when(status == 429, "rate_limited")
        .when(status == 404, "not_found")
        .otherwise("http_error")
    )
    retryable = F.col("outcome").isin("error", "corrupt", "rate_limited") | (
        (F.col("outcome") == "http_error") & (status >= 500)
    )
    return (
        responses.select("response_id", "source", "cnpj", "http_status", outcome.alias("outcome"))
        .withColumn("retryable", F.coalesce(retryable, F.lit(False)))
        .drop("http_status")
    )


def quarantine_bad_bodies(responses: DataFrame) -> DataFrame:
    """Answers claiming success (200) whose body is NULL or not a JSON object."""
    return responses.where(
        (F.col("http_status") == 200) & ~is_json_object(F.col("body"))
    ).select(
        "response_id", "source", "cnpj", "fetched_at", F.length("body").alias("body_length")
    )
