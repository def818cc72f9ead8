"""Field extraction from stored registry web pages, in the JVM.

Pages are reduced to text with regular expressions (line-breaking tags become
newlines, other tags are removed, basic entities decoded), then fields are
cut out with ``regexp_extract`` and array functions. No Python runs per page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadlake.functions.text import trim_ws

RECEITA = "receita_federal"
SINTEGRA = "sintegra"

# Labels of the labelled (Receita) page, as printed on the page.
LABELS = {
    "razao_social": "Razao Social",
    "municipio": "Municipio",
    "uf": "UF",
    "logradouro": "Logradouro",
    "numero": "Numero",
    "cep": "CEP",
}

_ENTITIES = [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]


def page_text(html: Column) -> Column:
    """Visible text of a page: each table row, paragraph or line break ends a line."""
    t = F.regexp_replace(html, r"(?is)<!--.*?-->", "")
    t = F.regexp_replace(t, r"(?i)<br\s*/?>|</(tr|p|div|pre|li|h[1-6]|table)\s*>", "\n")
    t = F.regexp_replace(t, r"<[^>]*>", "")
    for src, dst in _ENTITIES:
        t = F.replace(t, F.lit(src), F.lit(dst))
    return t


def _empty_null(c: Column) -> Column:
    return F.when(c != "", c)


def _label_value(text: Column, label: str) -> Column:
    """Text after the first case-insensitive ``label:`` up to the end of that line, trimmed."""
    return _empty_null(trim_ws(F.regexp_extract(text, f"(?i){label}:([^\\n]*)", 1)))


def _ok_pages(pages: DataFrame, source: str) -> DataFrame:
    return pages.where(
        (F.col("source") == source) & (F.col("http_status") == 200) & F.col("html").isNotNull()
    ).select("page_id", "cnpj", "fetched_at", page_text(F.col("html")).alias("_text"))


def _labelled_not_found(text: Column) -> Column:
    low = F.lower(text)
    return low.contains("cnpj nao foi encontrado") | low.contains("nao localizado")


def _line_not_found(text: Column) -> Column:
    return F.lower(text).contains("nao localizado")


def extract_labelled_fields(pages: DataFrame) -> DataFrame:
    """Company fields from labelled pages; not-found pages and pages without a legal name are dropped."""
    ok = _ok_pages(pages, RECEITA).where(~_labelled_not_found(F.col("_text")))
    fields = {k: _label_value(F.col("_text"), v) for k, v in LABELS.items()}
    fields["municipio"] = F.upper(fields["municipio"])
    return ok.select(
        "page_id", "cnpj", "fetched_at", *[c.alias(k) for k, c in fields.items()], F.lit(RECEITA).alias("fonte")
    ).where(F.col("razao_social").isNotNull())


def _after_last_colon(line: Column) -> Column:
    return F.when(F.instr(line, ":") > 0, _empty_null(trim_ws(F.substring_index(line, ":", -1))))


def _line_fields(text: Column) -> dict[str, Column]:
    """Legal name, city and state of a line page's text; the last line of each kind wins."""
    lines = F.split(text, "\n")

    def is_name(x):
        return F.upper(x).contains("RAZAO SOCIAL")

    def is_city(x):
        return ~is_name(x) & F.upper(x).contains("MUNICIPIO")

    def is_state(x):
        return ~is_name(x) & ~is_city(x) & F.upper(x).startswith("UF")

    def last(pred):
        return F.try_element_at(F.filter(lines, pred), F.lit(-1))

    state_line = F.upper(last(is_state))
    return {
        "razao_social": _after_last_colon(last(is_name)),
        "municipio": _after_last_colon(last(is_city)),
        "uf": _empty_null(F.regexp_extract(state_line, r"^UF[^A-Z]*([A-Z]{2})", 1)),
    }


def extract_line_fields(pages: DataFrame) -> DataFrame:
    """Legal name, city and state from line pages; the last line of each kind wins."""
    ok = _ok_pages(pages, SINTEGRA).where(~_line_not_found(F.col("_text")))
    fields = _line_fields(F.col("_text"))
    return ok.select(
        "page_id", "cnpj", "fetched_at",
        *[c.alias(k) for k, c in fields.items()],
        F.lit(SINTEGRA).alias("fonte"),
    ).where(F.col("razao_social").isNotNull())


def classify_pages(pages: DataFrame) -> DataFrame:
    """Outcome of every stored page fetch, by the same rules the extractors apply.

    ``found``: a 200 page the source's extractor keeps; ``not_found``: 404 or a
    page saying the ID is unknown; ``no_name``: a 200 page without a legal
    name (or without HTML); ``error``: transport failure; ``http_error``: any
    other status. Transport failures and 5xx statuses are ``retryable``.
    """
    status = F.col("http_status")
    text = page_text(F.col("html"))
    receita = F.col("source") == RECEITA
    not_found = F.when(receita, _labelled_not_found(text)).otherwise(_line_not_found(text))
    name = F.when(receita, _label_value(text, LABELS["razao_social"])).otherwise(_line_fields(text)["razao_social"])
    outcome = (
        F.when(status.isNull(), "error")
        .when(status == 404, "not_found")
        .when((status == 200) & F.col("html").isNull(), "no_name")
        .when((status == 200) & not_found, "not_found")
        .when((status == 200) & name.isNotNull(), "found")
        .when(status == 200, "no_name")
        .otherwise("http_error")
    )
    return pages.where(F.col("source").isin(RECEITA, SINTEGRA)).select(
        "page_id", "source", "cnpj", outcome.alias("outcome"),
        (status.isNull() | (status >= 500)).alias("retryable"),
    )
