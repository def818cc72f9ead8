"""Text folding and composition expressions.

Spark has no Unicode normalisation function, so accent folding is expressed
with ``translate`` and ``regexp_replace`` over character tables derived at
import time from Python's ``unicodedata`` (the same Unicode database the
rule is defined by). Everything stays inside whole-stage codegen.

Folding is: NULL to '', trim white space, compatibility decomposition (NFKD),
drop combining marks, upper-case -- in that order.
"""

from __future__ import annotations

import json
import unicodedata

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def _regex_char(cp: int) -> str:
    return "\\x{%X}" % cp


def _char_class(code_points: list[int]) -> str:
    """A Java regex character class covering the given code points as ranges."""
    parts = []
    start = prev = None
    for cp in sorted(code_points):
        if start is None:
            start = prev = cp
        elif cp == prev + 1:
            prev = cp
        else:
            parts.append((start, prev))
            start = prev = cp
    if start is not None:
        parts.append((start, prev))
    body = "".join(
        _regex_char(a) if a == b else f"{_regex_char(a)}-{_regex_char(b)}" for a, b in parts
    )
    return f"[{body}]"


def _build_tables():
    single_from, single_to, multi = [], [], []
    for cp in range(0xA0, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.combining(ch):
            continue
        decomposed = unicodedata.normalize("NFKD", ch)
        base = "".join(x for x in decomposed if not unicodedata.combining(x))
        if base == ch:
            continue
        if len(base) == 1:
            single_from.append(ch)
            single_to.append(base)
        else:
            multi.append((ch, base))
    marks = [chr(cp) for cp in range(0x110000) if unicodedata.combining(chr(cp))]
    spaces = [cp for cp in range(0x110000) if chr(cp).isspace()]
    # translate() deletes matching characters that have no replacement, so
    # the combining marks go after the one-to-one pairs.
    return "".join(single_from) + "".join(marks), "".join(single_to), multi, _char_class(spaces)


_FOLD_FROM, _FOLD_TO, _MULTI, _SPACE_CLASS = _build_tables()
_MULTI_CLASS = _char_class([ord(a) for a, _ in _MULTI])


# The expansion table as one JSON literal, so building an expression costs one
# call into the JVM, and the plan one node, instead of one per entry.
_MULTI_JSON = json.dumps(dict(_MULTI))
_multi_tables: dict[int, Column] = {}


def _multi_table() -> Column:
    """The expansion map as a column, parsed once per Spark context."""
    key = id(SparkContext._active_spark_context)
    if key not in _multi_tables:
        _multi_tables[key] = F.from_json(F.lit(_MULTI_JSON), "map<string,string>")
    return _multi_tables[key]


_TRIM_PATTERN = f"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"
# Text made only of ASCII letters, digits and punctuation needs no folding
# beyond trim and upper-case.
_NON_ASCII = "[^\\x00-\\x7F]"


def trim_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends (tabs and no-break spaces too)."""
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def upper_trim(c: Column) -> Column:
    """upper(trim(c)), NULL stays NULL."""
    return F.upper(trim_ws(c))


def _expand_multi(c: Column) -> Column:
    """Replace characters whose decomposition has several characters.

    One literal map lookup per character, taken only by the rare strings that
    hold such a character, keeps the expression small whatever the table size.
    """
    table = _multi_table()
    expanded = F.array_join(F.transform(F.split(c, ""), lambda ch: F.coalesce(F.try_element_at(table, ch), ch)), "")
    return F.when(c.rlike(_MULTI_CLASS), expanded).otherwise(c)


def fold(c: Column) -> Column:
    """Comparison key for names: trimmed, accent-free, upper-case; NULL gives ''.

    Pure-ASCII text (the common case) only needs trim and upper-case; other
    text is decomposed and stripped of combining marks by one ``translate``.
    """
    trimmed = trim_ws(F.coalesce(c, F.lit("")))
    decomposed = F.translate(_expand_multi(trimmed), _FOLD_FROM, _FOLD_TO)
    return F.upper(F.when(trimmed.rlike(_NON_ASCII), decomposed).otherwise(trimmed))


def _part(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit("N/A")).otherwise(c)


def compose_address(logradouro, numero, complemento, bairro, municipio, uf, cep) -> Column:
    """``street, number[ complement] - district - city/UF - CEP: zip``.

    A NULL or empty part prints as ``N/A``; the complement is left out when it is
    NULL or empty. Values are used as given, without trimming.
    """
    comp = F.when(complemento.isNotNull() & (complemento != ""), F.concat(F.lit(" "), complemento)).otherwise(F.lit(""))
    return F.concat(
        _part(logradouro), F.lit(", "), _part(numero), comp,
        F.lit(" - "), _part(bairro),
        F.lit(" - "), _part(municipio), F.lit("/"), _part(uf),
        F.lit(" - CEP: "), _part(cep),
    )


def activities_text(activities: Column) -> Column:
    """``codigo - descricao`` items joined by `` | `` in array order; ``N/A`` when empty."""
    items = F.transform(
        activities,
        lambda a: F.concat(F.coalesce(a["codigo"], F.lit("")), F.lit(" - "), F.coalesce(a["descricao"], F.lit(""))),
    )
    return F.when(F.coalesce(F.size(activities), F.lit(0)) <= 0, F.lit("N/A")).otherwise(F.array_join(items, " | "))
