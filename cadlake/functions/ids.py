"""Company ID (CNPJ) cleaning and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadlake.functions.text import trim_ws


def digits_only(c: Column) -> Column:
    """Every character other than ASCII 0-9 removed; NULL becomes ''."""
    return F.regexp_replace(F.coalesce(c, F.lit("")), "[^0-9]", "")


def strip_mask(c: Column) -> Column:
    """Trim, then remove only the mask punctuation '.', '/' and '-'; NULL stays NULL."""
    return F.translate(trim_ws(c), "./-", "")


def mask_by_position(text: Column) -> Column:
    """``XX.XXX.XXX/XXXX-XX`` from a text of 14 characters, whatever they are."""
    part = lambda start, length: F.substring(text, start, length)
    return F.concat(part(1, 2), F.lit("."), part(3, 3), F.lit("."), part(6, 3), F.lit("/"), part(9, 4), F.lit("-"), part(13, 2))


def mask_cnpj(original: Column) -> Column:
    """``XX.XXX.XXX/XXXX-XX`` when the ID cleans to 14 digits, else the original text."""
    d = digits_only(original)
    return F.when(F.length(d) == 14, mask_by_position(d)).otherwise(original)


def cnpj_root(cleaned: Column) -> Column:
    """First 8 characters of a cleaned ID (the company root), NULL when shorter."""
    return F.when(F.length(cleaned) >= 8, F.substring(cleaned, 1, 8))
