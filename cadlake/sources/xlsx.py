"""Minimal reader of ``.xlsx`` cell text (Office Open XML), used inside Spark tasks.

Only what landing spreadsheets needs: the sheet list, shared and inline
strings, numbers as text and sparse cells. Numeric cells are written as their
digits without a trailing ``.0`` and without padding. A file that is not a
readable workbook raises ``ValueError``.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import re
import unicodedata
import zipfile
import zlib
import xml.etree.ElementTree as ET
from decimal import Decimal, InvalidOperation

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"([A-Z]+)(\d+)")


def column_index(letters: str) -> int:
    """0-based column index of a cell reference's letters (A -> 0, AA -> 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def number_text(v: str) -> str:
    """A numeric cell as text: integral values as plain digits, others as written."""
    try:
        d = Decimal(v)
    except InvalidOperation:
        return v
    if d == d.to_integral_value():
        return str(int(d))
    return format(d.normalize(), "f")


def _text_of(si) -> str:
    return "".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t"))


def read_sheet(content: bytes, preferred: str = "Mapeamento") -> dict[int, dict[int, str]]:
    """Cells of sheet ``preferred`` if present, else the first sheet: {row: {col: text}}.

    Raises ValueError for a file that is damaged in any part that it needs.
    """
    try:
        return _cells(content, preferred)
    except (
        zipfile.BadZipFile, zlib.error, lzma.LZMAError, KeyError, IndexError, ET.ParseError, StopIteration, EOFError, OSError,
        ValueError, ArithmeticError, NotImplementedError, RuntimeError,
    ) as e:
        raise ValueError(f"unreadable workbook: {type(e).__name__}: {e}") from None


def _cells(content: bytes, preferred: str) -> dict[int, dict[int, str]]:
    z = zipfile.ZipFile(io.BytesIO(content))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.findall("m:sheets/m:sheet", NS)
    if not sheets:
        raise ValueError("workbook has no sheets")
    chosen = next((s for s in sheets if s.get("name") == preferred), sheets[0])
    rid = chosen.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("pr:Relationship", NS) if r.get("Id") == rid)
    path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.findall("m:si", NS)]

    cells: dict[int, dict[int, str]] = {}
    next_row = 0
    # Rows are read one after the other and dropped, so no tree of the whole sheet is held.
    for _, row in ET.iterparse(z.open(path)):
        if row.tag != f"{{{NS['m']}}}row":
            continue
        r = int(row.get("r") or next_row + 1)
        next_row = r
        out = cells.setdefault(r, {})
        next_col = 0
        for c in row.iterfind("m:c", NS):
            ref = c.get("r")
            m = _REF.match(ref) if ref else None
            col = column_index(m.group(1)) if m else next_col
            next_col = col + 1
            kind = c.get("t")
            if kind == "inlineStr":
                is_ = c.find("m:is", NS)
                value = _text_of(is_) if is_ is not None else None
            else:
                v = c.find("m:v", NS)
                raw = v.text if v is not None else None
                if raw is None:
                    value = None
                elif kind == "s":
                    value = shared[int(raw)]
                elif kind in ("str", "e"):
                    value = raw
                elif kind == "b":
                    value = "TRUE" if raw == "1" else "FALSE"
                else:
                    value = number_text(raw)
            if value is not None:
                out[col] = value
        row.clear()
    return cells


def fold_header(s: str) -> str:
    """Header comparison key: trim, NFKD, drop combining marks, upper-case."""
    s = unicodedata.normalize("NFKD", s.strip())
    return "".join(ch for ch in s if not unicodedata.combining(ch)).upper()


# Header aliases per role, in priority order.
ROLE_ALIASES = {
    "cnpj": ["CNPJ"],
    "empresa": ["Empresa", "Razao Social"],
    "uf": ["UF do preco", "UF", "UF origem"],
    "municipio": ["Municipio", "Cidade"],
    "item": ["Item"],
}


def resolve_roles(
    header: dict[int, str], overrides: dict[str, str] | None = None
) -> dict[str, tuple[str, int] | None]:
    """Bind roles to header cells: first alias present wins; among headers folding alike, the last.

    ``overrides`` maps a role to the header text to use for it, compared
    after folding; it replaces the alias search for that role.
    """
    by_key: dict[str, tuple[str, int]] = {}
    for pos in sorted(header):
        by_key[fold_header(header[pos])] = (header[pos], pos)
    bound: dict[str, tuple[str, int] | None] = {}
    for role, aliases in ROLE_ALIASES.items():
        if overrides and role in overrides:
            aliases = [overrides[role]]
        bound[role] = next((by_key[fold_header(a)] for a in aliases if fold_header(a) in by_key), None)
    return bound
