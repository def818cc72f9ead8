"""Builders of small input tables for unit tests."""

from __future__ import annotations

import datetime as dt
import json

from cadlake.sources.tables import CITY_LISTS, METRO_CATALOG, REGISTRY_PAGES, REGISTRY_RESPONSES, SHEET_ROWS, UF_STATES

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def sheet(spark, rows):
    """rows: (row_ord, cnpj, empresa, uf_preco, municipio, item)."""
    data = [(r[0], "f.xlsx", int(r[0]) + 1, *r[1:], T0) for r in rows]
    return spark.createDataFrame(data, SHEET_ROWS)


def responses(spark, rows):
    """rows: (response_id, source, cnpj, http_status, body dict or text or None, fetched_at offset in hours)."""
    data = []
    for rid, source, cnpj, status, body, hours in rows:
        text = json.dumps(body) if isinstance(body, (dict, list)) else body
        data.append((rid, source, cnpj, status, text, None, T0 + dt.timedelta(hours=hours)))
    return spark.createDataFrame(data, REGISTRY_RESPONSES)


def city_lists(spark, lists):
    """lists: {uf: [names]} (None for a failed fetch)."""
    data = []
    for uf, names in lists.items():
        if names is None:
            data.append((uf, 503, None, T0))
        else:
            data.append((uf, 200, json.dumps([{"id": i, "nome": n} for i, n in enumerate(names)]), T0))
    return spark.createDataFrame(data, CITY_LISTS)


def metro(spark, rows):
    """rows: (entry_id, catalog, uf, region, city)."""
    return spark.createDataFrame(rows, METRO_CATALOG)


def states(spark, codes):
    return spark.createDataFrame([(c, c) for c in codes], UF_STATES)


def pages(spark, rows):
    """rows: (page_id, source, cnpj, html)."""
    return spark.createDataFrame([(p, s, c, 200, h, T0) for p, s, c, h in rows], REGISTRY_PAGES)
