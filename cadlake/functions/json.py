"""JSON validity tests evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(body: Column) -> Column:
    """True when ``body`` parses as a JSON object (``{...}``); false for arrays,
    scalars, truncated or empty text and NULL.

    ``json_object_keys`` returns NULL for anything that is not a valid object, so
    the test needs no schema and no Python.
    """
    return F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False))
