"""Tables that change by whole-version replacement.

Each commit writes the new content to a fresh path and then appends one
entry to the table's commit log (a folder of small JSON files). Readers take
the latest entry. Nothing is ever overwritten or deleted, so a writer that
stops part-way leaves the previous version current, and a re-run simply
commits again. The log entry carries free-form progress fields (for example
the last applied ``response_id``) used to resume.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.sources.sinks import output_root

LOG_SCHEMA = "committed_at string, version string, path string, meta string"


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


class VersionedTable:
    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.root = os.path.join(output_root(spark), name)
        self.log = os.path.join(self.root, "_log")

    def _entries(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self.log)
        except AnalysisException:
            return None

    def head(self) -> dict | None:
        """The latest commit entry (path and meta), or None before the first commit."""
        entries = self._entries()
        if entries is None:
            return None
        rows = entries.orderBy(F.col("version").desc()).limit(1).collect()
        if not rows:
            return None
        r = rows[0]
        return {"path": r["path"], "version": r["version"], "meta": json.loads(r["meta"] or "{}")}

    def read(self) -> DataFrame | None:
        h = self.head()
        return None if h is None else self.spark.read.parquet(h["path"])

    def new_path(self) -> str:
        """Where the next version is to be written."""
        return os.path.join(self.root, f"v{_now()}-{uuid.uuid4().hex[:8]}")

    def log_version(self, path: str, meta: dict | None = None) -> None:
        """Make what was written to ``path`` the current version."""
        entry = [(_now(), os.path.basename(path)[1:], path, json.dumps(meta or {}))]
        self.spark.createDataFrame(entry, LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log)

    def commit(self, df: DataFrame, meta: dict | None = None) -> DataFrame:
        """Write ``df`` as the new current version and return it read back."""
        path = self.new_path()
        df.write.mode("errorifexists").parquet(path)
        self.log_version(path, meta)
        return self.spark.read.parquet(path)
