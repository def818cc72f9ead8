"""Tables of one row for each key, changed in place a part at a time.

Keys are dealt into parts by a hash. An update merges only the parts whose
keys it carries and writes those anew; a manifest names the current folder of
every part. So an update costs as much as its parts, not as the table, and the
parts can be as many as the table needs. Nothing is overwritten: a writer that
stops leaves the last manifest in force, and updating again is safe.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.operators.common import materialize
from cadlake.sources.versioned import VersionedTable

PART = "key_part"

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


class KeyedTable:
    """``parts`` counts for a new table; a table keeps the number it was made with."""

    def __init__(self, spark: SparkSession, name: str, keys: list[str], parts: int = 64):
        self.versions = VersionedTable(spark, name)
        self.spark, self.keys = spark, keys
        self.parts = self.meta().get("parts", parts)

    def meta(self) -> dict:
        head = self.versions.head()
        return head["meta"] if head else {}

    def part(self) -> Column:
        """The part of a row, by its key."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int").alias(PART)

    def _read(self, folders: list[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

    def read(self) -> DataFrame | None:
        """All current rows, or None before the first update."""
        meta = self.meta()
        if "schema" not in meta:
            return None
        folders = sorted(meta["folders"].values())
        return self._read(folders, meta["schema"]) if folders else self.spark.createDataFrame([], meta["schema"])

    def update(self, changes: DataFrame, merge: Merge, progress: dict | None = None) -> DataFrame:
        """Merge ``changes`` into the parts that they touch, and return these parts' new rows.

        ``merge(held, changes)`` gives the new rows from the held ones, None in
        an empty table. It must keep every row of a key that ``changes`` doesn't
        name, and work on each key by itself. ``progress`` is kept with the table.
        """
        meta = self.meta()
        changes = materialize(changes)
        touched = [r[0] for r in changes.select(self.part()).distinct().collect()]  # at most one for each part
        folders = meta.get("folders", {})
        held_in = [folders[str(p)] for p in touched if str(p) in folders]
        held = self._read(held_in, meta["schema"]) if held_in else None
        merged = merge(held, changes)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in merged.schema)
        path = self.versions.new_path()
        merged.withColumn(PART, self.part()).repartition(PART).write.partitionBy(PART).parquet(path)
        written = self.spark.read.schema(f"{PART} int").parquet(path).distinct().collect()
        new = {str(r[0]): f"{path}/{PART}={r[0]}" for r in written}
        folders = {p: f for p, f in folders.items() if int(p) not in touched} | new
        self.versions.log_version(path, meta | {"parts": self.parts, "schema": schema, "folders": folders} | (progress or {}))
        return self._read(sorted(new.values()), schema) if new else self.spark.createDataFrame([], schema)
