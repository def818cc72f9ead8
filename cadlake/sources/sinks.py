"""Where and how results are written.

Outputs go under one shared folder: the session setting
``spark.cadlake.output.dir`` when given, else a ``cadlake`` folder inside the
folder that ``spark.checkpoint.dir`` names, so the next application finds what
this one stored. Every write goes to a
new, uniquely named path, so no run ever deletes or overwrites another run's
files; tables that must be replaced in place keep a small pointer file that
names their current version.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.cadlake.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A cluster session must name it in ``spark.checkpoint.dir``. Only a
    single-machine session (``local`` master) without one gets a fresh
    scratch folder, so local runs work out of the box.
    """
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf and spark.sparkContext.master.startswith("local"):
        conf = tempfile.mkdtemp(prefix="cadlake-")
        spark.conf.set("spark.checkpoint.dir", conf)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir() or conf
    raise RuntimeError("spark.checkpoint.dir is not set; cadlake needs a shared folder for its outputs")


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root
    # Spark adds a folder of its own for each application, which the next one would not find.
    return os.path.join(os.path.dirname(checkpoint_dir(spark).rstrip("/")), "cadlake")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh path for one write of table ``name``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(output_root(spark), name, f"v{stamp}-{uuid.uuid4().hex[:8]}")


def write_table(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table version and return it read back."""
    path = new_output_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


# CSV dialect of spreadsheet exports: quote and escape with '"', keep empty
# strings empty and leading/trailing spaces as they are.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
}

BOM = "\ufeff"  # UTF-8 byte order mark, written before the first header cell


def write_csv(df: DataFrame, path: str, sep: str = ";", bom: bool = False, skip_empty: bool = False) -> bool:
    """Write ``df`` as delimited text files with a header into folder ``path``.

    With ``bom`` the first header cell carries a UTF-8 byte order mark, so the
    files open in spreadsheet programs with the right encoding. With
    ``skip_empty`` nothing is written when ``df`` has no rows. Returns whether
    files were written.
    """
    if skip_empty and df.isEmpty():
        return False
    out = df
    if bom:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    out.write.mode("errorifexists").options(**CSV_OPTIONS).option("sep", sep).csv(path)
    return True


def read_csv(spark: SparkSession, path: str, sep: str = ";", bom: bool = False) -> DataFrame:
    """Read files written by ``write_csv`` back, every column as text, empty fields as ''."""
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("sep", sep)
        .option("inferSchema", "false")
        .option("nullValue", None)
        .csv(path)
    )
    if bom:
        first = df.columns[0]
        df = df.withColumnRenamed(first, first.removeprefix(BOM))
    return df.select([F.coalesce(F.col(c), F.lit("")).alias(c) for c in df.columns])
