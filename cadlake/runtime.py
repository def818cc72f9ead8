"""Making the package importable inside Spark's Python workers.

Operators that run Python on the executors (workbook decoding) pickle
functions of this package by reference, so the workers must be able to import
it. When the package is not installed on the cluster, it is zipped once per
application and shipped with ``SparkContext.addPyFile``, the programmatic
form of ``--py-files``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def _zip_package(target: str) -> None:
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, base))


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per Spark application."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    target = os.path.join(tempfile.mkdtemp(prefix="cadlake-pyfiles-"), "cadlake.zip")
    _zip_package(target)
    sc.addPyFile(target)
    _shipped.add(app)
