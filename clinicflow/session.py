"""Session helpers: make this package importable by Python workers.

Python UDFs, pandas UDFs and state functions of this package are pickled by
reference, so executors must be able to import ``clinicflow``.  When it is
not installed on the cluster, ``ship_package`` zips the package once per
Spark context and adds it with ``addPyFile``; Spark then copies it to every
executor.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _package_dir() -> str:
    return os.path.dirname(os.path.abspath(__file__))


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the session's Python files, once."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = _package_dir()
    out_dir = tempfile.mkdtemp(prefix="clinicflow-pyfiles-")
    path = os.path.join(out_dir, "clinicflow.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(path)
    _SHIPPED.add(key)
