"""Make the package importable in Spark's Python workers.

Python stages (``mapInArrow``, ``mapInPandas``, pandas UDFs) pickle their
functions by reference to this package, so every Python worker must be
able to import it. When the package is not installed on the executors,
``ship_package`` zips it once per Spark application and adds the archive
with ``SparkContext.addPyFile``; Spark copies it to every executor and puts
it on the workers' path.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()
_lock = threading.Lock()


def _package_zip() -> str:
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="vulnlake-pyfiles-")
    path = os.path.join(folder, "vulnlake.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for base, dirs, files in os.walk(root):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.join("vulnlake", os.path.relpath(full, root)))
    return path


def ship_package(spark: SparkSession) -> None:
    """Add the package to the application's Python files, once."""
    sc = spark.sparkContext
    app = sc.applicationId
    with _lock:
        if app in _shipped:
            return
        sc.addPyFile(_package_zip())
        _shipped.add(app)
