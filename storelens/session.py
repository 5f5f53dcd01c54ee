"""Session helpers."""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_shipped: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers.

    Clusters normally install the package on every node; when they do not
    (or when the driver runs from a source checkout), the operators that run
    Python on executors call this once per application: it zips the package
    and hands it to ``addPyFile``, with which the driver serves it to every
    executor.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped:
            return
        root = os.path.dirname(os.path.abspath(__file__))
        # The driver serves the file for as long as the application runs, and
        # Spark removes this folder of its own when it ends.
        local = os.path.join(tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), "storelens.zip")
        with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as zf:
            for where, _, files in os.walk(root):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(where, name)
                        zf.write(full, os.path.join("storelens", os.path.relpath(full, root)))
        sc.addPyFile(local)
        _shipped.add(sc.applicationId)


def cut_lineage(df):
    """Materialize ``df`` with a reliable checkpoint in the shared checkpoint
    folder when the context has one, so that several later branches read it
    once instead of recomputing it; without a checkpoint folder the DataFrame
    is returned unchanged."""
    try:
        has_dir = df.sparkSession.sparkContext.getCheckpointDir() is not None
    except Exception:
        has_dir = False
    return df.checkpoint(eager=True) if has_dir else df
