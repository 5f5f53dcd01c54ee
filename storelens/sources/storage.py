"""Small filesystem helpers that work on any Hadoop-compatible store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def has_part_files(spark: SparkSession, path: str) -> bool:
    """Whether a write into ``path`` has got as far as visible data files."""
    fs, pattern = _fs_and_path(spark, f"{path}/part-*")
    return bool(fs.globStatus(pattern))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, hidden ones left out."""
    fs, hpath = _fs_and_path(spark, path)
    names = (s.getPath().getName() for s in fs.listStatus(hpath))
    return sorted(n for n in names if not n.startswith((".", "_")))


def oldest_entry(spark: SparkSession, path: str) -> str:
    """Name, size and time of the oldest file in ``path``, or of the file
    itself. It stays the same while files are added."""
    fs, hpath = _fs_and_path(spark, path)
    found = [(s.getModificationTime(), s.getPath().getName(), s.getLen()) for s in fs.listStatus(hpath) if not s.getPath().getName().startswith(("_", "."))]
    return repr(min(found, default=None))
