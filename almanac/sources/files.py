"""Small file operations on the cluster file system (HDFS, object stores, local).

Used for the stages and the writer lock of
:mod:`almanac.sources.partitioned_table`; data itself is always read and
written with Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def create_exclusive(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text`` unless it exists; True when this call created it."""
    fs, p = _fs(spark, path)
    try:
        out = fs.create(p, False)
    except Exception:
        return False
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def rename(spark: SparkSession, path: str, new_path: str) -> bool:
    """Rename a file; False when it has another name by now, as when someone else was first."""
    fs, p = _fs(spark, path)
    try:
        return bool(fs.rename(p, _fs(spark, new_path)[1]))
    except Exception:
        return False


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller created earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
