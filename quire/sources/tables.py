"""Table readers.

Every table is read with its explicit schema (see ``quire.schema``).  A table
lives either at ``<root>/<name>.parquet`` (one file or a folder of files) or at
``<root>/<name>``.  Locations are resolved through the Hadoop file system of
the path, so local folders and cluster storage behave alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.schema import TABLES


def _status(spark: SparkSession, path: str):
    """The Hadoop file status of ``path``, or None when it does not exist."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path) if fs.exists(hadoop_path) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's Hadoop file system (no Spark job)."""
    return _status(spark, path) is not None


def locate_table(spark: SparkSession, root: str, name: str) -> tuple[str, bool]:
    """Where table ``name`` lives under ``root``, and whether that is a single file."""
    root = root.rstrip("/")
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        status = _status(spark, candidate)
        if status is not None:
            return candidate, not status.isDirectory()
    return f"{root}/{name}.parquet", False


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return locate_table(spark, root, name)[0]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landing table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(spark, root, name))


def read_books(spark: SparkSession, root: str) -> DataFrame:
    """The flat books table."""
    return read_table(spark, root, "books")
