"""Reading stored tables with their fixed schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files). Reading with the fixed
schema skips inference; selecting columns right away lets Catalyst prune the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from pricebook.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can read."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def read_table(spark: SparkSession, root: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``root``; ``columns`` projects it at the scan."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    df = reader.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def scan_table(spark: SparkSession, root: str, name: str, columns: Iterable[str] | None = None,
               where: Column | None = None) -> DataFrame:
    """Read chosen columns and rows of a table; the row filter reaches the Parquet scan where
    it can, and may name columns that are not selected."""
    df = read_table(spark, root, name)
    if where is not None:
        df = df.where(where)
    return df.select(*columns) if columns is not None else df


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).price_history``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
