"""Reading the document table and writing intermediate tables to shared storage."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.session import new_work_dir
from pricebook.sources.tables import read_table

# A word is a run of characters other than the six ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The table ``documents`` under ``root``: doc_id, text, lang, source, n_chars."""
    return read_table(spark, root, "documents")


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores behind it where ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    return [next(n for n in (name + "_" * k for k in range(len(taken) + 1)) if n not in taken) for name in names]


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder on shared storage and read back.

    Later steps reread the files instead of recomputing, also after an executor is lost, and
    Spark knows the size of the table when it chooses a join.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def range_bounds(df: DataFrame, column: str) -> list[int]:
    """Ascending bounds that cut the integer ``column`` into about sqrt(rows) ranges of about
    as many rows each. Empty when one range is enough."""
    rows = df.agg(F.count(column)).first()[0]
    ranges = max(1, round(rows ** 0.5))
    if ranges == 1:
        return []
    shares = [i / ranges for i in range(1, ranges)]
    found = df.agg(F.percentile_approx(column, shares, 10 * ranges)).first()[0]
    return sorted(set(found))


def range_of(column: str, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` lie below the value: a binary search."""
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    if not steps:
        return F.lit(0)
    table = F.array(*[F.lit(int(b)) for b in bounds]).cast("array<bigint>")

    def step(at: Column, jump: Column) -> Column:
        further = at + jump
        inside = (further <= len(bounds)) & (F.get(table, further - 1) < F.col(column))
        return F.when(inside, further).otherwise(at)

    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), step)
