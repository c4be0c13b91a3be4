"""Picking one row per group: first-wins and latest-wins rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_wins(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each group of ``keys`` under an explicit, total ``order``.

    Spark plans the ``row_number() == 1`` filter as a group limit ahead of the shuffle, so a
    large group only sends its local winners.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                name: str = "rank") -> DataFrame:
    """Add the 1-based position of each row within its group under ``order``.

    Without ``keys`` the whole frame is one group, sorted by one task; that suits small dimension
    tables only.
    """
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
