"""Dimension look-ups shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_items(items: DataFrame, key: str, sets: DataFrame) -> DataFrame:
    """``(key, setid)`` of the items whose set is in ``sets``; a NULL set never matches.

    A catalogue item joined to its set, written in the change jobs as a left join filtered on
    the set, is an inner join: unknown items and unknown sets drop out.
    """
    return items.select(key, "setid").join(sets.select("setid"), "setid", "left_semi") \
        .select(key, "setid")


def filter_scope(df: DataFrame, allowed_sets: Sequence[str] = (), required: Sequence[str] = (),
                 set_column: str = "setid") -> DataFrame:
    """Rows of the allowed sets (an empty list allows every set) whose ``required`` columns are
    not NULL. The allow-list is a short literal list, so the filter reaches the scan."""
    if allowed_sets:
        df = df.where(F.col(set_column).isin(list(allowed_sets)))
    for c in required:
        df = df.where(F.col(c).isNotNull())
    return df
