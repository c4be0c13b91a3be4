"""Splitting hot keys before a join whose result is aggregated on the same keys.

Joining every fact row to a one-row-per-key table and then grouping by that key keeps the key's
hash partitioning from the join to the aggregation, so adaptive execution cannot split a skewed
partition there. One key holding a large share of the rows would then be joined and aggregated
by one task. Here each hot key gets several splits: its fact rows are spread over the splits by
a hash of a row column, and its one-row side is repeated once per split. The join runs on key
plus split, and the aggregation that follows needs a new shuffle on the key alone, which Spark
combines map-side first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT = "_split"
_SPLITS = "_splits"

# Rows one split should hold at least, and the most keys that may count as hot. The second
# bounds the broadcast table of hot keys.
MIN_ROWS_PER_SPLIT = 1_000_000
MAX_HOT_KEYS = 10_000

# Splits for rows whose key has a NULL part and so matches nothing in an equi-join.
NULL_KEY_SPREAD = 64


def hot_keys(counts: DataFrame, keys: Sequence[str], count_col: str,
             rows_per_split: int = MIN_ROWS_PER_SPLIT, max_hot: int = MAX_HOT_KEYS,
             tie_break: Sequence[Column] = ()) -> DataFrame:
    """The largest keys with more than ``rows_per_split`` rows, with the splits each needs.

    ``counts`` holds one row per key with its row count. At most ``max_hot`` keys come out, so
    the result is safe to broadcast. This bounds only which keys are split; every row is still
    processed. A key left unsplit holds at most ``rows_per_split`` rows or, when more than
    ``max_hot`` keys exceed that, no more rows than the smallest key taken; ``max_hot`` keys of
    that size fit in the data, so it then holds at most 1/``max_hot`` of the rows.
    ``tie_break`` orders keys of equal size, after which the keys themselves decide.
    """
    n = F.col(count_col)
    order = [n.desc(), *tie_break, *[F.col(k).asc_nulls_first() for k in keys]]
    largest = counts.where(n > rows_per_split).orderBy(*order).limit(max_hot)
    return largest.select(*keys, splits_for(n, rows_per_split).alias(_SPLITS))


def splits_for(count: Column, rows_per_split: int) -> Column:
    """How many splits a key of ``count`` rows gets."""
    return F.greatest(F.lit(1), F.ceil(count / F.lit(rows_per_split))).cast("int")


def spread_rows(rows: DataFrame, hot: DataFrame, keys: Sequence[str], by: Column) -> DataFrame:
    """Add ``_split``: 0 for ordinary keys, a hash of ``by`` modulo the key's splits for hot ones."""
    tagged = rows.join(F.broadcast(hot), list(keys), "left")
    splits = F.coalesce(F.col(_SPLITS), F.lit(1))
    return tagged.withColumn(SPLIT, F.pmod(F.xxhash64(by), splits).cast("int")).drop(_SPLITS)


def repeat_per_split(one_per_key: DataFrame, hot: DataFrame, keys: Sequence[str],
                     count_col: str, rows_per_split: int = MIN_ROWS_PER_SPLIT) -> DataFrame:
    """Repeat each row once per split of its key (once for ordinary keys), numbered by ``_split``.

    A hot key's splits are worked out again from its own ``count_col`` with the rule of
    ``hot_keys``, so ``hot`` serves only to say which keys are hot.
    """
    member = F.broadcast(hot.select(*keys, F.lit(True).alias("_hot")))
    tagged = one_per_key.join(member, list(keys), "left")
    splits = F.when(F.col("_hot"), splits_for(F.col(count_col), rows_per_split)).otherwise(1)
    return tagged.withColumn(SPLIT, F.explode(F.sequence(F.lit(0), splits - 1))).drop("_hot")
