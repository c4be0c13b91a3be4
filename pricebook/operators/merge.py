"""Keyed writes on plain Parquet: append-if-absent, upsert and publish-if-complete.

Parquet has no in-place update, so an upsert writes the merged table to a new folder and
returns it; callers point readers at the newest folder. One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def new_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``target``; NULL key parts compare as equal.

    The batch should already hold one row per key. Restricting ``target`` to the batch's key
    range first (see ``append_if_absent``) keeps the anti-join from reading the whole table.
    """
    stored = target.select(*keys)
    return batch.join(stored, _null_safe_match(batch, stored, keys), "left_anti")


def _cut_to_range(target: DataFrame, batch: DataFrame, column: str | None, bounds: tuple | None) -> DataFrame:
    """``target`` restricted to the batch's range of a date key (NULLs kept). The bounds are literals, so the
    cut reaches the target's scan; they are worked out from the batch unless given."""
    if column is None:
        return target
    low, high = bounds or batch.agg(F.min(column), F.max(column)).first()
    if low is None:
        return target.where(F.col(column).isNull())
    return target.where(F.col(column).isNull() | F.col(column).between(low, high))


def mark_new(target: DataFrame, batch: DataFrame, keys: Sequence[str], range_column: str | None = None,
             flag: str = "_new", bounds: tuple | None = None) -> DataFrame:
    """``batch`` with a boolean ``flag``: true where its key is not in ``target`` (NULL key parts
    compare as equal). One left join against the target's distinct keys."""
    stored = _cut_to_range(target, batch, range_column, bounds).select(*keys).distinct().withColumn("_stored", F.lit(True))
    marked = batch.join(stored, _null_safe_match(batch, stored, keys), "left")
    return marked.select(*[batch[c] for c in batch.columns],
                         F.col("_stored").isNull().alias(flag))


def append_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                     range_column: str | None = None, bounds: tuple | None = None) -> DataFrame:
    """The rows to append: unseen keys only, so the stored row always wins and reruns add nothing.

    With ``range_column`` (a date key), only that range of ``target`` is read. Give its ``bounds`` where they
    are known, or the batch is computed once more to find them. A target partitioned by the column then
    opens the files of these days only.
    """
    return new_rows(_cut_to_range(target, batch, range_column, bounds), batch, keys)


def write_append(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def one_per_key(df: DataFrame, keys: Sequence[str], latest_by: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest by the columns ``latest_by``, then by the row's JSON text, so
    that the choice is the same on every run. NULL key parts compare as equal."""
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.distinct()
    best = F.max_by(F.struct(*others), F.struct(*latest_by, F.to_json(F.struct(*others))))
    return df.groupBy(*keys).agg(best.alias("_row")).select(*keys, "_row.*").select(*df.columns)


def _batch_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                latest_by: Sequence[str]) -> DataFrame:
    return one_per_key(batch, keys, latest_by).select(*[c for c in batch.columns if c in target.columns])


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
           latest_by: Sequence[str] = ()) -> DataFrame:
    """Stored rows whose key is not in ``batch``, plus one ``batch`` row per key (see
    ``one_per_key``).

    A loaded row replaces every non-key column of the stored one, NULLs included; columns of
    the target that the batch lacks become NULL, and columns that only the batch has are left out.
    """
    batch = _batch_rows(target, batch, keys, latest_by)
    missing = [c for c in target.columns if c not in batch.columns]
    loaded = batch.select(*batch.columns, *[F.lit(None).cast(target.schema[c].dataType).alias(c)
                                            for c in missing]).select(*target.columns)
    kept = target.join(batch.select(*keys), _null_safe_match(target, batch.select(*keys), keys),
                       "left_anti")
    return kept.unionByName(loaded)


def upsert_columns(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                   latest_by: Sequence[str] = ()) -> DataFrame:
    """Like ``upsert``, but only the batch's columns are replaced (NULLs included); the
    target's other columns keep their stored values, and are NULL for new keys."""
    batch = _batch_rows(target, batch, keys, latest_by)
    others = [c for c in target.columns if c not in batch.columns]
    kept = target.join(batch.select(*keys), _null_safe_match(target, batch.select(*keys), keys),
                       "left_anti")
    stored = target.select(*keys, *others)
    loaded = batch.join(stored, _null_safe_match(batch, stored, keys), "left") \
        .select(*[batch[c] for c in batch.columns], *[stored[c] for c in others]) \
        .select(*target.columns)
    return kept.unionByName(loaded)


def write_new_version(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a fresh folder and return the table read back from it."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
