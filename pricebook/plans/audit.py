"""Rebuild audits: per-set completeness of a change table, publishing only complete rebuilds,
sets not audited yet, and the split of price history into usable and quarantined rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.plans import changes
from pricebook.sources.tables import read_table


def set_completeness(sets: DataFrame, result: DataFrame, history: DataFrame,
                     items: DataFrame, item_key: str, keys: list[str]) -> DataFrame:
    """Per set: rows produced, keys with two or more dated rows on one day, and the status.

    ``items`` maps ``item_key`` to ``setid``. A set with zero rows is complete; one bad key
    fails its set. ``all_complete`` is added by ``with_all_complete``.
    """
    item_sets = items.select(item_key, "setid")
    produced = result.select(item_key).join(item_sets, item_key) \
        .groupBy("setid").agg(F.count(F.lit(1)).alias("row_count"))
    dated = history.where(F.col("updatedsource").isNotNull()).select(*keys, "updatedsource")
    repeated = dated.groupBy(*keys, "updatedsource").agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") >= 2).select(*keys).distinct()
    bad = repeated.join(item_sets, item_key).groupBy("setid") \
        .agg(F.count(F.lit(1)).alias("bad_keys"))
    zero = F.lit(0).cast("bigint")
    audit = sets.select("setid").join(produced, "setid", "left").join(bad, "setid", "left")
    bad_keys = F.coalesce(F.col("bad_keys"), zero)
    return audit.select("setid", F.coalesce(F.col("row_count"), zero).cast("bigint").alias("row_count"),
                        bad_keys.cast("bigint").alias("bad_keys"),
                        F.when(bad_keys > 0, "failed").otherwise("complete").alias("status"))


def all_complete(audit: DataFrame) -> bool:
    """True when no set of the audit failed."""
    return audit.where(F.col("status") == "failed").isEmpty()


def with_all_complete(audit: DataFrame) -> DataFrame:
    return audit.withColumn("all_complete", F.lit(all_complete(audit)))


def card_set_completeness(history: DataFrame, cards: DataFrame, sets: DataFrame,
                          result: DataFrame | None = None) -> DataFrame:
    """Completeness of the card change table rebuild, one row per set."""
    if result is None:
        result = changes.card_price_changes(history, cards, sets)
    return set_completeness(sets, result, history, cards.select("cardid", "setid"), "cardid",
                            ["cardid", "variant"])


def change_table_audit(history: DataFrame, cards: DataFrame, sets: DataFrame,
                       result: DataFrame | None = None) -> DataFrame:
    """``card_set_completeness`` with the verdict over all sets in ``all_complete``."""
    return with_all_complete(card_set_completeness(history, cards, sets, result))


def untracked_sets(sets: DataFrame, audit: DataFrame) -> DataFrame:
    """Sets with no audit row yet."""
    return sets.select("setid").join(audit.select("setid"), "setid", "left_anti")


def publish_if_complete(spark: SparkSession, result: DataFrame, check: Callable[[DataFrame], DataFrame],
                        staged_path: str, live_name: str) -> bool:
    """Write ``result`` to the fresh folder ``staged_path`` and let the view ``live_name`` show it if complete.

    ``check`` audits the written files, so the table is computed once and what was audited is what is
    published. The view is stored in the catalogue: every session sees the switch, and with a failed audit
    the view keeps showing the table it showed before. Returns whether it was switched.
    """
    result.write.mode("errorifexists").parquet(staged_path)
    if not all_complete(check(spark.read.schema(result.schema).parquet(staged_path))):
        return False
    spark.sql(f"CREATE OR REPLACE VIEW {live_name} AS SELECT * FROM parquet.`{staged_path}`")
    return True


def price_history_validation(history: DataFrame) -> DataFrame:
    """Every history row with a reason: ``null_date``, ``null_variant``, ``repeat`` or NULL.

    Within a (cardid, variant, day) the first row by load time, then price (NULL last), is
    usable; every other row is a repeat, copies of the first included. Rows without a day or variant
    are not ranked, so they are spread by their load time instead of meeting in one task.
    """
    cols = ["cardid", "variant", "price", "updatedsource", "updated"]
    day, variant = F.col("updatedsource"), F.col("variant")
    unranked = F.when(day.isNull() | variant.isNull(), F.xxhash64("updated", "price"))
    group = Window.partitionBy("cardid", "variant", "updatedsource", unranked) \
        .orderBy(F.col("updated").asc_nulls_last(), F.col("price").asc_nulls_last())
    reason = F.when(day.isNull(), "null_date").when(variant.isNull(), "null_variant") \
        .when(F.row_number().over(group) > 1, "repeat")
    return history.select(*cols, reason.alias("reason"))


def write_validated_history(validated: DataFrame, folder: str) -> tuple[str, str]:
    """Write usable rows (without a reason) and quarantined rows (with it) in one pass, under
    ``folder/usable=true`` and ``folder/usable=false``; returns the two paths."""
    validated.withColumn("usable", F.col("reason").isNull()) \
        .write.mode("errorifexists").partitionBy("usable").parquet(folder)
    return f"{folder}/usable=true", f"{folder}/usable=false"


def change_table_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return change_table_audit(read_table(spark, root, "price_history"),
                              read_table(spark, root, "cards"),
                              read_table(spark, root, "card_sets"))


def untracked_sets_job(spark: SparkSession, root: str) -> DataFrame:
    """Sets without an audit row; the verdict over all sets is not worked out for that."""
    sets = read_table(spark, root, "card_sets")
    return untracked_sets(sets, card_set_completeness(read_table(spark, root, "price_history"),
                                                      read_table(spark, root, "cards"), sets))


def price_history_validation_job(spark: SparkSession, root: str) -> DataFrame:
    return price_history_validation(read_table(spark, root, "price_history"))
