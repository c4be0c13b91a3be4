"""The change tables of cards and sealed products as every night published them.

A night knows the prices loaded by then. ``price_change_log`` rebuilds the log of all past nights at once.
``log_night`` adds one night to a stored log: the night's new prices go into a store that is partitioned by
source day, and the change tables read only the days they compare. What a night has logged is never
rewritten, also when a price for an earlier day is loaded late.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.functions.dates import HORIZONS, date_back, utc_date
from pricebook.functions.order import time_then_price
from pricebook.operators.lookups import known_items
from pricebook.operators.merge import write_append
from pricebook.plans.changes import (CHANGE_COLUMNS_TAIL, card_price_changes, change_columns, latest_source_day,
                                     sealed_price_changes)
from pricebook.sources.tables import path_exists, read_table

LOG_COLUMNS = ["log_date", "kind", "item", "variant", *CHANGE_COLUMNS_TAIL]
CARD_PRICES = "cardid string, variant string, price decimal(18,2), updatedsource date, updated timestamp"
SEALED_PRICES = "sealedid string, price decimal(18,2), updatedsource date, updated timestamp"

NIGHTS = "log_date date, attempt string, card date, sealed date"


def _log_rows(changes: DataFrame, kind: str, log_date: Column) -> DataFrame:
    """A change table in the shape of the log."""
    item, variant = ("cardid", F.col("variant")) if kind == "card" else ("sealedid", F.lit(None).cast("string"))
    return changes.select(log_date.alias("log_date"), F.lit(kind).alias("kind"), F.col(item).alias("item"),
                          variant.alias("variant"), *CHANGE_COLUMNS_TAIL)


# --------------------------------------------------------------------------- all nights at once

def _nights(history: DataFrame, dates: DataFrame) -> DataFrame:
    """Per log date the latest source day known by then: one row per calendar day, so one task orders them."""
    loads = history.groupBy(utc_date(F.col("updated")).alias("log_date")).agg(F.max("updatedsource").alias("day"))
    latest = F.max("day").over(Window.orderBy("log_date"))
    return dates.join(loads, "log_date", "left").select("log_date", latest.alias("latest")).where("latest IS NOT NULL")


def _day_series(priced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key its ``first`` source day and ``days``: one entry per calendar day from then on, NULL where a day has no row."""
    rows = F.array_sort(F.collect_list(F.struct("updatedsource", "known", "price")))

    def with_gap(row: Column, place: Column) -> Column:
        following = F.get("rows", place + 1)["updatedsource"]
        gap = F.coalesce(F.date_diff(following, row["updatedsource"]) - 1, F.lit(0))
        return F.concat(F.array(row), F.array_repeat(F.when(F.lit(False), row), gap))

    return priced.groupBy(*keys).agg(rows.alias("rows")).select(
        *keys, F.get("rows", F.lit(0))["updatedsource"].alias("first"), F.flatten(F.transform("rows", with_gap)).alias("days"))


def logged_changes(history: DataFrame, items: DataFrame, keys: Sequence[str], dates: DataFrame,
                   tolerance_days: int = 7) -> DataFrame:
    """The daily change table of every log date in ``dates``, with ``log_date``.

    Per key and day one price counts, known from the day it was first loaded. A key's days are one array, in
    which each night looks up the days it compares. So nothing is grouped by key and night, and a task holds no
    more than the prices of its keys. The table of nights grows with the calendar only and is broadcast.
    """
    rows = history.where(F.col("updatedsource").isNotNull())
    priced = rows.join(items.select(keys[0]), keys[0], "left_semi").groupBy(*keys, "updatedsource").agg(
        F.min_by("price", time_then_price(F.col("updated"), F.col("price"))).alias("price"),
        F.min(utc_date(F.col("updated"))).alias("known"))
    nightly = _day_series(priced, keys).crossJoin(F.broadcast(_nights(history, dates)))
    latest = F.col("latest")

    def last_known(target: Column, days: int = 1) -> Column:
        """The row of the last of ``days`` days up to ``target`` that the night knew."""
        asked = [F.get("days", F.date_diff(target, F.col("first")) - back) for back in range(days)]
        return F.coalesce(*[F.when(row["known"] <= F.col("log_date"), row) for row in asked])

    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    earlier = {"previous_price": last_known(F.date_sub(latest, 1)), **{
        f"previous_price_{label}": last_known(date_back(latest, days, months), tolerance_days) for label, days, months in HORIZONS}}
    looked = nightly.where(last_known(latest).isNotNull()).select(
        "log_date", "latest", *keys, last_known(latest)["price"].alias("current_price"),
        *[F.when(complete, row["price"]).alias(name) for name, row in earlier.items()])
    return looked.select("log_date", *keys, *change_columns(F.col("current_price"), F.date_sub("latest", 3), latest, False))


def price_change_log(card_history: DataFrame, sealed_history: DataFrame, cards: DataFrame, sealed: DataFrame,
                     sets: DataFrame) -> DataFrame:
    """The log of all nights: every load date of either history, with the change tables as known then."""
    dates = card_history.select("updated").unionByName(sealed_history.select("updated")) \
        .select(utc_date(F.col("updated")).alias("log_date")).distinct()
    card_rows = logged_changes(card_history, known_items(cards, "cardid", sets), ["cardid", "variant"], dates)
    sealed_rows = logged_changes(sealed_history, known_items(sealed, "sealedid", sets), ["sealedid"], dates)
    return _log_rows(card_rows, "card", F.col("log_date")).unionByName(_log_rows(sealed_rows, "sealed", F.col("log_date")))


# --------------------------------------------------------------------------- one night at a time

def finished_nights(spark: SparkSession, store: str) -> DataFrame:
    """One row per logged night: ``log_date``, ``attempt`` and the latest source days known then."""
    if path_exists(spark, f"{store}/nights"):
        return spark.read.schema(NIGHTS).parquet(f"{store}/nights")
    return spark.createDataFrame([], NIGHTS)


def stored_log(spark: SparkSession, store: str) -> DataFrame:
    """The log as the nights so far have written it; what a failed attempt left behind isn't read."""
    nights = finished_nights(spark, store).select("log_date", "attempt")
    return spark.read.parquet(f"{store}/log").join(F.broadcast(nights), ["log_date", "attempt"], "left_semi").select(*LOG_COLUMNS)


def log_night(spark: SparkSession, store: str, log_date: dt.date, card_prices: DataFrame, sealed_prices: DataFrame,
              cards: DataFrame, sealed: DataFrame, sets: DataFrame) -> bool:
    """Add one night to the log under ``store``; False if the log has it already.

    ``card_prices`` and ``sealed_prices`` are the history rows loaded on ``log_date``. Nights are logged in
    ascending order, and one that is already in the log adds and changes nothing. A night counts once its note
    is written, as the last step, so a failed one can be run again: new prices stored twice count once, since
    only the first load of a day's price does.
    """
    nights = finished_nights(spark, store)
    if not nights.where(F.col("log_date") == F.lit(log_date)).isEmpty():
        return False
    known = nights.agg(F.max("card").alias("card"), F.max("sealed").alias("sealed")).first()
    attempt, latest = uuid.uuid4().hex, {}
    for kind, new, schema in (("card", card_prices, CARD_PRICES), ("sealed", sealed_prices, SEALED_PRICES)):
        dated = new.where(F.col("updatedsource").isNotNull()).select(*[c.split()[0] for c in schema.split(", ")])
        write_append(dated, f"{store}/{kind}_prices", ["updatedsource"])
        latest[kind] = max((day for day in (known[kind], latest_source_day(dated)) if day), default=None)
        if latest[kind]:
            history = spark.read.schema(schema).parquet(f"{store}/{kind}_prices")
            changes = card_price_changes(history, cards, sets, latest[kind]) if kind == "card" else \
                sealed_price_changes(history, sealed, sets, latest[kind])
            rows = _log_rows(changes, kind, F.lit(log_date)).withColumn("attempt", F.lit(attempt))
            write_append(rows, f"{store}/log", ["log_date", "attempt"])
    write_append(spark.createDataFrame([(log_date, attempt, latest["card"], latest["sealed"])], NIGHTS), f"{store}/nights")
    return True


def price_change_log_job(spark: SparkSession, root: str) -> DataFrame:
    return price_change_log(*[read_table(spark, root, name) for name in (
        "price_history", "sealed_history", "cards", "sealed_products", "card_sets")])
