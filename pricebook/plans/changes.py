"""Price-change tables: how each priced item moved against the previous day and five horizons.

Two as-of rules are used:

* daily history (cards, sealed products): the price on the table-wide latest day ``L`` against
  the price exactly one day earlier and, for each horizon ``H``, the latest row dated in the
  seven-day band ``(T - 7 days, T]`` with ``T = L - H``. A NULL price inside the band still wins.
* graded sales: each key's own latest priced sale against the latest priced sale strictly before
  it and, for each horizon, the latest priced sale at or before ``sold_date - H``, at any age.

Both are written as one or two hash aggregations keyed by the item, with conditional
``max_by`` per horizon instead of one self-join per horizon. Only the rows that can answer a
look-up (about 40 days per key) are read from daily history: the day filter is a literal range,
so it reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.dates import HORIZONS, date_back, micros_back, utc_date
from pricebook.functions.money import percent_change, price_change
from pricebook.functions.order import time_then_id, time_then_price
from pricebook.operators import skew
from pricebook.operators.asof import last_values, last_values_back
from pricebook.operators.lookups import known_items
from pricebook.sources.tables import read_table

CHANGE_COLUMNS_TAIL = ["current_price", "previous_price", "percentage_change",
                       "latest_update_date", "previous_update_date"] + [
    f"{prefix}_{label}" for label, _, _ in HORIZONS
    for prefix in ("previous_price", "price_change", "percentage_change")]


# --------------------------------------------------------------------------- latest day

def latest_price_day(history: DataFrame, day: str = "updatedsource") -> DataFrame:
    """One row: ``latest_day``, the greatest non-NULL source day of the whole table."""
    return history.agg(F.max(day).alias("latest_day"))


def latest_source_day(history: DataFrame, day: str = "updatedsource") -> dt.date | None:
    """The latest source day as a value, so that later filters on it become literals."""
    return latest_price_day(history, day).first()["latest_day"]


def latest_snapshot_rows(history: DataFrame, cards: DataFrame, sets: DataFrame,
                         latest: dt.date | None = None) -> DataFrame:
    """History rows dated on the table-wide latest day, for known cards of known sets."""
    if latest is None:
        latest = latest_source_day(history)
    items = known_items(cards, "cardid", sets)
    rows = history.where(F.col("updatedsource") == F.lit(latest)) \
        .select("cardid", "variant", "price")
    return rows.join(items, "cardid").select("setid", "cardid", "variant", "price")


# --------------------------------------------------------------------------- daily as-of

def first_loaded_per_day(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One price per key and source day: the earliest loaded row (then lowest price, NULL last)."""
    order = time_then_price(F.col("updated"), F.col("price"))
    return history.groupBy(*keys, "updatedsource").agg(F.min_by("price", order).alias("price"))


def _bands(latest: Column, tolerance_days: int):
    """(label, target, band start) per horizon; the band is ``(start, target]``."""
    for label, days, months in HORIZONS:
        target = date_back(latest, days, months)
        yield label, target, F.date_sub(target, tolerance_days)


def _needed_days(day: Column, latest: Column, tolerance_days: int) -> Column:
    cond = (day == latest) | (day == F.date_sub(latest, 1))
    for _, target, start in _bands(latest, tolerance_days):
        cond = cond | ((day > start) & (day <= target))
    return cond


def daily_lookups(history: DataFrame, keys: Sequence[str], latest: dt.date,
                  tolerance_days: int = 7) -> DataFrame:
    """Per key with a row on ``latest``: current, previous-day and per-horizon band prices.

    Output: keys, ``current_price``, ``previous_price`` and, per horizon label ``H``,
    ``found_day_H`` and ``previous_price_H``. Keys with a NULL part get NULL look-ups.
    """
    L = F.lit(latest).cast("date")
    day = F.col("updatedsource")
    window = history.where(day.isNotNull() & _needed_days(day, L, tolerance_days))
    per_day = first_loaded_per_day(window, keys)
    one = F.lit(1)
    aggs = [
        F.max(F.when(day == L, one)).alias("_has_current"),
        F.max_by("price", F.when(day == L, one)).alias("current_price"),
        F.max_by("price", F.when(day == F.date_sub(L, 1), one)).alias("previous_price"),
    ]
    for label, target, start in _bands(L, tolerance_days):
        in_band = (day > start) & (day <= target)
        aggs.append(F.max(F.when(in_band, day)).alias(f"found_day_{label}"))
        aggs.append(F.max_by("price", F.when(in_band, day)).alias(f"previous_price_{label}"))
    looked = per_day.groupBy(*keys).agg(*aggs).where(F.col("_has_current").isNotNull())
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    masked = ["previous_price"] + [f"{p}_{label}" for label, _, _ in HORIZONS
                                   for p in ("found_day", "previous_price")]
    return looked.select(*keys, "current_price",
                         *[F.when(complete, F.col(c)).alias(c) for c in masked])


def change_columns(cur: Column, previous_label: Column, latest_label: Column,
                   positive_only: bool) -> list[Column]:
    """The columns of a change table from the current price and the look-ups beside it."""
    prev = F.col("previous_price")
    cols = [cur.alias("current_price"), prev.alias("previous_price"),
            percent_change(cur, prev, positive_only).alias("percentage_change"),
            latest_label.alias("latest_update_date"),
            previous_label.alias("previous_update_date")]
    for label, _, _ in HORIZONS:
        p = F.col(f"previous_price_{label}")
        cols += [p.alias(f"previous_price_{label}"),
                 price_change(cur, p).alias(f"price_change_{label}"),
                 percent_change(cur, p, positive_only).alias(f"percentage_change_{label}")]
    return cols


def daily_price_changes(history: DataFrame, items: DataFrame, keys: Sequence[str],
                        latest: dt.date | None = None, previous_label_days: int = 3,
                        tolerance_days: int = 7) -> DataFrame:
    """The change table of a dense daily history, for the items listed in ``items``.

    ``items`` holds the allowed values of ``keys[0]`` (one row each). ``previous_update_date``
    is ``L - previous_label_days`` while ``previous_price`` is one day back, as the published
    change tables have always labelled it.
    """
    if latest is None:
        latest = latest_source_day(history)
    if latest is None:
        latest = dt.date(1970, 1, 1)
        history = history.limit(0)
    looked = daily_lookups(history, keys, latest, tolerance_days)
    looked = looked.join(items.select(keys[0]), keys[0], "left_semi")
    L = F.lit(latest).cast("date")
    return looked.select(*keys, *change_columns(F.col("current_price"),
                                                 F.date_sub(L, previous_label_days), L, False))


def card_price_changes(history: DataFrame, cards: DataFrame, sets: DataFrame,
                       latest: dt.date | None = None) -> DataFrame:
    """Card change table: one row per (cardid, variant) priced on the latest day."""
    return daily_price_changes(history.select("cardid", "variant", "price", "updatedsource",
                                              "updated"),
                               known_items(cards, "cardid", sets), ["cardid", "variant"], latest)


def sealed_price_changes(history: DataFrame, sealed: DataFrame, sets: DataFrame,
                         latest: dt.date | None = None) -> DataFrame:
    """Sealed change table: one row per sealedid priced on the latest day."""
    return daily_price_changes(history.select("sealedid", "price", "updatedsource", "updated"),
                               known_items(sealed, "sealedid", sets), ["sealedid"], latest)


def card_price_horizon_bands(history: DataFrame, cards: DataFrame, sets: DataFrame,
                             latest: dt.date | None = None, tolerance_days: int = 7) -> DataFrame:
    """The card change table's horizon look-ups in long form: five rows per key."""
    if latest is None:
        latest = latest_source_day(history)
    keys = ["cardid", "variant"]
    looked = daily_lookups(history.select(*keys, "price", "updatedsource", "updated"), keys,
                           latest, tolerance_days)
    looked = looked.join(known_items(cards, "cardid", sets).select("cardid"), "cardid",
                         "left_semi")
    L = F.lit(latest).cast("date")
    rows = F.array(*[
        F.struct(F.lit(label).alias("horizon"), target.alias("target"),
                 F.col(f"found_day_{label}").alias("found_day"),
                 F.col(f"previous_price_{label}").alias("price"))
        for label, target, _ in _bands(L, tolerance_days)])
    return looked.select(*keys, F.inline(rows))


def previous_day_prices(history: DataFrame) -> DataFrame:
    """Each dated row with a variant, next to the same key's price exactly one day earlier."""
    keys = ["cardid", "variant"]
    rows = history.where(F.col("updatedsource").isNotNull() & F.col("variant").isNotNull())
    earlier = first_loaded_per_day(rows.select(*keys, "price", "updatedsource", "updated"), keys) \
        .select(*keys, F.date_add("updatedsource", 1).alias("updatedsource"),
                F.col("price").alias("previous_price"))
    joined = rows.select(*keys, "updatedsource", "price").join(
        earlier, [*keys, "updatedsource"], "left")
    return joined.select(*keys, "updatedsource", "price", "previous_price",
                         price_change(F.col("price"), F.col("previous_price")).alias("change"))


# --------------------------------------------------------------------------- graded as-of

GRADED_KEYS = ("cardid", "variant", "grade")


def latest_graded_sale(sales: DataFrame, keys: Sequence[str] = GRADED_KEYS) -> DataFrame:
    """Newest priced sale per key (NULL parts form their own group); ties go to the higher id."""
    priced = sales.where(F.col("price").isNotNull())
    order = time_then_id(F.col("sold_date"), F.col("id"))
    return priced.groupBy(*keys).agg(
        F.max_by("id", order).alias("id"),
        F.max_by("price", order).alias("price"),
        F.max("sold_date").alias("sold_date"))


def graded_lookups(sales: DataFrame, keys: Sequence[str] = GRADED_KEYS,
                   rows_per_split: int = skew.MIN_ROWS_PER_SPLIT) -> DataFrame:
    """Per key: the current sale, the strictly earlier previous sale and the horizon answers.

    Output: keys, ``id``, ``price``, ``sold_date`` of the current sale, ``prev_id``,
    ``prev_price``, ``prev_sold_date`` and per horizon ``H``: ``target_H`` (epoch micros),
    ``id_H``, ``price_H``, ``sold_date_H``. Keys with a NULL part get NULL look-ups.

    Two passes over the sales. The first finds each complete key's latest sale time and row
    count. The second left-joins every sale to its key's time and horizon targets, then one
    aggregation per key picks the current sale and every look-up; keys with a NULL part match
    no time, so their look-ups stay NULL. A key with more than ``rows_per_split`` sales is
    split (see ``operators.skew``), so a hot card is joined and pre-aggregated by many tasks.
    The hot-key choice and the targets read the same two aggregates of the first pass, so
    Spark runs that pass once.
    """
    priced = sales.where(F.col("price").isNotNull()).select(*keys, "id", "price", "sold_date")
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    summary = priced.where(complete).groupBy(*keys).agg(
        F.max("sold_date").alias("_cur_ts"), F.count(F.lit(1)).alias("_rows"))
    hot = skew.hot_keys(summary, keys, "_rows", rows_per_split,
                        tie_break=[F.col("_cur_ts").desc()])
    anchors = summary.select(
        *keys, "_cur_ts", "_rows",
        *[micros_back(F.col("_cur_ts"), d, m).alias(f"target_{label}")
          for label, d, m in HORIZONS])
    anchors = skew.repeat_per_split(anchors, hot, keys, "_rows", rows_per_split).drop("_rows")
    # Sales of keys with a NULL part match no anchor; spreading them by id keeps a large such
    # group (a card's sales without a grade, say) from landing in one join task.
    spread = skew.spread_rows(priced, hot, keys, F.col("id")).withColumn(
        skew.SPLIT, F.when(complete, F.col(skew.SPLIT))
        .otherwise(F.pmod(F.xxhash64("id"), F.lit(skew.NULL_KEY_SPREAD)).cast("int")))
    paired = spread.join(anchors, [*keys, skew.SPLIT], "left").drop(skew.SPLIT)
    # The sort key and every condition are computed once per row, then shared by the aggregates.
    micros = F.unix_micros(F.col("sold_date"))
    flagged = paired.select(
        *keys, "id", "price", "sold_date",
        time_then_id(F.col("sold_date"), F.col("id")).alias("_order"),
        (F.col("sold_date") < F.col("_cur_ts")).alias("_before"),
        *[F.col(f"target_{label}") for label, _, _ in HORIZONS],
        *[(micros <= F.col(f"target_{label}")).alias(f"_upto_{label}")
          for label, _, _ in HORIZONS])
    order = F.col("_order")
    before = F.when(F.col("_before"), order)
    aggs = [F.max_by("id", order).alias("id"), F.max_by("price", order).alias("price"),
            F.max("sold_date").alias("sold_date"),
            F.max_by("id", before).alias("prev_id"),
            F.max_by("price", before).alias("prev_price"),
            F.max(F.when(F.col("_before"), F.col("sold_date"))).alias("prev_sold_date")]
    for label, _, _ in HORIZONS:
        upto_flag = F.col(f"_upto_{label}")
        upto = F.when(upto_flag, order)
        aggs += [F.max(f"target_{label}").alias(f"target_{label}"),
                 F.max_by("id", upto).alias(f"id_{label}"),
                 F.max_by("price", upto).alias(f"price_{label}"),
                 F.max(F.when(upto_flag, F.col("sold_date"))).alias(f"sold_date_{label}")]
    return flagged.groupBy(*keys).agg(*aggs)


def graded_current_prices(sales: DataFrame, cards: DataFrame, sets: DataFrame) -> DataFrame:
    """``current_price`` of the graded change table alone: the newest priced sale per key of
    known cards, in one aggregation. Valuation needs nothing else of that table."""
    items = known_items(cards, "cardid", sets).select("cardid")
    current = latest_graded_sale(sales.join(items, "cardid", "left_semi"))
    return current.select(*GRADED_KEYS, F.col("price").alias("current_price"))


def graded_previous_sale(sales: DataFrame) -> DataFrame:
    """Per key, the newest priced sale strictly before its newest priced sale."""
    looked = graded_lookups(sales)
    return looked.select(*GRADED_KEYS, "prev_id", "prev_price", "prev_sold_date")


def graded_horizon_sales(sales: DataFrame) -> DataFrame:
    """Per key and horizon, the priced sale answering ``sold_date <= current - H``."""
    looked = graded_lookups(sales)
    rows = F.array(*[
        F.struct(F.lit(label).alias("horizon"),
                 F.timestamp_micros(micros_back(F.col("sold_date"), d, m)).alias("target"),
                 F.col(f"id_{label}").alias("id"), F.col(f"price_{label}").alias("price"),
                 F.col(f"sold_date_{label}").alias("sold_date"))
        for label, d, m in HORIZONS])
    return looked.select(*GRADED_KEYS, F.inline(rows))


def graded_price_changes(sales: DataFrame, cards: DataFrame, sets: DataFrame) -> DataFrame:
    """Graded change table: one row per (cardid, variant, grade) of known cards."""
    items = known_items(cards, "cardid", sets).select("cardid")
    known = sales.join(items, "cardid", "left_semi")
    looked = graded_lookups(known).withColumnsRenamed(
        {"prev_price": "previous_price",
         **{f"price_{label}": f"previous_price_{label}" for label, _, _ in HORIZONS}})
    return looked.select(*GRADED_KEYS, *change_columns(
        F.col("price"), utc_date(F.col("prev_sold_date")), utc_date(F.col("sold_date")), True))


def graded_price_trail(sales: DataFrame, rows_per_slice: int = skew.MIN_ROWS_PER_SPLIT) -> DataFrame:
    """Every priced graded sale next to the price before it and at each look-back horizon.

    The rules are those of the graded change table, applied to each sale instead of a key's latest
    one, so a card's movement can be followed over its whole past. Sales scraped again count.
    Keys with more than ``rows_per_slice`` sales are cut into days, which takes more shuffling.
    """
    priced = sales.where(F.col("price").isNotNull()).select("id", *GRADED_KEYS, "price", "sold_date")
    sold = F.col("sold_date")
    counts = priced.dropna(subset=list(GRADED_KEYS)).groupBy(*GRADED_KEYS).agg(F.count(F.lit(1)).alias("_rows"))
    popular = skew.hot_keys(counts, GRADED_KEYS, "_rows", rows_per_slice).select(*GRADED_KEYS)
    looked = last_values_back(priced.join(F.broadcast(popular), list(GRADED_KEYS), "left_anti"), GRADED_KEYS, "sold_date", "id", "price",
                              {f"previous_price_{label}": (d, m) for label, d, m in HORIZONS}, "previous_price")
    looked = looked.unionByName(last_values(
        priced.join(F.broadcast(popular), list(GRADED_KEYS), "left_semi"), GRADED_KEYS, F.unix_micros(sold), "id", "price",
        upto={f"previous_price_{label}": micros_back(sold, d, m) for label, d, m in HORIZONS},
        before={"previous_price": F.unix_micros(sold)}, rows_per_slice=rows_per_slice))
    found = [("previous_price", "percentage_change")] + [
        (f"previous_price_{label}", f"percentage_change_{label}") for label, _, _ in HORIZONS]
    return looked.select(*priced.columns, *[c for price, change in found for c in (
        F.col(price), percent_change(F.col("price"), F.col(price), True).alias(change))])


# --------------------------------------------------------------------------- jobs on tables

def latest_price_day_job(spark: SparkSession, root: str, table: str = "price_history") -> DataFrame:
    return latest_price_day(read_table(spark, root, table, ["updatedsource"]))


def latest_snapshot_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_snapshot_rows(read_table(spark, root, "price_history"),
                                read_table(spark, root, "cards"),
                                read_table(spark, root, "card_sets"))


def previous_day_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return previous_day_prices(read_table(spark, root, "price_history"))


def card_price_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return card_price_changes(read_table(spark, root, "price_history"),
                              read_table(spark, root, "cards"),
                              read_table(spark, root, "card_sets"))


def sealed_price_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return sealed_price_changes(read_table(spark, root, "sealed_history"),
                                read_table(spark, root, "sealed_products"),
                                read_table(spark, root, "card_sets"))


def card_price_horizon_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return card_price_horizon_bands(read_table(spark, root, "price_history"),
                                    read_table(spark, root, "cards"),
                                    read_table(spark, root, "card_sets"))


def latest_graded_sale_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_graded_sale(read_table(spark, root, "graded_sales"))


def graded_previous_sale_job(spark: SparkSession, root: str) -> DataFrame:
    return graded_previous_sale(read_table(spark, root, "graded_sales"))


def graded_horizon_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return graded_horizon_sales(read_table(spark, root, "graded_sales"))


def graded_price_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return graded_price_changes(read_table(spark, root, "graded_sales"),
                                read_table(spark, root, "cards"),
                                read_table(spark, root, "card_sets"))


def graded_price_trail_job(spark: SparkSession, root: str) -> DataFrame:
    return graded_price_trail(read_table(spark, root, "graded_sales"))
