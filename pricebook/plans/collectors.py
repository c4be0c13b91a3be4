"""Questions collectors ask about what they own: how complete their sets are, and why a holding has
no value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.money import money, zero_if_null
from pricebook.functions.text import other_spelling
from pricebook.operators.lookups import known_items
from pricebook.operators.merge import write_new_version
from pricebook.plans import changes, portfolio
from pricebook.session import new_work_dir
from pricebook.sources.tables import read_table


# --------------------------------------------------------------------------- set completion

def priced_catalogue(cards: DataFrame, card_changes: DataFrame) -> DataFrame:
    """``cardid``, ``setid`` and ``price``, the lowest current price of the card's variants."""
    prices = card_changes.groupBy("cardid").agg(F.min("current_price").alias("price"))
    return cards.select("cardid", "setid").join(prices, "cardid", "left")


def set_completion_by_user(inventory: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per user and set of which the user owns a card: how many cards of the set are owned and
    missing, and what the missing ones cost.

    ``catalogue`` comes from ``priced_catalogue``. A card counts once however often it is held. The
    missing cards are never listed: their number and cost are the set's less the user's.
    """
    def totals(prefix: str):
        return [F.count(F.lit(1)).alias(f"{prefix}_cards"), F.count("price").alias(f"{prefix}_priced"),
                zero_if_null(money(F.sum("price"))).alias(f"{prefix}_cost")]

    held = inventory.where(F.col("userid").isNotNull() & portfolio.owned(F.col("status"))) \
        .select("userid", "cardid").distinct()
    owned = held.join(catalogue, "cardid").groupBy("userid", "setid").agg(*totals("owned"))
    both = owned.join(catalogue.groupBy("setid").agg(*totals("set")), "setid")
    missing = F.col("set_cards") - F.col("owned_cards")
    return both.select(
        "userid", "setid", "set_cards", "owned_cards", missing.alias("missing_cards"),
        (F.lit(100.0) * F.col("owned_cards") / F.col("set_cards")).alias("percent_complete"),
        money(F.col("set_cost") - F.col("owned_cost")).alias("missing_cost"),
        (missing - (F.col("set_priced") - F.col("owned_priced"))).alias("missing_unpriced"))


# --------------------------------------------------------------------------- holdings without a price

def _last_prices(history: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the newest day with a price (``old_day``) and the price first loaded for it."""
    priced = history.where(F.col("updatedsource").isNotNull() & F.col("price").isNotNull())
    return changes.first_loaded_per_day(priced, keys).groupBy(*keys).agg(
        F.max("updatedsource").alias("old_day"), F.max_by("price", "updatedsource").alias("old_price"))


def _explained(items: DataFrame, kind: str) -> DataFrame:
    """The reason, last day and last price of each item, from the columns of the look-ups."""
    respelled = F.col("known") & F.col("variant").isNotNull() & F.col("other_price").isNotNull()
    reason = F.when(~F.col("known"), "unknown_item") \
        .when(F.lit(kind == "card") & F.col("variant").isNull(), "no_variant") \
        .when(respelled, "other_spelling") \
        .when(F.col("old_day").isNotNull(), "outdated").otherwise("never_priced")
    return items.withColumn("reason", reason).select(
        F.lit(kind).alias("kind"), "item", "variant", "holdings", "reason",
        F.when(F.col("reason") == "other_spelling", F.col("other_day"))
        .when(F.col("reason") == "outdated", F.col("old_day")).alias("last_day"),
        F.when(F.col("reason") == "other_spelling", F.col("other_price"))
        .when(F.col("reason") == "outdated", F.col("old_price")).alias("last_price"))


def unvalued_cards(inventory: DataFrame, card_changes: DataFrame, graded_prices: DataFrame,
                   history: DataFrame, known: DataFrame, latest: dt.date | None) -> DataFrame:
    """Owned cards without any price, per card and variant, with the reason."""
    owned = inventory.where(portfolio.owned(F.col("status")))
    items = portfolio.card_values(owned, card_changes, graded_prices).where("price_source = 'none'") \
        .groupBy("cardid", "variant").agg(F.count(F.lit(1)).alias("holdings"))
    other = card_changes.where(F.col("current_price").isNotNull()).select(
        "cardid", other_spelling(F.col("variant")).alias("variant"),
        F.col("current_price").alias("other_price"), F.lit(latest).cast("date").alias("other_day"))
    found = items.join(known.select("cardid", F.lit(True).alias("_known")), "cardid", "left") \
        .join(other, ["cardid", "variant"], "left") \
        .join(_last_prices(history, ["cardid", "variant"]), ["cardid", "variant"], "left")
    return _explained(found.select(F.col("cardid").alias("item"), "variant", "holdings",
                                   F.col("_known").isNotNull().alias("known"), "other_price",
                                   "other_day", "old_day", "old_price"), "card")


def unvalued_sealed(inventory: DataFrame, sealed_changes: DataFrame, history: DataFrame,
                    known: DataFrame) -> DataFrame:
    """Owned sealed products without any price, per product, with the reason."""
    owned = inventory.where(portfolio.owned(F.col("status")))
    items = portfolio.sealed_values(owned, sealed_changes).where("price_source = 'none'") \
        .groupBy("sealedid").agg(F.count(F.lit(1)).alias("holdings"))
    found = items.join(known.select("sealedid", F.lit(True).alias("_known")), "sealedid", "left") \
        .join(_last_prices(history, ["sealedid"]), "sealedid", "left")
    return _explained(found.select(
        F.col("sealedid").alias("item"), F.lit(None).cast("string").alias("variant"), "holdings",
        F.col("_known").isNotNull().alias("known"), F.lit(None).cast("decimal(18,2)").alias("other_price"),
        F.lit(None).cast("date").alias("other_day"), "old_day", "old_price"), "sealed")


# --------------------------------------------------------------------------- jobs on tables

def set_completion_by_user_job(spark: SparkSession, root: str) -> DataFrame:
    """Set completion of all users under ``root``.

    The priced catalogue is written first, since two steps read it. As a plain table it can also be
    broadcast by its size, or else have popular cards split among tasks."""
    catalogue = priced_catalogue(read_table(spark, root, "cards"), changes.card_price_changes_job(spark, root))
    stored = write_new_version(spark, catalogue, new_work_dir(spark, "priced-catalogue"))
    return set_completion_by_user(read_table(spark, root, "card_inventory"), stored)


def unvalued_holdings_job(spark: SparkSession, root: str) -> DataFrame:
    """What the users under ``root`` own but the portfolio values at 0, with the reason."""
    sets, cards = read_table(spark, root, "card_sets"), read_table(spark, root, "cards")
    products = read_table(spark, root, "sealed_products")
    history, sealed_history = read_table(spark, root, "price_history"), read_table(spark, root, "sealed_history")
    latest = changes.latest_source_day(history)
    return unvalued_cards(
        read_table(spark, root, "card_inventory"), changes.card_price_changes(history, cards, sets, latest),
        changes.graded_current_prices(read_table(spark, root, "graded_sales"), cards, sets),
        history, known_items(cards, "cardid", sets), latest).unionByName(unvalued_sealed(
            read_table(spark, root, "sealed_inventory"),
            changes.sealed_price_changes(sealed_history, products, sets), sealed_history,
            known_items(products, "sealedid", sets)))
