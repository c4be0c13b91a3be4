"""Vendor mappings whose absence makes card quotes drop out without a report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.dates import utc_date
from pricebook.functions.text import VARIANT_LABELS, variant_label
from pricebook.operators.merge import new_rows
from pricebook.plans import ingest
from pricebook.sources.tables import read_table

REPAIR_KEYS = ["setid", "cardid", "tcgp_id", "tcgp_variant"]


def quoted_code(label: Column) -> Column:
    """The variant code whose label a vendor means, whatever its case and blanks; NULL if unknown."""
    pairs = [F.lit(text) for code, known in VARIANT_LABELS.items() for text in (known.replace(" ", "").lower(), code)]
    return F.try_element_at(F.create_map(*pairs), F.lower(F.regexp_replace(label, r"\s", "")))


def mapping_repairs(responses: DataFrame, price_map: DataFrame, cards: DataFrame, history: DataFrame) -> DataFrame:
    """Per set, card, product and quoted variant, the mapping that would have matched the quotes.

    The product must be mapped to the card already, and the card must exist in the variant. ``quotes``
    counts the quotes that dropped out, ``lost_days`` the days on which they had a price that neither the
    stored history nor this ingest has.
    """
    mappings = ingest.set_mappings(price_map, cards)
    dropped = ingest.card_quote_outcomes(ingest.unpack_quote_responses(responses), mappings) \
        .where(F.col("outcome") == "unmapped_variant") \
        .groupBy("setid", F.col("productId").alias("tcgp_id"), F.col("subTypeName").alias("tcgp_variant"), utc_date(F.col("fetched_at")).alias("day")) \
        .agg(F.count(F.lit(1)).alias("quotes"), F.count("marketPrice").alias("priced")) \
        .withColumn("code", quoted_code(F.col("tcgp_variant"))).where(F.col("code").isNotNull())
    owned = price_map.groupBy("cardid").agg(F.collect_set("pf_variant").alias("stored"))
    exists = cards.select("cardid", F.map_keys("tcgplayer.prices").alias("codes")).join(owned, "cardid")
    label = variant_label(F.col("code"))
    by_label = F.array_contains("stored", label) & ~F.array_contains("stored", F.col("code"))
    meant = dropped.join(mappings.select("setid", "tcgp_id", "cardid").distinct(), ["setid", "tcgp_id"]).join(exists, "cardid") \
        .where(F.array_contains("codes", F.col("code"))) \
        .select(*REPAIR_KEYS, F.when(by_label, label).otherwise(F.col("code")).alias("pf_variant"), "day", "quotes", "priced")

    ingested = ingest.ingest_card_quotes(responses, price_map, cards, history)
    known = history.select("cardid", "variant", "updatedsource").unionByName(ingested.select("cardid", "variant", "updatedsource")) \
        .withColumnsRenamed({"variant": "pf_variant", "updatedsource": "day"})
    lost = meant.where("priced > 0").join(known, ["cardid", "pf_variant", "day"], "left_anti") \
        .groupBy(*REPAIR_KEYS).agg(F.count(F.lit(1)).alias("lost_days"))
    return meant.groupBy(*REPAIR_KEYS, "pf_variant").agg(F.sum("quotes").alias("quotes")).join(lost, REPAIR_KEYS, "left") \
        .select(*REPAIR_KEYS, "pf_variant", "quotes", F.coalesce("lost_days", F.lit(0)).alias("lost_days"))


def repaired_price_map(price_map: DataFrame, repairs: DataFrame) -> DataFrame:
    """The stored mappings and the proposed ones they lack; none is added twice."""
    proposed = repairs.select(*price_map.columns).distinct()
    return price_map.unionByName(new_rows(price_map, proposed, price_map.columns))


def mapping_repairs_job(spark: SparkSession, root: str) -> DataFrame:
    return mapping_repairs(*[read_table(spark, root, name) for name in ("vendor_quotes", "price_map", "cards", "price_history")])
