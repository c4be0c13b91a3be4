"""Catalogue loads from landed files: paged card documents, per-set JSON arrays and the
hand-entered sheet. Each load projects documents to table rows and upserts or appends them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.text import set_of_card
from pricebook.operators.merge import one_per_key, upsert, upsert_columns, write_new_version
from pricebook.plans.assets import card_assets
from pricebook.plans.catalog import project_sets
from pricebook.sources import files
from pricebook.sources.schemas import CARDS

# The columns that describe a card at a glance; loaded tables hold all columns of ``CARDS``.
CARD_ROW_COLUMNS = ["cardid", "name", "supertype", "subtypes", "hp", "number", "artist",
                    "rarity", "setid"]
EMPTY_TO_NULL = ("hp", "artist", "rarity")


def _nullif_empty(c: str):
    return F.when(F.col(c) != "", F.col(c)).alias(c)


def project_cards(docs: DataFrame) -> DataFrame:
    """Card documents (with ``setid``) to whole card rows and when they landed; empty optional texts
    become NULL."""
    rows = docs.withColumnRenamed("id", "cardid")
    return rows.select(*[_nullif_empty(c) if c in EMPTY_TO_NULL else F.col(c)
                         for c in CARDS.fieldNames()], *files.LANDED)


def load_cards_from_pages(spark: SparkSession, pages_path: str, stored: DataFrame,
                          out_path: str) -> tuple[DataFrame, int]:
    """Upsert the cards of every readable page into ``stored``; returns (table, bad pages).

    The merged table has the columns of ``stored``, is written to ``out_path`` and read back from
    there. Of a card that landed twice, the later document counts.
    """
    docs, bad = files.read_paged_json(spark, pages_path)
    merged = upsert(stored, project_cards(docs), ["cardid"], files.LANDED)
    return write_new_version(spark, merged, out_path), bad.count()


def load_sets_from_pages(spark: SparkSession, pages_path: str, stored: DataFrame,
                         image_base: str, out_path: str) -> tuple[DataFrame, int]:
    """Upsert the sets of every readable page into ``stored``; returns (table, bad pages).

    Loaded columns replace the stored ones, NULLs included; columns the documents do not carry
    (the vendor group id, the slug) keep their stored values.
    """
    docs, bad = files.read_set_pages(spark, pages_path)
    merged = upsert_columns(stored, project_sets(docs, image_base, files.LANDED), ["setid"],
                            files.LANDED)
    return write_new_version(spark, merged, out_path), bad.count()


def embed_set(cards: DataFrame, sets: DataFrame) -> DataFrame:
    """``cards`` with the description of their set as ``set``; an unknown set gets a stand-in."""
    own = set_of_card(F.col("cardid"))
    known = one_per_key(sets.select("setid", "name", "series", "printedtotal", "total", "releaseddate"), ["setid"]) \
        .select(F.col("setid").alias("_set"), F.struct(
            F.col("setid").alias("id"), "name", "series", F.col("printedtotal").alias("printedTotal"),
            "total", F.col("releaseddate").alias("releaseDate")).alias("set"))
    unknown = F.struct(own.alias("id"), own.alias("name"), F.lit("Unknown").alias("series"),
                       F.lit(0).alias("printedTotal"), F.lit(0).alias("total"),
                       F.lit(None).cast("date").alias("releaseDate"))
    return cards.join(known, own == F.col("_set"), "left") \
        .select(*cards.columns, F.coalesce("set", unknown).alias("set"))


def load_cards_from_json_files(spark: SparkSession, path: str, stored: DataFrame,
                               sets: DataFrame, out_path: str,
                               asset_base: str = "assets") -> tuple[DataFrame, DataFrame, int]:
    """Load per-set JSON arrays of card documents: upsert by cardid, embed each card's set and
    list the loaded cards' image assets. Returns (card table, asset rows, unreadable files).

    A file's set is the one named by the id of the first card in its array (text before the
    first ``-``). Of a card that landed twice, the later document counts.
    """
    docs, bad = files.read_json_array(spark, path)
    with_set = docs.withColumn("setid", set_of_card(F.col("first_id")))
    assets = card_assets(with_set.withColumnRenamed("id", "cardid"), asset_base)
    merged = upsert(stored, project_cards(with_set), ["cardid"], files.LANDED)
    return write_new_version(spark, embed_set(merged, sets), out_path), assets, bad.count()


def split_entry_rows(sheet: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sheet rows to (card records, mappings, rejected rows with their reason).

    A card record needs a Card ID (one record per Card ID); a mapping needs a Card ID and an
    all-digit vendor product id.
    """
    has_card = F.coalesce(F.col("card_id") != "", F.lit(False))
    numeric_id = F.coalesce(F.col("tccgp_id").rlike(r"^[0-9]+$"), F.lit(False)) \
        & F.col("tccgp_id").try_cast("long").isNotNull()
    cards = sheet.where(has_card).groupBy("card_id").agg(
        F.min(F.struct("name", "card_number", "type", "hp", "rarity", "artist", "set_name",
                       "set_id", "image")).alias("c")) \
        .select(F.col("card_id").alias("cardid"), "c.name", F.col("c.card_number").alias("number"),
                F.col("c.type").alias("supertype"), "c.hp", "c.rarity", "c.artist",
                F.col("c.set_id").alias("setid"),
                F.struct(F.col("c.image").alias("small"), F.col("c.image").alias("large"))
                .alias("images"))
    mappings = sheet.where(has_card & numeric_id).select(
        F.col("card_id").alias("cardid"), F.col("tccgp_id").try_cast("long").alias("tcgp_id"),
        "tcgp_variant", "pf_variant")
    reason = F.when(~has_card, "missing card id").when(~numeric_id, "non-numeric product id")
    rejected = sheet.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return cards, mappings, rejected


def entry_summary(sheet: DataFrame) -> DataFrame:
    """One row: accepted and rejected counts of card records and mappings."""
    has_card = F.coalesce(F.col("card_id") != "", F.lit(False))
    numeric_id = F.coalesce(F.col("tccgp_id").rlike(r"^[0-9]+$"), F.lit(False)) \
        & F.col("tccgp_id").try_cast("long").isNotNull()
    return sheet.agg(
        F.count_distinct(F.when(has_card, F.col("card_id"))).cast("bigint").alias("accepted_cards"),
        F.count_if(~has_card).cast("bigint").alias("rejected_cards"),
        F.count_if(has_card & numeric_id).cast("bigint").alias("accepted_mappings"),
        F.count_if(~(has_card & numeric_id)).cast("bigint").alias("rejected_mappings"))


def load_entry_sheet(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Read the sheet, write accepted card records, mappings and rejected rows, and summarise."""
    sheet = files.read_entry_sheet(spark, path)
    cards, mappings, rejected = split_entry_rows(sheet)
    cards.write.mode("errorifexists").parquet(f"{out_dir}/cards")
    mappings.write.mode("errorifexists").parquet(f"{out_dir}/price_map")
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    return entry_summary(sheet)
