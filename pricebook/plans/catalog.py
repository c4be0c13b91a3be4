"""Catalogue work: variants and prices from the vendor block, set descriptions, product
selection, processing order, search tokens and vendor mappings.

Everything is column work on the nested card documents (struct, array and map columns) plus
ordinary joins; no per-row Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.functions.dates import parse_slash_date
from pricebook.functions.text import redirect_product_id, set_of_card, variant_label, webp_path
from pricebook.operators import skew
from pricebook.operators.lookups import filter_scope
from pricebook.operators.merge import new_rows, upsert, upsert_columns, write_new_version
from pricebook.operators.ranking import rank_within
from pricebook.session import new_work_dir
from pricebook.sources.tables import read_table

# Product-type words that mark a sealed product worth pricing (matched as lower-case substrings).
DEFAULT_KEYWORDS = ("pack", "box", "case", "bundle", "blister", "elite trainer", "build",
                    "battle", "booster", "collection", "stadium", "display", "code card",
                    "sleeved")

ATTACK = T.StructType([T.StructField("name", T.StringType()),
                       T.StructField("damage", T.StringType()),
                       T.StructField("text", T.StringType())])


# --------------------------------------------------------------------------- vendor block

def card_variant_list(cards: DataFrame) -> DataFrame:
    """One row per card and price-map key; no map gives ``unknown``, an empty map no row."""
    keys = F.coalesce(F.map_keys("tcgplayer.prices"), F.array(F.lit("unknown")))
    return cards.select("cardid", F.explode(keys).alias("variant"))


def variant_market_prices(cards: DataFrame) -> DataFrame:
    """One row per card and price-map entry: the market price (NULL kept) and source day."""
    return cards.select("cardid", F.explode("tcgplayer.prices").alias("variant", "p"),
                        parse_slash_date(F.col("tcgplayer.updatedAt")).alias("updatedsource")) \
        .select("cardid", "variant", F.col("p.market").alias("price"), "updatedsource")


def raw_price_snapshot(cards: DataFrame) -> DataFrame:
    """One row per card with its whole price map and source day (NULL without a vendor block)."""
    return cards.select("cardid", F.lit("tcgplayer").alias("source"),
                        F.col("tcgplayer.prices").alias("prices"),
                        parse_slash_date(F.col("tcgplayer.updatedAt")).alias("updatedsource"))


def enrich_cards_with_set(cards: DataFrame, sets: DataFrame) -> DataFrame:
    """Each card with its set's description; an unknown set gets a stand-in."""
    s = sets.select(F.col("setid").alias("_sid"), "name", "series", "printedtotal", "total",
                    "releaseddate", F.lit(True).alias("_found"))
    joined = cards.select("cardid", set_of_card(F.col("cardid")).alias("set_id")) \
        .join(s, F.col("set_id") == F.col("_sid"), "left")
    found = F.col("_found").isNotNull()
    return joined.select(
        "cardid", "set_id",
        F.when(found, F.col("name")).otherwise(F.col("set_id")).alias("set_name"),
        F.when(found, F.col("series")).otherwise(F.lit("Unknown")).alias("set_series"),
        F.when(found, F.col("printedtotal")).otherwise(F.lit(0)).alias("set_printedtotal"),
        F.when(found, F.col("total")).otherwise(F.lit(0)).alias("set_total"),
        F.when(found, F.col("releaseddate")).alias("set_releaseddate"))


# --------------------------------------------------------------------------- sealed selection

def keyword_filter(products: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                   columns: Sequence[str] = ("name",)) -> DataFrame:
    """Products whose lower-cased text in ``columns`` contains any keyword (NULL reads as empty)."""
    cond = F.lit(False)
    for c in columns:
        text = F.lower(F.coalesce(F.col(c), F.lit("")))
        for k in keywords:
            cond = cond | text.contains(k.lower())
    return products.where(cond)


def product_id_lists(selected: DataFrame) -> DataFrame:
    """Per set, the ascending distinct product ids and the JSON request body for them."""
    rows = selected.where(F.col("setid").isNotNull() & F.col("tcgp_id").isNotNull())
    grouped = rows.groupBy("setid").agg(F.sort_array(F.collect_set("tcgp_id")).alias("product_ids"))
    body = F.to_json(F.struct(F.col("setid"), F.col("product_ids").alias("productIds")))
    return grouped.select("setid", "product_ids", body.alias("body"))


# --------------------------------------------------------------------------- processing order

def ordered_set_catalogue(sets: DataFrame) -> DataFrame:
    """Sets newest first (NULL dates first), then id descending, then setid, with a rank."""
    ranked = rank_within(sets.select("setid", "releaseddate", "id"), [],
                         [F.col("releaseddate").desc_nulls_first(), F.col("id").desc_nulls_first(),
                          F.col("setid").asc_nulls_first()], "rank")
    return ranked.select("setid", "releaseddate", F.col("rank").cast("int"))


def catalogue_page_plan(sets: DataFrame, size: int = 250) -> DataFrame:
    """One row per set and page needed at ``size`` cards per page; unknown totals get one page."""
    total = F.col("total")
    pages = F.when(total.isNull(), F.array(F.lit(1))) \
        .when(total > 0, F.sequence(F.lit(1), F.ceil(total / F.lit(size)).cast("int"))) \
        .otherwise(F.array().cast("array<int>"))
    return sets.select("setid", F.explode(pages).alias("page")) \
        .select("setid", F.col("page").cast("int"))


# --------------------------------------------------------------------------- search tokens

def _present_text(c: Column) -> Column:
    return F.when(c.isNotNull() & (c != ""), F.array(c)).otherwise(F.array().cast("array<string>"))


def _present_array(c: Column) -> Column:
    return F.coalesce(c, F.array().cast("array<string>"))


def _parsed_fields(c: Column, fields: Sequence[str]) -> Column:
    parsed = F.transform(_present_array(c), lambda e: F.from_json(e, ATTACK))
    return F.flatten(F.transform(parsed, lambda a: F.array(
        *[F.coalesce(a[f], F.lit("")) for f in fields])))


def search_tokens(cards: DataFrame) -> DataFrame:
    """Per card, the long token array of its text fields and the short one of name and number."""
    vector = F.concat(
        _present_text(F.col("name")), _present_array(F.col("subtypes")),
        _present_array(F.col("rules")),
        _parsed_fields(F.col("attacks"), ["name", "damage", "text"]),
        _parsed_fields(F.col("abilities"), ["name", "text"]),
        _present_text(F.col("hp")), _present_text(F.col("number")),
        _present_text(F.col("artist")))
    return cards.select("cardid", vector.alias("vector"),
                        F.array(F.col("name"), F.col("number")).alias("vector_short"))


def refresh_search_tokens(stored: DataFrame, cards: DataFrame) -> DataFrame:
    """The token table after loading ``cards``: each loaded card's row replaces its stored one;
    cards not loaded keep theirs."""
    return upsert(stored.select("cardid", "vector", "vector_short"), search_tokens(cards),
                  ["cardid"])


def tfidf_terms(tokens: DataFrame, documents: int | None = None,
                rows_per_split: int = skew.MIN_ROWS_PER_SPLIT) -> DataFrame:
    """Per card and distinct term: ``tf * ln((N + 1) / (df + 1))`` over the long arrays.

    A term on more than ``rows_per_split`` cards meets its count in several tasks."""
    if documents is None:
        documents = tokens.select("cardid").distinct().count()
    tf = tokens.select("cardid", F.explode("vector").alias("term")) \
        .groupBy("cardid", "term").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    hot = skew.hot_keys(df, ["term"], "df", rows_per_split)
    counted = skew.spread_rows(tf, hot, ["term"], F.col("cardid")).join(
        skew.repeat_per_split(df, hot, ["term"], "df", rows_per_split), ["term", skew.SPLIT])
    n = F.lit(float(documents))
    return counted.select(
        "cardid", "term", "tf", "df",
        (F.col("tf") * F.log((n + 1) / (F.col("df") + 1))).alias("weight"))


# --------------------------------------------------------------------------- valuation

def latest_map_valuation(holdings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per user, active holdings valued from each card's latest raw price map; missing is 0."""
    # A snapshot without a date counts as the oldest.
    dated = F.struct(F.col("updatedsource").isNotNull().alias("known"), "updatedsource")
    latest = snapshots.groupBy("cardid").agg(F.max_by("prices", dated).alias("prices"))
    active = holdings.where(F.col("userid").isNotNull()
                            & (F.col("status").isNull() | (F.col("status") < 100)))
    valued = active.join(latest, "cardid", "left").select(
        "userid", F.coalesce(F.try_element_at("prices", F.col("variant"))["market"],
                             F.lit(0).cast("decimal(18,2)")).alias("value"))
    return valued.groupBy("userid").agg(F.count(F.lit(1)).alias("holdings"),
                                        F.sum("value").cast("decimal(18,2)").alias("value"))


# --------------------------------------------------------------------------- vendor mappings

def _with_redirect_ids(cards: DataFrame, redirects: DataFrame) -> DataFrame:
    r = redirects.select(F.col("url").alias("_url"),
                         redirect_product_id(F.col("location"), F.col("body_url")).alias("tcgp_id"))
    return cards.join(r, F.col("tcgplayer.url") == F.col("_url"), "left")


def bootstrap_price_map(cards: DataFrame, redirects: DataFrame) -> DataFrame:
    """One mapping per card variant from the vendor link's product id and the price-map keys.

    No link or no product id gives one ``normal`` row with a NULL id; no prices give one
    ``normal`` row with the id.
    """
    joined = _with_redirect_ids(cards, redirects)
    keys = F.map_keys("tcgplayer.prices")
    variants = F.when(F.col("tcgp_id").isNull(), F.array(F.lit("normal"))) \
        .when(F.coalesce(F.size(keys), F.lit(0)) > 0, keys) \
        .otherwise(F.array(F.lit("normal")))
    rows = joined.select("cardid", "tcgp_id", F.explode(variants).alias("pf_variant"))
    return rows.select("cardid", "tcgp_id", variant_label(F.col("pf_variant")).alias("tcgp_variant"),
                       "pf_variant")


def crosswalk_product_ids(cards: DataFrame, redirects: DataFrame) -> DataFrame:
    """Card to vendor product id from the redirect of its vendor link; no link gives no row."""
    with_link = cards.where(F.col("tcgplayer.url").isNotNull())
    return _with_redirect_ids(with_link, redirects).select("cardid", "tcgp_id")


def absent_mappings(mappings: DataFrame, price_map: DataFrame) -> DataFrame:
    """Mappings not yet stored, compared on all four columns with NULLs equal."""
    return new_rows(price_map, mappings, ["cardid", "tcgp_id", "tcgp_variant", "pf_variant"])


# --------------------------------------------------------------------------- set table

def project_sets(docs: DataFrame, image_base: str, keep: Sequence[str] = ()) -> DataFrame:
    """Set documents to set rows; the symbol and logo links are ``<image_base>/<id>/symbol.png``
    and ``.../logo.png``, and the document's own image links are left to the asset jobs. The
    update time is UTC text, read as such whatever the session time zone. Columns of ``docs``
    named in ``keep`` pass through."""
    folder = F.concat(F.lit(image_base.rstrip("/") + "/"), F.col("id"))
    return docs.select(
        F.col("id").alias("setid"), "name", "series",
        F.col("printedTotal").alias("printedtotal"), "total", "legalities",
        F.col("ptcgoCode").alias("ptcgocode"),
        parse_slash_date(F.col("releaseDate")).alias("releaseddate"),
        F.try_to_timestamp(F.concat(F.col("updatedAt"), F.lit(" +00:00")),
                           F.lit("yyyy/MM/dd HH:mm:ss XXX")).alias("updatedat"),
        F.concat(folder, F.lit("/symbol.png")).alias("imgsymbol"),
        F.concat(folder, F.lit("/logo.png")).alias("imglogo"), *keep)


SET_COLUMNS = ["setid", "name", "series", "printedtotal", "total", "ptcgocode", "releaseddate",
               "slug"]


def set_catalogue_upsert(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The whole set table after loading ``batch``: its columns replace the stored ones, NULLs
    included, and columns it doesn't carry keep their values."""
    return upsert_columns(stored, batch, ["setid"])


# --------------------------------------------------------------------------- image paths

def _stored_images(folder: str = "") -> tuple[Column, Column]:
    """Where a card's small and large image are stored below ``folder``."""
    start = F.concat(F.lit(folder), F.col("setid"), F.lit("/"), F.col("number"))
    return F.concat(start, F.lit(".png")), F.concat(start, F.lit("_hires.png"))


def card_image_paths(cards: DataFrame) -> DataFrame:
    """Stored image paths per card: ``setid/number.png``, the ``_hires`` one, and webp forms."""
    small, large = _stored_images()
    return cards.select("cardid", small.alias("small_path"), large.alias("large_path"),
                        webp_path(small).alias("small_webp"), webp_path(large).alias("large_webp"))


# --------------------------------------------------------------------------- whole card records

IMAGE_BASE = "https://images.example.test"
RECORD_COLUMNS = ["cardid", "name", "supertype", "subtypes", "hp", "types", "evolvesFrom", "rules",
                  "abilities", "attacks", "weaknesses", "retreatCost", "convertedRetreatCost", "set",
                  "number", "artist", "rarity", "flavorText", "regulationMark", "images", "tcgplayer",
                  "setid"]


def full_card_records(cards: DataFrame, sets: DataFrame, base: str = IMAGE_BASE) -> DataFrame:
    """Each card with every field of its document, its set's description as ``set`` and links to the
    stored images under ``base``. Empty ``hp``, ``artist`` and ``rarity`` become NULL; a set missing
    from ``sets`` gets a stand-in."""
    no_formats = F.create_map().cast("map<string,string>")

    def described(name, series, printed, total, formats, released, updated, symbol, logo) -> Column:
        return F.struct(
            F.col("setid").alias("id"), name.alias("name"), series.alias("series"),
            printed.alias("printedTotal"), total.alias("total"), formats.alias("legalities"),
            released.alias("releaseDate"), updated.alias("updatedAt"),
            F.struct(symbol.alias("symbol"), logo.alias("logo")).alias("images"))

    known = sets.select("setid", described(
        F.col("name"), F.col("series"), F.col("printedtotal"), F.col("total"),
        F.coalesce("legalities", no_formats), F.col("releaseddate"), F.col("updatedat"),
        F.col("imgsymbol"), F.col("imglogo")).alias("_known"))
    unknown = described(F.col("setid"), F.lit("Unknown"), F.lit(0), F.lit(0), no_formats,
                        F.lit(None).cast("date"), F.lit(None).cast("timestamp"), F.lit(""), F.lit(""))
    small, large = _stored_images(base.rstrip("/") + "/")
    images = F.struct(small.alias("small"), large.alias("large"), webp_path(small).alias("small_webp"),
                      webp_path(large).alias("large_webp"))
    filled = {c: F.when(F.col(c) != "", F.col(c)) for c in ("hp", "artist", "rarity")}
    return cards.join(known, "setid", "left").withColumns(filled) \
        .withColumn("set", F.coalesce("_known", unknown)).withColumn("images", images) \
        .select(*RECORD_COLUMNS)


def store_card_records(records: DataFrame, out_path: str, stored: DataFrame | None = None) -> DataFrame:
    """Write the record table after loading ``records`` to ``out_path`` and read it back: a loaded
    card replaces every column of its ``stored`` record, NULLs included."""
    merged = records if stored is None else upsert(stored, records, ["cardid"])
    return write_new_version(records.sparkSession, merged, out_path)


# --------------------------------------------------------------------------- jobs on tables

def card_variant_list_job(spark: SparkSession, root: str) -> DataFrame:
    return card_variant_list(read_table(spark, root, "cards"))


def variant_market_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return variant_market_prices(read_table(spark, root, "cards"))


def raw_price_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return raw_price_snapshot(read_table(spark, root, "cards"))


def enrich_cards_with_set_job(spark: SparkSession, root: str) -> DataFrame:
    return enrich_cards_with_set(read_table(spark, root, "cards"),
                                 read_table(spark, root, "card_sets"))


def keyword_product_filter_job(spark: SparkSession, root: str) -> DataFrame:
    return keyword_filter(read_table(spark, root, "sealed_products"))


def product_id_lists_job(spark: SparkSession, root: str) -> DataFrame:
    return product_id_lists(keyword_filter(read_table(spark, root, "sealed_products")))


def ordered_set_catalogue_job(spark: SparkSession, root: str) -> DataFrame:
    return ordered_set_catalogue(read_table(spark, root, "card_sets"))


def catalogue_page_plan_job(spark: SparkSession, root: str,
                            only_sets: Sequence[str] = ()) -> DataFrame:
    return catalogue_page_plan(filter_scope(read_table(spark, root, "card_sets"), only_sets))


def search_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    return search_tokens(read_table(spark, root, "cards"))


def tfidf_terms_job(spark: SparkSession, root: str) -> DataFrame:
    cards = read_table(spark, root, "cards")
    return tfidf_terms(search_tokens(cards), cards.count())


def latest_map_valuation_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_map_valuation(read_table(spark, root, "card_inventory"),
                                raw_price_snapshot(read_table(spark, root, "cards")))


def card_image_paths_job(spark: SparkSession, root: str) -> DataFrame:
    return card_image_paths(read_table(spark, root, "cards"))


def full_card_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the whole record of every card under ``root``."""
    records = full_card_records(read_table(spark, root, "cards"), read_table(spark, root, "card_sets"))
    return store_card_records(records, new_work_dir(spark, "card-records"))
