"""Fixed schemas of the stored tables and of the landed files the jobs read.

Money is DECIMAL(18,2); timestamps are instants (read and written in UTC); card numbers and HP
stay text.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

_PRICE_ENTRY = T.StructType([T.StructField("market", MONEY)])
PRICE_MAP_TYPE = T.MapType(T.StringType(), _PRICE_ENTRY)

CARD_SETS = T.StructType([
    T.StructField("setid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("printedtotal", T.IntegerType()),
    T.StructField("total", T.IntegerType()),
    T.StructField("legalities", T.MapType(T.StringType(), T.StringType())),
    T.StructField("ptcgocode", T.StringType()),
    T.StructField("releaseddate", T.DateType()),
    T.StructField("updatedat", T.TimestampType()),
    T.StructField("imgsymbol", T.StringType()),
    T.StructField("imglogo", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("slug", T.StringType()),
])

CARDS = T.StructType([
    T.StructField("cardid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("supertype", T.StringType()),
    T.StructField("subtypes", T.ArrayType(T.StringType())),
    T.StructField("hp", T.StringType()),
    T.StructField("types", T.ArrayType(T.StringType())),
    T.StructField("evolvesFrom", T.StringType()),
    T.StructField("rules", T.ArrayType(T.StringType())),
    T.StructField("abilities", T.ArrayType(T.StringType())),
    T.StructField("attacks", T.ArrayType(T.StringType())),
    T.StructField("weaknesses", T.ArrayType(T.StringType())),
    T.StructField("retreatCost", T.ArrayType(T.StringType())),
    T.StructField("convertedRetreatCost", T.IntegerType()),
    T.StructField("number", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("rarity", T.StringType()),
    T.StructField("flavorText", T.StringType()),
    T.StructField("regulationMark", T.StringType()),
    T.StructField("images", T.StructType([
        T.StructField("small", T.StringType()),
        T.StructField("large", T.StringType()),
    ])),
    T.StructField("tcgplayer", T.StructType([
        T.StructField("url", T.StringType()),
        T.StructField("updatedAt", T.StringType()),
        T.StructField("prices", PRICE_MAP_TYPE),
    ])),
    T.StructField("setid", T.StringType()),
])

SEALED_PRODUCTS = T.StructType([
    T.StructField("sealedid", T.StringType()),
    T.StructField("tcgp_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("setid", T.StringType()),
])

PRICE_MAP = T.StructType([
    T.StructField("cardid", T.StringType()),
    T.StructField("tcgp_id", T.LongType()),
    T.StructField("tcgp_variant", T.StringType()),
    T.StructField("pf_variant", T.StringType()),
])

PRICE_HISTORY = T.StructType([
    T.StructField("cardid", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("updatedsource", T.DateType()),
    T.StructField("updated", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

SEALED_HISTORY = T.StructType([
    T.StructField("sealedid", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("updatedsource", T.DateType()),
    T.StructField("updated", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

GRADED_SALES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("cardid", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("grade", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("sold_date", T.TimestampType()),
])

QUOTE = T.StructType([
    T.StructField("productId", T.LongType()),
    T.StructField("marketPrice", MONEY),
    T.StructField("subTypeName", T.StringType()),
])

VENDOR_QUOTES = T.StructType([
    T.StructField("setid", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("results", T.ArrayType(QUOTE)),
])

CARD_INVENTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("userid", T.StringType()),
    T.StructField("cardid", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("grade", T.StringType()),
])

CARD_TXNS = T.StructType([
    T.StructField("inventory_id", T.LongType()),
    T.StructField("transaction_type", T.IntegerType()),
    T.StructField("amount_usd", MONEY),
])

SEALED_INVENTORY = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("userid", T.StringType()),
    T.StructField("sealedid", T.StringType()),
    T.StructField("status", T.IntegerType()),
])

SEALED_TXNS = T.StructType([
    T.StructField("inventory_uuid", T.StringType()),
    T.StructField("transaction_type", T.IntegerType()),
    T.StructField("amount_usd", MONEY),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

# Landed exchange-rate response: {success, timestamp, date, base, rates{code: rate}}.
RATE_RESPONSE = T.StructType([
    T.StructField("success", T.BooleanType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("base", T.StringType()),
    T.StructField("rates", T.MapType(T.StringType(), T.DoubleType())),
])

TABLES = {
    "card_sets": CARD_SETS,
    "cards": CARDS,
    "sealed_products": SEALED_PRODUCTS,
    "price_map": PRICE_MAP,
    "price_history": PRICE_HISTORY,
    "sealed_history": SEALED_HISTORY,
    "graded_sales": GRADED_SALES,
    "vendor_quotes": VENDOR_QUOTES,
    "card_inventory": CARD_INVENTORY,
    "card_txns": CARD_TXNS,
    "sealed_inventory": SEALED_INVENTORY,
    "sealed_txns": SEALED_TXNS,
    "events": EVENTS,
    "pages": PAGES,
    "site_pages": PAGES,
}
