"""Image assets: what to mirror, which fetched candidate to keep, storing fetched files and the
bytes saved by conversion.

Fetching and converting images are outside Spark; these jobs plan the work as a table and
store what was fetched as a binary table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators.ranking import first_wins
from pricebook.sources.tables import read_table

DEFAULT_IMAGE_HOST = "https://product-images.example.test"
SEALED_FORMATS = (("png", 1), ("jpg", 2))
CONTENT_TYPES = {"webp": "image/webp", "png": "image/png", "jpg": "image/jpeg",
                 "jpeg": "image/jpeg", "avif": "image/avif", "gif": "image/gif"}


def _row(kind: str, owner: Column, source: Column, target: Column, preference: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), owner.alias("owner"), source.alias("source_url"),
                    target.alias("target_key"), preference.cast("int").alias("preference"))


def asset_manifest(sets: DataFrame, cards: DataFrame, sealed: DataFrame, base: str = "assets",
                   image_host: str = DEFAULT_IMAGE_HOST, sprite_ids: DataFrame | None = None,
                   sprite_host: str | None = None) -> DataFrame:
    """``(source_url, target_key)`` rows: symbol and logo per set, two images per card and a
    png and a jpg candidate per sealed product with a vendor id (preference 1 and 2).

    With ``sprite_ids`` (a frame with an ``id`` column, such as ``spark.range(883, 921)``),
    each id adds ``<sprite_host>/<id>.gif`` stored as ``<base>/sprites/<id>.gif``.
    """
    one = F.lit(1)
    set_dir = F.concat(F.lit(f"{base}/sets/"), F.col("setid"))
    set_rows = sets.select(F.inline(F.array(
        _row("set", F.col("setid"), F.col("imgsymbol"), F.concat(set_dir, F.lit("/symbol.png")), one),
        _row("set", F.col("setid"), F.col("imglogo"), F.concat(set_dir, F.lit("/logo.png")), one))))
    card_rows = card_assets(cards, base)
    target = F.concat(F.lit(f"{base}/sealed/"), F.col("sealedid"), F.lit(".webp"))
    sealed_rows = sealed.where(F.col("tcgp_id").isNotNull()).select(F.inline(F.array(*[
        _row("sealed", F.col("sealedid"),
             F.concat(F.lit(f"{image_host}/"), F.col("tcgp_id").cast("string"), F.lit(f".{fmt}")),
             target, F.lit(pref))
        for fmt, pref in SEALED_FORMATS])))
    manifest = set_rows.unionByName(card_rows).unionByName(sealed_rows)
    if sprite_ids is not None:
        if not sprite_host:
            raise ValueError("sprite_host is needed with sprite_ids")
        sid = F.col("id").cast("string")
        sprite_rows = sprite_ids.select(F.inline(F.array(_row(
            "sprite", sid, F.concat(F.lit(sprite_host.rstrip("/") + "/"), sid, F.lit(".gif")),
            F.concat(F.lit(f"{base}/sprites/"), sid, F.lit(".gif")), one))))
        manifest = manifest.unionByName(sprite_rows)
    return manifest


def card_assets(cards: DataFrame, base: str = "assets") -> DataFrame:
    """Two rows per card with both image links: the small image as
    ``<base>/cards/<setid>/<number>.webp`` and the large one as ``..._hires.webp``."""
    one = F.lit(1)
    card_dir = F.concat(F.lit(f"{base}/cards/"), F.col("setid"), F.lit("/"), F.col("number"))
    return cards.where(F.col("images.small").isNotNull() & F.col("images.large").isNotNull()) \
        .select(F.inline(F.array(
            _row("card", F.col("cardid"), F.col("images.small"), F.concat(card_dir, F.lit(".webp")), one),
            _row("card", F.col("cardid"), F.col("images.large"),
                 F.concat(card_dir, F.lit("_hires.webp")), one))))


def content_type(key: Column) -> Column:
    ext = F.lower(F.regexp_extract(key, r"\.([A-Za-z0-9]+)$", 1))
    pairs = []
    for k, v in CONTENT_TYPES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), ext), F.lit("application/octet-stream"))


def preferred_format(candidates: DataFrame) -> DataFrame:
    """Per target, the available (HTTP 200) candidate with the best preference; none, no row."""
    ok = candidates.where(F.col("status") == 200)
    return first_wins(ok, ["target_key"], [F.col("preference"), F.col("source_url")])


def mirror_assets(manifest: DataFrame, fetched: DataFrame) -> DataFrame:
    """Store each fetched file under its target key with its content type.

    ``fetched`` holds ``(source_url, content)``. Every manifest row gives one row: ``stored``
    with the bytes, or ``missing`` with an error text and no bytes.
    """
    files = fetched.select(F.col("source_url").alias("_src"), "content")
    joined = manifest.join(files, F.col("source_url") == F.col("_src"), "left")
    found = F.col("_src").isNotNull()
    return joined.select(
        "kind", "owner", "source_url", "target_key", "preference",
        content_type(F.col("target_key")).alias("content_type"),
        F.when(found, F.col("content")).alias("content"),
        F.when(found, F.length("content")).alias("size"),
        F.when(found, F.lit("stored")).otherwise(F.lit("missing")).alias("status"),
        F.when(~found, F.concat(F.lit("not fetched: "), F.col("source_url"))).alias("error"))


def size_savings(conversions: DataFrame, before: str = "before_bytes",
                 after: str = "after_bytes") -> DataFrame:
    """Whole percent of bytes saved, halves rounded up: ``floor((b - a) / b * 100 + 0.5)``.

    Computed in integers as ``floor((200 (b - a) + b) / (2 b))``; NULL when ``b`` is 0.
    """
    b = F.col(before).cast("long")
    a = F.col(after).cast("long")
    num = (b - a) * 200 + b
    den = b * 2
    floor_div = ((num - F.pmod(num, den)) / den).cast("long")
    return conversions.withColumn("saved_percent", F.when(b != 0, floor_div).cast("int"))


def asset_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return asset_manifest(read_table(spark, root, "card_sets"), read_table(spark, root, "cards"),
                          read_table(spark, root, "sealed_products"))
