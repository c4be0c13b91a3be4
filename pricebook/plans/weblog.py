"""Site request logs and pages: image links per page, final attempts and request statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.plans.assets import asset_manifest_job
from pricebook.sources.tables import read_table

# An https link to an image: no blank, quote, apostrophe or angle bracket inside, and one of
# the image extensions (lower case) at the end.
IMAGE_URL_PATTERN = r"https://[^ \"'<>]*\.(?:png|jpg|jpeg|webp|avif)"
MAX_IMAGES_PER_PAGE = 25

# On the site's own pages a link also ends at any white space.
SITE_IMAGE_PATTERN = r"https://[^\s\"'<>]*\.(?:png|jpg|jpeg|webp|avif)"
IMAGE_ENDINGS = r"(?:\.(?:png|jpg|jpeg|webp|avif))+$"


def page_image_urls(pages: DataFrame, k: int = MAX_IMAGES_PER_PAGE) -> DataFrame:
    """Per page, the first ``k`` distinct image links in page order, skipping ``_hires`` copies."""
    found = F.regexp_extract_all(F.col("html"), F.lit(IMAGE_URL_PATTERN), 0)
    kept = F.slice(F.filter(F.array_distinct(found), lambda u: ~u.contains("_hires")), 1, k)
    return pages.select("page_id", F.posexplode(kept).alias("pos", "url")) \
        .select("page_id", (F.col("pos") + 1).cast("int").alias("pos"), "url")


def site_image_usage(pages: DataFrame, manifest: DataFrame, base: str = "assets") -> DataFrame:
    """Every image the site's current pages show: the pages with it and the mirrored asset it is.

    A url's current version is its last successful fetch (highest ``page_id`` with html). Links are
    extracted before versions are compared, so page texts aren't shuffled. Image and asset are the
    same where their paths agree without the format endings; of several assets the first counts.
    """
    links = F.filter(F.array_distinct(F.regexp_extract_all("html", F.lit(SITE_IMAGE_PATTERN), 0)), lambda u: ~u.contains("_hires"))
    current = pages.where(F.col("html").isNotNull()).select("url", "page_id", links.alias("links")) \
        .groupBy("url").agg(F.max_by("links", "page_id").alias("links"))
    shown = current.select("url", F.explode("links").alias("image_url")).groupBy("image_url").agg(
        F.array_sort(F.collect_list("url")).alias("pages"))
    path = F.regexp_replace(F.regexp_extract("image_url", "^https://[^/]+/(.*)$", 1), IMAGE_ENDINGS, "")
    key = F.regexp_replace(F.regexp_replace("target_key", f"^{base}/", ""), IMAGE_ENDINGS, "")
    assets = manifest.groupBy(key.alias("path")).agg(F.min(F.struct("kind", "owner")).alias("asset"))
    return shown.withColumn("path", path).join(assets, "path", "left").select("image_url", "pages", "asset.kind", "asset.owner")


def final_attempt(log: DataFrame, keys: Sequence[str] = ("request", "kind"),
                  attempt: str = "attempt") -> DataFrame:
    """Each request's last attempt, so a retry replaces a failed first result."""
    others = [c for c in log.columns if c not in (*keys, attempt)]
    return log.groupBy(*keys).agg(F.max(attempt).alias(attempt),
                                  *[F.max_by(c, attempt).alias(c) for c in others])


def _rounded_percent(count, total):
    exact = (count.cast("decimal(20,0)") * F.lit(100)) / total.cast("decimal(20,0)")
    return F.round(exact, 1).cast("double")


def request_stats(attempts: DataFrame, kind: str = "kind") -> DataFrame:
    """Per kind: totals, outcome counts, percentages (one decimal, halves away from zero) and
    mean latency (whole ms, halves away from zero; 0 without rows).

    HTTP 200 is a success; HTTP 504 is a timeout that still warmed the cache.
    """
    status = F.col("http_status")
    counts = attempts.groupBy(kind).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(status == 200).alias("success"),
        F.count_if(status == 504).alias("timeout_success"),
        F.sum("response_ms").alias("_ms"), F.count("response_ms").alias("_n"))
    total = F.col("total")
    failed = total - F.col("success") - F.col("timeout_success")
    mean = F.round(F.col("_ms").cast("decimal(38,0)") / F.col("_n").cast("decimal(38,0)"), 0)
    return counts.select(
        F.col(kind).alias("kind"), total.cast("bigint").alias("total"),
        F.col("success").cast("bigint"), F.col("timeout_success").cast("bigint"),
        failed.cast("bigint").alias("failed"),
        _rounded_percent(F.col("success"), total).alias("pct_success"),
        _rounded_percent(F.col("timeout_success"), total).alias("pct_timeout_success"),
        _rounded_percent(failed, total).alias("pct_failed"),
        F.coalesce(mean.cast("bigint"), F.lit(0).cast("bigint")).alias("avg_ms"))


def page_image_urls_job(spark: SparkSession, root: str) -> DataFrame:
    return page_image_urls(read_table(spark, root, "pages"))


def site_image_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return site_image_usage(read_table(spark, root, "site_pages"), asset_manifest_job(spark, root))
