"""Landed files, page links, request statistics, size savings and publishing, on small
hand-built inputs."""

import json
import os
import tempfile
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from pricebook.plans import assets, audit, loads, weblog
from pricebook.streaming import fx


def _folder():
    return tempfile.mkdtemp(prefix="pricebook-files-")


def test_page_image_urls_order_distinct_hires_and_limit(spark):
    # Made-up pages for the test.
    links = [f"https://img.example.test/a{i}.png" for i in range(30)]
    html = ('<img src="https://img.example.test/x.jpg"> <a href=\'https://img.example.test/x.jpg\'>'
            '<img src="https://img.example.test/x_hires.webp">'
            '<img src="http://img.example.test/plain.png">'
            '<img src="https://img.example.test/UP.PNG">'
            '<img src="https://img.example.test/y.avif?v=1">' + " ".join(links))
    pages = spark.createDataFrame([(1, html), (2, "<p>no images</p>"), (3, None)],
                                  "page_id long, html string")
    got = [(r.page_id, r.pos, r.url) for r in
           weblog.page_image_urls(pages).orderBy("page_id", "pos").collect()]
    urls = [u for _, _, u in got]
    assert urls[:2] == ["https://img.example.test/x.jpg", "https://img.example.test/y.avif"]
    assert urls[2:] == links[:23]
    assert [p for _, p, _ in got] == list(range(1, 26))
    assert {pid for pid, _, _ in got} == {1}


def test_request_stats_round_halves_away_from_zero(spark):
    rows = [(1, "page", 1, 200 if i < 1 else 504 if i < 15 else 500, 10 + (i == 0))
            for i in range(16)]
    log = spark.createDataFrame([(i, k, a, s, ms) for i, (_, k, a, s, ms) in enumerate(rows)],
                                "request long, kind string, attempt int, http_status int, response_ms long")
    r = weblog.request_stats(weblog.final_attempt(log)).collect()[0]
    half_up = lambda n: float(Decimal(n * 100) / 16).__round__(6) and float(
        (Decimal(n * 100) / 16).quantize(Decimal("0.1"), ROUND_HALF_UP))
    assert (r.total, r.success, r.timeout_success, r.failed) == (16, 1, 14, 1)
    assert r.pct_success == half_up(1) == 6.3
    assert r.pct_timeout_success == half_up(14) == 87.5
    assert r.avg_ms == 10


def test_final_attempt_takes_the_retry(spark):
    log = spark.createDataFrame([(1, "page", 1, 504, 30), (1, "page", 2, 200, 12), (2, "page", 1, 500, 9)],
                                "request long, kind string, attempt int, http_status int, response_ms long")
    got = {r.request: (r.attempt, r.http_status) for r in weblog.final_attempt(log).collect()}
    assert got == {1: (2, 200), 2: (1, 500)}


def test_size_savings_rounds_halves_up(spark):
    df = spark.createDataFrame([("a", 200, 199), ("b", 200, 101), ("c", 0, 0), ("d", 1000, 1005)],
                               "target_key string, before_bytes long, after_bytes long")
    got = {r.target_key: r.saved_percent for r in assets.size_savings(df).collect()}
    assert got == {"a": 1, "b": 50, "c": None, "d": 0}


def test_publish_only_complete_audits(spark):
    old, new = (spark.createDataFrame([(v,)], "v string") for v in ("old", "new"))
    other = spark.newSession()

    def audited(status):
        return lambda written: written.select(F.lit("s1").alias("setid"), F.lit(status).alias("status"))

    assert audit.publish_if_complete(spark, old, audited("complete"), os.path.join(_folder(), "a"), "live_changes")
    assert not audit.publish_if_complete(spark, new, audited("failed"), os.path.join(_folder(), "b"), "live_changes")
    assert other.table("live_changes").collect()[0].v == "old"
    assert audit.publish_if_complete(spark, new, audited("complete"), os.path.join(_folder(), "c"), "live_changes")
    assert other.table("live_changes").collect()[0].v == "new"
    spark.sql("DROP VIEW live_changes")


def test_asset_manifest_adds_sprites_on_request(spark, sf0001):
    from pricebook.sources.tables import read_table
    args = [read_table(spark, sf0001, t) for t in ("card_sets", "cards", "sealed_products")]
    plain = assets.asset_manifest(*args)
    with_sprites = assets.asset_manifest(*args, sprite_ids=spark.range(883, 886),
                                         sprite_host="https://sprites.example.test/showdown")
    extra = with_sprites.where(F.col("kind") == "sprite").orderBy("owner").collect()
    assert with_sprites.count() == plain.count() + 3
    assert [(r.owner, r.source_url, r.target_key, r.preference) for r in extra][0] == (
        "883", "https://sprites.example.test/showdown/883.gif", "assets/sprites/883.gif", 1)
    fetched = spark.createDataFrame([(r.source_url, bytearray(b"gif")) for r in extra[:2]],
                                    "source_url string, content binary")
    stored = assets.mirror_assets(with_sprites.where(F.col("kind") == "sprite"), fetched)
    got = {r.owner: (r.status, r.content_type) for r in stored.collect()}
    assert got == {"883": ("stored", "image/gif"), "884": ("stored", "image/gif"),
                   "885": ("missing", "image/gif")}


def test_last_loaded_rate_wins_over_a_newer_one(spark):
    # Made-up rates: the response of the second load is older than that of the first.
    work = _folder()
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for name, stamp, rate in (("a", 1_700_200_000, 0.9), ("b", 1_700_000_000, 0.8)):
        with open(os.path.join(landing, f"{name}.json"), "w") as fh:
            json.dump({"success": True, "timestamp": stamp, "date": "2023-11-15", "base": "USD",
                       "rates": {"EUR": rate}}, fh)
        fx.run_fx_stream(spark, landing, os.path.join(work, "log"), os.path.join(work, "checkpoint"))
    assert [(r.currency, r.rate) for r in fx.current_rates(spark, os.path.join(work, "log")).collect()] == [("EUR", 0.8)]
