"""The nightly refresh: rates, card quotes with their report, set totals, sealed quotes,
catalogue prices, the three change tables and the portfolio snapshot, in that order.

Inputs are read from an input root that is never written. Everything the run produces goes to
a warehouse folder: appended history rows under ``<table>_appended/``, published change tables
under ``<table>/v=<run>``. A change table is republished only when its audit is complete;
otherwise later steps read the last published version, and the summary says so. A failing step
does not stop later ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.dates import utc_date
from pricebook.operators.merge import append_if_absent, new_rows
from pricebook.plans import audit, catalog, changes, ingest, portfolio
from pricebook.session import new_work_dir
from pricebook.sources.tables import path_exists, read_table
from pricebook.streaming import fx

SUMMARY_SCHEMA = "step string, output string, rows bigint, status string, detail string"


class Warehouse:
    """Tables of one warehouse folder on top of a read-only input root."""

    def __init__(self, spark: SparkSession, inputs: str, folder: str):
        self.spark, self.inputs, self.folder = spark, inputs, folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def history(self, name: str) -> DataFrame:
        """Input history plus every row this warehouse appended to it."""
        base = read_table(self.spark, self.inputs, name)
        if self.exists(f"{name}_appended"):
            base = base.unionByName(self.spark.read.schema(base.schema)
                                    .parquet(self.path(f"{name}_appended")))
        return base

    def append(self, name: str, rows: DataFrame) -> int:
        rows = rows.cache()
        n = rows.count()
        if n:
            rows.write.mode("append").parquet(self.path(name))
        rows.unpersist()
        return n

    def publish(self, name: str, df: DataFrame, run: str) -> DataFrame:
        target = self.path(f"{name}/v={run}")
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)

    def table_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """The stored table ``name``, or an empty frame shaped like ``like`` before its first
        append."""
        if self.exists(name):
            return self.spark.read.schema(like.schema).parquet(self.path(name))
        return like.limit(0)

    def last_published(self, name: str) -> DataFrame | None:
        if not self.exists(name):
            return None
        versions = self.spark.read.parquet(self.path(name))
        latest = versions.agg(F.max("v")).first()[0]
        return versions.where(F.col("v") == latest).drop("v")


def _history_rows(new: DataFrame, run_ts: dt.datetime, columns: list[str]) -> DataFrame:
    return new.withColumn("updated", F.lit(run_ts).cast("timestamp")) \
        .withColumn("source", F.lit("tcgplayer")).select(*columns)


def nightly_refresh(spark: SparkSession, inputs: str, folder: str, run_ts: dt.datetime,
                    responses: DataFrame | None = None, rate_responses: DataFrame | None = None,
                    log_date: dt.date | None = None) -> DataFrame:
    """Run every step once for ``run_ts`` and return one summary row per step."""
    wh = Warehouse(spark, inputs, folder)
    run = run_ts.strftime("%Y%m%dT%H%M%S")
    summary: list[tuple] = []

    def step(name: str, output: str, fn: Callable[[], tuple[int, str, str]]) -> None:
        try:
            rows, status, detail = fn()
        except Exception as exc:  # a failed step is reported and later steps still run
            rows, status, detail = 0, "failed", str(exc)
        summary.append((name, output, rows, status, detail))

    cards = read_table(spark, inputs, "cards")
    sets = read_table(spark, inputs, "card_sets")
    sealed = read_table(spark, inputs, "sealed_products")
    if responses is None:
        responses = read_table(spark, inputs, "vendor_quotes")

    def rates():
        if rate_responses is None:
            return 0, "skipped", "no rate responses landed"
        stored = wh.last_published("fx_rates")
        if stored is None:
            stored = spark.createDataFrame([], fx.FX_SCHEMA)
        table = wh.publish("fx_rates", fx.load_fx_rates(stored, rate_responses), run)
        return table.count(), "complete", ""

    price_map = read_table(spark, inputs, "price_map")

    def card_quotes():
        history = wh.history("price_history")
        new, report = ingest.card_ingest(responses, price_map, cards, history, new_work_dir(spark, "card-quotes"))
        wh.append("card_ingest_reports", new_rows(wh.table_or_empty("card_ingest_reports", report),
                                                  report, ["setid", "day"]))
        n = wh.append("price_history_appended", _history_rows(
            new, run_ts, ["cardid", "variant", "price", "updatedsource", "updated", "source"]))
        return n, "complete", ""

    def set_totals():
        totals = ingest.set_price_totals(wh.history("price_history"), cards, price_map) \
            .withColumn("source", F.lit("tcgplayer"))
        n = wh.append("set_price_totals", new_rows(wh.table_or_empty("set_price_totals", totals),
                                                   totals, ["setid", "source", "load_day"]))
        return n, "complete", ""

    def sealed_quotes():
        history = wh.history("sealed_history")
        report = ingest.sealed_ingest_report(responses, sealed, history)
        wh.append("sealed_ingest_reports", new_rows(wh.table_or_empty("sealed_ingest_reports", report),
                                                    report, ["setid", "day"]))
        new = ingest.ingest_sealed_quotes(responses, sealed, history)
        n = wh.append("sealed_history_appended", _history_rows(
            new, run_ts, ["sealedid", "price", "updatedsource", "updated", "source"]))
        return n, "complete", ""

    def catalogue_prices():
        prices = catalog.variant_market_prices(cards)
        stored = wh.spark.read.parquet(wh.path("variant_prices")) \
            if wh.exists("variant_prices") else prices.limit(0)
        n = wh.append("variant_prices", new_rows(stored, prices,
                                                 ["cardid", "variant", "updatedsource"]))
        variants = catalog.card_variant_list(cards)
        stored_variants = wh.spark.read.parquet(wh.path("card_variants")) \
            if wh.exists("card_variants") else variants.limit(0)
        n += wh.append("card_variants", new_rows(stored_variants, variants,
                                                 ["cardid", "variant"]))
        raw = catalog.raw_price_snapshot(cards)
        stored_raw = wh.spark.read.parquet(wh.path("raw_prices")) \
            if wh.exists("raw_prices") else raw.limit(0)
        n += wh.append("raw_prices", new_rows(stored_raw, raw, ["cardid", "source",
                                                                 "updatedsource"]))
        return n, "complete", ""

    published: dict[str, DataFrame | None] = {}

    def change_table(name: str, build: Callable[[], DataFrame], check: Callable[[DataFrame], DataFrame]):
        def run_step():
            # Computed once: the audit and the published table read what is written here.
            result = wh.publish(f"{name}_staged", build(), run)
            report = check(result)
            if audit.all_complete(report):
                published[name] = wh.publish(name, result, run)
                return published[name].count(), "complete", ""
            published[name] = wh.last_published(name)
            return 0, "kept", "audit failed; later steps read the last published table"
        return run_step

    def card_check(result):
        return audit.set_completeness(sets, result, wh.history("price_history"),
                                      cards.select("cardid", "setid"), "cardid",
                                      ["cardid", "variant"])

    def sealed_check(result):
        return audit.set_completeness(sets, result, wh.history("sealed_history"),
                                      sealed.select("sealedid", "setid"), "sealedid",
                                      ["sealedid"])

    def graded_check(result):
        # Sales have no daily grid to check, but the table must hold each card, variant and grade once.
        built = result.withColumn("updatedsource", F.lit(run_ts.date()))
        return audit.set_completeness(sets, result, built, cards.select("cardid", "setid"), "cardid",
                                      ["cardid", "variant", "grade"])

    def snapshot():
        needed = ["card_changes", "graded_changes", "sealed_changes"]
        for name in needed:  # a step that failed leaves its last published table in use
            if name not in published:
                published[name] = wh.last_published(name)
        if any(published[n] is None for n in needed):
            return 0, "skipped", "a change table has never been published"
        holdings = portfolio.valued_holdings(
            read_table(spark, inputs, "card_inventory"), read_table(spark, inputs, "card_txns"),
            read_table(spark, inputs, "sealed_inventory"), read_table(spark, inputs, "sealed_txns"),
            published["card_changes"], published["graded_changes"], published["sealed_changes"])
        day = log_date or run_ts.date()
        snap = portfolio.portfolio_snapshot(holdings, day)
        stored = wh.spark.read.parquet(wh.path("portfolio")) if wh.exists("portfolio") \
            else snap.limit(0)
        n = wh.append("portfolio", append_if_absent(stored, snap, ["userid", "log_date"]))
        return n, "complete", ""

    step("rates", "fx_rates", rates)
    step("card_quotes", "price_history, card_ingest_reports", card_quotes)
    step("set_totals", "set_price_totals", set_totals)
    step("sealed_quotes", "sealed_history, sealed_ingest_reports", sealed_quotes)
    step("catalogue_prices", "variant_prices, card_variants, raw_prices", catalogue_prices)
    step("card_changes", "card_changes", change_table(
        "card_changes", lambda: changes.card_price_changes(wh.history("price_history"), cards,
                                                           sets), card_check))
    step("graded_changes", "graded_changes", change_table(
        "graded_changes", lambda: changes.graded_price_changes(
            read_table(spark, inputs, "graded_sales"), cards, sets), graded_check))
    step("sealed_changes", "sealed_changes", change_table(
        "sealed_changes", lambda: changes.sealed_price_changes(wh.history("sealed_history"),
                                                               sealed, sets), sealed_check))
    step("portfolio", "portfolio", snapshot)
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def nightly_refresh_job(spark: SparkSession, root: str,
                        rate_responses: DataFrame | None = None) -> DataFrame:
    """One refresh over the tables under ``root``, run as of the day after the latest quote."""
    quotes = read_table(spark, root, "vendor_quotes")
    last = quotes.agg(F.max(utc_date(F.col("fetched_at")))).first()[0]
    run_day = (last or dt.date(1970, 1, 1)) + dt.timedelta(days=1)
    run_ts = dt.datetime.combine(run_day, dt.time(1, 35), tzinfo=dt.timezone.utc)
    folder = new_work_dir(spark, "nightly-refresh")
    return nightly_refresh(spark, root, folder, run_ts, quotes, rate_responses)

