"""The nightly refresh: every step completes, running it again adds nothing, and a failed step leaves
the last published table in use."""

import datetime as dt
import tempfile

from pricebook.plans import changes, refresh
from pricebook.sources.tables import read_table


def test_later_refreshes(spark, sf0001, monkeypatch):
    folder = tempfile.mkdtemp(prefix="pricebook-refresh-")
    run_ts = dt.datetime(2025, 2, 16, 1, 35, tzinfo=dt.timezone.utc)
    quotes = read_table(spark, sf0001, "vendor_quotes")
    first = {r.step: r for r in refresh.nightly_refresh(spark, sf0001, folder, run_ts, quotes).collect()}
    assert first["rates"].status == "skipped"
    assert all(r.status == "complete" for s, r in first.items() if s != "rates"), first
    assert first["card_quotes"].rows > 0 and first["portfolio"].rows > 0
    assert first["set_totals"].rows > 0
    second = {r.step: r for r in refresh.nightly_refresh(spark, sf0001, folder, run_ts, quotes).collect()}
    for step in ("card_quotes", "set_totals", "sealed_quotes", "catalogue_prices", "portfolio"):
        assert second[step].status == "complete" and second[step].rows == 0, second[step]
    for step in ("card_changes", "graded_changes", "sealed_changes"):
        assert second[step].rows == first[step].rows
    assert spark.read.parquet(f"{folder}/sealed_ingest_reports").count() > 0

    # One change table can't be built and another repeats its rows: the last published ones serve.
    def fails(*args):
        raise ValueError("no prices")

    graded = changes.graded_price_changes
    monkeypatch.setattr(changes, "card_price_changes", fails)
    monkeypatch.setattr(changes, "graded_price_changes", lambda *args: graded(*args).unionByName(graded(*args)))
    later = run_ts + dt.timedelta(days=1)
    third = {r.step: r for r in refresh.nightly_refresh(spark, sf0001, folder, later, quotes).collect()}
    assert (third["card_changes"].status, third["graded_changes"].status) == ("failed", "kept")
    assert third["portfolio"].status == "complete" and third["portfolio"].rows == first["portfolio"].rows


def test_validated_history_is_written_in_two_parts(spark, sf0001):
    from pricebook.plans import audit
    validated = audit.price_history_validation(read_table(spark, sf0001, "price_history"))
    folder = tempfile.mkdtemp(prefix="pricebook-validated-") + "/history"
    usable, quarantined = audit.write_validated_history(validated, folder)
    good, bad = spark.read.parquet(usable), spark.read.parquet(quarantined)
    assert good.count() == validated.where("reason IS NULL").count()
    assert bad.count() == validated.where("reason IS NOT NULL").count()
    assert good.where("reason IS NOT NULL").count() == 0
    assert good.groupBy("cardid", "variant", "updatedsource").count().where("count > 1").count() == 0
