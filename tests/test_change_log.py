"""Nights added one by one to the stored log equal the log rebuilt from the whole history."""

from pyspark.sql import functions as F

from comparing import normalized_rows
from pricebook.functions.dates import utc_date
from pricebook.plans import change_log
from pricebook.session import new_work_dir
from pricebook.sources.tables import read_table

NIGHTS = 6


def rows_of(df):
    return normalized_rows([r.asDict() for r in df.collect()], change_log.LOG_COLUMNS)


def test_nights_equal_a_full_rebuild(spark, odd):
    cards, sealed, sets = (read_table(spark, odd, t) for t in ("cards", "sealed_products", "card_sets"))
    histories = [read_table(spark, odd, t).withColumn("night", utc_date(F.col("updated"))) for t in ("price_history", "sealed_history")]
    dates = sorted(r.night for r in histories[0].union(histories[0]).select("night").distinct().collect())[-NIGHTS:]
    store = new_work_dir(spark, "change-log-test")

    def night(date, first=False):
        loaded = [h.where(F.col("night") <= date if first else F.col("night") == date).drop("night") for h in histories]
        return change_log.log_night(spark, store, date, *loaded, cards, sealed, sets)

    assert all([night(date, date == dates[0]) for date in dates])
    whole = change_log.price_change_log(*[h.drop("night") for h in histories], cards, sealed, sets)
    logged = rows_of(change_log.stored_log(spark, store))
    assert logged == rows_of(whole.where(F.col("log_date") >= dates[0])) and len(logged) > NIGHTS
    assert not night(dates[3]) and rows_of(change_log.stored_log(spark, store)) == logged


def test_a_night_reads_only_the_days_it_compares(spark, sf0001):
    history = read_table(spark, sf0001, "price_history").select("cardid", "variant", "price", "updatedsource", "updated")
    folder = new_work_dir(spark, "change-log-days")
    history.where("updatedsource IS NOT NULL").repartition("updatedsource").write.partitionBy("updatedsource").parquet(folder)
    stored = spark.read.schema(change_log.CARD_PRICES).parquet(folder)
    table = change_log.card_price_changes(stored, read_table(spark, sf0001, "cards"), read_table(spark, sf0001, "card_sets"))
    scan = next(line for line in table._jdf.queryExecution().executedPlan().toString().split("\n") if "updatedsource" in line and "FileScan" in line)
    assert "PartitionFilters: []" not in scan


def test_a_night_without_prices(spark, sf0001):
    cards, sealed, sets, card_prices, sealed_prices = (read_table(spark, sf0001, t) for t in (
        "cards", "sealed_products", "card_sets", "price_history", "sealed_history"))
    assert change_log.price_change_log(card_prices.limit(0), sealed_prices.limit(0), cards, sealed, sets).count() == 0


def test_nights_are_not_grouped_by_key(spark, sf0001):
    card_prices, sealed_prices, cards, sealed, sets = (read_table(spark, sf0001, t) for t in (
        "price_history", "sealed_history", "cards", "sealed_products", "card_sets"))
    plan = change_log.price_change_log(card_prices, sealed_prices, cards, sealed, sets)._jdf.queryExecution().optimizedPlan().toString()
    groups = [line for line in plan.split("\n") if "Aggregate [" in line]
    assert groups and not any("log_date" in line.split("]")[0] and "cardid" in line.split("]")[0] for line in groups)
