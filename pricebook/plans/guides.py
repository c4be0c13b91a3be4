"""Prices over time for readers: what sets were worth each day, and what graded cards sold for each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.functions.dates import utc_date
from pricebook.functions.order import time_then_price
from pricebook.functions.text import variant_label
from pricebook.plans.audit import price_history_validation
from pricebook.plans.changes import latest_source_day
from pricebook.sources.tables import read_table


def set_value_history(history: DataFrame, cards: DataFrame) -> DataFrame:
    """Per set and calendar day its value: each item at its last known price.

    ``items`` counts the set's items with a price by then, ``priced`` those with one on the very day. An
    item adds only the changes of its price, which are summed per set and day and then over time, so the
    days without a price cost nothing until they are written out.
    """
    rows = history.where(F.col("updatedsource").isNotNull() & F.col("price").isNotNull()).join(cards.select("cardid", "setid"), "cardid")
    latest = latest_source_day(rows)
    daily = rows.groupBy("setid", "cardid", "variant", F.col("updatedsource").alias("day")).agg(
        F.min_by("price", time_then_price(F.col("updated"), F.col("price"))).alias("price"))
    before = F.lag("price").over(Window.partitionBy("setid", "cardid", "variant").orderBy("day"))
    moved = daily.select("setid", "day", "price", before.alias("before"))
    days = moved.groupBy("setid", "day").agg(F.sum(F.col("price") - F.coalesce("before", F.lit(0))).alias("change"),
                                            F.count_if(F.col("before").isNull()).alias("new"), F.count(F.lit(1)).alias("priced"))
    in_order = Window.partitionBy("setid").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.lit(latest).cast("date"))
    summed = days.select("setid", "day", F.sum("change").over(in_order).cast("decimal(18,2)").alias("value"),
                         F.sum("new").over(in_order).alias("items"), "priced", until.alias("until"))
    return summed.select("setid", F.col("day").alias("dated"), F.explode(F.sequence("day", "until")).alias("day"), "value", "items", "priced") \
        .select("setid", "day", "value", "items", F.when(F.col("day") == F.col("dated"), F.col("priced")).otherwise(0).alias("priced"))


def graded_price_guide(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Per card, variant, grade and month: sales, their prices, and how many times the ungraded price that was.

    Grades are compared in upper case without blanks. The same sale scraped twice counts once. The ungraded
    price is the month's median over the usable price history, where a variant's code and label are the same.
    """
    month = F.trunc(utc_date(F.col("sold_date")), "month")
    grade = F.regexp_replace(F.upper("grade"), r"\s", "")
    sold = sales.where(F.col("price").isNotNull() & F.col("variant").isNotNull()).withColumn("grade", grade) \
        .where(~F.col("grade").isin("", "UNGRADED")).select("cardid", "variant", "grade", "price", "sold_date").distinct()
    guide = sold.groupBy("cardid", "variant", "grade", month.alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.min("price").alias("low"), F.max("price").alias("high"), F.median("price").alias("median"))
    usable = price_history_validation(history).where(F.col("reason").isNull() & F.col("price").isNotNull())
    raw = usable.groupBy("cardid", variant_label(F.col("variant")).alias("label"), F.trunc("updatedsource", "month").alias("month")) \
        .agg(F.median("price").alias("raw_median"))
    premium = F.when(F.col("raw_median") != 0, F.col("median") / F.col("raw_median"))
    return guide.withColumn("label", variant_label(F.col("variant"))).join(raw, ["cardid", "label", "month"], "left").select(
        "cardid", "variant", "grade", "month", "sales", "low", "high", "median", "raw_median", premium.alias("premium"))


def set_value_history_job(spark: SparkSession, root: str) -> DataFrame:
    return set_value_history(read_table(spark, root, "price_history"), read_table(spark, root, "cards"))


def graded_price_guide_job(spark: SparkSession, root: str) -> DataFrame:
    return graded_price_guide(read_table(spark, root, "graded_sales"), read_table(spark, root, "price_history"))
