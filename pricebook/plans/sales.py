"""Graded sales that were scraped more than once.

The scraper sees a sale again days later and stores it under a new id. Such rows agree in card,
variant, grade, price and time of sale. The first scrape stays and the others are dropped before
the graded change table is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators.merge import write_new_version
from pricebook.session import new_work_dir
from pricebook.sources.tables import read_table

SALE = ["cardid", "variant", "grade", "price", "sold_date"]


def graded_sale_repeats(sales: DataFrame) -> DataFrame:
    """One row per sale with two or more ids: the smallest as ``kept_id``, the others as
    ``repeat_ids`` in ascending order and their number as ``copies``. NULL equals NULL."""
    ids = sales.groupBy(*SALE).agg(F.sort_array(F.collect_set("id")).alias("ids"))
    return ids.where(F.size("ids") > 1).select(
        *SALE, F.get("ids", 0).alias("kept_id"), (F.size("ids") - 1).cast("long").alias("copies"),
        F.slice("ids", F.lit(2), F.size("ids")).alias("repeat_ids"))


def without_repeats(sales: DataFrame, repeats: DataFrame) -> DataFrame:
    """``sales`` without the rows that ``repeats`` lists as scraped again."""
    return sales.join(repeats.select(F.explode("repeat_ids").alias("id")), "id", "left_anti") \
        .select(*sales.columns)


def clean_graded_sales(sales: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the repeats and the cleaned sales below ``folder``. Returns both as tables, and one row
    with the sales ``read``, ``kept`` and ``dropped``."""
    spark = sales.sparkSession
    repeats = write_new_version(spark, graded_sale_repeats(sales), f"{folder}/repeats")
    cleaned = write_new_version(spark, without_repeats(sales, repeats), f"{folder}/graded_sales")
    read, kept = sales.count(), cleaned.count()
    report = spark.createDataFrame([(read, kept, read - kept)], "read long, kept long, dropped long")
    return repeats, cleaned, write_new_version(spark, report, f"{folder}/report")


def graded_sale_repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the graded sales under ``root`` and return the repeats found."""
    return clean_graded_sales(read_table(spark, root, "graded_sales"), new_work_dir(spark, "graded-sales"))[0]
