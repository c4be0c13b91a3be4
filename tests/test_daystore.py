"""Tables merged by day: only touched days are rewritten, and failed or replayed batches do no harm."""

import datetime as dt

import pytest
from pricebook.operators.merge import append_if_absent
from pricebook.operators.ranking import first_wins
from pricebook.session import new_work_dir

SCHEMA = "item string, price int, day date"


def smallest(rows):
    return first_wins(rows, ["item", "day"], [rows.price])


def day(n):
    return dt.date(2025, 1, n)


def test_an_append_opens_only_the_days_of_its_batch(spark):
    path = new_work_dir(spark, "append-days-test")
    stored = spark.createDataFrame([("a", n, day(n)) for n in range(1, 20)], SCHEMA)
    stored.write.partitionBy("day").parquet(path)
    target = spark.read.schema(SCHEMA).parquet(path)
    batch = spark.createDataFrame([("a", 1, day(4)), ("b", 1, day(5))], SCHEMA)
    new = append_if_absent(target, batch, ["item", "day"], "day", (day(4), day(5)))
    assert [tuple(r) for r in new.collect()] == [("b", 1, day(5))]
    scans = new._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(isnull(day" in scans and "2025-01-04" in scans
