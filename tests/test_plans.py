"""Physical plans of the main jobs: no Python in the hot path, no product joins, a bounded number
of shuffles, and the history date filter pushed into the Parquet scan."""

import re

import pytest

from pricebook.plans import changes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _executed_plan(df) -> str:
    """The final adaptive plan, after running the query; a reused shuffle shows as
    ``ReusedExchange`` and is not counted again."""
    df.collect()
    return _plan(df).split("== Initial Plan ==")[0]


def test_history_day_filter_reaches_the_scan(spark, sf001):
    plan = _plan(changes.card_price_changes_job(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line
             and "updatedsource" in line]
    assert scans and all("PushedFilters: [IsNotNull(updatedsource)" in s for s in scans), scans
    assert all("GreaterThan" in s or "LessThanOrEqual" in s or "EqualTo" in s for s in scans)
