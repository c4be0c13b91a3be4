"""Price arithmetic: changes in money and in percent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricebook.sources.schemas import MONEY


def money(c: Column) -> Column:
    return c.cast(MONEY)


def price_change(current: Column, previous: Column) -> Column:
    """``current - previous`` in money; NULL when either side is NULL."""
    return money(current - previous)


def percent_change(current: Column, previous: Column, positive_only: bool = False) -> Column:
    """``(current - previous) / previous * 100`` as a double.

    NULL when either side is NULL and when ``previous`` is 0 (or not above 0 with
    ``positive_only``).
    """
    allowed = previous > 0 if positive_only else previous != 0
    ratio = (current - previous).cast("double") / previous.cast("double") * F.lit(100.0)
    return F.when(allowed, ratio)


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(MONEY))
