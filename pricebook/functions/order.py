"""Composite ordering keys for ``max_by`` / ``min_by``.

Ordering an aggregate by a struct such as ``(sold_date, id)`` forces Spark into a sort-based
aggregate. Packing the parts into one ``DECIMAL(38,0)`` keeps the same order and lets the
aggregate run as a hash aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_MINOR_SPAN = 10 ** 20          # every minor part lies in [0, 10**20)
_LONG_OFFSET = 2 ** 63          # shifts any BIGINT into [0, 2**64)
_PRICE_OFFSET = 10 ** 18        # shifts unscaled DECIMAL(18,2) values into [1, 2 * 10**18)
_NULL_PRICE_RANK = 5 * 10 ** 18


def packed(major: Column, minor: Column) -> Column:
    """Order by ``major`` (a BIGINT below 10**18 in size), then ``minor`` (in [0, 10**20))."""
    return major.cast("decimal(20,0)") * F.lit(Decimal(_MINOR_SPAN)) + minor.cast("decimal(20,0)")


def long_rank(value: Column) -> Column:
    """A BIGINT as a non-negative minor part, in the same order."""
    return value.cast("decimal(20,0)") + F.lit(Decimal(_LONG_OFFSET))


def price_rank_nulls_last(price: Column) -> Column:
    """A DECIMAL(18,2) price as a non-negative minor part, NULL after every price."""
    unscaled = (price * F.lit(100)).cast("decimal(20,0)")
    return F.coalesce(unscaled + F.lit(Decimal(_PRICE_OFFSET)), F.lit(Decimal(_NULL_PRICE_RANK)))


def time_then_id(ts: Column, ident: Column) -> Column:
    """Order by an instant, then by a BIGINT id."""
    return packed(F.unix_micros(ts), long_rank(ident))


def time_then_price(ts: Column, price: Column) -> Column:
    """Order by an instant, then by price with NULL last."""
    return packed(F.unix_micros(ts), price_rank_nulls_last(price))
