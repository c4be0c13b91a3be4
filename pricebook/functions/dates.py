"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Look-back horizons of the change tables: label and (days, months) to go back.
HORIZONS = (
    ("1w", 7, 0),
    ("1m", 0, 1),
    ("3m", 0, 3),
    ("6m", 0, 6),
    ("1y", 0, 12),
)
HORIZON_LABELS = tuple(label for label, _, _ in HORIZONS)


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def date_back(day: Column, days: int, months: int) -> Column:
    """``day`` minus ``months`` calendar months (clamped to month end), then minus ``days``."""
    shifted = F.add_months(day, -months) if months else day
    return F.date_sub(shifted, days) if days else shifted


def micros_back(ts: Column, days: int, months: int) -> Column:
    """Epoch microseconds of ``ts`` minus a calendar interval, keeping the UTC time of day.

    Months are taken on the UTC date, so 31 March 12:00 minus one month is 29 (or 28)
    February 12:00.
    """
    micros = F.unix_micros(ts)
    day = utc_date(ts)
    gone = F.date_diff(day, date_back(day, days, months))
    return micros - gone.cast("long") * F.lit(MICROS_PER_DAY)


def parse_slash_date(text: Column) -> Column:
    """Parse ``yyyy/MM/dd`` text; anything else gives NULL instead of an error."""
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyy/MM/dd")))
