"""The price trail of graded sales against a loop, also where a popular card is cut into days."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from pricebook.operators.asof import last_values, last_values_back
from pricebook.plans import changes
from pricebook.sources.schemas import GRADED_SALES
from pricebook.sources.tables import read_table

HORIZONS = {"1w": (7, 0), "1m": (0, 1), "3m": (0, 3), "6m": (0, 6), "1y": (0, 12)}


def back(at, days, months):
    year, month = divmod(at.year * 12 + at.month - 1 - months, 12)
    month += 1
    longest = (dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return at.replace(year=year, month=month, day=min(at.day, longest)) - dt.timedelta(days=days)


@pytest.fixture(scope="module")
def sales():
    rng, start, rows = random.Random(4), dt.datetime(2023, 1, 29, tzinfo=dt.timezone.utc), []
    for i in range(900):
        card = rng.choice(["popular"] * 6 + ["a", "b"])
        at = start + dt.timedelta(days=rng.randrange(500), hours=rng.choice([0, 6, 12]))
        rows.append((i, card, rng.choice(["normal", "normal", None]), rng.choice(["PSA 10", "PSA 10", "CGC 9", None]),
                     rng.choice([None, Decimal("0.00")] + [Decimal(rng.randrange(1, 9999)) / 100] * 12), at))
    return rows


@pytest.mark.parametrize("rows_per_slice", [1_000_000, 60])
def test_trail_equals_a_loop(spark, sales, rows_per_slice):
    found = {r.id: r for r in changes.graded_price_trail(spark.createDataFrame(sales, GRADED_SALES), rows_per_slice).collect()}
    priced = [s for s in sales if s[4] is not None]
    assert set(found) == {s[0] for s in priced}
    for i, card, variant, grade, price, at in priced:
        own = [s for s in priced if s[1:4] == (card, variant, grade)] if None not in (variant, grade) else []
        limits = {"previous_price": at - dt.timedelta(microseconds=1),
                  **{f"previous_price_{h}": back(at, *past) for h, past in HORIZONS.items()}}
        for name, limit in limits.items():
            earlier = max((s for s in own if s[5] <= limit), key=lambda s: (s[5], s[0]), default=None)
            assert found[i][name] == (earlier and earlier[4]), (i, name)


def test_last_rows_equal_the_change_table(spark, sf0001):
    sales, cards, sets = (read_table(spark, sf0001, t) for t in ("graded_sales", "cards", "card_sets"))
    trail = {(r.cardid, r.variant, r.grade): r for r in sorted(changes.graded_price_trail(sales).collect(), key=lambda r: (r.sold_date, r.id))}
    for row in changes.graded_price_changes(sales, cards, sets).collect():
        last = trail[row.cardid, row.variant, row.grade]
        assert last.price == row.current_price
        assert all(last[c] == row[c] for c in last.asDict() if c.startswith(("previous_price", "percentage")))


def test_popular_cards_are_cut_into_days(spark, sales):
    plan = last_values(spark.createDataFrame(sales, GRADED_SALES).where("price IS NOT NULL"), ["cardid"], changes.F.unix_micros("sold_date"),
                       "id", "price", {"now": changes.F.unix_micros("sold_date")})._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(cardid" in plan and "_day" in plan.split("windowspecdefinition(cardid")[1][:40]


def test_sales_are_shuffled_once_and_not_multiplied(spark, sales):
    priced = spark.createDataFrame(sales, GRADED_SALES).where("price IS NOT NULL")
    looked = last_values_back(priced, changes.GRADED_KEYS, "sold_date", "id", "price", HORIZONS, "previous_price")
    plan = looked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Generate" not in plan
