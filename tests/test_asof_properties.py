"""The as-of look-ups of the change tables equal a brute-force loop on random histories."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from pricebook.plans import changes
from pricebook.sources.schemas import GRADED_SALES, PRICE_HISTORY

HORIZONS = [("1w", 7, 0), ("1m", 0, 1), ("3m", 0, 3), ("6m", 0, 6), ("1y", 0, 12)]


def _minus_months(day, months):
    y, m = divmod(day.year * 12 + day.month - 1 - months, 12)
    m += 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(day.day, last))


def _target(day, days, months):
    return _minus_months(day, months) - dt.timedelta(days=days)


def _random_history(rng, latest):
    rows = []
    for key in range(12):
        variant = None if key == 11 else rng.choice(["normal", "holofoil"])
        for back in range(0, 420):
            if rng.random() < 0.55:
                continue
            day = latest - dt.timedelta(days=back)
            price = None if rng.random() < 0.1 else Decimal(rng.randint(0, 500)) / 100
            load = dt.datetime(day.year, day.month, day.day, 2, tzinfo=dt.timezone.utc)
            rows.append((f"s1-{key}", variant, price, day, load, "tcgplayer"))
            if rng.random() < 0.05:  # a later reload of the same day must not win
                rows.append((f"s1-{key}", variant, Decimal("999.99"), day,
                             load + dt.timedelta(days=2), "tcgplayer"))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_daily_lookups_equal_a_loop(spark, seed):
    rng = random.Random(seed)
    latest = dt.date(2024, 3, 31)
    rows = _random_history(rng, latest)
    rows.append(("s1-x", "normal", Decimal("1.00"), latest, rows[0][4], "tcgplayer"))
    got = {(r.cardid, r.variant): r for r in changes.daily_lookups(
        spark.createDataFrame(rows, PRICE_HISTORY), ["cardid", "variant"], latest).collect()}

    first = {}
    for c, v, p, d, u, _ in sorted(rows, key=lambda t: t[4]):
        first.setdefault((c, v, d), p)
    keys = {(c, v) for (c, v, d) in first if d == latest}
    assert set(got) == keys
    for c, v in keys:
        r = got[(c, v)]
        assert r.current_price == first[(c, v, latest)]
        if v is None:
            assert r.previous_price is None and r.previous_price_1y is None
            continue
        assert r.previous_price == first.get((c, v, latest - dt.timedelta(days=1)))
        for label, days, months in HORIZONS:
            t = _target(latest, days, months)
            band = [d for (cc, vv, d) in first if (cc, vv) == (c, v)
                    and t - dt.timedelta(days=7) < d <= t]
            want_day = max(band) if band else None
            assert getattr(r, f"found_day_{label}") == want_day
            assert getattr(r, f"previous_price_{label}") == (
                first[(c, v, want_day)] if want_day else None)


@pytest.mark.parametrize("seed", [4, 5])
def test_graded_lookups_equal_a_loop(spark, seed):
    rng = random.Random(seed)
    base = dt.datetime(2024, 3, 31, 12, tzinfo=dt.timezone.utc)
    rows, ident = [], 0
    for key in range(8):
        grade = None if key == 7 else rng.choice(["PSA 10", "PSA10", "CGC 9.5"])
        for _ in range(rng.randint(1, 40)):
            ident += 1
            sold = base - dt.timedelta(days=rng.randint(0, 500), hours=rng.choice([0, 0, 5]))
            price = None if rng.random() < 0.1 else Decimal(rng.randint(1, 900))
            rows.append((ident, f"s1-{key}", "normal", grade, price, sold))
    got = {(r.cardid, r.grade): r for r in changes.graded_lookups(
        spark.createDataFrame(rows, GRADED_SALES)).collect()}

    priced = [r for r in rows if r[4] is not None]
    for (card, grade), r in got.items():
        sales = sorted((s for s in priced if (s[1], s[3]) == (card, grade)),
                       key=lambda s: (s[5], s[0]))
        cur = sales[-1]
        assert (r.id, r.price) == (cur[0], cur[4])
        if grade is None:
            assert r.prev_id is None and r.id_1w is None
            continue
        before = [s for s in sales if s[5] < cur[5]]
        assert r.prev_id == (before[-1][0] if before else None)
        for label, days, months in HORIZONS:
            day = cur[5].date()
            target = cur[5] - (day - _target(day, days, months))
            upto = [s for s in sales if s[5] <= target]
            assert getattr(r, f"id_{label}") == (upto[-1][0] if upto else None)


def test_split_hot_keys_give_the_same_lookups(spark):
    rng = random.Random(9)
    base = dt.datetime(2024, 3, 31, 12, tzinfo=dt.timezone.utc)
    rows = []
    for ident in range(1, 400):
        key = 0 if ident < 300 else ident % 5  # key 0 holds three quarters of the sales
        sold = base - dt.timedelta(days=rng.randint(0, 500), seconds=rng.choice([0, 0, 7]))
        rows.append((ident, f"s1-{key}", "normal", "PSA 10", Decimal(rng.randint(1, 99)), sold))
    sales = spark.createDataFrame(rows, GRADED_SALES)
    whole = {r.cardid: r for r in changes.graded_lookups(sales, rows_per_split=10_000).collect()}
    split = {r.cardid: r for r in changes.graded_lookups(sales, rows_per_split=20).collect()}
    assert whole == split
