import datetime as dt
from decimal import Decimal

import pytest

from comparing import assert_matches_sql, duck_for
from pricebook.plans import changes, reference_sql
from pricebook.sources.schemas import CARD_SETS, CARDS, GRADED_SALES, PRICE_HISTORY


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_card_price_changes_matches_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    df = changes.card_price_changes_job(spark, root)
    assert_matches_sql(df, duck_for(root), reference_sql("card_price_changes"))


def _history(spark, rows):
    full = [(c, v, None if p is None else Decimal(p), d,
             dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc), "tcgplayer") for c, v, p, d in rows]
    return spark.createDataFrame(full, PRICE_HISTORY)


def _cards(spark, ids):
    base = {f.name: None for f in CARDS.fields}
    rows = []
    for cid in ids:
        r = dict(base, cardid=cid, setid=cid.split("-")[0], name=cid, number="1",
                 supertype="Pokemon")
        rows.append(tuple(r[f.name] for f in CARDS.fields))
    return spark.createDataFrame(rows, CARDS)


def _sets(spark, ids):
    rows = [tuple({"setid": s}.get(f.name) for f in CARD_SETS.fields) for s in ids]
    return spark.createDataFrame(rows, CARD_SETS)


def test_daily_worked_case(spark):
    d = dt.date
    rows = [
        ("s1-a", "n", "120", d(2024, 3, 31)), ("s1-a", "n", "100", d(2024, 3, 30)),
        ("s1-a", "n", "999", d(2024, 3, 25)), ("s1-a", "n", "80", d(2024, 3, 24)),
        ("s1-a", "n", "60", d(2024, 2, 29)), ("s1-a", "n", "999", d(2024, 2, 28)),
        ("s1-a", "n", "40", d(2023, 12, 25)), ("s1-a", "n", "999", d(2023, 9, 23)),
        ("s1-a", "n", "0", d(2023, 3, 31)),
        ("s1-b", "n", "5", d(2024, 3, 30)),
        ("s1-c", "n", "10", d(2024, 3, 31)), ("s1-c", "n", None, d(2024, 3, 24)),
        ("s1-c", "n", "7", d(2024, 3, 23)),
        ("s9-x", "n", "1", d(2024, 3, 31)),
        ("s1-a", None, "3", d(2024, 3, 31)), ("s1-a", None, "2", d(2024, 3, 30)),
    ]
    out = {(r.cardid, r.variant): r for r in changes.card_price_changes(
        _history(spark, rows), _cards(spark, ["s1-a", "s1-b", "s1-c"]), _sets(spark, ["s1"])
    ).collect()}
    assert set(out) == {("s1-a", "n"), ("s1-c", "n"), ("s1-a", None)}
    a = out[("s1-a", "n")]
    assert a.current_price == Decimal("120.00") and a.previous_price == Decimal("100.00")
    assert a.percentage_change == pytest.approx(20.0)
    assert a.previous_update_date == d(2024, 3, 28) and a.latest_update_date == d(2024, 3, 31)
    assert a.previous_price_1w == Decimal("80.00") and a.percentage_change_1w == pytest.approx(50)
    assert a.previous_price_1m == Decimal("60.00") and a.price_change_1m == Decimal("60.00")
    assert a.previous_price_3m == Decimal("40.00") and a.percentage_change_3m == pytest.approx(200)
    assert a.previous_price_6m is None and a.price_change_6m is None
    assert a.previous_price_1y == Decimal("0.00") and a.price_change_1y == Decimal("120.00")
    assert a.percentage_change_1y is None
    c = out[("s1-c", "n")]
    assert c.previous_price_1w is None and c.previous_price is None
    nv = out[("s1-a", None)]
    assert nv.current_price == Decimal("3.00") and nv.previous_price is None


def test_graded_worked_case(spark):
    utc = dt.timezone.utc
    rows = [
        (6, "s1-a", "n", "G", None, dt.datetime(2024, 3, 20, tzinfo=utc)),
        (5, "s1-a", "n", "G", Decimal("200"), dt.datetime(2024, 3, 15, 12, tzinfo=utc)),
        (4, "s1-a", "n", "G", Decimal("180"), dt.datetime(2024, 3, 15, 12, tzinfo=utc)),
        (3, "s1-a", "n", "G", Decimal("160"), dt.datetime(2024, 3, 8, 12, 0, 1, tzinfo=utc)),
        (2, "s1-a", "n", "G", Decimal("100"), dt.datetime(2024, 2, 15, 12, tzinfo=utc)),
        (1, "s1-a", "n", "G", Decimal("50"), dt.datetime(2022, 1, 1, tzinfo=utc)),
        (7, "s1-a", None, "G", Decimal("50"), dt.datetime(2022, 1, 1, tzinfo=utc)),
        (8, "s1-a", None, "G", Decimal("70"), dt.datetime(2022, 2, 1, tzinfo=utc)),
    ]
    sales = spark.createDataFrame(rows, GRADED_SALES)
    out = {(r.variant): r for r in changes.graded_price_changes(
        sales, _cards(spark, ["s1-a"]), _sets(spark, ["s1"])).collect()}
    r = out["n"]
    assert r.current_price == Decimal("200.00") and r.previous_price == Decimal("160.00")
    assert r.percentage_change == pytest.approx(25.0)
    assert r.latest_update_date == dt.date(2024, 3, 15)
    assert r.previous_update_date == dt.date(2024, 3, 8)
    assert r.previous_price_1w == Decimal("100.00") and r.previous_price_1m == Decimal("100.00")
    assert r.percentage_change_1m == pytest.approx(100.0)
    for h in ("3m", "6m", "1y"):
        assert getattr(r, f"previous_price_{h}") == Decimal("50.00")
        assert getattr(r, f"percentage_change_{h}") == pytest.approx(300.0)
    nv = out[None]
    assert nv.current_price == Decimal("70.00") and nv.previous_price is None
    assert nv.previous_update_date is None
