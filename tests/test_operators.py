"""Keyed writes and rankings on small hand-built frames, including NULL keys and repeats."""

import random

from pyspark.sql import functions as F

from pricebook.operators.merge import append_if_absent, new_rows, upsert
from pricebook.operators.ranking import first_wins, rank_within

KV = "k string, d date, v int"


def _rows(df, order=None):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_append_if_absent_keeps_stored_rows_and_matches_nulls(spark):
    import datetime as dt
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    stored = spark.createDataFrame([("a", d1, 1), (None, d1, 2), ("b", None, 3)], KV)
    batch = spark.createDataFrame([("a", d1, 9), (None, d1, 9), ("b", None, 9), ("a", d2, 4)], KV)
    fresh = append_if_absent(stored, batch, ["k", "d"], range_column="d")
    assert _rows(fresh) == [("a", d2, 4)]
    # Appending the fresh rows and running again adds nothing.
    again = append_if_absent(stored.unionByName(fresh), batch, ["k", "d"], range_column="d")
    assert again.count() == 0


def test_new_rows_without_range_cut(spark):
    import datetime as dt
    d1 = dt.date(2025, 1, 1)
    stored = spark.createDataFrame([("a", d1, 1)], KV)
    batch = spark.createDataFrame([("a", d1, 2), ("c", d1, 3)], KV)
    assert _rows(new_rows(stored, batch, ["k", "d"])) == [("c", d1, 3)]


def test_upsert_replaces_every_column_including_nulls_and_is_idempotent(spark):
    stored = spark.createDataFrame([("a", "x", 1), ("b", "y", 2)], "k string, s string, n int")
    batch = spark.createDataFrame([("a", None, 5), ("c", "z", None)], "k string, s string, n int")
    once = upsert(stored, batch, ["k"])
    assert _rows(once) == [("a", None, 5), ("b", "y", 2), ("c", "z", None)]
    assert _rows(upsert(once, batch, ["k"])) == _rows(once)


def test_first_wins_ignores_input_order(spark):
    rows = [("g", i % 3, i) for i in range(30)] + [("h", 1, 7), (None, 0, 1), (None, 0, 0)]
    expected = None
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, "g string, a int, b int").repartition(4)
        got = _rows(first_wins(df, ["g"], [F.col("a"), F.col("b").desc()]))
        expected = expected or got
        assert got == expected
    assert expected == [("g", 0, 27), ("h", 1, 7), (None, 0, 1)]


def test_ranks_of_many_rows_with_extra_columns_are_complete(spark):
    rows = 120_000
    df = spark.range(rows).select("id", (F.col("id") % 7).alias("g"), F.xxhash64("id").alias("x"),
                                  F.concat(F.lit("extra"), F.col("id")).alias("extra"))
    ranked = rank_within(df, ["g"], [F.col("id")])
    right = F.col("rank") == F.floor(F.col("id") / 7) + 1
    assert ranked.agg(F.count_if(right)).first()[0] == rows


def test_upsert_columns_keeps_columns_the_batch_lacks(spark):
    from pricebook.operators.merge import upsert_columns
    stored = spark.createDataFrame([("a", "x", 1), ("b", "y", 2)], "k string, s string, n int")
    batch = spark.createDataFrame([("a", None), ("c", "z")], "k string, s string")
    once = upsert_columns(stored, batch, ["k"])
    assert _rows(once) == [("a", None, 1), ("b", "y", 2), ("c", "z", None)]
    assert _rows(upsert_columns(once, batch, ["k"])) == _rows(once)


def test_filter_scope_allow_list_and_required_columns(spark):
    from pricebook.operators.lookups import filter_scope
    df = spark.createDataFrame([("s1", 1), ("s2", None), ("s3", 3), (None, 4)], "setid string, id long")
    assert _rows(filter_scope(df, [], ["id"])) == [("s1", 1), ("s3", 3), (None, 4)]
    assert _rows(filter_scope(df, ["s2", "s3"], ["id"])) == [("s3", 3)]


def test_mark_new_flags_stored_keys_with_nulls_equal(spark):
    import datetime as dt
    from pricebook.operators.merge import mark_new
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    stored = spark.createDataFrame([("a", d1, 1), (None, d1, 2), ("a", d1, 3)], KV)
    batch = spark.createDataFrame([("a", d1, 9), (None, d1, 9), ("a", d2, 4)], KV)
    got = _rows(mark_new(stored, batch, ["k", "d"], range_column="d"))
    assert got == [("a", d1, 9, False), ("a", d2, 4, True), (None, d1, 9, False)]


def test_search_token_refresh_replaces_loaded_cards_only(spark, sf0001):
    from pricebook.plans import catalog
    from pricebook.sources.tables import read_table
    cards = read_table(spark, sf0001, "cards")
    stored = catalog.search_tokens(cards)
    some = cards.orderBy("cardid").limit(3).withColumn("name", F.lit("Renamed"))
    table = catalog.refresh_search_tokens(stored, some)
    assert table.count() == stored.count()
    renamed = {r.cardid for r in table.where(F.col("vector")[0] == "Renamed").collect()}
    assert renamed == {r.cardid for r in some.collect()}
    assert _rows(catalog.refresh_search_tokens(table, some)) == _rows(table)


def test_scan_table_selects_columns_and_rows_at_the_scan(spark, sf001):
    import datetime as dt
    from pricebook.sources.tables import read_table, scan_table
    day = dt.date(2025, 2, 15)
    df = scan_table(spark, sf001, "price_history", ["cardid", "price"],
                    F.col("updatedsource") == F.lit(day))
    assert df.columns == ["cardid", "price"]
    whole = read_table(spark, sf001, "price_history")
    assert df.count() == whole.where(F.col("updatedsource") == F.lit(day)).count() > 0
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(updatedsource), EqualTo(updatedsource" in plan


def test_catalogue_page_plan_for_chosen_sets(spark, sf001):
    from pricebook.plans import catalog
    every = catalog.catalogue_page_plan_job(spark, sf001)
    chosen = catalog.catalogue_page_plan_job(spark, sf001, only_sets=["cc5", "ks1"])
    assert _rows(chosen) == _rows(every.where(F.col("setid").isin("cc5", "ks1")))
    assert chosen.count() > 0


def test_upsert_keeps_one_row_of_a_repeated_key(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, "old", 1), (2, "new", 2), (3, "c", 1), (3, "c", 1)], "k int, v string, at int")
    assert _rows(upsert(stored, batch, ["k"], ["at"])) == [(1, "a"), (2, "new"), (3, "c")]
