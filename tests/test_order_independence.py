"""The main jobs give the same rows whatever the order and partitioning of their input."""

import pytest
from pyspark.sql import functions as F

from comparing import normalized_rows
from pricebook.plans import changes
from pricebook.sources.tables import read_table


def _shuffled(df, seed):
    return df.withColumn("_r", F.rand(seed)).repartition(7, "_r").sortWithinPartitions("_r") \
        .drop("_r")


def _rows(df):
    return normalized_rows([r.asDict() for r in df.collect()], df.columns)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_change_tables_ignore_input_order(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    cards, sets = read_table(spark, root, "cards"), read_table(spark, root, "card_sets")
    history = read_table(spark, root, "price_history")
    sales = read_table(spark, root, "graded_sales")
    assert _rows(changes.card_price_changes(history, cards, sets)) == \
        _rows(changes.card_price_changes(_shuffled(history, 1), _shuffled(cards, 2), sets))
    assert _rows(changes.graded_price_changes(sales, cards, sets)) == \
        _rows(changes.graded_price_changes(_shuffled(sales, 3), cards, _shuffled(sets, 4)))
