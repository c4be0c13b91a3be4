"""Set completion, holdings without a price, repeated sales, card records and the rebuilt log."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comparing import normalized_rows
from pricebook.plans import catalog, sales
from pricebook.sources.tables import read_table


def _rows(df, columns=None):
    columns = columns or df.columns
    return normalized_rows([r.asDict() for r in df.select(*columns).collect()], columns)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_cleaned_sales_hold_no_repeats(spark, request, root_name):
    rows = read_table(spark, request.getfixturevalue(root_name), "graded_sales")
    folder = tempfile.mkdtemp(prefix="pricebook-sales-")
    repeats, cleaned, report = sales.clean_graded_sales(rows, folder)
    copies = repeats.agg(F.sum("copies")).first()[0]
    assert copies > 0 and cleaned.count() + copies == rows.count()
    assert sales.graded_sale_repeats(cleaned).count() == 0
    assert report.first().dropped == copies


def test_storing_card_records_again_changes_nothing(spark, odd):
    records = catalog.full_card_records(read_table(spark, odd, "cards"), read_table(spark, odd, "card_sets"))
    folder = tempfile.mkdtemp(prefix="pricebook-records-")
    once = catalog.store_card_records(records, os.path.join(folder, "v1"))
    twice = catalog.store_card_records(records, os.path.join(folder, "v2"), once)
    assert _rows(once) == _rows(twice)
    assert once.count() == read_table(spark, odd, "cards").count()
