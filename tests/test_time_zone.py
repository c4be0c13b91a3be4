"""Days and calendar look-backs are UTC: results do not depend on the session time zone."""

import pytest

from comparing import normalized_rows
from pricebook.plans import changes


def _rows(df):
    return normalized_rows([r.asDict() for r in df.collect()], df.columns)


@pytest.mark.parametrize("job", [changes.graded_price_changes_job, changes.graded_horizon_sales_job,
                                 
                                 ])
def test_same_rows_in_another_session_time_zone(spark, sf001, job):
    zone = spark.conf.get("spark.sql.session.timeZone")
    utc = _rows(job(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = _rows(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert utc == elsewhere
