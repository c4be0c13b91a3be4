"""Laws of the price guides and of the proposed mappings."""

from pyspark.sql import functions as F

from pricebook.plans import guides
from pricebook.sources.tables import read_table


def test_filling_a_missing_day_changes_no_value(spark, sf0001):
    history, cards = read_table(spark, sf0001, "price_history"), read_table(spark, sf0001, "cards")
    item = history.where("price IS NOT NULL AND updatedsource IS NOT NULL").first()
    own = history.where((F.col("cardid") == item.cardid) & F.col("variant").eqNullSafe(item.variant) & F.col("price").isNotNull())
    days = {r.updatedsource: r for r in own.collect() if r.updatedsource}
    gap = next(d for d in sorted(days) if d.fromordinal(d.toordinal() + 1) not in days and d != max(days))
    filled = own.where(F.col("updatedsource") == F.lit(gap)).withColumn("updatedsource", F.date_add("updatedsource", 1))
    value = ["setid", "day", "value", "items"]
    before = guides.set_value_history(history, cards).select(*value)
    after = guides.set_value_history(history.unionByName(filled), cards).select(*value)
    assert sorted(before.collect()) == sorted(after.collect())


def test_respelled_grades_change_nothing(spark, sf0001):
    sales, history = read_table(spark, sf0001, "graded_sales"), read_table(spark, sf0001, "price_history")
    respelled = sales.withColumn("grade", F.concat(F.lit(" "), F.lower("grade"), F.lit(" ")))
    found = [sorted(map(str, guides.graded_price_guide(s, history).collect())) for s in (sales, respelled)]
    assert found[0] == found[1]
