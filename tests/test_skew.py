"""Hot-key splitting: a key holding a third of the rows is joined by several tasks."""

from pyspark.sql import functions as F

from pricebook.operators import skew


def test_hot_key_rows_spread_over_several_join_partitions(spark):
    rows = spark.range(0, 9000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
            F.concat(F.lit("k"), (F.col("id") % 500).cast("string"))).alias("key"),
        F.col("id"))
    counts = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    hot = skew.hot_keys(counts, ["key"], "n", rows_per_split=500)
    assert {(r.key, r._splits) for r in hot.collect()} == {("hot", 6)}
    summary = counts.select("key", "n", F.lit(1).alias("payload"))
    # A shuffled join with its partitions kept as they are, as at scale.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = skew.spread_rows(rows, hot, ["key"], F.col("id")).join(
            skew.repeat_per_split(summary, hot, ["key"], "n", 500), ["key", skew.SPLIT])
        tasks = joined.where(F.col("key") == "hot") \
            .select(F.spark_partition_id().alias("task")).distinct().count()
        assert joined.count() == 9000
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert tasks >= 3
