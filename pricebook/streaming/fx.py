"""Exchange rates: accept successful US-dollar responses, one row per three-letter currency, and
keep the last loaded rate per currency, in batch or as rate files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators.merge import upsert
from pricebook.sources.files import rate_file_stream

FX_SCHEMA = "currency string, rate double, as_of timestamp, rate_date string"
FX_LOG = FX_SCHEMA + ", batch_id long"


def fx_rates(responses: DataFrame) -> DataFrame:
    """One row per currency code of each accepted response, stamped with its time."""
    ok = responses.where(F.col("success") & (F.col("base") == "USD"))
    rows = ok.select(F.explode("rates").alias("currency", "rate"),
                     F.timestamp_seconds("timestamp").alias("as_of"),
                     F.col("date").alias("rate_date"))
    return rows.where(F.length("currency") == 3)


def latest_rates(rates: DataFrame, extra_order: list[str] = ()) -> DataFrame:
    """The last loaded rate per currency: by ``extra_order``, then by response time."""
    order = F.struct(*[F.col(c) for c in extra_order], F.col("as_of"))
    best = rates.groupBy("currency").agg(F.max_by(F.struct("rate", "as_of", "rate_date"), order)
                                         .alias("r"))
    return best.select("currency", "r.rate", "r.as_of", "r.rate_date")


def load_fx_rates(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """The rate table after loading ``responses``: loaded currencies replaced, others kept."""
    return upsert(stored.select("currency", "rate", "as_of", "rate_date"),
                  latest_rates(fx_rates(responses)), ["currency"])


def run_fx_stream(spark: SparkSession, landing: str, log_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Write each micro-batch's newest rate per currency to the rate log (idempotent per batch)."""
    spark.createDataFrame([], FX_LOG).drop("batch_id").write.mode("ignore").parquet(log_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest_rates(fx_rates(batch)).write.mode("overwrite") \
            .parquet(f"{log_path}/batch_id={batch_id}")

    query = rate_file_stream(spark, landing, max_files_per_trigger).writeStream \
        .foreachBatch(write_batch).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()


def current_rates(spark: SparkSession, log_path: str, stored: DataFrame | None = None) -> DataFrame:
    """The rate table after the stream: newest logged rate per currency over the stored table."""
    log = spark.read.schema(FX_LOG).parquet(log_path)
    latest = latest_rates(log, ["batch_id"])
    if stored is None:
        return latest
    return upsert(stored.select("currency", "rate", "as_of", "rate_date"), latest, ["currency"])
