"""Daily event counts kept up to date from a stream of staged events, late lines included.

A streaming aggregation keeps the exact number of lines per (day, event,
user_id) in its state store and emits the changed totals each micro-batch. Each
batch adds them to a table as a version of its own. Nothing that is stored is
read back or overwritten by later batches, so a failed batch can't harm older
counts, and replaying it writes the same version again. Readers take the newest
total of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_date

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


VERSION = "version"


def _add_version(table: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.select("day", "event", "user_id", "n").write.mode("overwrite").parquet(f"{table}/{VERSION}={batch_id}")

    return apply


def latest_totals(spark: SparkSession, table: str) -> DataFrame:
    """The newest total of every day, event and user: day, event, user_id, n."""
    return spark.read.parquet(table).groupBy("day", "event", "user_id").agg(F.max_by("n", VERSION).alias("n"))


def maintain_daily_user_counts(
    spark: SparkSession, staged: DataFrame, table: str, checkpoint: str
) -> DataFrame:
    """Run the stream of staged events until no input is left, updating ``table``.

    Returns the newest totals: day, event, user_id, n.
    """
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    totals = staged.groupBy(
        utc_date("occurred_at").alias("day"), "event", "user_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_add_version(table))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_totals(spark, table)


def daily_counts_from_totals(totals: DataFrame) -> DataFrame:
    """Daily rows and distinct users per event from per-user totals: day, event, events, users."""
    return totals.groupBy("day", "event").agg(
        F.sum("n").cast("long").alias("events"), F.count(F.lit(1)).alias("users")
    )
