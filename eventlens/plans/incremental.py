"""Refreshing the monthly fact partitions touched by late-arriving lines."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import dates_in, distinct_day_numbers
from eventlens.operators import modeling, parsing
from eventlens.session import new_run_dir, use_utc
from eventlens.sources.models import write_table
from eventlens.sources.tables import event_lines

LATE_CUTOFF = datetime(2023, 7, 1, tzinfo=timezone.utc)


def fact_rows(lines: DataFrame) -> DataFrame:
    """Fact rows (with their month) of raw lines: stage, key, project."""
    staged = parsing.stage_events(parsing.parse_events(lines.select("raw")))
    return modeling.with_month(modeling.fct_events(modeling.key_events(staged)))


def refresh_fact_partitions(new_lines: DataFrame, fct_path: str, staging: str) -> DataFrame:
    """Rewrite only the month partitions of the fact table at ``fct_path`` that new lines fall in.

    Each touched month is rebuilt as its stored rows plus the new rows; untouched
    months are not written. The touched months are collected (one value per calendar
    month) and filter the partition column, so only their folders are read. The new
    contents go to ``staging`` first, because a table cannot be overwritten
    while it is being read. Returns month, rows for every rewritten month.
    """
    spark = new_lines.sparkSession
    new_rows = fact_rows(new_lines)
    new_rows.write.mode("overwrite").parquet(f"{staging}/new")
    new_rows = spark.read.parquet(f"{staging}/new")
    # One value per calendar month touched: bounded by the calendar, not by data volume.
    months = distinct_day_numbers(new_rows, "month")
    stored = spark.read.parquet(fct_path).where(dates_in("month", months))
    merged = stored.select(*modeling.FCT_COLUMNS, "month").unionByName(
        new_rows.select(*modeling.FCT_COLUMNS, "month")
    )
    merged.write.mode("overwrite").partitionBy("month").parquet(f"{staging}/merged")
    rebuilt = spark.read.parquet(f"{staging}/merged")
    (
        rebuilt.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(fct_path)
    )
    return rebuilt.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


def refresh_models_after_late_lines(
    spark: SparkSession, data_dir: str, cutoff: datetime = LATE_CUTOFF
) -> DataFrame:
    """Build the fact table from files landed before ``cutoff``, then refresh it with the rest.

    Returns month, rows for the month partitions rewritten by the refresh.
    """
    use_utc(spark)
    out = new_run_dir(spark, "late_refresh")
    lines = event_lines(spark, data_dir)
    early = lines.where(F.col("arrived_at") < F.lit(cutoff))
    late = lines.where(F.col("arrived_at") >= F.lit(cutoff))
    write_table(fact_rows(early), f"{out}/fct_events", ["month"])
    return refresh_fact_partitions(late, f"{out}/fct_events", f"{out}/staging")
