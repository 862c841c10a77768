"""Input tables, one Parquet file or folder per table below a data folder.

Readers select only the columns the jobs use, so Parquet scans stay narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRACKED_EVENTS_COLUMNS = ["event", "occurred_at", "user_id", "user_email", "tool_id"]
EVENT_LINES_COLUMNS = ["file_name", "line_no", "arrived_at", "raw"]
EVENT_CATALOG_COLUMNS = ["event_name", "description", "category", "tracked_since"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tracked_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events: event, occurred_at, user_id, user_email, tool_id."""
    return read_table(spark, data_dir, "tracked_events").select(*TRACKED_EVENTS_COLUMNS)


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON lines as landed: file_name, line_no, arrived_at, raw."""
    return read_table(spark, data_dir, "event_lines").select(*EVENT_LINES_COLUMNS)


def event_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated event names: event_name, description, category, tracked_since."""
    return read_table(spark, data_dir, "event_catalog").select(*EVENT_CATALOG_COLUMNS)
