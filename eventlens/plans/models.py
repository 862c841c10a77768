"""Model builds: keyed events, event-type and user dimensions, monthly fact table.

Each job replaces the tables of its earlier runs, which keep their names and their root
folder: ``tables_root``, or one below the session's shared folder. It returns the stored
table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import emails, modeling, parsing
from eventlens.operators.quality import unique_failures
from eventlens.plans.quality import stored_model_checks
from eventlens.session import use_utc
from eventlens.sources.models import publish_view
from eventlens.sources.named import Rebuild, rebuild_of
from eventlens.sources.tables import event_lines, tracked_events


def write_facts(ev: DataFrame, tables: Rebuild) -> DataFrame:
    """Write the fact table of these events by UTC month.

    Keys are long and don't compress, so they are made after the rows of a month have been
    brought together. Rows of one user are stored next to each other: their ids and keys then
    take little room, here and when later steps bring users together.
    """
    return tables.write(
        modeling.with_month(ev),
        "fct_events",
        ["month"],
        finish=lambda rows: modeling.key_events(
            rows.sortWithinPartitions("month", "user_id", "event"), "month"
        ).select(*modeling.FCT_COLUMNS, "month"),
    )


def build_models(stg: DataFrame, tables: Rebuild) -> dict[str, DataFrame]:
    """Key staged events and write int_events, dim_events, dim_users and fct_events.

    The keyed events are written once and the three marts are derived from the
    stored table. The fact table is partitioned by UTC month. The eight declared
    checks read the stored tables and are written to ``checks``. The staged events are published as the
    view ``stg_events`` (computed when read, not stored). Returns every table read back;
    their names switch to them once ``tables`` is released.
    """
    publish_view(stg, "stg_events")
    int_events = tables.write(modeling.key_events(stg.sortWithinPartitions("user_id", "event")), "int_events")
    built = {
        "int_events": int_events,
        "dim_events": tables.write(modeling.dim_events(int_events), "dim_events"),
        "dim_users": tables.write(modeling.dim_users(int_events), "dim_users"),
        "fct_events": write_facts(int_events.withColumnRenamed("event_description", "event"), tables),
    }
    checks = stored_model_checks(int_events, built["dim_events"], built["dim_users"])
    return built | {"checks": tables.write(checks, "checks")}


def staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events of every raw line (keeps file_name and line_no)."""
    lines = event_lines(spark, data_dir).select("file_name", "line_no", "raw")
    return parsing.stage_events(parsing.parse_events(lines))


def key_events(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Write the keyed intermediate events built from the tracked events."""
    use_utc(spark)
    tables = rebuild_of(spark, "key_events", tables_root)
    keyed = tables.write(modeling.key_events(tracked_events(spark, data_dir)), "int_events")
    tables.release()
    return keyed


def build_dim_events(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Write the event-type dimension and its uniqueness check on event_id."""
    use_utc(spark)
    tables = rebuild_of(spark, "dim_events", tables_root)
    keyed = modeling.key_events(tracked_events(spark, data_dir))
    dim = tables.write(modeling.dim_events(keyed), "dim_events")
    tables.write(modeling_check(dim, "dim_events", "event_id"), "dim_events_checks")
    tables.release()
    return dim


def build_dim_users(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Write the user dimension and its uniqueness check on user_id (expected to fail)."""
    use_utc(spark)
    tables = rebuild_of(spark, "dim_users", tables_root)
    keyed = modeling.key_events(tracked_events(spark, data_dir))
    dim = tables.write(modeling.dim_users(keyed), "dim_users")
    tables.write(modeling_check(dim, "dim_users", "user_id"), "dim_users_checks")
    tables.release()
    return dim


def build_fct_events(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Write the fact table partitioned by calendar month; returns its five columns."""
    use_utc(spark)
    tables = rebuild_of(spark, "fct_events", tables_root)
    fct = write_facts(tracked_events(spark, data_dir), tables)
    tables.release()
    return fct.select(*modeling.FCT_COLUMNS)


def user_email_history(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Write the emails of every user with the times they were valid; fails unless each user has one current email."""
    use_utc(spark)
    tables = rebuild_of(spark, "user_emails", tables_root)
    history = tables.write(emails.email_history(tracked_events(spark, data_dir)), "user_emails")
    wrong = emails.users_without_one_current_email(history).take(1)
    if wrong:
        raise ValueError(f"user {wrong[0].user_id!r} has {wrong[0].current} current emails; the earlier table stays")
    tables.release()
    return history


def build_event_models(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """The whole modelling job from raw lines: stage, key, write every model, run the checks."""
    use_utc(spark)
    tables = rebuild_of(spark, "event_models", tables_root)
    built = build_models(staged_lines(spark, data_dir).drop("file_name", "line_no"), tables)
    tables.release()
    return built["fct_events"].select(*modeling.FCT_COLUMNS)


def modeling_check(df: DataFrame, model: str, column: str) -> DataFrame:
    """One-row uniqueness check of ``column``: model, column_name, check_name, failures."""
    return unique_failures(df, column).select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit("unique").alias("check_name"),
        F.col("failures").cast("long"),
    )
