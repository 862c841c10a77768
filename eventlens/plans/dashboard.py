"""The scheduled dashboard refresh: load new files, rebuild the models, then every dashboard result."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import attribution, modeling, pairs, parsing, retention
from eventlens.operators import funnel as funnels
from eventlens.operators.quality import check_references
from eventlens.operators.windows import daily_activity, first_anchors
from eventlens.plans.analyses import FUNNEL_MONTH, FUNNEL_WITHIN, _month
from eventlens.plans.models import build_models, write_facts
from eventlens.session import new_run_dir, use_utc
from eventlens.sources.models import write_table
from eventlens.sources.named import Rebuild, rebuild_of
from eventlens.sources.tables import tracked_events
from eventlens.streaming.files import ingest_new_files


def dashboard_results(ev: DataFrame, store) -> dict[str, DataFrame]:
    """The six dashboard results computed from one event log.

    ``store(df, name)`` writes an intermediate table and returns it read back:
    the per-user daily activity (used by three results) and the funnel steps
    (used by three) are computed once.
    """
    start, end = _month(*FUNNEL_MONTH)
    daily = store(daily_activity(ev), "daily_activity")
    scoped = funnels.bounded(ev, start, end, len(funnels.DEFAULT_STEPS), FUNNEL_WITHIN)
    anchors = first_anchors(scoped, funnels.DEFAULT_STEPS[0], start, end)
    steps = funnels.step_times(
        scoped,
        anchors,
        funnels.DEFAULT_STEPS,
        FUNNEL_WITHIN,
        keep=lambda df, k: store(df, f"funnel_step_{k + 1}"),
    )
    lessons = steps[-1]
    return {
        "week1_cohort_retention": retention.cohort_retention(ev, daily=daily),
        "onboarding_funnel": funnels.funnel_counts(steps, funnels.DEFAULT_STEPS).select("step", "users"),
        "last_tool_before_first_lesson": attribution.top_last_touch(ev, start, end, "first", 5, lessons=lessons),
        "last_tool_before_each_lesson": attribution.top_last_touch(ev, start, end, "all", 5, lessons=lessons),
        "retention_by_first_tool": attribution.retention_by_first_touch(ev, daily=daily),
        "predictive_event_pairs": pairs.predictive_pairs(ev, daily=daily),
    }


def write_results(ev: DataFrame, tables: Rebuild) -> list[str]:
    """Write the six dashboard results of an event log, each under its own name; returns the names."""
    work = new_run_dir(ev.sparkSession, "dashboard-work")
    results = dashboard_results(ev, lambda df, name: write_table(df, f"{work}/{name}"))
    for name, df in results.items():
        tables.write(df, name)
    return list(results)


def refresh_dashboard_tables(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Rebuild fact and event-type dimension, then write every dashboard result table.

    All results read the same written fact and dimension files, so they share
    one snapshot even if new events land meanwhile, and all names switch to the new
    contents together. Returns result, rows.
    """
    use_utc(spark)
    tables = rebuild_of(spark, "dashboard", tables_root)
    tracked = tracked_events(spark, data_dir)
    fct = write_facts(tracked, tables)
    dim = tables.write(modeling.dim_events(modeling.key_events(tracked)), "dim_events")
    names = write_results(modeling.event_log(fct, dim), tables)
    released = tables.release().where(F.col("table_name").isin(names))
    return released.select(F.col("table_name").alias("result"), "rows")


def facts_without_dimension(models: dict[str, DataFrame]) -> DataFrame:
    """Stored facts whose event_id or user_id has no row in its dimension, with ``missing``, the dimension's name."""
    fct = models["fct_events"].select(*modeling.FCT_COLUMNS)
    keys = {"dim_events": "event_id", "dim_users": "user_id"}
    found = (check_references(fct, models[dim], key).withColumn("missing", F.lit(dim)) for dim, key in keys.items())
    return reduce(DataFrame.unionByName, found)


def load_files_and_refresh(spark: SparkSession, landing_dir: str, tables_root: str) -> DataFrame:
    """The nightly job: from newly landed export files to dashboards.

    Appends the lines of files not loaded before to raw_events, each file once, then rebuilds the
    models and the six dashboard results from it. The results leave out events dated after the newest
    loaded file arrived, which come from clocks that are wrong. Also stored are the eight declared
    checks (``checks``) and facts that point at no dimension row (``facts_without_dimension``).

    All tables lie below ``tables_root`` under lasting names (see ``eventlens.sources.named``): readers
    see either the last run's or this one's. A run that failed half way is made good by the next; one without new
    files gives the same contents again. Returns table_name, rows of all tables, and the number of the release.
    """
    use_utc(spark)
    tables = rebuild_of(spark, "nightly", tables_root)
    raw_path = f"{tables.root}/raw_events"
    raw = ingest_new_files(spark, landing_dir, raw_path, f"{tables.root}/raw_events_progress")
    tables.add("raw_events", raw_path)
    models = build_models(parsing.stage_events(parsing.parse_events(raw.select("raw"))), tables)
    tables.write(facts_without_dimension(models), "facts_without_dimension")
    newest = raw.agg(F.max("arrived_at")).first()[0]
    ev = modeling.event_log(models["fct_events"], models["dim_events"])
    write_results(ev.where(F.col("occurred_at") <= F.lit(newest)), tables)
    return tables.release().select("release", "table_name", "rows")
