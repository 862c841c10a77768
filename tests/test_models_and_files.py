"""Model builds, file rewrites and the late-line refresh, checked by round trips."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventlens.functions.keys import surrogate_key
from eventlens.plans import incremental, models


def test_surrogate_key_values(spark):
    row = spark.createDataFrame([("Finish onboarding", "a")], "event string, user_id string").select(
        surrogate_key("event").alias("k"), surrogate_key(surrogate_key("event"), F.col("user_id")).alias("u")
    ).first()
    assert row.k == "2c30e6d8a497cb725120b490ef4873e3"
    assert row.u == "6845c7cbd6ab87c67b2de9eb4a7504d4"


def test_fact_keeps_every_row_and_is_partitioned_by_month(spark, data_dir_of):
    data_dir = data_dir_of("odd")
    fct = models.build_fct_events(spark, data_dir)
    n = pq.read_metadata(f"{data_dir}/tracked_events.parquet").num_rows
    assert fct.count() == n
    files = fct.inputFiles()
    assert files and all("/month=" in f for f in files)


def test_event_models_from_raw_lines(spark, data_dir_of):
    data_dir = data_dir_of("sf0.001")
    fct = models.build_event_models(spark, data_dir)
    n = pq.read_metadata(f"{data_dir}/event_lines.parquet").num_rows
    assert fct.count() == n
    assert fct.columns == ["unique_id", "event_id", "user_id", "tool_id", "occurred_at"]
    # Every model is reachable from SQL by name; the staging view holds one row per line.
    assert spark.sql("SELECT count(*) FROM stg_events").first()[0] == n
    assert spark.sql("SELECT count(*) FROM fct_events").first()[0] == n
    assert spark.sql("SELECT count(*) FROM checks").first()[0] == 8
    for name in ("int_events", "dim_events", "dim_users"):
        assert spark.catalog.tableExists(name)
    from eventlens.plans.quality import model_checks

    direct = model_checks(models.staged_lines(spark, data_dir))
    assert sorted(map(tuple, spark.table("checks").collect())) == sorted(map(tuple, direct.collect()))


def test_late_refresh_equals_full_rebuild(spark, data_dir_of):
    data_dir = data_dir_of("sf0.001")
    from eventlens.session import new_run_dir
    from eventlens.sources.models import write_table
    from eventlens.sources.tables import event_lines

    out = new_run_dir(spark, "late-test")
    lines = event_lines(spark, data_dir)
    cutoff = F.lit(incremental.LATE_CUTOFF)
    write_table(incremental.fact_rows(lines.where(F.col("arrived_at") < cutoff)), f"{out}/fct", ["month"])
    # Months are compared as day numbers: millisecond times fall in years Python dates cannot hold.
    before = {
        r.m: r.n
        for r in spark.read.parquet(f"{out}/fct")
        .groupBy(F.unix_date("month").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    late = lines.where(F.col("arrived_at") >= cutoff)
    refreshed = incremental.refresh_fact_partitions(late, f"{out}/fct", f"{out}/staging")
    rewritten = {r.m: r.rows for r in refreshed.select(F.unix_date("month").alias("m"), "rows").collect()}
    touched = {r.m for r in incremental.fact_rows(late).select(F.unix_date("month").alias("m")).distinct().collect()}
    assert set(rewritten) == touched
    after = spark.read.parquet(f"{out}/fct")
    full = incremental.fact_rows(lines)
    cols = ["unique_id", "event_id", "user_id", "tool_id", "occurred_at", "month"]
    assert after.select(*cols).exceptAll(full.select(*cols)).count() == 0
    assert full.select(*cols).exceptAll(after.select(*cols)).count() == 0
    for month, n in before.items():
        if month not in touched:
            assert after.where(F.unix_date("month") == month).count() == n


def test_dashboard_results_equal_the_standalone_jobs(spark, data_dir_of, tmp_path):
    from eventlens.operators import modeling
    from eventlens.plans import analyses, dashboard
    from eventlens.sources.tables import tracked_events
    from tests.compare import assert_same, spark_rows

    data_dir = data_dir_of("sf0.01")
    keyed = modeling.key_events(tracked_events(spark, data_dir))
    ev = modeling.event_log(modeling.with_month(modeling.fct_events(keyed)), modeling.dim_events(keyed))

    def store(df, name):
        path = str(tmp_path / name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    results = dashboard.dashboard_results(ev, store)
    assert len(results) == 6
    for name, df in results.items():
        assert_same(spark_rows(df), spark_rows(getattr(analyses, name)(spark, data_dir)))
    counts = {r.result: r.rows for r in dashboard.refresh_dashboard_tables(spark, data_dir).collect()}
    assert counts == {name: df.count() for name, df in results.items()}
