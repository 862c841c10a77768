"""Plan shape: analyses stay in the JVM, pair nothing with everything, and prune columns."""

from __future__ import annotations

import re

import pytest

from eventlens.plans import analyses, quality

PLANS = [
    analyses.week1_cohort_retention,
    analyses.onboarding_funnel,
    analyses.last_tool_before_first_lesson,
    analyses.last_tool_before_each_lesson,
    analyses.retention_by_first_tool,
    analyses.predictive_event_pairs,
    analyses.event_pair_precision_recall_lift,
    analyses.tool_use_retention_lift,
    analyses.lesson_last_touch,
    analyses.cohort_retention_matrix,
    analyses.day_n_retention_curve,
    analyses.time_to_first_lesson_quantiles,
    analyses.funnel_every_month,
    quality.run_model_checks,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _physical(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + qe.sparkPlan().toString()


@pytest.mark.parametrize("job", PLANS, ids=lambda f: f.__name__)
def test_plan_shape(spark, data_dir_of, job):
    df = job(spark, data_dir_of("sf0.001"))
    plan = _physical(df)
    for word in FORBIDDEN:
        assert word not in plan, f"{word} in plan of {job.__name__}"
    if job is not quality.run_model_checks:
        schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
        assert schemas, "no Parquet scan found"
        assert all("user_email" not in s for s in schemas), schemas


def test_dates_in_reads_only_matching_partitions(spark, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from eventlens.functions.time import dates_in, distinct_day_numbers

    rows = [(dt.date(2023, 1, 1) + dt.timedelta(days=i % 20), i) for i in range(200)]
    rows.append((None, -1))
    path = str(tmp_path / "by_day")
    spark.createDataFrame(rows, "day date, v long").write.partitionBy("day").parquet(path)
    # A day far beyond Python's date range, as a time in milliseconds read as seconds gives.
    far = spark.range(1).select(
        F.date_from_unix_date(F.lit(20_000_000)).alias("day"), F.lit(-2).cast("long").alias("v")
    )
    far.write.mode("append").partitionBy("day").parquet(path)
    table = spark.read.parquet(path)
    wanted = table.where(F.col("v").isin(0, 1, -1, -2))
    numbers = distinct_day_numbers(wanted, "day")
    assert sorted(n for n in numbers if n is not None) == [19358, 19359, 20_000_000]
    picked = table.where(dates_in("day", numbers))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "unix_date(day" in re.search(r"PartitionFilters: \[[^\]]*\]", plan).group(0)
    got = sorted(r["v"] for r in picked.select("v").collect())
    assert got == sorted([-2, -1] + [i for i in range(200) if i % 20 in (0, 1)])


def test_prediction_scores_stored_features(spark, data_dir_of):
    from eventlens.plans import extras

    scored = extras.predict_week1_retention(spark, data_dir_of("sf0.001"))
    assert scored.inputFiles() and all("/retention-features-" in f for f in scored.inputFiles())
    assert "Exchange" not in _physical(scored)


def test_exploded_days_are_never_broadcast(spark):
    from eventlens.functions.time import days
    from eventlens.operators import funnel, windows

    ev = spark.range(9).selectExpr(
        "concat('u', id % 3) user_id", "timestamp_seconds(id * 86400) occurred_at",
        "element_at(array('Finish onboarding', 'Used AI Tool', 'Create Lesson'), int(id / 3) + 1) event",
    )
    anchors = windows.first_anchors(ev)
    steps = funnel.step_times(ev, anchors, funnel.DEFAULT_STEPS, days(15))
    for df in (steps[-1], windows.active_between(anchors, windows.daily_activity(ev), days(1), days(9))):
        plan = _physical(df)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert df.count() == 3
