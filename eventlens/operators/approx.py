"""Approximate variants for long histories: sketches instead of exact distinct counts.

Theta sketches are exact while a group holds fewer distinct values than the
sketch's nominal entries (2**lg_k) and otherwise have a relative standard error
of about 1/sqrt(2**lg_k). Sketches merge across tasks, so nothing is gathered
per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import month_start, week_start
from eventlens.operators.conversion import time_to_first
from eventlens.operators.retention import WEEK1
from eventlens.operators.windows import (
    ONBOARDING,
    TOOL_USE,
    active_between,
    all_anchors,
    daily_activity,
    of_event,
)

DEFAULT_LG_K = 14


def approx_distinct(col: Column | str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Theta-sketch estimate of the number of distinct non-NULL string values.

    Sketches skip empty strings, so every value is prefixed first: '' stays a
    value of its own and NULL is still ignored.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("v:"), c), lg_k))


def approx_weekly_active_users(ev: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct users per (week_start, event): week_start, event, approx_users."""
    return ev.groupBy(week_start("occurred_at").alias("week_start"), "event").agg(
        approx_distinct("user_id", lg_k).cast("long").alias("approx_users")
    )


def approx_cohort_retention(
    ev: DataFrame, anchor: str = ONBOARDING, window=WEEK1, lg_k: int = 16
) -> DataFrame:
    """Week-1 cohort retention with sketched user counts.

    Cohorts and retention are those of ``cohort_retention``; the per-cohort
    distinct counts come from sketches over the anchor rows directly, without a
    distinct (user, week) shuffle. The rate is the ratio of the estimates,
    clipped to [0, 1].
    """
    anchors = all_anchors(ev, anchor)
    hits = (
        active_between(anchors, daily_activity(ev), *window)
        .select("user_id")
        .distinct()
        .withColumn("_r", F.lit(True))
    )
    rows = anchors.join(hits, "user_id", "left").select(
        week_start("anchor_at").alias("cohort_week_start"), "user_id", "_r"
    )
    out = rows.groupBy("cohort_week_start").agg(
        approx_distinct("user_id", lg_k).cast("long").alias("total_users"),
        approx_distinct(F.when(F.col("_r"), F.col("user_id")), lg_k).cast("long").alias("retained_users"),
    )
    rate = F.least(F.lit(1.0), F.try_divide(F.col("retained_users"), F.col("total_users")))
    return out.withColumn("retention_rate", F.coalesce(rate, F.lit(0.0)))


def approx_time_to_lesson_quantiles(ev: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of seconds to first lesson per monthly cohort.

    cohort_month, converters (exact), p50_seconds, p90_seconds. The rank error
    of each quantile is at most 1/accuracy of the cohort size.
    """
    times = time_to_first(ev).where(F.col("seconds_to_lesson").isNotNull())
    q = F.percentile_approx("seconds_to_lesson", [0.5, 0.9], accuracy)
    return (
        times.groupBy(month_start("onboarded_at").alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("converters"), q.alias("_q"))
        .select(
            "cohort_month",
            "converters",
            F.col("_q")[0].cast("long").alias("p50_seconds"),
            F.col("_q")[1].cast("long").alias("p90_seconds"),
        )
    )


def approx_top_tools(ev: DataFrame, k: int = 10, max_items_tracked: int = 10_000) -> DataFrame:
    """Most used tools per month from one frequent-items sketch per month: month, tool_id, approx_uses.

    Counts are exact while a month has fewer distinct tools than the sketch
    tracks; otherwise their error is bounded by a small share of the month's uses.
    """
    uses = of_event(ev, TOOL_USE).where(F.col("tool_id").isNotNull())
    top = uses.groupBy(month_start("occurred_at").alias("month")).agg(
        F.expr(f"approx_top_k(tool_id, {int(k)}, {int(max_items_tracked)})").alias("_top")
    )
    return top.select("month", F.explode("_top").alias("_t")).select(
        "month", F.col("_t.item").alias("tool_id"), F.col("_t.count").cast("long").alias("approx_uses")
    )
