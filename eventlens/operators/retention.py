"""Retention: weekly cohorts, retained users, matrices and day-N curves.

Retention looks for any event in a window after an anchor. Events are reduced
to one row per (user, day) first (``daily_activity``), so the heavy part is a
map-side partially aggregated scan, and every join after it has a bounded number
of rows per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.numeric import round_half_even
from eventlens.functions.time import DAY_MICROS, days, epoch_micros, week_start
from eventlens.operators.windows import (
    ONBOARDING,
    active_between,
    active_offsets,
    all_anchors,
    band_join,
    daily_activity,
    first_anchors,
    retention_flags,
)

WEEK1 = (days(7), days(13))


def cohort_members(
    ev: DataFrame, anchor: str = ONBOARDING, window=WEEK1, daily: DataFrame | None = None
) -> DataFrame:
    """User membership of weekly anchor cohorts with a per-user retention flag.

    Every anchor event makes the user a member of its Monday-based UTC week. A
    user is retained if some event lies in [s + lo, s + hi] for some anchor s of
    theirs, and then counts as retained in every cohort they belong to.
    Returns user_id, cohort_week_start, first_signup_in_week, retained.
    ``daily`` may pass a stored ``daily_activity(ev)`` to share it between jobs.
    """
    anchors = all_anchors(ev, anchor)
    retained = (
        active_between(anchors, daily if daily is not None else daily_activity(ev), *window)
        .select("user_id")
        .distinct()
        .withColumn("_r", F.lit(True))
    )
    members = anchors.groupBy("user_id", week_start("anchor_at").alias("cohort_week_start")).agg(
        F.min("anchor_at").alias("first_signup_in_week")
    )
    return members.join(retained, "user_id", "left").select(
        "user_id",
        "cohort_week_start",
        "first_signup_in_week",
        F.coalesce(F.col("_r"), F.lit(False)).alias("retained"),
    )


def cohort_retention(
    ev: DataFrame, anchor: str = ONBOARDING, window=WEEK1, daily: DataFrame | None = None
) -> DataFrame:
    """Week-1 retention by weekly cohort.

    cohort_week_start, total_users, retained_users, retention_rate (3 places,
    halves to even). Counts are taken at (cohort, user) grain, so no distinct
    count is needed.
    """
    members = cohort_members(ev, anchor, window, daily)
    return (
        members.groupBy("cohort_week_start")
        .agg(
            F.count(F.lit(1)).alias("total_users"),
            F.count_if("retained").alias("retained_users"),
        )
        .withColumn(
            "retention_rate",
            round_half_even(F.col("retained_users") / F.col("total_users")),
        )
        .orderBy("cohort_week_start")
    )


def retained_users(ev: DataFrame, anchor: str = ONBOARDING, window=WEEK1) -> DataFrame:
    """Per user with an anchor (first ever): whether and when they came back in the window.

    user_id, anchor_at, retained, first_return_at, events_in_window (rows in the
    window, repeats included).
    """
    anchors = first_anchors(ev, anchor)
    inside = band_join(ev.select("user_id", "occurred_at"), anchors.select("user_id", "anchor_t"), *window)
    back = inside.groupBy("user_id").agg(
        F.min("occurred_at").alias("first_return_at"), F.count(F.lit(1)).alias("n")
    )
    return anchors.join(back, "user_id", "left").select(
        "user_id",
        "anchor_at",
        F.col("first_return_at").isNotNull().alias("retained"),
        "first_return_at",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("events_in_window"),
    )


def retention_matrix(ev: DataFrame, anchor: str = ONBOARDING, weeks: int = 12) -> DataFrame:
    """Share of each weekly cohort active in each week 0..weeks after first anchor.

    Week k is [s + 7k days, s + 7(k+1) days). Every (cohort, k) appears.
    Returns cohort_week_start, week_offset, cohort_users, active_users, active_rate.
    """
    anchors = first_anchors(ev, anchor).withColumn("cohort_week_start", week_start("anchor_at"))
    active = active_offsets(anchors, daily_activity(ev), days(7), 0, weeks)
    per_cell = (
        active.join(anchors.select("user_id", "cohort_week_start"), "user_id")
        .groupBy("cohort_week_start", "offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = anchors.groupBy("cohort_week_start").agg(F.count(F.lit(1)).alias("cohort_users"))
    grid = sizes.select(
        "cohort_week_start", "cohort_users", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("offset")
    )
    return grid.join(per_cell, ["cohort_week_start", "offset"], "left").select(
        "cohort_week_start",
        F.col("offset").cast("int").alias("week_offset"),
        F.col("cohort_users").cast("long").alias("cohort_users"),
        F.coalesce(F.col("active_users"), F.lit(0)).cast("long").alias("active_users"),
        round_half_even(F.coalesce(F.col("active_users"), F.lit(0)) / F.col("cohort_users")).alias(
            "active_rate"
        ),
    )


def day_n_curve(ev: DataFrame, anchor: str = ONBOARDING, last_day: int = 30) -> DataFrame:
    """Day-N retention for n = 1..last_day over users with a first anchor.

    A user is eligible for day n when s + (n+1) days <= the latest event time,
    and active on day n with an event in [s + n days, s + (n+1) days).
    Returns day_n, eligible_users, active_users, rate (NULL without eligible users).
    """
    anchors = first_anchors(ev, anchor)
    latest = epoch_micros(ev.select(F.max("occurred_at")).scalar())
    active = active_offsets(anchors, daily_activity(ev), DAY_MICROS, 1, last_day).withColumn(
        "_active", F.lit(True)
    )
    per_user = anchors.select(
        "user_id", "anchor_t", F.explode(F.sequence(F.lit(1), F.lit(last_day))).alias("offset")
    ).where(F.col("anchor_t") + (F.col("offset") + 1) * F.lit(DAY_MICROS) <= latest)
    counted = (
        per_user.join(active, ["user_id", "offset"], "left")
        .groupBy("offset")
        .agg(F.count(F.lit(1)).alias("eligible_users"), F.count("_active").alias("active_users"))
    )
    grid = ev.sparkSession.range(1, last_day + 1).select(F.col("id").cast("int").alias("offset"))
    return grid.join(counted, "offset", "left").select(
        F.col("offset").cast("int").alias("day_n"),
        F.coalesce(F.col("eligible_users"), F.lit(0)).cast("long").alias("eligible_users"),
        F.coalesce(F.col("active_users"), F.lit(0)).cast("long").alias("active_users"),
        F.try_divide(F.col("active_users"), F.col("eligible_users")).alias("rate"),
    )


def first_anchor_profile(ev: DataFrame, anchor: str = ONBOARDING, start=None, end=None) -> DataFrame:
    """Per user with an anchor: first_onboarded_at, onboardings (distinct times), first in [start, end)."""
    rows = ev.where(F.col("event") == F.lit(anchor))
    in_period = F.col("occurred_at")
    if start is not None:
        cond = (in_period >= start) & (in_period < end)
    else:
        cond = F.lit(False)
    return rows.groupBy("user_id").agg(
        F.min("occurred_at").alias("first_onboarded_at"),
        F.count_distinct("occurred_at").alias("onboardings"),
        F.min(F.when(cond, F.col("occurred_at"))).alias("first_in_period"),
    )


def anchored_with_flags(ev: DataFrame, anchor: str = ONBOARDING, window=WEEK1, anchors=None) -> DataFrame:
    """First anchors (or the given ones) with their week-1 ``retained`` flag."""
    if anchors is None:
        anchors = first_anchors(ev, anchor)
    return retention_flags(anchors, daily_activity(ev), *window)
