"""Product-usage tables: active users, daily counts, heavy accounts, tool usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import utc_date, week_start
from eventlens.operators.windows import TOOL_USE, of_event


def weekly_active_users(ev: DataFrame) -> DataFrame:
    """Distinct users and rows per UTC Monday-based week: week_start, active_users, events."""
    per_user = ev.groupBy(week_start("occurred_at").alias("week_start"), "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_user.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("n").alias("events")
    )


def weekly_growth(ev: DataFrame) -> DataFrame:
    """Active users of each week by what they did before, and those lost since the week before.

    week_start, active_users, new_users (never active before), retained_users (active in the week
    directly before), returning_users (active earlier only), lost_users (active in the week directly
    before, but not in this one). Weeks without events are left out.
    """
    weeks = ev.select("user_id", week_start("occurred_at").alias("week_start")).distinct()
    gap = F.date_diff("week_start", F.lag("week_start").over(Window.partitionBy("user_id").orderBy("week_start")))
    state = F.when(gap.isNull(), "new").when(gap == 7, "retained").otherwise("returning")
    # Each active user also counts in the following week, as one who was there before it.
    here = F.struct("week_start", "state")
    week_later = F.struct(F.date_add("week_start", 7).alias("week_start"), F.lit("before").alias("state"))
    counted = weeks.withColumn("state", state).select(F.explode(F.array(here, week_later)).alias("x")).select("x.*")
    states = ("new", "retained", "returning", "before")
    totals = counted.groupBy("week_start").agg(*(F.count_if(F.col("state") == s).alias(s) for s in states))
    active = F.col("new") + F.col("retained") + F.col("returning")
    return totals.where(active > 0).select(
        "week_start",
        active.alias("active_users"),
        *(F.col(s).alias(f"{s}_users") for s in states[:3]),
        (F.col("before") - F.col("retained")).alias("lost_users"),
    )


def daily_event_counts(ev: DataFrame) -> DataFrame:
    """Rows and distinct users per (UTC day, event): day, event, events, users."""
    per_user = ev.groupBy(utc_date("occurred_at").alias("day"), "event", "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_user.groupBy("day", "event").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("users")
    )


def top_active_users(ev: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with most rows: user_id, events, active_days, max_events_one_second."""
    per_second = ev.groupBy("user_id", "occurred_at").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_second.groupBy("user_id").agg(
        F.sum("n").alias("events"),
        F.count_distinct(utc_date("occurred_at")).alias("active_days"),
        F.max("n").alias("max_events_one_second"),
    )
    return per_user.orderBy(F.desc("events"), F.asc("user_id")).limit(k)


def tool_usage_by_week(ev: DataFrame) -> DataFrame:
    """Uses, distinct users and the busiest user's share per (week, tool).

    week_start, tool_id (NULL is a group), uses, users, top_user_share.
    """
    per_user = (
        of_event(ev, TOOL_USE)
        .groupBy(week_start("occurred_at").alias("week_start"), "tool_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_user.groupBy("week_start", "tool_id")
        .agg(F.sum("n").alias("uses"), F.count(F.lit(1)).alias("users"), F.max("n").alias("_top"))
        .withColumn("top_user_share", F.col("_top") / F.col("uses"))
        .drop("_top")
    )
