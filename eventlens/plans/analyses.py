"""Dashboard analyses and behavioural building blocks over the tracked events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import days, utc_instant
from eventlens.operators import attribution, conversion, pairs, paths, retention, usage, windows
from eventlens.operators import funnel as funnels
from eventlens.session import use_utc
from eventlens.sources.tables import tracked_events

# The dashboard's reporting month and funnel limits.
FUNNEL_MONTH = (2023, 4)
FUNNEL_WITHIN = days(15)
CUSTOM_STEPS = ("Finish onboarding", "Used AI Tool", "Create Lesson", "Share Lesson")


def _month(year: int, month: int):
    nxt = (year + (month == 12), month % 12 + 1)
    return utc_instant(year, month), utc_instant(*nxt)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracked events with the session pinned to UTC."""
    use_utc(spark)
    return tracked_events(spark, data_dir)


def week1_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-1 retention per weekly onboarding cohort (every onboarding counts)."""
    return retention.cohort_retention(events(spark, data_dir))


def signup_cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in each weekly onboarding cohort with their week-1 retention flag."""
    return retention.cohort_members(events(spark, data_dir))


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboarded in April 2023, then a tool use within 15 days, then a lesson within 15 days of one."""
    start, end = _month(*FUNNEL_MONTH)
    out = funnels.funnel(events(spark, data_dir), funnels.DEFAULT_STEPS, start, end, FUNNEL_WITHIN)
    return out.select("step", "users")


def funnel_custom_steps(spark: SparkSession, data_dir: str, steps=CUSTOM_STEPS) -> DataFrame:
    """A funnel over a given list of event names (default ends with sharing the lesson)."""
    start, end = _month(*FUNNEL_MONTH)
    return funnels.funnel(events(spark, data_dir), steps, start, end, FUNNEL_WITHIN)


def funnel_every_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-step funnel for every month with an onboarding."""
    out = funnels.monthly_funnel(events(spark, data_dir), funnels.DEFAULT_STEPS, FUNNEL_WITHIN)
    return out.select("month", "step", "users")


def funnel_step_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per April-2023 funnel user: anchor, first tool use and first lesson that qualify."""
    ev = events(spark, data_dir)
    start, end = _month(*FUNNEL_MONTH)
    scoped = funnels.bounded(ev, start, end, 3, FUNNEL_WITHIN)
    anchors = windows.first_anchors(scoped, funnels.DEFAULT_STEPS[0], start, end)
    _, tools, lessons = funnels.step_times(scoped, anchors, funnels.DEFAULT_STEPS, FUNNEL_WITHIN)
    first_tool = tools.groupBy("user_id").agg(F.min("t").alias("_tool"))
    lesson_stats = lessons.groupBy("user_id").agg(
        F.min("t").alias("_lesson"), F.count(F.lit(1)).alias("_n")
    )
    return (
        anchors.join(first_tool, "user_id", "left")
        .join(lesson_stats, "user_id", "left")
        .select(
            "user_id",
            "anchor_at",
            F.timestamp_micros("_tool").alias("first_tool_at"),
            F.timestamp_micros("_lesson").alias("first_lesson_at"),
            F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("qualifying_lessons"),
        )
    )


def last_tool_before_first_lesson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five tools used last before each funnel user's first qualifying lesson."""
    start, end = _month(*FUNNEL_MONTH)
    return attribution.top_last_touch(events(spark, data_dir), start, end, "first", 5)


def last_tool_before_each_lesson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five tools used last before every qualifying lesson of funnel users."""
    start, end = _month(*FUNNEL_MONTH)
    return attribution.top_last_touch(events(spark, data_dir), start, end, "all", 5)


def lesson_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lesson with the tool used last before it, over the whole history."""
    return attribution.lesson_touches(events(spark, data_dir))


def last_touch_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's lessons attributed to each tool by last touch."""
    return attribution.last_touch_share(events(spark, data_dir))


def retention_by_first_tool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-1 retention of signups of the last six months by first tool used in week one."""
    return attribution.retention_by_first_touch(events(spark, data_dir))


def retention_by_first_tool_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-1 retention by first tool and signup month over the whole history."""
    return attribution.retention_by_first_touch_monthly(events(spark, data_dir))


def first_tool_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each onboarded user's first tool used within six days of first onboarding."""
    ev = events(spark, data_dir)
    anchors = windows.first_anchors(ev)
    firsts = attribution.first_touch(ev, anchors)
    return anchors.join(firsts, "user_id").select(
        "user_id", "anchor_at", "first_tool_at", "first_tool_id"
    )


def tool_use_retention_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-1 retention of each tool's first-week users against the other onboarded users."""
    return attribution.tool_retention_lift(events(spark, data_dir))


def tool_adoption_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each weekly cohort that used each tool in its first week."""
    return attribution.tool_adoption(events(spark, data_dir))


def tool_to_lesson_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tool, first-time users who created a lesson within 15 days."""
    return attribution.tool_to_lesson(events(spark, data_dir))


def predictive_event_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 pairs of early event types by retention-weighted support."""
    return pairs.predictive_pairs(events(spark, data_dir))


def event_pair_precision_recall_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and lift of each early event pair."""
    return pairs.pair_metrics(events(spark, data_dir))


def predictive_single_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single early event types scored as retention predictors."""
    return pairs.predictive_events(events(spark, data_dir))


def user_early_event_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, each pair of distinct early event types, with the retention flag."""
    return pairs.user_event_pairs(events(spark, data_dir))


def early_window_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and event type, rows and first time in days 1 to 6 after first onboarding."""
    return pairs.early_event_counts(events(spark, data_dir))


def first_onboarding_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first onboarding, number of onboarding times, and first in April 2023."""
    start, end = _month(*FUNNEL_MONTH)
    out = retention.first_anchor_profile(events(spark, data_dir), start=start, end=end)
    return out.withColumnRenamed("first_in_period", "first_in_april_2023")


def recent_onboarded_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users onboarded since six months before the latest month, with their first such time."""
    ev = events(spark, data_dir)
    start = windows.lookback_start(ev, 6)
    onboard = windows.of_event(ev, windows.ONBOARDING)
    per_user = onboard.groupBy("user_id").agg(
        F.min(F.when(F.col("occurred_at") >= start, F.col("occurred_at"))).alias("anchor_at"),
        F.count_if(F.col("occurred_at") < start).alias("_before"),
    )
    return per_user.where(F.col("anchor_at").isNotNull()).select(
        "user_id", "anchor_at", (F.col("_before") > 0).alias("onboarded_before_start")
    )


def week1_retained_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per onboarded user, whether and when they returned 7 to 13 days after first onboarding."""
    return retention.retained_users(events(spark, data_dir))


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each weekly cohort active in each of the 13 weeks after first onboarding."""
    return retention.retention_matrix(events(spark, data_dir))


def day_n_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of eligible users active on each day 1..30 after first onboarding."""
    return retention.day_n_curve(events(spark, data_dir))


def time_to_first_lesson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per onboarded user, time from first onboarding to the first lesson after it."""
    return conversion.time_to_first(events(spark, data_dir))


def time_to_first_lesson_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of time to first lesson per monthly cohort."""
    return conversion.time_to_lesson_quantiles(events(spark, data_dir))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users and rows per week over the whole history."""
    return usage.weekly_active_users(events(spark, data_dir))


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct users per day and event name."""
    return usage.daily_event_counts(events(spark, data_dir))


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most active users, to spot shared, test or automated accounts."""
    return usage.top_active_users(events(spark, data_dir), 100)


def tool_usage_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly uses, users and busiest user's share per tool."""
    return usage.tool_usage_by_week(events(spark, data_dir))


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, retained, returning and lost users of every week."""
    return usage.weekly_growth(events(spark, data_dir))


def sessionized_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of every user, ended by 30 minutes without an event."""
    return paths.sessions(events(spark, data_dir))


def next_event_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What users do within 30 minutes after each kind of event, or that they leave."""
    return paths.event_flows(events(spark, data_dir))
