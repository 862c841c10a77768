"""First- and last-touch attribution of AI tools, and tool-level retention and conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.numeric import round_half_even
from eventlens.functions.time import days, epoch_micros, month_start, week_start
from eventlens.operators.asof import latest_before
from eventlens.operators.funnel import DEFAULT_STEPS, bounded, step_times
from eventlens.operators.retention import WEEK1
from eventlens.operators.windows import (
    LESSON,
    ONBOARDING,
    TOOL_USE,
    active_between,
    band_join,
    daily_activity,
    first_anchors,
    of_event,
    recent_anchors,
    retention_flags,
    timed,
)

FIRST_WEEK = (0, days(6))


def _touch_value() -> Column:
    """Ordering of touches: latest time, then a non-NULL tool over NULL, then the largest tool."""
    return F.struct(
        F.col("t").alias("at"),
        F.col("tool_id").isNotNull().alias("has_tool"),
        F.col("tool_id").alias("tool_id"),
    )


def last_touch(lessons: DataFrame, ev: DataFrame, touch: str = TOOL_USE) -> DataFrame:
    """For each (user_id, t) lesson row, the user's latest ``touch`` event strictly before it.

    Adds last_tool_t (microseconds, NULL when none) and last_tool_id; a NULL tool
    can win and then yields NULL. Ties in one instant go to the largest tool_id,
    NULL lowest.
    """
    touches = timed(of_event(ev, touch).select("user_id", "occurred_at", "tool_id"))
    out = latest_before(lessons, touches, _touch_value(), out="_touch")
    return out.withColumn("last_tool_t", F.col("_touch.at")).withColumn(
        "last_tool_id", F.col("_touch.tool_id")
    ).drop("_touch")


def top_groups(counts: DataFrame, key: str, count: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``count``; ties by ``key`` ascending, NULL last."""
    return counts.orderBy(F.desc(count), F.asc_nulls_last(key)).limit(k)


def funnel_lessons(
    ev: DataFrame,
    start: Column,
    end: Column,
    steps=DEFAULT_STEPS,
    within: int = days(15),
) -> DataFrame:
    """Distinct (user_id, t) of qualifying last-step events of the funnel anchored in [start, end)."""
    scoped = bounded(ev, start, end, len(steps), within)
    anchors = first_anchors(scoped, steps[0], start, end)
    return step_times(scoped, anchors, steps, within)[-1]


def top_last_touch(
    ev: DataFrame,
    start: Column,
    end: Column,
    conversions: str = "first",
    k: int = 5,
    steps=DEFAULT_STEPS,
    within: int = days(15),
    lessons: DataFrame | None = None,
) -> DataFrame:
    """Top ``k`` tools used last before funnel conversions: tool_id, used_before_create.

    ``conversions='first'`` takes each user's earliest qualifying lesson;
    ``'all'`` takes every distinct (user, lesson time). ``lessons`` may pass the
    funnel's stored last step, (user_id, t), to share it between jobs.
    """
    if lessons is None:
        lessons = funnel_lessons(ev, start, end, steps, within)
    if conversions == "first":
        lessons = lessons.groupBy("user_id").agg(F.min("t").alias("t"))
    elif conversions != "all":
        raise ValueError("conversions must be 'first' or 'all'")
    users = lessons.select("user_id").distinct()
    touch_rows = of_event(ev, steps[1]).join(users, "user_id", "left_semi")
    touched = last_touch(lessons, touch_rows, steps[1])
    counts = touched.groupBy(F.col("last_tool_id").alias("tool_id")).agg(
        F.count(F.lit(1)).alias("used_before_create")
    )
    return top_groups(counts, "tool_id", "used_before_create", k)


def lesson_touches(ev: DataFrame, lesson: str = LESSON, touch: str = TOOL_USE) -> DataFrame:
    """Every distinct (user, lesson time) with the tool used last before it.

    user_id, lesson_at, last_tool_at, last_tool_id, has_touch.
    """
    lessons = of_event(ev, lesson).select("user_id", "occurred_at").distinct()
    touched = last_touch(timed(lessons), ev, touch)
    return touched.select(
        "user_id",
        F.col("occurred_at").alias("lesson_at"),
        F.timestamp_micros("last_tool_t").alias("last_tool_at"),
        "last_tool_id",
        F.col("last_tool_t").isNotNull().alias("has_touch"),
    )


def last_touch_share(ev: DataFrame) -> DataFrame:
    """Share of lessons per last-touch tool and lesson month: lesson_month, tool_id, lessons, share."""
    touched = lesson_touches(ev)
    counts = touched.groupBy(
        month_start("lesson_at").alias("lesson_month"), F.col("last_tool_id").alias("tool_id")
    ).agg(F.count(F.lit(1)).alias("lessons"))
    month_total = F.sum("lessons").over(Window.partitionBy("lesson_month"))
    return counts.withColumn("share", F.col("lessons") / month_total)


def first_touch(ev: DataFrame, anchors: DataFrame, window=FIRST_WEEK, touch: str = TOOL_USE) -> DataFrame:
    """Per anchored user, the first non-NULL tool used in [s + lo, s + hi].

    user_id, first_tool_at, first_tool_id; ties in one instant go to the
    smallest tool_id. Users without one are absent.
    """
    uses = of_event(ev, touch).where(F.col("tool_id").isNotNull()).select(
        "user_id", "occurred_at", "tool_id"
    )
    inside = band_join(uses, anchors.select("user_id", "anchor_t"), *window)
    first = inside.groupBy("user_id").agg(F.min(F.struct("t", "tool_id")).alias("_f"))
    return first.select(
        "user_id",
        F.timestamp_micros(F.col("_f.t")).alias("first_tool_at"),
        F.col("_f.tool_id").alias("first_tool_id"),
    )


def _retention_by_tool(flags: DataFrame, firsts: DataFrame, group: list[str]) -> DataFrame:
    joined = firsts.join(flags.select("user_id", "retained", *[g for g in group if g in flags.columns]), "user_id")
    return (
        joined.groupBy(*group, F.col("first_tool_id").alias("tool_id"))
        .agg(F.count(F.lit(1)).alias("users"), F.count_if("retained").alias("retained_users"))
        .withColumn("retention_rate", round_half_even(F.col("retained_users") / F.col("users")))
    )


def retention_by_first_touch(
    ev: DataFrame,
    anchor: str = ONBOARDING,
    months: int = 6,
    window=WEEK1,
    daily: DataFrame | None = None,
) -> DataFrame:
    """Week-1 retention of recent signups by first tool: tool_id, users, retained_users, retention_rate.

    Signups count from the first day of the latest event's month minus
    ``months``; each user's anchor is their first signup from then on. Sorted by
    rate, descending.
    """
    anchors = recent_anchors(ev, anchor, months)
    flags = retention_flags(anchors, daily if daily is not None else daily_activity(ev), *window)
    out = _retention_by_tool(flags, first_touch(ev, anchors), [])
    return out.orderBy(F.desc("retention_rate"), F.asc("tool_id"))


def retention_by_first_touch_monthly(ev: DataFrame, anchor: str = ONBOARDING, window=WEEK1) -> DataFrame:
    """As ``retention_by_first_touch`` over the whole history, split by signup month."""
    anchors = first_anchors(ev, anchor).withColumn("signup_month", month_start("anchor_at"))
    flags = retention_flags(anchors, daily_activity(ev), *window)
    out = _retention_by_tool(flags, first_touch(ev, anchors), ["signup_month"])
    return out.select("signup_month", "tool_id", "users", "retained_users", "retention_rate")


def first_week_tools(ev: DataFrame, anchors: DataFrame, window=FIRST_WEEK) -> DataFrame:
    """Distinct (user_id, tool_id) of non-NULL tools used in [s + lo, s + hi]."""
    uses = of_event(ev, TOOL_USE).where(F.col("tool_id").isNotNull()).select(
        "user_id", "occurred_at", "tool_id"
    )
    return band_join(uses, anchors.select("user_id", "anchor_t"), *window).select(
        "user_id", "tool_id"
    ).distinct()


def tool_retention_lift(ev: DataFrame, anchor: str = ONBOARDING, window=WEEK1) -> DataFrame:
    """Week-1 retention of first-week users of each tool against everyone else.

    tool_id, users, retained_users, non_users, non_users_retained, lift (NULL
    when non_users or non_users_retained is 0).
    """
    anchors = first_anchors(ev, anchor)
    flags = retention_flags(anchors, daily_activity(ev), *window)
    n_users = flags.select(F.count(F.lit(1))).scalar()
    n_retained = flags.select(F.count_if("retained")).scalar()
    per_tool = (
        first_week_tools(ev, anchors)
        .join(flags.select("user_id", "retained"), "user_id")
        .groupBy("tool_id")
        .agg(F.count(F.lit(1)).alias("users"), F.count_if("retained").alias("retained_users"))
    )
    out = per_tool
    non_users = n_users - F.col("users")
    non_ret = n_retained - F.col("retained_users")
    lift = F.when(
        (non_users > 0) & (non_ret > 0),
        (F.col("retained_users") / F.col("users")) / (non_ret / non_users),
    )
    return out.select(
        "tool_id",
        "users",
        "retained_users",
        non_users.cast("long").alias("non_users"),
        non_ret.cast("long").alias("non_users_retained"),
        lift.alias("lift"),
    )


def tool_adoption(ev: DataFrame, anchor: str = ONBOARDING) -> DataFrame:
    """Share of each weekly cohort adopting each tool in its first week.

    cohort_week_start, tool_id, adopters, cohort_users, adoption_rate.
    """
    anchors = first_anchors(ev, anchor).withColumn("cohort_week_start", week_start("anchor_at"))
    sizes = anchors.groupBy("cohort_week_start").agg(F.count(F.lit(1)).alias("cohort_users"))
    adopters = (
        first_week_tools(ev, anchors)
        .join(anchors.select("user_id", "cohort_week_start"), "user_id")
        .groupBy("cohort_week_start", "tool_id")
        .agg(F.count(F.lit(1)).alias("adopters"))
    )
    return adopters.join(sizes, "cohort_week_start").select(
        "cohort_week_start",
        "tool_id",
        "adopters",
        "cohort_users",
        round_half_even(F.col("adopters") / F.col("cohort_users")).alias("adoption_rate"),
    )


def tool_to_lesson(ev: DataFrame, within: int = days(15)) -> DataFrame:
    """Per tool, first-time users who created a lesson within ``within`` after that first use.

    tool_id, users, converted, conversion_rate (3 places, halves to even).
    """
    firsts = (
        of_event(ev, TOOL_USE)
        .where(F.col("tool_id").isNotNull())
        .groupBy("user_id", "tool_id")
        .agg(F.min("occurred_at").alias("_f"))
        .withColumn("anchor_t", epoch_micros("_f"))
    )
    lessons = daily_activity(of_event(ev, LESSON))
    converted = active_between(
        firsts, lessons, 0, within, keys=("user_id", "tool_id"), lo_inclusive=False
    ).withColumn("_c", F.lit(True))
    return (
        firsts.join(converted, ["user_id", "tool_id", "anchor_t"], "left")
        .groupBy("tool_id")
        .agg(F.count(F.lit(1)).alias("users"), F.count("_c").alias("converted"))
        .withColumn("conversion_rate", round_half_even(F.col("converted") / F.col("users")))
    )
