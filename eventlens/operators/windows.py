"""Anchors and time windows relative to them, written to survive one very busy user.

A per-user window over raw events would send all of one user's rows to one
task. Instead:

* ``band_join`` joins events to anchors on user_id and stretches of days as long as
  the window. Each anchor is exploded into the two stretches its window touches, so a
  busy user's events spread over as many tasks as they have active stretches.
* ``daily_activity`` reduces events to one row per (user, day) with the first
  and last event time (map-side partial aggregation). For a window at least one
  day long, some event lies in the window exactly when the first or the last
  event of some day does, because a day meets such a window in a prefix, a
  suffix or the whole day. ``active_between`` and ``active_offsets`` use this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import DAY_MICROS, bucket_of, epoch_micros, utc_date

ONBOARDING = "Finish onboarding"
TOOL_USE = "Used AI Tool"
LESSON = "Create Lesson"


def timed(ev: DataFrame, ts: str = "occurred_at", out: str = "t") -> DataFrame:
    """Add ``t``: epoch microseconds of the event time."""
    return ev.withColumn(out, epoch_micros(ts))


def of_event(ev: DataFrame, name: str) -> DataFrame:
    """Rows whose event text equals ``name`` exactly."""
    return ev.where(F.col("event") == F.lit(name))


def first_anchors(
    ev: DataFrame,
    anchor: str = ONBOARDING,
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Each user's earliest ``anchor`` event in [start, end): user_id, anchor_at, anchor_t.

    The bounds filter before the minimum, so the anchor is the first one in the
    period, not the user's first ever.
    """
    rows = of_event(ev, anchor)
    if start is not None:
        rows = rows.where(F.col("occurred_at") >= start)
    if end is not None:
        rows = rows.where(F.col("occurred_at") < end)
    return (
        rows.groupBy("user_id")
        .agg(F.min("occurred_at").alias("anchor_at"))
        .withColumn("anchor_t", epoch_micros("anchor_at"))
    )


def all_anchors(ev: DataFrame, anchor: str = ONBOARDING) -> DataFrame:
    """Every distinct (user_id, anchor time) of ``anchor`` events: user_id, anchor_at, anchor_t."""
    return (
        of_event(ev, anchor)
        .select("user_id", F.col("occurred_at").alias("anchor_at"))
        .distinct()
        .withColumn("anchor_t", epoch_micros("anchor_at"))
    )


def lookback_start(ev: DataFrame, months: int = 6) -> Column:
    """First day of the month of the latest event, minus ``months``, as a UTC timestamp.

    Evaluated as a scalar subquery over ``ev``; never the wall clock.
    """
    latest = ev.select(F.max("occurred_at")).scalar()
    month = F.add_months(F.trunc(utc_date(latest), "month"), -months)
    return F.timestamp_seconds(F.unix_date(month).cast("long") * F.lit(86_400))


def recent_anchors(ev: DataFrame, anchor: str = ONBOARDING, months: int = 6) -> DataFrame:
    """Each user's first ``anchor`` event on or after ``lookback_start(ev, months)``.

    user_id, anchor_at, anchor_t. The lookback counts back from the start of
    the latest event's month, so six months span seven calendar months.
    """
    return first_anchors(ev, anchor, start=lookback_start(ev, months))


def daily_activity(ev: DataFrame) -> DataFrame:
    """One row per (user_id, UTC day) with events: user_id, day, first_t, last_t, rows."""
    t = epoch_micros("occurred_at")
    return (
        ev.select("user_id", t.alias("t"))
        .groupBy("user_id", bucket_of("t", DAY_MICROS).alias("day"))
        .agg(
            F.min("t").alias("first_t"),
            F.max("t").alias("last_t"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def _window_buckets(lo: Column, hi: Column, width: int = DAY_MICROS) -> Column:
    return F.explode(F.sequence(bucket_of(lo, width), bucket_of(hi, width)))


def never_broadcast(exploded: DataFrame) -> DataFrame:
    """``exploded`` for a join that sorts and merges.

    Spark judges a table by its size before rows were exploded, so it would send one with
    many times that size to every executor, through the driver.
    """
    return exploded.hint("merge")


def band_join(
    ev: DataFrame,
    anchors: DataFrame,
    lo: int,
    hi: int,
    *,
    lo_inclusive: bool = True,
    hi_inclusive: bool = True,
    anchor_t: str = "anchor_t",
) -> DataFrame:
    """Events of the same user with anchor+lo <= t <= anchor+hi (bounds in microseconds).

    ``ev`` needs user_id and occurred_at; ``anchors`` needs user_id and
    ``anchor_t`` and may carry more columns (for example a month), all of which
    are kept. Adds ``t``. The join is by user and stretches of days as long as the
    window, of which a window touches two, so a user with many events is spread over many
    tasks and an anchor takes two rows however long its window is.
    """
    lo_eff = lo if lo_inclusive else lo + 1
    hi_eff = hi if hi_inclusive else hi - 1
    a = F.col(anchor_t)
    width = (max(hi_eff - lo_eff, 0) // DAY_MICROS + 1) * DAY_MICROS
    ex = anchors.withColumn("_days", _window_buckets(a + F.lit(lo_eff), a + F.lit(hi_eff), width))
    e = timed(ev).withColumn("_days", bucket_of("t", width))
    joined = e.join(never_broadcast(ex), ["user_id", "_days"])
    return joined.where(
        (F.col("t") >= F.col(anchor_t) + F.lit(lo_eff))
        & (F.col("t") <= F.col(anchor_t) + F.lit(hi_eff))
    ).drop("_days")


def active_between(
    anchors: DataFrame,
    daily: DataFrame,
    lo: int,
    hi: int,
    *,
    keys: Sequence[str] = ("user_id",),
    anchor_t: str = "anchor_t",
    lo_inclusive: bool = True,
    hi_inclusive: bool = True,
) -> DataFrame:
    """Distinct ``keys`` + ``anchor_t`` of anchors with some event in [anchor+lo, anchor+hi].

    ``daily`` is ``daily_activity`` of the events to look for. Exact for windows
    of at least one day. The join is by user and stretches of days as long as the
    window, of which a window touches two.
    """
    lo_eff = lo if lo_inclusive else lo + 1
    hi_eff = hi if hi_inclusive else hi - 1
    if hi_eff - lo_eff + 1 < DAY_MICROS:
        raise ValueError("active_between needs a window of at least one day; use band_join")
    a = F.col(anchor_t)
    L, R = a + F.lit(lo_eff), a + F.lit(hi_eff)
    width = (hi_eff - lo_eff) // DAY_MICROS + 1
    ex = anchors.select(*keys, anchor_t, _window_buckets(L, R, width * DAY_MICROS).alias("_days"))
    active = daily.select("user_id", bucket_of("day", width).alias("_days"), "first_t", "last_t")
    hit = never_broadcast(ex).join(active, ["user_id", "_days"]).where(
        F.col("first_t").between(L, R) | F.col("last_t").between(L, R)
    )
    return hit.select(*keys, anchor_t).distinct()


def active_offsets(
    anchors: DataFrame,
    daily: DataFrame,
    width: int,
    first: int,
    last: int,
    *,
    anchor_t: str = "anchor_t",
) -> DataFrame:
    """(user_id, offset) for each ``width``-long period after the anchor holding an event.

    Period k is [anchor + k*width, anchor + (k+1)*width). Only offsets in
    [first, last] are returned. ``anchors`` has one row per user. Exact for
    periods of at least one day: a day's events fall in at most two adjacent
    periods, and those are the periods of its first and last event.
    """
    if width < DAY_MICROS:
        raise ValueError("active_offsets needs periods of at least one day")
    a = F.col(anchor_t)
    j = daily.join(anchors.select("user_id", anchor_t), "user_id").where(
        (F.col("last_t") >= a) & (F.col("first_t") < a + F.lit((last + 1) * width))
    )
    offsets = F.array(
        F.floor((F.col("first_t") - a) / F.lit(width)).cast("int"),
        F.floor((F.col("last_t") - a) / F.lit(width)).cast("int"),
    )
    k = j.select("user_id", F.explode(offsets).alias("offset"))
    return k.where(F.col("offset").between(first, last)).distinct()


def first_at_or_after(
    ev: DataFrame,
    anchors: DataFrame,
    *,
    strict: bool = False,
    keys: Sequence[str] = ("user_id",),
    anchor_t: str = "anchor_t",
) -> DataFrame:
    """Per anchor, the earliest event time at (or strictly after) the anchor: keys, first_t.

    Events on the anchor's own day are compared one by one through a (user, day)
    join; later days only contribute their first event, from ``daily_activity``.
    Anchors without such an event are absent.
    """
    a = F.col(anchor_t)
    same_day = band_join(
        ev.select("user_id", "occurred_at"),
        anchors.select(*keys, anchor_t),
        1 if strict else 0,
        DAY_MICROS,
        hi_inclusive=False,
        anchor_t=anchor_t,
    ).where(bucket_of("t", DAY_MICROS) == bucket_of(a, DAY_MICROS))
    same = same_day.groupBy(*keys).agg(F.min("t").alias("_same"))
    later = (
        daily_activity(ev)
        .join(anchors.select(*keys, anchor_t), "user_id")
        .where(F.col("day") > bucket_of(a, DAY_MICROS))
        .groupBy(*keys)
        .agg(F.min("first_t").alias("_later"))
    )
    both = same.join(later, list(keys), "full")
    return both.select(*keys, F.least("_same", "_later").alias("first_t"))


def retention_flags(
    anchors: DataFrame, daily: DataFrame, lo: int, hi: int, *, anchor_t: str = "anchor_t"
) -> DataFrame:
    """``anchors`` (one row per user) with boolean ``retained``: some event in [a+lo, a+hi]."""
    hits = (
        active_between(anchors, daily, lo, hi, anchor_t=anchor_t)
        .select("user_id")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return (
        anchors.join(hits, "user_id", "left")
        .withColumn("retained", F.coalesce(F.col("_hit"), F.lit(False)))
        .drop("_hit")
    )
