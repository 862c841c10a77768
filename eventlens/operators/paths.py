"""What users do one event after another: sessions, and the event that follows each event.

One account may hold much of the log, so no window spans all events of a user. For sessions,
events are first reduced to one row for each stretch as long as the gap. For what follows an
event, they are reduced to different moments and then ordered within a day; what crosses
midnight is settled with one row a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import MICROS_PER_SECOND, MINUTE_MICROS, bucket_of, epoch_micros, utc_day_number

HALF_HOUR = 30 * MINUTE_MICROS


def sessions(ev: DataFrame, gap: int = HALF_HOUR) -> DataFrame:
    """Runs of a user's events with at most ``gap`` microseconds between neighbours.

    Returns user_id, session_start, session_end, duration_seconds and events. Events in the
    same stretch of ``gap`` microseconds always share a session, so each stretch is first
    reduced to one row. Only those are ordered: at most 48 a day for half an hour, however
    many events a user has.
    """
    t = epoch_micros("occurred_at")
    parts = ev.groupBy("user_id", bucket_of(t, max(gap, 1)).alias("stretch")).agg(
        F.min(t).alias("first"), F.max(t).alias("last"), F.count(F.lit(1)).alias("n")
    )
    user = Window.partitionBy("user_id")
    order = user.orderBy("stretch")
    opening = parts.withColumns({
        "before": F.struct(F.lag("last").over(order).alias("last"), (F.sum("n").over(order) - F.col("n")).alias("n")),
        "all": F.struct(F.max("last").over(user).alias("last"), F.sum("n").over(user).alias("n")),
    }).where(F.coalesce(F.col("first") - F.col("before.last") > gap, F.lit(True)))
    # A session ends where the next one opens. Grouping its rows instead would hold all of them in memory again.
    until = opening.withColumn("until", F.coalesce(F.lead("before").over(order), "all"))
    return until.select(
        "user_id",
        F.timestamp_micros("first").alias("session_start"),
        F.timestamp_micros("until.last").alias("session_end"),
        F.floor((F.col("until.last") - F.col("first")) / MICROS_PER_SECOND).alias("duration_seconds"),
        (F.col("until.n") - F.col("before.n")).alias("events"),
    )


def next_events(ev: DataFrame, within: int = HALF_HOUR) -> DataFrame:
    """Each different event of a user with the one directly after it: user_id, event, next_event.

    Rows equal in user, time and name count once; names at the same time follow each other in
    code-point order. next_event is NULL if nothing follows within ``within`` microseconds.
    """
    moments = ev.select("user_id", epoch_micros("occurred_at").alias("t"), "event").distinct()
    moments = moments.withColumn("day", utc_day_number("t"))
    here = F.struct("t", "event")
    # The first event of a day also closes the day before.
    opening = moments.groupBy("user_id", "day").agg(F.min(here).alias("first")).select(
        "user_id", (F.col("day") - 1).alias("day"), "first.*", F.lit(True).alias("borrowed")
    )
    following = F.lead(here).over(Window.partitionBy("user_id", "day").orderBy("t", "event"))
    rows = moments.withColumn("borrowed", F.lit(False)).unionByName(opening).withColumn("next", following)
    soon = F.col("next.t") - F.col("t") <= within
    return rows.where(~F.col("borrowed")).select("user_id", "event", F.when(soon, F.col("next.event")).alias("next_event"))


def event_flows(ev: DataFrame, within: int = HALF_HOUR) -> DataFrame:
    """How often each event follows each other one: event, next_event, transitions, users, share.

    next_event is NULL where the user left. ``share`` is the part of all counted events of that
    name, so the shares of an event add up to 1.
    """
    per_user = next_events(ev, within).groupBy("event", "next_event", "user_id").agg(F.count(F.lit(1)).alias("n"))
    flows = per_user.groupBy("event", "next_event").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("users")
    )
    every = F.sum("transitions").over(Window.partitionBy("event"))
    return flows.withColumn("share", F.col("transitions") / every)
