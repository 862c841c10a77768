"""The email of each user over time, so that a join by user and time finds exactly one.

A shared account may show emails at very many times. Changes are therefore found within each
UTC day first; one row a day and user then tells whether a day begins with a change, and
when the next one follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import epoch_micros, utc_day_number
from eventlens.operators.asof import latest_before
from eventlens.operators.identity import normalise_email


def email_history(ev: DataFrame) -> DataFrame:
    """One row per user and stretch of time with one email: user_id, email, valid_from, valid_to.

    Emails are compared trimmed and in lower case; empty ones are ignored. Of several at
    one time the last in code-point order counts. valid_to is the start of the user's next row,
    NULL for the current email. Users without any email are absent.
    """
    seen = ev.select("user_id", epoch_micros("occurred_at").alias("t"), normalise_email("user_email").alias("email"))
    moments = seen.where("email <> ''").groupBy("user_id", "t").agg(F.max("email").alias("email"))
    in_day = Window.partitionBy("user_id", "day").orderBy("t")
    changes = (
        moments.withColumn("day", utc_day_number("t"))
        .withColumn("before", F.lag("email").over(in_day))
        .where("before is null or before <> email")
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    later = Window.partitionBy("user_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (
        changes.groupBy("user_id", "day")
        .agg(
            F.min(F.struct("t", "email")).alias("first"),
            F.max(F.struct("t", "email")).alias("last"),
            F.min(F.when(F.col("before").isNotNull(), F.col("t"))).alias("second"),
        )
        .withColumn("begins", ~F.col("first.email").eqNullSafe(F.lag("last.email").over(by_day)))
        .withColumn("start", F.when(F.col("begins"), F.col("first.t")).otherwise(F.col("second")))
        .withColumn("next_start", F.min("start").over(later))
        .select("user_id", "day", "begins", "next_start")
    )
    versions = changes.join(days, ["user_id", "day"]).where("begins or before is not null")
    return versions.select(
        "user_id",
        "email",
        F.timestamp_micros("t").alias("valid_from"),
        F.timestamp_micros(F.coalesce(F.lead("t").over(in_day), "next_start")).alias("valid_to"),
    )


def users_without_one_current_email(history: DataFrame) -> DataFrame:
    """Users with no or several rows without an end: user_id, current. Empty if the history is sound."""
    return history.groupBy("user_id").agg(F.count_if(F.col("valid_to").isNull()).alias("current")).where("current <> 1")


def with_email(ev: DataFrame, history: DataFrame) -> DataFrame:
    """``ev`` with ``email``, the one its user had at ``occurred_at``; NULL before the user's first."""
    starts = history.select("user_id", epoch_micros("valid_from").alias("at"), "email")
    timed = ev.select(F.struct(*ev.columns).alias("row"), "user_id", epoch_micros("occurred_at").alias("at"))
    found = latest_before(
        timed, starts, F.struct("at", "email"), left_time="at", right_time="at", strict=False, out="version"
    )
    return found.select(*(F.col("row")[c].alias(c) for c in ev.columns if c != "email"), F.col("version.email").alias("email"))
