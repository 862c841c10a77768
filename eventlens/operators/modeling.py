"""The event star schema: keyed events, event-type and user dimensions, fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.keys import surrogate_key
from eventlens.functions.time import month_start

INT_EVENTS_COLUMNS = [
    "event_id",
    "unique_id",
    "event_description",
    "user_id",
    "user_email",
    "occurred_at",
    "tool_id",
]
FCT_COLUMNS = ["unique_id", "event_id", "user_id", "tool_id", "occurred_at"]


def key_events(stg: DataFrame, *others: str) -> DataFrame:
    """Add event_id = key(event) and unique_id = key(event_id, user_id); ``others`` are columns to keep too.

    ``unique_id`` repeats whenever a user repeats an event type; it names a
    (type, user) pair, not an event, and must never be used to drop rows.
    """
    event_id = surrogate_key("event")
    return stg.select(
        event_id.alias("event_id"),
        surrogate_key(event_id, F.col("user_id")).alias("unique_id"),
        F.col("event").alias("event_description"),
        "user_id",
        "user_email",
        "occurred_at",
        "tool_id",
        *others,
    )


def dim_events(int_events: DataFrame) -> DataFrame:
    """One row per distinct event text: event_id, event_description.

    The distinct is taken on the text first and the key hashed afterwards, so
    MD5 runs once per event type instead of once per event.
    """
    names = int_events.select("event_description").distinct()
    return names.select(
        surrogate_key("event_description").alias("event_id"), "event_description"
    )


def dim_users(int_events: DataFrame) -> DataFrame:
    """Distinct (user_id, user_email); NULL email is a value; emails are not normalised."""
    return int_events.select("user_id", "user_email").distinct()


def fct_events(int_events: DataFrame) -> DataFrame:
    """The fact table: unique_id, event_id, user_id, tool_id, occurred_at; one row per event."""
    return int_events.select(*FCT_COLUMNS)


def with_month(fct: DataFrame) -> DataFrame:
    """Add the ``month`` partition column: first day of the UTC month of occurred_at."""
    return fct.withColumn("month", month_start("occurred_at"))


def event_log(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """The fact joined to the event-type dimension: user_id, event, occurred_at, tool_id.

    No broadcast is forced: the planner broadcasts the dimension when its stored
    size is under the broadcast threshold, and shuffles both sides otherwise.
    """
    return fct.join(dim, "event_id").select(
        "user_id",
        F.col("event_description").alias("event"),
        "occurred_at",
        "tool_id",
    )
