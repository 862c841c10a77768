"""Early behaviour as a predictor of week-1 retention: single events and event pairs.

Pairs are formed from a user's distinct early event *types*, not their events:
only distinct users are counted per pair, so pairing types gives the same
answer while the self-join stays bounded by the number of event names.

Pair *counts* go further. A pair's support is at most that of either name, so
names done by fewer users than the support threshold are dropped first (exact,
and it stops a flood of one-off names from multiplying pairs). Users are then
grouped by their sorted set of early names and retention flag; pairs are
expanded once per distinct set, weighted by its users, instead of once per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.numeric import round_half_even
from eventlens.functions.time import days
from eventlens.operators.retention import WEEK1
from eventlens.operators.windows import (
    ONBOARDING,
    band_join,
    daily_activity,
    first_anchors,
    retention_flags,
)

EARLY = (days(1), days(6))


def early_events(ev: DataFrame, anchors: DataFrame, window=EARLY) -> DataFrame:
    """Every event row in [s + lo, s + hi] of the user's anchor: user_id, event, occurred_at, t."""
    return band_join(
        ev.select("user_id", "event", "occurred_at"), anchors.select("user_id", "anchor_t"), *window
    ).drop("anchor_t")


def early_event_counts(ev: DataFrame, anchor: str = ONBOARDING, window=EARLY) -> DataFrame:
    """Per (user_id, event) in the early window: events (rows, repeats included), first_at."""
    anchors = first_anchors(ev, anchor)
    return early_events(ev, anchors, window).groupBy("user_id", "event").agg(
        F.count(F.lit(1)).alias("events"), F.min("occurred_at").alias("first_at")
    )


def _flags(ev: DataFrame, anchor: str, window, daily: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    anchors = first_anchors(ev, anchor)
    return anchors, retention_flags(anchors, daily if daily is not None else daily_activity(ev), *window)


def user_event_pairs(
    ev: DataFrame, anchor: str = ONBOARDING, early=EARLY, window=WEEK1, daily: DataFrame | None = None
) -> DataFrame:
    """Per user, each unordered pair of distinct early event names: user_id, event1, event2, retained."""
    anchors, flags = _flags(ev, anchor, window, daily)
    names = early_events(ev, anchors, early).select("user_id", "event").distinct()
    a = names.select("user_id", F.col("event").alias("event1"))
    b = names.select("user_id", F.col("event").alias("event2"))
    pairs = a.join(b, "user_id").where(F.col("event1") < F.col("event2"))
    return pairs.join(flags.select("user_id", "retained"), "user_id")


def _scored(df: DataFrame, key: str, users: str, min_users: int) -> DataFrame:
    rate = F.col("retained") / F.col(users)
    return (
        df.where(F.col(users) >= min_users)
        .withColumn("retention_rate", round_half_even(rate))
        .withColumn("predictive_power_score", round_half_even(rate * F.log(F.col(users))))
    )


def _name_sets(
    ev: DataFrame, anchor: str, early, window, daily: DataFrame | None, min_users: int
) -> tuple[DataFrame, DataFrame]:
    """Per anchored user: retained, and the sorted early names done by >= min_users users."""
    anchors, flags = _flags(ev, anchor, window, daily)
    names = early_events(ev, anchors, early).select("user_id", "event").distinct()
    if min_users > 1:
        common = (
            names.groupBy("event")
            .agg(F.count(F.lit(1)).alias("_users"))
            .where(F.col("_users") >= min_users)
            .select("event")
        )
        names = names.join(common, "event", "left_semi")
    sets = names.groupBy("user_id").agg(F.array_sort(F.collect_set("event")).alias("_names"))
    return flags, sets.join(flags.select("user_id", "retained"), "user_id")


def _support_from_sets(sets: DataFrame) -> DataFrame:
    """event_pair ('e1 + e2', e1 < e2), users_with_pair, retained from per-user name sets."""
    per_set = sets.groupBy("_names").agg(
        F.count(F.lit(1)).alias("_users"), F.count_if("retained").alias("_retained")
    )
    firsts = per_set.select("_names", "_users", "_retained", F.posexplode("_names").alias("_i", "event1"))
    # The names are sorted and distinct, so every later name makes an ordered pair.
    later = F.slice("_names", F.col("_i") + F.lit(2), F.size("_names"))
    pairs = firsts.select("_users", "_retained", "event1", F.explode(later).alias("event2"))
    counted = pairs.groupBy("event1", "event2").agg(
        F.sum("_users").cast("long").alias("users_with_pair"),
        F.sum("_retained").cast("long").alias("retained"),
    )
    # Joined only now: names may hold " + " themselves, so different pairs can read alike.
    return counted.select(
        F.concat("event1", F.lit(" + "), "event2").alias("event_pair"), "users_with_pair", "retained"
    )


def pair_support(
    ev: DataFrame,
    anchor: str = ONBOARDING,
    early=EARLY,
    window=WEEK1,
    daily: DataFrame | None = None,
    min_users: int = 1,
) -> DataFrame:
    """Per early pair done by at least ``min_users`` users: event_pair ('e1 + e2'), users_with_pair, retained.

    Pairs below ``min_users`` may be absent or present; callers filter them.
    """
    _, sets = _name_sets(ev, anchor, early, window, daily, min_users)
    return _support_from_sets(sets)


def predictive_pairs(
    ev: DataFrame,
    anchor: str = ONBOARDING,
    early=EARLY,
    window=WEEK1,
    min_users: int = 5,
    k: int = 100,
    daily: DataFrame | None = None,
) -> DataFrame:
    """Top ``k`` early pairs by rate * ln(support), rounded; ties by pair ascending.

    event_pair, users_with_pair, retained, retention_rate, predictive_power_score.
    """
    support = pair_support(ev, anchor, early, window, daily, min_users)
    scored = _scored(support, "event_pair", "users_with_pair", min_users)
    return scored.orderBy(F.desc("predictive_power_score"), F.asc("event_pair")).limit(k)


def pair_metrics(
    ev: DataFrame, anchor: str = ONBOARDING, early=EARLY, window=WEEK1, min_users: int = 5
) -> DataFrame:
    """Precision, recall and lift of each early pair with enough support.

    precision = retained / users_with_pair; recall = retained / R; lift =
    precision / (R / N); N anchored users, R retained among them. NULL recall
    and lift when R = 0.
    """
    flags, sets = _name_sets(ev, anchor, early, window, None, min_users)
    support = _support_from_sets(sets).where(F.col("users_with_pair") >= min_users)
    n_users = flags.select(F.count(F.lit(1))).scalar()
    n_retained = flags.select(F.count_if("retained")).scalar()
    precision = F.col("retained") / F.col("users_with_pair")
    has_r = n_retained > 0
    return support.select(
        "event_pair",
        precision.alias("precision"),
        F.when(has_r, F.col("retained") / n_retained).alias("recall"),
        F.when(has_r, precision / (n_retained / n_users)).alias("lift"),
    )


def predictive_events(
    ev: DataFrame, anchor: str = ONBOARDING, early=EARLY, window=WEEK1, min_users: int = 5
) -> DataFrame:
    """Single early event names with enough support, scored like pairs.

    event, users, retained, retention_rate, predictive_power_score.
    """
    anchors, flags = _flags(ev, anchor, window)
    names = early_events(ev, anchors, early).select("user_id", "event").distinct()
    per_event = (
        names.join(flags.select("user_id", "retained"), "user_id")
        .groupBy("event")
        .agg(F.count(F.lit(1)).alias("users"), F.count_if("retained").alias("retained"))
    )
    return _scored(per_event, "event", "users", min_users)
