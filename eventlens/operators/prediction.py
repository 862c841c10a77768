"""Predicting week-1 retention from first-week behaviour with a distributed logistic regression.

Features come only from each user's events in [s, s + 7 days) after first
onboarding s, so nothing from the label window leaks in. Feature rows are one per
user and are built with a band join and grouped counts; training and
scoring run in Spark ML.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import DAY_MICROS, days
from eventlens.operators.retention import WEEK1
from eventlens.operators.windows import (
    ONBOARDING,
    band_join,
    daily_activity,
    first_anchors,
    retention_flags,
)
from eventlens.session import new_run_dir
from eventlens.sources.models import write_table

# Product events counted as features; any other name still counts in the totals.
FEATURE_EVENTS = (
    "Sign Up",
    "Finish onboarding",
    "Login",
    "View Page",
    "Used AI Tool",
    "Create Lesson",
    "Share Lesson",
    "Export Lesson",
    "Open Editor",
    "Error",
    "Invite Colleague",
    "Upgrade Plan",
    "Delete Lesson",
)

TRAIN_BEFORE = datetime(2023, 7, 1, tzinfo=timezone.utc)
SCORE_BEFORE = datetime(2023, 10, 18, tzinfo=timezone.utc)


def _slug(name: str) -> str:
    return "n_" + "".join(ch if ch.isalnum() else "_" for ch in name.lower())


def first_week_features(
    ev: DataFrame, anchors: DataFrame, names: Sequence[str] = FEATURE_EVENTS
) -> DataFrame:
    """One row per anchored user with first-week activity features (all numeric).

    log1p counts per event name, total rows, active days, distinct names,
    distinct tools, and the day of the last first-week event. A row repeated
    in the log counts once: the first-week rows are made distinct (whole rows,
    email included) before counting, which shuffles only first-week events.
    """
    week = band_join(
        ev.select("user_id", "event", "occurred_at", "tool_id", "user_email"),
        anchors.select("user_id", "anchor_t"),
        0,
        days(7),
        hi_inclusive=False,
    ).distinct()
    offset_day = F.floor((F.col("t") - F.col("anchor_t")) / F.lit(DAY_MICROS))
    aggs = [F.count_if(F.col("event") == F.lit(n)).alias(_slug(n)) for n in names]
    aggs += [
        F.count(F.lit(1)).alias("n_total"),
        # Sets of few values each; several distinct counts at once would copy every row for each of them.
        F.size(F.collect_set(offset_day)).alias("active_days"),
        F.size(F.collect_set("event")).alias("distinct_events"),
        F.size(F.collect_set("tool_id")).alias("distinct_tools"),
        F.max(offset_day).alias("last_day"),
    ]
    per_user = week.groupBy("user_id").agg(*aggs)
    feats = anchors.select("user_id").join(per_user, "user_id", "left").fillna(0)
    cols = [c for c in feats.columns if c != "user_id"]
    return feats.select("user_id", *[F.log1p(F.col(c).cast("double")).alias(c) for c in cols])


def predict_retention(
    ev: DataFrame,
    anchor: str = ONBOARDING,
    train_before: datetime = TRAIN_BEFORE,
    score_before: datetime = SCORE_BEFORE,
    window=WEEK1,
) -> DataFrame:
    """Train on users first onboarded before ``train_before``; score those up to ``score_before``.

    Returns user_id, retained (the exact label), p_retained in [0, 1]. The features are
    stored, as training reads its rows several times.
    """
    anchors = first_anchors(ev, anchor)
    labelled = retention_flags(anchors, daily_activity(ev), *window)
    feats = first_week_features(ev, anchors)
    data = write_table(
        labelled.select("user_id", "anchor_at", "retained").join(feats, "user_id"),
        new_run_dir(ev.sparkSession, "retention-features"),
    )
    cols = [c for c in feats.columns if c != "user_id"]
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(data).withColumn(
        "label", F.col("retained").cast("double")
    )
    train = assembled.where(F.col("anchor_at") < F.lit(train_before))
    score = assembled.where(
        (F.col("anchor_at") >= F.lit(train_before)) & (F.col("anchor_at") < F.lit(score_before))
    )
    model = LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0).fit(train)
    scored = model.transform(score)
    return scored.select(
        "user_id",
        "retained",
        vector_to_array("probability")[1].alias("p_retained"),
    )
