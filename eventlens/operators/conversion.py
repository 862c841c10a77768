"""Conversion speed: time from an anchor to the first target event, and exact quantiles of it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import MICROS_PER_SECOND, month_start
from eventlens.operators.windows import (
    LESSON,
    ONBOARDING,
    TOOL_USE,
    first_anchors,
    first_at_or_after,
    of_event,
)

# Quantiles as exact fractions (numerator, denominator), so ranks need no float rounding.
MEDIAN_AND_P90 = {"p50_seconds": (1, 2), "p90_seconds": (9, 10)}


def time_to_first(
    ev: DataFrame, anchor: str = ONBOARDING, target: str = LESSON, touch: str = TOOL_USE
) -> DataFrame:
    """Per user with an anchor: the first ``target`` strictly after the first anchor.

    user_id, onboarded_at, first_lesson_at, seconds_to_lesson (whole seconds),
    used_tool_before (a ``touch`` event in [anchor, first target)).
    """
    anchors = first_anchors(ev, anchor)
    lesson = first_at_or_after(of_event(ev, target), anchors, strict=True).withColumnRenamed(
        "first_t", "_lesson"
    )
    tool = first_at_or_after(of_event(ev, touch), anchors, strict=False).withColumnRenamed(
        "first_t", "_tool"
    )
    out = anchors.join(lesson, "user_id", "left").join(tool, "user_id", "left")
    return out.select(
        "user_id",
        F.col("anchor_at").alias("onboarded_at"),
        F.timestamp_micros("_lesson").alias("first_lesson_at"),
        F.floor((F.col("_lesson") - F.col("anchor_t")) / F.lit(MICROS_PER_SECOND))
        .cast("long")
        .alias("seconds_to_lesson"),
        F.coalesce(F.col("_tool") < F.col("_lesson"), F.lit(False)).alias("used_tool_before"),
    )


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: Mapping[str, tuple[int, int]] = MEDIAN_AND_P90,
    coarse: int = 3_600,
) -> DataFrame:
    """Exact discrete quantiles of an integer column per group, without gathering a group.

    The q-quantile is the smallest value v with at least q of the group's values
    <= v, that is the value of rank ceil(q * n). Values are first counted per
    ``coarse``-wide bucket; a running sum over those counts (one row per
    non-empty bucket) finds the bucket holding each target rank, and only that
    bucket's distinct values (at most ``coarse`` of them) are ranked. Returns
    ``group`` columns, ``n`` and one column per quantile.
    """
    group = list(group)
    v = F.col(value)
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    buckets = df.groupBy(*group, F.floor(v / F.lit(coarse)).alias("_hb")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    w = Window.partitionBy(*group).orderBy("_hb").rowsBetween(Window.unboundedPreceding, 0)
    buckets = buckets.withColumn("_cum", F.sum("_c").over(w))
    targets = F.array(
        *[
            F.struct(
                F.lit(name).alias("q"),
                ((F.col("n") * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("long").alias("r"),
            )
            for name, (num, den) in quantiles.items()
        ]
    )
    wanted = (
        buckets.join(sizes, group)
        .select(*group, "_hb", "_c", "_cum", F.explode(targets).alias("_t"))
        .select(*group, "_hb", (F.col("_cum") - F.col("_c")).alias("_before"), "_cum", "_t.q", "_t.r")
        .where((F.col("_before") < F.col("r")) & (F.col("r") <= F.col("_cum")))
    )
    inside = (
        df.select(*group, v.alias("_v"), F.floor(v / F.lit(coarse)).alias("_hb"))
        .join(wanted.select(*group, "_hb", "_before", "q", "r"), [*group, "_hb"])
        .groupBy(*group, "q", "r", "_before", "_v")
        .agg(F.count(F.lit(1)).alias("_vc"))
    )
    w2 = Window.partitionBy(*group, "q").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (
        inside.withColumn("_rank_end", F.col("_before") + F.sum("_vc").over(w2))
        .where(F.col("_rank_end") >= F.col("r"))
        .groupBy(*group, "q")
        .agg(F.min("_v").alias("_value"))
    )
    wide = picked.groupBy(*group).agg(
        *[F.max(F.when(F.col("q") == name, F.col("_value"))).alias(name) for name in quantiles]
    )
    return sizes.join(wide, group)


def time_to_lesson_quantiles(ev: DataFrame, anchor: str = ONBOARDING) -> DataFrame:
    """Exact median and 90th percentile of seconds to first lesson per monthly cohort.

    cohort_month, converters, p50_seconds, p90_seconds.
    """
    times = time_to_first(ev, anchor).where(F.col("seconds_to_lesson").isNotNull())
    cohorts = times.select(
        month_start("onboarded_at").alias("cohort_month"), "seconds_to_lesson"
    )
    out = exact_quantiles(cohorts, ["cohort_month"], "seconds_to_lesson")
    return out.select(
        "cohort_month",
        F.col("n").alias("converters"),
        F.col("p50_seconds").cast("long"),
        F.col("p90_seconds").cast("long"),
    )
