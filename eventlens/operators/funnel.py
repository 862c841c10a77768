"""Ordered funnels: each step within a time limit of *some* occurrence of the previous one.

Step 1 is a journey's earliest first-step event in a period. Step k > 1 is every
event of the k-th name at t with p < t <= p + within for some step k-1 time p
of the same journey. A journey is a user, or a (user, month) pair when one
funnel is computed per month.

Step k's candidates are first cut to (anchor, anchor + (k-1) * within] by a
(user, day) band join. Whether a step k-1 time lies in [t - within, t) is then
decided from the first and last step k-1 time per bucket (a day, or ``within``
when shorter): exact because such a window meets each bucket in a prefix, a
suffix or the whole bucket. No join pairs every earlier step with every later
one, and no window spans a whole user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import DAY_MICROS, bucket_of, days, epoch_micros, month_start
from eventlens.operators.windows import band_join, first_anchors, never_broadcast, of_event

DEFAULT_STEPS = ("Finish onboarding", "Used AI Tool", "Create Lesson")


def _exists_before(cand: DataFrame, prev: DataFrame, keys: list[str], within: int) -> DataFrame:
    """Candidates (keys, t) with some previous time p in [t - within, t)."""
    width = min(DAY_MICROS, within)
    prev_b = prev.groupBy(*keys, bucket_of("t", width).alias("_b")).agg(
        F.min("t").alias("_pmin"), F.max("t").alias("_pmax")
    )
    lo = F.col("t") - F.lit(within)
    hi = F.col("t") - F.lit(1)
    ex = cand.select(
        *keys, "t", F.explode(F.sequence(bucket_of(lo, width), bucket_of(hi, width))).alias("_b")
    )
    j = never_broadcast(ex).join(prev_b, [*keys, "_b"]).where(
        F.col("_pmin").between(lo, hi) | F.col("_pmax").between(lo, hi)
    )
    return j.select(*keys, "t").distinct()


def step_times(
    ev: DataFrame,
    anchors: DataFrame,
    steps: Sequence[str],
    within: int,
    *,
    keys: Sequence[str] = ("user_id",),
    keep=None,
) -> list[DataFrame]:
    """Distinct (keys, t) reaching each step; element 0 is the anchors themselves.

    ``anchors`` has ``keys`` and ``anchor_t`` (microseconds), one row per journey.
    ``keep(df, k)``, when given, stores step k and returns the stored table, so
    later steps and other consumers start from it instead of recomputing it.
    """
    keys = list(keys)
    if within < 1:
        raise ValueError("within must be positive")
    keep = keep or (lambda df, k: df)
    out = [keep(anchors.select(*keys, F.col("anchor_t").alias("t")), 0)]
    for k in range(1, len(steps)):
        cand = (
            band_join(
                of_event(ev, steps[k]).select("user_id", "occurred_at"),
                anchors.select(*keys, "anchor_t"),
                0,
                k * within,
                lo_inclusive=False,
            )
            .select(*keys, "t")
            .distinct()
        )
        out.append(keep(cand if k == 1 else _exists_before(cand, out[-1], keys, within), k))
    return out


def bounded(ev: DataFrame, start: Column, end: Column, steps: int, within: int) -> DataFrame:
    """Rows that can take part in a funnel anchored in [start, end): a static range filter.

    Later steps can only lie up to (steps - 1) * within after the period, and no
    step lies before it. The filter is on the raw timestamp, so it reaches the scan.
    """
    horizon = F.timestamp_add("SECOND", F.lit((steps - 1) * within // 1_000_000 + 1), end)
    return ev.where((F.col("occurred_at") >= start) & (F.col("occurred_at") <= horizon))


def funnel_counts(
    times: list[DataFrame], steps: Sequence[str], *, group: Sequence[str] = ()
) -> DataFrame:
    """Distinct journeys per step: [group...], step_index, step, users; zeros included.

    With ``group`` (for example month), every group that has step-1 journeys gets
    every step.
    """
    group = list(group)
    parts = None
    for i, df in enumerate(times, start=1):
        users = df.select(*group, "user_id").distinct().withColumn("step_index", F.lit(i))
        parts = users if parts is None else parts.unionByName(users)
    counts = parts.groupBy(*group, "step_index").agg(F.count(F.lit(1)).alias("users"))
    names = F.array(*[F.lit(s) for s in steps])
    idx = F.explode(F.sequence(F.lit(1), F.lit(len(steps))))
    if group:
        grid = times[0].select(*group).distinct().select(*group, idx.alias("step_index"))
    else:
        grid = times[0].sparkSession.range(1).select(idx.alias("step_index"))
    return (
        grid.join(counts, [*group, "step_index"], "left")
        .select(
            *group,
            F.col("step_index").cast("int").alias("step_index"),
            F.element_at(names, F.col("step_index").cast("int")).alias("step"),
            F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
        )
    )


def funnel(
    ev: DataFrame,
    steps: Sequence[str] = DEFAULT_STEPS,
    start: Column | None = None,
    end: Column | None = None,
    within: int = days(15),
) -> DataFrame:
    """One funnel anchored in [start, end): step_index, step, users."""
    scoped = bounded(ev, start, end, len(steps), within)
    anchors = first_anchors(scoped, steps[0], start, end)
    return funnel_counts(step_times(scoped, anchors, steps, within), steps)


def monthly_funnel(
    ev: DataFrame, steps: Sequence[str] = DEFAULT_STEPS, within: int = days(15)
) -> DataFrame:
    """The funnel for every UTC month with a step-1 event: month, step_index, step, users.

    A journey is (user, month): the user's earliest step-1 event in that month.
    """
    anchors = (
        of_event(ev, steps[0])
        .groupBy("user_id", month_start("occurred_at").alias("month"))
        .agg(F.min("occurred_at").alias("anchor_at"))
        .withColumn("anchor_t", epoch_micros("anchor_at"))
    )
    times = step_times(ev, anchors, steps, within, keys=("user_id", "month"))
    return funnel_counts(times, steps, group=["month"])
