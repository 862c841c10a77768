"""A small hand-made event log whose events sit on the window boundaries.

The users and times below are made up for the test. Offsets are days from
Monday 2023-04-03 10:00:00 UTC; +1s and -1s shift by one second.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventlens.functions.time import utc_instant
from eventlens.operators import attribution, funnel, pairs, retention

BASE = datetime(2023, 4, 3, 10, 0, 0, tzinfo=timezone.utc)
S, T, L, V = "Finish onboarding", "Used AI Tool", "Create Lesson", "View Page"

LOG = {
    "a": [(S, 0), (T, 1, "quiz"), (T, 6, "slides"), (L, 19)],
    "b": [(S, 0), (T, 1, "quiz"), (L, 2), (T, 3, "slides"), (L, 7)],
    "c": [(S, 0), (T, 0, "slides"), (L, 1), (V, 13)],
    "d": [(S, 0), (V, 7, None, -1), (V, 13, None, 1)],
    "e": [(S, 0), (T, 2), (L, 3)],
    "f": [(S, 0), (S, 14), (V, 22)],
    "g": [(S, 0), (T, 15, "quiz"), (T, 20, "essay"), (L, 30)],
    "h": [(T, 1, "quiz"), (L, 2)],
    "i": [(S, 0), (T, 1, "quiz"), (L, 16, None, 1)],
}


def _rows():
    out = []
    for user, events in LOG.items():
        for e in events:
            name, day = e[0], e[1]
            tool = e[2] if len(e) > 2 else None
            shift = e[3] if len(e) > 3 else 0
            out.append((name, BASE + timedelta(days=day, seconds=shift), user, None, tool))
    return out


@pytest.fixture(scope="module")
def ev(spark):
    schema = "event string, occurred_at timestamp, user_id string, user_email string, tool_id string"
    return spark.createDataFrame(_rows(), schema)


def april():
    return utc_instant(2023, 4), utc_instant(2023, 5)


def test_cohort_retention(ev):
    got = [tuple(r) for r in retention.cohort_retention(ev).collect()]
    assert got == [(date(2023, 4, 3), 8, 3, 0.375), (date(2023, 4, 17), 1, 1, 1.0)]


def test_funnel_counts_every_step(ev):
    got = {r.step: r.users for r in funnel.funnel(ev, funnel.DEFAULT_STEPS, *april()).collect()}
    assert got == {S: 8, T: 5, L: 4}


def test_funnel_keeping_only_first_tool_use_would_differ(ev):
    # User a converts only through the second tool use, so it must count.
    times = funnel.step_times(ev, _anchors(ev), funnel.DEFAULT_STEPS, 15 * 86_400_000_000)
    assert "a" in {r.user_id for r in times[2].collect()}


def _anchors(ev):
    from eventlens.operators.windows import first_anchors

    return first_anchors(ev, S, *april())


def test_last_touch_first_conversion(ev):
    got = sorted((r.tool_id or "", r.used_before_create) for r in attribution.top_last_touch(ev, *april(), "first").collect())
    assert got == [("", 1), ("essay", 1), ("quiz", 1), ("slides", 1)]


def test_last_touch_every_conversion(ev):
    rows = attribution.top_last_touch(ev, *april(), "all").collect()
    assert [(r.tool_id, r.used_before_create) for r in rows] == [
        ("slides", 2),
        ("essay", 1),
        ("quiz", 1),
        (None, 1),
    ]


def test_retention_by_first_tool(ev):
    rows = attribution.retention_by_first_touch(ev).collect()
    assert [tuple(r) for r in rows] == [("slides", 1, 1, 1.0), ("quiz", 3, 1, 0.333)]


def test_predictive_pairs_need_support(ev):
    assert pairs.predictive_pairs(ev).count() == 0
    rows = pairs.predictive_pairs(ev, min_users=1).collect()
    assert [tuple(r) for r in rows] == [("Create Lesson + Used AI Tool", 2, 1, 0.5, 0.347)]


def test_pair_metrics(ev):
    rows = pairs.pair_metrics(ev, min_users=1).collect()
    assert [tuple(r) for r in rows] == [("Create Lesson + Used AI Tool", 0.5, 0.5, 2.0)]


def test_week1_window_bounds_are_inclusive(ev):
    got = {r.user_id: r.retained for r in retention.retained_users(ev).collect()}
    assert got["b"] and got["c"] and not got["d"]


def test_sunday_midnight_signup_belongs_to_previous_week(spark):
    # A made-up signup one second before Monday 2023-04-10 00:00 UTC.
    rows = [(S, datetime(2023, 4, 9, 23, 59, 59, tzinfo=timezone.utc), "z", None, None)]
    df = spark.createDataFrame(rows, "event string, occurred_at timestamp, user_id string, user_email string, tool_id string")
    assert retention.cohort_retention(df).first().cohort_week_start == date(2023, 4, 3)


def test_rate_rounds_half_to_even(spark):
    # Sixteen made-up users in one cohort, one of them retained: 1/16 rounds to 0.062.
    rows = [(S, BASE, f"u{i}", None, None) for i in range(16)]
    rows.append((V, BASE + timedelta(days=8), "u0", None, None))
    df = spark.createDataFrame(rows, "event string, occurred_at timestamp, user_id string, user_email string, tool_id string")
    assert retention.cohort_retention(df).first().retention_rate == 0.062


def test_ties_in_one_second(spark):
    # Two made-up tools in the same second before a lesson: the largest id wins.
    rows = [
        (S, BASE, "u", None, None),
        (T, BASE + timedelta(days=1), "u", None, "alpha"),
        (T, BASE + timedelta(days=1), "u", None, "beta"),
        (T, BASE + timedelta(days=1), "u", None, None),
        (L, BASE + timedelta(days=2), "u", None, None),
        (L, BASE + timedelta(days=2), "u", None, None),
    ]
    df = spark.createDataFrame(rows, "event string, occurred_at timestamp, user_id string, user_email string, tool_id string")
    rows = attribution.top_last_touch(df, *april(), "all").collect()
    assert [tuple(r) for r in rows] == [("beta", 1)]
    first = attribution.first_touch(df, _anchors(df)).collect()
    assert first[0].first_tool_id == "alpha"


def test_empty_input_gives_zero_steps(spark):
    df = spark.createDataFrame([], "event string, occurred_at timestamp, user_id string, user_email string, tool_id string")
    got = {r.step: r.users for r in funnel.funnel(df, funnel.DEFAULT_STEPS, *april()).collect()}
    assert got == {S: 0, T: 0, L: 0}


def test_onboarding_in_march_and_april_anchors_in_april(spark):
    rows = [
        (S, datetime(2023, 3, 30, tzinfo=timezone.utc), "u", None, None),
        (S, datetime(2023, 4, 20, tzinfo=timezone.utc), "u", None, None),
        (T, datetime(2023, 4, 1, tzinfo=timezone.utc), "u", None, "x"),
    ]
    df = spark.createDataFrame(rows, "event string, occurred_at timestamp, user_id string, user_email string, tool_id string")
    got = {r.step: r.users for r in funnel.funnel(df, funnel.DEFAULT_STEPS, *april()).collect()}
    assert got == {S: 1, T: 0, L: 0}
    assert _anchors(df).select(F.col("anchor_at")).first()[0] == datetime(2023, 4, 20)
