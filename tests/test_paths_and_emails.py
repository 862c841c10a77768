"""Sessions, following events, growth and email history where days and weeks meet, on made-up events."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from eventlens.operators import emails, paths, usage

START = datetime(2023, 4, 2, 20)  # a Sunday evening
SCHEMA = "user_id string, event string, occurred_at timestamp, user_email string"


@pytest.fixture(scope="module")
def rows():
    """Made up: one account holds most rows and often acts across midnight; another is quiet for weeks."""
    rng = random.Random(5)
    found, at = [], START
    for _ in range(900):
        at += timedelta(seconds=rng.choice([0, 1, 600, 1799, 1800, 1801, 5000, 90_000]))
        email = rng.choice([None, None, " A@x.org", "a@X.org\t", "b@x.org", ""])
        found.append(("busy", rng.choice("xyz"), at, email))
    found += [("quiet", "x", START + timedelta(days=d), None) for d in (0, 1, 22)]
    rng.shuffle(found)
    return found + found[:50]


def test_sessions_join_across_midnight(spark, rows):
    want, last = [], {}
    for user, _, at, _ in sorted(rows, key=lambda r: (r[0], r[2])):
        if user in last and at - last[user][2] <= timedelta(minutes=30):
            last[user][2] = at
            last[user][3] += 1
        else:
            last[user] = [user, at, at, 1]
            want.append(last[user])
    got = paths.sessions(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted([r.user_id, r.session_start, r.session_end, r.events] for r in got) == sorted(want)
    assert sum(r.events for r in got) == len(rows)
    assert all(r.duration_seconds == (r.session_end - r.session_start).total_seconds() for r in got)
    assert any(r.session_start.date() != r.session_end.date() for r in got)


def test_shares_of_following_events_add_up(spark, rows):
    moments = sorted({(user, at, event) for user, event, at, _ in rows})
    want: dict[tuple, int] = {}
    for (user, at, event), after in zip(moments, [*moments[1:], (None, None, None)]):
        soon = after[0] == user and after[1] - at <= timedelta(minutes=30)
        pair = event, after[2] if soon else None
        want[pair] = want.get(pair, 0) + 1
    got = paths.event_flows(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.event, r.next_event): r.transitions for r in got} == want
    for event in "xyz":
        assert sum(r.share for r in got if r.event == event) == pytest.approx(1)


def test_growth_counts_lost_and_returning_users(spark):
    days = {"a": (0, 1, 8), "b": (1, 15), "c": (8,)}
    rows = [(u, "x", START + timedelta(days=d), None) for u, ds in days.items() for d in ds]
    got = usage.weekly_growth(spark.createDataFrame(rows, SCHEMA)).orderBy("week_start").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 1, 0, 0, 0), (2, 1, 1, 0, 0), (2, 1, 1, 0, 1), (1, 0, 0, 1, 2)]


def test_every_moment_has_one_email(spark, rows):
    shown: dict[datetime, str] = {}
    for user, _, at, email in rows:
        if user == "busy" and email and email.strip():
            shown[at] = max(shown.get(at, ""), email.strip().lower())
    want: list[list] = []
    for at in sorted(shown):
        if not want or want[-1][0] != shown[at]:
            if want:
                want[-1][2] = at
            want.append([shown[at], at, None])
    ev = spark.createDataFrame(rows, SCHEMA)
    history = emails.email_history(ev)
    assert [[r.email, r.valid_from, r.valid_to] for r in history.orderBy("valid_from").collect()] == want
    assert emails.users_without_one_current_email(history).isEmpty()
    for r in emails.with_email(ev, history).collect():
        valid = [e for e, a, b in want if r.user_id == "busy" and a <= r.occurred_at and (b is None or r.occurred_at < b)]
        assert [r.email] == (valid or [None])


def test_empty_events(spark):
    ev = spark.createDataFrame([], SCHEMA)
    for job in (paths.sessions, paths.event_flows, usage.weekly_growth, emails.email_history):
        assert job(ev).isEmpty()


def test_sessions_group_events_once(spark, rows):
    plan = paths.sessions(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") == 2  # before and after the one exchange that reduces events
