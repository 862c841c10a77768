"""Skew-safe operators against brute force on random small logs, boundaries included.

Times are drawn on a coarse grid of minutes, so many fall exactly on window
and bucket boundaries, with ties, repeated rows and NULL tools.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from eventlens.functions.time import DAY_MICROS, HOUR_MICROS, MINUTE_MICROS, days
from eventlens.operators.asof import latest_before
from eventlens.operators.funnel import step_times
from eventlens.operators.windows import active_between, active_offsets, band_join, daily_activity, first_at_or_after

BASE = datetime(2023, 4, 1, tzinfo=timezone.utc)
SCHEMA = "event string, occurred_at timestamp, user_id string, user_email string, tool_id string"


def _log(seed: int, n: int = 400, span_minutes: int = 60 * 24 * 40):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        user = rnd.choice(["u1", "u2", "u3", "hot", "hot", "hot"])
        minute = rnd.randrange(0, span_minutes, rnd.choice([1, 60, 1440]))
        event = rnd.choice(["A", "B", "C"])
        tool = rnd.choice([None, "x", "y", "z"]) if event == "B" else None
        rows.append((event, BASE + timedelta(minutes=minute), user, None, tool))
    rows += rows[: n // 20]
    return rows


def _us(ts: datetime) -> int:
    return int((ts - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds()) * 1_000_000


def test_latest_before_matches_brute_force(spark):
    for seed in range(4):
        rows = _log(seed)
        df = spark.createDataFrame(rows, SCHEMA).withColumn("t", F.unix_micros("occurred_at"))
        left = df.where(F.col("event") == "C").select("user_id", "t").distinct()
        right = df.where(F.col("event") == "B")
        value = F.struct(F.col("t").alias("at"), F.col("tool_id").isNotNull().alias("h"), F.col("tool_id").alias("tool"))
        for bucket in (MINUTE_MICROS, HOUR_MICROS, DAY_MICROS, 7 * DAY_MICROS):
            got = {(r.user_id, r.t): (r.latest.at, r.latest.tool) if r.latest else None
                   for r in latest_before(left, right, value, bucket=bucket).collect()}
            lefts = {(u, _us(ts)) for e, ts, u, _, _ in rows if e == "C"}
            for u, t in lefts:
                cands = [(_us(ts), tool is not None, tool or "") for e, ts, uu, _, tool in rows if e == "B" and uu == u and _us(ts) < t]
                if not cands:
                    assert got[(u, t)] is None
                else:
                    best = max(cands)
                    assert got[(u, t)] == (best[0], best[2] if best[1] else None)


def test_funnel_step_times_match_brute_force(spark):
    within = days(2)
    for seed in range(4):
        rows = _log(seed + 10, span_minutes=60 * 24 * 10)
        df = spark.createDataFrame(rows, SCHEMA)
        anchors = (
            df.where(F.col("event") == "A").groupBy("user_id").agg(F.min("occurred_at").alias("a"))
            .withColumn("anchor_t", F.unix_micros("a"))
        )
        times = step_times(df, anchors, ["A", "B", "C"], within)
        got = [{(r.user_id, r.t) for r in t.collect()} for t in times]
        prev = {}
        for e, ts, u, _, _ in rows:
            if e == "A":
                prev[u] = min(prev.get(u, _us(ts)), _us(ts))
        step = {(u, t) for u, t in prev.items()}
        assert got[0] == step
        for k, name in enumerate(["B", "C"], start=1):
            evs = {(u, _us(ts)) for e, ts, u, _, _ in rows if e == name}
            step = {(u, t) for u, t in evs if any(pu == u and p < t <= p + within for pu, p in step)}
            assert got[k] == step


def test_day_bucket_existence_and_offsets(spark):
    for seed in range(3):
        rows = _log(seed + 20)
        df = spark.createDataFrame(rows, SCHEMA)
        anchors = (
            df.where(F.col("event") == "A").groupBy("user_id").agg(F.min("occurred_at").alias("a"))
            .withColumn("anchor_t", F.unix_micros("a"))
        )
        daily = daily_activity(df)
        anchor_of = {r.user_id: r.anchor_t for r in anchors.collect()}
        times = [(u, _us(ts)) for _, ts, u, _, _ in rows]
        for lo, hi, inc in [(days(7), days(13), True), (days(1), days(6), True), (0, days(15), False)]:
            got = {r.user_id for r in active_between(anchors, daily, lo, hi, hi_inclusive=inc).collect()}
            want = {u for u, a in anchor_of.items() if any(uu == u and a + lo <= t and (t <= a + hi if inc else t < a + hi) for uu, t in times)}
            assert got == want
            joined = {(r.user_id, r.t) for r in band_join(df, anchors.select("user_id", "anchor_t"), lo, hi, hi_inclusive=inc).collect()}
            want_rows = {(u, t) for u, t in times if u in anchor_of and anchor_of[u] + lo <= t and (t <= anchor_of[u] + hi if inc else t < anchor_of[u] + hi)}
            assert joined == want_rows
        for width, first, last in [(days(7), 0, 4), (DAY_MICROS, 1, 30)]:
            got = {(r.user_id, r.offset) for r in active_offsets(anchors, daily, width, first, last).collect()}
            want = {(u, (t - anchor_of[u]) // width) for u, t in times if u in anchor_of and t >= anchor_of[u]}
            want = {(u, k) for u, k in want if first <= k <= last}
            assert got == want
        got = {r.user_id: r.first_t for r in first_at_or_after(df.where(F.col("event") == "C"), anchors, strict=True).collect()}
        want = {}
        for e, ts, u, _, _ in rows:
            t = _us(ts)
            if e == "C" and u in anchor_of and t > anchor_of[u]:
                want[u] = min(want.get(u, t), t)
        assert got == want


def test_bucket_of_is_exact_floor_division(spark):
    from eventlens.functions.time import MINUTE_MICROS, bucket_of

    values = [0, 1, -1, DAY_MICROS, DAY_MICROS - 1, -DAY_MICROS, -DAY_MICROS - 1]
    # Whole seconds near year 55,800, where a double no longer holds every microsecond.
    values += [k * DAY_MICROS + d for k in (20_000_000, 20_123_457) for d in (-1, 0, 1, -1_000_000)]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    for width in (MINUTE_MICROS, HOUR_MICROS, DAY_MICROS):
        got = [r[0] for r in df.select(bucket_of("x", width)).collect()]
        assert got == [v // width for v in values]


def test_pair_support_matches_brute_force_with_rare_names_pruned(spark):
    from itertools import combinations

    from eventlens.operators import pairs

    rnd = random.Random(7)
    common = ["a", "b", "c", "d"]
    rows, early_sets, retained = [], {}, {}
    for u in range(60):
        user = f"u{u}"
        s0 = BASE + timedelta(hours=u)
        rows.append(("Finish onboarding", s0, user, None, None))
        # A few users share each name set; rare names reach only one or two users.
        names = set(rnd.sample(common, rnd.randint(0, 4)))
        if u % 17 == 0:
            names.add(f"rare{u % 2}")
        for name in names:
            t = s0 + timedelta(days=1, hours=rnd.randint(0, 119))
            rows.append((name, t, user, None, None))
            rows.append((name, t, user, None, None))
        # Outside the early window: same instant as onboarding and day 6 plus a second.
        rows.append(("z", s0, user, None, None))
        rows.append(("z", s0 + timedelta(days=6, seconds=1), user, None, None))
        back = u % 3 == 0
        if back:
            rows.append(("Login", s0 + timedelta(days=7), user, None, None))
        early_sets[user] = names
        retained[user] = back
    ev = spark.createDataFrame(rows, SCHEMA)
    for min_users in (1, 2, 3, 5):
        want = {}
        for user, names in early_sets.items():
            for e1, e2 in combinations(sorted(names), 2):
                n, r = want.get(f"{e1} + {e2}", (0, 0))
                want[f"{e1} + {e2}"] = (n + 1, r + int(retained[user]))
        want = {k: v for k, v in want.items() if v[0] >= min_users}
        got = {
            r.event_pair: (r.users_with_pair, r.retained)
            for r in pairs.pair_support(ev, min_users=min_users).collect()
            if r.users_with_pair >= min_users
        }
        assert got == want


def test_an_anchor_takes_two_rows_however_long_its_window(spark, monkeypatch):
    exploded = []
    monkeypatch.setattr("eventlens.operators.windows.never_broadcast", lambda df: exploded.append(df) or df)
    anchors = spark.range(50).selectExpr("string(id) user_id", f"id * {DAY_MICROS // 3} anchor_t")
    ev = anchors.selectExpr("user_id", f"timestamp_micros(anchor_t + {days(14)}) occurred_at")
    assert band_join(ev, anchors, 0, days(15), hi_inclusive=False).count() == 50
    assert exploded[0].count() <= 100
