"""Approximate reports within their error bounds, sampling, identity stitching and the model."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from eventlens.operators.identity import stitch_identities
from eventlens.plans import analyses, extras


def test_approx_weekly_active_users(spark, data_dir_of):
    data_dir = data_dir_of("sf0.01")
    ev = analyses.events(spark, data_dir)
    from eventlens.functions.time import week_start

    exact = {
        (r.w, r.event): r.n
        for r in ev.groupBy(week_start("occurred_at").alias("w"), "event").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    got = {(r.week_start, r.event): r.approx_users for r in extras.approx_weekly_active_users(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_approx_cohort_retention(spark, data_dir_of):
    data_dir = data_dir_of("sf0.01")
    exact = {r.cohort_week_start: r for r in analyses.week1_cohort_retention(spark, data_dir).collect()}
    got = {r.cohort_week_start: r for r in extras.approx_cohort_retention(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        g = got[k]
        assert abs(g.total_users - e.total_users) <= 0.03 * e.total_users
        assert abs(g.retained_users - e.retained_users) <= 0.03 * e.retained_users
        assert 0 <= g.retention_rate <= 1
        assert abs(g.retention_rate - e.retained_users / e.total_users) <= 0.05


def test_approx_quantiles_within_one_percent_of_rank(spark, data_dir_of):
    data_dir = data_dir_of("sf0.01")
    values = defaultdict(list)
    for r in analyses.time_to_first_lesson(spark, data_dir).where(F.col("seconds_to_lesson").isNotNull()).collect():
        values[r.onboarded_at.date().replace(day=1)].append(r.seconds_to_lesson)
    got = {r.cohort_month: r for r in extras.approx_time_to_lesson_quantiles(spark, data_dir).collect()}
    assert set(got) == set(values)
    for month, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[month].converters == n
        for q, v in ((0.5, got[month].p50_seconds), (0.9, got[month].p90_seconds)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_approx_top_tools(spark, data_dir_of):
    data_dir = data_dir_of("sf0.01")
    ev = analyses.events(spark, data_dir).where((F.col("event") == "Used AI Tool") & F.col("tool_id").isNotNull())
    from eventlens.functions.time import month_start

    exact = defaultdict(dict)
    for r in ev.groupBy(month_start("occurred_at").alias("m"), "tool_id").count().collect():
        exact[r.m][r.tool_id] = r["count"]
    got = defaultdict(dict)
    for r in extras.approx_top_tools(spark, data_dir).collect():
        got[r.month][r.tool_id] = r.approx_uses
    for m, tools in exact.items():
        total = sum(tools.values())
        assert len(got[m]) <= 10
        for tool, uses in got[m].items():
            assert abs(uses - tools[tool]) <= 0.001 * total
        for tool, uses in tools.items():
            if uses > 0.1 * total:
                assert tool in got[m]


def test_sample_is_by_user_and_repeatable(spark, data_dir_of):
    data_dir = data_dir_of("sf0.01")
    ev = analyses.events(spark, data_dir)
    a = extras.sample_user_event_logs(spark, data_dir)
    kept = {r.user_id for r in a.select("user_id").distinct().collect()}
    n = ev.select("user_id").distinct().count()
    share = len(kept) / n
    assert abs(share - 0.01) <= 3 * math.sqrt(0.01 * 0.99 / n)
    assert a.count() == ev.where(F.col("user_id").isin(list(kept))).count()
    assert {r.user_id for r in extras.sample_user_event_logs(spark, data_dir).select("user_id").distinct().collect()} == kept


def test_identity_stitching_matches_union_find(spark):
    # Made-up users and emails; case and spaces differ, chains link transitively.
    rows = [
        ("u3", "A@x.example"), ("u1", " a@x.example "), ("u1", "b@x.example"), ("u7", "B@X.EXAMPLE"),
        ("u5", "c@x.example"), ("u9", None), ("u2", "d@x.example"), ("u4", "D@x.example"), ("u4", "e@x.example"),
        ("u8", "e@x.example\t"), ("u6", "ÉLAN@x.example"), ("u0", "élan@x.example"),
    ]
    # A long chain: c{i} and c{i+1} share the email link{i}, so c00..c40 are one person.
    rows += [(f"c{i:02d}", f"link{i}@x.example") for i in range(40)]
    rows += [(f"c{i + 1:02d}", f"link{i}@x.example") for i in range(39, -1, -1)]
    df = spark.createDataFrame(rows, "user_id string, user_email string")
    got = {r.user_id: (r.identity_id, r.emails) for r in stitch_identities(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for u, e in rows:
        find(u)
        if e is not None:
            a, b = find(u), find("@" + e.strip().lower())
            parent[max(a, b, key=lambda s: (s.startswith("@"), s))] = min(a, b, key=lambda s: (s.startswith("@"), s))
    groups = defaultdict(set)
    for u, _ in rows:
        groups[find(u)].add(u)
    for root, members in groups.items():
        emails = {e.strip().lower() for u, e in rows if u in members and e is not None}
        for u in members:
            assert got[u] == (min(members), len(emails))


def test_prediction_ranks_better_than_chance(spark, data_dir_of):
    data_dir = data_dir_of("sf0.01")
    scored = extras.predict_week1_retention(spark, data_dir)
    rows = scored.collect()
    assert all(0.0 <= r.p_retained <= 1.0 for r in rows)
    if len(rows) >= 1000:
        auc = BinaryClassificationEvaluator(rawPredictionCol="p_retained", labelCol="label").evaluate(
            scored.withColumn("label", F.col("retained").cast("double"))
        )
        assert auc >= 0.6


def test_prediction_features_ignore_repeated_rows(spark):
    import datetime as dt

    from eventlens.operators.prediction import first_week_features
    from eventlens.operators.windows import first_anchors

    t0 = dt.datetime(2023, 3, 1, 12, tzinfo=dt.timezone.utc)
    once = [
        ("Finish onboarding", t0, "u1", "a@x", None),
        ("Used AI Tool", t0 + dt.timedelta(days=1), "u1", "a@x", "t1"),
        ("Login", t0 + dt.timedelta(days=6, hours=23), "u1", "a@x", None),
        ("Login", t0 + dt.timedelta(days=7), "u1", "a@x", None),
    ]
    schema = "event string, occurred_at timestamp, user_id string, user_email string, tool_id string"
    single = spark.createDataFrame(once, schema)
    doubled = spark.createDataFrame(once + once[1:3], schema)

    def feats(ev):
        return first_week_features(ev, first_anchors(ev)).collect()[0].asDict()

    got = feats(doubled)
    assert got == feats(single)
    assert got["n_total"] == pytest.approx(math.log1p(3))
    assert got["n_login"] == pytest.approx(math.log1p(1))
