"""Reading tables that may be missing, versions of streamed totals, and references between stored tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import AnalysisException

from eventlens.operators import quality
from eventlens.operators.pairs import pair_support
from eventlens.sources.models import read_if_written
from eventlens.streaming.daily_counts import latest_totals


def test_only_a_missing_table_reads_as_none(spark, tmp_path):
    assert read_if_written(spark, f"{tmp_path}/absent") is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not a parquet file")
    with pytest.raises(Exception) as error:
        read_if_written(spark, f"{tmp_path}/broken")
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"


def test_newest_version_of_each_total_counts(spark, tmp_path):
    schema, day = "day date, event string, user_id string, n long", date(2023, 4, 3)
    for version, rows in enumerate([[(day, "E", "a", 1), (day, "E", "b", 4)], [(day, "E", "a", 3)]]):
        for _ in range(2):  # a batch that is replayed writes its version again
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_path}/t/version={version}")
    assert {(r.user_id, r.n) for r in latest_totals(spark, f"{tmp_path}/t").collect()} == {("a", 3), ("b", 4)}


def test_orphan_fact_is_reported(spark, tmp_path):
    spark.createDataFrame([("k1", 1), ("k2", 2), ("k2", 3)], "event_id string, x int").write.parquet(f"{tmp_path}/f")
    spark.createDataFrame([("k1",)], "event_id string").write.parquet(f"{tmp_path}/d")
    facts, names = (spark.read.parquet(f"{tmp_path}/{t}") for t in "fd")
    assert {r.event_id for r in quality.check_references(facts, names, "event_id").collect()} == {"k2"}


def test_pairs_that_read_alike_stay_apart(spark):
    start, rows = datetime(2023, 4, 3), []
    for user, names in (("u1", ("a", "b + c")), ("u2", ("a + b", "c"))):
        rows.append((user, "Finish onboarding", start, None))
        rows += [(user, name, start + timedelta(days=2), None) for name in names]
    ev = spark.createDataFrame(rows, "user_id string, event string, occurred_at timestamp, tool_id string")
    got = [(r.event_pair, r.users_with_pair) for r in pair_support(ev).collect()]
    assert got == [("a + b + c", 1)] * 2


def test_fact_keys_are_made_after_rows_are_gathered(spark):
    from eventlens.plans.models import write_facts

    class Seen:
        def write(self, df, name, partition_by, finish):
            self.moved, self.stored = df.columns, finish(df).columns

    seen = Seen()
    write_facts(spark.sql("select 'x' event, now() occurred_at, 'u' user_id, 'e' user_email, 't' tool_id"), seen)
    assert not {"unique_id", "event_id"} & set(seen.moved) and {"unique_id", "event_id", "month"} <= set(seen.stored)


def test_a_users_facts_are_stored_together_and_packed(spark, tmp_path):
    from eventlens.plans.models import write_facts
    from eventlens.sources.named import rebuild_of

    ev = spark.range(400).selectExpr(
        "'x' event", "timestamp'2023-04-03' + make_interval(0, 0, 0, 0, 0, id) occurred_at",
        "string(id * 7 % 20) user_id", "'e' user_email", "'t' tool_id",
    )
    stored = write_facts(ev.coalesce(1), rebuild_of(spark, "facts", f"{tmp_path}"))
    users = [r.user_id for r in stored.collect()]
    assert len(users) == 400 and users == sorted(users)
    assert all(path.endswith(".zstd.parquet") for path in stored.inputFiles())
