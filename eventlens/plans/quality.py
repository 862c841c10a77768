"""Data-quality reports over the tracked events and the models built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.keys import surrogate_key
from eventlens.operators import modeling, quality
from eventlens.session import new_run_dir, shared_dir, use_utc
from eventlens.sources.models import write_table
from eventlens.sources.tables import TRACKED_EVENTS_COLUMNS, event_catalog, tracked_events

# The eight declared checks: (model, column, check).
DECLARED_CHECKS = [
    ("stg_events", "event", "not_null"),
    ("stg_events", "occurred_at", "not_null"),
    ("stg_events", "user_id", "not_null"),
    ("int_events", "event_id", "not_null"),
    ("int_events", "unique_id", "not_null"),
    ("int_events", "unique_id", "unique"),
    ("dim_events", "event_id", "unique"),
    ("dim_users", "user_id", "unique"),
]


def model_checks(stg: DataFrame) -> DataFrame:
    """The eight declared checks on models built from staged events: model, column_name, check_name, failures.

    All checks are answered from one pre-aggregate of the staged events per
    (event, user_id, user_email), which is checkpointed: the events are scanned
    once, and every check then reads a table bounded by users x event types.
    """
    shared_dir(stg.sparkSession)
    pre = (
        stg.groupBy("event", "user_id", "user_email")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("occurred_at").isNull()).alias("null_ts"),
        )
        .checkpoint()
    )
    keyed = pre.select(
        "*",
        surrogate_key("event").alias("event_id"),
        surrogate_key(surrogate_key("event"), F.col("user_id")).alias("unique_id"),
    )
    def sum_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n")).otherwise(0)), F.lit(0))

    def row(check, failures: DataFrame) -> DataFrame:
        model, column, name = check
        return failures.select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.lit(name).alias("check_name"),
            F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
        )

    def repeated(df: DataFrame, key: str, weight: str | None = None) -> DataFrame:
        counted = df.where(F.col(key).isNotNull()).groupBy(key)
        counted = counted.agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("c"))
        return counted.where(F.col("c") > 1).agg(F.count(F.lit(1)).alias("failures"))

    nulls = keyed.agg(
        sum_where(F.col("event").isNull()).alias("c0"),
        F.coalesce(F.sum("null_ts"), F.lit(0)).alias("c1"),
        sum_where(F.col("user_id").isNull()).alias("c2"),
        sum_where(F.col("event_id").isNull()).alias("c3"),
        sum_where(F.col("unique_id").isNull()).alias("c4"),
    )
    not_null_rows = [
        row(check, nulls.select(F.col(f"c{i}").alias("failures")))
        for i, check in enumerate(DECLARED_CHECKS[:5])
    ]
    unique_rows = [
        row(DECLARED_CHECKS[5], repeated(keyed, "unique_id", "n")),
        row(DECLARED_CHECKS[6], repeated(keyed.select("event_id", "event").distinct(), "event_id")),
        row(DECLARED_CHECKS[7], repeated(keyed.select("user_id", "user_email").distinct(), "user_id")),
    ]
    return reduce(DataFrame.unionByName, not_null_rows + unique_rows)


def stored_model_checks(int_events: DataFrame, dim_events: DataFrame, dim_users: DataFrame) -> DataFrame:
    """The eight declared checks, on the models as stored: model, column_name, check_name, failures.

    The staged events aren't stored; their columns are looked at in the keyed events.
    """
    staged = {"event": "event_description"}
    columns = [staged.get(column, column) for _, column, name in DECLARED_CHECKS if name == "not_null"]
    nulls = quality.not_null_failures(int_events, columns).first()
    stored = {"int_events": int_events, "dim_events": dim_events, "dim_users": dim_users}

    def failures(model: str, column: str, name: str) -> DataFrame:
        if name == "unique":
            found = quality.unique_failures(stored[model], column)
        else:
            found = int_events.sparkSession.range(1).select(F.lit(nulls[staged.get(column, column)]).alias("failures"))
        return found.select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(name).alias("check_name"),
            F.col("failures").cast("long"),
        )

    return reduce(DataFrame.unionByName, (failures(*check) for check in DECLARED_CHECKS))


def run_model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight declared checks on models built from the tracked events."""
    use_utc(spark)
    return model_checks(tracked_events(spark, data_dir))


def find_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and empty-string counts per column of the tracked events."""
    use_utc(spark)
    return quality.null_profile(tracked_events(spark, data_dir), TRACKED_EVENTS_COLUMNS)


def find_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """unique_id values declared unique that occur more than once, with their counts."""
    use_utc(spark)
    return quality.repeated_unique_ids(tracked_events(spark, data_dir))


def users_with_conflicting_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users seen with more than one email value, explaining the user dimension's failures."""
    use_utc(spark)
    return quality.conflicting_emails(tracked_events(spark, data_dir))


def find_unknown_event_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event texts missing from the curated catalog, with rows, users and first/last seen."""
    use_utc(spark)
    return quality.unknown_event_names(tracked_events(spark, data_dir), event_catalog(spark, data_dir))


def check_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog names never tracked or tracked before their documented start."""
    use_utc(spark)
    return quality.catalog_coverage(tracked_events(spark, data_dir), event_catalog(spark, data_dir))


def check_fact_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose event_id has no row in the event-type dimension (empty when consistent)."""
    use_utc(spark)
    keyed = modeling.key_events(tracked_events(spark, data_dir))
    out = new_run_dir(spark, "references")
    facts = write_table(modeling.fct_events(keyed), f"{out}/fct_events")
    return quality.check_references(facts, write_table(modeling.dim_events(keyed), f"{out}/dim_events"), "event_id")
