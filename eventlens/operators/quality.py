"""Data-quality checks. Each check returns its violating rows; empty means it passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.keys import surrogate_key
from eventlens.functions.time import utc_date


def required(df: DataFrame, *columns: str) -> DataFrame:
    """``df``, which fails when it is read if one of these columns is NULL.

    The check is part of each column: as a filter, it would compute the columns twice.
    """
    types = dict(df.dtypes)
    return df.withColumns({
        c: F.coalesce(F.col(c), F.raise_error(F.lit(f"{c} must not be NULL")).cast(types[c])) for c in columns
    })


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring in more than one row: value, n_records."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_references(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` has no row in ``dim``, in the fact's column order."""
    return fact.join(dim.select(key).distinct(), key, "left_anti").select(*fact.columns)


def repeated_unique_ids(stg: DataFrame) -> DataFrame:
    """unique_id values of keyed events occurring more than once: value, n_records.

    Rows are first counted per (event, user_id), so MD5 runs once per pair, not
    once per event; the counts are then summed per key, which stays exact even
    if two pairs were to share a key.
    """
    pairs = stg.groupBy("event", "user_id").agg(F.count(F.lit(1)).alias("n"))
    keyed = pairs.select(
        surrogate_key(surrogate_key("event"), F.col("user_id")).alias("value"), "n"
    )
    return (
        keyed.groupBy("value")
        .agg(F.sum("n").alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: column_name, null_rows, empty_rows ('' only; 0 for non-strings). One scan."""
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        if dict(df.dtypes)[c] == "string":
            aggs.append(F.count_if(F.col(c) == "").alias(f"{c}__empty"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{c}__empty"))
    row = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").cast("long").alias("null_rows"),
                    F.col(f"{c}__empty").cast("long").alias("empty_rows"),
                )
                for c in columns
            ]
        )
    )
    return row.select(stacked.alias("r")).select("r.*")


def conflicting_emails(ev: DataFrame) -> DataFrame:
    """Users seen with two or more email values (NULL counts as one): user_id, email_values, non_null_emails."""
    pairs = ev.select("user_id", "user_email").distinct()
    return (
        pairs.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("email_values"), F.count("user_email").alias("non_null_emails"))
        .where(F.col("email_values") >= 2)
    )


def unknown_event_names(ev: DataFrame, catalog: DataFrame) -> DataFrame:
    """Event texts not in the catalog exactly: event, rows, users, first_seen, last_seen."""
    known = catalog.select(F.col("event_name").alias("event"))
    per_user = (
        ev.join(known, "event", "left_anti")
        .groupBy("event", "user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("occurred_at").alias("_first"),
            F.max("occurred_at").alias("_last"),
        )
    )
    return per_user.groupBy("event").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("users"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
    )


def catalog_coverage(ev: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog name: rows, first_seen, early_rows (UTC date before tracked_since), status.

    Events are reduced to one row per (event, UTC day) before meeting the
    catalog, so the join is between two small tables.
    """
    per_day = ev.groupBy("event", utc_date("occurred_at").alias("_day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("occurred_at").alias("_first")
    )
    cat = catalog.select("event_name", "tracked_since")
    seen = (
        per_day.join(cat, per_day["event"] == cat["event_name"])
        .groupBy("event_name")
        .agg(
            F.sum("n").alias("rows"),
            F.min("_first").alias("first_seen"),
            F.sum(F.when(F.col("_day") < F.col("tracked_since"), F.col("n")).otherwise(0)).alias(
                "early_rows"
            ),
        )
    )
    out = cat.join(seen, "event_name", "left").select(
        "event_name",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        "first_seen",
        F.coalesce(F.col("early_rows"), F.lit(0)).cast("long").alias("early_rows"),
    )
    status = (
        F.when(F.col("rows") == 0, "never_seen")
        .when(F.col("early_rows") > 0, "early")
        .otherwise("ok")
    )
    return out.withColumn("status", status)


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One-row count of distinct non-NULL values of ``column`` seen more than once."""
    return check_unique(df, column).agg(F.count(F.lit(1)).alias("failures"))


def not_null_failures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with a NULL count per column, named after the column ('' is not NULL). One scan."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
