"""Approximate reports, sampling, identity stitching and retention prediction over tracked events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import approx, identity, prediction, sampling
from eventlens.session import use_utc
from eventlens.sources.tables import tracked_events

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 17


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tracked_events(spark, data_dir)


def approx_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per week and event name."""
    return approx.approx_weekly_active_users(_events(spark, data_dir))


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-1 cohort retention with sketched distinct counts."""
    return approx.approx_cohort_retention(_events(spark, data_dir))


def approx_time_to_lesson_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of time to first lesson per monthly cohort."""
    return approx.approx_time_to_lesson_quantiles(_events(spark, data_dir))


def approx_top_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten most used tools per month from one sketch per month."""
    return approx.approx_top_tools(_events(spark, data_dir))


def sample_user_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events of a repeatable 1% sample of users."""
    return sampling.sample_users(_events(spark, data_dir), SAMPLE_FRACTION, SAMPLE_SEED)


def stitch_user_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids grouped into identities through shared normalised emails."""
    return identity.stitch_identities(_events(spark, data_dir))


def predict_week1_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of week-1 retention for recent signups, learnt from earlier ones."""
    return prediction.predict_retention(_events(spark, data_dir))
