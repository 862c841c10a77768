"""Model tables: materialised as Parquet (fully rebuilt) or published as views."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Materialise ``df`` at ``path``, replacing what was there; returns the table read back.

    Reading the written files back cuts the lineage, so later steps start from
    stored data rather than recomputing the plan. Rows of one partition are brought
    together first, large ones in several tasks, so that few tasks write to each folder.
    ``finish`` makes the final columns after that, so that long ones need not be moved.
    Files are packed with zstd, which halves keys in hexadecimal digits; Spark's default can't.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if finish:
        df = finish(df)
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there yet.

    Any other failure to read is raised: taking it for a missing table would lose
    what the table holds.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a replaceable temporary view named ``name``; returns ``df``."""
    df.createOrReplaceTempView(name)
    return df
