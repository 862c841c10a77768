"""Session settings the library relies on, and where jobs write their tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: all buckets (day, week, month) are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _runs_on_one_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that materialise tables, checkpoint DataFrames or keep stream state
    write below it, so every executor sees the same files and a lost executor
    loses nothing. On a cluster the setting is required. A session in local
    mode without it (a laptop, a test) gets a fresh folder of its own, since
    there the one machine is the whole cluster.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not _runs_on_one_machine(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="eventlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def lasting_dir(spark: SparkSession, job: str) -> str:
    """The folder of the tables that every run of ``job`` replaces, the same in all sessions.

    It lies in the folder that ``spark.checkpoint.dir`` names. Without that setting, a
    session in local mode has a folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{folder.rstrip('/')}/eventlens/tables/{job}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/eventlens/{job}-{uuid.uuid4().hex[:12]}"
