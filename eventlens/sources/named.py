"""Tables with lasting names that are rebuilt together.

A set of tables lives below one root folder. Each rebuild writes all of them into a new
folder there, and then adds one small file to the table ``releases``, which says where
they are. That file is the switch: until it is there, readers find all tables as they
were; afterwards, all as rebuilt. A rebuild that fails half way leaves no trace in what
readers see. Folders of earlier releases stay, so that running readers can finish;
clear them when nothing reads them any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import lasting_dir
from eventlens.sources.models import publish_view, read_if_written, write_table


def releases(spark: SparkSession, root: str) -> DataFrame | None:
    """What was released below ``root``: release (from 1), table_name, path, rows; None before the first."""
    return read_if_written(spark, f"{root}/releases")


def read_model(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table that bears ``name`` in the newest release below ``root``."""
    known = releases(spark, root)
    path = None
    if known is not None:
        path = known.where(F.col("table_name") == name).agg(F.max_by("path", "release")).first()[0]
    if path is None:
        raise LookupError(f"no table {name!r} has been released below {root}")
    return spark.read.parquet(path)


class Rebuild:
    """One rebuild of the tables below ``root``: write them all, then release them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.folder = f"{root}/{uuid.uuid4().hex[:12]}"
        self.written: dict[str, str] = {}

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] | None = None,
        finish: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Store ``df`` as the next contents of ``name``, as ``write_table`` does; returns them read back."""
        self.written[name] = f"{self.folder}/{name}"
        return write_table(df, self.written[name], partition_by, finish)

    def add(self, name: str, path: str) -> None:
        """Release a table too that is stored elsewhere, such as one that only grows."""
        self.written[name] = path

    def release(self) -> DataFrame:
        """Switch all names to what was written, and publish them as views; returns release, table_name, path, rows."""
        known = releases(self.spark, self.root)
        number = 1 if known is None else 1 + known.agg(F.max("release")).first()[0]
        counts = []
        for name, path in self.written.items():
            table = publish_view(self.spark.read.parquet(path), name)
            counts.append(table.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(number).alias("release"), F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows"
            ))
        # One file, so that it appears in one step.
        reduce(DataFrame.unionByName, counts).coalesce(1).write.mode("append").parquet(f"{self.root}/releases")
        return releases(self.spark, self.root).where(F.col("release") == number)


def rebuild_of(spark: SparkSession, job: str, root: str | None = None) -> Rebuild:
    """A rebuild of the tables of ``job``, below ``root`` or else below the session's shared folder."""
    return Rebuild(spark, (root or lasting_dir(spark, job)).rstrip("/"))
