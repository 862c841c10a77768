"""Reading, keying and storing tables for the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import new_run_dir

SLICE_BYTES = 4 << 20
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs no more than its running tasks. What was shuffled for the table is
    freed once it is written, or a job of many steps would fill the executors' disks.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> Column:
    """A key that tells apart rows sharing an id; rows equal in both share it."""
    return F.xxhash64(id_col, text_col)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``most_bytes`` of text, or one text."""
    for batch in batches:
        size = np.cumsum(pa.compute.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
        a = 0
        while a < batch.num_rows:
            before = size[a - 1] if a else 0
            b = max(a + 1, int(np.searchsorted(size, before + most_bytes, "right")))
            yield batch.slice(a, b - a)
            a = b
