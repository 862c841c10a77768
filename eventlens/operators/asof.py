"""Backward as-of join that stays parallel when one key owns much of the data.

For each left row, find the greatest right value whose time is before the left
time (strictly, or at or before), per key. A window over the whole key would put
a busy key in one task, so time is cut into buckets (a minute by default):

1. Within a bucket, a window over (key, bucket) ordered by time gives the
   latest right value before each left row in the same bucket.
2. Across buckets, the latest right value of each (key, bucket) is carried
   forward by a running maximum over one row per non-empty (key, bucket): at
   most 525,600 small rows per key per year, however busy the key.
3. The answer is the greater of the two.

The bucket trades the two windows off: the first holds one key's rows of one
bucket in a task, the second one row per non-empty bucket of the key. With a
minute, an account holding a third of all events still spreads its rows over
every minute it was active.

Right values are compared as structs, so put the time first and any tie-break
fields after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import MINUTE_MICROS, bucket_of


def latest_before(
    left: DataFrame,
    right: DataFrame,
    value: Column,
    *,
    keys: Sequence[str] = ("user_id",),
    left_time: str = "t",
    right_time: str = "t",
    strict: bool = True,
    bucket: int = MINUTE_MICROS,
    out: str = "latest",
) -> DataFrame:
    """``left`` with ``out`` = max of ``value`` over right rows of the same key before it.

    Times are epoch microseconds (long). ``value`` is evaluated on ``right``;
    ``out`` is NULL when no right row qualifies. Left rows are kept as they are,
    duplicates included.
    """
    keys = list(keys)
    r = right.select(
        *keys,
        F.col(right_time).alias("_t"),
        bucket_of(F.col(right_time), bucket).alias("_b"),
        value.alias("_v"),
    )
    vtype = r.schema["_v"].dataType
    payload = left.columns
    lw = left.select(
        *[F.col(k) for k in keys],
        bucket_of(F.col(left_time), bucket).alias("_b"),
        F.col(left_time).alias("_t"),
        F.lit(None).cast(vtype).alias("_v"),
        F.struct(*[F.col(c) for c in payload]).alias("_row"),
    )
    frame_end = -1 if strict else 0
    w_in = (
        Window.partitionBy(*keys, "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, frame_end)
    )
    within = (
        lw.unionByName(r, allowMissingColumns=True)
        .withColumn("_within", F.max("_v").over(w_in))
        .where(F.col("_row").isNotNull())
        .select(*keys, "_b", "_row", "_within")
    )
    last_in_bucket = r.groupBy(*keys, "_b").agg(F.max("_v").alias("_v"))
    marks = lw.select(*keys, "_b").distinct().withColumn("_mark", F.lit(True))
    w_carry = Window.partitionBy(*keys).orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)
    carry = (
        marks.unionByName(last_in_bucket, allowMissingColumns=True)
        .withColumn("_carry", F.max("_v").over(w_carry))
        .where(F.col("_mark"))
        .select(*keys, "_b", "_carry")
    )
    joined = within.join(carry, [*keys, "_b"], "left")
    return joined.select("_row.*", F.greatest("_within", "_carry").alias(out))
