"""Repeatable user samples: every row of a hashed subset of users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESOLUTION = 1_000_000


def sample_users(ev: DataFrame, fraction: float = 0.01, seed: int = 17, key: str = "user_id") -> DataFrame:
    """All rows of the users whose seeded hash falls below ``fraction``.

    The decision depends only on the key and the seed, so reruns and larger
    inputs keep the same users, and it is a plain filter: no shuffle.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(RESOLUTION))
    return ev.where(bucket < F.lit(int(round(fraction * RESOLUTION))))
