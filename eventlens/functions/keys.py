"""Surrogate keys for the event models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for NULL inside a surrogate key; it must stay this exact
# string so keys agree with tables built elsewhere by the same convention.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the values joined by ``-``, NULL replaced by a sentinel.

    ``surrogate_key("event")`` of 'Finish onboarding' is
    ``2c30e6d8a497cb725120b490ef4873e3``. Text is hashed as stored (UTF-8).
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(SURROGATE_NULL))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
