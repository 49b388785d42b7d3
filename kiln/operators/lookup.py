"""Bulk id-to-name lookup against a dimension with unique ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """The dimension holds an id more than once."""


def check_unique(dim: DataFrame, key: str) -> None:
    """Raise when ``key`` repeats in ``dim`` (one aggregation, partial before the shuffle)."""
    dup = dim.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"dimension key {key}={dup[0][key]!r} occurs {dup[0]['count']} times")


def lookup_names(requests: DataFrame, dim: DataFrame, key: str = "student_id", value: str = "name",
                 check: bool = True) -> DataFrame:
    """Every request row with the dimension's value for its key, null on a miss.

    One output row per request.  The join strategy is left to the optimizer:
    adaptive execution turns it into a broadcast join when the dimension's
    measured size is below the broadcast threshold, and splits a hot request
    key when the join stays a shuffle join.
    """
    if check:
        check_unique(dim, key)
    return requests.join(dim.select(key, value), key, "left").select(*requests.columns, value)


def lookup_misses(requests: DataFrame, dim: DataFrame, key: str = "student_id") -> DataFrame:
    """Requested non-null keys absent from the dimension, with their request counts.

    Requests are counted first, so a hot key is one row before the anti join.
    """
    asked = requests.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("requests"))
    return asked.join(dim.select(key), key, "left_anti")
