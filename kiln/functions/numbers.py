"""Strict integer parsing.

Spark's cast trims spaces and accepts forms such as ``' 12 '``; log fields and
CSV payloads must instead be a plain optional sign followed by ASCII digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, then one or more ASCII digits, and nothing else.
PLAIN_INTEGER = r"\A[+-]?[0-9]+\z"
# The same, but without a leading plus sign.
PLAIN_SIGNED_INTEGER = r"\A-?[0-9]+\z"


def strict_long(c: Column, pattern: str = PLAIN_INTEGER) -> Column:
    """The 64-bit value of ``c`` if it is a plain integer in range, else null."""
    return F.when(c.rlike(pattern), c.try_cast("bigint"))


def is_strict_long(c: Column, pattern: str = PLAIN_INTEGER) -> Column:
    """True when ``c`` is a plain integer that fits a signed 64-bit value."""
    return F.coalesce(strict_long(c, pattern).isNotNull(), F.lit(False))
