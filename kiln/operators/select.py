"""Filtering without re-evaluating expensive projections.

Catalyst pushes a filter below the projection that computes its inputs and
substitutes the expressions, so a parse used both to filter and to select is
evaluated twice or more.  Selecting through a generator over a 0/1-element
array keeps the work in one place: the generator is a barrier the filter is
not pushed through, and each row is computed exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, condition: Column, *columns: Column | str) -> DataFrame:
    """``df.filter(condition).select(*columns)``, evaluating ``df``'s columns once."""
    row = F.struct(*columns)
    return df.select(F.inline(F.filter(F.array(row), lambda _r: condition)))


def project_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """``df.select(*columns)`` where each column is computed once per row even
    when later steps use it many times (the optimizer would otherwise inline
    the expression into every use)."""
    return df.select(F.inline(F.array(F.struct(*columns))))
