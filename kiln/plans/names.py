"""Name lookup jobs over a folder holding ``name_lookups`` and ``student_names``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.operators import lookup
from kiln.session import read_table


def lookup_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "name_lookups")
    dim = read_table(spark, tables_dir, "student_names")
    return lookup.lookup_names(requests, dim).select("lookup_id", "student_id", "name")


def lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "name_lookups")
    dim = read_table(spark, tables_dir, "student_names")
    return lookup.lookup_misses(requests, dim)


# Reference SQL (DuckDB) over the same tables, used by the tests.
LOOKUP_NAMES_SQL = """
SELECT l.lookup_id, l.student_id, s.name FROM name_lookups l LEFT JOIN student_names s USING (student_id)
"""

LOOKUP_MISSES_SQL = """
SELECT student_id, CAST(count(*) AS BIGINT) AS requests FROM name_lookups
WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM student_names)
GROUP BY student_id
"""
