"""Turns raw documents into tokens for training: cleaned, deduplicated and free of benchmark items.

Each stage takes (spark, docs, tables_dir) and works on all rows that the one
before it left; its result is written to the shared scratch folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import benchmark_leaks, byte_pairs, near_duplicates, repeated_lines, toxicity
from kiln.llm.stored import stored
from kiln.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model learned from the labels doesn't call toxic."""
    model = toxicity.learn(docs, read_table(spark, tables_dir, "labels"), F.lit(True))
    return toxicity.drop_toxic(docs, model)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without runs of lines that an earlier one has; those that lose every line go."""
    left = repeated_lines.delete_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.select(*[F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col(c)).cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where(~F.col("kept")).select("doc_id").hint("merge"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmark_leaks.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, text): token ids as little-endian 32-bit integers, and the text they decode to."""
    ranks = byte_pairs.load_ranks()
    tokens = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)
    return tokens.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.decode("bytes", "UTF-8").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", delete_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("byte pairs", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every document that all stages keep."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
