"""Deletes runs of lines that repeat an earlier place, with DataFrame functions only.

A run counts by its length as a whole, however it is broken into lines.  Blank lines
don't count: they neither make nor break a run, and go with it if they lie inside.
From every other line the shortest run that is long enough is taken, once onwards and once backwards.
Together these windows cover each longer run, and equal runs have equal windows, so
a match of windows extends both ways to the full run.  The least line hash of a
window is its fingerprint (winnowing); windows that share one with another place are
compared whole.  The first place, by document id and line, keeps its lines; later
ones lose them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.stored import stored
from kiln.session import read_table

#: A run of this many lines counts if they have ``LEAST_CHARS`` characters together.
WINDOW = 3
LEAST_CHARS = 100
#: Fewer than ``WINDOW`` lines count if they have this many characters (some 40 words).
LONG_CHARS = 200
#: Lines that aren't blank have a character at least, so no window has more of them.
MOST_LINES = LEAST_CHARS


def _sizes(chars: str) -> Column:
    """For every line the number of lines in the shortest run from it that counts, or null."""
    def reach(i: Column, most: int) -> Column:
        grow = lambda a, c: F.when(a["chars"] >= LEAST_CHARS, a).otherwise(F.struct((a["lines"] + 1).alias("lines"), (a["chars"] + c).alias("chars")))
        none = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("chars"))
        return F.aggregate(F.slice(chars, i + 1, F.lit(most)), none, grow, lambda a: F.when(a["chars"] >= LEAST_CHARS, a["lines"]))

    def size(c: Column, i: Column) -> Column:
        two = c + F.get(chars, i + 1)
        return F.when(c >= LONG_CHARS, 1).when(two >= LONG_CHARS, 2).when(two + F.get(chars, i + 2) >= LEAST_CHARS, WINDOW).when(
            i + WINDOW < F.size(chars), F.coalesce(reach(i, 4 * WINDOW), reach(i, MOST_LINES)))

    return F.transform(chars, size)


def _spans(chars: str, reverse: str) -> Column:
    """The distinct windows of a text with these line lengths, each as its first line times ``2 * MOST_LINES`` plus its number of lines."""
    span = lambda line, lines: line.cast("long") * (2 * MOST_LINES) + lines
    onwards = F.transform(_sizes(chars), lambda n, i: span(i, n))
    backwards = F.transform(_sizes(reverse), lambda n, i: span(F.size(chars) - i - n, n))
    return F.array_compact(F.array_union(onwards, backwards))


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, text_key, runs): per text the runs (first, last) of lines to delete, counted from 0 with the blank ones.

    text_key tells different texts with one id apart; equal rows are one text.
    """
    line = lambda x, i: F.struct(i.alias("no"), F.xxhash64(x).alias("hash"), F.length(x).alias("chars"))
    lines = docs.where(F.col(id_column).isNotNull() & (F.length(text_column) >= LEAST_CHARS)).select(
        F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("text_key"), F.split(text_column, "\n", -1).alias("split"),
    ).select("doc_id", "text_key", F.filter(F.transform("split", lambda x, i: F.when(F.trim(x) != "", line(x, i))), lambda x: x.isNotNull()).alias("kept"),
    ).select("doc_id", "text_key", *[F.col(f"kept.{c}").alias(c) for c in ("no", "hash", "chars")]).select("*", F.reverse("chars").alias("reverse"))
    first, size = lambda s: F.floor(s / (2 * MOST_LINES)).cast("int"), lambda s: (s % (2 * MOST_LINES)).cast("int")
    found = lines.select("doc_id", "text_key", F.inline(F.transform(_spans("chars", "reverse"), lambda s: F.struct(
        first(s).alias("line"), size(s).alias("lines"), F.get("no", first(s)).alias("from"), F.get("no", first(s) + size(s) - 1).alias("to"),
        F.slice("hash", first(s) + 1, size(s)).alias("part")))))
    least = F.array_min("part")
    windows = stored(found.select(
        "doc_id", "text_key", "line", "lines", "from", "to", least.alias("fingerprint"),
        (F.col("line") + F.array_position("part", least).cast("int") - 1).alias("at"), F.xxhash64("part").alias("whole")), "line-windows")

    place = F.struct("doc_id", "text_key", "at")
    repeated = windows.groupBy("fingerprint").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select("fingerprint")
    near = windows.join(repeated, "fingerprint").select("doc_id", "text_key", "line", "lines", "from", "to", "whole")
    start = F.struct("doc_id", "text_key", "line")
    first = near.groupBy("whole").agg(F.min(start).alias("first"), F.max(start).alias("last")).where("first < last").select("whole", "first")
    later = near.join(first, "whole").where(start > F.col("first"))

    of_text = Window.partitionBy("doc_id", "text_key").orderBy("line")
    ends = later.groupBy("doc_id", "text_key", "line").agg((F.col("line") + F.max("lines") - 1).alias("end"), F.min("from").alias("from"), F.max("to").alias("to"))
    before = F.max("end").over(of_text.rowsBetween(Window.unboundedPreceding, -1))
    runs = ends.withColumn("new", F.coalesce(F.col("line") > before + 1, F.lit(True)).cast("int")).withColumn("run", F.sum("new").over(of_text))
    return runs.groupBy("doc_id", "text_key", "run").agg(F.min("from").alias("first"), F.max("to").alias("last")).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("first", "last")).alias("runs"))


def delete_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with repeated runs taken out of the text.

    Two columns are added: n_lines and n_removed.  A null text stays null and an
    empty one empty, with no lines.  A row with a null id is left as it is.  A
    text that loses every line becomes empty.  Columns of ``docs`` called
    n_lines or n_removed are replaced.
    """
    runs = repeated_runs(docs, id_column, text_column).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("runs").alias("_runs"))
    texts = docs.drop("n_lines", "n_removed").withColumn("_text_key", F.xxhash64(text_column))
    joined = texts.join(runs.hint("merge"), (F.col(id_column).cast("long") == F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left")
    inside = lambda i: F.exists("_runs", lambda r: (i >= r["first"]) & (i <= r["last"]))
    left = F.array_join(F.filter(F.split(text_column, "\n", -1), lambda _, i: ~inside(i)), "\n")
    return joined.select(
        *[F.when(F.col("_runs").isNull(), F.col(c)).otherwise(left).alias(c) if c == text_column else F.col(c) for c in texts.columns if c != "_text_key"],
        F.when(F.length(text_column) > 0, F.length(text_column) - F.length(F.replace(F.col(text_column), F.lit("\n"), F.lit(""))) + 1).otherwise(0).cast("long").alias("n_lines"),
        F.coalesce(F.aggregate("_runs", F.lit(0).cast("long"), lambda a, r: a + r["last"] - r["first"] + 1), F.lit(0)).alias("n_removed"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines that are left and how many went."""
    return delete_repeated_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")
