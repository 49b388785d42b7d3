"""Marker text: a line format that follows each run of words with a filler token.

A writer cuts a line (split on single spaces, empty words kept) into runs.
While r >= 2 words remain it takes k words, 2 <= k <= min(255, r - 1), or k = 2
when r = 2, and follows them by the token ``g`` + k * ``e`` + ``k``.  At most one
final word stays unmarked.  A reader removes, in one left-to-right pass, every
space followed by ``g``, 2 to 256 ``e`` and ``k``; there is no word boundary
after the ``k``.

The run lengths are drawn from a hash of (seed, row key, word offset), so a
retried task writes the same bytes.  Both directions are pure column
expressions and run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.select import project_once

# One filler token as the reader removes it: a space, 'g', 2 to 256 'e', then 'k'.
MARKER_TOKEN = " ge{2,256}k"
# The longest run a writer emits (its token then has 255 'e').
MAX_RUN = 255


def strip_markers(value: Column) -> Column:
    """Remove every filler token from ``value`` in a single pass."""
    return F.regexp_replace(value, MARKER_TOKEN, "")


def _run_length(n: Column, pos: Column, seed: int, key: list[Column]) -> Column:
    remaining = n - pos
    span = F.least(F.lit(MAX_RUN), remaining - 1) - 1
    drawn = F.pmod(F.xxhash64(F.lit(seed), *key, pos), span.cast("long")) + 2
    return F.when(remaining == 2, F.lit(2)).otherwise(drawn.cast("int"))


def _marked(words: Column, n: Column, seed: int, key: list[Column]) -> Column:
    init = F.struct(F.lit(0).alias("pos"),
                    F.array().cast("array<int>").alias("starts"),
                    F.array().cast("array<int>").alias("runs"))

    def step(acc: Column, _j: Column) -> Column:
        k = _run_length(n, acc["pos"], seed, key)
        advanced = F.struct((acc["pos"] + k).alias("pos"),
                            F.array_append(acc["starts"], acc["pos"]).alias("starts"),
                            F.array_append(acc["runs"], k).alias("runs"))
        return F.when(n - acc["pos"] >= 2, advanced).otherwise(acc)

    # each run takes at least two words, so n div 2 steps always suffice
    steps = F.sequence(F.lit(0), F.greatest(F.floor(n / 2).cast("int") - 1, F.lit(0)))
    plan = F.aggregate(steps, init, step)
    pieces = F.transform(
        F.arrays_zip(plan["starts"].alias("s"), plan["runs"].alias("k")),
        lambda r: F.concat(F.array_join(F.slice(words, r["s"] + 1, r["k"]), " "),
                           F.lit(" g"), F.repeat(F.lit("e"), r["k"]), F.lit("k")))
    end = plan["pos"]
    tail = F.when(end < n, F.array(F.element_at(words, end + 1))).otherwise(F.array().cast("array<string>"))
    return F.array_join(F.concat(pieces, tail), " ")


def insert_markers(value: Column, seed: int, *key: Column) -> Column:
    """Cut ``value`` into random runs of words, each followed by its token.

    ``key`` identifies the line (for example document id and line number) and
    together with ``seed`` fixes the random choices.  For large inputs prefer
    ``with_markers``, which splits each line once.
    """
    words = F.split(value, " ", -1)
    return _marked(words, F.size(words), seed, list(key))


def with_markers(df: DataFrame, value: str, seed: int, key: list[str], out: str = "value") -> DataFrame:
    """``df`` with column ``out`` holding ``value`` in marker format.

    The line is split into words once, in its own projection, and the run
    fold reads the words by name.
    """
    cols = [c for c in df.columns if c != out]
    sized = project_once(df, *cols, F.split(F.col(value), " ", -1).alias("_words")) \
        .withColumn("_n", F.size("_words"))
    marked = _marked(F.col("_words"), F.col("_n"), seed, [F.col(k) for k in key])
    return sized.select(*cols, marked.alias(out))
