"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period q (words q apart are the same)
that can't be extended either way.  Loops of generated text, pasted boilerplate
and broken scrapers leave such runs; all but their first period can go.

Texts are searched with an enhanced suffix array, several at a time.  Wherever a
string of D words branches (an LCP interval of depth D), the suffixes of the
smaller side are tested for a partner D words before or after them on the other
side: each hit is the last square of a run with period D.  Rotating the square to
the left gives the whole run.  No tree is built and every step works on whole
arrays, in n log n time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm import arrays

#: Suffixes tested at once.
STEP = 1 << 21
RUN = "struct<start: bigint, length: bigint, period: bigint>"


class SuffixArray:
    """Sorted suffixes of texts given as numbers; suffixes of different texts share nothing.

    ``levels[k]`` numbers the strings of 2^k words that start at each place, so
    equal strings are compared exactly and in a few steps.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray) -> None:
        n = self.size = len(words)
        _, rank = np.unique(words, return_inverse=True)
        _, rank = np.unique(text * n + rank, return_inverse=True)
        self.levels = [rank]
        width = 1
        while n and rank.max() < n - 1:
            after = np.zeros(n, np.int64)
            same = text[width:] == text[:-width]
            after[: n - width][same] = rank[width:][same] + 1
            _, rank = np.unique(rank * (n + 1) + after, return_inverse=True)
            self.levels.append(rank)
            width *= 2
        self.rank = rank
        self.order = np.argsort(rank)
        self.levels = [np.append(level, -1) for level in self.levels]

    def alike(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from a and b on are the same, or with ``back`` before them."""
        a, b = a.copy(), b.copy()
        total = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            width, level = 1 << k, self.levels[k]
            if back:
                same = np.minimum(a, b) >= width
                same[same] = level[a[same] - width] == level[b[same] - width]
            else:
                same = level[a] == level[b]
            move = same * width
            total += move
            a, b = (a - move, b - move) if back else (a + move, b + move)
        return total

    def branches(self) -> tuple[np.ndarray, ...]:
        """(depth, start, middle, end): sorted suffixes start..middle-1 and middle..end-1 share just ``depth`` words.

        Two suffixes that share any words part at exactly one of these places.
        """
        depth = np.zeros(self.size, np.int64)
        depth[1:] = self.alike(self.order[:-1], self.order[1:])
        least = [depth]
        while 2 << (len(least) - 1) <= self.size:
            half = 1 << (len(least) - 1)
            least.append(np.minimum(least[-1][:-half], least[-1][half:]))
        middle = np.flatnonzero(depth)
        own = depth[middle]
        start, end = middle.copy(), middle + 1
        for k in reversed(range(len(least))):
            width, low = 1 << k, least[k]
            fits = start >= width
            fits[fits] = low[start[fits] - width] >= own[fits]
            start -= fits * width
            fits = end + width <= self.size
            fits[fits] = low[end[fits]] > own[fits]
            end += fits * width
        return own, start - 1, middle, end


def _last_squares(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of every string that stands twice in a row but isn't followed by its own first word."""
    depth, start, middle, end = suffixes.branches()
    left = middle - start <= end - middle
    first, count = np.where(left, start, middle), np.where(left, middle - start, end - middle)
    low, high = np.where(left, middle, start), np.where(left, end, middle)
    done = np.cumsum(count)
    found = [np.zeros((2, 0), np.int64)]
    a = 0
    while a < len(count):
        b = max(a + 1, int(np.searchsorted(done, done[a] - count[a] + STEP, "right")))
        part = slice(a, b)
        each = np.repeat(np.arange(a, b), count[part])
        at = suffixes.order[first[each] + arrays.spread(count[part])]
        for step in (1, -1):
            partner = at + step * depth[each]
            inside = (partner >= 0) & (partner < suffixes.size)
            rank = suffixes.rank[partner[inside]]
            hit = np.flatnonzero(inside)[(rank >= low[each[inside]]) & (rank < high[each[inside]])]
            found.append(np.stack([np.minimum(at[hit], partner[hit]), depth[each[hit]]]))
        a = b
    return tuple(np.concatenate(found, axis=1))


def runs(words: np.ndarray, text: np.ndarray, least: int, times: int) -> np.ndarray:
    """(start, length, period) of all runs of at least ``least`` words and ``times`` periods, by start and period.

    ``words`` are numbers that are equal for equal words, ``text`` the number of each word's text, rising.
    """
    suffixes = SuffixArray(words, text)
    start, period = _last_squares(suffixes)
    end = start + 2 * period
    start = start - suffixes.alike(start, start + period, back=True)
    keep = end - start >= np.maximum(least, times * period)
    start, end, period = start[keep], end[keep], period[keep]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A multiple of a run's period gives the same stretch again.
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    found = np.stack([start, end - start, period], axis=1)[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _may_repeat(words: np.ndarray, first: np.ndarray, shared: int) -> np.ndarray:
    """The texts in which some string of ``shared`` words stands twice."""
    at, text = arrays.inner_runs(first, shared)
    keys = arrays.mix(arrays.shingles(words, shared)[at] + text.astype(np.uint64)) if len(at) else np.zeros(0, np.uint64)
    order = np.argsort(keys)
    twice = keys[order[1:]] == keys[order[:-1]]
    return np.unique(text[order[1:][twice]])


def _search(least: int, times: int):
    # Both ends of a run, moved by one period, share this many words.
    shared = max(1, least - least // times)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in arrays.slices(batches):
            starts, ends, first = arrays.word_bounds(data, bounds)
            words = arrays.Hashes(data).of(starts, ends)
            found = np.zeros((0, 3), np.int64)
            some = _may_repeat(words, first, shared)
            if len(some):
                counts = first[some + 1] - first[some]
                at = np.repeat(first[some], counts) + arrays.spread(counts)
                found = runs(words[at], np.repeat(some, counts), least, times)
                found[:, 0] = at[found[:, 0]]
            yield _rows(rows.column(0), data, bounds, starts, ends, first, found)
    return run


def _rows(ids: pa.Array, data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
    n = len(ids)
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    text = np.searchsorted(first, kept, "right") - 1
    last = np.ones(len(kept), bool)
    last[:-1] = text[1:] != text[:-1]
    # Each kept word takes along the byte behind it, as a space, unless it is its text's last.
    edge = np.zeros(len(data) + 1, np.int8)
    np.add.at(edge, starts[kept], 1)
    np.add.at(edge, ends[kept] + ~last, -1)
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    left = data.copy()
    left[ends[kept[~last]]] = 32
    sizes = np.append(0, np.cumsum(inside))[bounds]
    texts = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(left[inside])])
    cuts = np.searchsorted(found[:, 0], first)
    from_start = found[:, 0] - first[np.searchsorted(first, found[:, 0], "right") - 1]
    fields = pa.StructArray.from_arrays([pa.array(x) for x in (from_start, found[:, 1], found[:, 2])], ["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), fields), texts.cast(pa.string())], ["doc_id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, text): the periodic runs of each text, and the text without their repeats.

    runs lists (start, length, period) in words from 0, by start and period, for
    runs of at least ``least`` words and ``times`` periods.  text holds the words
    that no run has after its first period, joined by single spaces.  Case and
    punctuation count.  Null texts, texts without words and null ids give a row
    too; rows that repeat an id are taken one by one.  Whole texts are searched;
    a text must fit into a task some 100 times over.
    """
    return arrays.columns(docs, id_column, text_column).mapInArrow(_search(least, times), f"doc_id long, n_words long, runs array<{RUN}>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the one that repeats most often, and digests of all runs and of what is left.

    start, length, period and exponent_milli (a thousand times length / period)
    are null without a run; ties go to the smaller start, then period.
    """
    ahead = lambda a, b: F.when(b.length * a.period > a.length * b.period, b).otherwise(a)
    most = F.aggregate(F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))), F.get("runs", F.lit(0)), ahead)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapse_runs(docs).select("*", most.alias("most")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"), "n_words")
