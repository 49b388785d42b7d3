"""Texts of Arrow batches as byte arrays: words, runs and their hashes.

Batches arrive from ``mapInArrow``.  ``slices`` cuts them into pieces of a quarter
megabyte, so the 64-bit work arrays stay small however long a batch is (a
single longer text forms a piece of its own).  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 18
#: Bytes 0x09-0x0D and the space part words.
SPACES = bytes([9, 10, 11, 12, 13, 32])
_ODD = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)


def columns(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the id (as a long) and the text (null: empty), whatever else the table holds."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the bounds of each value."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterable[pa.RecordBatch], text: int = 1, size: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, bounds) for runs of rows whose texts have about ``size`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, bounds = text_bytes(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
            yield batch.slice(first, last - first), data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
            first = last


@lru_cache(None)
def _lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; all others stay."""
    return _lower()[data]


def word_bounds(data: np.ndarray, bounds: np.ndarray, breaks: bytes = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes outside ``breaks``, and per text the number of its first word.

    The third array has one entry more than there are texts: words
    ``first[i]`` to ``first[i + 1]`` belong to text ``i``.
    """
    inside = np.ones(256, bool)
    inside[list(breaks)] = False
    kept = inside[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(kept[1:], kept[:-1], out=edge[1:-1])
    edge[bounds] = True
    at = np.flatnonzero(edge)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    full = kept[at[:-1]]
    starts, ends = at[:-1][full], at[1:][full]
    return starts, ends, np.searchsorted(starts, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(None)
def _codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, PIECE_BYTES * 2)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _POWERS[name] = np.multiply.accumulate(table)
    return _POWERS["up"], _POWERS["down"]


class Hashes:
    """Hashes of any byte ranges of one piece, from one pass over its bytes."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_codes()[data] * up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal for equal bytes, wherever they stand."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """What ``of`` gives for each range of ``size`` bytes, by its start."""
        n = max(0, len(self._sums) - size)
        return mix((self._sums[size:] - self._sums[:n]) * self._down[:n] + np.uint64(size))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` word hashes, by its first word; runs may cross texts."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total)


def spread(counts: np.ndarray) -> np.ndarray:
    """0..count-1 for each count, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def inner_runs(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``size`` words that stay inside a text: (number of the first word, text)."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    return np.repeat(first[:-1], counts) + spread(counts), np.repeat(np.arange(len(counts)), counts)
