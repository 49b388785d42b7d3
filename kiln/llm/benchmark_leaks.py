"""Finds benchmark items inside training texts: BM25 retrieval, then an overlap check.

Items are cut into short segments, which form an inverted index; a segment's term
weights are its BM25 impacts divided by the score it gives itself.  Every text is
read as overlapping passages, each a query that must find all segments above
``LEAST_SCORE``.  As in block-max WAND, upper bounds rule out what cannot reach it:
first the sum of each term's highest weight anywhere, then its highest weight in
each block of segments; only blocks that are left are scored in full.

An item is leaked if the text holds ``LEAST_OVERLAP`` of its five-word shingles, or of
the words of its question alone: a question gives itself away without the answer.
The answer is the last sentence.  Fewer than ``LEAST_WORDS`` words prove nothing:
such questions don't count alone, and such items are never reported (``short_items``
lists them).  Punctuation around words doesn't count, so an item in quotation marks
or brackets is found too.

The index of ``ITEMS`` items is sent to every task; a larger benchmark is searched
in that many items at a time.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import arrays
from kiln.session import read_table

ITEMS = 20_000
SHINGLE = 5
LEAST_OVERLAP = 0.8
LEAST_WORDS = 8
LEAST_SCORE = 0.5
SEGMENT = 48
PASSAGE = 128
BLOCK = 64
#: Pairs of a passage and a segment that are scored at a time.
_CELLS = 1 << 20
_K1, _B = 1.2, 0.75
_ENDS = b".?!"


@lru_cache(None)
def _marks() -> np.ndarray:
    """Which characters up to U+FFFF are punctuation."""
    return np.array([unicodedata.category(chr(c))[0] == "P" or c == 96 for c in range(1 << 16)])


def _punctuation(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to punctuation, in ASCII or longer characters."""
    found = _marks()[:256][data] & (data < 128)
    for size, low, high in ((2, 0xC2, 0xE0), (3, 0xE0, 0xF0)):
        at = np.flatnonzero((data[: len(data) - size + 1] >= low) & (data[: len(data) - size + 1] < high)) if len(data) >= size else np.zeros(0, np.int64)
        code = data[at].astype(np.int64) & (0x1F if size == 2 else 0x0F)
        for k in range(1, size):
            code = code << 6 | data[at + k] & 0x3F
        at = at[_marks()[code]]
        for k in range(size):
            found[at + k] = True
    return found


def _bare_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word without the punctuation around it, the start with it, and each text's first word.

    Words are split at white space; those of punctuation only are left out.
    """
    starts, ends, _ = arrays.word_bounds(data, bounds)
    kept = np.flatnonzero(~_punctuation(data))
    low, high = np.searchsorted(kept, starts), np.searchsorted(kept, ends)
    full = high > low
    return kept[low[full]], kept[high[full] - 1] + 1, starts[full], np.searchsorted(starts[full], bounds)


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = arrays.lower(data)
    starts, ends, _, first = _bare_words(data, bounds)
    return arrays.Hashes(data).of(starts, ends), first


class Index:
    """Inverted index over the segments of one set of items."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.ids = np.array([i for i, _ in items], np.int64)
        texts = [t.encode() for _, t in items]
        words, first = _words(np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64))
        grams = arrays.shingles(words, SHINGLE)
        self.shingles, self.answer_at, pieces = [], [], []
        for n, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            self.shingles.append(grams[a : b - SHINGLE + 1] if b - a >= SHINGLE else arrays.shingles(words[a:b], b - a))
            self.answer_at.append(answer_start(items[n][1]))
            cut = a + self.answer_at[-1]
            # A question is searched on its own, so that a missing answer doesn't lower its score.
            for low, high in ((a, cut), (cut, b)) if cut - a >= LEAST_WORDS else ((a, b),):
                parts = -(-(high - low) // SEGMENT) if high - low >= LEAST_WORDS else 0
                pieces += [(n, words[low + (high - low) * k // parts : low + (high - low) * (k + 1) // parts]) for k in range(parts)]
        self.lengths = np.diff(first)
        self.item = np.array([n for n, _ in pieces], np.int64)
        segment = np.repeat(np.arange(len(pieces)), [len(p) for _, p in pieces])
        self.terms, term = np.unique(np.concatenate([p for _, p in pieces]) if pieces else words, return_inverse=True)
        cell, times = np.unique(term * max(len(pieces), 1) + segment, return_counts=True)
        term, segment = cell // max(len(pieces), 1), cell % max(len(pieces), 1)
        found_in = np.bincount(term, minlength=len(self.terms))
        rarity = np.log1p((len(pieces) - found_in + 0.5) / (found_in + 0.5))
        size = np.array([len(p) for _, p in pieces], float)
        impact = rarity[term] * times * (_K1 + 1) / (times + _K1 * (1 - _B + _B * size[segment] / max(size.mean() if len(size) else 1, 1)))
        self.weights = impact / np.maximum(np.bincount(segment, impact, len(pieces)), 1e-9)[segment]
        self.segments, self.rows = segment, np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.highest = np.maximum.reduceat(self.weights, self.rows[:-1]) if len(self.terms) else np.zeros(0)
        blocks = cell // max(len(pieces), 1) * (len(pieces) // BLOCK + 1) + segment // BLOCK
        at = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1]])) if len(blocks) else np.zeros(0, np.int64)
        self.block_highest = np.maximum.reduceat(self.weights, at) if len(at) else np.zeros(0)
        self.block_of, self.block_start = segment[at] // BLOCK, np.concatenate([at, [len(blocks)]])
        self.block_rows = np.searchsorted(term[at], np.arange(len(self.terms) + 1))
        self.near = np.zeros(1 << 20, bool)
        self.near[(self.terms & np.uint64(0xFFFFF)).astype(np.int64)] = True

    def lookup(self, words: np.ndarray) -> np.ndarray:
        """Term numbers, -1 for words outside the index."""
        term = np.full(len(words), -1)
        maybe = np.flatnonzero(self.near[(words & np.uint64(0xFFFFF)).astype(np.int64)])
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, words[maybe]), len(self.terms) - 1)
            term[maybe] = np.where(self.terms[at] == words[maybe], at, -1)
        return term

    def search(self, passage: np.ndarray, terms: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage, item, score) of all segments with ``LEAST_SCORE`` or more for ``n`` passages.

        Each pair of a passage and one of its terms comes once.
        """
        n_blocks, n_segments = len(self.item) // BLOCK + 1, len(self.item)
        size = self.block_rows[terms + 1] - self.block_rows[terms]
        block = np.repeat(self.block_rows[terms], size) + arrays.spread(size)
        passage = np.repeat(passage, size)
        cell = passage * n_blocks + self.block_of[block]
        left = np.bincount(cell, self.block_highest[block], n * n_blocks)[cell] >= LEAST_SCORE - 1e-9
        block, passage = block[left], passage[left]
        size = self.block_start[block + 1] - self.block_start[block]
        posting = np.repeat(self.block_start[block], size) + arrays.spread(size)
        score = np.bincount(np.repeat(passage, size) * n_segments + self.segments[posting], self.weights[posting], n * n_segments)
        found = np.flatnonzero(score >= LEAST_SCORE)
        return found // n_segments, self.item[found % n_segments], score[found]


def answer_start(text: str) -> int:
    """The word at which the last sentence of an item begins; 0 if it has only one."""
    data = text.encode()
    _, ends, starts, _ = _bare_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    return next((k + 1 for k in range(len(ends) - 2, -1, -1) if any(c in _ENDS for c in data[ends[k] : starts[k + 1]])), 0)


def _overlap(index: Index, item: int, there: np.ndarray) -> tuple[float, float, float]:
    """Share of an item's shingles in the text, and of the words they cover in its question and answer."""
    found = np.isin(index.shingles[item], there)
    length, cut = int(index.lengths[item]), min(index.answer_at[item], int(index.lengths[item]) - 1)
    covered = np.zeros(length, bool)
    for k in np.flatnonzero(found):
        covered[k : k + SHINGLE] = True
    return float(found.mean()), float(covered[:cut].mean()) if cut > 0 else float(covered.mean()), float(covered[max(cut, 0):].mean())


def leaks_in(index: Index, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, float, float, float, float]]:
    """(text, item, score, overlap, question overlap, answer overlap) for the texts of one piece."""
    words, first = _words(data, bounds)
    term = index.lookup(words)
    known = np.flatnonzero(term >= 0)
    sums = np.concatenate([[0.0], np.cumsum(np.where(term >= 0, index.highest[term] if len(index.highest) else 0.0, 0.0))])
    step = PASSAGE // 2
    counts = np.maximum(-(-np.diff(first) // step), 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    start = np.repeat(first[:-1], counts) + arrays.spread(counts) * step
    end = np.minimum(start + PASSAGE, first[1:][owner])
    hopeful = np.flatnonzero(sums[end] - sums[start] >= LEAST_SCORE - 1e-9)
    best: dict[tuple[int, int], float] = {}
    low, high = np.searchsorted(known, start[hopeful]), np.searchsorted(known, end[hopeful])
    at_once = max(1, _CELLS // max(len(index.item), 1))
    for k in range(0, len(hopeful), at_once):
        size = high[k : k + at_once] - low[k : k + at_once]
        token = known[np.repeat(low[k : k + at_once], size) + arrays.spread(size)]
        pairs = np.unique(np.repeat(np.arange(len(size)), size) * len(index.terms) + term[token])
        passage, terms = pairs // len(index.terms), pairs % len(index.terms)
        left = np.bincount(passage, index.highest[terms], len(size))[passage] >= LEAST_SCORE - 1e-9
        for p, item, score in zip(*(x.tolist() for x in index.search(passage[left], terms[left], len(size)))):
            key = int(owner[hopeful[k + p]]), item
            best[key] = max(score, best.get(key, 0.0))
    held: dict[int, np.ndarray] = {}
    for (text, item), score in sorted(best.items()):
        if text not in held:
            own = words[first[text] : first[text + 1]]
            size = SHINGLE if len(own) >= SHINGLE else len(own)
            held = {text: arrays.shingles(own, size)}
        there = held[text]
        overlap = _overlap(index, item, there)
        if overlap[0] >= LEAST_OVERLAP or (index.answer_at[item] >= LEAST_WORDS and overlap[1] >= LEAST_OVERLAP):
            yield text, item, score, *overlap


def _indexes(benchmark: DataFrame) -> Iterator[Index]:
    """Indexes of at most about ``ITEMS`` items each; items without words are left out."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    parts = -(-items.count() // ITEMS)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        if rows := [(r[0], r[1]) for r in rows if r[1].strip(" \t\n\r\x0b\x0c")]:
            yield Index(rows)


def short_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, n_words) of the items that are too short to prove a leak; null texts have no words."""
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w.rlike(r"[^\p{P}`]"))
    return benchmark.select("item_id", F.coalesce(F.size(words), F.lit(0)).alias("n_words")).where(F.col("n_words") < LEAST_WORDS)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, item_id, score, overlap, question_overlap, answer_overlap) of every leaked item.

    One row per row of ``docs`` and item, so repeated rows repeat.  Texts that are
    null, empty or without words hold nothing.  Other columns are ignored.
    """
    def search(index: Index) -> Callable:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, data, bounds in arrays.slices(batches):
                if found := list(leaks_in(index, data, bounds)):
                    text, item, *rest = zip(*found)
                    yield pa.RecordBatch.from_arrays([
                        rows.column(0).take(pa.array(text)), pa.array(index.ids[list(item)]), *(pa.array(x, pa.float64()) for x in rest)],
                        ["doc_id", "item_id", "score", "overlap", "question_overlap", "answer_overlap"])
        return run

    schema = "doc_id long, item_id long, score double, overlap double, question_overlap double, answer_overlap double"
    texts = arrays.columns(docs, id_column, text_column)
    found = [texts.mapInArrow(search(index), schema) for index in _indexes(benchmark)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no item."""
    place = docs.columns.index(text_column)

    def keep(index: Index) -> Callable:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, data, bounds in arrays.slices(batches, place):
                clean = np.ones(rows.num_rows, bool)
                clean[[x[0] for x in leaks_in(index, data, bounds)]] = False
                yield rows.filter(pa.array(clean))
        return run

    return reduce(lambda left, index: left.mapInArrow(keep(index), left.schema), _indexes(benchmark), docs)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
