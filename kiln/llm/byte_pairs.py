"""Byte-level BPE encoding and decoding of whole texts as a tree reduction.

Token lists of neighbouring pieces of text form a monoid: a text is halved until
a piece is short, pieces are encoded on their own, and neighbours are joined by
encoding again only a window around the cut.  The window grows on both sides
until it meets a letter followed by an ASCII character that is no letter.  No
match of the split pattern runs across such a place, and what follows it is
split alike whatever stands before, so the tokens outside the window are final.
Decoding concatenates the bytes of the tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import arrays
from kiln.session import read_table

#: How a text is split before its parts are encoded, each on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Characters of a piece that is encoded without being halved.
LEAF = 1 << 10
_WINDOW = 64
#: White space as the split pattern knows it.  Long runs are more than the pattern matcher can take.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")
_SETTLED = re.compile("(?<=[A-Za-zÀ-ÖØ-öø-ÿА-я一-龥])(?=[\\x00-@\\[-`{-\\x7f])")


def load_ranks(path: str | None = None) -> bytes:
    """The rank file: a base64 token and its id on each line (a few megabytes at most)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


@lru_cache(2)
def _codec(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


class Encoder:
    """Encodes and decodes single texts with one vocabulary."""

    def __init__(self, ranks: bytes, leaf: int = LEAF) -> None:
        self._codec, self._leaf = _codec(ranks), leaf

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def decode(self, ids: list[int]) -> bytes:
        return self._codec.decode_bytes(ids)

    def _plain(self, text: str) -> list[int]:
        """Encodes a piece at once.  A long run of white space is a part of its own, but for a last one that belongs to what follows."""
        ids, done = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self._codec.encode_ordinary(text[done : run.start()]) + self._codec._encode_single_piece(text[run.start() : end])
            done = end
        return ids + self._codec.encode_ordinary(text[done:])

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self._leaf:
            return self._plain(text[start:end])
        cut = (start + end) // 2
        return self._join(text, start, cut, end, self._encode(text, start, cut), self._encode(text, cut, end))

    def _join(self, text: str, start: int, cut: int, end: int, left: list[int], right: list[int]) -> list[int]:
        low, size = cut, _WINDOW
        while low > start:  # the last settled place at or before the cut
            low = max(start, cut - size)
            if places := [m.start() for m in _SETTLED.finditer(text, low, min(cut + 1, end)) if low < m.start() <= cut]:
                low = places[-1]
                break
            size *= 2
        high, size = cut, _WINDOW
        while high < end:  # the first one at or after it
            high = min(end, cut + size)
            if (place := _SETTLED.search(text, cut, high)) and place.start() < high:
                high = place.start()
                break
            size *= 2
        window = self._plain(text[low:high])
        if high - low == end - start:
            return window
        return [*self._without(left, text[low:cut], -1), *window, *self._without(right, text[cut:high], 1)]

    def _without(self, ids: list[int], text: str, side: int) -> list[int]:
        """The tokens left when those that spell ``text`` go from the start (1) or the end (-1)."""
        rest, n = len(text.encode()), 0
        while rest > 0:
            rest -= len(self._codec.decode_single_token_bytes(ids[n if side > 0 else -1 - n]))
            n += 1
        assert rest == 0, "a window must end between two tokens"
        return ids[n:] if side > 0 else ids[: len(ids) - n]


def encode(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids): the token ids of each whole text as little-endian unsigned 32-bit integers.

    A null or empty text has no tokens.  One row comes back for every row,
    repeated ids included; other columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for rows, _, _ in arrays.slices(batches):
            ids = [np.array(encoder.encode(text), "<u4").tobytes() for text in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return arrays.columns(docs, id_column, text_column).mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids, bytes): the bytes that the ids of ``encode`` stand for; no ids give no bytes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for rows, _, _ in arrays.slices(batches):
            texts = [encoder.decode(np.frombuffer(ids or b"", "<u4").tolist()) for ids in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, bytes binary")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text they decode to."""
    ranks = load_ranks()
    return decode(encode(read_table(spark, tables_dir, "documents"), ranks), ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
