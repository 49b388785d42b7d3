"""Blocks of texts that look up their keys in shards covering the whole corpus.

Texts are packed into compressed blocks of a few megabytes.  A block sends its
distinct keys, one row per shard, and gets one row per shard back, so Spark moves
packed arrays and not a row per key.  A frequent key comes once per block, and the
number of shards grows with the corpus, so neither blocks nor shards grow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm import arrays
from kiln.llm.stored import stored

BLOCK_BYTES = 4 << 20
#: Text for each shard.
SHARD_BYTES = 16 << 20
MESSAGE = "shard int, block long, payload array<binary>"


def freeze(values: np.ndarray, width: int | None = None) -> bytes:
    """The lowest ``width`` bytes of every value, byte by byte, which compresses well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize)[:, :width].T.tobytes()


def thaw(data: bytes, kind: type, width: int | None = None) -> np.ndarray:
    size = np.dtype(kind).itemsize
    width = width or size
    table = np.zeros((len(data) // width, size), np.uint8)
    table[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return table.reshape(-1).view(kind)


@dataclass(frozen=True)
class Block:
    """Ids, marks and texts; text i has the bytes ``bounds[i]`` to ``bounds[i + 1]``."""

    ids: pa.Array
    marks: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    def pieces(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first text, bytes, bounds) of runs of texts small enough to hash at once."""
        first, n = 0, len(self.ids)
        while first < n:
            last = max(first + 1, int(np.searchsorted(self.bounds, self.bounds[first] + arrays.PIECE_BYTES, "right")) - 1)
            yield first, self.data[self.bounds[first] : self.bounds[last]], self.bounds[first : last + 1] - self.bounds[first]
            first = last


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in arrays.slices(batches, size=BLOCK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(rows)
        yield pa.RecordBatch.from_arrays([pa.array([len(data)], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["n_bytes", "texts"])


def unpack(packed: bytes) -> Block:
    rows = pa.ipc.open_stream(packed).read_all().combine_chunks().to_batches()[0]
    data, bounds = arrays.text_bytes(rows.column(1))
    return Block(rows.column(0), rows.column(2).to_numpy(zero_copy_only=False).astype(bool), bounds, data)


def pack(docs: DataFrame, mark: Column, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, int]:
    """Blocks (block, n_bytes, texts) of all rows in the shared scratch folder, and the number of shards they need."""
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.coalesce(mark, F.lit(False)).alias("mark"))
    packed = stored(texts.mapInArrow(_pack, "n_bytes long, texts binary").withColumn("block", F.monotonically_increasing_id()), "blocks")
    return packed, -(-(packed.agg(F.sum("n_bytes")).first()[0] or 0) // SHARD_BYTES) or 1


def shards_of(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts keys by shard and keeps their order within, and the shards in that order."""
    shard = ((keys >> np.uint64(40)) % np.uint64(n_shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    return order, shard[order]


def by_shard(*shards: np.ndarray) -> Iterator[tuple[int, list[slice]]]:
    """Each shard in use, and where its keys lie in every list; the others get no message."""
    used = np.unique(np.concatenate(shards))
    cuts = [(np.searchsorted(x, used).tolist(), np.searchsorted(x, used, "right").tolist()) for x in shards]
    for k, shard in enumerate(used.tolist()):
        yield shard, [slice(low[k], high[k]) for low, high in cuts]


def message(rows: list[tuple[int, int, list[bytes]]]) -> pa.RecordBatch:
    shard, block, payload = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), pa.array(block, pa.int64()), pa.array(payload, pa.list_(pa.binary()))], ["shard", "block", "payload"])


def ask(packed: DataFrame, send: Callable[[int, Block], Iterator[tuple[int, int, list[bytes]]]]) -> DataFrame:
    """The messages that ``send`` makes of every block."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield message(list(send(block, unpack(texts.as_buffer()))))
    return packed.select("block", "texts").mapInArrow(run, MESSAGE)


def with_answers(packed: DataFrame, answers: DataFrame, use: Callable[[int, Block, dict[int, list[bytes]]], pa.Table], schema: str) -> DataFrame:
    """What ``use`` makes of every block and its answers by shard."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        got = dict(zip(right["shard"].to_pylist(), right["payload"].to_pylist()))
        return use(left["block"][0].as_py(), unpack(left["texts"][0].as_buffer()), got)
    return packed.select("block", "texts").groupBy("block").cogroup(answers.select("shard", "block", "payload").groupBy("block")).applyInArrow(run, schema)
