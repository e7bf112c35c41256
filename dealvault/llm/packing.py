"""Packs token ids into rows of fixed length for training."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Tokens that are packed together; bounds a task's memory and changes only how full rows get.
BUFFER_TOKENS = 4_000_000


class RoomTree:
    """Segment tree over the free room of open rows: finds the fullest row that still fits a piece."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes and returns (room, row) of the least room of at least ``size``."""
        node = size + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: go on behind its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, self.rows[room].pop()

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += by
            node >>= 1


def best_fit(sizes: np.ndarray, width: int) -> list[list[int]]:
    """Rows of piece numbers: pieces from the longest on, each into the fullest row with room for it."""
    rooms, rows = RoomTree(width), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        if found := rooms.take(size):
            room, row = found
            rows[row].append(piece)
        else:
            room, row = width, len(rows)
            rows.append([piece])
        if room > size:
            rooms.add(room - size, row)
    return rows


def pack(df: DataFrame, width: int = 2048, vocabulary_size: int = 65_535, id_column: str = "doc_id", ids: str = "token_ids") -> DataFrame:
    """Rows of ``width`` token ids, filled with whole documents where they fit.

    A longer document is cut into pieces of ``width`` tokens and a rest; no token
    is lost. Each result row has ``ids`` (unsigned little-endian integers of two
    bytes, or four for a vocabulary of over 65,535 tokens; padded at the end with
    the largest value), ``positions`` (integers of the same kind that start again from 0
    at each segment), ``doc_ids`` and ``doc_starts`` (each segment's document and
    its place in it), and ``segment_ends`` (cumulative lengths from 0, as
    variable-length attention takes them). An id outside the vocabulary is an
    error. Documents without tokens take no room and are left out.
    """
    kind = np.dtype("<u2" if vocabulary_size < 1 << 16 and width < 1 << 16 else "<u4")
    padding = np.iinfo(kind).max
    schema = T.StructType([
        T.StructField("ids", T.BinaryType()),
        T.StructField("positions", T.BinaryType()),
        T.StructField("doc_ids", T.ArrayType(T.LongType())),
        T.StructField("doc_starts", T.ArrayType(T.LongType())),
        T.StructField("segment_ends", T.ArrayType(T.IntegerType())),
    ])

    def packed(docs: list, starts: list[int], pieces: list[np.ndarray]) -> pa.RecordBatch:
        rows = best_fit(np.array([len(p) for p in pieces]), width)
        matrix = np.full((len(rows), width), padding, kind)
        places = np.zeros_like(matrix)
        ends = []
        for line, place, row in zip(matrix, places, rows):
            joined = np.concatenate([pieces[i] for i in row])
            line[: len(joined)] = joined
            place[: len(joined)] = np.concatenate([np.arange(len(pieces[i])) for i in row])
            ends.append(np.cumsum([0, *(len(pieces[i]) for i in row)]).tolist())
        columns = [[r.tobytes() for r in matrix], [r.tobytes() for r in places], [[docs[i] for i in r] for r in rows], [[starts[i] for i in r] for r in rows], ends]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32())))], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, starts, pieces, held = [], [], [], 0
        for batch in batches:
            arrays = batch.column(1)
            flat = arrays.flatten().to_numpy()
            if len(flat) and (flat.min() < 0 or flat.max() >= vocabulary_size):
                raise ValueError(f"token ids from {flat.min()} to {flat.max()} do not fit a vocabulary of {vocabulary_size}")
            flat = flat.astype(kind)
            sizes = np.array(arrays.value_lengths().fill_null(0))
            begin = np.cumsum(sizes) - sizes
            for doc, start, size in zip(batch.column(0).to_pylist(), begin.tolist(), sizes.tolist()):
                for at in range(0, size, width):
                    piece = flat[start + at : start + min(at + width, size)]
                    docs.append(doc)
                    starts.append(at)
                    pieces.append(piece)
                    held += len(piece)
                    if held >= BUFFER_TOKENS:
                        yield packed(docs, starts, pieces)
                        docs, starts, pieces, held = [], [], [], 0
        if pieces:
            yield packed(docs, starts, pieces)

    return df.select(df[id_column].cast("long").alias("doc_id"), df[ids].alias("ids")).mapInArrow(run, schema)
