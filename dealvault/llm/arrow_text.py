"""Column-wise text processing in Arrow batches with bounded memory."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``limit`` bytes of one column each (a row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(part)) + 1
    start = 0
    for end in [*cuts.tolist(), batch.num_rows]:
        if end > start:
            yield batch.slice(start, end - start)
        start = end


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null is empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def as_text(column: pa.Array) -> list[str]:
    """Each text; a null is empty."""
    return pc.fill_null(column, "").to_pylist()


def add_columns(
    df: DataFrame,
    task: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
    fields: list[T.StructField],
    source: str = "text",
    keep: list[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Columns computed in Python from one column, next to the kept ones.

    ``task()`` runs once per Spark task and returns the function that turns an
    Arrow array of ``source`` into the arrays of ``fields``. ``keep`` names the
    columns to carry along (default: all). Where a new column has the name of
    a kept one, the new one takes its place.
    """
    new = [f.name for f in fields]
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    inner = df.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)], F.col(f"`{source}`").alias("source") if source not in kept else F.lit(None).cast("int").alias("source"))
    at = kept.index(source) if source in kept else len(kept)
    schema = T.StructType([*inner.schema.fields[: len(kept)], *[T.StructField(f"n{i}", f.dataType) for i, f in enumerate(fields)]])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = task()
        for batch in batches:
            for part in slices(batch, at, slice_bytes):
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *compute(part.column(at))], names=names)

    return inner.mapInArrow(run, schema).toDF(*kept, *new)


class Codes:
    """Numbers the distinct tokens of a stream of texts, in order of appearance.

    The table grows by at most the tokens of one slice past ``limit`` before
    ``full`` says that it should be replaced, which bounds its memory.
    """

    def __init__(self, limit: int = 1_000_000):
        self.table: defaultdict = defaultdict(count().__next__)
        self.limit = limit

    def full(self) -> bool:
        return len(self.table) > self.limit

    def of(self, tokens: list) -> np.ndarray:
        return np.fromiter(map(self.table.__getitem__, tokens), np.int32, len(tokens))

    def since(self, known: int) -> list:
        """Tokens numbered ``known`` and later."""
        return list(islice(reversed(self.table), len(self.table) - known))[::-1]


def row_key(id_column: str, text_column: str = "text") -> Column:
    """Names a row by its id and content, so that rows that share an id but not a text stay apart."""
    return F.struct(F.col(f"`{id_column}`").alias("id"), F.xxhash64(F.col(f"`{text_column}`")).alias("content"))
