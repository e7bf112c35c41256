"""Fill-in-the-middle training text: a document's middle is moved behind its end.

Two cut places are drawn in units (code points, or what a pattern matches). To
find them in a long text, its UTF-8 bytes are counted in fixed blocks, and a
Fenwick tree holds each block's units and code points: one descent finds the
block of a cut, and only that block is searched for the place itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealvault.llm.arrow_text import as_bytes, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 4096


class TextBlocks:
    """Unit and code-point counts of a text's blocks, as a Fenwick tree.

    A unit begins where ``unit`` matches and lasts until the next one begins;
    what stands before the first belongs to it. Without ``unit``, each code
    point is one.
    """

    def __init__(self, data: bytes, unit=None):
        self.size = len(data)
        self.points = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
        self.starts = self.points
        if unit is not None:
            at = [m.start() for m in unit.finditer(data.decode())]
            self.starts = np.zeros(self.size, bool)
            self.starts[np.flatnonzero(self.points)[[i for i in at if i < np.count_nonzero(self.points)]]] = True
        edges = range(0, self.size, BLOCK)
        counts = [(int(np.count_nonzero(self.starts[a : a + BLOCK])), int(np.count_nonzero(self.points[a : a + BLOCK]))) for a in edges]
        self.units, self.chars = sum(u for u, _ in counts), sum(c for _, c in counts)
        self.tree = [(0, 0), *counts]
        for i in range(1, len(self.tree)):
            above = i + (i & -i)
            if above < len(self.tree):
                self.tree[above] = (self.tree[above][0] + self.tree[i][0], self.tree[above][1] + self.tree[i][1])

    def place(self, units: int) -> tuple[int, int]:
        """Where ``units`` units end, in bytes and in code points."""
        if units <= 0:
            return 0, 0
        if units >= self.units:
            return self.size, self.chars
        block, chars, step = 0, 0, 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if block + step < len(self.tree) and self.tree[block + step][0] <= units:
                block += step
                units, chars = units - self.tree[block][0], chars + self.tree[block][1]
        begin = block * BLOCK
        end = begin + int(np.flatnonzero(self.starts[begin : begin + BLOCK])[units])
        return end, chars + int(np.count_nonzero(self.points[begin:end]))


def _draws(key: str) -> list[int]:
    digest = hashlib.sha256(key.encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(df: DataFrame, id_column: str = "doc_id", text: str = "text", unit: str | None = None, share: int = 90, suffix_first: int = 20, seed: int = 1, keep: list[str] | None = None) -> DataFrame:
    """Adds ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to the kept columns (default: all).

    ``share`` percent of the texts are rearranged, of which ``suffix_first``
    percent as ``spm`` (``<S>`` suffix ``<P>`` prefix ``<M>`` middle), the others
    as ``psm`` (``<P>`` prefix ``<S>`` suffix ``<M>`` middle). The draws depend on
    ``seed`` and the id alone, so equal ids are cut alike and a null id draws like
    an empty one. A null text is empty. Texts that are empty or hold a marker
    stay ``plain``: their output is the text, and they have no cut lengths.
    New columns take the place of kept ones with their names.
    """
    new = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit("")))
    inner = df.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)], key.alias("key"), F.col(f"`{text}`").alias("source"))
    types = [T.LongType(), T.StringType(), T.LongType(), T.LongType(), T.StringType()]
    schema = T.StructType([*inner.schema.fields[:-2], *[T.StructField(f"n{i}", t) for i, t in enumerate(types)]])
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def one(key: str, data: bytes, pattern) -> tuple:
        blocks = TextBlocks(data, pattern)
        h1, h2, h3, h4 = _draws(key)
        if not data or h3 % 100 >= share or any(m in data for m in markers):
            return blocks.units, "plain", None, None, data
        first, second = sorted((h1 % (blocks.units + 1), h2 % (blocks.units + 1)))
        (a, before), (b, until) = blocks.place(first), blocks.place(second)
        prefix, middle, suffix = markers[0] + data[:a], markers[2] + data[a:b], markers[1] + data[b:]
        form, parts = ("spm", (suffix, prefix, middle)) if h4 % 100 < suffix_first else ("psm", (prefix, suffix, middle))
        return blocks.units, form, before, until - before, b"".join(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        pattern = None if unit is None else regex.compile(unit)
        for batch in batches:
            for part in slices(batch, len(kept) + 1):
                rows = [one(k, data, pattern) for k, data in zip(part.column(len(kept)).to_pylist(), as_bytes(part.column(len(kept) + 1)))]
                n, form, before, middle, out = zip(*rows)
                columns = [pa.array(n, pa.int64()), pa.array(form), pa.array(before, pa.int64()), pa.array(middle, pa.int64()), pa.array(out, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *columns], names=schema.names)

    return inner.mapInArrow(run, schema).toDF(*kept, *new)


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` made ``output`` of."""
    parts = F.split(output, "<[PSM]>", -1)  # the first part is empty: outputs begin with a marker
    prefix, suffix = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))
