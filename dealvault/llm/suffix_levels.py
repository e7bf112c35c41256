"""Exact removal of byte strings that occur more than once in a corpus.

A string of ``length`` bytes is filed under the least hash of the short grams
in it, so equal strings meet under one key wherever they stand, and strings
under a key that occurs once need no further look. Equal regions are found by
a digest of their bytes. The strings of the others are compared by hash: each
batch of regions gets a sorted array of its strings' hashes, which is looked up
in the arrays of earlier batches of the same task; arrays of like size are
merged, so that there are only logarithmically many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealvault.llm.arrow_text import as_bytes, slices
from dealvault.llm.storage import stored

GRAM = 32
#: String starts that are hashed at once.
CHUNK = 1 << 17
#: Regions under one key that one task compares; more are dealt to further tasks by the hash of their strings.
REGIONS_PER_TASK = 20_000


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ np.uint64(0x5851F42D4C957F2D)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the string of ``length`` bytes at each place that has one."""
    joined, size = data.astype(np.uint64), 1
    while 2 * size <= min(length, 8):
        joined, size = joined[:-size] | joined[size:] << np.uint64(8 * size), 2 * size
    while 2 * size <= length:
        joined, size = _mix(joined[:-size], joined[size:]), 2 * size
    if size < length:  # two strings that overlap cover the rest
        joined = _mix(joined[: len(data) - length + 1], joined[length - size :])
    return joined


def _slide(over: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Least or largest value in each run of ``width``."""
    size = 1
    while 2 * size <= width:
        values, size = over(values[:-size], values[size:]), 2 * size
    return over(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def regions(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts under one key: (key, text number, first start, last start, whether the key is there twice)."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    found = []
    for begin in range(0, max(len(data) - length + 1, 0), CHUNK):
        grams = string_hashes(data[begin : begin + CHUNK + length - 1], GRAM)
        width = length - GRAM + 1
        least = _slide(np.minimum, grams, width)
        start = np.arange(begin, begin + len(least))
        text = np.searchsorted(ends, start, side="right")
        inside = start + length <= ends[text]
        change = np.flatnonzero((least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])) + 1
        first = np.concatenate([[0], change])
        last = np.concatenate([change, [len(least)]]) - 1
        # A gram is some string's least one if it equals the largest of the least values around it.
        around = _slide(np.maximum, np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)]), width)
        chosen = np.sort(grams[grams == around])
        twice = np.unique(chosen[1:][chosen[1:] == chosen[:-1]])
        keep = inside[first]
        first, last = first[keep], last[keep]
        key = least[first]
        found.append((key.view(np.int64), text[first], start[first] - (ends - [len(t) for t in texts])[text[first]], start[last] - (ends - [len(t) for t in texts])[text[first]], np.isin(key, twice)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else tuple(np.empty(0, np.int64) for _ in range(5))


class SuffixLevels:
    """Sorted arrays of string hashes in falling size, and which strings were seen elsewhere.

    An entry stands for the suffix at one place, but only the hash of its key and
    its first ``length`` bytes is held, since only whole matches of that length
    count. The arrays are not in the order of the bytes.
    """

    def __init__(self):
        self.levels: list[np.ndarray] = []
        self.repeated = np.empty(0, bool)

    def add(self, key: np.ndarray, head: np.ndarray) -> None:
        """Enter a batch of strings, numbered on from the last."""
        order = np.lexsort((head, key))
        new = np.rec.fromarrays([_mix(key.view(np.uint64), head)[order], (order + len(self.repeated))], names="head,at")
        new = new[np.argsort(new["head"], kind="stable")]
        self.repeated = np.append(self.repeated, np.zeros(len(new), bool))
        same = np.flatnonzero(new["head"][1:] == new["head"][:-1])
        self.repeated[new["at"][same]] = self.repeated[new["at"][same + 1]] = True
        for level in self.levels:
            for one, other in ((new, level), (level, new)):
                at = np.minimum(np.searchsorted(other["head"], one["head"]), len(other) - 1)
                self.repeated[one["at"][other["head"][at] == one["head"]]] = True
        while self.levels and len(self.levels[-1]) <= 2 * len(new):
            new = np.concatenate([self.levels.pop(), new])
            new = new[np.argsort(new["head"], kind="stable")]
        if len(new):
            self.levels.append(new)


def _find_regions(documents: DataFrame, length: int) -> DataFrame:
    """Region rows of (``id``, ``content``, ``text``), each with the hash of its bytes."""
    names = ["id", "content", "key", "region", "first", "last", "twice"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2, 2 << 20):
                texts = as_bytes(part.column(2))
                key, text, first, last, twice = regions(texts, length)
                spans = zip(text.tolist(), first.tolist(), last.tolist())
                digests = np.array([xxhash.xxh3_64_intdigest(texts[t][a : b + length]) for t, a, b in spans], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text)), part.column(1).take(pa.array(text)), pa.array(key, pa.int64()), pa.array(digests), pa.array(first, pa.int64()), pa.array(last, pa.int64()), pa.array(twice.astype(bool))], names=names)

    kind = documents.schema["id"].dataType.simpleString()
    return documents.select("id", "content", "text").mapInArrow(run, f"id {kind}, content long, key long, region long, first long, last long, twice boolean")


def _compare(rows: DataFrame, length: int) -> DataFrame:
    """Spans of strings that begin at several places of the regions (``id``, ``content``, ``key``, ``first``, ``share``, ``shares``, ``bytes``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, held = SuffixLevels(), []
        for batch in batches:
            for part in slices(batch, 6, 1 << 20):
                texts = part.column(6).to_pylist()
                counts = np.array([len(t) - length + 1 for t in texts])
                heads = string_hashes(np.frombuffer(b"".join(texts), np.uint8), length)
                row = np.repeat(np.arange(len(texts)), counts)
                offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                head = heads[(np.cumsum(counts + length - 1) - (counts + length - 1))[row] + offset]
                shares = part.column(5).to_numpy()[row].astype(np.uint64)
                own = head % shares == part.column(4).to_numpy()[row].astype(np.uint64)
                levels.add(part.column(2).to_numpy()[row][own], head[own])
                held.append((part.select([0, 1]), row[own].astype(np.int32), (part.column(3).to_numpy()[row] + offset)[own]))
        at = 0
        for ids, row, start in held:
            hit = levels.repeated[at : at + len(row)]
            at += len(row)
            row, start = row[hit], start[hit]
            if len(row):
                cut = np.flatnonzero((row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1))
                first, last = np.append(0, cut + 1), np.append(cut, len(row) - 1)
                yield pa.RecordBatch.from_arrays([*ids.take(pa.array(row[first])).columns, pa.array(start[first]), pa.array(start[last] + length)], names=["id", "content", "start", "end"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "content", "key", "first", "share", "shares", "bytes").mapInArrow(run, f"id {kind}, content long, start long, end long")


def repeated_spans(documents: DataFrame, length: int) -> DataFrame:
    """(``id``, ``content``, ``start``, ``end``) of byte ranges made of strings that begin at two places or more."""
    found = _find_regions(documents, length)
    keys = found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("any")).where("n > 1 or any").select("key")
    found = stored(found.join(keys, "key"), "regions")

    # Equal regions are covered whole; one of each stands for the others below.
    alike = found.groupBy("key", "region").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice"), F.min(F.struct("id", "content", "first", "last")).alias("one"))
    whole = found.join(alike.where("n > 1").select("key", "region"), ["key", "region"]).select("id", "content", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    different = alike.groupBy("key").agg(F.count(F.lit(1)).alias("regions"))
    open_ones = alike.join(different, "key").where("regions > 1 or twice").select("key", "one.*", F.ceil(F.col("regions") / REGIONS_PER_TASK).alias("shares"))
    texts = documents.select(F.col("id").alias("id2"), F.col("content").alias("content2"), "text")
    cut = open_ones.join(texts, F.col("id").eqNullSafe(F.col("id2")) & (F.col("content") == F.col("content2")))
    cut = cut.select("id", "content", "key", "first", "shares", F.expr(f"substring(cast(text as binary), cast(first + 1 as int), cast(last - first + {length} as int))").alias("bytes"))
    dealt = cut.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).repartition("key", "share")
    return whole.unionByName(_compare(dealt, length))


def _joined(spans: list[dict] | None) -> list[list[int]]:
    """Sorted ranges without overlap or contact."""
    out: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def remove_repeats(documents: DataFrame, length: int = 200, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ``n_bytes``, ``removed``, ``kept``) of each document.

    Every byte inside a string of ``length`` bytes that begins at another place
    of the corpus too, the same document included, is removed. ``removed`` has
    the maximal (start, end) ranges, ``kept`` the bytes left. A null text is
    empty. Rows stored twice are copies of each other like any other rows.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("content", F.xxhash64("text"))
    spans = repeated_spans(rows, length).groupBy("id", "content").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = spans.select(F.col("id").alias("id2"), F.col("content").alias("content2"), "spans")
    both = rows.join(spans, F.col("id").eqNullSafe(F.col("id2")) & (F.col("content") == F.col("content2")), "left").select("id", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                texts, removed = as_bytes(part.column(1)), [_joined(s) for s in part.column(2).to_pylist()]
                kept = [b"".join(t[a:b] for a, b in zip([0, *(e for _, e in r)], [*(s for s, _ in r), len(t)])) for t, r in zip(texts, removed)]
                ranges = pa.array([[{"start": a, "end": b} for a, b in r] for r in removed], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                yield pa.RecordBatch.from_arrays([part.column(0), pc.binary_length(pa.array(texts, pa.binary())).cast(pa.int64()), ranges, pa.array(kept, pa.binary())], names=["id", "n_bytes", "removed", "kept"])

    kind = both.schema["id"].dataType.simpleString()
    return both.mapInArrow(run, f"id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary").withColumnRenamed("id", id_column)
