"""SimHash near-duplicates through multi-index hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealvault.llm.arrow_text import add_columns, as_bytes
from dealvault.llm.components import components
from dealvault.llm.storage import stored

HASH_SEED = 42


def simhash(text: bytes, words_each: int) -> int:
    """Bits that over half of the hashes of the word shingles have; 0 without words."""
    words = text.lower().split()  # bytes: only A-Z, and white space of ASCII
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= words_each:
        return digest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - words_each + 1].tolist()
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[words_each - 1 :] - 1).tolist())], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``fingerprint``, the 64 bits of the SimHash as a signed long. A null text is empty."""

    def task():
        return lambda texts: [pa.array(np.array([simhash(t, shingle_words) for t in as_bytes(texts)], np.uint64).view(np.int64))]

    return add_columns(documents, task, [T.StructField("fingerprint", T.LongType())], text, keep)


def _segments(count: int) -> list[tuple[int, int]]:
    """(first bit, bits) of equal cuts of 64 bits."""
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _cut(start: int, bits: int) -> Column:
    return F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << bits) - 1))


def near_links(distinct: DataFrame, max_distance: int = 4, segments: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_distance`` bits of each other.

    ``distinct`` has each ``fingerprint`` once, with its number of ``copies``.
    Of two near fingerprints, some segment differs by few bits. So each
    fingerprint asks every segment's table for all values in a small Hamming
    ball around its own, and whole distances decide about the matches. The
    radii are the least that miss no pair: with distance = radius * segments +
    rest, the first rest + 1 segments take the radius, the others one less.

    Dense groups do not get all their pairs: a fingerprint is tied first to the
    one with most copies in its table row, and pairs with the same tie are
    skipped, as they are connected already.
    """
    radius, rest = divmod(max_distance, segments)
    cuts = [F.struct(F.lit(i).alias("segment"), _cut(*cut).alias("value")) for i, cut in enumerate(_segments(segments))]
    table = distinct.select("fingerprint", "copies", F.inline(F.array(*cuts)))
    heads = table.groupBy("segment", "value").agg(F.max(F.struct("copies", "fingerprint")).alias("top"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("top.fingerprint"))) <= max_distance
    best = F.max(F.when(near, F.col("top")).otherwise(F.struct("copies", "fingerprint")))
    tied = table.join(heads, ["segment", "value"]).groupBy("fingerprint").agg(best["fingerprint"].alias("head"))
    tied = stored(tied, "heads")

    table = tied.select("fingerprint", "head", F.inline(F.array(*cuts)))
    asked = []
    for i, (start, bits) in enumerate(_segments(segments)):
        reach = radius if i <= rest else radius - 1
        flips = [sum(1 << b for b in chosen) for size in range(reach + 1) for chosen in combinations(range(bits), size)] if reach >= 0 else []
        if flips:
            ball = F.array(*[_cut(start, bits).bitwiseXOR(F.lit(f)) for f in flips])
            asked.append(tied.select(F.lit(i).alias("segment"), F.col("fingerprint").alias("a"), F.col("head").alias("a_head"), F.explode(ball).alias("value")))
    balls = asked[0]
    for more in asked[1:]:
        balls = balls.unionByName(more)
    pairs = balls.join(table, (balls.segment == table.segment) & (balls.value == table.value) & (F.col("a") != F.col("fingerprint")) & (F.col("a_head") != F.col("head")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("fingerprint"))) <= max_distance))
    return pairs.select("a", F.col("fingerprint").alias("b")).union(tied.where("fingerprint <> head").select("fingerprint", "head"))


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ``fingerprint``, ``component_id``) of each row: the least id that near fingerprints lead to.

    Texts without words have fingerprint 0 and are linked like any other.
    """
    marked = stored(fingerprints(documents, shingle_words, text, [id_column]), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("copies"), F.min(id_column).alias("first"))
    roots = components(near_links(distinct.select("fingerprint", "copies"), max_distance)).withColumnRenamed("node", "fingerprint")
    groups = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(groups.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(id_column, "fingerprint", "component_id")
