"""Benchmark passages in training text, found with spaced seeds.

A seed is the hash of some tokens of a short window; the mask leaves out the
others, so a changed word there does not hide the match. Where training text
and benchmark share a seed, the whole passage is compared token by token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealvault.llm.expressions import content_key, once

#: Places of a window whose tokens are hashed, chosen so that any 20 tokens with four of them changed still share a seed.
MASKS = [(0, 1, 2, 3, 5), (0, 3, 4, 5, 6)]
SPAN = 7
#: Tokens of a benchmark passage; longer items are cut into overlapping passages.
PASSAGE = 64
#: Tokens of the shortest quotation that counts of a longer passage.
STRETCH = 20
#: Benchmarks of up to so many tokens are sent to every executor; larger ones are joined by shuffling.
BROADCAST_TOKENS = 500_000


def _tokens(text: Column) -> Column:
    """Hashes of the words in lower case, without punctuation."""
    return F.transform(F.array_remove(F.split(F.lower(text), "[^\\p{L}\\p{M}\\p{N}]+"), ""), lambda w: F.xxhash64(w))


def _seeds(df: DataFrame, tokens: str, *keep: str) -> DataFrame:
    """A row for each window and mask: the kept columns, the window's place ``at`` and its ``seed``."""
    each = df.select(*keep, tokens, F.posexplode(tokens).alias("at", "token")).where(F.col("at") <= F.size(tokens) - SPAN)
    hashes = [F.xxhash64(F.lit(i), *[F.get(tokens, F.col("at") + k) for k in mask]) for i, mask in enumerate(MASKS)]
    return each.select(*keep, "at", F.explode(F.array(*hashes)).alias("seed"))


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, least_overlap: float = 0.8, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ``content``, ``item_id``, ``overlap``) for each document and benchmark item that it holds a passage of.

    ``overlap`` is the largest share of tokens that stand in the document in the
    same places, from ``least_overlap`` on: of a whole passage, or of any 20
    tokens in a row of it, so that partial quotations are found too. An item of
    fewer than seven words is too common to tell inside a text and matches only a
    document that has no other words; nulls have no words.
    """
    every = once(benchmark.select("item_id", "text"), item=_tokens(F.coalesce("text", F.lit("")))).drop("text")
    items = every.where(F.size("item") >= SPAN)
    starts = F.when(F.size("item") <= PASSAGE, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.size("item") - PASSAGE // 2, F.lit(PASSAGE // 2)))
    passages = items.select("item_id", "item", F.explode(starts).alias("start")).select("item_id", F.slice("item", F.col("start") + 1, PASSAGE).alias("passage"))
    passages = passages.select("item_id", "passage", F.xxhash64("passage").alias("part"))
    seeds = _seeds(passages, "passage", "item_id", "part").withColumnRenamed("at", "place")
    if (items.agg(F.sum(F.size("item"))).first()[0] or 0) <= BROADCAST_TOKENS:
        seeds, passages = F.broadcast(seeds), F.broadcast(passages)

    rows = documents.select(F.col(id_column).alias("id"), content_key(F.col(text)).alias("content"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    worded = once(rows, tokens=_tokens(F.col("text"))).drop("text")
    hits = _seeds(worded, "tokens", "id", "content").join(seeds, "seed")
    hits = hits.select("id", "content", "item_id", "part", (F.col("at") - F.col("place")).alias("start"))
    hits = hits.groupBy(F.col("id").alias("id2"), F.col("content").alias("content2")).agg(F.collect_set(F.struct("item_id", "part", "start")).alias("hits"))

    # Only texts with a hit are read again, once, for the words around each hit.
    both = rows.join(hits, F.col("id").eqNullSafe(F.col("id2")) & (F.col("content") == F.col("content2")))
    both = once(both.select("id", "content", "hits", "text"), tokens=_tokens(F.col("text"))).drop("text")
    around = F.transform("hits", lambda h: F.struct(h["item_id"].alias("item_id"), h["part"].alias("part"), F.transform(F.sequence(F.lit(0), F.lit(PASSAGE - 1)), lambda k: F.get("tokens", h["start"] + k)).alias("stretch")))
    both = both.select("id", "content", F.inline(around)).join(passages, ["item_id", "part"])
    # Bit k of ``same`` says whether token k of the passage stands in its place.
    bits = F.transform("passage", lambda token, k: F.when(F.get("stretch", k) == token, F.call_function("shiftleft", F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long")))
    both = once(both.select("id", "content", "item_id", "passage", "stretch"), same=F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)))
    stretches = [F.bit_count(F.shiftrightunsigned("same", k).bitwiseAND(F.lit((1 << STRETCH) - 1))) for k in range(PASSAGE - STRETCH + 1)]
    overlap = F.greatest(F.bit_count("same") / F.size("passage"), F.greatest(*stretches) / F.least(F.size("passage"), F.lit(STRETCH)))
    found = both.select("id", "content", "item_id", overlap.alias("overlap")).where(F.col("overlap") >= least_overlap)
    short = every.where(F.size("item").between(1, SPAN - 1)).select("item_id", F.col("item").alias("tokens"))
    found = found.unionByName(worded.where(F.size("tokens") < SPAN).join(short, "tokens").select("id", "content", "item_id", F.lit(1.0).alias("overlap")))
    return found.groupBy("id", "content", "item_id").agg(F.max("overlap").alias("overlap")).withColumnRenamed("id", id_column)


def without_benchmark(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = benchmark_passages(documents, benchmark, id_column=id_column, text=text).select(F.col(id_column).alias("found id"), F.col("content").alias("found content")).distinct()
    same = documents[id_column].eqNullSafe(F.col("found id")) & (content_key(documents[text]) == F.col("found content"))
    return documents.join(found, same, "left_anti")
