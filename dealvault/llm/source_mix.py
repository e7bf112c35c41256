"""Mixes the documents of several sources to target shares of the tokens.

Each source's documents are laid end to end in shuffled order and cut into
blocks of equal token count. Every slot of the mix is a van der Corput point;
the source whose stretch of the cumulative shares holds the point fills the
slot with its next block, from the first again after the last. The shares are
thus kept in every part of the mix, not only in the whole.

Running totals within a source are taken over hashed or numbered groups first
and then over their sums, so that a source of any size spreads over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealvault.llm.expressions import content_key
from dealvault.llm.storage import stored

#: Most tokens of a block; a source's share is met to within about a block.
BLOCK = 128
#: Rows that one running total spans at a time.
GROUP_ROWS = 20_000
#: The stretches of the cumulative shares are matched with points by cells of this width.
CELLS = 1024
DIGITS = 48


def word_count(text: Column) -> Column:
    """Number of runs of other characters than ASCII white space; none in a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def running_total(df: DataFrame, within: str, group: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before this one, in order of ``group`` and then ``order``."""
    w = Window.partitionBy(within).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    df = df.repartition(within, group)  # also where the rows come dealt by ``within`` alone
    sums = df.groupBy(within, group).agg(F.sum(value).alias("_sum"))
    sums = sums.select(within, group, F.coalesce(F.sum("_sum").over(w), F.lit(0)).alias("_before"))
    inner = Window.partitionBy(within, group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    both = df.withColumn("_inside", F.coalesce(F.sum(value).over(inner), F.lit(0))).join(sums, [within, group])
    return both.withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside")


def targets(sizes: DataFrame, weights: Sequence[int] = (3, 1, 2), total: float = 1.5, most: int = 2) -> DataFrame:
    """Target tokens of each source from (``source``, ``source_size``); adds ``number`` and ``target``.

    The sources in order of their names, a null last, take the weights in turn.
    They share ``total`` times all tokens by weight, but none gets over ``most``
    times its own tokens: what is left over goes to the others by weight. The table
    has one row for each source and is handled in one task.
    """
    numbered = sizes.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("number") % len(weights) + 1).cast("int")).cast("long")
    rows = numbered.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    # Sources reach their caps in the order of cap by weight: find how many do.
    before = Window.orderBy(F.col("cap") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    rest = F.sum("source_size").over(every) * F.lit(total) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    level = rest / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    rows = rows.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    level = F.max("level").over(every)
    return rows.select("source", "source_size", "number", F.least(F.col("cap").cast("double"), F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"))


def point(slot: Column) -> Column:
    """Van der Corput point of a slot: its binary digits mirrored behind the point."""
    return F.conv(F.reverse(F.lpad(F.bin(slot), DIGITS, "0")), 2, 10).cast("double") / float(1 << DIGITS)


def schedule(shares: DataFrame, slots: int) -> DataFrame:
    """(``slot``, ``number``, ``turn``) of each slot: its source and how many slots that source had before."""
    spark = shares.sparkSession
    upto = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = shares.where("target > 0").withColumn("high", F.sum("target").over(upto) / F.sum("target").over(Window.partitionBy()))
    last = F.row_number().over(Window.orderBy(F.col("number").desc())) == 1
    ends = ends.withColumn("low", F.lag("high", 1, 0.0).over(Window.orderBy("number"))).withColumn("high", F.when(last, F.lit(1.0)).otherwise(F.col("high")))
    cell = F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))
    stretches = ends.select("number", "low", "high", F.explode(cell).alias("cell"))
    points = spark.range(slots).select(F.col("id").alias("slot"), point(F.col("id")).alias("x")).withColumn("cell", F.floor(F.col("x") * CELLS))
    drawn = points.join(stretches, "cell").where("x >= low and x < high").select("slot", "number", F.floor(F.col("slot") / GROUP_ROWS).alias("group"), F.lit(1).alias("one"))
    return running_total(drawn, "number", "group", ["slot"], "one", "turn").select("slot", "number", "turn")


def mix(documents: DataFrame, weights: Sequence[int] = (3, 1, 2), total: float = 1.5, most: int = 2, block: int = BLOCK, seed: int = 1, id_column: str = "doc_id", source: str = "source", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and the mix.

    The first table has ``id``, ``size`` (tokens), ``source_size``, ``target``,
    ``number`` (of the source) and ``start`` (the document's place in its source's
    shuffled order). The second has a row for each piece of the mix in order of
    ``slot`` and ``place``: tokens ``first`` to ``last`` (exclusive) of document
    ``id``, which begins at ``start`` of source ``number``. A document without
    tokens is in the first table only. Null sources are a source of their own;
    rows that share an id are documents of their own, equal rows too. No source
    is passed more than ``most`` times: a slot past that stays empty. The same rows
    give the same mix again.
    """
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{source}`").alias("source"), word_count(F.col(f"`{text}`")).alias("size"), content_key(F.col(f"`{text}`")).alias("content"))
    rows = stored(rows, "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    shares = stored(targets(sources.drop("n"), weights, total, most), "targets")
    groups = sources.select(F.col("source").alias("_source"), F.ceil(F.col("n") / GROUP_ROWS).alias("groups"))
    shuffled = rows.join(shares, rows["source"].eqNullSafe(shares["source"])).drop("source").withColumn("order", F.xxhash64(F.lit(seed), "id", "content"))
    n_groups = shares.join(groups, shares["source"].eqNullSafe(groups["_source"])).select("number", "groups")
    # Groups are even stretches of the hashed order.
    stretch = F.floor((F.shiftrightunsigned("order", 11) / float(1 << 53)) * F.col("groups"))
    shuffled = shuffled.join(n_groups, "number").withColumn("group", stretch)
    placed = running_total(shuffled, "number", "group", ["order", "id", "content", "size"], "size", "start")
    placed = stored(placed.select("id", "size", "source_size", "target", "number", "start"), "placed")

    # The first points spread most evenly if their number is a power of two.
    tokens = shares.agg(F.sum("target")).first()[0] or 0.0
    slots = 1 << max(math.ceil(tokens / block) - 1, 0).bit_length()
    block = max(math.ceil(tokens / slots), 1)
    blocks = F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))
    pieces = placed.where("size > 0").select("id", "number", "start", "size", F.explode(blocks).alias("block"))
    first = F.greatest(F.col("block") * block - F.col("start"), F.lit(0))
    pieces = pieces.select("id", "number", "start", "block", first.alias("first"), F.least((F.col("block") + 1) * block - F.col("start"), F.col("size")).alias("last"))

    lengths = shares.select("number", F.ceil(F.col("source_size") / block).alias("blocks"))
    turns = schedule(shares, slots).join(lengths, "number").where(F.col("turn") < F.col("blocks") * most)
    turns = turns.select("slot", "number", (F.col("turn") % F.col("blocks")).alias("block"))
    mixed = turns.join(pieces, ["number", "block"]).select("slot", (F.col("start") + F.col("first") - F.col("block") * block).alias("place"), "id", "number", "start", "first", "last")
    return placed, mixed


def tokens_taken(placed: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents with ``taken``: their tokens in the mix, repeats counted."""
    taken = mixed.groupBy("number", "start").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    some = placed.where("size > 0").join(taken, ["number", "start"], "left")
    return some.unionByName(placed.where("size = 0"), allowMissingColumns=True).withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))
