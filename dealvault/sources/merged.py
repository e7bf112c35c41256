"""Tables of many small batches, with closed batches merged into large files.

A feed adds a folder ``batch_id=<id>`` for each batch. ``merge`` copies the rows of
closed batches into few large files beside the table and publishes which batches
stand there; ``read`` takes those batches from the large files and the rest from
their own folders. So a reader opens few files however long the feed has run,
and sees each batch once, also while a merge runs or after one that failed.

Merged folders grow geometrically: a merge takes in earlier ones that are no
larger than itself, so a row is copied a logarithmic number of times. Nothing
is deleted: ``replaced`` lists the batch folders that reads no longer open.
One merge of a table may run at a time, next to any number of feeds.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealvault.sources import published
from dealvault.sources.tables import folder_names, read_optional

BATCH_COLUMN = "batch_id"


def merged_root(root: str) -> str:
    return f"{root}_merged"


def batch_ids(spark: SparkSession, root: str) -> list[str]:
    """The batches that have a folder in a table."""
    return [name.split("=", 1)[1] for name in folder_names(spark, root) if name.startswith(f"{BATCH_COLUMN}=")]


def closed(batches: list[str]) -> list[str]:
    """Batches ``<feed>-<number>`` that a later one of their feed follows: only a feed's last batch can be written again."""
    numbers = defaultdict(list)
    for batch in batches:
        feed, _, number = batch.rpartition("-")
        if feed and number.isdecimal():
            numbers[feed].append(int(number))
    return [f"{feed}-{n}" for feed, all_of_it in numbers.items() for n in sorted(all_of_it)[:-1]]


def _files(spark: SparkSession, base: str, folders: list[str], schema) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{folder}" for folder in folders])
    return rows.select(*schema.names)


def read(spark: SparkSession, root: str, schema, batches: list[str] | None = None) -> DataFrame:
    """The rows of all batches, or of the named ones; empty if the table is missing."""
    named = F.lit(True) if batches is None else F.col(BATCH_COLUMN).isin(batches)
    places = published.folders(spark, merged_root(root))
    if not places:
        return read_optional(spark, root, schema).where(named)
    wanted = set(places).union(batch_ids(spark, root)).intersection(*[] if batches is None else [batches])
    own = _files(spark, root, [f"{BATCH_COLUMN}={b}" for b in sorted(wanted - set(places))], schema)
    large = sorted({places[b] for b in wanted if b in places})
    return own.unionByName(_files(spark, f"{merged_root(root)}/data", large, schema).where(named))


def merge(spark: SparkSession, root: str, schema, batches: list[str], *partition_by: str) -> int:
    """Merge those of ``batches`` that still have only a folder of their own; returns how many there were.

    ``partition_by`` names the columns that split the batch folders too.
    """
    places = published.folders(spark, merged_root(root))
    stored = set(batch_ids(spark, root))
    new = [b for b in batches if b in stored and b not in places]
    if not new:
        return 0
    taken, count = [], len(new)
    for folder, size in sorted(Counter(places.values()).items(), key=lambda item: item[1]):
        if size > count:
            break
        taken.append(folder)
        count += size
    rows = _files(spark, root, [f"{BATCH_COLUMN}={b}" for b in new], schema)
    if taken:
        rows = rows.unionByName(_files(spark, f"{merged_root(root)}/data", taken, schema))
    folder = f"merge=m{uuid.uuid4().hex}"
    rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(f"{merged_root(root)}/data/{folder}")
    published.publish(spark, merged_root(root), {b: folder if old in taken else old for b, old in places.items()} | dict.fromkeys(new, folder))
    return len(new)


def replaced(spark: SparkSession, root: str) -> list[str]:
    """Folders that new reads do not open: batches that have been merged, and merged files taken in by later ones.

    They can go once all readers that began before the last merge are done.
    """
    places = published.folders(spark, merged_root(root))
    data = f"{merged_root(root)}/data"
    old = [f"{data}/{name}" for name in folder_names(spark, data) if name not in places.values()]
    return [f"{root}/{BATCH_COLUMN}={b}" for b in batch_ids(spark, root) if b in places] + old
