"""Table sinks: landing batches, insert-only appends and full rebuilds.

Parquet has no multi-table transaction, so every write is made safe to
repeat: a batch replaces all that an earlier attempt of it left, a backfill
replaces the rows of its deals, vault appends are anti-joined against their
target first. Derived tables are replaced through ``published``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealvault.schemas import LANDING, LANDING_COLUMNS
from dealvault.session import fresh_dir
from dealvault.sources import merged
from dealvault.sources.merged import BATCH_COLUMN
from dealvault.sources.tables import exists, remove_folder

# Landing files are partitioned on a copy of the deal name; the name itself
# stays a data column, so every name (empty, digits only, any character)
# reads back exactly as written, and filters on the copy prune folders.
DEAL_PARTITION = "deal_partition"
# Where in the topic a change came from; null for backfilled rows.
POSITION = [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
LANDING_STORED = T.StructType(
    LANDING.fields + POSITION + [T.StructField(BATCH_COLUMN, T.StringType()), T.StructField(DEAL_PARTITION, T.StringType())]
)
BACKFILL_BATCH = "backfill"


def replace_batch(df: DataFrame, root: str, batch_id: str, *partition_by: str) -> None:
    """Write a batch as the folder ``batch_id=<id>``, in place of all that an earlier attempt left there.

    Rows are rebalanced on the partition columns: adaptive execution packs
    small partitions into few files and splits large ones over several tasks.
    """
    out = df.hint("rebalance", *partition_by) if partition_by else df
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(
        f"{root}/{BATCH_COLUMN}={batch_id}"
    )


def write_landing(df: DataFrame, root: str, batch_id: str) -> None:
    """Write one landing batch under ``batch_id=<id>/deal_partition=<deal>``; a re-sent batch replaces the old one whole."""
    position = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in POSITION]
    rows = df.select(*LANDING_COLUMNS, *position).withColumn(DEAL_PARTITION, F.col("deal_name"))
    replace_batch(rows, root, batch_id, DEAL_PARTITION)


def write_backfill(df: DataFrame, root: str, deals: list[str]) -> None:
    """Replace the backfill rows of the named deals; other deals keep theirs.

    A named deal without a row in ``df`` (its rules match nothing any more)
    ends up empty.
    """
    folder = f"{root}/{BATCH_COLUMN}={BACKFILL_BATCH}"
    rows = df.select(*LANDING_COLUMNS).persist()  # spills to disk; the deal names are read off it below
    (
        rows.withColumn(DEAL_PARTITION, F.col("deal_name"))
        .hint("rebalance", DEAL_PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DEAL_PARTITION)
        .parquet(folder)
    )
    spark = df.sparkSession
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    written = {r.deal_name for r in rows.select("deal_name").distinct().collect()}
    rows.unpersist()
    for deal in sorted(set(deals) - written):
        path = f"{folder}/{names.getPartitionPathString(DEAL_PARTITION, deal)}"
        if exists(spark, path):
            spark.createDataFrame([], LANDING).write.mode("overwrite").parquet(path)


def read_landing(spark: SparkSession, root: str, also: tuple[str, ...] = (), batches: list[str] | None = None) -> DataFrame:
    """The landing table with its declared types (deal names stay text); empty if missing.

    ``also`` names stored columns to add. With ``batches``, only those are read.
    """
    return merged.read(spark, root, LANDING_STORED, batches).select(*LANDING_COLUMNS, *also)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows as a new Parquet table in the shared folder: computed once, and read by column."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """The rows as a Parquet table that lasts as long as the ``with`` block.

    Unlike cached rows, whose partitions stay as they were computed, its files are
    split by size and read by column.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_folder(spark, path)
