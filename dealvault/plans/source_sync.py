"""Polling the source's change log from a stored mark, and publishing what is new."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealvault.operators.cdc import envelope_json
from dealvault.sources.tables import read_optional

# Polls so far: number, newest change time published (microseconds), next free offset.
MARKS = "poll long, mark long, next_offset long"
PARTITIONS = 12


@dataclass(frozen=True)
class Mark:
    poll: int = 0
    mark: int | None = None
    next_offset: int = 0


def read_mark(spark: SparkSession, path: str) -> Mark:
    last = read_optional(spark, path, MARKS).agg(F.max(F.struct("poll", "mark", "next_offset")).alias("last")).first().last
    return Mark(*last) if last else Mark()


def store_mark(spark: SparkSession, path: str, mark: Mark) -> None:
    spark.createDataFrame([(mark.poll, mark.mark, mark.next_offset)], MARKS).coalesce(1).write.mode("append").parquet(path)


def changes_after(log: DataFrame, mark: int | None, until: str | None = None) -> DataFrame:
    """Log rows newer than the mark, up to and including ``until`` (a range that Parquet can prune on)."""
    time = F.col("change_timestamp")
    rows = log if mark is None else log.where(time > F.timestamp_micros(F.lit(mark)))
    return rows if until is None else rows.where(time <= F.lit(until).cast("timestamp"))


def newest_change(rows: DataFrame) -> int | None:
    return rows.agg(F.unix_micros(F.max("change_timestamp")).alias("newest")).first().newest


def topic_messages(log: DataFrame, first_offset: int = 0) -> DataFrame:
    """Change messages with rising offsets in order of change time and operation; a product stays in one partition.

    The rows are ordered by ranges, not in one task, so offsets have gaps.
    """
    order = ["change_timestamp", "operation_type", "product_base_id"]
    rows = log.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = envelope_json(rows.withColumn("offset", F.monotonically_increasing_id() + F.lit(first_offset)), "offset")
    partition = F.pmod(F.xxhash64("key"), F.lit(PARTITIONS)).cast("int")
    return rows.select("key", "value", partition.alias("partition"), "offset", F.current_timestamp().alias("timestamp"))


def publish_changes(spark: SparkSession, log: DataFrame, root: str, until: str | None = None) -> str:
    """Publish the log rows newer than the stored mark to the topic folder under ``root``; return its file pattern.

    The mark moves only after the rows are published. A poll that failed before
    that is done again and replaces its own files; one without new rows keeps
    the mark.
    """
    marks, topic = os.path.join(root, "poll_marks"), os.path.join(root, "topic")
    last = read_mark(spark, marks)
    rows = changes_after(log, last.mark, until)
    newest = newest_change(rows)
    if newest is not None:
        path = os.path.join(topic, f"poll-{last.poll + 1}")
        bounded = rows.where(F.col("change_timestamp") <= F.timestamp_micros(F.lit(newest)))
        topic_messages(bounded, last.next_offset).write.mode("overwrite").parquet(path)
        end = spark.read.parquet(path).agg(F.max("offset").alias("end")).first().end
        store_mark(spark, marks, Mark(last.poll + 1, newest, end + 1))
    return os.path.join(topic, "poll-*")
