"""Change-feed jobs and reports over the whole change topic (batch form)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealvault.functions import hashing
from dealvault.jobs.common import messages, rule_set, table
from dealvault.operators import cdc
from dealvault.operators import rules as R
from dealvault.plans import feed
from dealvault.session import fresh_dir
from dealvault.sources import sinks


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.classify(messages(spark, tables_dir))


def cdc_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope facts of every message with a value."""
    return _classified(spark, tables_dir).where(F.col("value").isNotNull()).select(
        "partition", "offset", "is_json", "op", "has_before", "has_after"
    )


def cdc_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The image side each routable message contributes, and its product id."""
    return _classified(spark, tables_dir).where(F.col("is_json") & F.col("side").isNotNull()).select(
        "partition", "offset", "op", "side", "product_base_id"
    )


def validate_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First missing required field of each routed after-image (null when complete)."""
    return _classified(spark, tables_dir).where(F.col("is_json") & (F.col("side") == "after")).select(
        "partition", "offset", F.col("required_reason").alias("reason")
    )


def validate_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First field of wrong type in each complete after-image (null when valid)."""
    c = _classified(spark, tables_dir)
    return c.where(F.col("is_json") & (F.col("side") == "after") & F.col("required_reason").isNull()).select(
        "partition", "offset", F.col("type_reason").alias("reason")
    )


def feed_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per outcome; the rejected ones go to a quarantine table with their reason."""
    rules = rule_set(spark, tables_dir)
    with sinks.stored_for_now(cdc.to_store(messages(spark, tables_dir)), "classified") as classified:
        feed.rejects(classified).write.parquet(os.path.join(fresh_dir(spark, "feed-outcomes"), "quarantine"))
        return feed.outcome_counts(classified, rules).checkpoint(eager=True)


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message the feed rejects, with its reason and raw key and value.

    The same rows the streaming feed writes to its quarantine table; a
    data steward can fix and replay them.
    """
    return feed.quarantine(messages(spark, tables_dir))


RECORD_OUTPUT = [
    "partition",
    "offset",
    "product_base_id",
    "product_name",
    "product_description",
    "category",
    "brand",
    "product_rating",
    "product_image",
    "shop_name",
    "shop_link",
    "revenue",
    "month",
    "price",
    "quantity",
    "operation_type",
    "change_timestamp",
    "load_date",
    "record_source",
    "product_hash_key",
    "product_hash_diff",
]


def change_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.change_records(_classified(spark, tables_dir))


def cdc_change_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed change record of every valid image."""
    return change_records(spark, tables_dir).select(*RECORD_OUTPUT)


def cdc_delete_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-only tombstone of every delete with an integer id."""
    return cdc.delete_records(_classified(spark, tables_dir))


def batch_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First tagged change row per identifying fingerprint within one batch.

    The fingerprint covers id, deal, operation, name, price, revenue and
    month, so quantity-only changes and reverts collapse, as the original
    batch check did.
    """
    rules = rule_set(spark, tables_dir)
    tagged = R.fan_out(change_records(spark, tables_dir), rules)
    fp = hashing.fingerprint("product_base_id", "deal_name", "operation_type", "product_name", "price", "revenue", "month")
    kept = cdc.first_per(tagged.withColumn("_fp", fp), "_fp")
    return kept.select("partition", "offset", "product_base_id", "deal_name")


def late_change_report(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Valid changes that reached the topic more than an hour after they happened."""
    rec = change_records(spark, tables_dir).where(F.col("image_timestamp").isNotNull())
    lag = F.unix_seconds("timestamp") - F.unix_seconds("image_timestamp")
    return rec.where(lag > threshold_seconds).select("partition", "offset", "product_base_id", lag.alias("lag_seconds"))


def feed_latency_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate delivery-delay percentiles per partition (rank error ~1/accuracy)."""
    rec = change_records(spark, tables_dir).where(F.col("image_timestamp").isNotNull())
    delay = (F.unix_micros("timestamp") - F.unix_micros("image_timestamp")) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return rec.groupBy("partition").agg(q.alias("q"), F.count(F.lit(1)).alias("n")).select(
        "partition",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"),
        "n",
    )


def busiest_products(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The products with the most messages and their share of keyed messages."""
    keyed = table(spark, tables_dir, "change_messages").where(F.col("key").rlike(r"^[+-]?[0-9]+$"))
    keyed = keyed.select(F.col("key").try_cast("bigint").alias("product_base_id")).where(
        F.col("product_base_id").isNotNull()
    )
    counts = keyed.groupBy("product_base_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    # The top-k is taken first (a bounded take-ordered), so the ranking window
    # below only ever sees ``top`` rows.
    ranked = counts.orderBy(F.col("n").desc(), F.col("product_base_id").asc()).limit(top)
    w = F.row_number().over(Window.orderBy(F.col("n").desc(), "product_base_id"))
    return ranked.crossJoin(F.broadcast(total)).select(
        w.cast("int").alias("rank"), "product_base_id", "n", (F.col("n") / F.col("total")).alias("share")
    )


def changes_per_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-log rows per operation, as stored."""
    return table(spark, tables_dir, "product_changes_log").groupBy("operation_type").agg(F.count(F.lit(1)).alias("n"))


def offset_stats(msgs: DataFrame) -> DataFrame:
    """Per partition: first offset, end offset (last + 1), and the span between."""
    return msgs.groupBy("partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset")
    ).withColumn("n_messages", F.col("end_offset") - F.col("first_offset"))


def feed_offset_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets per topic partition, plus a total row with partition null."""
    per = offset_stats(table(spark, tables_dir, "change_messages"))
    total = per.agg(F.sum("n_messages").alias("n_messages")).select(
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("first_offset"),
        F.lit(None).cast("bigint").alias("end_offset"),
        F.col("n_messages").cast("bigint"),
    )
    return per.unionByName(total)


def consumer_positions(commits: DataFrame) -> DataFrame:
    """Latest committed position per (group, partition): greatest commit time,
    ties by greatest offset; a later commit may move back (a reset)."""
    latest = commits.groupBy("group_id", "partition").agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("c")
    )
    return latest.select("group_id", "partition", F.col("c.committed_offset").alias("position"))


def feed_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unread messages per consumer group and topic partition.

    Groups and topic partitions are metadata-sized; every group is paired
    with every partition through a broadcast of the per-partition offsets.
    """
    stats = offset_stats(table(spark, tables_dir, "change_messages"))
    commits = table(spark, tables_dir, "consumer_commits")
    groups = commits.select("group_id").distinct()
    grid = groups.crossJoin(F.broadcast(stats))
    pos = consumer_positions(commits)
    joined = grid.join(pos, ["group_id", "partition"], "left")
    position = F.coalesce(F.col("position"), F.col("first_offset"))
    return joined.select(
        "group_id",
        "partition",
        "end_offset",
        position.alias("position"),
        (F.col("end_offset") - position).alias("backlog"),
    )


def feed_rate_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per UTC hour and partition (batch form of the windowed stream count)."""
    w = F.window("timestamp", "1 hour")
    return table(spark, tables_dir, "change_messages").groupBy(w.alias("w"), "partition").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), "partition", "n"
    )


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: its newest message, the newest change time that a valid
    image carries, and how far that is behind the topic's newest message.

    A producer that stands still falls behind the others. Both the change time
    and the lag are null where no image has a change time of its own.
    """
    own = F.when(F.col("outcome") == "valid", F.col("image_timestamp"))
    per = _classified(spark, tables_dir).groupBy("partition").agg(
        F.max("timestamp").alias("newest_message"), F.max(own).alias("newest_change")
    )
    topic_newest = F.max("newest_message").over(Window.partitionBy())  # one row for each partition of the topic
    return per.withColumn("lag_seconds", F.unix_seconds(topic_newest) - F.unix_seconds("newest_change"))
