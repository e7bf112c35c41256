"""Loading jobs: backfills, landing appends, bulk loads, keys, and the
change-log side of the source (capture, poll, publish, hand-over)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealvault.functions import hashing
from dealvault.jobs.common import LOAD_TIME, rule_set, table
from dealvault.jobs.rule_jobs import deal_fanout
from dealvault.operators import rules as R
from dealvault.operators.cdc import envelope_json
from dealvault.plans import backfill, source_sync
from dealvault.schemas import BUSINESS_COLUMNS, CHANGE_LOG, LANDING, LANDING_COLUMNS, LOADED_DEALS, PRODUCTS
from dealvault.session import fresh_dir, prepare
from dealvault.sources import sinks
from dealvault.sources.tables import read_optional, table_path

POLL_FROM = "2025-03-01 00:00:00"
POLL_TO = "2025-03-08 00:00:00"
HANDOVER_AT = "2025-01-01 00:00:00"


def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill deals never loaded before into a landing table; return the landed rows."""
    landing_root = os.path.join(fresh_dir(spark, "initial-load"), "landing")
    return backfill.initial_load(
        spark,
        table(spark, tables_dir, "products"),
        table(spark, tables_dir, "deal_rules"),
        loaded_deals(spark, tables_dir),
        LOAD_TIME,
        landing_root,
    )


def deal_backfill_named(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Backfill named deals (default: every configured deal), replacing their
    earlier backfill rows; run twice here to show nothing is added."""
    rules = rule_set(spark, tables_dir)
    names = rules.names if names is None else names
    landing_root = os.path.join(fresh_dir(spark, "named-backfill"), "landing")
    products = table(spark, tables_dir, "products")
    backfill.backfill_named(spark, products, rules, names, LOAD_TIME, landing_root)
    return backfill.backfill_named(spark, products, rules, names, LOAD_TIME, landing_root)


def staging_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the initial-load rows to an empty landing table partitioned by
    deal, send the same batch again, and read the table back."""
    rules = rule_set(spark, tables_dir)
    names = [r.deal_name for r in backfill.new_deals(spark, rules, loaded_deals(spark, tables_dir)).collect()]
    rows = backfill.backfill_rows(table(spark, tables_dir, "products"), rules.only(names), LOAD_TIME)
    landing_root = os.path.join(fresh_dir(spark, "staging"), "landing")
    batch = rows.checkpoint(eager=True)
    sinks.write_landing(batch, landing_root, "initial-load")
    sinks.write_landing(batch, landing_root, "initial-load")
    return sinks.read_landing(spark, landing_root)


def loaded_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deal hub of earlier loads; empty before the first one."""
    return read_optional(prepare(spark), table_path(tables_dir, "loaded_deals"), LOADED_DEALS)


def lineage_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row with the run's load time and record source."""
    return backfill.stamp(table(spark, tables_dir, "products").select(*BUSINESS_COLUMNS), LOAD_TIME)


def existing_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill.existing_deals(loaded_deals(spark, tables_dir))


def new_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = rule_set(spark, tables_dir)
    return backfill.new_deals(spark, rules, loaded_deals(spark, tables_dir))


def product_hash_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = table(spark, tables_dir, "products").select("product_base_id").distinct()
    return ids.withColumn("product_hash_key", hashing.product_hash_key(F.col("product_base_id")))


def deal_hash_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = rule_set(spark, tables_dir)
    deals = backfill.configured_deals(spark, rules)
    return deals.withColumn("deal_hash_key", hashing.deal_hash_key(F.col("deal_name")))


def link_hash_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = deal_fanout(spark, tables_dir)
    return pairs.withColumn(
        "product_deal_hash_key", hashing.link_hash_key(F.col("product_base_id"), F.col("deal_name"))
    )


def product_hash_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    states = table(spark, tables_dir, "products").select("product_base_id", "product_name", "price", "revenue").distinct()
    return states.withColumn(
        "product_hash_diff", hashing.product_hash_diff(F.col("product_name"), F.col("price"), F.col("revenue"))
    )


def revenue_hash_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    measures = table(spark, tables_dir, "products").select("revenue", "month", "quantity").distinct()
    return measures.withColumn(
        "revenue_hash_diff", hashing.revenue_hash_diff(F.col("revenue"), F.col("month"), F.col("quantity"))
    )


FINGERPRINT_FIELDS = ["product_base_id", "operation_type", "product_name", "price", "revenue", "month"]


def record_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each distinct identifying-field combination of the change log."""
    rows = table(spark, tables_dir, "product_changes_log").select(*FINGERPRINT_FIELDS).distinct()
    return rows.withColumn("fingerprint", hashing.fingerprint(*FINGERPRINT_FIELDS))


def hash_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate keys reached by two or more different business keys of one kind."""
    ids = (
        table(spark, tables_dir, "products").select("product_base_id")
        .unionByName(table(spark, tables_dir, "product_changes_log").select("product_base_id"))
        .distinct()
    )
    names = (
        backfill.configured_deals(spark, rule_set(spark, tables_dir))
        .unionByName(loaded_deals(spark, tables_dir).select("deal_name"))
        .where(F.col("deal_name").isNotNull())
        .distinct()
    )
    pairs = deal_fanout(spark, tables_dir).distinct()
    keys = (
        ids.select(F.lit("product").alias("kind"), hashing.product_hash_key(F.col("product_base_id")).alias("hash_key"),
                   F.col("product_base_id").cast("string").alias("business_key"))
        .unionByName(names.select(F.lit("deal").alias("kind"), hashing.deal_hash_key(F.col("deal_name")).alias("hash_key"),
                                  F.col("deal_name").alias("business_key")))
        .unionByName(pairs.select(F.lit("link").alias("kind"),
                                  hashing.link_hash_key(F.col("product_base_id"), F.col("deal_name")).alias("hash_key"),
                                  F.to_json(F.struct("product_base_id", "deal_name")).alias("business_key")))
    )
    return (
        keys.groupBy("kind", "hash_key")
        .agg(F.count_distinct("business_key").alias("n_keys"))
        .where(F.col("n_keys") >= 2)
    )


def clustered_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the source partitioned by update month, files sorted by product id.

    Range partitioning on (month, id) splits a busy month over several
    tasks instead of sending it to one.
    """
    path = os.path.join(fresh_dir(spark, "clustered"), "products")
    month = F.date_format("updated_at", "yyyyMM")
    rows = table(spark, tables_dir, "products").withColumn("updated_month", month)
    (
        rows.repartitionByRange("updated_month", "product_base_id")
        .sortWithinPartitions("updated_month", "product_base_id")
        .write.mode("overwrite")
        .partitionBy("updated_month")
        .parquet(path)
    )
    schema = T.StructType(PRODUCTS.fields + [T.StructField("updated_month", T.StringType())])
    return spark.read.schema(schema).parquet(path)


LOAD_DATE_PATTERNS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
]


def parse_load_date(text) -> "F.Column":
    """A load time written as date and time, ISO with ``T``, or date only (UTC); else null."""
    t = R.strip(text)
    out = None
    for pattern, fmt in LOAD_DATE_PATTERNS:
        parsed = F.try_to_timestamp(t, F.lit(fmt))
        out = (F.when if out is None else out.when)(t.rlike(pattern), parsed)
    return out


def bulk_rows(sparse: DataFrame) -> DataFrame:
    """Sparse rows typed for the landing table, with ``reject_reason`` when the load time is unusable.

    Omitted text columns become '', money 0.00, counts and keys 0, and the
    optional attributes null.
    """
    defaults = {
        "product_description": F.lit(""),
        "category": F.lit(""),
        "month": F.lit(""),
        "shop_name": F.lit(""),
        "record_source": F.lit(""),
        "revenue": F.lit(0).cast("decimal(18,2)"),
        "price": F.lit(0).cast("decimal(18,2)"),
        "quantity": F.lit(0).cast("bigint"),
        "product_hash_key": F.lit(0).cast("bigint"),
        "deal_hash_key": F.lit(0).cast("bigint"),
        "product_deal_hash_key": F.lit(0).cast("bigint"),
        "product_hash_diff": F.lit(0).cast("bigint"),
    }
    given = {
        "product_base_id": F.col("product_base_id"),
        "product_name": F.coalesce(F.col("product_name"), F.lit("")),
        "deal_name": F.coalesce(F.col("deal_name"), F.lit("")),
        "load_date": parse_load_date(F.col("load_date")),
    }
    cols = []
    for f in LANDING.fields:
        expr = given.get(f.name, defaults.get(f.name, F.lit(None)))
        cols.append(expr.cast(f.dataType).alias(f.name))
    reason = F.when(F.col("load_date").isNull(), F.lit("bad_load_date"))
    return sparse.select(*cols, F.col("load_date").alias("load_date_text")).withColumn("reject_reason", reason)


def bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load sparse rows into a typed landing table; rejects go to their own table."""
    root = fresh_dir(spark, "bulk")
    typed = bulk_rows(table(spark, tables_dir, "sparse_landing")).checkpoint(eager=True)
    typed.where(F.col("reject_reason").isNotNull()).select("product_base_id", "load_date_text", "reject_reason").write.mode(
        "append"
    ).parquet(os.path.join(root, "rejects"))
    landing_root = os.path.join(root, "landing")
    sinks.write_landing(typed.where(F.col("reject_reason").isNull()).select(*LANDING_COLUMNS), landing_root, "bulk")
    return sinks.read_landing(spark, landing_root)


def snapshot_handover(spark: SparkSession, tables_dir: str, t0: str = HANDOVER_AT) -> DataFrame:
    """Snapshot before ``t0`` (latest version per product) followed by every change from ``t0`` on."""
    cut = F.lit(t0).cast("timestamp")
    before = table(spark, tables_dir, "products").where(F.col("updated_at") < cut)
    snap = backfill.latest_source(before).select(
        *BUSINESS_COLUMNS,
        F.lit("r").alias("operation_type"),
        F.col("updated_at").alias("change_timestamp"),
        F.lit("snapshot").alias("source"),
    )
    changes = table(spark, tables_dir, "product_changes_log").where(F.col("change_timestamp") >= cut).select(
        *CHANGE_LOG.fieldNames(), F.lit("changes").alias("source")
    )
    return snap.unionByName(changes)


def change_log_poll(
    spark: SparkSession, tables_dir: str, lo: str = POLL_FROM, hi: str = POLL_TO, marks: str | None = None
) -> DataFrame:
    """Log rows newer than the last mark, up to ``hi``; the next mark is stored.

    The marks are kept in the folder ``marks`` (default: a new one), so the next
    poll continues there; ``lo`` is the mark of the first poll. The next mark is
    the greatest change time returned; a poll without rows keeps the last one.
    """
    marks = marks or os.path.join(fresh_dir(spark, "poll"), "marks")
    log = table(spark, tables_dir, "product_changes_log")
    last = source_sync.read_mark(spark, marks)
    if last.mark is None:
        start = spark.range(1).select(F.unix_micros(F.lit(lo).cast("timestamp")).alias("start")).first().start
        last = source_sync.Mark(mark=start)
    rows = source_sync.changes_after(log, last.mark, hi).checkpoint(eager=True)
    newest = source_sync.newest_change(rows)
    source_sync.store_mark(spark, marks, source_sync.Mark(last.poll + 1, last.mark if newest is None else newest))
    return rows


def change_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serialise the change log as messages and write them to a topic folder.

    ``dealvault.streaming.topic.publish_kafka`` sends the same messages to a
    Kafka topic instead.
    """
    path = os.path.join(fresh_dir(spark, "publish"), "topic")
    envelope_json(table(spark, tables_dir, "product_changes_log")).write.mode("append").parquet(path)
    return spark.read.schema("key string, value string").parquet(path)
