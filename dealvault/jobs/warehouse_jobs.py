"""Jobs over a stored warehouse, and reports on how deals change over time."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealvault.functions import hashing
from dealvault.jobs.common import LOAD_TIME, backfill_all, feed_all, landing, messages, products, rule_set, table
from dealvault.jobs.load_jobs import loaded_deals
from dealvault.jobs.stream_jobs import run_feed
from dealvault.jobs.vault_jobs import latest_pair_measures
from dealvault.operators import cdc, membership
from dealvault.operators import history as H
from dealvault.operators import rules as R
from dealvault.operators import vault as V
from dealvault.operators.versions import pick_per_key
from dealvault.plans import backfill, source_sync
from dealvault.plans.replica import Replica
from dealvault.plans.warehouse import Warehouse
from dealvault.schemas import BUSINESS_COLUMNS, SOURCE_FEED_DELETE
from dealvault.session import fresh_dir
from dealvault.sources import published, sinks
from dealvault.sources.tables import table_path
from dealvault.streaming.feed_sink import FeedPaths
from dealvault.streaming.topic import read_topic_files, read_topic_kafka

RESUME_AT = "2025-04-01 00:00:00"
SYNC_TIMES = ("2025-03-01 00:00:00", "2025-05-01 00:00:00", None)
ONBOARDING_TIMES = ("2025-01-01 00:00:00", "2025-02-01 00:00:00", "2025-03-01 00:00:00")


def continue_warehouse(spark: SparkSession, tables_dir: str, root: str, until: str | None = None) -> Warehouse:
    """One run of the warehouse stored under ``root``: onboard new deals, land new messages, load the vault."""
    house = Warehouse(spark, root)
    house.onboard(table(spark, tables_dir, "products"), table(spark, tables_dir, "deal_rules"))
    house.land_feed(table(spark, tables_dir, "change_messages"), table_path(tables_dir, "deal_rules"), until)
    house.load_vault()
    return house


def warehouse_resume(spark: SparkSession, tables_dir: str, first_until: str = RESUME_AT) -> DataFrame:
    """Product history of a warehouse that was loaded up to a time and then continued with the later messages."""
    root = fresh_dir(spark, "warehouse")
    continue_warehouse(spark, tables_dir, root, first_until)
    return continue_warehouse(spark, tables_dir, root).history()


def live_warehouse(spark: SparkSession, tables_dir: str, kafka: tuple[str, str] | None = None, root: str | None = None) -> DataFrame:
    """Product history of a warehouse that one stream keeps up to date, deletes included.

    Without ``root`` a new warehouse is made. The stream reads Kafka if ``kafka``
    gives (servers, topic), else the archived topic table.
    """
    house = Warehouse(spark, root or fresh_dir(spark, "live-warehouse"), every_state=True)
    house.onboard(table(spark, tables_dir, "products"), table(spark, tables_dir, "deal_rules"))
    messages = read_topic_kafka(spark, *kafka) if kafka else read_topic_files(spark, table_path(tables_dir, "change_messages"))
    house.follow(messages, table_path(tables_dir, "deal_rules"))
    return house.history()


def deal_onboarding(spark: SparkSession, tables_dir: str, times: tuple[str, ...] = ONBOARDING_TIMES) -> DataFrame:
    """Deals brought into a new warehouse: those of earlier loads first, then all; the load that landed each, and its rows."""
    house = Warehouse(spark, fresh_dir(spark, "onboarding"))
    source, rules = table(spark, tables_dir, "products"), table(spark, tables_dir, "deal_rules")
    known = rules.join(backfill.existing_deals(loaded_deals(spark, tables_dir)), "deal_name", "left_semi")
    for time in times:
        house.onboard(source, known if time == times[0] else rules, time)
        house.load_vault()
    return house.landing().groupBy("deal_name", "load_date").agg(F.count(F.lit(1)).alias("n_products"))


def source_change_sync(spark: SparkSession, tables_dir: str, times: tuple[str | None, ...] = SYNC_TIMES) -> DataFrame:
    """Source changes carried to the landing table in several polls, each from the mark that the last one stored."""
    paths = FeedPaths(fresh_dir(spark, "source-sync"))
    log = table(spark, tables_dir, "product_changes_log")
    for until in times:
        topic_path = source_sync.publish_changes(spark, log, paths.root, until)
        writer = run_feed(spark, tables_dir, paths, topic_path=topic_path)
    return writer.landing()


def _states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state a product went through: its source row, each change image once, and its deletes."""
    source = backfill.stamp(backfill.latest_source(products(spark, tables_dir)), LOAD_TIME).select(
        *BUSINESS_COLUMNS,
        "load_date",
        hashing.product_hash_diff(F.col("product_name"), F.col("price"), F.col("revenue")).alias("product_hash_diff"),
        F.lit(0).alias("is_delete"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
    )
    typed = cdc.with_typed(cdc.classify(messages(spark, tables_dir)).where(F.col("outcome").isin("valid", "tombstone")))
    is_delete = F.col("outcome") == "tombstone"
    image = F.when(is_delete, F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")))
    changes = typed.select(
        *BUSINESS_COLUMNS, "load_date", "product_hash_diff", is_delete.cast("int").alias("is_delete"),
        "partition", "offset", F.coalesce(image, "image_fingerprint").alias("image"),
    )
    once = pick_per_key(changes, ["image"], ["partition", "offset"], greatest=False)
    return source.unionByName(once.drop("image"))


def deal_membership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each product entered and left each deal; ``left_at`` is null while it is in."""
    timeline = membership.deals_over_time(_states(spark, tables_dir), rule_set(spark, tables_dir))
    return membership.stays(sinks.stored(timeline, "timeline"))


def membership_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each product entered or left each deal: the message that caused it and the conditions that no longer held."""
    rules = rule_set(spark, tables_dir)
    return membership.turns(sinks.stored(membership.matched(_states(spark, tables_dir), rules), "timeline"), rules)


def dim_product_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting table of linked products and deals: current attributes, latest sales, and whether the product is still in."""
    rows = landing(spark, tables_dir)
    stg, stg_deals = V.stg_product(rows), V.stg_product_deals(rows)
    names = V.hub_deal(stg_deals).select("deal_hash_key", F.col("deal_business_key").alias("deal_name"))
    ids = V.hub_product(stg).select("product_hash_key", F.col("product_business_key").alias("product_base_id"))
    current = H.current_state(V.sat_product(stg)).select(
        "product_hash_key", "product_name", "category", "brand", "product_rating", "shop_name", "price"
    )
    sales = pick_per_key(V.sat_product_deal(rows), ["product_deal_hash_key"], ["month", "load_date", "revenue_hash_diff"])
    members = deal_membership_changes(spark, tables_dir).where("left_at is null").select("product_base_id", "deal_name", F.lit(True).alias("in"))
    dim = (
        V.link_product_deal(stg_deals).select("product_deal_hash_key", "product_hash_key", "deal_hash_key")
        .join(names, "deal_hash_key")
        .join(ids.join(current, "product_hash_key"), "product_hash_key")
        .join(sales.select("product_deal_hash_key", "month", "revenue", "quantity"), "product_deal_hash_key")
        .join(members, ["product_base_id", "deal_name"], "left")
        .select(
            "product_base_id", "deal_name", "product_name", "category", "brand", "product_rating", "shop_name", "price",
            "month", "revenue", "quantity", F.coalesce("in", F.lit(False)).alias("is_member"),
        )
    )
    return published.replace(dim, os.path.join(fresh_dir(spark, "dim"), "dim_product_deals"))


def deal_monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deal and sales month: products added and dropped, and the change of revenue, against the month before."""
    sold = latest_pair_measures(landing(spark, tables_dir)).where(F.col("month").rlike("^[0-9]{4}-(0[1-9]|1[0-2])$"))
    following = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
    revenue = F.coalesce("revenue", F.lit(0).cast("decimal(18,2)"))
    # Each sale counts in its own month and, as the one to compare with, in the next.
    both = F.inline(F.array(
        F.struct(F.col("month").alias("at"), F.lit(1).alias("now"), F.lit(0).alias("before"), revenue.alias("change")),
        F.struct(following.alias("at"), F.lit(0).alias("now"), F.lit(1).alias("before"), (-revenue).alias("change")),
    ))
    pairs = sold.select("deal_name", "product_base_id", both).groupBy("deal_name", "product_base_id", "at").agg(
        F.max("now").alias("now"), F.max("before").alias("before"), F.sum("change").alias("change")
    )
    months = pairs.groupBy("deal_name", F.col("at").alias("month")).agg(
        F.sum(F.when(F.col("now") > F.col("before"), 1).otherwise(0)).alias("n_added"),
        F.sum(F.when(F.col("now") < F.col("before"), 1).otherwise(0)).alias("n_dropped"),
        F.sum("change").cast("decimal(38,2)").alias("revenue_change"),
        F.max("now").alias("any_now"),
    )
    newest = months.where("any_now = 1").agg(F.max("month").alias("newest"))  # one row
    return months.join(F.broadcast(newest), F.col("month") <= F.col("newest")).drop("any_now", "newest")


def vault_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose newest change at the source has not reached the vault: missing, stale or not deleted."""
    rules = rule_set(spark, tables_dir)
    log = table(spark, tables_dir, "product_changes_log").where(F.col("operation_type").isin("c", "u", "r", "d"))
    changes = log.select(
        *BUSINESS_COLUMNS,
        F.col("change_timestamp").alias("source_time"),
        (F.col("operation_type") == "d").cast("int").alias("is_delete"),
        hashing.product_hash_diff(F.col("product_name"), F.col("price"), F.col("revenue")).alias("product_hash_diff"),
    )
    newest = pick_per_key(changes, ["product_base_id"], ["source_time"] + membership.STATE_ORDER)
    newest = newest.select("product_base_id", "source_time", "is_delete", F.coalesce(R.any_deal(rules), F.lit(False)).alias("wanted"))

    landed = backfill_all(spark, tables_dir, rules).unionByName(feed_all(spark, tables_dir, rules))
    event = F.max(F.struct("load_date", (F.col("record_source") == SOURCE_FEED_DELETE).alias("deleted"))).alias("event")
    both = newest.join(landed.groupBy("product_base_id").agg(event), "product_base_id", "left")
    time = F.col("event.load_date")
    alive = F.when(time.isNull(), "missing").when(time < F.col("source_time"), "stale")
    gone = F.when(~F.col("event.deleted") & (time <= F.col("source_time")), "not_deleted")
    problem = F.when(F.col("is_delete") == 1, gone).when(F.col("wanted"), alive)
    return both.select("product_base_id", problem.alias("problem"), "source_time", time.alias("vault_time")).where("problem is not null")


def source_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source table as last known from a snapshot in parts and the whole change feed."""
    replica = Replica(spark, fresh_dir(spark, "replica"))
    topic = table_path(tables_dir, "change_messages")
    replica.load_snapshot(products(spark, tables_dir))
    replica.follow(read_topic_files(spark, topic))
    return replica.rows()


@F.pandas_udf(T.StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Unicode form NFC, which Spark's own functions do not offer."""
    return text.str.normalize("NFC")


def brand_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and category: each brand's products, revenue and share of the market, spelling variants merged.

    Revenue is added up by spelling first, so that only distinct spellings are normalised.
    """
    order = ["updated_at", "product_hash_diff", *BUSINESS_COLUMNS, "created_at"]
    keyed = products(spark, tables_dir).withColumn("product_hash_diff", hashing.product_hash_diff(F.col("product_name"), F.col("price"), F.col("revenue")))
    monthly = pick_per_key(keyed.where(F.col("month").rlike("^[0-9]{4}-(0[1-9]|1[0-2])$")), ["product_base_id", "month"], order)
    sums = [F.sum("n_products").cast("long").alias("n_products"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")]
    spelled = monthly.withColumn("n_products", F.lit(1)).groupBy("month", "category", "brand").agg(*sums)

    def merged(name: str) -> Column:
        return _composed(F.lower(R.strip(F.regexp_replace(name, r"[\s\p{Z}]+", " "))))

    brands = spelled.select("month", merged("category").alias("category"), F.nullif(merged("brand"), F.lit("")).alias("brand"), "n_products", "revenue")
    brands = brands.groupBy("month", "category", "brand").agg(*sums)
    market = brands.groupBy("month", "category").agg(F.sum("revenue").cast("double").alias("market"))
    share = F.when(F.col("market") != 0, F.col("revenue").cast("double") / F.col("market"))
    out = brands.join(market, ["month", "category"]).select("month", "category", "brand", "n_products", "revenue", share.alias("share"))
    return published.replace(out, os.path.join(fresh_dir(spark, "market"), "brand_market_share"))
