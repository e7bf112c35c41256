"""Backfill of deals: tag the latest version of every product and land it.

New-deal detection compares configured deal names with the names already in
the deal hub, exactly as written. Only the list of deal names reaches the
driver; the rows flow scan -> latest version -> tag -> fan out -> key -> write
in one plan, one scan for all deals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealvault.functions import hashing
from dealvault.operators import rules as R
from dealvault.operators.versions import pick_per_key
from dealvault.schemas import BUSINESS_COLUMNS, LANDING, LANDING_COLUMNS, PRODUCTS, SOURCE_BACKFILL
from dealvault.sources import sinks
from dealvault.sources.tables import read_optional

DEFAULT_LOAD_TIME = "2025-01-01 00:00:00"
# Tie-break of source versions after updated_at: digest, then table order.
SOURCE_ORDER = ["updated_at", "product_hash_diff"] + BUSINESS_COLUMNS + ["created_at"]


def latest_source(products: DataFrame) -> DataFrame:
    """The latest stored version of each product (all 15 columns).

    Greatest ``updated_at``; ties by greatest state digest, then greatest
    remaining columns in table order, nulls lowest. An aggregate, so skewed
    ids combine map-side before the shuffle.
    """
    keyed = products.withColumn(
        "product_hash_diff", hashing.product_hash_diff(F.col("product_name"), F.col("price"), F.col("revenue"))
    )
    return pick_per_key(keyed, ["product_base_id"], SOURCE_ORDER).select(*PRODUCTS.fieldNames())


def configured_deals(spark: SparkSession, rules: R.RuleSet) -> DataFrame:
    return spark.createDataFrame([(n,) for n in rules.names], "deal_name string")


def existing_deals(loaded_deals: DataFrame) -> DataFrame:
    """Distinct non-null deal names of the deal hub, exactly as stored."""
    return loaded_deals.where(F.col("deal_name").isNotNull()).select("deal_name").distinct()


def new_deals(spark: SparkSession, rules: R.RuleSet, loaded_deals: DataFrame) -> DataFrame:
    """Configured deals whose name is not exactly a loaded name."""
    return configured_deals(spark, rules).join(existing_deals(loaded_deals), "deal_name", "left_anti")


def stamp(df: DataFrame, load_time: str, source: str = SOURCE_BACKFILL) -> DataFrame:
    """Add lineage: ``load_date`` (the run's load time) and ``record_source``."""
    return df.withColumns(
        {"load_date": F.lit(load_time).cast("timestamp"), "record_source": F.lit(source)}
    )


def backfill_rows(products: DataFrame, rules: R.RuleSet, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Landing rows: one per (latest product version, matching deal of ``rules``)."""
    return landing_of(R.fan_out(latest_source(products).select(*BUSINESS_COLUMNS), rules), load_time)


def landing_of(tagged: DataFrame, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Source rows with their ``deal_name`` as landing rows of one load."""
    rows = hashing.with_landing_keys(stamp(tagged, load_time))
    for f in LANDING.fields:
        if f.name not in rows.columns:
            rows = rows.withColumn(f.name, F.lit(None).cast(f.dataType))
    return rows.select(*LANDING_COLUMNS)


def empty_landing(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LANDING)


def initial_load(
    spark: SparkSession,
    products: DataFrame,
    raw_rules: DataFrame,
    loaded_deals: DataFrame,
    load_time: str = DEFAULT_LOAD_TIME,
    landing_root: str | None = None,
) -> DataFrame:
    """Backfill only the deals never loaded before; nothing when there are none.

    Rules are checked before any data is read. With ``landing_root`` the rows
    are written as the backfill batch (a rerun replaces, never duplicates) and
    the written rows are returned.
    """
    rules = R.load_rule_set(raw_rules)
    names = [r.deal_name for r in new_deals(spark, rules, loaded_deals).collect()]
    return backfill_named(spark, products, rules, names, load_time, landing_root)


def backfill_named(
    spark: SparkSession,
    products: DataFrame,
    rules: R.RuleSet | DataFrame,
    names: list[str],
    load_time: str = DEFAULT_LOAD_TIME,
    landing_root: str | None = None,
) -> DataFrame:
    """Backfill the named configured deals, loaded before or not.

    Unknown names fail before any data is read. Written rows replace the
    earlier backfill rows of the same deals.
    """
    if isinstance(rules, DataFrame):
        rules = R.load_rule_set(rules)
    chosen = rules.only(names)
    if not chosen.deals:
        return empty_landing(spark)
    rows = backfill_rows(products, chosen, load_time)
    if landing_root is None:
        return rows
    sinks.write_backfill(rows, landing_root, chosen.names)
    stored = read_optional(spark, landing_root, sinks.LANDING_STORED)
    chosen_parts = (F.col(sinks.BATCH_COLUMN) == sinks.BACKFILL_BATCH) & F.col(sinks.DEAL_PARTITION).isin(*chosen.names)
    return stored.where(chosen_parts).select(*LANDING_COLUMNS)
