"""Data Vault loading: staging views, hubs, link and satellites.

Every target is insert-only. A load computes candidate rows from the landing
table and appends only those whose key is not yet in the target, so a rerun
adds nothing and a partial failure is repaired by running again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealvault.functions import hashing
from dealvault.schemas import BUSINESS_COLUMNS, SAT_PRODUCT_COLUMNS, SOURCE_FEED_DELETE

STG_PRODUCT_KEYS = BUSINESS_COLUMNS + ["product_hash_key", "product_hash_diff"]
STG_DEAL_KEYS = ["product_base_id", "deal_name", "product_hash_key", "deal_hash_key", "product_deal_hash_key"]
SAT_PRODUCT_DEAL_COLUMNS = [
    "product_deal_hash_key",
    "revenue_hash_diff",
    "revenue",
    "month",
    "quantity",
    "load_date",
    "record_source",
]

# Natural key of each target: a candidate is appended only when it is new.
TARGET_KEYS = {
    "hub_product": ["product_hash_key"],
    "hub_deal": ["deal_hash_key"],
    "link_product_deal": ["product_deal_hash_key"],
    "sat_product_current": ["product_hash_key", "product_hash_diff", "load_date"],
    "sat_product_deal_current": ["product_deal_hash_key", "revenue_hash_diff", "load_date"],
}


def versions_only(landing: DataFrame) -> DataFrame:
    """Landing rows without delete tombstones."""
    return landing.where(F.coalesce(F.col("record_source") != SOURCE_FEED_DELETE, F.lit(True)))


def stg_product(landing: DataFrame) -> DataFrame:
    """One row per product state: the per-deal copies collapsed.

    ``load_date`` and ``record_source`` are the greatest of each, taken
    independently of each other.
    """
    return versions_only(landing).groupBy(*STG_PRODUCT_KEYS).agg(
        F.max("load_date").alias("load_date"), F.max("record_source").alias("record_source")
    )


def stg_product_deals(landing: DataFrame) -> DataFrame:
    """One row per product-deal pair, with the same two independent maxima."""
    return versions_only(landing).groupBy(*STG_DEAL_KEYS).agg(
        F.max("load_date").alias("load_date"), F.max("record_source").alias("record_source")
    )


def _first_load(df: DataFrame, key: str, carried: list[str]) -> DataFrame:
    """Per key, the carried columns of its smallest (load_date, record_source)."""
    packed = F.min(F.struct("load_date", "record_source", *carried)).alias("_first")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"_first.{c}").alias(c) for c in carried + ["load_date", "record_source"]])


def hub_product(stg: DataFrame) -> DataFrame:
    hub = _first_load(stg, "product_hash_key", ["product_base_id"])
    return hub.select(
        "product_hash_key",
        F.col("product_base_id").alias("product_business_key"),
        "load_date",
        "record_source",
    )


def hub_deal(stg_deals: DataFrame) -> DataFrame:
    """Deal hub; names differing only in case or spaces are different deals."""
    hub = _first_load(stg_deals.where(F.col("deal_name").isNotNull()), "deal_hash_key", ["deal_name"])
    return hub.select("deal_hash_key", F.col("deal_name").alias("deal_business_key"), "load_date", "record_source")


def link_product_deal(stg_deals: DataFrame) -> DataFrame:
    """Product-deal link: one row per pair ever matched."""
    pairs = stg_deals.where(F.col("product_hash_key").isNotNull() & F.col("deal_hash_key").isNotNull())
    link = _first_load(pairs, "product_deal_hash_key", ["product_hash_key", "deal_hash_key"])
    return link.select("product_deal_hash_key", "product_hash_key", "deal_hash_key", "load_date", "record_source")


def sat_product(stg: DataFrame) -> DataFrame:
    """Descriptive attributes per product state and load."""
    return stg.select(*SAT_PRODUCT_COLUMNS).distinct()


def sat_product_deal(landing: DataFrame) -> DataFrame:
    """Revenue, month and quantity per product-deal pair and load."""
    rows = versions_only(landing).withColumn(
        "revenue_hash_diff", hashing.revenue_hash_diff(F.col("revenue"), F.col("month"), F.col("quantity"))
    )
    return rows.select(*SAT_PRODUCT_DEAL_COLUMNS).distinct()


def new_rows(candidates: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Candidates whose key is not yet in ``target``.

    A load is usually small next to its target. The candidate keys are first
    semi-joined into the target to find the keys they hit: with adaptive
    execution, Spark measures the candidate side at run time and broadcasts
    it when it is under the broadcast threshold, so the big target is read
    once, map-side, and never shuffled; above the threshold the same plan runs
    as a shuffled join. The final anti-join is against that hit list, which is
    never larger than the load itself.
    """
    cand_keys = candidates.select(*keys).distinct()
    hit = target.select(*keys).join(cand_keys, keys, "left_semi").distinct()
    return candidates.join(hit, keys, "left_anti")
