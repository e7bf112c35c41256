"""Vault refresh: staging views, hubs, link, satellites, then history.

Targets live as Parquet folders under one vault root. Hubs, link and
satellites are insert-only: each load appends only rows whose natural key is
new, so running twice over the same landing adds nothing. The history is
rebuilt in full from the product satellite.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dealvault.operators import history as H
from dealvault.operators import vault as V
from dealvault.session import checkpoint_root
from dealvault.sources import published, sinks
from dealvault.sources.tables import exists, read_optional

TABLE_ORDER = [
    "hub_product",
    "hub_deal",
    "link_product_deal",
    "sat_product_current",
    "sat_product_deal_current",
]
HISTORY = "sat_product_history"


def table_path(vault_root: str, name: str) -> str:
    return os.path.join(vault_root, name)


def candidates(landing: DataFrame, stg: DataFrame | None = None, stg_deals: DataFrame | None = None) -> dict[str, DataFrame]:
    """Rows each insert-only target would hold if built from ``landing`` alone."""
    stg = V.stg_product(landing) if stg is None else stg
    stg_deals = V.stg_product_deals(landing) if stg_deals is None else stg_deals
    return {
        "hub_product": V.hub_product(stg),
        "hub_deal": V.hub_deal(stg_deals),
        "link_product_deal": V.link_product_deal(stg_deals),
        "sat_product_current": V.sat_product(stg),
        "sat_product_deal_current": V.sat_product_deal(landing),
    }


def read_target(spark: SparkSession, vault_root: str, name: str, schema: T.StructType) -> DataFrame:
    return read_optional(spark, table_path(vault_root, name), schema)


def load_increment(
    spark: SparkSession, candidate: DataFrame, vault_root: str, name: str, return_delta: bool = True
) -> DataFrame | None:
    """Append the candidate rows not yet in target ``name``.

    The append is one job whose commit is atomic, so a failed load leaves the
    target as it was and a rerun repairs it. With ``return_delta`` the delta
    is checkpointed first (computed once, lineage cut) and returned; it does
    not change once the target grows.
    """
    keys = V.TARGET_KEYS[name]
    delta = candidate.select(*keys, *[c for c in candidate.columns if c not in keys])  # tables have their keys first
    if exists(spark, table_path(vault_root, name)):  # in a first load all rows are new, and none is shuffled to find out
        delta = V.new_rows(delta, read_target(spark, vault_root, name, candidate.schema), keys)
    if return_delta:
        delta = delta.checkpoint(eager=True)
    sinks.append_table(delta, table_path(vault_root, name))
    return delta if return_delta else None


def refresh(spark: SparkSession, landing: DataFrame, vault_root: str) -> DataFrame:
    """Load every vault table from ``landing`` in order and rebuild the history.

    The two staging views feed two targets each, so they are kept in memory
    (spilling to disk) for the length of the load. Returns the stored history
    rows.
    """
    checkpoint_root(spark)
    stg = V.stg_product(landing).persist()
    stg_deals = V.stg_product_deals(landing).persist()
    try:
        built = candidates(landing, stg, stg_deals)
        for name in TABLE_ORDER:
            load_increment(spark, built[name], vault_root, name, return_delta=False)
    finally:
        stg.unpersist()
        stg_deals.unpersist()
    sat = read_target(spark, vault_root, "sat_product_current", built["sat_product_current"].schema)
    return rebuild_history(spark, sat, vault_root)


def rebuild_history(spark: SparkSession, sat: DataFrame, vault_root: str) -> DataFrame:
    """Replace the history table with one built from all of ``sat``."""
    return published.replace(H.history(sat), table_path(vault_root, HISTORY))
