"""Vault loads are insert-only and repeatable; landing batches replace themselves."""

import os

from pyspark.sql import functions as F

from dealvault.operators import rules as R
from dealvault.plans import backfill, vault_build
from dealvault.sources import sinks
from helpers import rules_df, seed_products


def test_second_refresh_adds_nothing_and_new_rows_append(spark, scratch_dir):
    rules = R.load_rule_set(rules_df(spark))
    landing = backfill.backfill_rows(seed_products(spark), rules).checkpoint()
    root = os.path.join(scratch_dir, "vault")
    vault_build.refresh(spark, landing, root)
    counts = {n: spark.read.parquet(vault_build.table_path(root, n)).count() for n in vault_build.TABLE_ORDER}
    vault_build.refresh(spark, landing, root)
    again = {n: spark.read.parquet(vault_build.table_path(root, n)).count() for n in vault_build.TABLE_ORDER}
    assert counts == again == {
        "hub_product": 4, "hub_deal": 3, "link_product_deal": 4, "sat_product_current": 4, "sat_product_deal_current": 4
    }
    later = backfill.backfill_rows(seed_products(spark), rules, "2025-02-01 00:00:00")
    hist = vault_build.refresh(spark, landing.unionByName(later), root)
    assert spark.read.parquet(vault_build.table_path(root, "hub_product")).count() == 4
    assert spark.read.parquet(vault_build.table_path(root, "sat_product_current")).count() == 8
    assert hist.count() == 8 and hist.where(F.col("is_current") == 1).count() == 4


def test_landing_batch_is_replaced_and_names_round_trip(spark, scratch_dir):
    rules = R.load_rule_set(rules_df(spark))
    rows = backfill.backfill_rows(seed_products(spark), rules)
    odd = rows.withColumn("deal_name", F.concat(F.lit("007 <50%> 'x' "), F.col("deal_name")))
    root = os.path.join(scratch_dir, "landing")
    sinks.write_landing(odd, root, "b1")
    sinks.write_landing(odd, root, "b1")
    back = sinks.read_landing(spark, root)
    assert back.count() == 4
    assert sorted({r.deal_name for r in back.collect()}) == ["007 <50%> 'x' Hapas", "007 <50%> 'x' Loreal", "007 <50%> 'x' Obagi"]
    empty_name = rows.limit(1).withColumn("deal_name", F.lit(""))
    sinks.write_landing(empty_name, root, "b2")
    assert sinks.read_landing(spark, root).where(F.col("deal_name") == "").count() == 1
