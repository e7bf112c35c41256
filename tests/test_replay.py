"""Replays, retries, rule edits and first runs leave each row once.
All products, rules and messages here are made up for the test."""

import os

from dealvault.functions import json_fields
from dealvault.jobs import load_jobs
from dealvault.operators import rules as R
from dealvault.plans import backfill
from helpers import image, message, rules_df, seed_products
from pyspark.sql import functions as F

HAPAS = [("Hapas", 1, "brand", "CONTAINS", "Hapas", "AND")]


def topic_rows():
    rows = [message(i, {"op": "u", "before": None, "after": image(pid=i)}, key=str(i)) for i in range(6)]
    return [*rows, message(6, {"op": "d", "before": {"product_base_id": 3}, "after": None})]


def stored(spark, path, rules):
    rules_df(spark, rules).write.mode("overwrite").parquet(path)
    return path


def test_backfill_after_a_rule_edit_leaves_only_current_matches(spark, scratch_dir):
    root, products = f"{scratch_dir}/landing", seed_products(spark)
    other = ("007", 1, "brand", "CONTAINS", "Obagi", "AND")
    assert backfill.backfill_named(spark, products, rules_df(spark, [*HAPAS, other]), ["Hapas", "007"], landing_root=root).count() == 4
    edited = rules_df(spark, [("Hapas", 1, "brand", "EQUALS", "no such brand", "AND"), other])
    assert backfill.backfill_named(spark, products, edited, ["Hapas"], landing_root=root).count() == 0
    assert backfill.backfill_named(spark, products, edited, ["007"], landing_root=root).count() == 2


def test_first_load_has_no_deal_hub(spark, scratch_dir):
    rules_df(spark, HAPAS).write.parquet(f"{scratch_dir}/deal_rules.parquet")
    seed_products(spark).write.parquet(f"{scratch_dir}/products.parquet")
    assert load_jobs.existing_deals(spark, scratch_dir).count() == 0
    assert [r.deal_name for r in load_jobs.new_deals(spark, scratch_dir).collect()] == ["Hapas"]
    assert load_jobs.initial_load(spark, scratch_dir).count() == 2
    assert os.listdir(scratch_dir)


def test_text_after_the_object_is_not_json(spark):
    good = ['{"a": [1, "]"]}', ' {"a": {"b": "}"}} ', "{}"]
    bad = ['{"a": 1} trailing', '{"a": 1}{"b": 2}', '{"a": 1},{"b": 2}', '{"a": 1}] x', '{"a": 1}} x', '{"a": 1}]}', "[1]", "", None]
    rows = spark.createDataFrame([(v,) for v in good + bad], "v string")
    whole = F.coalesce(json_fields.is_object_text(F.col("v"), json_fields.parse(F.col("v"))), F.lit(False))
    assert [r.ok for r in rows.select(whole.alias("ok")).collect()] == [True] * len(good) + [False] * len(bad)


def test_nan_is_greater_than_nothing(spark):
    rules = R.load_rule_set(rules_df(spark, [("Top", 1, "product_rating", "GREATER_THAN", "4", "AND")]))
    rated = seed_products(spark).withColumn("product_rating", F.when(F.col("product_base_id") == 1, float("nan")).otherwise(F.col("product_rating")).cast("float"))
    assert sorted(r.product_base_id for r in R.fan_out(rated, rules).collect()) == [2, 3, 4, 5, 6]
