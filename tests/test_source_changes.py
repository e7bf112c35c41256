"""Comparing extracts, rolling out edited rules and keeping a copy of the source.
All products, rules and messages here are made up for the test."""

from dealvault.jobs.load_jobs import envelope_json
from dealvault.plans.rule_rollout import RuleRollout
from dealvault.plans.source_capture import SourceCapture
from dealvault.schemas import BUSINESS_COLUMNS
from dealvault.sources import sinks
from helpers import  rules_df, seed_products
from pyspark.sql import functions as F


def test_replaying_captured_changes_gives_the_new_extract(spark, scratch_dir):
    old = seed_products(spark).select(*BUSINESS_COLUMNS)
    new = old.where("product_base_id <> 2").withColumn("brand", F.when(F.col("product_base_id") == 3, None).otherwise(F.col("brand")))
    new = new.unionByName(old.where("product_base_id = 1").withColumn("product_base_id", F.lit(77).cast("long")))
    capture = SourceCapture(spark, scratch_dir)
    assert {r.operation_type for r in capture.capture(old, "2025-01-01 00:00:00").collect()} == {"c"}
    changes = capture.capture(new, "2025-01-02 00:00:00")
    assert sorted((r.product_base_id, r.operation_type) for r in changes.collect()) == [(2, "d"), (3, "u"), (77, "c")]
    replayed = old.join(changes, "product_base_id", "left_anti").unionByName(changes.where("operation_type <> 'd'").select(*BUSINESS_COLUMNS))
    assert replayed.exceptAll(new).isEmpty() and new.exceptAll(replayed).isEmpty()
    assert envelope_json(changes).count() == 3
    assert capture.capture(new, "2025-01-03 00:00:00").isEmpty()


def test_only_what_edited_rules_change_is_landed(spark, scratch_dir):
    rollout, products = RuleRollout(spark, scratch_dir), seed_products(spark)
    sheet = [("Hapas", 1, "brand", "EQUALS", "Hapas", "AND"), ("Skin", 1, "category", "EQUALS", "Skincare", "AND"), ("Skin", 2, "price", "GREATER_THAN", "300000", "AND")]
    assert rollout.roll_out(products, rules_df(spark, sheet)).count() == 4
    same = [("Hapas", 9, " brand ", "equals", "Hapas ", None), sheet[2], sheet[1], ("Skin", 5, *sheet[1][2:])]
    assert rollout.roll_out(products, rules_df(spark, same)).isEmpty()
    changed = [sheet[0], ("Skin", 1, "price", "LESS_THAN", "330000", "AND"), ("New", 1, "brand", "EQUALS", "Obagi", "AND")]
    found = {tuple(r) for r in rollout.roll_out(products, rules_df(spark, changed)).collect()}
    assert found == {(1, "Skin", "added"), (3, "Skin", "added"), (6, "Skin", "added"), (5, "Skin", "dropped"), (2, "New", "added"), (5, "New", "added")}
    landed = sinks.read_landing(spark, rollout.landing)
    assert landed.count() == 9 and landed.where("deal_name = 'Hapas'").count() == 2
