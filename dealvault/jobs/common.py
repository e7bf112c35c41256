"""Shared inputs of the jobs: tables, rules, landing rows and the vault."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealvault.operators import rules as R
from dealvault.operators import vault as V
from dealvault.plans import backfill, feed
from dealvault.session import prepare
from dealvault.sources import sinks
from dealvault.sources.tables import read_table, spread_for_cpu

LOAD_TIME = backfill.DEFAULT_LOAD_TIME


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, name)


def rule_set(spark: SparkSession, tables_dir: str) -> R.RuleSet:
    """The checked rule set; refuses to continue when any rule row is an error."""
    return R.load_rule_set(table(spark, tables_dir, "deal_rules"))


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change topic, spread over all cores for parsing."""
    return spread_for_cpu(table(spark, tables_dir, "change_messages"), "partition", "offset")


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source table, spread over all cores for rule matching."""
    return spread_for_cpu(table(spark, tables_dir, "products"))


def backfill_all(spark: SparkSession, tables_dir: str, rules: R.RuleSet | None = None) -> DataFrame:
    """Backfill rows of every configured deal at the default load time."""
    rules = rules or rule_set(spark, tables_dir)
    return backfill.backfill_rows(products(spark, tables_dir), rules, LOAD_TIME)


def feed_all(spark: SparkSession, tables_dir: str, rules: R.RuleSet | None = None, tombstones: bool = True) -> DataFrame:
    """Landing rows of the whole change topic (tombstones optional)."""
    rules = rules or rule_set(spark, tables_dir)
    return feed.feed_rows(messages(spark, tables_dir), rules, include_tombstones=tombstones)


def landing(spark: SparkSession, tables_dir: str, materialize: bool = True, tombstones: bool = False) -> DataFrame:
    """Landing rows of a full load: backfill of every configured deal plus
    the rows of the whole feed (tombstones optional).

    Stored as a Parquet table by default, because several vault tables are
    built from it and each reads only its columns.
    """
    rules = rule_set(spark, tables_dir)
    rows = backfill_all(spark, tables_dir, rules).unionByName(feed_all(spark, tables_dir, rules, tombstones))
    return sinks.stored(rows, "landing") if materialize else rows


def satellite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product satellite rows built from empty over the full landing."""
    return V.sat_product(V.stg_product(landing(spark, tables_dir, materialize=False)))
