"""Rule sheets: normalisation, checks, per-condition and per-deal counts, tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealvault.jobs.common import products, rule_set, table
from dealvault.operators import rules as R
from dealvault.plans import backfill


def rule_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised rule rows (the set is refused first if any row is an error)."""
    raw = table(spark, tables_dir, "deal_rules")
    R.load_rule_set(raw)
    return R.normalise_rules(raw)


def rule_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule rows that are skipped or would refuse the set, with the reason."""
    return R.check_rules(table(spark, tables_dir, "deal_rules"))


def _zero_filled(spark: SparkSession, hits: DataFrame, labels: list[tuple], schema: str, count_name: str) -> DataFrame:
    """Counts per label, with 0 for labels no row hit.

    ``hits`` has one row per (source row, label) hit; the counts aggregate
    partially map-side, and the label list is configuration-sized.
    """
    keys = [f.split()[0] for f in schema.split(",")]
    all_labels = spark.createDataFrame(labels, schema)
    counts = hits.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    return all_labels.join(counts, keys, "left").select(*keys, F.coalesce(count_name, F.lit(0)).cast("bigint").alias(count_name))


def operator_counts(spark: SparkSession, tables_dir: str, operator: str) -> DataFrame:
    """Source rows (repeats counted) satisfying each rule row with ``operator``."""
    rules = rule_set(spark, tables_dir)
    conds = [c for d in rules.names for c in rules.deals[d] if c.operator == operator]
    hits = products(spark, tables_dir).select(F.explode(R.condition_hits(rules, conds)).alias("h")).select("h.*")
    labels = [(c.deal_name, c.rule_no) for c in conds]
    return _zero_filled(spark, hits, labels, "deal_name string, rule_no int", "n_rows")


def rule_equals(spark, tables_dir):
    return operator_counts(spark, tables_dir, "EQUALS")


def rule_contains(spark, tables_dir):
    return operator_counts(spark, tables_dir, "CONTAINS")


def rule_starts_with(spark, tables_dir):
    return operator_counts(spark, tables_dir, "STARTS_WITH")


def rule_ends_with(spark, tables_dir):
    return operator_counts(spark, tables_dir, "ENDS_WITH")


def rule_greater_than(spark, tables_dir):
    return operator_counts(spark, tables_dir, "GREATER_THAN")


def rule_less_than(spark, tables_dir):
    return operator_counts(spark, tables_dir, "LESS_THAN")


def rule_between(spark, tables_dir):
    return operator_counts(spark, tables_dir, "BETWEEN")


def rule_in(spark, tables_dir):
    return operator_counts(spark, tables_dir, "IN")


def deal_counts(spark: SparkSession, tables_dir: str, mode: str = R.EXACT, or_logic: bool = False) -> DataFrame:
    """Source rows (all versions, repeats counted) matching each configured deal."""
    rules = rule_set(spark, tables_dir)
    hits = R.fan_out(products(spark, tables_dir), rules, mode, or_logic).select("deal_name")
    return _zero_filled(spark, hits, [(d,) for d in rules.names], "deal_name string", "n_rows")


def rule_set_filter(spark, tables_dir):
    return deal_counts(spark, tables_dir)


def rule_or_logic(spark, tables_dir):
    return deal_counts(spark, tables_dir, or_logic=True)


def rule_casefold_match(spark, tables_dir):
    return deal_counts(spark, tables_dir, mode=R.CASEFOLD)


def current_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill.latest_source(products(spark, tables_dir))


def deal_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every deal each current product matches (sorted by code point; empty if none)."""
    return tagged(current_products(spark, tables_dir), rule_set(spark, tables_dir))


def tagged(current: DataFrame, rules: R.RuleSet) -> DataFrame:
    """(``product_base_id``, ``deals``) of rows with one product each."""
    if len(rules.deals) < R.INDEX_FROM:
        return R.tag_deals(current, rules).select("product_base_id", "deals")
    found = R.fan_out(current, rules).select("product_base_id", "deal_name")
    none = current.select("product_base_id", F.lit(None).cast("string").alias("deal_name"))
    return found.unionByName(none).groupBy("product_base_id").agg(F.array_sort(F.collect_set("deal_name")).alias("deals"))


def deal_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per current product and matching deal."""
    rules = rule_set(spark, tables_dir)
    return R.fan_out(current_products(spark, tables_dir), rules).select("product_base_id", "deal_name")


def deal_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current products shared by each pair of deals.

    A product emits the pairs of its own sorted deal list, bounded by the
    number of configured deals; pair counts aggregate partially map-side.
    """
    tagged = deal_tagging(spark, tables_dir)
    pairs = F.flatten(
        F.transform(
            F.col("deals"),
            lambda x, i: F.transform(F.slice(F.col("deals"), i + 2, F.size("deals")), lambda y: F.struct(x.alias("deal_a"), y.alias("deal_b"))),
        )
    )
    return (
        tagged.where(F.size("deals") > 1)
        .select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.deal_a").alias("deal_a"), F.col("p.deal_b").alias("deal_b"))
        .agg(F.count(F.lit(1)).alias("n_products"))
    )


def rule_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule row: current products that fail only this condition of its deal."""
    rules = rule_set(spark, tables_dir)
    blocked, labels = [], []
    for d in rules.names:
        conds = rules.deals[d]
        held = [R.holds(c) for c in conds]
        for i, c in enumerate(conds):
            pred = ~held[i]
            for j, h in enumerate(held):
                if j != i:
                    pred = pred & h
            blocked.append(F.when(pred, F.struct(F.lit(d).alias("deal_name"), F.lit(c.rule_no).alias("rule_no"))))
            labels.append((d, c.rule_no))
    misses = F.array_compact(F.array(*blocked)) if blocked else F.array().cast("array<struct<deal_name:string,rule_no:int>>")
    hits = current_products(spark, tables_dir).select(F.explode(misses).alias("h")).select("h.*")
    return _zero_filled(spark, hits, labels, "deal_name string, rule_no int", "n_blocked")


def source_extract(spark: SparkSession, tables_dir: str, deal: str = "Velora Skincare") -> DataFrame:
    """Business columns of every source row (all versions) matching one deal."""
    rules = rule_set(spark, tables_dir).only([deal])
    from dealvault.schemas import BUSINESS_COLUMNS

    return products(spark, tables_dir).where(R.any_deal(rules)).select(*BUSINESS_COLUMNS)


def source_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_products(spark, tables_dir)
