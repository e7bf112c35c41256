"""Landing, vault and history jobs over a full load of the given tables.

The full landing is the backfill of every configured deal at the default
load time plus every non-tombstone row of the change feed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealvault.functions import hashing
from dealvault.jobs.common import landing, rule_set, satellite, table
from dealvault.operators import history as H
from dealvault.operators import rules as R
from dealvault.operators import vault as V
from dealvault.operators.versions import pick_per_key
from dealvault.plans import vault_build
from dealvault.schemas import LANDING_COLUMNS, SOURCE_FEED_DELETE
from dealvault.session import fresh_dir
from dealvault.sources import published, sinks

AS_OF = "2025-04-01 00:00:00"


def _loaded_twice(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """The insert-only target after two loads of the same rows; the second appends nothing."""
    root = fresh_dir(spark, name)
    rows = sinks.stored(rows, f"{name}-rows")  # both loads and their key checks read them
    for _ in range(2):
        vault_build.load_increment(spark, rows, root, name, return_delta=False)
    return vault_build.read_target(spark, root, name, rows.schema)


def stg_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.stg_product(landing(spark, tables_dir, materialize=False))


def stg_product_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.stg_product_deals(landing(spark, tables_dir, materialize=False))


def hub_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded_twice(spark, V.hub_product(stg_product(spark, tables_dir)), "hub_product")


def hub_deal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded_twice(spark, V.hub_deal(stg_product_deals(spark, tables_dir)), "hub_deal")


def link_product_deal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded_twice(spark, V.link_product_deal(stg_product_deals(spark, tables_dir)), "link_product_deal")


def sat_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded_twice(spark, satellite(spark, tables_dir), "sat_product_current")


def sat_product_deal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded_twice(spark, V.sat_product_deal(landing(spark, tables_dir, materialize=False)), "sat_product_deal_current")


def rows_per_deal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows per deal: the acceptance count of a full load."""
    rows = landing(spark, tables_dir, materialize=False)
    return rows.groupBy("deal_name").agg(F.count(F.lit(1)).alias("n"))


def version_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.version_rank(satellite(spark, tables_dir))


def next_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.next_version(satellite(spark, tables_dir))


def sat_product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vault_build.rebuild_history(spark, satellite(spark, tables_dir), fresh_dir(spark, "history"))


def satellite_collapse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.satellite_collapse(satellite(spark, tables_dir))


def current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.current_state(satellite(spark, tables_dir))


def product_state_as_of(spark: SparkSession, tables_dir: str, at: str = AS_OF) -> DataFrame:
    return H.state_as_of(H.history(satellite(spark, tables_dir)), at)


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.price_changes(satellite(spark, tables_dir))


def apply_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History in which delete tombstones of the feed close open versions.

    Versions and tombstones come out of one pass over the topic.
    """
    rows = landing(spark, tables_dir, tombstones=True)
    gone = rows.where(F.col("record_source") == SOURCE_FEED_DELETE)
    keyed = gone.select(hashing.product_hash_key(F.col("product_base_id")).alias("product_hash_key"), "load_date")
    return H.apply_deletes(V.sat_product(V.stg_product(rows)), keyed)


def vault_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land a full load, then load the vault from empty and rebuild history.

    A second refresh over the same landing runs too and must append nothing;
    the stored history is returned.
    """
    root = fresh_dir(spark, "vault-refresh")
    landing_root = os.path.join(root, "landing")
    rows = landing(spark, tables_dir, materialize=False)
    sinks.write_landing(rows, landing_root, "full-load")
    stored = sinks.read_landing(spark, landing_root)
    vault_root = os.path.join(root, "vault")
    vault_build.refresh(spark, stored, vault_root)
    return vault_build.refresh(spark, stored, vault_root)


def table_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the stored history twice from the satellite; the rows stay the same."""
    vault_root = fresh_dir(spark, "rebuild")
    sat = sinks.stored(satellite(spark, tables_dir), "satellite")
    vault_build.rebuild_history(spark, sat, vault_root)
    return vault_build.rebuild_history(spark, sat, vault_root)


def incremental_materialize(spark: SparkSession, tables_dir: str, cut: str = AS_OF) -> DataFrame:
    """Run 1 builds the product hub from landing rows loaded before ``cut``;
    run 2 runs over the whole landing and its appended rows are returned."""
    vault_root = fresh_dir(spark, "incremental")
    rows = landing(spark, tables_dir)
    first = rows.where(F.col("load_date") < F.lit(cut).cast("timestamp"))
    vault_build.load_increment(spark, V.hub_product(V.stg_product(first)), vault_root, "hub_product")
    return vault_build.load_increment(spark, V.hub_product(V.stg_product(rows)), vault_root, "hub_product")


def vault_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the landing and of every vault table after a refresh."""
    rows = landing(spark, tables_dir)
    root = fresh_dir(spark, "row-counts")
    vault_root = os.path.join(root, "vault")
    history = vault_build.refresh(spark, rows, vault_root)
    counts = [rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit("stg_products").alias("table_name"), "n")]
    tables = {name: spark.read.parquet(vault_build.table_path(vault_root, name)) for name in vault_build.TABLE_ORDER}
    for name, t in (tables | {vault_build.HISTORY: history}).items():
        counts.append(t.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def vault_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structural laws of a vault built from a full load, as violation counts."""
    rows = landing(spark, tables_dir)
    vault_root = fresh_dir(spark, "integrity")
    hist = vault_build.refresh(spark, rows, vault_root)

    def read(name):
        return spark.read.parquet(vault_build.table_path(vault_root, name))

    def dup(df, key, label):
        return df.groupBy(key).agg(F.count(F.lit(1)).alias("c")).agg(
            F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("bigint").alias("violations")
        ).select(F.lit(label).alias("check_name"), "violations")

    def orphans(key, hub, label):
        link = read("link_product_deal")
        missing = link.join(read(hub).select(key), key, "left_anti")
        return missing.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(label).alias("check_name"), "violations")

    cur = hist.groupBy("product_hash_key").agg(F.sum("is_current").alias("c"))
    current_bad = cur.where(F.col("c") != 1).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("history_current").alias("check_name"), "violations"
    )
    seq = H.sequence(hist, ["load_date"])
    nxt = F.col("_next.load_date")
    gaps = seq.where(nxt.isNotNull() & (F.col("load_end_date") != nxt))
    gap_bad = gaps.agg(F.count(F.lit(1)).alias("violations")).select(F.lit("history_gap").alias("check_name"), "violations")
    checks = [
        dup(read("hub_product"), "product_hash_key", "hub_product_key_dup"),
        dup(read("hub_deal"), "deal_hash_key", "hub_deal_key_dup"),
        dup(read("link_product_deal"), "product_deal_hash_key", "link_key_dup"),
        orphans("product_hash_key", "hub_product", "link_product_orphan"),
        orphans("deal_hash_key", "hub_deal", "link_deal_orphan"),
        current_bad,
        gap_bad,
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def latest_pair_measures(rows: DataFrame) -> DataFrame:
    """Per product-deal pair and month, the link-satellite row with the
    greatest load date (ties: greatest digest), with the pair's business keys."""
    sat = V.sat_product_deal(rows)
    latest = pick_per_key(sat, ["product_deal_hash_key", "month"], ["load_date", "revenue_hash_diff"])
    pairs = V.stg_product_deals(rows).select("product_deal_hash_key", "product_base_id", "deal_name").dropDuplicates(
        ["product_deal_hash_key"]
    )
    return latest.join(pairs, "product_deal_hash_key", "inner")


def deal_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deal and month: linked products and their revenue and quantity totals.

    The mart is written as a table and read back.
    """
    rows = landing(spark, tables_dir)
    mart = latest_pair_measures(rows).groupBy("deal_name", "month").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )
    return published.replace(mart, os.path.join(fresh_dir(spark, "mart"), "deal_mart"))


def top_products_per_deal(spark: SparkSession, tables_dir: str, top: int = 5, salt: int = 64) -> DataFrame:
    """The ``top`` products by revenue in each deal (ties: smaller id).

    A deal can hold a large share of all products, so the ranking runs in
    two steps: the top rows of each (deal, salt) slice, then the top of
    those few per deal.
    """
    rows = landing(spark, tables_dir)
    revenue = latest_pair_measures(rows).groupBy("deal_name", "product_base_id").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )
    order = [F.col("revenue").desc(), F.col("product_base_id").asc()]
    sliced = revenue.withColumn("_slice", F.pmod(F.xxhash64("product_base_id"), F.lit(salt)))
    first = sliced.withColumn("_r", F.row_number().over(Window.partitionBy("deal_name", "_slice").orderBy(*order)))
    few = first.where(F.col("_r") <= top).drop("_r", "_slice")
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("deal_name").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("deal_name", F.col("rank").cast("int"), "product_base_id", "revenue")


def distinct_products_per_deal_approx(spark: SparkSession, tables_dir: str, lg_entries: int = 14) -> DataFrame:
    """Estimated distinct products landed per deal.

    One theta sketch for each deal: mergeable, exact up to its 2**lg_entries
    entries, and within about 1% beyond.
    """
    rows = landing(spark, tables_dir, materialize=False)
    sketch = F.theta_sketch_agg("product_base_id", lg_entries)
    return rows.groupBy("deal_name").agg(F.theta_sketch_estimate(sketch).cast("double").alias("n_products_est"))


def deal_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked product-deal pairs whose product's latest state no longer matches the deal."""
    rules = rule_set(spark, tables_dir)
    rows = landing(spark, tables_dir)
    order = ["load_date", "product_hash_diff"] + [c for c in LANDING_COLUMNS if c not in ("load_date", "product_hash_diff")]
    latest = pick_per_key(rows, ["product_base_id"], order)
    tagged = R.tag_deals(latest.select("product_base_id", *[c for c in LANDING_COLUMNS[:13] if c != "product_base_id"]), rules)
    pairs = V.stg_product_deals(rows).where(F.col("deal_name").isNotNull()).select("product_base_id", "deal_name").distinct()
    joined = pairs.join(tagged.select("product_base_id", "deals"), "product_base_id", "inner")
    return joined.where(~F.array_contains("deals", F.col("deal_name"))).select("product_base_id", "deal_name")


def deal_entries_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that entered each deal, per month of the pair's first landing row: how fast each segment grows."""
    rows = landing(spark, tables_dir, materialize=False).where(F.col("deal_name").isNotNull())
    first = rows.groupBy("product_base_id", "deal_name").agg(F.min("load_date").alias("entered"))
    month = F.date_format("entered", "yyyy-MM")
    return first.groupBy("deal_name", month.alias("month")).agg(F.count(F.lit(1)).alias("n_new_products"))
