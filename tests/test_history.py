"""History laws: one current row, no gaps, ties ordered, deletes close versions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dealvault import schemas
from dealvault.operators import history as H
from helpers import ts

SAT = schemas.SAT_PRODUCT_COLUMNS
SCHEMA = (
    "product_hash_key bigint, product_hash_diff bigint, product_name string, product_description string, "
    "category string, brand string, product_rating float, product_image string, shop_name string, "
    "shop_link string, price decimal(18,2), load_date timestamp, record_source string"
)


def sat_row(key, diff, when, price="1.00", name="n"):
    return (key, diff, name, "d", "c", None, None, None, "s", None, Decimal(price), ts(when), "cdc_kafka")


def make(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_ties_and_single_current(spark):
    rows = [sat_row(1, 20, "2025-01-01 00:00:00"), sat_row(1, 10, "2025-01-01 00:00:00"),
            sat_row(1, 30, "2025-01-03 00:00:00", price="2.00"), sat_row(2, 5, "2025-01-02 00:00:00")]
    hist = H.history(make(spark, rows)).orderBy("product_hash_key", "load_date", "product_hash_diff").collect()
    assert [(r.product_hash_key, r.product_hash_diff, r.is_current) for r in hist] == [
        (1, 10, 0), (1, 20, 0), (1, 30, 1), (2, 5, 1)]
    assert hist[0].load_end_date == hist[0].load_date  # a tie ends where its successor starts
    assert hist[3].load_end_date == dt.datetime(9999, 12, 31, 23, 59, 59)
    ranks = {(r.product_hash_diff): (r.rn, r.rn_desc) for r in H.version_rank(make(spark, rows)).collect()}
    assert ranks == {10: (1, 3), 20: (2, 2), 30: (3, 1), 5: (1, 1)}


def test_bucketed_neighbours_cross_bucket_edges(spark):
    rows = [sat_row(1, i, f"2025-01-{i + 1:02d} 00:00:00", price=f"{i % 2}.00") for i in range(10)]
    small = H.next_version(make(spark, rows), bucket_seconds=2 * 86400).collect()
    whole = H.next_version(make(spark, rows), bucket_seconds=10**9).collect()
    assert sorted(map(tuple, small)) == sorted(map(tuple, whole))
    assert H.price_changes(make(spark, rows), bucket_seconds=86400).count() == 9


def test_apply_deletes_closes_open_version(spark):
    rows = [sat_row(1, 1, "2025-01-01 00:00:00"), sat_row(1, 2, "2025-01-05 00:00:00"), sat_row(2, 3, "2025-01-01 00:00:00")]
    tomb = spark.createDataFrame([(1, ts("2025-01-05 00:00:00"))], "product_hash_key bigint, load_date timestamp")
    out = {r.product_hash_diff: r for r in H.apply_deletes(make(spark, rows), tomb).collect()}
    assert out[2].is_current == 0 and out[2].load_end_date == out[2].load_date
    assert out[3].is_current == 1


def test_current_state_and_collapse(spark):
    rows = [sat_row(1, 1, "2025-01-01 00:00:00"), sat_row(1, 2, "2025-01-02 00:00:00"), sat_row(1, 1, "2025-01-03 00:00:00")]
    cur = H.current_state(make(spark, rows)).collect()
    assert [(r.product_hash_diff, r.load_date) for r in cur] == [(1, ts("2025-01-03 00:00:00").replace(tzinfo=None))]
    collapsed = H.satellite_collapse(make(spark, rows)).orderBy("product_hash_diff").collect()
    assert [(r.product_hash_diff, r.load_date.day) for r in collapsed] == [(1, 3), (2, 2)]


def test_versions_are_shuffled_once(spark, scratch_dir):
    columns = [F.lit(None).cast(schemas.LANDING[c].dataType).alias(c) for c in SAT if c not in (H.KEY, "load_date")]
    time = F.timestamp_seconds(F.col("id") * 40_000).alias("load_date")
    spark.range(60).select((F.col("id") % 7).alias(H.KEY), time, *columns).write.parquet(f"{scratch_dir}/versions")
    history = H.history(spark.read.parquet(f"{scratch_dir}/versions").select(*SAT))
    history.write.format("noop").mode("overwrite").save()
    assert len(history.collect()) == 60
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan


def test_neighbours_without_a_value_are_told_from_none(spark):
    # In one day and over two days: a price that is missing differs from a version that is.
    times = ["2025-01-01 01:00:00", "2025-01-01 02:00:00", "2025-01-03 00:00:00"]
    made = spark.createDataFrame([(1, ts(t), p) for t, p in zip(times, [None, 5, None])], f"{H.KEY} long, load_date timestamp, price int")
    rows = H.sequence(made, ["price"], ["load_date"]).orderBy("load_date").collect()
    assert [(r.rn, r.n_versions, r._prev and tuple(r._prev), r._next and tuple(r._next)) for r in rows] == [
        (1, 3, None, (5,)), (2, 3, (None,), (None,)), (3, 3, (5,), None)
    ]
