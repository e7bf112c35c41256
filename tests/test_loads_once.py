"""The first load of a table."""

import os

from pyspark.sql import functions as F

from dealvault.operators import vault as V
from dealvault.plans import vault_build


def test_first_load_is_not_compared_with_a_missing_table(spark, scratch_dir, monkeypatch):
    rows = spark.range(3).select(F.col("id").alias("deal_hash_key"))
    compared, new_rows = [], V.new_rows

    def noted(*args):
        compared.append(1)
        return new_rows(*args)

    monkeypatch.setattr(V, "new_rows", noted)
    vault_build.load_increment(spark, rows, scratch_dir, "hub_deal", return_delta=False)
    assert not compared
    vault_build.load_increment(spark, rows.union(spark.range(7, 8)), scratch_dir, "hub_deal", return_delta=False)
    assert compared
    stored = spark.read.parquet(os.path.join(scratch_dir, "hub_deal"))
    assert sorted(r.deal_hash_key for r in stored.collect()) == [0, 1, 2, 7]
