"""Work that is done once: parsing a message, matching deals, building a load's rows, storing a batch."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dealvault.jobs import vault_jobs, warehouse_jobs
from dealvault.operators import cdc
from dealvault.operators import rules as R
from dealvault.schemas import MESSAGES, RULES
from dealvault.sources import sinks


def test_message_is_parsed_once(spark):
    plan = cdc.decode(spark.createDataFrame([], MESSAGES))._jdf.queryExecution().analyzed().toString()
    assert plan.count("parse_json(") == 2  # the message, and the check of text with a closing bracket


def test_image_is_read_in_one_lookup(spark):
    # Messages made up for the test.
    values = ['{"after": {"brand": "x"}}', '{"after": {}}', '{"op": "d", "before": {"product_base_id": null}}', '{"after": [1]}', '{"after": {"other": 1}}']
    made = spark.createDataFrame([(None, v, 0, i, datetime(2025, 1, 1)) for i, v in enumerate(values)], MESSAGES)
    decoded = cdc.decode(made)
    assert [(r.has_before, r.has_after) for r in decoded.orderBy("offset").collect()] == [
        (False, True), (False, False), (True, False), (False, False), (False, True)
    ]
    routed = cdc.route(cdc.decode(spark.createDataFrame([], MESSAGES)))._jdf.queryExecution().analyzed().toString()
    assert routed.count("variant_get(") == 4  # what follows the value, all parts, and each side again if it has no id


def test_deals_are_matched_once_and_compiled(spark):
    rules = R.RuleSet({"deal-one": (R.Condition("deal-one", 1, "brand", "CONTAINS", "x", "AND"),)})
    plan = R.fan_out(spark.range(3).select(F.col("id").cast("string").alias("brand")), rules)._jdf.queryExecution().analyzed()
    optimized = spark._jsparkSession.sessionState().optimizer().execute(plan).toString()
    assert "lambda" not in plan.toString()
    assert optimized.count("deal-one") == 1


def test_contains_folds_ascii_letters_only(spark):
    texts = ["Caf\u00c9 A\\Eb", "caf\u00e9 a\\eB", "\u212a", "a.c", "abc", None]
    rows = spark.createDataFrame([(t,) for t in texts], "brand string")

    def hits(value):
        cond = R.Condition("d", 1, "brand", "CONTAINS", value, "AND")
        return [r.hit for r in rows.select(R.condition(cond).alias("hit")).collect()]

    assert hits("CAF\u00c9") == [True, False, False, False, False, None]
    assert hits("A\\EB") == [True, True, False, False, False, None]
    assert hits("k") == [False, False, False, False, False, None]
    assert hits("A.C") == [False, False, False, True, False, None]


def test_both_loads_take_the_same_rows(spark):
    key = (F.rand() * 1e15).cast("long").alias("product_hash_key")
    rows = spark.range(50).select(key, F.col("id").alias("product_business_key"))
    assert vault_jobs._loaded_twice(spark, rows, "hub_product").count() == 50


def test_rows_stored_for_now_go_again(spark):
    with pytest.raises(ValueError), sinks.stored_for_now(spark.range(3), "some-rows") as rows:
        folder = os.path.dirname(rows.inputFiles()[0].removeprefix("file://"))
        assert rows.count() == 3
        raise ValueError
    assert not os.path.exists(folder)


@pytest.mark.parametrize("job", [warehouse_jobs.deal_membership_changes, warehouse_jobs.membership_audit])
def test_deals_are_matched_before_neighbours_are_looked_up(spark, small_tables, job):
    read = job(spark, small_tables).inputFiles()
    assert read and not [path for path in read if path.startswith(f"file://{small_tables}/")]
