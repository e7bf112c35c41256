"""Change-feed handling of odd messages. All messages here are made up for the test."""

import os

from dealvault.operators import cdc
from dealvault.operators import rules as R
from dealvault.plans import feed
from helpers import image, message, messages_df, rules_df

HAPAS = [("Hapas", 1, "brand", "CONTAINS", "Hapas", "AND"), ("Skin", 1, "category", "EQUALS", "Skincare", "AND")]


def outcomes_of(spark, rows):
    df = cdc.classify(messages_df(spark, rows))
    return {(r.partition, r.offset): r.outcome for r in df.select("partition", "offset", "outcome").collect()}


def test_outcomes_of_odd_messages(spark):
    no_op = image(pid=2)
    rows = [
        message(0, {"after": no_op, "before": None}),
        message(1, None),
        message(2, {"op": "x", "before": None, "after": image()}),
        message(3, {"op": "u", "before": None, "after": {}}),
        message(4, '{"op": "u", "after": {"product_base_id": 1'),
        message(5, {"op": "u", "before": None, "after": image(category=None)}),
        message(6, {"op": "u", "before": None, "after": image(price="abc")}),
        message(7, {"op": "d", "before": {"product_base_id": 0}, "after": None}),
        message(8, {"op": "u", "before": None, "after": image(pid="12ab")}),
        message(9, "[1, 2]"),
    ]
    got = outcomes_of(spark, rows)
    assert got == {
        (0, 0): "valid", (0, 1): "null_value", (0, 2): "unknown_op", (0, 3): "empty_image",
        (0, 4): "bad_json", (0, 5): "missing_category", (0, 6): "bad_price", (0, 7): "tombstone",
        (0, 8): "bad_product_base_id", (0, 9): "bad_json",
    }
    decoded = cdc.classify(messages_df(spark, rows[:1])).select("op").collect()
    assert decoded[0].op == "c"


def test_price_forms_give_one_digest(spark):
    rows = [message(i, {"op": "u", "before": None, "after": image(price=p)}) for i, p in
            enumerate([250000, 250000.0, "250000.00", "250000"])]
    recs = cdc.change_records(cdc.classify(messages_df(spark, rows))).collect()
    assert len({r.product_hash_diff for r in recs}) == 1
    assert {str(r.price) for r in recs} == {"250000.00"}


def test_unicode_escapes_decode_alike(spark):
    raw = '{"op": "u", "before": null, "after": {"product_base_id": 1, "product_name": "S\\u1eefa", "category": "c", "price": 1, "revenue": 1, "month": "m"}}'
    utf8 = '{"op": "u", "before": null, "after": {"product_base_id": 1, "product_name": "Sữa", "category": "c", "price": 1, "revenue": 1, "month": "m"}}'
    recs = cdc.change_records(cdc.classify(messages_df(spark, [message(0, raw), message(1, utf8)]))).collect()
    assert {r.product_name for r in recs} == {"Sữa"}


def test_replays_land_once_per_deal(spark):
    img = image()
    rows = [message(0, {"op": "u", "before": None, "after": img}),
            message(5, {"op": "u", "before": None, "after": img}, partition=1),
            message(1, {"op": "d", "before": {"product_base_id": 0}, "after": None})]
    rules = R.load_rule_set(rules_df(spark, HAPAS))
    landed = feed.feed_rows(messages_df(spark, rows), rules).collect()
    versions = sorted(r.deal_name for r in landed if r.operation_type != "d")
    assert versions == ["Hapas", "Skin"]
    tombs = [r for r in landed if r.operation_type == "d"]
    assert len(tombs) == 1 and tombs[0].product_base_id == 0 and tombs[0].record_source == "cdc_kafka_delete"


def test_missing_change_time_falls_back_to_message_time(spark):
    rows = [message(0, {"op": "u", "before": None, "after": image(when=None)}, at="2025-03-01 12:00:00")]
    rec = cdc.change_records(cdc.classify(messages_df(spark, rows))).collect()[0]
    assert rec.change_timestamp == rec.timestamp == rec.load_date
