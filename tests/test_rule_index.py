"""Deals looked up by their conditions match as their compiled predicates do. All rules are made up for the test."""

import random

from dealvault.jobs import rule_jobs
from dealvault.operators import rules as R
from dealvault.sources.tables import read_table
from helpers import rules_df


def test_index_equals_compiled_predicates(spark, small_tables, monkeypatch):
    products = read_table(spark, small_tables, "products")
    rng, sample = random.Random(9), products.where("brand is not null").limit(200).collect()
    rows = []
    for deal in range(120):
        for number in range(rng.randrange(1, 4)):
            p, q = rng.choice(sample), rng.choice(sample)
            column, operator, value = rng.choice([
                ("category", "EQUALS", p.category), ("brand", "IN", f"{p.brand}, {q.brand},,"), ("brand", "EQUALS", p.brand.lower()),
                ("product_name", "CONTAINS", p.product_name[2:5]), ("product_name", "STARTS_WITH", p.product_name[:2]), ("shop_name", "ENDS_WITH", p.shop_name[-2:]),
                ("price", "GREATER_THAN", str(p.price)), ("quantity", "LESS_THAN", str(p.quantity)), ("revenue", "BETWEEN", f"{min(p.revenue, q.revenue)},{max(p.revenue, q.revenue)}"),
                ("product_rating", "GREATER_THAN", "4.5"), ("product_rating", "IN", "4.5, 4"), ("product_base_id", "EQUALS", str(p.product_base_id)),
                ("price", "GREATER_THAN", "0.00000000000000000000001"), ("month", "GREATER_THAN", "3"), ("price", "LESS_THAN", "1000000"),
            ])
            if value.strip():
                rows.append((f"deal {deal}", number, column, operator, value, "AND"))
    rules = R.load_rule_set(rules_df(spark, rows))
    for mode in (R.EXACT, R.CASEFOLD):
        found = [R.fan_out(products, rules, mode, indexed=way).groupBy("product_base_id", "updated_at", "deal_name").count().collect() for way in (True, False)]
        assert sorted(map(tuple, found[0])) == sorted(map(tuple, found[1])) and len(found[0]) > 100
    current = rule_jobs.current_products(spark, small_tables)
    compiled = sorted(map(repr, rule_jobs.tagged(current, rules).collect()))
    monkeypatch.setattr(R, "INDEX_FROM", 1)
    assert sorted(map(repr, rule_jobs.tagged(current, rules).collect())) == compiled
