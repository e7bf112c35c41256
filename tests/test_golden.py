"""The seed products and rule sheets give the documented deal memberships and keys."""

from pyspark.sql import functions as F

from dealvault.operators import history as H
from dealvault.operators import rules as R
from dealvault.operators import vault as V
from dealvault.plans import backfill
from helpers import rules_df, seed_products

EXPECTED = {
    # id: (product_hash_diff, product_hash_key, deal_hash_key, product_deal_hash_key)
    1: (88156684361042596, 886263699231969848, 442692945610241839, 550250936056964932),
    2: (410920480257420179, 901255563090117366, 547284657443991297, 663299549556344346),
    3: (90571362622970531, 1066434503623691823, 54746873659815917, 251966529207805677),
    4: (609189830086074480, 758855882668719729, 442692945610241839, 698906105933282097),
}


def test_backfill_memberships_and_keys(spark):
    rules = R.load_rule_set(rules_df(spark))
    rows = backfill.backfill_rows(seed_products(spark), rules).collect()
    assert sorted((r.deal_name, r.product_base_id) for r in rows) == [
        ("Hapas", 1), ("Hapas", 4), ("Loreal", 3), ("Obagi", 2)
    ]
    for r in rows:
        assert (r.product_hash_diff, r.product_hash_key, r.deal_hash_key, r.product_deal_hash_key) == EXPECTED[r.product_base_id]
        assert r.record_source == "initial_load" and r.operation_type is None


def test_or_logic_widens_obagi(spark):
    rules = R.load_rule_set(rules_df(spark))
    tagged = R.fan_out(seed_products(spark), rules, or_logic=True).where(F.col("deal_name") == "Obagi")
    assert sorted(r.product_base_id for r in tagged.collect()) == [2, 5]


def test_vault_counts_and_history(spark):
    rules = R.load_rule_set(rules_df(spark))
    landing = backfill.backfill_rows(seed_products(spark), rules)
    stg, stg_deals = V.stg_product(landing), V.stg_product_deals(landing)
    assert V.hub_deal(stg_deals).count() == 3
    assert V.hub_product(stg).count() == 4
    assert V.link_product_deal(stg_deals).count() == 4
    assert V.sat_product(stg).count() == 4
    assert V.sat_product_deal(landing).count() == 4
    hist = H.history(V.sat_product(stg)).collect()
    assert len(hist) == 4 and all(r.is_current == 1 for r in hist)


def test_casefold_and_exact_modes(spark):
    rules = R.load_rule_set(
        rules_df(spark, [("Lower", 1, "category", "EQUALS", "skincare", "AND"),
                         ("Sua", 1, "product_name", "CONTAINS", "SỮA", "AND")])
    )
    products = seed_products(spark)
    exact = {(r.deal_name, r.product_base_id) for r in R.fan_out(products, rules).collect()}
    folded = {(r.deal_name, r.product_base_id) for r in R.fan_out(products, rules, R.CASEFOLD).collect()}
    assert exact == set()
    assert folded == {("Lower", 1), ("Lower", 3), ("Lower", 4), ("Lower", 5), ("Sua", 3)}


def test_strict_greater_than_and_null_brand(spark):
    from helpers import product_row
    from dealvault import schemas

    rows = [product_row(999, "Kem Hapas", "Skincare", "Hapas", 4.0, "1.00", "100000.00", 1),
            product_row(7, "No brand", "Skincare", None, 4.0, "1.00", "1.00", 1)]
    products = spark.createDataFrame(rows, schemas.PRODUCTS)
    rules = R.load_rule_set(rules_df(spark, [
        ("Hapas", 1, "brand", "CONTAINS", "Hapas", "AND"), ("Hapas", 2, "price", "GREATER_THAN", "100000", "AND"),
        ("Non", 1, "brand", "CONTAINS", "non", "AND"),
    ]))
    assert R.fan_out(products, rules).count() == 0


def test_rule_values_are_literals(spark):
    from helpers import product_row
    from dealvault import schemas

    rows = [product_row(1, "50% off 'x'", "A", "B", 4.0, "1.00", "1.00", 1),
            product_row(2, "500 off x", "A", "B", 4.0, "1.00", "1.00", 1)]
    products = spark.createDataFrame(rows, schemas.PRODUCTS)
    rules = R.load_rule_set(rules_df(spark, [("P", 1, "product_name", "CONTAINS", "0% off '", "AND")]))
    assert [r.product_base_id for r in R.fan_out(products, rules).collect()] == [1]


def test_one_product_in_two_deals(spark):
    rules = R.load_rule_set(rules_df(spark, [
        ("Hapas", 1, "brand", "CONTAINS", "Hapas", "AND"),
        ("Spf", 1, "product_name", "CONTAINS", "spf50", "AND"),
    ]))
    products = seed_products(spark).where(F.col("product_base_id") == 1)
    landing = backfill.backfill_rows(products, rules)
    stg, stg_deals = V.stg_product(landing), V.stg_product_deals(landing)
    assert landing.count() == 2
    assert V.link_product_deal(stg_deals).count() == 2
    assert V.hub_product(stg).count() == 1
    assert V.sat_product(stg).count() == 1


def test_price_change_adds_a_version_not_keys(spark):
    from helpers import product_row
    from dealvault import schemas

    rules = R.load_rule_set(rules_df(spark))
    first = backfill.backfill_rows(seed_products(spark), rules)
    changed = spark.createDataFrame(
        [product_row(1, "Kem chống nắng Hapas SPF50", "Skincare", "Hapas", 4.5, "15000000.00", "300000.00", 60)],
        schemas.PRODUCTS,
    )
    later = backfill.backfill_rows(changed, rules, "2025-02-01 00:00:00")
    landing = first.unionByName(later)
    stg, stg_deals = V.stg_product(landing), V.stg_product_deals(landing)
    assert V.hub_product(stg).count() == 4 and V.link_product_deal(stg_deals).count() == 4
    hist = H.history(V.sat_product(stg)).where(F.col("product_hash_key") == EXPECTED[1][1]).orderBy("load_date").collect()
    assert len(hist) == 2
    assert hist[0].load_end_date == hist[1].load_date and hist[0].is_current == 0 and hist[1].is_current == 1
