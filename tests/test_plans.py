"""Plan shape: built-in expressions only, one source scan, no join in history."""

from dealvault.operators import history as H
from dealvault.operators import rules as R
from dealvault.plans import backfill
from helpers import rules_df, seed_products


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_backfill_has_no_python_and_one_scan(spark):
    rules = R.load_rule_set(rules_df(spark))
    plan = plan_text(backfill.backfill_rows(seed_products(spark), rules))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Scan ExistingRDD") + plan.count("Scan parquet") <= 1


def test_latest_version_is_an_aggregate(spark):
    plan = plan_text(backfill.latest_source(seed_products(spark)))
    assert "Aggregate" in plan and "Window" not in plan


def test_current_state_needs_no_window(spark):
    from dealvault.operators import vault as V

    rules = R.load_rule_set(rules_df(spark))
    sat = V.sat_product(V.stg_product(backfill.backfill_rows(seed_products(spark), rules)))
    assert "Window" not in plan_text(H.current_state(sat))
