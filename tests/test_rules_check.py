"""Rule sheets are normalised, and any error row refuses the whole set."""

import pytest

from dealvault.operators import rules as R
from helpers import rules_df


def test_normalise_trims_and_defaults(spark):
    raw = rules_df(spark, [
        ("D", 1, " brand ", " contains ", " Velora ", None),
        ("D", 2, "price", "between", "1 , 5", " or "),
        ("D", 3, None, "EQUALS", "x", "AND"),
        ("E", 1, "brand", None, "x", "AND"),
    ])
    rows = sorted(tuple(r) for r in R.normalise_rules(raw).collect())
    assert rows == [("D", 1, "brand", "CONTAINS", "Velora", "AND"), ("D", 2, "price", "BETWEEN", "1 , 5", "OR")]
    assert R.load_rule_set(raw).names == ["D"]


@pytest.mark.parametrize(
    "row,reason",
    [
        (("D", 1, "colour", "EQUALS", "x", "AND"), "unknown_column"),
        (("D", 1, "brand", "LIKE", "x", "AND"), "unknown_operator"),
        (("D", 1, "price", "BETWEEN", "5", "AND"), "bad_value"),
        (("D", 1, "price", "GREATER_THAN", "abc", "AND"), "bad_value"),
        (("D", 1, "quantity", "EQUALS", "x", "AND"), "bad_value"),
        (("D", 1, "category", "IN", " , ", "AND"), "bad_value"),
        (("D", 1, "brand", "EQUALS", None, "AND"), "bad_value"),
    ],
)
def test_errors_refuse_the_set(spark, row, reason):
    raw = rules_df(spark, [row])
    assert [r.reason for r in R.check_rules(raw).collect()] == [reason]
    with pytest.raises(R.RuleSetError):
        R.load_rule_set(raw)
