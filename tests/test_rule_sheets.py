"""Rule sheets kept as one CSV file per deal read as one rule table."""

import os

from dealvault.operators import rules as R
from dealvault.sources.rule_sheets import read_rule_sheets
from helpers import seed_products

HEADER = "rule_no,column_name,operator,value,logical_operator\n"


def test_sheets_folder_reads_as_rules(spark, scratch_dir):
    sheets = os.path.join(scratch_dir, "sheets")
    os.makedirs(sheets)
    with open(os.path.join(sheets, "50% off 'Hapas' #1.csv"), "w", encoding="utf-8") as fh:
        fh.write(HEADER + "1,brand,CONTAINS,Hapas,AND\n2,price,GREATER_THAN,100000,\n")
    with open(os.path.join(sheets, "007.csv"), "w", encoding="utf-8") as fh:
        fh.write(HEADER + '1,category,IN,"Makeup, Beauty",AND\n')
    raw = read_rule_sheets(spark, sheets)
    rules = R.load_rule_set(raw)
    assert rules.names == ["007", "50% off 'Hapas' #1"]
    tagged = {(r.deal_name, r.product_base_id) for r in R.fan_out(seed_products(spark), rules).collect()}
    assert tagged == {("50% off 'Hapas' #1", 1), ("50% off 'Hapas' #1", 4), ("007", 2), ("007", 6)}
