"""Rolling out edited rule sheets: only what the edits change is loaded.

The conditions of the last rollout are stored. A deal whose set of conditions
differs now is matched by both versions in one pass over the source; products
that it gains are landed, those that it loses keep their rows and links.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealvault.operators import rules as R
from dealvault.plans import backfill
from dealvault.schemas import BUSINESS_COLUMNS, RULES
from dealvault.sources import published, sinks

CHANGES = "product_base_id long, deal_name string, change string"


def _sheet(rules: R.RuleSet, deal: str) -> frozenset:
    """What a deal's conditions say, apart from their order, numbers and repeats."""
    return frozenset((c.column_name, c.operator, c.value) for c in rules.deals.get(deal, ()))


class RuleRollout:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.rules, self.landing = spark, os.path.join(root, "rolled_out_rules"), os.path.join(root, "landing")

    def roll_out(self, products: DataFrame, sheets: DataFrame, load_time: str = backfill.DEFAULT_LOAD_TIME) -> DataFrame:
        """Bring the landing table to the new sheets; returns ``product_base_id``, ``deal_name`` and ``change`` (``added``, ``dropped``).

        The sheets are checked before any data is read, and stored once their rows
        are landed, so a failed rollout is repeated in full.
        """
        new, old = R.load_rule_set(sheets), R.load_rule_set(published.read(self.spark, self.rules, RULES))
        edited = [deal for deal in {*new.deals, *old.deals} if _sheet(new, deal) != _sheet(old, deal)]
        if not edited:
            return self.spark.createDataFrame([], CHANGES)
        current = backfill.latest_source(products)
        matches = [
            R.fan_out(current, R.RuleSet({d: rules.deals[d] for d in edited if d in rules.deals})).select("product_base_id", "deal_name", F.lit(side).alias("side"))
            for rules, side in ((old, -1), (new, 1))
        ]
        sides = matches[0].unionByName(matches[1]).groupBy("product_base_id", "deal_name").agg(F.sum("side").alias("side")).where("side <> 0")
        changes = sinks.stored(sides.select("product_base_id", "deal_name", F.when(F.col("side") > 0, "added").otherwise("dropped").alias("change")), "rule-changes")
        added = changes.where("change = 'added'")
        batch = f"rollout-{published.version(self.spark, self.rules) + 1}"
        sinks.write_landing(backfill.landing_of(current.select(*BUSINESS_COLUMNS).join(added.drop("change"), "product_base_id"), load_time), self.landing, batch)
        published.replace(sheets.select(*RULES.fieldNames()), self.rules)
        return changes
