"""Rule sheets kept as files, one per deal.

Analysts keep one sheet per deal. Exported as CSV with a header row
(``rule_no, column_name, operator, value, logical_operator``), a folder of
sheets reads as one rule table: the deal name is the file name without its
extension (Spark reports file names URL-encoded, so they are decoded and any
deal name round-trips) and ``rule_no`` keeps the sheet's row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHEET = T.StructType(
    [
        T.StructField("rule_no", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("operator", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("logical_operator", T.StringType()),
    ]
)


def read_rule_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """All ``*.csv`` sheets of ``folder`` as a rule table (the ``deal_rules`` layout)."""
    raw = (
        spark.read.schema(SHEET)
        .option("header", "true")
        .option("pathGlobFilter", "*.csv")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(folder)
    )
    file_name = F.col("_metadata.file_name")
    deal = F.url_decode(F.regexp_replace(file_name, r"\.csv$", ""))
    return raw.select(
        deal.alias("deal_name"), "rule_no", "column_name", "operator", "value", "logical_operator"
    )
