"""Changes of a source table, found by comparing full extracts.

A source that logs only some of its changes (an insert-only log misses updates and
deletes) still shows them all between two extracts. ``SourceCapture`` keeps the last
extract as the base of the next comparison, and a change log that
``change_publish`` can read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealvault.schemas import BUSINESS_COLUMNS, BUSINESS_FIELDS, CHANGE_LOG
from dealvault.sources import published, sinks
from dealvault.sources.tables import read_optional


def changes_between(old: DataFrame, new: DataFrame, at: str) -> DataFrame:
    """One change-log row per product that differs: ``c``, ``u`` or ``d``, with its new columns (old ones for ``d``).

    Both extracts have one row per product. Text must be equal to the letter;
    null equals null and NaN equals NaN.
    """
    key = "product_base_id"
    sides = [df.select(F.col(key).alias(f"{name}_id"), F.struct(*BUSINESS_COLUMNS).alias(name)) for name, df in (("old", old), ("new", new))]
    both = sides[0].join(sides[1], F.col("old_id") == F.col("new_id"), "full").where(~F.col("old").eqNullSafe(F.col("new")))
    operation = F.when(F.col("old").isNull(), "c").when(F.col("new").isNull(), "d").otherwise("u")
    row = both.select(F.coalesce("new", "old").alias("row"), operation.alias("operation_type"), F.lit(at).cast("timestamp").alias("change_timestamp"))
    return row.select("row.*", "operation_type", "change_timestamp")


class SourceCapture:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.base, self.log = spark, os.path.join(root, "last_extract"), os.path.join(root, "product_changes_log")

    def capture(self, extract: DataFrame, at: str) -> DataFrame:
        """Append what changed since the last extract to the log, and make this extract the next base.

        The log entry is written first, under the number of the base it leads to: a
        run that fails in between is repeated without a second entry.
        """
        schema = T.StructType(BUSINESS_FIELDS)
        old = published.read(self.spark, self.base, schema)
        number = str(published.version(self.spark, self.base) + 1)
        sinks.replace_batch(changes_between(old, extract, at), self.log, number)
        published.replace(extract.select(*BUSINESS_COLUMNS), self.base)
        return read_optional(self.spark, self.log, T.StructType([*CHANGE_LOG.fields, T.StructField("batch_id", T.StringType())])).where(F.col("batch_id") == number).drop("batch_id")
