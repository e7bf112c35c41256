"""A current copy of the source table, from a snapshot read in parts and the change feed.

Every state of a product has a time, and the latest one counts, so it does not
matter in which order snapshot parts and changes arrive, and the source need not
stand still: a snapshot row that is older than a change already applied is left
out. All states are kept in a log; the copy itself lies in buckets of products, of which
a batch replaces those it touches. Readers see whole versions only.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealvault.functions import hashing
from dealvault.operators import cdc
from dealvault.operators.membership import STATE_ORDER
from dealvault.operators.versions import pick_per_key
from dealvault.plans.backfill import latest_source
from dealvault.schemas import BUSINESS_COLUMNS, BUSINESS_FIELDS
from dealvault.session import checkpoint_root
from dealvault.sources import merged, published, sinks
from dealvault.sources.tables import read_optional
from dealvault.streaming.topic import run_available

STATE = T.StructType([*BUSINESS_FIELDS, T.StructField("updated_at", T.TimestampType()), T.StructField("product_hash_diff", T.LongType()), T.StructField("is_delete", T.IntegerType())])
# Changes without a time of their own take that of their message, so a replay of one must be known again.
IMAGE = [*sinks.POSITION, T.StructField("image", T.StringType())]
LOG = T.StructType([*STATE.fields, *IMAGE, T.StructField("batch_id", T.StringType()), T.StructField("bucket", T.IntegerType())])


class Replica:
    """``buckets`` is fixed for the life of a copy."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        checkpoint_root(spark)
        self.spark, self.root, self.buckets = spark, root, buckets
        self.log, self.copy = os.path.join(root, "states"), os.path.join(root, "copy")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("product_base_id"), F.lit(self.buckets)).cast("int")

    def load_snapshot(self, products: DataFrame, parts: int = 4) -> None:
        """Read the source in ``parts`` by product id; parts that an earlier run finished are left out.

        Each part reads the source as it is then.
        """
        done = merged.batch_ids(self.spark, self.log)
        for part in range(parts):
            if f"snapshot-{part}-of-{parts}" not in done:
                rows = products.where(F.pmod(F.xxhash64("product_base_id", F.lit(1)), F.lit(parts)) == part)
                diff = hashing.product_hash_diff(F.col("product_name"), F.col("price"), F.col("revenue"))
                states = latest_source(rows).select(*BUSINESS_COLUMNS, "updated_at", diff.alias("product_hash_diff"), F.lit(0).alias("is_delete"))
                self._apply(states.withColumns({f.name: F.lit(None).cast(f.dataType) for f in IMAGE}), f"snapshot-{part}-of-{parts}")

    def follow(self, messages: DataFrame) -> None:
        """Apply a stream of change messages until there are no more; a later call goes on from there."""

        def batch(rows: DataFrame, batch_id: int) -> None:
            query = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            typed = cdc.with_typed(cdc.classify(rows).where(F.col("outcome").isin("valid", "tombstone")))
            is_delete = F.col("outcome") == "tombstone"
            image = F.when(~is_delete & F.col("image_timestamp").isNull(), F.col("image_fingerprint"))
            columns = [*BUSINESS_COLUMNS, F.col("load_date").alias("updated_at"), "product_hash_diff", is_delete.cast("int").alias("is_delete"), "partition", "offset", image.alias("image")]
            self._apply(typed.select(columns), f"{query}-{batch_id}")

        run_available(messages, os.path.join(self.root, "_checkpoint"), batch)

    def _apply(self, states: DataFrame, batch: str) -> None:
        """Log the states, then bring the copy of their products up to date. A repeated batch changes nothing."""
        sinks.replace_batch(states.withColumn("bucket", self._bucket()), self.log, batch, "bucket")
        log = read_optional(self.spark, self.log, LOG)
        new = log.where(F.col("batch_id") == batch)
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]
        names = STATE.fieldNames()
        old = published.read(self.spark, self.copy, STATE, [str(b) for b in touched])
        # The copy of a change without a time that stands first in the topic gives it its time. Products
        # with such changes are worked out from the log, the others from their present state.
        timeless = new.where("image is not null").select("product_base_id").distinct()
        again = log.where(F.col("bucket").isin(touched)).join(timeless, "product_base_id", "left_semi")
        first = pick_per_key(again.where("image is not null"), ["image"], ["partition", "offset"], greatest=False)
        again = again.where("image is null").select(names).unionByName(first.select(names))
        known = old.unionByName(new.select(names)).join(timeless, "product_base_id", "left_anti")
        last = pick_per_key(known.unionByName(again), ["product_base_id"], ["updated_at", *STATE_ORDER])
        published.replace_parts(last.withColumn("bucket", self._bucket()), self.copy, "bucket", touched)

    def rows(self) -> DataFrame:
        """The source table as last known: a row for each product that has not been deleted."""
        return published.read(self.spark, self.copy, STATE).where("is_delete = 0").select(*BUSINESS_COLUMNS, "updated_at")
