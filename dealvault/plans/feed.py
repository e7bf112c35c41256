"""The change feed as a batch transform: messages -> landing rows.

The same function runs over a whole topic table or over one streaming
micro-batch. Messages are classified in one pass, valid images are
de-duplicated on their fingerprint (earliest (partition, offset) wins),
tagged by deal in exact mode, keyed, and joined by key-only delete
tombstones. Rejected messages keep their reason for quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealvault.operators import cdc
from dealvault.operators import rules as R

QUARANTINE_COLUMNS = ["partition", "offset", "key", "value", "timestamp", "reason"]


def valid_records(messages: DataFrame) -> DataFrame:
    """Typed change records of all valid images (replays included)."""
    return cdc.change_records(cdc.classify(messages))


def deduplicated(records: DataFrame) -> DataFrame:
    return cdc.dedup_images(records)


def feed_rows(messages: DataFrame, rules: R.RuleSet, include_tombstones: bool = True) -> DataFrame:
    """Landing rows of a batch of messages: tagged changes plus tombstones."""
    classified = cdc.classify(messages)
    records = cdc.dedup_images(cdc.change_records(classified))
    rows = cdc.landing_rows(R.fan_out(records, rules))
    if not include_tombstones:
        return rows
    return rows.unionByName(cdc.tombstones_as_landing(cdc.delete_records(classified)))


def rejects(classified: DataFrame) -> DataFrame:
    """Classified messages that give no landing row for a reason of their own, with the reason."""
    return classified.where(~F.col("outcome").isin("valid", "tombstone")).select(
        "partition", "offset", "key", "value", "timestamp", F.col("outcome").alias("reason")
    )


def quarantine(messages: DataFrame) -> DataFrame:
    return rejects(cdc.classify(messages))


def outcome_counts(classified: DataFrame, rules: R.RuleSet) -> DataFrame:
    """Messages per outcome: reject reasons, ``tombstone``, ``duplicate``, ``no_deal`` or ``loaded``.

    Copies of an image match the same deals, so a count for each fingerprint is
    enough; a message repeated without end combines before the shuffle.
    """
    valid = F.col("outcome") == "valid"
    others = classified.where(~valid).groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
    hit = F.coalesce(R.any_deal(rules), F.lit(False))
    images = cdc.with_typed(classified.where(valid)).groupBy("image_fingerprint").agg(
        F.max(hit).alias("hit"), F.count(F.lit(1)).alias("copies")
    )
    first = F.struct(F.when(F.col("hit"), "loaded").otherwise("no_deal").alias("outcome"), F.lit(1).cast("long").alias("n"))
    again = F.struct(F.lit("duplicate").alias("outcome"), (F.col("copies") - 1).alias("n"))
    counts = images.select(F.inline(F.array(first, again))).groupBy("outcome").agg(F.sum("n").alias("n")).where("n > 0")
    return others.unionByName(counts)
