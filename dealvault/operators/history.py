"""Version history over the product satellite.

Versions of a product are ordered by ``load_date``, ties by
``product_hash_diff`` and then the other satellite columns in table order
(ascending, nulls first), so the order is total and repeatable.

Neighbour lookups (next and previous version, position) run as windows over
(product, time bucket) rather than over the product alone: a product with
millions of versions is spread over many tasks. The rows at a bucket's edge
take their neighbour from a per-bucket summary, whose window per product is
bounded by the number of non-empty buckets, not by the number of versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealvault.operators.versions import pick_per_key
from dealvault.schemas import SAT_PRODUCT_ATTRIBUTES, SAT_PRODUCT_COLUMNS

KEY = "product_hash_key"
# Tie-break columns after load_date, in satellite table order.
VERSION_ORDER = ["load_date", "product_hash_diff"] + SAT_PRODUCT_ATTRIBUTES + ["record_source"]
# Open end of the current version.
OPEN_END = "9999-12-31 23:59:59"
BUCKET_SECONDS = 86_400


def sequence(
    df: DataFrame,
    carry: list[str],
    order: list[str] = VERSION_ORDER,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add ``_next`` and ``_prev`` (structs of ``carry`` from the neighbours),
    ``rn`` (position from 1) and ``n_versions`` per product.

    ``order`` names the columns that put versions in order, ``load_date`` first.
    Rows are shuffled as they are, without a copy of the columns that order them,
    so that the rows and the bucket summary can share one shuffle.
    """
    bucket = F.floor(F.unix_seconds(F.col("load_date")) / F.lit(bucket_seconds)).cast("bigint")
    inner = Window.partitionBy(KEY, "_bucket").orderBy(*order)
    # The join below leaves out nulls; without them here too, its two sides shuffle different rows.
    keyed = df.withColumn("_bucket", bucket).where(F.col(KEY).isNotNull() & F.col("_bucket").isNotNull())
    placed = keyed.withColumn("_pos", F.row_number().over(inner))
    rows = placed.withColumns(
        {f"_next_{c}": F.lead(c).over(inner) for c in carry} | {f"_prev_{c}": F.lag(c).over(inner) for c in carry}
    )

    def neighbour(side: str) -> Column:
        return F.struct(*[F.col(f"{side}_{c}").alias(c) for c in carry])

    per_bucket = placed.groupBy(KEY, "_bucket").agg(
        F.min(F.struct("_pos", F.struct(*carry).alias("_val"))).alias("_first"),
        F.max(F.struct("_pos", F.struct(*carry).alias("_val"))).alias("_last"),
    )
    outer = Window.partitionBy(KEY).orderBy("_bucket")
    whole = Window.partitionBy(KEY)
    count = F.col("_last._pos").cast("bigint")
    edges = per_bucket.select(
        KEY,
        "_bucket",
        count.alias("_cnt"),
        F.lead("_first").over(outer).getField("_val").alias("_next_bucket"),
        F.lag("_last").over(outer).getField("_val").alias("_prev_bucket"),
        (F.sum(count).over(outer.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - count).alias("_before"),
        F.sum(count).over(whole).alias("n_versions"),
    )
    out = rows.join(edges, [KEY, "_bucket"], "inner")
    return out.select(
        *df.columns,
        F.when(F.col("_pos") < F.col("_cnt"), neighbour("_next")).otherwise(F.col("_next_bucket")).alias("_next"),
        F.when(F.col("_pos") > 1, neighbour("_prev")).otherwise(F.col("_prev_bucket")).alias("_prev"),
        (F.col("_before") + F.col("_pos")).cast("int").alias("rn"),
        F.col("n_versions"),
    )


def version_rank(sat: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Satellite rows with ``rn`` (ascending position) and ``rn_desc`` (from the end)."""
    seq = sequence(sat, ["load_date"], bucket_seconds=bucket_seconds)
    return seq.select(
        *SAT_PRODUCT_COLUMNS, "rn", (F.col("n_versions") - F.col("rn") + 1).cast("int").alias("rn_desc")
    )


def next_version(sat: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Satellite rows with ``next_load_date``: the following version's load date, null for the last."""
    seq = sequence(sat, ["load_date"], bucket_seconds=bucket_seconds)
    return seq.select(*SAT_PRODUCT_COLUMNS, F.col("_next.load_date").alias("next_load_date"))


def history(sat: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Validity ranges: each version ends where the next begins; the last is current and open-ended."""
    nxt = next_version(sat, bucket_seconds)
    return nxt.select(
        *SAT_PRODUCT_COLUMNS,
        F.coalesce(F.col("next_load_date"), F.lit(OPEN_END).cast("timestamp")).alias("load_end_date"),
        F.when(F.col("next_load_date").isNull(), 1).otherwise(0).cast("int").alias("is_current"),
    )


def current_state(sat: DataFrame) -> DataFrame:
    """The last version of each product (the current half of a type 4 history).

    An aggregate rather than a window: hot products combine map-side.
    """
    return pick_per_key(sat, [KEY], VERSION_ORDER).select(*SAT_PRODUCT_COLUMNS)


def satellite_collapse(sat: DataFrame) -> DataFrame:
    """Keep the row last in version order per (product, state digest)."""
    return pick_per_key(sat, [KEY, "product_hash_diff"], VERSION_ORDER).select(*SAT_PRODUCT_COLUMNS)


def state_as_of(hist: DataFrame, at) -> DataFrame:
    """History rows valid at ``at``: load_date <= at < load_end_date."""
    t = F.lit(at).cast("timestamp")
    return hist.where((F.col("load_date") <= t) & (t < F.col("load_end_date"))).drop("is_current")


def price_changes(sat: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per version whose price differs from the previous version's."""
    seq = sequence(sat, ["price"], bucket_seconds=bucket_seconds)
    old = F.col("_prev.price")
    return seq.where(F.col("_prev").isNotNull() & ~old.eqNullSafe(F.col("price"))).select(
        KEY, "load_date", old.alias("old_price"), F.col("price").alias("new_price")
    )


def apply_deletes(sat: DataFrame, tombstones: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """History where a delete tombstone closes the product's open version.

    ``tombstones`` has ``product_hash_key`` and ``load_date``. A tombstone
    sorts after the versions with the same load date. Tombstones are not
    output; a product whose last event is a delete has no current row.
    """
    versions = sat.select(*SAT_PRODUCT_COLUMNS).withColumn("_is_delete", F.lit(0))
    deletes = tombstones.select(KEY, "load_date").withColumn("_is_delete", F.lit(1))
    for c in SAT_PRODUCT_COLUMNS:
        if c not in deletes.columns:
            deletes = deletes.withColumn(c, F.lit(None).cast(sat.schema[c].dataType))
    events = versions.unionByName(deletes)
    seq = sequence(events, ["load_date"], order=["load_date", "_is_delete", *VERSION_ORDER[1:]], bucket_seconds=bucket_seconds)
    nxt = F.col("_next.load_date")
    return seq.where(F.col("_is_delete") == 0).select(
        *SAT_PRODUCT_COLUMNS,
        F.coalesce(nxt, F.lit(OPEN_END).cast("timestamp")).alias("load_end_date"),
        F.when(nxt.isNull(), 1).otherwise(0).cast("int").alias("is_current"),
    )
