"""Change-feed operators: decode, route, validate, type and de-duplicate.

Messages arrive as Kafka-shaped rows (key, value, partition, offset,
timestamp) whose value is a JSON envelope ``{op, before, after}``. Every step
is a column expression over one parse of the value, so a message is parsed
once and the whole chain runs JVM-side.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealvault.functions import hashing
from dealvault.functions import json_fields as J
from dealvault.schemas import (
    BUSINESS_COLUMNS,
    LANDING,
    LANDING_COLUMNS,
    REQUIRED_FIELDS,
    SOURCE_FEED,
    SOURCE_FEED_DELETE,
)

UPSERT_OPS = ("c", "u", "r")
DELETE_OP = "d"
TYPE_REASONS = (("product_base_id", "bad_product_base_id"), ("price", "bad_price"), ("revenue", "bad_revenue"))


def computed_once(df: DataFrame, cols: dict) -> DataFrame:
    """Add ``cols`` (new names only), evaluated exactly once per row.

    The optimizer may copy a column's expression into every later filter
    and projection that uses it; for a JSON parse or a VARIANT lookup used
    by many checks, that multiplies the work. Emitting the row through a
    one-element generator makes the new columns plain inputs downstream. The
    row is built in a projection before it, which evaluates parts that several
    columns share once.
    """
    packed = F.struct(F.col("*"), *[c.alias(n) for n, c in cols.items()])
    return df.select(packed.alias("row")).select(F.inline(F.array("row")))


# Image fields as read from the change envelope. The id and money stay raw VARIANT
# values, because their JSON type counts; each value read as such costs a copy.
IMAGE_FIELDS = dict.fromkeys(BUSINESS_COLUMNS, "string") | {
    "product_base_id": "variant",
    "revenue": "variant",
    "price": "variant",
    "product_rating": "float",
    "quantity": "bigint",
    "change_timestamp": "string",
}
ENVELOPE = {"op": "string", "before": J.struct_type(IMAGE_FIELDS), "after": J.struct_type(IMAGE_FIELDS)}


def decode(messages: DataFrame) -> DataFrame:
    """Parse the envelope: ``is_json``, ``op`` (missing or null means ``c``), ``has_before``, ``has_after``.

    Keeps what later steps read of the envelope as ``parts``, a struct of ``ENVELOPE``.
    """
    parsed = computed_once(messages, {"envelope": J.parse(F.col("value"))})
    is_json = F.coalesce(J.is_object_text(F.col("value"), F.col("envelope")), F.lit(False))
    read = computed_once(parsed, {"is_json": is_json, "parts": J.members(F.col("envelope"), ENVELOPE)})
    return computed_once(read, _envelope_facts()).drop("envelope")


# The column expressions below do not depend on the input DataFrame; each is
# built once per process (building costs many calls into the JVM) and reused.


@cache
def _envelope_facts() -> dict:
    env, is_json = F.col("envelope"), F.col("is_json")

    def has(side: str) -> Column:
        # An image with an id has a member; only those without one are looked through.
        return is_json & F.when(F.col(f"parts.{side}.product_base_id").isNotNull(), F.lit(True)).otherwise(J.non_empty_object(env, side))

    return {
        "op": F.when(is_json, F.coalesce(F.col("parts.op"), F.lit("c"))),
        "has_before": has("before"),
        "has_after": has("after"),
    }


@cache
def _route_columns() -> dict:
    side = (
        F.when((F.col("op") == DELETE_OP) & F.col("has_before"), F.lit("before"))
        .when(F.col("op").isin(*UPSERT_OPS) & F.col("has_after"), F.lit("after"))
    )
    image = F.when(side == "before", F.col("parts.before")).when(side == "after", F.col("parts.after"))
    return {"side": side, "fields": image}


def _f(name: str) -> Column:
    """An image field as read from the envelope (a member of the ``fields`` struct)."""
    return F.col("fields").getField(name)


def route(decoded: DataFrame) -> DataFrame:
    """Choose the image: ``before`` for deletes, ``after`` for c, u, r; else no side.

    Adds ``side`` and ``fields``, the image's members as a struct of
    ``IMAGE_FIELDS`` (the other parts of the envelope are dropped).
    """
    return computed_once(decoded, _route_columns()).drop("parts")


@cache
def required_reason() -> Column:
    """``missing_<field>`` for the first required field that is absent or null."""
    out = None
    for name in REQUIRED_FIELDS:
        present = J.present_value(_f(name)) if IMAGE_FIELDS[name] == "variant" else _f(name).isNotNull()
        out = (F.when if out is None else out.when)(~present, F.lit(f"missing_{name}"))
    return out


@cache
def type_reason() -> Column:
    """``bad_<field>`` when the id is not an integer or money is not a decimal."""
    out = F.when(F.col("product_base_id").isNull(), F.lit("bad_product_base_id"))
    out = out.when(F.col("price").isNull(), F.lit("bad_price"))
    return out.when(F.col("revenue").isNull(), F.lit("bad_revenue"))


def validate(routed: DataFrame) -> DataFrame:
    """Add the typed fields (``product_base_id`` included), ``required_reason``
    and ``type_reason`` (both null for a valid image)."""
    typed = computed_once(routed, typed_image())
    return typed.withColumns(_reasons())


@cache
def _reasons() -> dict:
    req = F.when(F.col("side") == "after", required_reason())
    return {"required_reason": req, "type_reason": F.when((F.col("side") == "after") & req.isNull(), type_reason())}


def classify(messages: DataFrame) -> DataFrame:
    """Decode, route, type and validate; add ``outcome`` for every message.

    Outcomes before de-duplication and tagging: ``null_value``, ``bad_json``,
    ``unknown_op``, ``empty_image``, ``tombstone``, a validation reason, or
    ``valid``.
    """
    typed = computed_once(route(decode(messages)), typed_image())
    return computed_once(typed, _reasons()).withColumn("outcome", _outcome())


@cache
def _outcome() -> Column:
    req, bad = F.col("required_reason"), F.col("type_reason")
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("is_json"), F.lit("bad_json"))
        .when(~F.col("op").isin(*UPSERT_OPS, DELETE_OP), F.lit("unknown_op"))
        .when(F.col("side").isNull(), F.lit("empty_image"))
        .when((F.col("op") == DELETE_OP) & F.col("product_base_id").isNull(), F.lit("empty_image"))
        .when(F.col("op") == DELETE_OP, F.lit("tombstone"))
        .when(req.isNotNull(), req)
        .when(bad.isNotNull(), bad)
        .otherwise(F.lit("valid"))
    )


# What later steps need of a classified message (the raw VARIANT fields are dropped).
CLASSIFIED_COLUMNS = (
    ["partition", "offset", "key", "value", "timestamp", "op", "side", "outcome", "required_reason", "type_reason"]
    + BUSINESS_COLUMNS
    + ["image_timestamp"]
)


# Outcomes that need no review; messages without a value only mark a key as compacted.
ACCEPTED = ("valid", "tombstone", "null_value")


def to_store(messages: DataFrame) -> DataFrame:
    """Classified messages as later steps need them; the text only of those that await review or a repair."""
    value = F.when(~F.col("outcome").isin(*ACCEPTED), F.col("value")).alias("value")
    return classify(messages).select(*[value if c == "value" else c for c in CLASSIFIED_COLUMNS])


@cache
def typed_image() -> dict:
    """The 13 business fields of the routed image, typed as the landing table,
    plus ``image_timestamp`` (the image's own change time, null when absent)."""
    f = _f
    out = {}
    for name in BUSINESS_COLUMNS:
        if name == "product_base_id":
            out[name] = J.integer_value(f(name))
        elif name in ("revenue", "price"):
            out[name] = J.money_value(f(name))
        else:
            out[name] = f(name)
    out["image_timestamp"] = J.timestamp_value(f("change_timestamp"))
    return out


def with_typed(classified: DataFrame) -> DataFrame:
    """Add change times, lineage, keys and the replay fingerprint
    (meaningful for ``valid`` rows only).

    ``change_timestamp`` is the image's own change time, else the message
    time; ``load_date`` equals it. ``image_fingerprint`` identifies replays:
    equal typed fields and equal own change time.
    """
    return classified.withColumn("operation_type", F.col("op")).withColumns(_record_columns())


@cache
def _record_columns() -> dict:
    change_ts = F.coalesce(F.col("image_timestamp"), F.col("timestamp"))
    return {
        "change_timestamp": change_ts,
        "load_date": change_ts,
        "record_source": F.lit(SOURCE_FEED),
        "product_hash_key": hashing.product_hash_key(F.col("product_base_id")),
        "product_hash_diff": hashing.product_hash_diff(F.col("product_name"), F.col("price"), F.col("revenue")),
        "image_fingerprint": hashing.fingerprint(*BUSINESS_COLUMNS, "image_timestamp"),
    }


RECORD_COLUMNS = (
    ["partition", "offset", "timestamp"]
    + BUSINESS_COLUMNS
    + [
        "operation_type",
        "image_timestamp",
        "change_timestamp",
        "load_date",
        "record_source",
        "product_hash_key",
        "product_hash_diff",
        "image_fingerprint",
    ]
)


def change_records(classified: DataFrame) -> DataFrame:
    """Typed change records of valid images, keyed by (partition, offset)."""
    return with_typed(classified.where(F.col("outcome") == "valid")).select(*RECORD_COLUMNS)


def delete_records(classified: DataFrame) -> DataFrame:
    """Key-only tombstones of deletes, without validation, de-duplication or rules."""
    change_ts = F.coalesce(F.col("image_timestamp"), F.col("timestamp"))
    return classified.where(F.col("outcome") == "tombstone").select(
        "partition",
        "offset",
        "product_base_id",
        F.lit(DELETE_OP).alias("operation_type"),
        F.lit(SOURCE_FEED_DELETE).alias("record_source"),
        change_ts.alias("change_timestamp"),
        change_ts.alias("load_date"),
    )


def first_per(df: DataFrame, key: str | list[str], order=("partition", "offset")) -> DataFrame:
    """Keep the row with the smallest ``order`` per ``key`` (one shuffle on the key)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_images(records: DataFrame) -> DataFrame:
    """Drop replayed images: keep the earliest (partition, offset) per fingerprint."""
    return first_per(records, "image_fingerprint")


def tombstones_as_landing(deletes: DataFrame, *keep: str) -> DataFrame:
    """Tombstones in the landing layout: key, operation and lineage; all else null. ``keep`` names columns to carry along."""
    cols = []
    for f in LANDING.fields:
        if f.name in deletes.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return deletes.select(*cols, *keep)


def landing_rows(tagged: DataFrame, *keep: str) -> DataFrame:
    """Landing rows from records fanned out by deal (adds the four hash columns). ``keep`` names columns to carry along."""
    return hashing.with_landing_keys(tagged).select(*LANDING_COLUMNS, *keep)


def envelope_json(log: DataFrame, *keep: str) -> DataFrame:
    """Change-log rows as keyed JSON change messages.

    Deletes carry only the id and change time in ``before``; other operations
    carry the 13 business fields and the change time in ``after``. Money keeps
    two decimals, nulls stay JSON null.
    """
    ts_text = F.date_format("change_timestamp", "yyyy-MM-dd HH:mm:ss")
    image = F.struct(*[F.col(c) for c in BUSINESS_COLUMNS], ts_text.alias("change_timestamp"))
    key_only = F.struct(F.col("product_base_id"), ts_text.alias("change_timestamp"))
    is_delete = F.col("operation_type") == "d"
    envelope = F.struct(
        F.col("operation_type").alias("op"),
        F.when(is_delete, key_only).alias("before"),
        F.when(~is_delete, image).alias("after"),
    )
    return log.select(
        *keep,
        F.col("product_base_id").cast("string").alias("key"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("value"),
    )
