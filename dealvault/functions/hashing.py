"""Surrogate keys and change digests.

``md5_key(s)`` is the first 15 hex digits (60 bits) of the lowercase MD5 of the
UTF-8 bytes of ``s``, read as a non-negative bigint. All vault keys and digests
use it, so the same business key always lands on the same surrogate key,
whichever job computed it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealvault.schemas import MONEY

SEP = "||"  # separator between the parts of a composite key or digest
NULL_TEXT = "None"  # how a missing part is written inside a digest


def md5_key(text: Column) -> Column:
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def _part(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))


def money_text(c: Column) -> Column:
    """Money written with exactly two decimals and no exponent (250000.00)."""
    return _part(c.cast(MONEY))


def product_hash_key(product_id: Column) -> Column:
    return md5_key(product_id.cast("string"))


def deal_hash_key(deal_name: Column) -> Column:
    """Key of a deal name exactly as written: no trimming or case folding."""
    return md5_key(deal_name)


def link_hash_key(product_id: Column, deal_name: Column) -> Column:
    """Key of a product-deal pair, built from the two business keys."""
    return md5_key(F.concat_ws(SEP, _part(product_id), _part(deal_name)))


def product_hash_diff(name: Column, price: Column, revenue: Column) -> Column:
    return md5_key(F.concat_ws(SEP, _part(name), money_text(price), money_text(revenue)))


def revenue_hash_diff(revenue: Column, month: Column, quantity: Column) -> Column:
    return md5_key(F.concat_ws(SEP, money_text(revenue), _part(month), _part(quantity)))


def fingerprint(*cols: Column | str) -> Column:
    """32-hex MD5 over a null-preserving JSON of the given columns.

    Two rows get the same fingerprint exactly when the columns are equal
    (typed comparison: decimals by value, text byte for byte).
    """
    record = F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.md5(F.to_json(record, {"ignoreNullFields": "false"}))


def with_landing_keys(df, product_id="product_base_id", deal="deal_name"):
    """Add the four landing hash columns to rows with business columns and a deal."""
    pid, dname = F.col(product_id), F.col(deal)
    return df.withColumns(
        {
            "product_hash_key": product_hash_key(pid),
            "deal_hash_key": deal_hash_key(dname),
            "product_deal_hash_key": link_hash_key(pid, dname),
            "product_hash_diff": product_hash_diff(F.col("product_name"), F.col("price"), F.col("revenue")),
        }
    )
