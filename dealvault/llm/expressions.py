"""Expressions over token arrays that stay inside Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space of ASCII; every other character belongs to a word.
GAP = "[ \\t\\n\\x0B\\f\\r]+"


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that are computed once for each row, however often they are used.

    The optimiser would otherwise copy an expression into each use, also into
    functions that run for each element of an array.
    """
    rest = [c for c in df.columns if c not in columns]
    return df.select(*rest, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, GAP), "")


def content_key(text: Column) -> Column:
    """With the id, this keeps rows apart that share an id but not a text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
