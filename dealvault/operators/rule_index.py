"""Matching rows with many deals through an index of their conditions.

A compiled predicate for each deal makes plans that grow with the rule sheets.
Here the sheets are data: each deal is filed under a text value that its rows
must have (from an EQUALS or IN condition), a row meets only the deals filed under its
own values, and one fixed expression checks their other conditions. The plan
stays the same for any number of deals, and no row is shuffled. Deals without
such a condition are checked for every row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealvault.operators import rules as R
from dealvault.schemas import BUSINESS_COLUMNS, BUSINESS_TYPES, NUMERIC_COLUMNS

NUMBER = T.DecimalType(38, 18)
ENTRY = T.StructType([
    T.StructField("_column", T.IntegerType()),
    T.StructField("_value", T.StringType()),
    T.StructField("deal_name", T.StringType()),
    T.StructField("_conditions", T.ArrayType(T.StructType([
        T.StructField("column", T.IntegerType()),
        T.StructField("test", T.StringType()),
        T.StructField("texts", T.ArrayType(T.StringType())),
        T.StructField("numbers", T.ArrayType(NUMBER)),
        T.StructField("floats", T.ArrayType(T.DoubleType())),
    ]))),
])
_ANY = (-1, "")


def _fits(number: Decimal) -> bool:
    """Whether the index holds a number exactly."""
    exponent = number.as_tuple().exponent
    return exponent >= -18 and abs(number) < 10**19


def _entry(cond: R.Condition, mode: str) -> tuple | None:
    """A condition as a row of the index; None if only a compiled predicate can state it."""
    column, numeric = BUSINESS_COLUMNS.index(cond.column_name), cond.column_name in NUMERIC_COLUMNS
    if cond.operator in ("GREATER_THAN", "LESS_THAN", "BETWEEN") or numeric and cond.operator in ("EQUALS", "IN"):
        numbers = [d for d in map(R._dec, cond.value.split(",") if cond.operator in ("BETWEEN", "IN") else [cond.value]) if d is not None]
        if not numeric or not all(map(_fits, numbers)):
            return None
        return column, cond.operator if cond.operator != "EQUALS" else "IN", None, numbers, [float(d) for d in numbers]
    fold = str.lower if mode == R.CASEFOLD else str
    if cond.operator == "CONTAINS":
        return column, "CONTAINS", [cond.value.lower() if mode == R.CASEFOLD else cond.value.translate(R._ASCII_FOLD)], None, None
    values = [x.strip() for x in cond.value.split(",")] if cond.operator == "IN" else [cond.value]
    test = cond.operator if cond.operator in ("STARTS_WITH", "ENDS_WITH") else "ONE_OF"
    return column, test, sorted({fold(v) for v in values if v or cond.operator != "IN"}), None, None


def _holds(c: Column) -> Column:
    """One condition of the index on the row's values."""
    text, number, floating = (F.get(F.col(name), c["column"]) for name in ("_texts", "_numbers", "_floats"))
    first = F.get(c["texts"], F.lit(0))

    def among(value: Column, bounds: Column, is_float: bool) -> Column:
        low, high = F.get(bounds, F.lit(0)), F.get(bounds, F.lit(1))
        above = (value > low) & ~F.isnan(value) if is_float else value > low  # Spark ranks NaN highest
        return (
            F.when(c["test"] == "GREATER_THAN", above).when(c["test"] == "LESS_THAN", value < low)
            .when(c["test"] == "BETWEEN", (value >= low) & (value <= high)).otherwise(F.array_contains(bounds, value))
        )

    found = (
        F.when(c["test"] == "ONE_OF", F.array_contains(c["texts"], text))
        .when(c["test"] == "CONTAINS", F.get(F.col("_folded"), c["column"]).contains(first))
        .when(c["test"] == "STARTS_WITH", text.startswith(first)).when(c["test"] == "ENDS_WITH", text.endswith(first))
        .when(number.isNotNull(), among(number, c["numbers"], False)).when(floating.isNotNull(), among(floating, c["floats"], True))
    )
    return F.coalesce(found, F.lit(False))


def fan_out(df: DataFrame, rules: R.RuleSet, mode: str = R.EXACT) -> DataFrame:
    """One row per (row, matching deal) as ``deal_name``, as ``rules.fan_out`` gives; every connector counts as AND."""
    entries, compiled = [], []
    for name, conds in rules.deals.items():
        found = [_entry(c, mode) for c in conds]
        if None in found:
            compiled.append(name)
            continue
        key = next((e for e in found if e[1] == "ONE_OF"), None)
        rest = [e for e in found if e is not key]
        entries += [(*at, name, rest) for at in ([(key[0], v) for v in key[2]] if key else [_ANY])]
    index = df.sparkSession.createDataFrame(entries, ENTRY)  # as many rows as the sheets have: small enough to broadcast

    texts = [F.col(c).cast("string") for c in BUSINESS_COLUMNS]
    texts = [F.lower(t) for t in texts] if mode == R.CASEFOLD else texts
    folded = texts if mode == R.CASEFOLD else [F.translate(t, R._UPPER, R._LOWER) for t in texts]
    is_float = {c: isinstance(BUSINESS_TYPES[c], (T.FloatType, T.DoubleType)) for c in BUSINESS_COLUMNS}
    numbers = [F.col(c).cast(NUMBER) if c in NUMERIC_COLUMNS and not is_float[c] else F.lit(None).cast(NUMBER) for c in BUSINESS_COLUMNS]
    floats = [F.col(c).cast("double") if is_float[c] else F.lit(None).cast("double") for c in BUSINESS_COLUMNS]
    used = sorted({e[0] for e in entries if e[0] >= 0})
    keys = [F.struct(F.lit(i).alias("_column"), texts[i].alias("_value")) for i in used] + [F.struct(F.lit(_ANY[0]).alias("_column"), F.lit(_ANY[1]).alias("_value"))]
    rows = df.select("*", F.array(*texts).alias("_texts"), F.array(*folded).alias("_folded"), F.array(*numbers).alias("_numbers"), F.array(*floats).alias("_floats"), F.inline(F.array(*keys)))
    matched = rows.join(F.broadcast(index), ["_column", "_value"]).where(F.forall("_conditions", _holds)).select(*df.columns, "deal_name")
    if compiled:
        matched = matched.unionByName(R.fan_out(df, rules.only(compiled), mode, indexed=False))
    return matched
