"""Deal rules: analyst rule sheets turned into Spark predicates.

A deal is a named segment defined by rows of ``(column, operator, value,
connector)``. Sheets are normalised and checked in Spark; the surviving rows
(a small, data-independent configuration) become ``Column`` expressions, so
matching runs JVM-side inside whole-stage code generation, one scan for all
deals.

Two matching modes exist. ``exact`` (backfill path): text comparisons are
case-sensitive except CONTAINS, which folds ASCII letters only. ``casefold``
(change path): text conditions compare Unicode lower case. Null never matches
in either mode. By default every connector counts as AND; ``or_logic=True``
honours OR with AND binding tighter.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import lru_cache
from decimal import Decimal, InvalidOperation
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealvault.schemas import BUSINESS_COLUMNS, BUSINESS_TYPES, NUMERIC_COLUMNS

# Operators a rule may use.
OPERATORS = ("EQUALS", "CONTAINS", "STARTS_WITH", "ENDS_WITH", "GREATER_THAN", "LESS_THAN", "BETWEEN", "IN")

EXACT = "exact"
CASEFOLD = "casefold"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ASCII_FOLD = str.maketrans(_UPPER, _LOWER)

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_SPACE = r"[\s\p{Z}]"


def strip(c: Column) -> Column:
    """Trim all leading and trailing white space (not only ASCII blanks)."""
    return F.regexp_replace(c, f"^{_SPACE}+|{_SPACE}+$", "")


def normalise_rules(raw: DataFrame) -> DataFrame:
    """Normalised rule rows: one per row with a column and an operator.

    Fields are trimmed, operator and connector upper-cased, a missing
    connector reads as AND. A deal with no surviving row is not configured.
    """
    column, op = strip(F.col("column_name")), strip(F.col("operator"))
    conn = F.upper(strip(F.col("logical_operator")))
    return raw.where((F.length(column) > 0) & (F.length(op) > 0)).select(
        "deal_name",
        "rule_no",
        column.alias("column_name"),
        F.upper(op).alias("operator"),
        strip(F.col("value")).alias("value"),
        F.when(F.coalesce(F.length(conn), F.lit(0)) == 0, F.lit("AND")).otherwise(conn).alias("logical_operator"),
    )


def rule_problem(raw: DataFrame) -> Column:
    """The first problem of a raw rule row, or null.

    ``missing_column`` and ``missing_operator`` rows are skipped; the other
    reasons (``unknown_column``, ``unknown_operator``, ``bad_value``) make a
    job refuse the whole rule set.
    """
    column, op = strip(F.col("column_name")), F.upper(strip(F.col("operator")))
    value = strip(F.col("value"))
    is_num = value.rlike(DECIMAL_PATTERN)
    numeric_col = column.isin(*NUMERIC_COLUMNS)
    items = F.split(F.coalesce(F.col("value"), F.lit("")), ",")
    between_ok = (F.size(items) == 2) & F.forall(items, lambda x: strip(x).rlike(DECIMAL_PATTERN))
    in_ok = F.exists(items, lambda x: F.length(strip(x)) > 0)
    bad_value = (
        F.col("value").isNull()
        | (op.isin("GREATER_THAN", "LESS_THAN") & ~is_num)
        | ((op == "EQUALS") & numeric_col & ~is_num)
        | ((op == "BETWEEN") & ~between_ok)
        | ((op == "IN") & ~in_ok)
    )
    return (
        F.when(F.coalesce(F.length(column), F.lit(0)) == 0, "missing_column")
        .when(F.coalesce(F.length(op), F.lit(0)) == 0, "missing_operator")
        .when(~column.isin(*BUSINESS_COLUMNS), "unknown_column")
        .when(~op.isin(*OPERATORS), "unknown_operator")
        .when(bad_value, "bad_value")
    )


def check_rules(raw: DataFrame) -> DataFrame:
    """Rule rows with a problem and the first reason that applies."""
    return raw.select("deal_name", "rule_no", rule_problem(raw).alias("reason")).where(F.col("reason").isNotNull())


class RuleSetError(ValueError):
    """The rule sheets contain rows that no job may run with."""


@dataclass(frozen=True)
class Condition:
    deal_name: str
    rule_no: int
    column_name: str
    operator: str
    value: str
    logical_operator: str


@dataclass(frozen=True, eq=False)
class RuleSet:
    """Configured deals and their conditions in ``rule_no`` order.

    Two rule sets with the same conditions are equal (by digest), so the
    compiled predicates of an unchanged rule set are reused between runs.
    """

    deals: dict  # deal name -> tuple[Condition, ...]

    @property
    def digest(self) -> str:
        return rules_digest(self)

    def __hash__(self) -> int:
        return hash(self.digest)

    def __eq__(self, other) -> bool:
        return isinstance(other, RuleSet) and self.digest == other.digest

    @property
    def names(self) -> list[str]:
        return sorted(self.deals)

    def only(self, names) -> "RuleSet":
        unknown = [n for n in names if n not in self.deals]
        if unknown:
            raise RuleSetError(f"deals not configured: {unknown}")
        return RuleSet({n: self.deals[n] for n in names})


def load_rule_set(raw: DataFrame) -> RuleSet:
    """Check the sheets, then bring the normalised conditions to the driver.

    Rule sheets are configuration written by analysts (a few hundred rows that
    do not grow with the data), so they are collected once, in one job, and
    compiled into expressions. Any error row refuses the whole set before data
    is read.
    """
    column, op = strip(F.col("column_name")), strip(F.col("operator"))
    conn = F.upper(strip(F.col("logical_operator")))
    rows = raw.select(
        "deal_name",
        "rule_no",
        rule_problem(raw).alias("reason"),
        column.alias("column_name"),
        F.upper(op).alias("operator"),
        strip(F.col("value")).alias("value"),
        F.when(F.coalesce(F.length(conn), F.lit(0)) == 0, F.lit("AND")).otherwise(conn).alias("logical_operator"),
    ).collect()
    errors = [r for r in rows if r.reason is not None and r.reason not in ("missing_column", "missing_operator")]
    if errors:
        listed = ", ".join(f"{r.deal_name!r}#{r.rule_no}: {r.reason}" for r in errors)
        raise RuleSetError(f"rule set refused ({len(errors)} problems): {listed}")
    deals: dict = {}
    for r in rows:
        if r.reason is None:
            fields = r.asDict()
            fields.pop("reason")
            deals.setdefault(r.deal_name, []).append(Condition(**fields))
    return RuleSet({k: tuple(sorted(v, key=lambda c: c.rule_no)) for k, v in deals.items()})


def rules_digest(rules: RuleSet) -> str:
    """A short digest of the configured conditions, to record which rules a run used."""
    text = repr(sorted((c.deal_name, c.rule_no, repr(c)) for cs in rules.deals.values() for c in cs))
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def _dec(text: str) -> Decimal | None:
    try:
        d = Decimal(text.strip())
    except (InvalidOperation, AttributeError):
        return None
    return d if d.is_finite() else None


def _numeric_col(name: str) -> tuple[Column, bool]:
    """The column as a comparable number, and whether it is binary floating point."""
    dtype = BUSINESS_TYPES.get(name)
    col = F.col(name)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return col.cast("double"), True
    if isinstance(dtype, (T.DecimalType, T.LongType, T.IntegerType)):
        return col, False
    return col.try_cast(T.DecimalType(38, 10)), False


def _num_lit(d: Decimal, is_float: bool) -> Column:
    return F.lit(float(d)) if is_float else F.lit(d)


def containing(text: str) -> str:
    """Pattern found in every text that contains ``text``, with ASCII letters in either case."""
    quoted = text.replace("\\E", "\\E\\\\E\\Q")  # an end of quotation in the text itself
    return f"(?i)\\Q{quoted}\\E"


# Compiled predicates are plain expression trees. Building one costs many calls
# into the JVM, so each is built once per distinct condition, rule set and mode
# and reused by every later job and micro-batch.


@lru_cache(maxsize=4096)
def condition(cond: Condition, mode: str = EXACT) -> Column:
    """The predicate of one rule row; null when the column value is null."""
    name, op, value = cond.column_name, cond.operator, cond.value
    numeric = name in NUMERIC_COLUMNS
    if op in ("GREATER_THAN", "LESS_THAN", "BETWEEN") or (numeric and op in ("EQUALS", "IN")):
        num, is_float = _numeric_col(name)
        if op == "BETWEEN":
            lo, hi = (_dec(x) for x in value.split(","))
            return (num >= _num_lit(lo, is_float)) & (num <= _num_lit(hi, is_float))
        if op == "IN":
            items = [d for d in (_dec(x) for x in value.split(",")) if d is not None]
            if not items:
                return F.when(num.isNotNull(), F.lit(False))
            return reduce(or_, [num == _num_lit(d, is_float) for d in items])
        target = _num_lit(_dec(value), is_float)
        if op == "EQUALS":
            return num == target
        if op == "LESS_THAN":
            return num < target
        return (num > target) & ~F.isnan(num) if is_float else num > target  # Spark ranks NaN highest
    text = F.col(name).cast("string")
    if mode == CASEFOLD:
        text, fold = F.lower(text), str.lower
    else:
        fold = None
    if op == "CONTAINS":
        if mode == CASEFOLD:
            return text.contains(F.lit(value.lower()))
        return text.rlike(containing(value))
    v = fold(value) if fold else value
    if op == "EQUALS":
        return text == F.lit(v)
    if op == "STARTS_WITH":
        return text.startswith(F.lit(v))
    if op == "ENDS_WITH":
        return text.endswith(F.lit(v))
    if op == "IN":
        items = [x.strip() for x in value.split(",")]
        items = [fold(x) if fold else x for x in items if x]
        return text.isin(*items)
    raise RuleSetError(f"unknown operator {op!r}")


@lru_cache(maxsize=4096)
def holds(cond: Condition, mode: str = EXACT) -> Column:
    """The condition with null folded to false (a null value fails)."""
    return F.coalesce(condition(cond, mode), F.lit(False))


@lru_cache(maxsize=1024)
def deal_predicate(conds: tuple, mode: str = EXACT, or_logic: bool = False) -> Column:
    """True when a row belongs to the deal.

    Without ``or_logic`` every condition must hold. With it, the rows split
    into AND groups before each row whose connector is OR (the first row's
    connector is ignored) and any group may hold.
    """
    if not or_logic:
        return reduce(and_, [holds(c, mode) for c in conds])
    groups: list[list[Condition]] = []
    for i, c in enumerate(conds):
        if i == 0 or c.logical_operator != "OR":
            if not groups:
                groups.append([])
            groups[-1].append(c)
        else:
            groups.append([c])
    return reduce(or_, [reduce(and_, [holds(c, mode) for c in g]) for g in groups])


@lru_cache(maxsize=32)
def any_deal(rules: RuleSet, mode: str = EXACT, or_logic: bool = False) -> Column:
    """True when a row matches at least one deal, null or false otherwise.

    Meant for ``where`` and ``when``, where null counts as false: the
    conditions are used as they are (not null-folded), so plain comparisons
    such as ``category = 'x'`` or ``price > 100`` stay visible to Parquet
    filter push-down.
    """
    if not rules.deals:
        return F.lit(False)
    per_deal = []
    for conds in rules.deals.values():
        if or_logic:
            per_deal.append(deal_predicate(conds, mode, True))
        else:
            per_deal.append(reduce(and_, [condition(c, mode) for c in conds]))
    return reduce(or_, per_deal)


@lru_cache(maxsize=32)
def deal_array(rules: RuleSet, mode: str = EXACT, or_logic: bool = False) -> Column:
    """Sorted array of the names of every deal a row matches (empty if none).

    The names are put in order here, and nulls are taken out without a lambda:
    functions that take one evaluate all conditions below them uncompiled.
    """
    if not rules.deals:
        return F.array().cast("array<string>")
    tagged = [F.when(deal_predicate(rules.deals[n], mode, or_logic), F.lit(n)) for n in rules.names]
    return F.array_except(F.array(*tagged), F.array(F.lit(None).cast("string")))


def tag_deals(df: DataFrame, rules: RuleSet, mode: str = EXACT, or_logic: bool = False) -> DataFrame:
    """Add ``deals``: every configured deal the row matches."""
    return df.withColumn("deals", deal_array(rules, mode, or_logic))


# From so many deals on, rows are matched through an index: compiled predicates
# of all deals would make a plan that takes longer to prepare than to run.
INDEX_FROM = 150


def fan_out(df: DataFrame, rules: RuleSet, mode: str = EXACT, or_logic: bool = False, indexed: bool | None = None) -> DataFrame:
    """One row per (row, matching deal) as ``deal_name``; unmatched rows vanish.

    All deals are evaluated in one projection over one scan; the explode of
    an empty deal list emits nothing. Many deals are looked up in an index of
    their conditions instead (``indexed``; by default from ``INDEX_FROM`` deals
    on), with the same result.
    """
    if not or_logic and (len(rules.deals) >= INDEX_FROM if indexed is None else indexed):
        from dealvault.operators import rule_index

        return rule_index.fan_out(df, rules, mode)
    # A projection of its own compiles the conditions. A plain explode would add a filter on
    # the list below that projection, which evaluates all conditions a second time.
    tagged = df.withColumn("_deals", deal_array(rules, mode, or_logic))
    return tagged.withColumn("deal_name", F.explode_outer("_deals")).where(F.col("deal_name").isNotNull()).drop("_deals")


def condition_hits(rules: RuleSet, conds: list[Condition], mode: str = EXACT) -> Column:
    """Array of (deal_name, rule_no) of the given conditions that a row satisfies."""
    hits = [
        F.when(holds(c, mode), F.struct(F.lit(c.deal_name).alias("deal_name"), F.lit(c.rule_no).alias("rule_no")))
        for c in conds
    ]
    if not hits:
        return F.array().cast("array<struct<deal_name:string,rule_no:int>>")
    return F.array_compact(F.array(*hits))
