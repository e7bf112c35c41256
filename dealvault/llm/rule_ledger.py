"""Quality rules as a ledger: every rule is evaluated once, policies only read its bits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealvault.llm.expressions import once, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Each rule's failure, from the measurements; its place in this list is its bit. Add new rules at the end.
RULES = [
    ("few_words", "n_words < 10"),
    ("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_dup_lines > 2 and 100 * n_dup_lines > 30 * n_lines"),
    ("odd_word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("shouting", "all_capitals"),
]

#: Versions of the policy, each a list of the rules that reject a document. A published version never changes.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "strict-1": ["few_words", "repeated_words", "symbols", "repeated_lines", "odd_word_length", "shouting"],
}


def mask(rules: list[str]) -> int:
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in rules)


def _repeat_words(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside a window of ``WINDOW`` words that the text has twice or more."""
    df = once(df, hashes=F.transform("words", lambda w: F.xxhash64(w))).drop("words")
    windows = F.transform("hashes", lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, WINDOW)]))
    df = once(df, windows=F.slice(windows, F.lit(1), F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)))).drop("hashes")
    # Most texts repeat nothing; only the others are sorted.
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    df = once(df, sorted=F.when(some, F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))).drop("windows")
    twin = F.filter("sorted", lambda e, k: (e["w"] == F.get("sorted", k - 1)["w"]) | (e["w"] == F.get("sorted", k + 1)["w"]))
    df = once(df, starts=F.sort_array(F.transform(twin, lambda e: e["i"]))).drop("sorted")
    new = F.transform("starts", lambda start, k: F.least(F.coalesce(F.get("starts", k + 1) - start, F.lit(WINDOW)), F.lit(WINDOW)))
    return df.withColumn("n_repeat_words", F.coalesce(F.aggregate(new, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")).drop("starts")


def ledger(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its measurements, and ``failures`` with a bit for each failed rule.

    A null text has no words.
    """
    rows = documents.select(F.col(id_column), F.coalesce(F.col(text), F.lit("")).alias("body"))
    rows = once(rows, words=words(F.col("body")), lines=F.filter(F.split("body", "\n"), lambda line: line.rlike("[^ \\t\\n\\x0B\\f\\r]")))
    rows = rows.select(
        id_column,
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        ((F.upper("body") == F.col("body")) & (F.lower("body") != F.col("body"))).alias("all_capitals"),
    )
    rows = _repeat_words(rows)
    bits = [F.when(F.expr(failure), F.lit(1 << i)).otherwise(0).cast("long") for i, (_, failure) in enumerate(RULES)]
    total: Column = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return rows.withColumn("failures", total)


def fails(rules: list[str]) -> Column:
    """Whether a ledger row fails any of the rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(rules)).cast("long")) != 0


def ablation(rows: DataFrame, rules: list[str]) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects."""
    failed = F.col("failures").bitwiseAND(F.lit(mask(rules)).cast("long"))
    totals = rows.groupBy(failed.alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    bits = F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("long").alias("bit")) for r in rules]))
    each = totals.select("failed", "n", bits)
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this"),
    )
