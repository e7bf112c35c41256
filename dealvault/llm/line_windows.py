"""Removal of repeated passages by windows of consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealvault.llm.expressions import content_key, once

LINES = 3


def _covered(starts: str) -> Column:
    return F.flatten(F.transform(starts, lambda at: F.sequence(at, at + (LINES - 1))))


def repeated_windows(rows: DataFrame) -> DataFrame:
    """(``id``, ``content``, ``later_starts``): places of windows that the corpus has at an earlier place too.

    ``rows`` has ``id``, ``content`` and ``text``. Windows without a visible
    character do not count. The first place is the least by id, then by position.
    """
    lines = once(rows.select("id", "content", "text"), lines=F.split("text", "\n")).drop("text")
    each = lines.where(F.size("lines") >= LINES).select("id", "content", "lines", F.posexplode("lines").alias("at", "line"))
    window = [F.col("line"), *[F.get("lines", F.col("at") + k) for k in range(1, LINES)]]
    windows = each.where((F.col("at") <= F.size("lines") - LINES) & F.concat(*window).rlike("\\S")).select(
        "id", "content", "at", F.xxhash64(*window).alias("h1"), F.hash(*window).alias("h2")
    )
    place = F.struct("id", "content", "at")
    repeated = windows.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    later = windows.join(repeated, ["h1", "h2"]).where(place != F.col("first"))
    return later.groupBy("id", "content").agg(F.collect_set("at").alias("later_starts"))


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with the lines of later occurrences taken out of ``text``, and how many (``removed_lines``).

    Every line that a later occurrence of a window covers goes, also where it
    belongs to another window's first occurrence: an equal line stands at an
    earlier place, so the first of them always stays. Texts of fewer than three
    lines, and null texts, stay as they are. Rows that share id and text are one
    document stored more than once and get the same result.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(text).alias("text"), content_key(F.col(text)).alias("content"))
    marks = repeated_windows(rows).withColumnsRenamed({"id": "id2", "content": "content2"})
    both = rows.join(marks, F.col("id").eqNullSafe(F.col("id2")) & (F.col("content") == F.col("content2")), "left")
    both = once(both.select("row", "text", "later_starts"), lines=F.when(F.col("later_starts").isNotNull(), F.split("text", "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), _covered("later_starts"))
    both = once(both, kept=F.when(F.col("lines").isNotNull(), kept))
    new = F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n")
    out = both.select("row", F.coalesce(new, F.col("text")).alias("new"), F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("removed"))
    columns = [F.col("new").alias(c) if c == text else F.col(f"row.`{c}`") for c in documents.columns if c != "removed_lines"]
    return out.select(*columns, F.when(F.col("removed") > 0, F.col("removed")).otherwise(0).cast("long").alias("removed_lines"))
