"""Derived tables that are replaced whole or in parts, never half-written for readers.

New rows go to a folder of their own. A small version table then names the
folders that make up the table, so a reader sees either all old rows or all new
ones, and a rebuild that fails leaves the old rows in place. Folders of
earlier versions stay for running readers; ``unused`` lists them for clean-up.
One writer at a time may replace a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealvault.sources.tables import exists, folder_names

VERSION = "part string, folder string"
WHOLE = ""


def version(spark: SparkSession, root: str) -> int:
    """Number of the last finished version; 0 if there is none."""
    numbers = sorted((int(n) for n in folder_names(spark, f"{root}/versions")), reverse=True)
    return next((n for n in numbers if exists(spark, f"{root}/versions/{n}/_SUCCESS")), 0)


def folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each part of the table."""
    last = version(spark, root)
    if not last:
        return {}
    return {r.part: r.folder for r in spark.read.schema(VERSION).parquet(f"{root}/versions/{last}").collect()}


def read(spark: SparkSession, root: str, schema, parts: list[str] | None = None) -> DataFrame:
    """The table, or the named parts of it; empty before its first version."""
    found = [folder for part, folder in folders(spark, root).items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def publish(spark: SparkSession, root: str, current: dict[str, str]) -> None:
    """Make these the parts of the table and their folders."""
    rows = spark.createDataFrame(sorted(current.items()), VERSION).coalesce(1)
    rows.write.mode("overwrite").parquet(f"{root}/versions/{version(spark, root) + 1}")


def replace(df: DataFrame, root: str) -> DataFrame:
    """Replace the whole table, compacted into few large files; returns its stored rows.

    The rebalance hint lets adaptive execution size the files (about
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each).
    """
    folder = f"{root}/data/{uuid.uuid4().hex}"
    df.hint("rebalance").write.parquet(folder)
    publish(df.sparkSession, root, {WHOLE: folder})
    return read(df.sparkSession, root, df.schema)


def replace_parts(df: DataFrame, root: str, column: str, parts: list) -> None:
    """Replace the parts named by the values ``parts`` of ``column`` with the rows of ``df``; all others stay as they are."""
    spark, folder = df.sparkSession, f"{root}/data/{uuid.uuid4().hex}"
    df.where(F.col(column).isin(parts)).hint("rebalance", column).write.partitionBy(column).parquet(folder)
    kept = {part: old for part, old in folders(spark, root).items() if part not in map(str, parts)}
    written = [name for name in folder_names(spark, folder) if "=" in name]
    publish(spark, root, kept | {name.split("=", 1)[1]: f"{folder}/{name}" for name in written})


def unused(spark: SparkSession, root: str) -> list[str]:
    """Data folders that the current version does not use."""
    used = {path.removeprefix(f"{root}/data/").split("/")[0] for path in folders(spark, root).values()}
    return [f"{root}/data/{name}" for name in folder_names(spark, f"{root}/data") if name not in used]
