"""Typed readers for the input tables.

Every read passes an explicit schema, so a folder of Parquet files keeps the
same types whatever the files infer (a deal partition named ``007`` stays text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dealvault import schemas
from dealvault.session import prepare

SCHEMAS = {
    "products": schemas.PRODUCTS,
    "product_changes_log": schemas.CHANGE_LOG,
    "change_messages": schemas.MESSAGES,
    "consumer_commits": schemas.CONSUMER_COMMITS,
    "deal_rules": schemas.RULES,
    "loaded_deals": schemas.LOADED_DEALS,
    "sparse_landing": schemas.SPARSE_LANDING,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_optional(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table that may not exist yet; a missing table reads as empty.

    Only absence is forgiven: any other read error propagates.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in ``path``; none if it does not exist."""
    fs, hpath = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def spread_for_cpu(df: DataFrame, *cols: str) -> DataFrame:
    """Spread rows over all cores before CPU-heavy work (JSON parsing, rule matching).

    A scan yields one task per file split; a large unsplittable input (one
    Parquet row group, one gzip file) would leave every core but one idle.
    Only then are rows hashed on ``cols`` (a near-unique key, so no group can
    pile up; round-robin when none is given) into ``defaultParallelism``
    tasks. An input that already has enough splits is left as it is.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *cols) if cols else df.repartition(target)
