"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealvault.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once to a new shared folder: cuts the lineage and survives lost executors."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
