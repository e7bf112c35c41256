"""From raw documents to token ids: grade, drop repeats, decontaminate, encode.

Each stage takes the documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealvault.llm import byte_bpe, corpus_queries, line_windows, ordinal_quality, simhash_links, spaced_seeds
from dealvault.llm.expressions import content_key
from dealvault.session import fresh_dir


def _packed(docs: DataFrame) -> DataFrame:
    """Id and text, with all columns as they are in one more, out of reach of the names that operators add."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document row"))


def _unpacked(df: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them ``changed``."""
    columns = {c: F.col("text") if c == "text" else F.col(f"`document row`.`{c}`") for c in docs.columns}
    return df.select(*[changed.get(c, column).alias(c) for c, column in columns.items()])


def select_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the ordinal classifier, fitted on the labelled ones among them, selects."""
    model = ordinal_quality.fit_ratings(docs, corpus_queries.ratings(spark, tables))
    return _unpacked(ordinal_quality.grade_documents(_packed(docs), model).where("kept"), docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that repeat an earlier passage; those with nothing else left go.

    ``n_chars``, if there is one, follows the text.
    """
    out = line_windows.drop_repeated_lines(_packed(docs)).where("removed_lines = 0 or text rlike '\\\\S'")
    if "n_chars" not in docs.columns:
        return _unpacked(out, docs)
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("`document row`.n_chars"))
    return _unpacked(out, docs, n_chars=length.cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the least id of each group of near-duplicates.

    Different texts under one id, or without one, are documents of their own:
    the hash of the text decides between them. A missing id comes last.
    """
    keyed = _packed(docs).withColumn("document key", F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), content_key(F.col("text")).alias("content")))
    groups = simhash_links.near_duplicates(keyed, id_column="document key")
    first = groups.where(F.col("document key") == F.col("component_id")).select("document key").distinct()
    return keyed.join(first, "document key", "left_semi").dropDuplicates(["document key"]).transform(_unpacked, docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return spaced_seeds.without_benchmark(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with their token ids."""
    return byte_bpe.encode(docs, corpus_queries.vocabulary())


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", drop_repeated_passages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a tables folder; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        out = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
