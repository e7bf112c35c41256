"""Stages of the text pipeline over small rows."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

from .texts import sentence


def test_texts_that_share_an_id_or_have_none_stay_apart(spark):
    rng = random.Random(8)
    a, b, c, d, e = (sentence(rng, 60) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (5, c), (5, d), (1, d), (7, e), (None, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert out.columns == docs.columns
    assert {tuple(r) for r in out.collect()} == {(None, a), (None, b), (5, c), (1, d), (7, e)} and out.count() == 5


def test_stages_leave_the_columns_of_documents_alone(spark, small_tables):
    """Columns named like those that the operators add, or with a dot, keep their made-up values."""
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").limit(80)
    names = ["kept", "expected_grade", "removed_lines", "content", "component_id", "id", "lines", "a.b"]
    own = docs.drop("n_chars").select("*", *[F.concat(F.lit(f"{n} of "), F.col("doc_id")).alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, own, small_tables)
        assert out.columns == own.columns, name
        rows = out.collect()
        assert rows and all(r[n] == f"{n} of {r.doc_id}" for r in rows for n in names), name
