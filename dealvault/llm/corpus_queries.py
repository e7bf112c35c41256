"""Each text operator applied to its whole table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealvault.llm import byte_bpe, fill_middle, language_id, line_windows, ordinal_quality, packing, rule_ledger, simhash_links, source_mix, spaced_seeds, suffix_levels, warc_archive


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def vocabulary(folder: str | None = None) -> list[bytes]:
    """Tokens of the multilingual byte-level vocabulary in ``folder`` (default: the one TOKENIZER_DIR names)."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes that they decode to."""
    tokens = vocabulary()
    encoded = byte_bpe.encode(_table(spark, tables, "documents"), tokens, keep=["doc_id"])
    summed = encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"), "token_ids")
    decoded = byte_bpe.decode(summed, tokens, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade, chance of the top grade and selection of every document, learned from the labels."""
    documents = _table(spark, tables, "documents")
    model = ordinal_quality.fit_ratings(documents, ratings(spark, tables))
    return ordinal_quality.grade_documents(documents, model, keep=["doc_id"])


def ratings(spark: SparkSession, tables: str) -> DataFrame:
    return _table(spark, tables, "labels").select("doc_id", ordinal_quality.rating(F.col("quality"), F.col("toxic")).alias("grade"))


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Records of the page archive, as read back from its files."""
    records = warc_archive.archive_and_read(_table(spark, tables, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements and failed rules of every document, and whether the strict policy keeps it."""
    rows = rule_ledger.ledger(_table(spark, tables, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rule_ledger.fails(rule_ledger.POLICIES["base"]).alias("base_failed"), (~rule_ledger.fails(rule_ledger.POLICIES["strict-1"])).alias("kept"), "failures",
    )


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the learning."""
    documents = _table(spark, tables, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    prototypes = language_id.learn_prototypes(documents.where(~F.coalesce("held_out", F.lit(True))))
    return language_id.identify(documents, prototypes, keep=["doc_id", "held_out"])


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_links.near_duplicates(_table(spark, tables, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark passages, with the item and the overlap."""
    return spaced_seeds.benchmark_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark")).drop("content")


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the passages that earlier documents have already."""
    return line_windows.drop_repeated_lines(_table(spark, tables, "documents").select("doc_id", "text"))


def repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without byte strings that the corpus has twice."""
    found = suffix_levels.remove_repeats(_table(spark, tables, "documents"), 200)
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows of 2,048 token ids."""
    return packing.pack(byte_bpe.encode(_table(spark, tables, "documents"), vocabulary(), keep=["doc_id"]))


def fill_in_middle(spark: SparkSession, tables: str) -> DataFrame:
    """Form, cuts and digests of every document, rearranged for filling in its middle and restored."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    out = fill_middle.rearrange(documents, keep=["doc_id"])
    restored = fill_middle.restored(F.col("output"), F.col("form"))
    return out.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix to the sources' target weights takes."""
    placed, mixed = source_mix.mix(_table(spark, tables, "documents"))
    return source_mix.tokens_taken(placed, mixed).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
