"""Jobs over the corpus tables: read a folder of tables, apply one operator, return its report."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import (decontamination, language_id, packing, passages, quality_ledger, repeats, secret_scan,
                          simhash, surrogates, token_counts, warc)
from lakeloom.sources.storage import new_folder
from lakeloom.operators.iterate import spread
from lakeloom.session import ship_package

# The key of surrogates; without it every run draws a new one that nobody keeps.
SURROGATE_KEY = "SURROGATE_KEY"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder; also makes this package importable on the workers."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(table(spark, tables_dir, "documents").select("doc_id", "text"))


def tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and report what reading them back gives."""
    pages = table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"),
        F.coalesce("html", F.lit("")).alias("payload"))
    folder = new_folder(spark, "archives")
    warc.write_archives(warc.mark_revisits(spread(pages)), f"{folder}/streams", date="2026-01-01T00:00:00Z")
    sidecars = warc.normalise(warc.archive_paths(spark, f"{folder}/streams"), f"{folder}/normalised")
    return warc.read_records(sidecars, keep_payload=False).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token count of every document, and where a 1,024-token budget cuts it."""
    return token_counts.count_tokens(_texts(spark, tables_dir), tokenizer("byte_bpe_50k.json"), limit=1024)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out quarter."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit(docs.filter(~held_out))
    return (language_id.identify(spread(docs.select("doc_id", "text")), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain, also with other numbers, names or units."""
    return decontamination.find_leaks(_texts(spark, tables_dir), table(spark, tables_dir, "benchmark"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts, places, and a digest of the pattern matches."""
    found = secret_scan.find_secrets(_texts(spark, tables_dir))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
              for kind in secret_scan.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_text("base_spans"), 256).alias("base_sha256"),
                        secret_scan.span_text("secret_spans").alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements, failed rules and whether the current policy keeps every document."""
    failed = ~quality_ledger.passes("base")
    return quality_ledger.measure(_texts(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        quality_ledger.passes("2026-1").alias("kept"), "failures")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into as few 2,048-token training sequences as possible."""
    return packing.pack(_texts(spark, tables_dir), tokenizer("word_bpe_49k.json"), capacity=2048, end_id=0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps when passages of 50 bytes from earlier documents are removed."""
    found = repeats.remove_repeats(_texts(spark, tables_dir), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps when passages of 13 words from earlier documents are removed."""
    found = passages.remove_passages(_texts(spark, tables_dir), length=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_texts(spark, tables_dir), shingle=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def private_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    key = os.environ.get(SURROGATE_KEY, "").encode() or secrets.token_bytes(32)
    return surrogates.with_surrogates(_texts(spark, tables_dir), key)
