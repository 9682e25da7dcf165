"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import decontamination, jobs, language_id, packing, secret_scan, simhash
from lakeloom.sources.storage import written
from lakeloom.operators.iterate import spread


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; a missing language is filled in."""
    model = language_id.fit(docs)
    # The row travels as one column, so none of its names can clash.
    rows = spread(docs).select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), "text")
    found = language_id.identify(rows, model).filter(~F.col("rejected"))
    lang = F.coalesce(F.col("row")["lang"], "lang_pred").alias("lang")
    return found.select(*[lang if c == "lang" else F.col("row").getField(c).alias(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_of_each(docs, shingle=3, max_bits=3)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, jobs.table(spark, sf_dir, "benchmark"))


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secret_scan.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return packing.pack(docs, jobs.tokenizer("word_bpe_49k.json"), capacity=2048, end_id=0)


STAGES = [
    ("language", known_language),
    ("near_duplicates", distinct_documents),
    ("decontamination", no_benchmark_items),
    ("secrets", no_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each is written and read again."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
