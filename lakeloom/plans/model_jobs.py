"""Jobs that run text through prompt chains, extraction rules or a caller's model.

Without a model they use deterministic offline stand-ins (a lead-sentence
model and capitalised-name rules), so they run anywhere; pass a real model
callable to the operator functions to use one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import extraction as ex
from lakeloom.operators import graph as g
from lakeloom.operators import payloads
from lakeloom.operators.prompts import KeySentenceModel, apply_prompts
from lakeloom.session import job_dir
from lakeloom.sources.storage import write_table
from lakeloom.sources.tables import read_table

# The two prompts of the news digest: a summary, then an analysis of that summary.
SUMMARY_PROMPT = "Summarize the latest news on this topic in a few sentences.\nText:\n{text}"
ANALYSIS_PROMPT = "Analyze the trends and implications in this summary.\nText:\n{summary}"
# The digest conversation: the topic, the summary and the analysis, at most three turns.
DIGEST_TURNS = 3


def prepare_documents(spark, tables):
    """Blank documents flagged, the others kept unchanged (no cleaner)."""
    return ex.prepare_documents(read_table(spark, tables, "documents"))


PREPARE_DOCUMENTS_SQL = """
SELECT doc_id, CASE WHEN text IS NULL OR regexp_full_match(text, '\\s*') THEN 'blank' ELSE 'ok' END AS status,
       text FROM documents
"""


def apply_prompts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Summary then analysis prompts on every document, through the offline stand-in model."""
    docs = read_table(spark, tables, "documents").filter(F.col("text").isNotNull())
    out = apply_prompts(docs, [("summary", SUMMARY_PROMPT), ("analysis", ANALYSIS_PROMPT)],
                        KeySentenceModel(), "doc_id", ["text"])
    return write_table(out, f"{job_dir(spark, tables, 'apply_prompts')}/replies")


def news_digest_chain(spark, tables):
    """Each document as a topic: a three-turn digest conversation (topic, summary, analysis)."""
    replies = apply_prompts_job(spark, tables)
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    turns = [
        docs.select(F.col("doc_id").alias("conv_id"), F.lit(1).alias("turn"), F.lit("user").alias("role"),
                    F.col("text")),
        replies.select(F.col("doc_id").alias("conv_id"), F.lit(2).alias("turn"),
                       F.lit("digest_writer").alias("role"), F.col("summary").alias("text")),
        replies.select(F.col("doc_id").alias("conv_id"), F.lit(3).alias("turn"),
                       F.lit("analyst").alias("role"), F.col("analysis").alias("text")),
    ]
    convo = reduce(DataFrame.unionByName, turns[:DIGEST_TURNS])
    return convo.join(replies.select(F.col("doc_id").alias("conv_id"), "error"), "conv_id", "left")


def extract_graph(spark, tables):
    """Entities and relations of every document by the default pattern rules."""
    return ex.extract_by_rules(read_table(spark, tables, "documents"))


def text_to_rdf_graph(spark, tables):
    """Text to graph: prepare documents, triage agent replies, extract, build the RDF set.

    Documents that are not blank, and the text argument of every reply that
    calls the registered tool, are extracted with the pattern rules; the
    triples of both are merged into one set.
    """
    base = job_dir(spark, tables, "text_to_rdf_graph")
    docs = ex.prepare_documents(read_table(spark, tables, "documents")).filter(F.col("status") == "ok")
    calls = (payloads.triage(read_table(spark, tables, "model_replies"))
             .filter(F.col("kind") == "call")
             .select((-F.col("reply_id") - 1).alias("doc_id"), F.col("arg_text").alias("text")))
    texts = docs.select("doc_id", "text").unionByName(calls)
    graphs = write_table(ex.extract_by_rules(texts), f"{base}/graph_documents")
    return write_table(g.build_rdf(graphs), f"{base}/triples")
