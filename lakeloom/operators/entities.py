"""What documents say about entities: weighed facts, and one identity for all spellings of a name."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.operators import graph as g

_NOT_WORD = regex.compile(r"[^\p{L}\p{Nd}]+")


def weigh_facts(docs: DataFrame, namespace: str = g.NAMESPACE) -> DataFrame:
    """(subject, predicate, object, documents, rank): property values by the documents that state them.

    Documents with equal nodes and relationships count as one, whatever their id, and a
    document counts once per triple.  Rank 1 is the best supported value of a
    subject's predicate, ties by the smallest text.

    Only a digest of each document travels with its triples; the counts are summed
    before the last shuffle, so a hub's facts don't meet in one task before that.
    """
    # JSON text leaves out null fields, so null equals null and nothing else.
    content = F.md5(F.to_json(F.struct("nodes", "relationships")))
    nodes = (docs.select(content.alias("content"), F.inline_outer("nodes")).filter(F.col("id").isNotNull())
             .select("content", "id", F.inline_outer("properties"))
             .filter(F.col("key").isNotNull() & F.col("value").isNotNull()))
    stated = nodes.select(g.mint(F.col("id"), namespace).alias("subject"), g.mint(F.col("key"), namespace).alias("predicate"),
                          F.col("value").alias("object"), "content")
    counted = (stated.distinct().groupBy("subject", "predicate", "object")
               .agg(F.count("*").alias("documents")))
    best = Window.partitionBy("subject", "predicate").orderBy(F.desc("documents"), "object")
    return counted.withColumn("rank", F.row_number().over(best).cast("int"))


def comparison_form(name: str) -> str:
    """A name without accents, case, punctuation and repeated spaces (compatibility forms unified)."""
    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.category(c).startswith("M"))
    return _NOT_WORD.sub(" ", plain.lower()).strip(" ")


def _mentions(docs: DataFrame) -> DataFrame:
    """(name, mentions): every node id and relationship end, each occurrence counted."""
    names = [docs.select(F.explode("nodes").alias("x")).select(F.col("x.id").alias("name")),
             docs.select(F.explode("relationships").alias("x")).select(F.explode(F.array("x.source", "x.target")).alias("name"))]
    return (reduce(DataFrame.unionByName, names).filter(F.col("name").isNotNull())
            .groupBy("name").agg(F.count("*").alias("mentions")))


def main_names(docs: DataFrame) -> DataFrame:
    """(name, main_name, mentions): every spelling with the most mentioned one of its entity.

    Spellings belong together when their :func:`comparison_form` is equal; a name without
    letters and digits stands alone.  Ties go to the smallest text.  Names are counted first,
    so only distinct names reach the Python workers, and the best spelling of a form is
    found by an aggregate, however many spellings share it.
    """
    def forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            form = [comparison_form(n) for n in batch.column("name").to_pylist()]
            yield batch.append_column("form", pa.array(form, pa.string()))

    named = _mentions(docs).mapInArrow(forms, "name string, mentions bigint, form string")
    named = named.withColumn("form", F.when(F.col("form") == "", F.concat(F.lit(" "), "name")).otherwise(F.col("form")))
    # The greatest count, then the smallest text: -mentions first makes both a minimum.
    best = named.groupBy("form").agg(F.min(F.struct(-F.col("mentions"), "name"))["name"].alias("main_name"))
    return named.join(best, "form").select("name", "main_name", "mentions")


def merged_triples(docs: DataFrame, names: DataFrame, namespace: str = g.NAMESPACE) -> DataFrame:
    """The triples of ``build_rdf`` with every entity minted under its main name.

    Labels keep the spelling of the node they come from, so a merged vertex has one
    label per spelling.  ``names`` is what :func:`main_names` gives for the documents.
    """
    main = names.select("name", "main_name")
    nodes = (docs.select(F.explode("nodes").alias("x")).filter("x.id is not null")
             .join(main, F.col("x.id") == F.col("name")))
    ends = main.select(F.col("name").alias("target_name"), F.col("main_name").alias("main_target"))
    relations = (docs.select(F.explode("relationships").alias("x")).filter("x.source is not null")
                 .join(main, F.col("x.source") == F.col("name")).join(ends, F.col("x.target") == F.col("target_name"), "left"))
    # One entity or relationship per row, in the form the triple builders read.
    node_rows = nodes.select(F.array(F.struct(F.col("main_name").alias("id"), "x.type", "x.properties")).alias("nodes"))
    relation_rows = relations.select(F.array(F.struct(
        F.col("main_name").alias("source"), F.col("main_target").alias("target"), "x.type", "x.properties")).alias("relationships"))
    types = g.node_triples(node_rows, namespace, distinct=False).filter(F.col("predicate") != g.RDFS_LABEL)
    labels = nodes.select(g.mint(F.col("main_name"), namespace).alias("subject"), F.lit(g.RDFS_LABEL).alias("predicate"),
                          F.col("x.id").alias("object"), F.lit(True).alias("is_literal"), F.lit(None).cast("string").alias("datatype"))
    parts = [types, labels, g.node_property_triples(node_rows, namespace, distinct=False),
             g.relation_triples(relation_rows, namespace, distinct=False),
             g.relation_property_triples(relation_rows, namespace, distinct=False)]
    return reduce(DataFrame.unionByName, parts).distinct()
