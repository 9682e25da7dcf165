"""Entities and relations from text: by pattern rules, or by a caller-supplied model.

Both produce graph documents in the shape the RDF builder reads:
``(doc_id, nodes ARRAY<STRUCT<id, type, properties>>, relationships
ARRAY<STRUCT<source, target, type, properties>>)``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.columns import is_blank
from lakeloom.operators.prompts import Model, apply_prompts

_PROPS = T.ArrayType(T.StructType([T.StructField("key", T.StringType()),
                                   T.StructField("value", T.StringType())]))
NODE_TYPE = T.ArrayType(T.StructType([
    T.StructField("id", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("properties", _PROPS)]))
RELATION_TYPE = T.ArrayType(T.StructType([
    T.StructField("source", T.StringType()), T.StructField("target", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("properties", _PROPS)]))


@dataclass
class PatternRules:
    """Caller-given extraction rules.

    ``entities`` maps an entity type to a Java regular expression whose
    whole match is an entity id.  Consecutive entities of one sentence are
    linked by ``relation`` (only neighbours, so a sentence with n entities
    gives n - 1 relations, never all pairs).
    """

    entities: dict[str, str] = field(default_factory=lambda: {
        # Runs of capitalised words, such as a place or an organisation name.
        "Entity": r"\p{Lu}[\p{Ll}\p{Lu}'-]+(?:[ ]\p{Lu}[\p{Ll}\p{Lu}'-]+)*"})
    relation: str = "MENTIONED_WITH"
    sentence_end: str = r"(?<=[.!?])\s+|\n+"


def extract_by_rules(docs: DataFrame, rules: PatternRules | None = None,
                     text: str = "text") -> DataFrame:
    """Graph documents from pattern rules, computed inside each document's row (no shuffle)."""
    rules = rules or PatternRules()
    sentences = F.split(F.col(text), rules.sentence_end, -1)

    def typed(t: str):
        return lambda x: F.struct(x.alias("id"), F.lit(t).alias("type"))

    def entities(sentence: Column) -> Column:
        per_type = [F.transform(F.regexp_extract_all(sentence, F.lit(p), 0), typed(t))
                    for t, p in rules.entities.items()]
        return F.flatten(F.array(*per_type))

    def neighbours(e: Column) -> Column:
        return F.transform(
            F.when(F.size(e) >= 2, F.sequence(F.lit(1), F.size(e) - 1)).otherwise(F.array().cast("array<int>")),
            lambda k: F.struct(F.get(e, k - 1)["id"].alias("source"), F.get(e, k)["id"].alias("target")))

    staged = (docs.filter(~is_blank(F.col(text)))
              .select("doc_id", F.transform(sentences, entities).alias("_e")))
    no_props = F.array().cast(_PROPS)
    nodes = F.transform(F.array_distinct(F.flatten("_e")), lambda n: F.struct(
        n["id"].alias("id"), n["type"].alias("type"), no_props.alias("properties")))
    rels = F.transform(F.array_distinct(F.flatten(F.transform("_e", neighbours))), lambda r: F.struct(
        r["source"].alias("source"), r["target"].alias("target"),
        F.lit(rules.relation).alias("type"), no_props.alias("properties")))
    return staged.select("doc_id", nodes.cast(NODE_TYPE).alias("nodes"),
                         rels.cast(RELATION_TYPE).alias("relationships"))


EXTRACTION_PROMPT = (
    "Extract entities and relations from the text. Reply with JSON only: "
    '{{"nodes": [{{"id": ..., "type": ..., "properties": {{}}}}], '
    '"relationships": [{{"source": ..., "target": ..., "type": ..., "properties": {{}}}}]}}\n'
    "Text:\n{text}")

_REPLY_SCHEMA = ("struct<nodes: array<struct<id: string, type: string, properties: map<string,string>>>, "
                 "relationships: array<struct<source: string, target: string, type: string, "
                 "properties: map<string,string>>>>")


def _props(m: Column) -> Column:
    return F.transform(F.map_entries(F.coalesce(m, F.create_map().cast("map<string,string>"))),
                       lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))


def extract_by_model(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Graph documents from a model's JSON replies; unusable replies give empty graphs and an error."""
    replies = apply_prompts(docs.filter(~is_blank(F.col(text))), [("reply", EXTRACTION_PROMPT)],
                            model, "doc_id", [text])
    parsed = replies.withColumn("_g", F.from_json("reply", _REPLY_SCHEMA))
    return parsed.select(
        "doc_id",
        F.coalesce(F.transform("_g.nodes", lambda n: F.struct(
            n["id"].alias("id"), n["type"].alias("type"), _props(n["properties"]).alias("properties"))),
            F.array()).cast(NODE_TYPE).alias("nodes"),
        F.coalesce(F.transform("_g.relationships", lambda r: F.struct(
            r["source"].alias("source"), r["target"].alias("target"), r["type"].alias("type"),
            _props(r["properties"]).alias("properties"))), F.array()).cast(RELATION_TYPE)
        .alias("relationships"),
        F.when(F.col("_g.nodes").isNull() & F.col("_g.relationships").isNull()
               & F.col("error").isNull(), F.lit("unparsable reply"))
        .otherwise(F.col("error")).alias("error"))


def prepare_documents(docs: DataFrame, cleaner: Model | None = None, text: str = "text") -> DataFrame:
    """(doc_id, status, text): blank texts are flagged, others optionally cleaned.

    A cleaner's blank or null output keeps the original text.
    """
    flagged = docs.select("doc_id", F.when(is_blank(F.col(text)), F.lit("blank"))
                          .otherwise(F.lit("ok")).alias("status"), F.col(text).alias("text"))
    if cleaner is None:
        return flagged
    ok = flagged.filter(F.col("status") == "ok")
    cleaned = apply_prompts(ok, [("cleaned", "{text}")], cleaner, "doc_id", ["text"])
    merged = ok.join(cleaned.select("doc_id", "cleaned"), "doc_id", "left").select(
        "doc_id", "status",
        F.when(is_blank(F.col("cleaned")), F.col("text")).otherwise(F.col("cleaned")).alias("text"))
    return merged.unionByName(flagged.filter(F.col("status") == "blank"))
