"""Knowledge graph jobs over the ``graph_documents`` table.

The ``*_SQL`` constants state the same results in SQL over a view named
``graph_documents``; tests compare the jobs with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import entities, patterns, ranking, relations
from lakeloom.operators import graph as g
from lakeloom.session import job_dir, ship_package
from lakeloom.sources.storage import write_table, write_text_lines
from lakeloom.sources.tables import read_table

SEED = g.NAMESPACE + "Veloria"
NODE_VALUES = ["Veloria", "Kastel Group"]
EDGE_VALUES = ["LOCATED_IN", "NEAR"]
SUBGRAPH_LABEL_PART = "Tower"


def _docs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "graph_documents")


def node_triples(spark, tables):
    """Type and label triples of every node."""
    return g.node_triples(_docs(spark, tables))


def node_property_triples(spark, tables):
    """Literal triples of node properties."""
    return g.node_property_triples(_docs(spark, tables))


def relation_triples(spark, tables):
    """IRI triples of relationships."""
    return g.relation_triples(_docs(spark, tables))


def relation_property_triples(spark, tables):
    """Relationship properties attached to source nodes."""
    return g.relation_property_triples(_docs(spark, tables))


def build_rdf(spark, tables):
    """The merged RDF triple set."""
    return g.build_rdf(_docs(spark, tables))


def label_triples(spark, tables):
    """Merged triples with display labels."""
    return g.label_triples(g.build_rdf(_docs(spark, tables)))


def graph_vertices(spark, tables):
    """Vertices of the display graph."""
    return g.graph_vertices(g.label_triples(g.build_rdf(_docs(spark, tables))))


def graph_edges(spark, tables):
    """Edges of the display graph."""
    return g.graph_edges(g.label_triples(g.build_rdf(_docs(spark, tables))))


def _display_graph(spark: SparkSession, tables: str, job: str):
    """Vertices and edges written once per job, so later rounds read them from storage."""
    labelled = g.label_triples(g.build_rdf(_docs(spark, tables)))
    base = job_dir(spark, tables, job)
    v = write_table(g.graph_vertices(labelled), f"{base}/graph_vertices")
    e = write_table(g.graph_edges(labelled), f"{base}/graph_edges")
    return v, e


def neighbourhood_two_hops(spark, tables):
    """The seed entity and its first and second degree neighbours."""
    v, e = _display_graph(spark, tables, "neighbourhood_two_hops")
    return g.neighbourhood(v, e, SEED, hops=2)


def select_subgraph(spark, tables):
    """Vertices whose label contains 'Tower' and the edges among them."""
    v, e = _display_graph(spark, tables, "select_subgraph")
    return g.select_subgraph(v, e, v.filter(F.col("label").contains(SUBGRAPH_LABEL_PART)))


def filter_by_node(spark, tables):
    """Subgraph of the vertices labelled with the chosen names."""
    v, e = _display_graph(spark, tables, "filter_by_node")
    return g.filter_by_node(v, e, NODE_VALUES)


def filter_by_edge(spark, tables):
    """Subgraph of both ends of the edges with the chosen labels."""
    v, e = _display_graph(spark, tables, "filter_by_edge")
    return g.filter_by_edge(v, e, EDGE_VALUES)


def export_ntriples(spark, tables):
    """N-Triples lines of the merged graph, also written as text files."""
    lines = g.ntriples_lines(g.build_rdf(_docs(spark, tables)))
    path = f"{job_dir(spark, tables, 'export_ntriples')}/ntriples"
    write_text_lines(lines, "line", path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def rdf_graph_export(spark, tables):
    """Whole graph job: merged triples, N-Triples files, display vertices and edges.

    The triples are written once and everything else is derived from the
    written copy; every output is overwritten, so a rerun writes the same sets.
    """
    base = job_dir(spark, tables, "rdf_graph_export")
    triples = write_table(g.build_rdf(_docs(spark, tables)), f"{base}/triples")
    write_text_lines(g.ntriples_lines(triples), "line", f"{base}/ntriples")
    labelled = g.label_triples(triples)
    write_table(g.graph_vertices(labelled), f"{base}/graph_vertices")
    write_table(g.graph_edges(labelled), f"{base}/graph_edges")
    return triples


# Who designed places in which country.
PLACES_OF_DESIGNERS = [("?place", g.NAMESPACE + "DESIGNED_BY", "?designer"), ("?place", g.NAMESPACE + "LOCATED_IN", "?country"),
                       ("?country", g.RDF_TYPE, g.NAMESPACE + "Country")]


def query_rdf_graph(spark, tables):
    """Designers and the countries where their places are, by triple patterns over the merged graph."""
    triples = write_table(g.build_rdf(_docs(spark, tables)), f"{job_dir(spark, tables, 'query_rdf_graph')}/triples")
    return patterns.match_patterns(triples, PLACES_OF_DESIGNERS, ["?designer", "?country"])


def rank_graph_entities(spark, tables):
    """The entities of the merged graph by importance, and how many links lead to each."""
    return ranking.rank_entities(g.relation_triples(_docs(spark, tables)))


def weigh_entity_facts(spark, tables):
    """Every stated property value of every entity with the documents behind it, best supported first."""
    return entities.weigh_facts(_docs(spark, tables))


def merge_partner_graph(spark, tables):
    """One graph of our and a partner's documents; spellings of one name become one vertex.

    Writes the spellings with their main names, and the merged triples.
    """
    ship_package(spark)
    both = _docs(spark, tables).select("nodes", "relationships").unionByName(
        read_table(spark, tables, "partner_graphs").select("nodes", "relationships"))
    base = job_dir(spark, tables, "merge_partner_graph")
    names = write_table(entities.main_names(both), f"{base}/entity_names")
    return write_table(entities.merged_triples(both, names), f"{base}/triples")


# Extractions before this time teach how texts word relations; later texts are new.
LEARN_BEFORE = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def learn_graph_extraction(spark, tables):
    """Typed relations of new texts, by wordings learned from earlier extractions.

    Writes the wordings, the relations, their RDF triples, and precision and
    recall against what is known of the new texts.
    """
    base = job_dir(spark, tables, "learn_graph_extraction")
    graphs = _docs(spark, tables)
    texts = read_table(spark, tables, "graph_texts")
    old = graphs.filter(F.col("extracted_at") < F.lit(LEARN_BEFORE))
    types = write_table(relations.entity_types(old), f"{base}/entity_types")
    taught = texts.join(old.select("doc_id"), "doc_id", "left_semi")
    wordings = write_table(relations.learn_wordings(old, taught, types), f"{base}/wordings")
    new = texts.join(old.select("doc_id"), "doc_id", "left_anti")
    found = write_table(relations.extract_relations(new, wordings, types), f"{base}/relations")
    as_graph = found.select(F.array(F.struct("source", "target", F.col("relation_type").alias("type"), F.lit(None).alias("properties")))
                            .alias("relationships"))
    write_table(g.relation_triples(as_graph), f"{base}/triples")
    later = graphs.join(old.select("doc_id"), "doc_id", "left_anti")
    write_table(relations.extraction_quality(found, later, types), f"{base}/quality")
    return found


_NS = g.NAMESPACE
_MINT = "'" + _NS + "' || replace({0}, ' ', '_')"

NODE_TRIPLES_SQL = f"""
WITH n AS (SELECT unnest(nodes) AS n FROM graph_documents)
SELECT DISTINCT * FROM (
  SELECT {_MINT.format('n.id')} AS subject, '{g.RDF_TYPE}' AS predicate,
         '{_NS}' || n.type AS object, false AS is_literal, CAST(NULL AS VARCHAR) AS datatype
  FROM n WHERE n.id IS NOT NULL AND n.type IS NOT NULL
  UNION ALL
  SELECT {_MINT.format('n.id')}, '{g.RDFS_LABEL}', n.id, true, CAST(NULL AS VARCHAR)
  FROM n WHERE n.id IS NOT NULL)
"""

NODE_PROPERTY_TRIPLES_SQL = f"""
WITH n AS (SELECT unnest(nodes) AS n FROM graph_documents),
p AS (SELECT n.id AS id, unnest(n.properties) AS p FROM n WHERE n.id IS NOT NULL)
SELECT DISTINCT {_MINT.format('id')} AS subject, {_MINT.format('p.key')} AS predicate,
       p.value AS object, true AS is_literal, CAST(NULL AS VARCHAR) AS datatype
FROM p WHERE p.key IS NOT NULL AND p.value IS NOT NULL
"""

RELATION_TRIPLES_SQL = f"""
WITH r AS (SELECT unnest(relationships) AS r FROM graph_documents)
SELECT DISTINCT {_MINT.format('r.source')} AS subject, {_MINT.format('r.type')} AS predicate,
       {_MINT.format('r.target')} AS object, false AS is_literal, CAST(NULL AS VARCHAR) AS datatype
FROM r WHERE r.source IS NOT NULL AND r.type IS NOT NULL AND r.target IS NOT NULL
"""

RELATION_PROPERTY_TRIPLES_SQL = f"""
WITH r AS (SELECT unnest(relationships) AS r FROM graph_documents),
p AS (SELECT r.source AS source, r.type AS type, unnest(r.properties) AS p FROM r
      WHERE r.source IS NOT NULL AND r.type IS NOT NULL)
SELECT DISTINCT {_MINT.format('source')} AS subject,
       '{_NS}' || replace(type, ' ', '_') || '_' || replace(p.key, ' ', '_') AS predicate,
       p.value AS object, true AS is_literal, CAST(NULL AS VARCHAR) AS datatype
FROM p WHERE p.key IS NOT NULL AND p.value IS NOT NULL
"""

BUILD_RDF_SQL = f"""
SELECT * FROM ({NODE_TRIPLES_SQL}) UNION SELECT * FROM ({NODE_PROPERTY_TRIPLES_SQL})
UNION SELECT * FROM ({RELATION_TRIPLES_SQL}) UNION SELECT * FROM ({RELATION_PROPERTY_TRIPLES_SQL})
"""


def _clean_sql(x: str) -> str:
    return (f"CASE WHEN contains({x}, '#') THEN split_part({x}, '#', -1) "
            f"WHEN contains({x}, '/') THEN split_part({x}, '/', -1) "
            f"WHEN contains({x}, ':') THEN split_part({x}, ':', -1) ELSE {x} END")


LABEL_TRIPLES_SQL = f"""
SELECT subject, predicate, object, is_literal, {_clean_sql('subject')} AS s_label,
       {_clean_sql('predicate')} AS p_label,
       CASE WHEN is_literal THEN object ELSE {_clean_sql('object')} END AS o_label
FROM ({BUILD_RDF_SQL})
"""

GRAPH_VERTICES_SQL = f"""
WITH l AS ({LABEL_TRIPLES_SQL})
SELECT id, max(label) AS label FROM (
  SELECT subject AS id, s_label AS label FROM l UNION ALL SELECT object, o_label FROM l)
GROUP BY id
"""

GRAPH_EDGES_SQL = f"""
WITH l AS ({LABEL_TRIPLES_SQL})
SELECT subject AS src, object AS dst, max(p_label) AS label FROM l GROUP BY subject, object
"""

NEIGHBOURHOOD_TWO_HOPS_SQL = f"""
WITH e AS ({GRAPH_EDGES_SQL}), v AS ({GRAPH_VERTICES_SQL}),
adj AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
h0 AS (SELECT id, 0 AS hop FROM v WHERE id = '{SEED}'),
h1 AS (SELECT DISTINCT b AS id, 1 AS hop FROM adj JOIN h0 ON a = h0.id WHERE b NOT IN (SELECT id FROM h0)),
h2 AS (SELECT DISTINCT b AS id, 2 AS hop FROM adj JOIN h1 ON a = h1.id
       WHERE b NOT IN (SELECT id FROM h0) AND b NOT IN (SELECT id FROM h1))
SELECT * FROM h0 UNION ALL SELECT * FROM h1 UNION ALL SELECT * FROM h2
"""


def _subgraph_sql(selection: str) -> str:
    return f"""
WITH e AS ({GRAPH_EDGES_SQL}), v AS ({GRAPH_VERTICES_SQL}), s AS ({selection})
SELECT 'vertex' AS kind, id AS src, CAST(NULL AS VARCHAR) AS dst, label FROM v WHERE id IN (SELECT id FROM s)
UNION ALL
SELECT 'edge', src, dst, label FROM e WHERE src IN (SELECT id FROM s) AND dst IN (SELECT id FROM s)
"""


SELECT_SUBGRAPH_SQL = _subgraph_sql(
    f"SELECT id FROM v WHERE contains(label, '{SUBGRAPH_LABEL_PART}')")
FILTER_BY_NODE_SQL = _subgraph_sql(
    "SELECT id FROM v WHERE label IN (" + ", ".join(f"'{x}'" for x in NODE_VALUES) + ")")
FILTER_BY_EDGE_SQL = _subgraph_sql(
    "SELECT src AS id FROM e WHERE label IN (" + ", ".join(f"'{x}'" for x in EDGE_VALUES) + ") "
    "UNION SELECT dst FROM e WHERE label IN (" + ", ".join(f"'{x}'" for x in EDGE_VALUES) + ")")

RDF_GRAPH_EXPORT_SQL = BUILD_RDF_SQL

QUERY_RDF_GRAPH_SQL = f"""
WITH t AS ({BUILD_RDF_SQL})
SELECT DISTINCT d.object AS designer, l.object AS country
FROM t d JOIN t l ON d.subject = l.subject JOIN t c ON l.object = c.subject
WHERE d.predicate = '{_NS}DESIGNED_BY' AND l.predicate = '{_NS}LOCATED_IN' AND NOT l.is_literal
  AND c.predicate = '{g.RDF_TYPE}' AND c.object = '{_NS}Country' AND NOT c.is_literal
"""

WEIGH_ENTITY_FACTS_SQL = f"""
WITH d AS (SELECT DISTINCT nodes, relationships FROM graph_documents),
m AS (SELECT row_number() OVER () AS doc, nodes FROM d),
n AS (SELECT doc, unnest(nodes) AS n FROM m),
p AS (SELECT doc, n.id AS id, unnest(n.properties) AS p FROM n WHERE n.id IS NOT NULL),
f AS (SELECT {_MINT.format('id')} AS subject, {_MINT.format('p.key')} AS predicate, p.value AS object,
             count(DISTINCT doc) AS documents
      FROM p WHERE p.key IS NOT NULL AND p.value IS NOT NULL GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY subject, predicate ORDER BY documents DESC, object) AS INTEGER) AS rank
FROM f
"""
