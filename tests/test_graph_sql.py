"""Graph jobs against their SQL statements, on the sample and the odd tables."""

import pytest

from lakeloom.plans import graph_jobs as gj
from oracle import assert_same

CASES = {
    "node_triples": (gj.node_triples, gj.NODE_TRIPLES_SQL),
    "node_property_triples": (gj.node_property_triples, gj.NODE_PROPERTY_TRIPLES_SQL),
    "relation_triples": (gj.relation_triples, gj.RELATION_TRIPLES_SQL),
    "relation_property_triples": (gj.relation_property_triples, gj.RELATION_PROPERTY_TRIPLES_SQL),
    "build_rdf": (gj.build_rdf, gj.BUILD_RDF_SQL),
    "label_triples": (gj.label_triples, gj.LABEL_TRIPLES_SQL),
    "graph_vertices": (gj.graph_vertices, gj.GRAPH_VERTICES_SQL),
    "graph_edges": (gj.graph_edges, gj.GRAPH_EDGES_SQL),
    "neighbourhood_two_hops": (gj.neighbourhood_two_hops, gj.NEIGHBOURHOOD_TWO_HOPS_SQL),
    "select_subgraph": (gj.select_subgraph, gj.SELECT_SUBGRAPH_SQL),
    "filter_by_node": (gj.filter_by_node, gj.FILTER_BY_NODE_SQL),
    "filter_by_edge": (gj.filter_by_edge, gj.FILTER_BY_EDGE_SQL),
    "query_rdf_graph": (gj.query_rdf_graph, gj.QUERY_RDF_GRAPH_SQL),
    "weigh_entity_facts": (gj.weigh_entity_facts, gj.WEIGH_ENTITY_FACTS_SQL),
    "rdf_graph_export": (gj.rdf_graph_export, gj.RDF_GRAPH_EXPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    job, sql = CASES[name]
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def test_ntriples_escapes_and_types(spark):
    from lakeloom.operators import graph as g
    # Made-up triples for the test.
    rows = [("http://example.org/ontology/A B", "http://p/x", 'say "hi"\nnow\\', True, None),
            ("http://example.org/ontology/C", "http://p/y", "http://example.org/ontology/D|E", False, None),
            ("http://example.org/ontology/C", "http://p/n", "5", True, "http://www.w3.org/2001/XMLSchema#integer")]
    df = spark.createDataFrame(rows, "subject string, predicate string, object string, is_literal boolean, datatype string")
    got = sorted(r.line for r in g.ntriples_lines(df).collect())
    assert got == sorted([
        '<http://example.org/ontology/A%20B> <http://p/x> "say \\"hi\\"\\nnow\\\\" .',
        "<http://example.org/ontology/C> <http://p/y> <http://example.org/ontology/D%7CE> .",
        '<http://example.org/ontology/C> <http://p/n> "5"^^<http://www.w3.org/2001/XMLSchema#integer> .'])


def test_property_datatypes(spark, sf001):
    from lakeloom.operators import graph as g
    from pyspark.sql import functions as F
    docs = spark.read.parquet(f"{sf001}/graph_documents.parquet")
    keys = [r.key for r in docs.select(F.inline("nodes")).select(F.inline("properties")).select("key")
            .distinct().limit(1).collect()]
    typed = g.build_rdf(docs, datatypes={keys[0]: "http://www.w3.org/2001/XMLSchema#string"})
    assert typed.filter(F.col("datatype").isNotNull()).count() > 0
    assert typed.filter(F.col("datatype").isNotNull() & ~F.col("is_literal")).count() == 0
