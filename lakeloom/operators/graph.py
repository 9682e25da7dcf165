"""RDF triples from extracted graph documents, and the labelled display graph.

Graph documents hold arrays of nodes and relationships.  Triples are
produced with generators (``inline``/``explode``) inside each document's row,
so the only shuffles are the final ``distinct`` and the vertex and edge
groupings, all of which aggregate partially before shuffling (hub
entities and type IRIs do not pile up in one task).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.iterate import checkpointed

# Namespace of minted IRIs and the two RDF vocabulary predicates used.
NAMESPACE = "http://example.org/ontology/"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
RDFS_LABEL = "http://www.w3.org/2000/01/rdf-schema#label"

TRIPLE_COLUMNS = ["subject", "predicate", "object", "is_literal", "datatype"]


def mint(x: Column, namespace: str = NAMESPACE) -> Column:
    """IRI of an id: the namespace, then the id with each U+0020 replaced by '_'."""
    return F.concat(F.lit(namespace), F.replace(x, F.lit(" "), F.lit("_")))


def _triple(s: Column, p: Column, o: Column, literal: bool, datatype: Column | None = None) -> list[Column]:
    dt = datatype if datatype is not None else F.lit(None).cast("string")
    return [s.alias("subject"), p.alias("predicate"), o.alias("object"),
            F.lit(literal).alias("is_literal"), dt.alias("datatype")]


def _datatype_of(key: Column, datatypes: dict[str, str] | None) -> Column | None:
    """XSD datatype IRI of a property key from a caller's key-to-type mapping."""
    if not datatypes:
        return None
    m = F.create_map(*[F.lit(x) for kv in datatypes.items() for x in kv])
    return F.try_element_at(m, key)


def _nodes(docs: DataFrame) -> DataFrame:
    return docs.select(F.inline_outer("nodes")).filter(F.col("id").isNotNull())


def _relations(docs: DataFrame) -> DataFrame:
    return (docs.select(F.inline_outer("relationships"))
            .filter(F.col("source").isNotNull() & F.col("type").isNotNull()))


def node_triples(docs: DataFrame, namespace: str = NAMESPACE, distinct: bool = True) -> DataFrame:
    """Type and label triples per node; node types keep their spaces."""
    n = _nodes(docs)
    typed = n.filter(F.col("type").isNotNull()).select(
        *_triple(mint(F.col("id"), namespace), F.lit(RDF_TYPE),
                 F.concat(F.lit(namespace), F.col("type")), False))
    labels = n.select(*_triple(mint(F.col("id"), namespace), F.lit(RDFS_LABEL), F.col("id"), True))
    out = typed.unionByName(labels)
    return out.distinct() if distinct else out


def node_property_triples(docs: DataFrame, namespace: str = NAMESPACE,
                          distinct: bool = True, datatypes: dict[str, str] | None = None) -> DataFrame:
    """One literal triple per node property with a key and a value.

    ``datatypes`` maps property keys to XSD datatype IRIs for typed literals.
    """
    p = (_nodes(docs).select("id", F.inline_outer("properties"))
         .filter(F.col("key").isNotNull() & F.col("value").isNotNull()))
    out = p.select(*_triple(mint(F.col("id"), namespace), mint(F.col("key"), namespace),
                            F.col("value"), True, _datatype_of(F.col("key"), datatypes)))
    return out.distinct() if distinct else out


def relation_triples(docs: DataFrame, namespace: str = NAMESPACE, distinct: bool = True) -> DataFrame:
    """One IRI triple per relationship; ends need not be declared nodes."""
    r = _relations(docs).filter(F.col("target").isNotNull())
    out = r.select(*_triple(mint(F.col("source"), namespace), mint(F.col("type"), namespace),
                            mint(F.col("target"), namespace), False))
    return out.distinct() if distinct else out


def relation_property_triples(docs: DataFrame, namespace: str = NAMESPACE,
                              distinct: bool = True, datatypes: dict[str, str] | None = None) -> DataFrame:
    """Each relationship property attached to the source node as ``<type>_<key>``."""
    p = (_relations(docs).select("source", "type", F.inline_outer("properties"))
         .filter(F.col("key").isNotNull() & F.col("value").isNotNull()))
    pred = F.concat(F.lit(namespace), F.replace(F.col("type"), F.lit(" "), F.lit("_")), F.lit("_"),
                    F.replace(F.col("key"), F.lit(" "), F.lit("_")))
    out = p.select(*_triple(mint(F.col("source"), namespace), pred, F.col("value"), True,
                            _datatype_of(F.col("key"), datatypes)))
    return out.distinct() if distinct else out


def build_rdf(docs: DataFrame, namespace: str = NAMESPACE,
              datatypes: dict[str, str] | None = None) -> DataFrame:
    """The merged triple set of all documents: one union, then one distinct."""
    parts = [node_triples(docs, namespace, distinct=False),
             node_property_triples(docs, namespace, distinct=False, datatypes=datatypes),
             relation_triples(docs, namespace, distinct=False),
             relation_property_triples(docs, namespace, distinct=False, datatypes=datatypes)]
    return reduce(DataFrame.unionByName, parts).distinct()


def local_name(x: Column) -> Column:
    """Text after the last '#', else after the last '/', else after the last ':', else x."""
    return (F.when(x.contains("#"), F.substring_index(x, "#", -1))
            .when(x.contains("/"), F.substring_index(x, "/", -1))
            .when(x.contains(":"), F.substring_index(x, ":", -1))
            .otherwise(x))


def label_triples(triples: DataFrame) -> DataFrame:
    """Readable labels for display; literals keep their whole text."""
    return triples.select(
        "subject", "predicate", "object", "is_literal",
        local_name(F.col("subject")).alias("s_label"),
        local_name(F.col("predicate")).alias("p_label"),
        F.when(F.col("is_literal"), F.col("object")).otherwise(local_name(F.col("object")))
        .alias("o_label"))


def graph_vertices(labelled: DataFrame) -> DataFrame:
    """Subjects and objects keyed by text; the greatest candidate label wins."""
    cands = (labelled.select(F.col("subject").alias("id"), F.col("s_label").alias("label"))
             .unionByName(labelled.select(F.col("object").alias("id"), F.col("o_label").alias("label"))))
    return cands.groupBy("id").agg(F.max("label").alias("label"))


def graph_edges(labelled: DataFrame) -> DataFrame:
    """One directed edge per (subject, object); the greatest predicate label wins."""
    return (labelled.groupBy(F.col("subject").alias("src"), F.col("object").alias("dst"))
            .agg(F.max("p_label").alias("label")))


def neighbourhood(vertices: DataFrame, edges: DataFrame, seed: str, hops: int = 2) -> DataFrame:
    """Vertices within ``hops`` undirected steps of ``seed``, with the nearest hop.

    A breadth-first walk: each round joins the new frontier with the
    symmetrised edges and removes what was already reached, so a hub is
    expanded once.  Adaptive execution picks the join and splits skew.
    """
    adj = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
           .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))))
    reached = (vertices.filter(F.col("id") == F.lit(seed)).select("id")
               .distinct().withColumn("hop", F.lit(0)))
    reached = checkpointed(reached)
    frontier = reached.select("id")
    for hop in range(1, hops + 1):
        step = frontier.join(adj, F.col("id") == F.col("a")).select(
            F.col("b").alias("id")).distinct()
        fresh = step.join(reached.select("id"), "id", "left_anti")
        fresh = checkpointed(fresh.withColumn("hop", F.lit(hop)))
        reached = checkpointed(reached.unionByName(fresh))
        frontier = fresh.select("id")
    return reached


def select_subgraph(vertices: DataFrame, edges: DataFrame, selected: DataFrame) -> DataFrame:
    """Selected vertices and the edges whose two ends are both selected."""
    ids = selected.select("id").distinct()
    v = vertices.join(ids, "id", "left_semi").select(
        F.lit("vertex").alias("kind"), F.col("id").alias("src"),
        F.lit(None).cast("string").alias("dst"), "label")
    e = (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
         .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
         .select(F.lit("edge").alias("kind"), "src", "dst", "label"))
    return v.unionByName(e)


def _matchable(values: list[str]) -> list[str]:
    # A null, empty, zero or false property never selects anything.
    return [v for v in values if v not in (None, "", "0", "false")]


def filter_by_node(vertices: DataFrame, edges: DataFrame, values: list[str]) -> DataFrame:
    """Subgraph induced by the vertices whose label is one of ``values``."""
    sel = vertices.filter(F.col("label").cast("string").isin(_matchable(values))).select("id")
    return select_subgraph(vertices, edges, sel)


def filter_by_edge(vertices: DataFrame, edges: DataFrame, values: list[str]) -> DataFrame:
    """Subgraph induced by both ends of the edges whose label is one of ``values``."""
    hit = edges.filter(F.col("label").cast("string").isin(_matchable(values)))
    sel = hit.select(F.explode(F.array("src", "dst")).alias("id"))
    return select_subgraph(vertices, edges, sel)


# Characters percent-encoded inside IRIs when writing N-Triples, with their codes.
IRI_ESCAPES = [(" ", "%20"), ("<", "%3C"), (">", "%3E"), ('"', "%22"), ("{", "%7B"),
               ("}", "%7D"), ("|", "%7C"), ("\\", "%5C"), ("^", "%5E"), ("`", "%60")]
# Escapes inside a quoted literal, backslash first.
LITERAL_ESCAPES = [("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r")]


def _replace_all(x: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        x = F.replace(x, F.lit(old), F.lit(new))
    return x


def ntriples_lines(triples: DataFrame) -> DataFrame:
    """One N-Triples line per triple (also valid Turtle), distinct."""
    iri = lambda c: F.concat(F.lit("<"), _replace_all(c, IRI_ESCAPES), F.lit(">"))
    literal = F.concat(F.lit('"'), _replace_all(F.col("object"), LITERAL_ESCAPES), F.lit('"'))
    typed = F.when(F.col("datatype").isNotNull(),
                   F.concat(literal, F.lit("^^"), iri(F.col("datatype")))).otherwise(literal)
    obj = F.when(F.col("is_literal"), typed).otherwise(iri(F.col("object")))
    line = F.concat_ws(" ", iri(F.col("subject")), iri(F.col("predicate")), obj, F.lit("."))
    return triples.select(line.alias("line")).distinct()
