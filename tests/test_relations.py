"""Names in texts and learned wordings against plain-Python searches."""

import re

import pytest

from lakeloom.operators import relations
from lakeloom.plans import graph_jobs

GRAPHS = ("doc_id long, nodes array<struct<id:string,type:string,properties:array<struct<key:string,value:string>>>>, "
          "relationships array<struct<source:string,target:string,type:string,properties:array<struct<key:string,value:string>>>>")


def test_names_are_found_as_written(spark):
    # Made-up names and texts for the test.
    names = ["Ann Lee", "Ann", "Lee Hall", "Old_Mill", "Old Mill", "A/B #2", "Été"]
    texts = ["Ann Lee met Ann.", "Anne saw Ann  Lee at Old_Mill, not Old Mill", "\nÉté, A/B #2!", "", None, "...", "Ann Lee Hall",
             "Ann " * 30_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = relations.find_names(df, spark.createDataFrame([(n,) for n in names], "name string")).collect()
    got = {r.doc_id: [x.name for x in r.found] for r in found}
    # In the last but one, two names overlap and neither lies inside the other.
    assert got == {0: ["Ann Lee", "Ann"], 1: ["Ann", "Old_Mill", "Old Mill"], 2: ["Été", "A/B #2"], 6: ["Ann Lee", "Lee Hall"],
                   7: ["Ann"] * 30_000}


def test_wordings_are_learned_with_their_direction(spark):
    # Made-up extractions: "runs" tells OWNS, "is run by" tells it backwards, "met" tells nothing.
    said = [("Ann", "runs", "Mill", ("Ann", "Mill")), ("Mill", "is run by", "Ann", ("Ann", "Mill")), ("Ann", "met", "Bob", None)]
    graphs, texts = [], []
    for n in range(12):
        first, words, second, pair = said[n % 3]
        relation = [(*pair, "owns" if n % 2 else "OWNS", None)] if pair else []
        graphs.append((n, [("Ann", "Person", None), ("Bob", None, None), ("Mill", "Works" if n % 2 else "Place", None)], relation))
        texts.append((n, f"{first} {words} {second}. {second}\n{first}"))
    graphs, texts = spark.createDataFrame(graphs, GRAPHS), spark.createDataFrame(texts, "doc_id long, text string")
    types = relations.entity_types(graphs)
    assert {tuple(r) for r in types.collect()} == {("Ann", "Person"), ("Bob", None), ("Mill", "Place")}
    wordings = relations.learn_wordings(graphs, texts, types)
    assert {tuple(r) for r in wordings.collect()} == {(" runs ", "OWNS", True), (" is run by ", "OWNS", False)}
    new = spark.createDataFrame([(50, "Bob runs Mill. Ann met Mill; Mill is run by Bob"), (51, None), (52, " ")], "doc_id long, text string")
    found = relations.extract_relations(new, wordings, types)
    assert [tuple(r) for r in found.collect()] == [(50, "Bob", None, "OWNS", "Mill", "Place")]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_precision_and_recall_on_new_texts(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = {(r.doc_id, r.source, r.relation_type, r.target) for r in graph_jobs.learn_graph_extraction(spark, path).collect()}
    graphs = spark.read.parquet(f"{path}/graph_documents.parquet").collect()
    old = [r for r in graphs if r.extracted_at.replace(tzinfo=None) < graph_jobs.LEARN_BEFORE.replace(tzinfo=None)]
    known = {n.id for r in old for n in r.nodes or [] if n and n.id}
    ids = {r.doc_id for r in old}
    stated = {(r.doc_id, x.source, re.sub(" ", "_", x.type).upper(), x.target) for r in graphs if r.doc_id not in ids
              for x in r.relationships or [] if x and x.type and x.source in known and x.target in known}
    assert not {r[0] for r in found} & ids
    assert len(found & stated) >= 0.9 * len(found) and len(found & stated) >= 0.7 * len(stated)
