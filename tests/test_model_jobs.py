"""Prompt chains, document preparation and graph extraction."""

import json

import pytest
import regex
from pyspark.sql import functions as F

from lakeloom.operators import extraction as ex
from lakeloom.operators import graph as g
from lakeloom.operators.prompts import KeySentenceModel, apply_prompts
from lakeloom.plans import model_jobs as mj
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_prepare_documents_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(mj.prepare_documents(spark, path), path, mj.PREPARE_DOCUMENTS_SQL)


def test_chain_sees_previous_output_and_records_errors(spark):
    def echo_upper(prompts):
        # Stub model: upper-cases prompts, fails on prompts holding 'boom'.
        if any("boom" in p for p in prompts):
            raise RuntimeError("model unavailable")
        return [p.upper() for p in prompts]

    rows = spark.createDataFrame([(1, "a"), (2, "boom"), (3, None)], "doc_id long, text string")
    out = apply_prompts(rows, [("s1", "x:{text}"), ("s2", "y:{s1}")], echo_upper, "doc_id", ["text"],
                        batch_size=1)
    got = {r.doc_id: (r.s1, r.s2, r.error) for r in out.collect()}
    assert got[1] == ("X:A", "Y:X:A", None)
    assert got[2][0] is None and got[2][2].startswith("s1: RuntimeError")
    assert got[3] == ("X:", "Y:X:", None)


def test_cleaner_blank_output_keeps_original(spark):
    docs = spark.createDataFrame([(1, "keep me"), (2, "  "), (3, "clean me")], "doc_id long, text string")
    cleaner = lambda ps: ["" if "keep" in p else p.replace("clean", "tidy") for p in ps]
    got = {r.doc_id: (r.status, r.text) for r in ex.prepare_documents(docs, cleaner).collect()}
    assert got == {1: ("ok", "keep me"), 2: ("blank", "  "), 3: ("ok", "tidy me")}


def test_key_sentence_model_reads_the_whole_text():
    m = KeySentenceModel()
    assert m(["Q\nText:\nOne two. The cat saw the cat. Text: Five six."]) == ["The cat saw the cat."]


def _brute_rules(text, rules):
    nodes, rels = [], []
    for sentence in regex.split(rules.sentence_end, text):
        ents = []
        for t, p in rules.entities.items():
            ents += [(m.group(0), t) for m in regex.finditer(p, sentence)]
        nodes += ents
        rels += [(a[0], b[0]) for a, b in zip(ents, ents[1:])]
    return set(nodes), set(rels)


def test_rules_match_a_python_regex_walk(spark, sf001):
    rules = ex.PatternRules()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    got = {r.doc_id: ({(n.id, n.type) for n in r.nodes}, {(x.source, x.target) for x in r.relationships})
           for r in mj.extract_graph(spark, sf001).collect()}
    for d in docs:
        if d.text is None or not d.text.strip():
            continue
        assert got[d.doc_id] == _brute_rules(d.text, rules)


def test_model_extraction_and_bad_replies(spark):
    # Made-up texts and model replies for the test.
    docs = spark.createDataFrame([(1, "Rho met Tau."), (2, "bad"), (3, " ")], "doc_id long, text string")

    def model(prompts):
        out = []
        for p in prompts:
            if "Rho" in p:
                out.append(json.dumps({"nodes": [{"id": "Rho", "type": "Person", "properties": {"age": "3"}}],
                                       "relationships": [{"source": "Rho", "target": "Tau", "type": "MET"}]}))
            else:
                out.append("no json here")
        return out

    got = {r.doc_id: r for r in ex.extract_by_model(docs, model).collect()}
    assert set(got) == {1, 2}
    assert [(n.id, n.type, [(p.key, p.value) for p in n.properties]) for n in got[1].nodes] == \
        [("Rho", "Person", [("age", "3")])]
    assert got[2].error == "unparsable reply" and got[2].nodes == []
    triples = g.build_rdf(ex.extract_by_model(docs, model).drop("error"))
    assert triples.filter(F.col("predicate") == g.NAMESPACE + "MET").count() == 1


def test_text_to_rdf_graph_runs_on_tables(spark, sf001):
    triples = mj.text_to_rdf_graph(spark, sf001)
    assert triples.count() > 0
    assert triples.filter(~F.col("subject").startswith(g.NAMESPACE)).count() == 0
    assert triples.count() == triples.distinct().count()


def test_news_digest_has_three_turns(spark, sf001):
    convo = mj.news_digest_chain(spark, sf001)
    per = convo.groupBy("conv_id").agg(F.count("*").alias("n"), F.max("turn").alias("m"))
    assert per.filter((F.col("n") != 3) | (F.col("m") != 3)).count() == 0
