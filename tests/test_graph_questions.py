"""Triple patterns against trying every triple, and merged entities against a plain-Python merge."""

import itertools
import random
import unicodedata
from collections import Counter

import pytest

from lakeloom.operators import entities
from lakeloom.operators import graph as g
from lakeloom.operators.patterns import Literal, match_patterns
from lakeloom.plans import graph_jobs
from lakeloom.sources.tables import read_table

TRIPLES = "subject string, predicate string, object string, is_literal boolean, datatype string"


def _matches(triples, patterns, returns):
    """Every binding that makes all patterns triples, one pattern after the other."""
    bindings = [{}]
    for pattern in patterns:
        found = []
        for known, (s, p, o, literal, datatype) in itertools.product(bindings, triples):
            new = dict(known)
            for part, term in zip(pattern, ((s, False, None), (p, False, None), (o, literal, datatype))):
                if isinstance(part, Literal):
                    fits = term == (part.text, True, part.datatype)
                elif part.startswith("?"):
                    fits = new.setdefault(part, term) == term
                else:
                    fits = term == (part, False, None)
                if not fits:
                    break
            else:
                found.append(new)
        bindings = found
    return {tuple(b[v][0] for v in returns) for b in bindings}


QUESTIONS = {
    "chain": ([("?a", "p", "?b"), ("?b", "q", "?c"), ("?c", "p", "d")], ["?a", "?c"]),
    "cycle": ([("?a", "p", "?b"), ("?b", "p", "?c"), ("?c", "p", "?a")], ["?a"]),
    "same variable twice": ([("?a", "?p", "?a"), ("?a", "q", "?b")], ["?p", "?b"]),
    "predicate as variable": ([("a", "?p", "?b"), ("?b", "?p", "?c")], ["?p", "?c"]),
    "iri of a literal's text": ([("?a", "p", "b"), ("?a", "q", "?x")], ["?a", "?x"]),
    "literal": ([("?a", "p", Literal("b")), ("?a", "q", "?x")], ["?x"]),
    "typed literal": ([("?a", "?p", Literal("b", "int"))], ["?a", "?p"]),
    "no match": ([("?a", "p", "?b"), ("?b", "none", "?c")], ["?a"]),
    "apart, but it matches": ([("?a", "p", "?b"), ("?x", "q", "?y"), ("?y", "p", "?z")], ["?b"]),
    "apart, without a match": ([("?a", "p", "?b"), ("?x", "q", "?y"), ("?y", "none", "?z")], ["?b"]),
    "without variables": ([("?a", "p", "?b"), ("a", "p", "b")], ["?b"]),
}


@pytest.fixture(scope="module")
def small_graph(spark):
    rng = random.Random(1)
    rows = {("a", "p", "b", False, None), ("a", "p", "b", True, None), ("c", "q", "b", True, "int"), ("b", "p", "b", False, None)}
    for _ in range(45):
        literal = rng.random() < 0.3
        rows.add((rng.choice("abcd"), rng.choice("pq"), rng.choice("abcd"), literal, rng.choice([None, "int"]) if literal else None))
    return sorted(rows, key=str), spark.createDataFrame(sorted(rows, key=str), TRIPLES).repartition(3)


@pytest.mark.parametrize("name", QUESTIONS)
def test_patterns_equal_trying_every_triple(small_graph, name):
    rows, triples = small_graph
    patterns, returns = QUESTIONS[name]
    want = _matches(rows, patterns, returns)
    for order in (patterns, patterns[::-1]):
        found = match_patterns(triples, order, returns)
        assert found.columns == [v[1:] for v in returns]
        assert Counter(tuple(r) for r in found.collect()) == Counter(want)


def test_questions_that_are_refused(small_graph):
    patterns = [("?a", "p", "?b"), ("?x", "q", "?y")]
    for returns in (["?a", "?x"], ["?c"], []):
        with pytest.raises(ValueError):
            match_patterns(small_graph[1], patterns, returns)


def test_joins_of_patterns_are_no_products(spark, sf001):
    plan = graph_jobs.query_rdf_graph(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def _form(name):
    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c)).lower()
    return " ".join("".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " "
                            for c in plain).split(" ")).split()


def _merged(docs):
    counts = Counter()
    for d in docs:
        counts.update(n.id for n in d.nodes or [] if n and n.id is not None)
        counts.update(x for r in d.relationships or [] if r for x in (r.source, r.target) if x is not None)
    form = {n: tuple(_form(n)) or n for n in counts}
    best = {}
    for n in sorted(counts):
        if form[n] not in best or counts[n] > counts[best[form[n]]]:
            best[form[n]] = n
    iri = lambda x: g.NAMESPACE + x.replace(" ", "_")
    main = lambda n: iri(best[form[n]])
    out = set()
    for d in docs:
        for n in d.nodes or []:
            if n and n.id is not None:
                out.add((main(n.id), g.RDFS_LABEL, n.id, True))
                if n.type is not None:
                    out.add((main(n.id), g.RDF_TYPE, g.NAMESPACE + n.type, False))
                out |= {(main(n.id), iri(p.key), p.value, True) for p in n.properties or []
                        if p and p.key is not None and p.value is not None}
        for r in d.relationships or []:
            if r and r.source is not None and r.type is not None:
                if r.target is not None:
                    out.add((main(r.source), iri(r.type), main(r.target), False))
                out |= {(main(r.source), f"{iri(r.type)}_{p.key.replace(' ', '_')}", p.value, True) for p in r.properties or []
                        if p and p.key is not None and p.value is not None}
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merged_graph_equals_plain_merge(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = Counter((r.subject, r.predicate, r.object, r.is_literal) for r in graph_jobs.merge_partner_graph(spark, path).collect())
    docs = [*read_table(spark, path, "graph_documents").collect(), *read_table(spark, path, "partner_graphs").collect()]
    assert found == Counter(_merged(docs))


def test_spellings_of_one_name():
    assert {entities.comparison_form(n) for n in ("Café-Noir", "CAFE  NOIR ", "café noir", "Ｃafé_Noir")} == {"cafe noir"}
    assert entities.comparison_form("Cafe Noire") != "cafe noir" and entities.comparison_form("--") == ""


def test_facts_of_copied_documents_weigh_once(spark):
    # Made-up documents: two copies with null fields, one that repeats a value, one that differs.
    schema = "doc_id long, nodes array<struct<id:string,type:string,properties:array<struct<key:string,value:string>>>>, " \
        "relationships array<struct<source:string,target:string,type:string,properties:array<struct<key:string,value:string>>>>"
    a = [("A B", None, [("height", "5"), (None, "x"), ("height", None)])]
    b = [("A_B", "City", [("height", "7"), ("height", "7")])]
    c = [("A B", "City", [("height", "7")])]
    docs = spark.createDataFrame([(1, a, None), (2, a, None), (3, a, []), (4, b, None), (5, c, None), (6, c, [("A B", None, None, None)])], schema)
    assert sorted(tuple(r)[2:] for r in entities.weigh_facts(docs).collect()) == [("5", 2, 2), ("7", 3, 1)]
