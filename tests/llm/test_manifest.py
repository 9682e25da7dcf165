"""Dataset manifests against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from lakeloom.llm import manifest
from lakeloom.session import ship_package


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """(root, {member: [(sibling or None, before)]}) of (digest, members) nodes."""
    paths = {m: [] for _, members in nodes for m in members}
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), 2):
            pair = nodes[k:k + 2]
            for at, (_, members) in enumerate(pair):
                for m in members:
                    paths[m].append((pair[1 - at][0] if len(pair) == 2 else None, at == 1))
            above.append((_hash(*[d for d, _ in pair]), [m for _, members in pair for m in members]))
        nodes = above
    return nodes[0][0], paths


def _fold(leaf, path):
    for sibling, before in path:
        leaf = _hash(leaf) if sibling is None else _hash(sibling, leaf) if before else _hash(leaf, sibling)
    return leaf


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_equals_plain_tree(spark, levels):
    ship_package(spark)
    sizes = {None: 1, "": 2, "de": 7, "en": 37, "z": 5, "é": 16}
    rows = [(lang, n * 3, f"{lang} {n}") for lang, size in sizes.items() for n in range(size)]
    docs = spark.createDataFrame(rows, "lang string, id long, text string").repartition(4)
    leaves = docs.select("lang", "id", manifest.leaf_digest("id", "text").alias("leaf"), F.lit(0).alias("root"),
                         F.lit("x").alias("tree"))
    found = manifest.prove(leaves, "lang", "id", bucket_levels=levels).select(
        "row.*", F.col("root").alias("whole"), "subroot", "path", manifest.folded(F.col("row.leaf"), F.col("path")).alias("back"),
        manifest.folded(F.sha2(F.lit("other"), 256), F.col("path")).alias("wrong"),
        manifest.proof_digest(F.col("path")).alias("proof")).collect()
    leaf = {(lang, n): _hash(f"{len(str(n))}:{n}", f"{len(t.encode())}:{t}") for lang, n, t in rows}
    below, subroots = {}, []
    for lang in sizes:  # already in the order of their bytes, null first
        root, paths = _tree([(leaf[k], [k]) for k in leaf if k[0] == lang])
        below |= paths
        subroots.append((root, [lang]))
    root, above = _tree(subroots)
    assert len(found) == len(rows)
    for r in found:
        path = below[r.lang, r.id] + above[r.lang]
        assert (r.leaf, r.whole, r.back) == (leaf[r.lang, r.id], root, root)
        assert r.subroot == dict((m[0], d) for d, m in subroots)[r.lang]
        assert [(s.digest and s.digest.hex(), s.before) for s in r.path] == path
        assert r.wrong == _fold(_hash("other"), path) != root
        assert r.proof == _hash(*[s for s, _ in path if s])


def test_odd_rows(spark):
    ship_package(spark)
    rows = [(None, None, None), (None, None, None), (1, "", "a"), (1, "x" * 300_000, "a"), (1, "", "a"), (2, None, "a")]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    leaves = docs.select("*", manifest.leaf_digest("id", "text").alias("leaf"))
    found = manifest.prove(leaves, "lang", "id").select(
        "row.*", F.col("root").alias("whole"), manifest.folded(F.col("row.leaf"), F.col("path")).alias("back")).collect()
    assert sorted((str(r.id), str(r.text)) for r in found) == sorted((str(a), str(b)) for a, b, _ in rows)
    assert {r.back for r in found} == {r.whole for r in found} and len({r.whole for r in found}) == 1
    assert manifest.prove(leaves.limit(0), "lang", "id").count() == 0
    one = manifest.prove(leaves.filter("id = 2"), "lang", "id").first()
    assert one.path == [] and one.root == one.row.leaf
    assert docs.select(manifest.leaf_digest("id", "text")).distinct().count() == 4
