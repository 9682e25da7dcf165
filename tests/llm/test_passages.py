"""Passages of earlier documents against a table of all windows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeloom.llm import passages
from lakeloom.session import ship_package


def _kept(rows, length):
    """(doc_id, words, removed, kept) of every row, by the first owner of every window."""
    texts = [(t or "").encode().split() for _, t in rows]
    owners = [passages.NO_ID if d is None else d for d, _ in rows]
    first = {}
    for owner, text in zip(owners, texts):
        for k in range(len(text) - length + 1):
            window = tuple(text[k:k + length])
            first[window] = min(first.get(window, owner), owner)
    out = []
    for (doc_id, _), owner, text in zip(rows, owners, texts):
        gone = {k + j for k in range(len(text) - length + 1) if first[tuple(text[k:k + length])] < owner
                for j in range(length)}
        out.append((doc_id, len(text), len(gone), b" ".join(w for k, w in enumerate(text) if k not in gone).decode()))
    return Counter(out)


@pytest.mark.parametrize("common", [2, 10_000])
def test_passages_equal_a_table_of_windows(spark, common):
    ship_package(spark)
    rng = random.Random(common)
    vocabulary = ["a", "b", "été", "日本", "\x1c", "x" * 50, "-"]
    shared = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 40))) for _ in range(8)]
    rows = [(rng.choice([None, *range(60)]), rng.choice([" ", "\n", " \t "]).join(
        rng.choice([rng.choice(shared), " ".join(rng.choices(vocabulary, k=rng.randint(0, 20)))])
        for _ in range(rng.randint(0, 6)))) for _ in range(150)]
    # One passage in many surroundings, whole copies, a very long text, and rows without text.
    rows += [(n, f"{n} {shared[0]} {shared[1]} {n}") for n in range(200, 300)]
    rows += [(n, rows[0][1]) for n in (5, 500, 500)] + [(7, None), (8, ""), (9, " \n"), (600, "la la " * 20_000), (601, "la " * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"owner": F.lit("old"), "kept": F.lit("old")}).repartition(6)
    found = passages.remove_passages(docs, 13, common)
    assert Counter(tuple(r) for r in found.collect()) == _kept(rows, 13)
    assert passages.remove_passages(docs.limit(0), 13, common).count() == 0
