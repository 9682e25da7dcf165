"""Periodic runs of words against trying every period."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeloom.llm import word_runs
from lakeloom.session import ship_package


def _runs(text, min_length, min_exponent):
    """Every period from the smallest: the stretches that are equal one period apart."""
    found = []
    for p in range(1, len(text) // min_exponent + 1):
        start = 0
        for k in range(p, len(text) + 1):
            if k == len(text) or text[k] != text[k - p]:
                part = text[start:k]
                smallest = not any(part[q:] == part[:-q] for q in range(1, p))
                if len(part) >= max(min_length, min_exponent * p) and smallest:
                    found.append((start, len(part), p))
                start = k - p + 1
    return sorted(found)


def _text(rng):
    text = []
    for _ in range(rng.randint(0, 8)):
        text += rng.choices(range(rng.choice([1, 2, 4])), k=rng.randint(1, 6)) * rng.randint(1, 7)
        text = text[:len(text) - rng.randint(0, 1)]
    return text


@pytest.mark.parametrize("least", [(6, 4), (2, 2), (9, 3)])
def test_runs_equal_trying_every_period(least):
    rng = random.Random(sum(least))
    for _ in range(400):
        text = _text(rng)
        assert word_runs.runs(np.array(text, "i8"), *least) == _runs(text, *least)


def test_documents_with_runs(spark):
    ship_package(spark)
    rng = random.Random(3)
    texts = [" ".join(f"w{x}" for x in _text(rng)) for _ in range(200)]
    texts += [None, "", " \t\n", "a b " * 8, "x " * 200_000, "\v".join("ab" * 20), "no loop here", "no loop here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns(
        {"runs": F.lit("old"), "a b": F.struct(F.lit(1).alias("c d"))}).repartition(5)
    rows = word_runs.find_runs(docs).orderBy("doc_id").collect()
    assert [r.text for r in rows] == texts and rows[0]["a b"]["c d"] == 1
    for r in rows:
        if r.text and len(r.text) > 100_000:
            assert [tuple(x) for x in r.runs] == [(0, 200_000, 1)] and r.collapsed == "x"
            continue
        words = (r.text or "").encode().split()
        want = _runs(words, 6, 4)
        dropped = {k for start, length, p in want for k in range(start + p, start + length)}
        assert [tuple(x) for x in r.runs] == want
        assert r.strongest == (max(r.runs, key=lambda x: (x.length / x.period, -x.start, -x.period)) if want else None)
        assert r.collapsed == b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()
    assert word_runs.find_runs(docs.limit(0)).count() == 0
