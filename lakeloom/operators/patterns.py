"""Answer questions over a triple set: triple patterns with shared variables, as a plan of joins.

A pattern is (subject, predicate, object).  A part that starts with ``?`` is a
variable, a :class:`Literal` a literal text, and any other text an IRI.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.sources.storage import written


class Literal(NamedTuple):
    """A literal in a pattern; it never equals an IRI of the same text."""
    text: str
    datatype: str | None = None


Pattern = tuple[str, str, "str | Literal"]


def _variables(pattern: Pattern) -> list[str]:
    return list(dict.fromkeys(x for x in pattern if isinstance(x, str) and x.startswith("?")))


def _terms(triples: DataFrame) -> list[Column]:
    """Subject, predicate and object as comparable terms: text, kind and datatype."""
    def term(text: str, literal: Column, datatype: Column) -> Column:
        return F.struct(F.col(text).alias("text"), literal.alias("literal"), F.coalesce(datatype, F.lit("")).alias("datatype"))

    iri = F.lit(False), F.lit("")
    return [term("subject", *iri), term("predicate", *iri), term("object", F.col("is_literal"), F.col("datatype"))]


def _condition(triples: DataFrame, pattern: Pattern) -> Column:
    """Constants and variables that stand twice in one pattern; constants reach the scan as plain filters."""
    tests, seen = [F.lit(True)], {}
    for name, term, part in zip(("subject", "predicate", "object"), _terms(triples), pattern):
        if isinstance(part, Literal):
            tests += [F.col("is_literal"), F.col(name) == part.text, F.col("datatype").eqNullSafe(F.lit(part.datatype))]
        elif part.startswith("?"):
            if part in seen:
                tests.append(seen[part] == term)
            seen.setdefault(part, term)
        else:
            tests.append(F.col(name) == part)
            if name == "object":
                tests.append(~F.col("is_literal"))
    return reduce(Column.__and__, tests)


def _connected(patterns: list[Pattern]) -> list[list[Pattern]]:
    """Groups of patterns that share variables, directly or through others."""
    groups: list[list[Pattern]] = []
    for pattern in patterns:
        own = set(_variables(pattern))
        linked = [g for g in groups if own & {v for p in g for v in _variables(p)}]
        groups = [g for g in groups if g not in linked] + [[*(p for g in linked for p in g), pattern]]
    return groups


def _join_order(patterns: list[Pattern], rows: dict[Pattern, int]) -> list[Pattern]:
    """Fewest rows first, then always the smallest pattern that shares a variable with those before."""
    left = sorted(patterns, key=lambda p: (rows[p], str(p)))
    order = [left.pop(0)]
    while left:
        bound = {v for p in order for v in _variables(p)}
        order.append(left.pop(next(k for k, p in enumerate(left) if bound & set(_variables(p)))))
    return order


def _reduced(bindings: list[DataFrame]) -> list[DataFrame]:
    """Keep only rows that find a partner in every pattern they share variables with.

    Once from the most selective pattern on, and once back; each is written once.
    """
    for order in (range(1, len(bindings)), range(len(bindings) - 2, -1, -1)):
        for k in order:
            others = bindings[:k] if order.step > 0 else bindings[k + 1:]
            kept = bindings[k]
            for other in others:
                if shared := [c for c in kept.columns if c in other.columns]:
                    kept = kept.join(other.select(*shared), shared, "left_semi")
            bindings[k] = written(kept, "bindings")
    return bindings


def match_patterns(triples: DataFrame, patterns: list[Pattern], returns: list[str]) -> DataFrame:
    """Distinct values of the variables ``returns`` over all matches of ``patterns``.

    A match gives each variable one value such that every pattern becomes a
    triple; two variables may have equal values.  ``triples`` is a set as
    ``build_rdf`` gives it.  Columns are named like the variables, without ``?``, and hold
    the text of the IRI or literal.  The order of the patterns doesn't matter.

    Patterns are counted in one pass, reduced by semi-joins and joined along shared
    variables, the most selective first; a variable is dropped as soon as nothing
    needs it.  Patterns that share no variable with those of ``returns`` only have to
    match at all.  Returned variables that nothing connects raise ``ValueError``: their
    answer would be every combination, so ask for them one by one.
    """
    patterns = list(dict.fromkeys(patterns))
    unknown = set(returns) - {v for p in patterns for v in _variables(p)}
    if unknown or not returns:
        raise ValueError(f"no pattern has the variables {sorted(unknown)}" if unknown else "no variable to return")
    counts = triples.agg(*[F.count(F.when(_condition(triples, p), 1)) for p in patterns]).first()
    rows = dict(zip(patterns, counts))
    groups = _connected(patterns)
    asked = [g for g in groups if set(returns) & {v for p in g for v in _variables(p)}]
    if len(asked) > 1:
        raise ValueError(f"no chain of patterns connects the variables {returns}")
    schema = ", ".join(f"`{v[1:]}` string" for v in returns)
    if not all(counts):
        return triples.sparkSession.createDataFrame([], schema)
    for group in groups:
        if group not in asked and len(group) > 1 and _joined(triples, group, rows, _variables(group[0])[:1]).isEmpty():
            return triples.sparkSession.createDataFrame([], schema)
    return (_joined(triples, asked[0], rows, returns)
            .select(*[F.col(f"`{v}`")["text"].alias(v[1:]) for v in returns]).distinct())


def _joined(triples: DataFrame, patterns: list[Pattern], rows: dict[Pattern, int], returns: list[str]) -> DataFrame:
    """Distinct terms of ``returns`` over the matches of connected patterns."""
    order = _join_order(patterns, rows)
    bindings = []
    for pattern in order:
        terms = dict(zip(reversed(pattern), reversed(_terms(triples))))  # the first place of a variable counts
        bindings.append(triples.filter(_condition(triples, pattern))
                        .select(*[terms[v].alias(v) for v in _variables(pattern)]).distinct())
    bindings = _reduced(bindings)
    result = bindings[0]
    for k, other in enumerate(bindings[1:], 1):
        result = result.join(other, [c for c in result.columns if c in other.columns])
        needed = {*returns, *(v for p in order[k + 1:] for v in _variables(p))}
        result = result.select(*[f"`{c}`" for c in result.columns if c in needed]).distinct()
    return result.select(*[f"`{v}`" for v in returns])
