"""Find stretches of words that repeat with a period, such as looping model output, and cut them to one period.

Two positions p words apart lie in a run with period p if the text from both on agrees
for long enough.  So positions are united by how long their texts agree, longest
first, as Kruskal's algorithm unites nodes: the edges are the neighbours in the
order of all suffixes.  Each class keeps its positions in order, and whenever two
classes meet, only positions that become neighbours can start a new run.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lakeloom.llm import words as w

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RESULT = ("runs array<struct<start:bigint,length:bigint,period:bigint>>, "
           "strongest struct<start:bigint,length:bigint,period:bigint>, collapsed string")


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, agree): suffixes in order, and how many symbols each shares with the one before it.

    Doubles the compared length; only suffixes that still equal another are sorted again.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    new = np.r_[True, codes[order][1:] != codes[order][:-1]] if n else np.zeros(0, bool)
    rank = np.empty(n, "i8")
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks, size = [rank], 1  # rank: number of smaller suffixes, by their first ``size`` symbols
    while True:
        tied = np.flatnonzero(~(new & np.r_[new[1:], True]))
        if not len(tied):
            break
        at = order[tied]
        follow = at + size
        key = np.where(follow < n, rank[np.minimum(follow, n - 1)], -1)
        again = np.lexsort((key, rank[at]))
        at, key, group = at[again], key[again], rank[at[again]]
        order[tied] = at
        new[tied] = np.r_[True, (group[1:] != group[:-1]) | (key[1:] != key[:-1])]
        rank = rank.copy()
        rank[at] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        ranks.append(rank)
        size *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    agree = np.zeros(max(n - 1, 0), "i8")
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(a, b) < n
        same = inside.copy()
        same[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
        for x in (agree, a, b):
            x[same] += 1 << level
    return order, np.r_[0, agree] if n else agree


def shortest_echo(min_length: int, min_exponent: int) -> int:
    """Symbols that any run repeats one period later, at least: all of it but one period."""
    return max(1, min(max(min_length - p, (min_exponent - 1) * p) for p in range(1, min_length + 1)))


def runs(codes: np.ndarray, min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run, in order.

    ``codes`` are numbers of symbols; texts laid end to end need a number between them that occurs once.
    """
    order, agree = suffix_order(codes)
    edges = np.flatnonzero(agree >= shortest_echo(min_length, min_exponent))
    edges = edges[np.argsort(-agree[edges], kind="stable")]
    found, parent, places = [], {}, {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for left, right, shared in zip(order[edges - 1].tolist(), order[edges].tolist(), agree[edges].tolist()):
        a, b = root(left), root(right)
        large, small = places.pop(a, None) or [a], places.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        parent[b] = a
        for x in small:
            insort(large, x)
        places[a] = large
        # Neighbours that come from different classes: one of each pair is from the smaller one.
        at = -1
        for k, x in enumerate(small):
            at = bisect_left(large, x, at + 1)
            pairs = []
            if at and (not k or large[at - 1] != small[k - 1]):
                pairs.append((large[at - 1], x))
            if at + 1 < len(large) and (k + 1 == len(small) or large[at + 1] != small[k + 1]):
                pairs.append((x, large[at + 1]))
            for i, j in pairs:
                period = j - i
                if (shared >= (min_exponent - 1) * period and shared + period >= min_length
                        and (not i or codes[i - 1] != codes[j - 1])):
                    found.append((i, shared + period, period))
    return sorted(found)


def _repeating(codes: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """Whether each text holds any ``least`` words in a row twice; the others have no run."""
    text = np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends]))
    found = np.zeros(len(ends), bool)
    if len(codes) < least:
        return found
    n = len(codes) - least + 1
    gram = text[:n].astype("u8")
    for k in range(least):
        gram = (gram ^ codes[k:k + n].astype("u8")) * np.uint64(0x9E3779B97F4A7C15)
        gram ^= gram >> np.uint64(32)
    inside = text[:n] == text[least - 1:]
    gram, text = gram[inside], text[:n][inside]
    order = np.argsort(gram, kind="stable")
    same = gram[order][1:] == gram[order][:-1]
    found[text[order][1:][same]] = True  # equal hashes by chance only cost time
    return found


def _runs_of_texts(texts: list[list[bytes]], min_length: int, min_exponent: int) -> list[list[tuple[int, int, int]]]:
    codes, _, ends = w.numbered(texts)
    found = [[] for _ in texts]
    hit = np.flatnonzero(_repeating(codes, ends, shortest_echo(min_length, min_exponent)))
    if len(hit):
        starts = ends - [len(t) for t in texts]
        joined = np.concatenate([np.r_[codes[starts[k]:ends[k]], -1 - k] for k in hit])
        first = np.cumsum([0, *(len(texts[k]) + 1 for k in hit)])
        for start, length, period in runs(joined, min_length, min_exponent):
            k = int(np.searchsorted(first, start, "right")) - 1
            found[hit[k]].append((start - int(first[k]), length, period))
    return found


def _strongest(found: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most periods, of equal ones the first, then the one with the shortest period."""
    best = None
    for run in found:  # in order of start and period
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def _collapsed(text: list[bytes], found: list[tuple[int, int, int]]) -> str:
    keep = np.ones(len(text), bool)
    for start, length, period in found:
        keep[start + period:start + length] = False
    return b" ".join([text[k] for k in np.flatnonzero(keep)] if found else text).decode()


def find_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """Add ``runs``, ``strongest`` and ``collapsed`` to documents with a ``text``.

    A run is a stretch of words that are equal ``period`` words apart, with the smallest such
    period, that no neighbouring word extends; it has at least ``min_length`` words and
    ``min_exponent`` periods.  ``strongest`` is the run with the most periods, null without any.
    ``collapsed`` is the text, joined by single spaces, with one period of each run.
    A null or empty text has no words.  Columns of the same names are replaced; all others stay.
    Every text is handled whole, in the memory of one task.
    """
    rows = docs.drop("runs", "strongest", "collapsed")
    schema = T.StructType([*rows.schema, *T.StructType.fromDDL(_RESULT)])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in w.parts(batch):
                found = _runs_of_texts(texts, min_length, min_exponent)
                as_rows = [[dict(zip(("start", "length", "period"), r)) for r in f] for f in found]
                best = [dict(zip(("start", "length", "period"), b)) if (b := _strongest(f)) else None for f in found]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(as_rows, pa.list_(_RUN)), pa.array(best, _RUN),
                     pa.array([_collapsed(t, f) for t, f in zip(texts, found)])],
                    names=[*part.schema.names, "runs", "strongest", "collapsed"])

    return rows.mapInArrow(find, schema)
