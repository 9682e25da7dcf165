"""Remove word passages that earlier documents hold, by suffix trees over groups of suffixes with one prefix.

Every window of ``length`` words is read from its anchor on: the few words in a row
with the smallest hash.  Equal windows so begin with the same prefix, and the
suffixes of one prefix form a subtree that can be built alone.  Prefixes are of variable
length: those that too many documents share are extended to the whole window,
where nothing is left to tell apart and only the first owner counts.  In a subtree, a node
as deep as a window with several leaves below it is a repeat, and the windows
below such nodes join up to the longest repeated passages.

First only hashes of prefixes are shuffled; texts follow where documents share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm import words as w

PREFIX_WORDS = 4
COMMON = 10_000         # a prefix that more documents hold is extended to the whole window
TREE_SUFFIXES = 1 << 16  # subtrees are built together up to about this many suffixes
NO_ID = (1 << 63) - 1   # stands for a missing doc_id, after all others


def anchors(texts: list[list[bytes]], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first window, last window, anchor, hash) of the runs of windows with one anchor.

    Positions count the words of their text.
    """
    codes, distinct, ends = w.numbered(texts)
    if len(codes) < length:
        return (np.zeros(0, "i8"),) * 5
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct.to_pylist()), "u8", len(distinct))[codes]
    n = len(codes) - PREFIX_WORDS + 1
    gram = np.zeros(n, "u8")
    for k in range(PREFIX_WORDS):
        gram = (gram ^ hashes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        gram ^= gram >> np.uint64(32)
    gram >>= np.uint64(16)  # shorter hashes take less to shuffle; chance matches are sorted out later
    best, size, span = np.arange(n), 1, length - PREFIX_WORDS + 1
    while size < span:  # of equal hashes the first one stays
        step = min(size, span - size)
        left, right = best[:-step], best[step:]
        best = np.where(gram[left] <= gram[right], left, right)
        size += step
    text = np.repeat(np.arange(len(texts)), np.diff(np.r_[0, ends]))
    whole = np.flatnonzero(text[:len(best)] == text[length - 1:])
    if not len(whole):
        return (np.zeros(0, "i8"),) * 5
    best = best[whole]
    new = np.flatnonzero(np.r_[True, (best[1:] != best[:-1])])
    first, last = whole[new], whole[np.r_[new[1:], len(whole)] - 1]
    of = text[first]
    start = np.r_[0, ends][of]
    return of, first - start, last - start, best[new] - start, gram[best[new]].astype("i8")


def _prefixes(docs: DataFrame, length: int) -> DataFrame:
    """(prefix, row_key): the prefixes of every row, each once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in w.parts(batch):
                of, _, _, _, prefix = anchors(texts, length)
                pairs = np.unique(np.rec.fromarrays([of, prefix], names="of,prefix"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs.prefix), part.column("row_key").take(pa.array(pairs.of))], names=["prefix", "row_key"])

    return docs.select("text", "owner", "row_key").mapInArrow(run, "prefix bigint, row_key bigint")


def _suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One row per prefix and snippet, the words of all windows with one anchor.

    ``places`` lists owner, row_key and first window of every occurrence in the batch.
    """
    for batch in batches:
        for part, texts in w.parts(batch):
            held: dict[tuple[int, int, bytes], list[int]] = {}
            owners, keys = part.column("owner").to_pylist(), part.column("row_key").to_pylist()
            shared = [x.values.to_numpy() for x in part.column("shared")]
            of, first, last, anchor, prefix = anchors(texts, length)
            for k, a, b in _by_text(of):
                found = np.flatnonzero(np.isin(prefix[a:b], shared[k])) + a
                for start, stop, at, value in zip(*(x[found].tolist() for x in (first, last, anchor, prefix))):
                    snippet = b" ".join(texts[k][start:stop + length])
                    held.setdefault((value, at - start, snippet), []).extend((owners[k], keys[k], start))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in held], pa.int64()), pa.array([k[1] for k in held], pa.int32()),
                 pa.array([k[2] for k in held], pa.binary()), pa.array(held.values(), pa.list_(pa.int64()))],
                names=["prefix", "anchor", "snippet", "places"])


def _by_text(of: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(text, start, stop) of the stretches of equal numbers."""
    edges = np.flatnonzero(np.r_[True, of[1:] != of[:-1], True]) if len(of) else np.zeros(1, "i8")
    return zip(of[edges[:-1]].tolist(), edges[:-1].tolist(), edges[1:].tolist())


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(window, owner, row_key, start): every window with a common prefix, as the longest prefix there is."""
    for batch in batches:
        for part, texts in w.parts(batch):
            owners, keys = part.column("owner").to_pylist(), part.column("row_key").to_pylist()
            shared = [x.values.to_numpy() for x in part.column("shared")]
            of, first, last, _, prefix = anchors(texts, length)
            rows = []
            for k, a, b in _by_text(of):
                for x in (np.flatnonzero(np.isin(prefix[a:b], shared[k])) + a).tolist():
                    rows += [(b" ".join(texts[k][at:at + length]), owners[k], keys[k], at)
                             for at in range(int(first[x]), int(last[x]) + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate([pa.binary(), *[pa.int64()] * 3])],
                names=["window", "owner", "row_key", "start"])


def first_owners(snippets: list[tuple[int, int, bytes]], owners: list[int], length: int) -> list[list[int]]:
    """For each (prefix, anchor, snippet), the smallest owner of each of its windows among all snippets.

    The subtrees are held as their suffixes in order, cut where a window ends:
    equal neighbours are the leaves below one deep node.
    """
    suffixes, first = [], []
    for n, (prefix, anchor, snippet) in enumerate(snippets):
        text = snippet.split(b" ")
        for start in range(len(text) - length + 1):
            # From the anchor to the window's end, then what stands before it.
            suffixes.append((prefix, text[anchor:start + length], text[start:anchor], n, start))
        first.append([owners[n]] * (len(text) - length + 1))
    suffixes.sort()
    for _, leaves in groupby(suffixes, itemgetter(0, 1, 2)):
        leaves = [(n, start) for _, _, _, n, start in leaves]
        if len(leaves) > 1:
            least = min(owners[n] for n, _ in leaves)
            for n, start in leaves:
                first[n][start] = least
    return first


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated stretches (row_key, start, stop) from snippets whose prefixes follow one another."""
    snippets: list[tuple[int, int, bytes]] = []
    places: list[list[tuple[int, int, int]]] = []
    held = 0

    def close() -> pa.RecordBatch:
        nonlocal held
        rows: list[tuple[int, int, int]] = []
        for first, own in zip(first_owners(snippets, [min(p)[0] for p in places], length), places):
            for owner, row_key, at in own:
                for repeated, run in groupby(enumerate(first), lambda x: x[1] < owner):
                    if repeated:
                        run = [k for k, _ in run]
                        rows.append((row_key, at + run[0], at + run[-1] + length))
        snippets.clear()
        places.clear()
        held = 0
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)],
                                          names=["row_key", "start", "stop"])

    for batch in batches:
        for prefix, anchor, snippet, found in zip(*(c.to_pylist() for c in batch.columns)):
            own = list(zip(found[::3], found[1::3], found[2::3]))
            if snippets and snippets[-1] == (prefix, anchor, snippet):
                places[-1].extend(own)
                continue
            if held >= TREE_SUFFIXES and snippets[-1][0] != prefix:
                yield close()
            snippets.append((prefix, anchor, snippet))
            places.append(own)
            held += length - PREFIX_WORDS
    yield close()


def _kept(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, value, found, copied in zip(*batch.columns):
            text = w.split(value.as_py())
            keep = np.ones(len(text), bool)
            if copied.as_py() and len(text) >= length:
                keep[:] = False
            for s in found.as_py() or []:
                keep[s["start"]:s["stop"]] = False
            left = text if keep.all() else [text[k] for k in np.flatnonzero(keep)]
            rows.append((doc_id.as_py(), len(text), len(text) - len(left), b" ".join(left).decode()))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
            [*[pa.int64()] * 3, pa.string()])], names=["doc_id", "n_words", "n_removed", "kept"])


def remove_passages(docs: DataFrame, length: int = 13, common: int = COMMON) -> DataFrame:
    """Cut from every document the words inside passages that earlier documents hold.

    A passage is any ``length`` words in a row that also start in a document with a smaller
    doc_id; passages may overlap and are judged on the input.  Words are what ASCII white space
    separates.  Returns doc_id, n_words, n_removed and kept (the other words, joined by single
    spaces) for every row.  A null text has no words; a null doc_id comes after all others; rows that
    repeat a doc_id don't count against each other.  Only ``doc_id`` and ``text`` are read.

    A text that an earlier document repeats as a whole goes as a whole, and takes no part in the search.
    """
    text = F.coalesce("text", F.lit(""))
    # All joins below deal out these same columns, so Spark shuffles the texts once.
    docs = docs.select(text.alias("text"), F.coalesce("doc_id", F.lit(NO_ID)).alias("owner"),
                       F.xxhash64("doc_id", text).alias("row_key"))
    digests = docs.select("row_key", "owner", F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("owner").alias("first"), F.max("owner").alias("last"))
    copies = (digests.join(firsts.filter("first < last"), "digest").filter("owner > first")
              .select("row_key", F.lit(True).alias("copied")).distinct())
    prefixes = _prefixes(docs.join(copies, "row_key", "left_anti"), length)
    # Counts are summed before the shuffle; the join may split a prefix that very many rows hold.
    counts = prefixes.groupBy("prefix").agg(F.count("*").alias("rows")).filter("rows > 1")
    shared = prefixes.join(counts, "prefix").groupBy("row_key").agg(
        F.collect_list(F.when(F.col("rows") <= common, F.col("prefix"))).alias("few"),
        F.collect_list(F.when(F.col("rows") > common, F.col("prefix"))).alias("many"))

    def of(which: str) -> DataFrame:
        return (docs.join(shared, "row_key").filter(F.size(which) > 0)
                .select("text", "owner", "row_key", F.col(which).alias("shared")))

    subtrees = (of("few").mapInArrow(lambda b: _suffixes(b, length),
                                     "prefix bigint, anchor int, snippet binary, places array<bigint>")
                .repartition("prefix").sortWithinPartitions("prefix", "anchor", "snippet")
                .mapInArrow(lambda b: _repeats(b, length), "row_key bigint, start bigint, stop bigint"))
    windows = of("many").mapInArrow(lambda b: _windows(b, length), "window binary, owner bigint, row_key bigint, start bigint")
    first = windows.groupBy("window").agg(F.min("owner").alias("first"))
    whole = (windows.join(first, "window").filter("first < owner")
             .select("row_key", "start", (F.col("start") + length).alias("stop")))
    removed = subtrees.unionByName(whole).groupBy("row_key").agg(F.collect_list(F.struct("start", "stop")).alias("passages"))
    return (docs.join(removed, "row_key", "left").join(copies, "row_key", "left")
            .select(F.nullif("owner", F.lit(NO_ID)).alias("doc_id"), "text", "passages", "copied")
            .mapInArrow(lambda b: _kept(b, length), "doc_id bigint, n_words bigint, n_removed bigint, kept string"))
