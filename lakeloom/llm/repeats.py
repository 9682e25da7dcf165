"""Remove long passages that earlier documents already hold, by merged Burrows-Wheeler transforms.

Two equal passages of ``length`` bytes have the same smallest hash among their
short substrings.  Runs of windows with one such hash are snippets, and only
snippets that share their hash with another document can hold a repeat, so
those are brought together by hash.  There the distinct snippets are dealt to
shards; each shard gets its own Burrows-Wheeler transform, and the transforms
are merged by refining their interleaving one character at a time.  After as
many steps as a passage has bytes, equal passages are neighbours, and the
borders that no step has drawn mark the repeated intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRAM = 24        # bytes of the hashed substrings, a multiple of eight
LONGEST_RUN = 64  # windows of a snippet
SHARD_BYTES = 1 << 16
BLOCK_BYTES = 1 << 19
HELD_SNIPPETS = 1 << 17  # combined at a time before they are shuffled
NO_ID = (1 << 63) - 1  # stands for a missing doc_id, after all others


def window_hashes(data: bytes, length: int) -> np.ndarray:
    """Smallest hash (48 bits) of the short substrings of every ``length``-byte window.

    The low bytes are zero, which saves a sixth of the shuffle of hashes.
    """
    if len(data) < length:
        return np.zeros(0, "i8")
    words = np.frombuffer(data, "u1").astype("u8")
    for size in (1, 2, 4):
        words = words[:-size] | words[size:] << np.uint64(8 * size)
    gram = np.zeros(len(data) - GRAM + 1, "u8")
    for at in range(0, GRAM, 8):
        gram = (gram ^ words[at:at + len(gram)]) * np.uint64(0x9E3779B97F4A7C15)
        gram ^= gram >> np.uint64(32)
    gram = (gram ^ gram >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    least, size, span = gram ^ gram >> np.uint64(32), 1, length - GRAM + 1
    while size < span:
        step = min(size, span - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return (least >> np.uint64(16) << np.uint64(16)).view("i8")


def runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first window, windows) of the runs of windows with one hash, in bounded pieces."""
    least = window_hashes(data, length)
    if not len(least):
        return least, least, least
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    sizes = np.diff(np.r_[starts, len(least)])
    pieces = -(-sizes // LONGEST_RUN)
    if (pieces > 1).any():
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        ends = np.repeat(starts + sizes, pieces)
        starts = np.repeat(starts, pieces) + nth * LONGEST_RUN
        sizes = np.minimum(ends - starts, LONGEST_RUN)
    return least[starts], starts, sizes


def shard_transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffix array, transform) of a text, by sorting eight bytes and then doubling."""
    n, size = len(text), 8
    packed = np.r_[text, np.zeros(8, "u1")].astype("u8")
    for step in (1, 2, 4):
        packed = packed[:-step] << np.uint64(8 * step) | packed[step:]
    key = packed[:n]
    while True:
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.r_[1, key[order][1:] != key[order][:-1]])
        if new[-1] == n:
            return order, text[order - 1]
        rank = np.empty(n, "i8")
        rank[order] = new
        key = rank * (n + 1) + np.r_[rank[size:], np.zeros(min(size, n), "i8")][:n]
        size *= 2


def merged_groups(texts: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the transforms of shards; returns (positions, group) in merged order.

    Positions count through the shards laid end to end.  Suffixes whose first
    ``length`` bytes are equal get the same group, and groups are intervals.
    A suffix that is alone after some bytes stays alone with one more byte
    before it, so it leaves the merge; only repeated suffixes are returned.
    """
    base, suffixes, symbols, back = 0, [], [], []
    for text in texts:
        order, transform = shard_transform(text)
        step = np.empty(len(text), "i4")  # from a row to the row of the suffix one byte longer
        step[np.argsort(transform, kind="stable")] = np.arange(len(text), dtype="i4")
        suffixes.append(order + base)
        symbols.append(transform)
        back.append(step + base)
        base += len(text)
    suffix, symbol, back = (np.concatenate(x) for x in (suffixes, symbols, back))
    merged, group = np.arange(base), np.zeros(base, "i4")
    for _ in range(length):
        here = symbol[merged]
        order = np.argsort(here, kind="stable")
        here, before, merged = here[order], group[order], back[merged[order]]
        new = np.r_[True, (here[1:] != here[:-1]) | (before[1:] != before[:-1]), True]
        shared = ~(new[:-1] & new[1:])
        merged, group = merged[shared], np.cumsum(new[:-1], dtype="i4")[shared]
    return suffix[merged], group


def first_owners(snippets: list[bytes], owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For each distinct snippet, the smallest owner of each of its windows among all snippets."""
    sizes = np.array([len(s) + 1 for s in snippets])
    ends = np.cumsum(sizes)
    # Each string ends with a byte that UTF-8 never uses.
    joined = np.frombuffer(b"\xff".join(snippets) + b"\xff", "u1")
    cuts = ends[np.flatnonzero(np.diff(ends // SHARD_BYTES))]
    position, group = merged_groups([part for part in np.split(joined, cuts) if len(part)], length)
    string = np.repeat(np.arange(len(snippets)), sizes)
    at = owners[string]
    whole = ends[string[position]] - 1 - position >= length
    position, group = position[whole], group[whole]
    if len(group):
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        at[position] = np.repeat(np.minimum.reduceat(at[position], starts), np.diff(np.r_[starts, len(group)]))
    return [at[end - size:end - length] for end, size in zip(ends, sizes)]


def _covered(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated stretches (row_key, start, stop) from snippets sorted by hash and text."""
    texts: list[bytes] = []          # distinct snippets of the hashes at hand
    members: list[list[tuple]] = []  # for each: (owner, row_key, first window)
    alone = {"row_key": [], "start": [], "stop": []}
    open_hash, first_of_hash, held = None, 0, 0

    def emit_whole(row_key: int, at: int, size: int) -> None:
        alone["row_key"].append(row_key)
        alone["start"].append(at)
        alone["stop"].append(at + size)

    def emit(row_key: int, at: int, repeated: np.ndarray) -> None:
        if repeated.all():
            return emit_whole(row_key, at, len(repeated) - 1 + length)
        if not repeated.any():
            return None
        edge = np.flatnonzero(np.diff(np.r_[False, repeated, False]))
        for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()):
            alone["row_key"].append(row_key)
            alone["start"].append(at + a)
            alone["stop"].append(at + b - 1 + length)

    def close_hash() -> None:
        """A snippet that meets no other one repeats as a whole or not at all."""
        nonlocal held
        if len(texts) - first_of_hash == 1:
            text, own = texts.pop(), members.pop()
            held -= len(text)
            least = min(o for o, _, _ in own)
            for owner, row_key, at in own:
                if owner > least:
                    emit_whole(row_key, at, len(text))

    def close_block() -> None:
        nonlocal held
        if texts:
            least = first_owners(texts, np.array([min(o for o, _, _ in own) for own in members]), length)
            for windows, own in zip(least, members):
                for owner, row_key, at in own:
                    emit(row_key, at, windows < owner)
        texts.clear()
        members.clear()
        held = 0

    for batch in batches:
        for anchor, text, places in zip(*(c.to_pylist() for c in batch.columns)):
            if anchor != open_hash:
                close_hash()
                if held >= BLOCK_BYTES:
                    close_block()
                open_hash, first_of_hash = anchor, len(texts)
            if len(texts) == first_of_hash or texts[-1] != text:
                texts.append(text)
                members.append([])
                held += len(text)
            members[-1].extend(zip(places[::3], places[1::3], places[2::3]))
        yield pa.RecordBatch.from_pydict(alone, schema=_STRETCH)
        alone = {k: [] for k in alone}
    close_hash()
    close_block()
    yield pa.RecordBatch.from_pydict(alone, schema=_STRETCH)


_STRETCH = pa.schema([("row_key", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])


def _combined(held: dict[tuple[int, bytes], list[int]]) -> pa.RecordBatch:
    """One row per hash and snippet; ``places`` lists owner, row_key and first window of each occurrence."""
    return pa.RecordBatch.from_arrays(
        [pa.array([k for k, _ in held], pa.int64()), pa.array([t for _, t in held], pa.binary()),
         pa.array(held.values(), pa.list_(pa.int64()))], names=["anchor", "text", "places"])


def _run_hashes(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, row_key): the hashes of the runs of every row, each once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = [np.unique(window_hashes(t.as_py().encode(), length)) for t in part.column(0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found)),
                     pa.array(np.repeat(part.column(2).to_numpy(), [len(f) for f in found]))],
                    names=["anchor", "row_key"])

    return docs.select("text", "owner", "row_key").mapInArrow(run, "anchor bigint, row_key bigint")


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Cut from every document the bytes inside passages that earlier documents hold.

    A passage is any ``length``-byte string of the UTF-8 text that also starts
    in a document with a smaller doc_id; passages may overlap and are judged on the
    input.  Returns doc_id, n_bytes, n_removed, n_spans (maximal removed
    stretches) and kept (the remaining bytes) for every row.  A null text is
    empty; a null doc_id comes after all others; rows that repeat a doc_id
    don't count against each other.  Only ``doc_id`` and ``text`` are read.

    A text that an earlier document repeats as a whole goes as a whole, and
    takes no part in the search.
    """
    text = F.coalesce("text", F.lit(""))
    # All joins below deal out these same columns, so Spark shuffles the texts once.
    docs = docs.select(text.alias("text"), F.coalesce("doc_id", F.lit(NO_ID)).alias("owner"),
                       F.xxhash64("doc_id", text).alias("row_key"))
    digests = docs.select("row_key", "owner", F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("owner").alias("first"), F.max("owner").alias("last"))
    copies = (digests.join(firsts.filter("first < last"), "digest").filter("owner > first")
              .select("row_key", F.lit(True).alias("copied")).distinct())
    own = docs.join(copies, "row_key", "left_anti")
    same = Window.partitionBy("anchor")
    shared = (_run_hashes(own, length)
              .select("*", F.min("row_key").over(same).alias("low"), F.max("row_key").over(same).alias("high"))
              .filter("low < high").groupBy("row_key").agg(F.collect_list("anchor").alias("anchors")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[tuple[int, bytes], list[int]] = {}
            for owner, row_key, value, anchors in zip(*batch.columns):
                data, owner, row_key = value.as_py().encode(), owner.as_py(), row_key.as_py()
                anchor, starts, sizes = runs(data, length)
                found = np.isin(anchor, anchors.values.to_numpy())
                starts, ends = starts[found], (starts + sizes + length - 1)[found]
                for key, a, b in zip(anchor[found].tolist(), starts.tolist(), ends.tolist()):
                    held.setdefault((key, data[a:b]), []).extend((owner, row_key, a))
                if len(held) >= HELD_SNIPPETS:
                    yield _combined(held)
                    held = {}
            yield _combined(held)

    snippets = (docs.join(shared, "row_key").select("owner", "row_key", "text", "anchors")
                .mapInArrow(cut, "anchor bigint, text binary, places array<bigint>"))
    stretches = (snippets.repartition("anchor").sortWithinPartitions("anchor", "text")
                 .mapInArrow(lambda batches: _covered(batches, length), "row_key bigint, start bigint, stop bigint"))
    removed = stretches.groupBy("row_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("stretches"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, value, found, copied in zip(*batch.columns):
                data = value.as_py().encode()
                spans = [[0, len(data)]] if copied.as_py() and len(data) >= length else []
                for s in found.as_py() or []:
                    if spans and s["start"] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], s["stop"])
                    else:
                        spans.append([s["start"], s["stop"]])
                edges = [0, *(x for s in spans for x in s), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id.as_py(), len(data), len(data) - len(kept), len(spans), kept))
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.join(removed, "row_key", "left").join(copies, "row_key", "left")
            .select(F.nullif("owner", F.lit(NO_ID)).alias("doc_id"), "text", "stretches", "copied")
            .mapInArrow(keep, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
