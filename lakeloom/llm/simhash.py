"""Near-duplicate documents by SimHash fingerprints found through a Golay code.

Every 23-bit word lies within three bits of exactly one word of the binary
Golay code.  A fingerprint is cut in three segments, each padded to 23 bits
and decoded to its code word; the code words its one-bit neighbours decode to
give each segment a few more keys.  Two fingerprints that differ in at most
three bits have two segments with at most one differing bit each, so they
meet under a pair of keys: there every candidate is verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeloom.llm.components import connected_components
from lakeloom.sources.storage import written

SEED = 42
MAX_BITS = 3
# Lowest bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011

_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype("i8")
_COLUMN = np.arange(8, dtype="i8") * 256


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash over word shingles; zero for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    parts = [words[k:] for k in range(min(shingle, len(words)))]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, zip(*parts)), repeat(SEED)), "<u8")
    seen = np.bincount((hashes.view("u1").reshape(-1, 8) + _COLUMN).ravel(), minlength=2048)
    ones = (seen.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@lru_cache(maxsize=1)
def code_words() -> np.ndarray:
    """Index of the nearest Golay code word for every 23-bit word."""
    words = np.zeros(4096, "i4")
    for bit in range(12):
        words ^= np.where(np.arange(4096) >> bit & 1, GENERATOR << bit, 0).astype("i4")
    nearest = np.zeros(1 << 23, "i2")
    for errors in range(4):
        for flipped in combinations(range(23), errors):
            nearest[words ^ sum(1 << b for b in flipped)] = np.arange(4096)
    return nearest


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (position in ``prints``, key) under which close fingerprints meet."""
    nearest, own, near = code_words(), [], []
    for low, width in SEGMENTS:
        word = (prints >> np.uint64(low)).astype("i8") & ((1 << width) - 1)
        keys = np.sort(nearest[word[:, None] ^ np.r_[0, 1 << np.arange(width)]].astype("i8"), axis=1)
        row, column = np.nonzero(np.diff(keys, axis=1, prepend=-1))
        own.append(nearest[word].astype("i8"))
        near.append((row, keys[row, column]))
    rows, keys = [], []
    for n, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        # One side brings its own word for segment i and the near ones for j, the other side the reverse.
        row, key = near[j]
        rows.append(row)
        keys.append(n << 24 | own[i][row] << 12 | key)
        row, key = near[i]
        other = key != own[i][row]
        rows.append(row[other])
        keys.append(n << 24 | key[other] << 12 | own[j][row[other]])
    return np.concatenate(rows), np.concatenate(keys)


def stars(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Groups of fingerprints chained by at most ``max_bits`` bits, as (first, others)."""
    rest = prints
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        open_, members = [first], []
        while open_ and len(rest):
            close = np.bitwise_count(rest ^ open_.pop()) <= max_bits
            if close.any():
                members.append(rest[close])
                open_.extend(rest[close])
                rest = rest[~close]
        if members:
            yield first, np.concatenate(members)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit number) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), "u8", len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view("i8"))],
                                             names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that join all distinct fingerprints at most ``max_bits`` bits apart, as stars."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            row, key = segment_keys(values.view("u8"))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[row])], names=["key", "fingerprint"])

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for group in batch.column(0):
                for first, others in stars(np.sort(group.values.to_numpy()).view("u8"), max_bits):
                    a.append(np.full(len(others), first))
                    b.append(others)
            ends = [np.concatenate(x).view("i8") if x else np.zeros(0, "i8") for x in (a, b)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["a", "b"])

    met = (prints.select("fingerprint").mapInArrow(keyed, "key bigint, fingerprint bigint")
           .groupBy("key").agg(F.collect_list("fingerprint").alias("group")))
    apart = F.bit_count(F.col("group")[0].bitwiseXOR(F.get("group", F.lit(1))))
    return (met.filter((F.size("group") > 2) | ((F.size("group") == 2) & (apart <= max_bits)))
            .select("group").mapInArrow(verified, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs``.

    Fingerprints that differ in at most ``max_bits`` (three at most) bits
    link their documents; component_id is the smallest doc_id reachable over
    links.  Equal fingerprints are reduced to one before any comparison, and
    groups are linked as stars, so many copies cost no more than one.  A text
    with fewer words than a shingle is a single shingle; null and empty texts
    have fingerprint zero.  A component without any doc_id has a null
    component_id.  Only ``doc_id`` and ``text`` are read.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    rows = written(fingerprints(docs, shingle), "fingerprints")
    prints = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "prints")
    roots = connected_components(_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = rooted.join(named, "root").select("fingerprint", "component_id")
    return rows.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` left when one document of each near-duplicate group stays.

    The document with the smallest doc_id stays, once if its row is repeated;
    one without a doc_id only stays where no other has any.  Rows are told
    apart by doc_id and text, so different texts may share an id.
    """
    own = F.xxhash64("doc_id", "text")
    groups = near_duplicate_groups(docs.select(own.alias("doc_id"), "text"), shingle, max_bits)
    ids = docs.select(own.alias("own"), "doc_id").distinct()
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "own")
    first = (ids.join(groups.select(F.col("doc_id").alias("own"), "component_id").distinct(), "own")
             .groupBy("component_id").agg(F.min(rank)["own"].alias("own")).select("own"))
    # The row travels as one column, so none of its names can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), own.alias("own"))
    return (rows.join(first, "own", "left_semi").dropDuplicates(["own"])
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns]))
