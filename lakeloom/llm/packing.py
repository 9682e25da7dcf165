"""Pack tokenized documents into training sequences with minimum bin slack.

Only the histogram of piece lengths decides how full sequences can get, so
the packing is planned on that histogram (at most one row per token of a
sequence) and the pieces then look up their places:

1. Tokenize every document and cut those longer than a sequence.
2. Plan: take the longest length left, find by bitset subset sums the
   fullest combination of the other lengths that fits beside it, use that
   pattern as often as the counts allow, and remove what it used.
3. Number the pieces of each length and look up which sequence, and which
   place in it, the plan gives to that number.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakeloom.sources.storage import written

# Entries per generation of the word table (two generations are held).
MEMO_ENTRIES = 400_000


class WordIds:
    """Token ids of texts under a tokenizer that lower-cases and drops white space.

    Such a tokenizer encodes every word on its own, so words are encoded by
    the tokenizer library once and then looked up, as little-endian unsigned
    32-bit ids.  A run of letters, with or without one mark after it, is given
    to the library's merge model directly; any other word goes through the
    whole library.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # Byte-level vocabularies write the two UTF-8 bytes of a Latin-1 letter as two symbols.
        self.symbols = {c: "".join(t for t, _ in ByteLevel(add_prefix_space=False, use_regex=False)
                                   .pre_tokenize_str(chr(c))) for c in range(0xA1, 0x100)}
        self.letters: dict[str, bytes] = {}
        self.new: dict[str, bytes] = {"": b""}
        self.old: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if len(self.new) >= MEMO_ENTRIES:
            self.old, self.new = self.new, {"": b""}
            self.letters = {}
        # Only these characters separate words here; all are white space to the tokenizer.
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        new = self.new
        try:
            return b"".join([new[w] for w in words])
        except KeyError:
            self._learn({w for w in words if w not in new})
            return b"".join([new[w] for w in words])

    def _learn(self, missing: set[str]) -> None:
        new, old, unknown = self.new, self.old, []
        for w in missing:
            found = old.get(w)
            if found is None:
                core = w[:-1] if w[-1] in ".,;:!?" else w
                if not core.isalpha() or max(core) > "\xff":
                    unknown.append(w)
                    continue
                found = self._piece(core.lower())
                if core is not w:
                    found += self._piece(w[-1])
            new[w] = found
        if unknown:
            encoded = self.tokenizer.encode(unknown, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4")
            ends = np.searchsorted(np.array(encoded.word_ids, "i8"), np.arange(len(unknown)), side="right")
            begin = 0
            for w, end in zip(unknown, ends.tolist()):
                new[w] = ids[begin:end].tobytes()
                begin = end

    def _piece(self, piece: str) -> bytes:
        found = self.letters.get(piece)
        if found is None:
            tokens = self.model.tokenize(piece if piece.isascii() else piece.translate(self.symbols))
            found = self.letters[piece] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return found


@lru_cache(maxsize=2)
def _words(path: str) -> WordIds:
    return WordIds(path)


def fullest(room: int, counts: dict[int, int]) -> dict[int, int]:
    """The lengths, with multiplicities, whose sum comes closest to ``room`` from below.

    Bit ``n`` of ``reach`` says that a sum of ``n`` is possible.  Lengths are
    tried from the longest, in powers of two of each, and the search ends as
    soon as the room can be filled.
    """
    reach, steps, full = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((reach, length, times))
            reach |= (reach << length * times) & full
            left -= times
            times *= 2
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, defaultdict(int)
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            used[length] += times
            total -= length * times
    return dict(used)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns of lengths with how many sequences use each, covering every piece once."""
    left, out = {n: c for n, c in counts.items() if c}, []
    while left:
        seed = max(left)
        rest = dict(left)
        rest[seed] -= 1
        pattern = fullest(capacity - seed, {n: c for n, c in rest.items() if c})
        pattern[seed] = pattern.get(seed, 0) + 1
        repeat = min(left[n] // times for n, times in pattern.items())
        out.append((repeat, pattern))
        for n, times in pattern.items():
            left[n] -= repeat * times
            if not left[n]:
                del left[n]
    return out


def places(patterns: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first rank, times per sequence, first sequence, offset)."""
    used, rows, sequence = defaultdict(int), defaultdict(list), 0
    for repeat, pattern in patterns:
        offset = 0
        for length in sorted(pattern, reverse=True):
            times = pattern[length]
            rows[length].append((used[length], times, sequence, offset))
            used[length] += times * repeat
            offset += times * length
        sequence += repeat
    return {n: np.array(r, "i8") for n, r in rows.items()}


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                     keep_ids: bool = False) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens of every document.

    ``block`` numbers the task that cut the piece and ``block_rank`` counts
    the earlier pieces of the same length in that task.  Both are only stable
    once the table is written.
    """
    schema = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
              "block int, block_rank bigint" + (", ids binary" if keep_ids else ""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _words(tokenizer_path), struct.pack("<I", end_id)
        block, seen, step = TaskContext.get().partitionId(), defaultdict(int), 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    n = len(part) // 4
                    row = (doc_id, k, at // 4, n, zlib.crc32(part), block, seen[n])
                    rows.append(row + (part,) if keep_ids else row)
                    seen[n] += 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(),
                     pa.int64(), pa.binary()]
            columns = zip(*rows) if rows else [[]] * (8 if keep_ids else 7)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=[f.split()[0] for f in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
         keep_ids: bool = False) -> DataFrame:
    """Place the tokens of every document in sequences of at most ``capacity``.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Each document
    (a null text is an empty one) ends with ``end_id``, and only documents
    longer than a sequence are cut.  Returns doc_id, piece, start, length,
    ids_crc32, sequence_id and offset (with ``keep_ids`` also ids, as
    little-endian unsigned 32-bit numbers).  Repeated rows are packed as
    often as they occur; no rows give no sequences.

    The driver sees one count per length, at most ``capacity`` rows.  Pieces
    are numbered within the task that cut them, and joined with the running
    counts of earlier tasks, so a length that very many pieces share is never
    gathered anywhere.
    """
    pieces = written(tokenized_pieces(docs, tokenizer_path, capacity, end_id, keep_ids), "pieces")
    per_block = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in per_block.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    where = places(plan(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(k).to_numpy(zero_copy_only=False) for k in (3, batch.num_columns - 1))
            sequence, offset = np.zeros(len(rank), "i8"), np.zeros(len(rank), "i8")
            order = np.argsort(length, kind="stable")
            cuts = np.flatnonzero(np.diff(length[order])) + 1
            for group in np.split(order, cuts) if len(order) else []:
                n = int(length[group[0]])
                rows = where[n]
                row = rows[np.searchsorted(rows[:, 0], rank[group], side="right") - 1]
                use = rank[group] - row[:, 0]
                sequence[group] = row[:, 2] + use // row[:, 1]
                offset[group] = row[:, 3] + use % row[:, 1] * n
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                names=[*kept, "sequence_id", "offset"])

    schema = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
              + ", ids binary" * keep_ids + ", sequence_id bigint, offset bigint")
    return (pieces.join(before, ["length", "block"])
            .select(*kept, (F.col("before") + F.col("block_rank")).alias("rank"))
            .mapInArrow(place, schema))
