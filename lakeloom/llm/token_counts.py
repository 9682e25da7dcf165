"""Exact byte-pair token counts for every prefix of a text.

A byte-pair tokenizer splits text into pieces and merges each piece on its
own.  For one piece, the last token of every prefix follows from shorter
prefixes: it is the only token that ends there and that merging would leave
standing beside the last token before it.  One pass over a piece therefore
gives the exact count at each of its prefixes, and the counts of a text are
running sums over its pieces.  Token budgets, truncation points and lengths
are then read off without encoding again.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

_SPACE = r"\p{White_Space}"
# How byte-level tokenizers of this family cut text into pieces.
PIECE = regex.compile(
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|{_SPACE}+(?![^{_SPACE}])|{_SPACE}+")
# A run of white space with the word after it; no piece crosses its borders.
CHUNK = regex.compile(rf"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
LEADING = regex.compile(rf"{_SPACE}*")

# Entries per generation of the chunk table (two generations are held).
MEMO_ENTRIES = 500_000


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write each byte as one visible character; map it back."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return ({chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)})


class PrefixCounter:
    """Prefix token counts under one byte-level byte-pair vocabulary file."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        to_byte = _byte_of_symbol()
        special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        self.ids = {bytes(to_byte[c] for c in t): i
                    for t, i in tokenizer.get_vocab().items() if t not in special}
        self.special = regex.compile("|".join(map(regex.escape, sorted(special)))) if special else None
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for token, i in self.ids.items():
            if len(token) > 1:
                self._learn_merge(token, i)
        self.stands: dict[tuple[int, int], bool] = {}
        self.new: dict[str, bytes | array] = {}
        self.old: dict[str, bytes | array] = {}

    def _learn_merge(self, token: bytes, rank: int) -> None:
        """The pair that merging joins last to form ``token`` (ids are merge ranks)."""
        parts = [token[k:k + 1] for k in range(len(token))]
        while len(parts) > 2:
            ranks = [self.ids.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            k = ranks.index(min(ranks))
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        pair = self.ids[parts[0]], self.ids[parts[1]]
        self.halves[rank], self.merged[pair] = pair, rank

    def _neighbours_stand(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` as two tokens side by side.

        Undo their merges from the latest to the earliest; if the two tokens
        that touch at some moment could merge before the next step of either
        side, the border would have vanished.
        """
        before = len(self.ids) + 1
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            split_left = left in self.halves and (left > right or right not in self.halves)
            if split_left:
                before, left = left, self.halves[left][1]
            elif right in self.halves:
                # On a tie the pair further left merges first, so the border's
                # pair also wins at the rank that formed the right token.
                before, right = right + 1, self.halves[right][0]
            else:
                return True

    def _piece(self, piece: bytes) -> list[int]:
        """Token counts of the prefixes of 0, 1, ... bytes of one piece.

        Exactly one start fits each end, so the search may begin with the
        shortest token, which most often fits.
        """
        ids, stands, last, count = self.ids, self.stands, [-1], [0]
        for end in range(1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = ids.get(piece[start:end])
                if token is None:
                    continue
                if start:
                    pair = last[start], token
                    ok = stands.get(pair)
                    if ok is None:
                        if len(stands) > 1_000_000:
                            stands.clear()
                        ok = stands[pair] = self._neighbours_stand(*pair)
                    if not ok:
                        continue
                last.append(token)
                count.append(count[start] + 1)
                break
        return count

    def _chunk(self, chunk: str) -> bytes | array:
        """Counts of the prefixes of 1, 2, ... characters of a chunk."""
        pieces = PIECE.findall(chunk)
        if len(pieces) == 1:
            if chunk in ("'ll", "'re", "'ve"):  # cut short, 're is ' and r
                return bytes([1, 2, self._piece(chunk.encode())[-1]])
            out = self._at_characters(chunk)
            return bytes(out) if max(out) < 256 else array("I", out)
        out = []
        if not chunk[1].strip():  # a prefix of white space alone is a single piece
            out += self._at_characters(chunk[:LEADING.match(chunk).end()])
        before = at = 0
        for piece in pieces:
            counts = self.chunk(piece)
            out += [before + c for c in counts[max(0, len(out) - at):]]
            before += counts[-1]
            at += len(piece)
        return bytes(out) if max(out) < 256 else array("I", out)

    def _at_characters(self, piece: str) -> list[int]:
        raw = piece.encode("utf-8", "surrogatepass")
        count = self._piece(raw)
        if len(raw) == len(piece):
            return count[1:]
        return [count[k] for k in range(1, len(raw) + 1) if k == len(raw) or raw[k] & 0xC0 != 0x80]

    def chunk(self, chunk: str) -> bytes | array:
        """Prefix counts of a chunk, kept in a table of bounded size."""
        found = self.new.get(chunk)
        if found is None:
            found = self.old.get(chunk)
            if found is None:
                found = self._chunk(chunk)
            if len(chunk) <= 64:
                if len(self.new) >= MEMO_ENTRIES:
                    self.old, self.new = self.new, {}
                self.new[chunk] = found
        return found

    def parts(self, text: str) -> list[bytes | array]:
        """Prefix counts of the consecutive chunks of a text.

        The name of a special token inside the text is one token, as the
        tokenizer library reads it; a text cut inside that name holds
        ordinary characters up to the cut.
        """
        get, miss = self.new.get, self.chunk
        if self.special is None or not self.special.search(text):
            return [get(c) or miss(c) for c in CHUNK.findall(text)]
        out, at = [], 0
        for found in self.special.finditer(text):
            chunks = CHUNK.findall(text[at:found.start()])
            out += [miss(c) for c in chunks]
            name, tail = found.group(), chunks[-1] if chunks else ""
            base = miss(tail)[-1] if tail else 0
            cut = self._chunk_run(tail + name[:-1])[len(tail):]
            out.append(array("i", [c - base for c in cut] + [1]))
            at = found.end()
        return out + [miss(c) for c in CHUNK.findall(text[at:])]

    def _chunk_run(self, text: str) -> list[int]:
        out: list[int] = []
        for c in CHUNK.findall(text):
            base = out[-1] if out else 0
            out += [base + n for n in self._chunk(c)]
        return out


def total(parts: list) -> int:
    """Tokens of the whole text."""
    return sum([p[-1] for p in parts])


def every_prefix(parts: list) -> list[int]:
    """Exact token counts of the first 1, 2, ... characters."""
    out, base = [], 0
    for p in parts:
        out += [base + c for c in p]
        base += p[-1]
    return out


def longest_within(parts: list, budget: int) -> int:
    """Characters of the longest prefix of at most ``budget`` tokens."""
    best = base = at = 0
    for p in parts:
        for k in range(len(p) - 1, -1, -1):
            if base + p[k] <= budget:
                best = at + k + 1
                break
        base += p[-1]
        at += len(p)
        if base > budget + 1:  # later prefixes only grow: a cut can save one token at most
            break
    return best


@lru_cache(maxsize=2)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int, text: str = "text",
                 keep_prefixes: bool = False) -> DataFrame:
    """Append exact token counts to every row.

    Adds ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more than
    ``limit`` tokens) and ``fitting_chars`` (length of the longest prefix of
    at most ``limit`` tokens); with ``keep_prefixes`` also ``prefix_tokens``,
    the count after every character.  A null text counts as empty.  Other
    columns pass through, except that those named like an added column are
    replaced.  Rows are independent, so nothing is shuffled; ``tokenizer_path`` must
    be readable on every worker.
    """
    added = {"n_bytes": "bigint", "n_tokens": "bigint", "over_limit": "boolean",
             "fitting_chars": "bigint"}
    if keep_prefixes:
        added["prefix_tokens"] = "array<int>"
    kept = [c for c in docs.columns if c not in added]
    out_cols = [c for c in kept if c != text or keep_prefixes]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_path)
        for batch in batches:
            rows: list[list] = [[] for _ in added]
            for value in batch.column(batch.schema.get_field_index(text)):
                s = value.as_py() or ""
                parts = counter.parts(s)
                n = total(parts)
                fit = len(s) if n <= limit else longest_within(parts, limit)
                row = [len(s.encode()), n, n > limit, fit]
                if keep_prefixes:
                    row.append(every_prefix(parts))
                for column, v in zip(rows, row):
                    column.append(v)
            types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.list_(pa.int32())]
            columns = [batch.column(batch.schema.get_field_index(c)) for c in out_cols]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(r, t) for r, t in zip(rows, types)], names=out_cols + list(added))

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in out_cols]
    return docs.select(*[f"`{c}`" for c in kept]).mapInArrow(
        run, ", ".join(fields + [f"{c} {t}" for c, t in added.items()]))
