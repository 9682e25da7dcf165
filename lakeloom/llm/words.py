"""Words of whole texts as numbers: what lies between ASCII white space, unchanged."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PART_WORDS = 1 << 20  # texts are handled together up to about this many words


def split(text: str | None) -> list[bytes]:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return text.encode().split() if text else []


def parts(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Slices of a batch with their words, a slice ending once it holds ``PART_WORDS`` words."""
    start, words, held = 0, [], 0
    for at, value in enumerate(batch.column(column)):
        words.append(split(value.as_py()))
        held += len(words[-1])
        if held >= PART_WORDS:
            yield batch.slice(start, len(words)), words
            start, words, held = at + 1, [], 0
    if words:
        yield batch.slice(start, len(words)), words


def numbered(words: list[list[bytes]]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """(number of each word, distinct words, ends): all words in one row, equal words with equal numbers."""
    ends = np.cumsum([len(w) for w in words])
    coded = pa.array([w for text in words for w in text], pa.binary()).dictionary_encode()
    return coded.indices.to_numpy().astype("i8"), coded.dictionary, ends
