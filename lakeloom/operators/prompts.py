"""Chains of prompts run through a caller-supplied model, in parallel over rows.

A model is any picklable callable taking a list of prompt strings and
returning a list of reply strings of the same length.  Rows are sent in
Arrow batches through ``mapInArrow``; each stage's prompt is formatted from
the row and the earlier stages' replies.  A failing call marks only its own
rows with an ``error`` and leaves their later stages null.  The partition
count bounds how many calls run at once; retried tasks repeat their calls,
so results should be written once and reused rather than recomputed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

Model = Callable[[list[str]], list[str]]


class KeySentenceModel:
    """Deterministic offline stand-in for a hosted model.

    Replies with the sentence of the whole text whose words are the most
    frequent in that text, on average; of equals, the first.  The text is what follows the prompt's first
    ``Text:`` line.  It makes the chains runnable and testable without a
    network and is a plain extractive summary.
    """

    def __call__(self, prompts: list[str]) -> list[str]:
        out = []
        for p in prompts:
            body = p.split("Text:\n", 1)[-1].strip()
            sentences = [(s, re.findall(r"\w+", s.lower())) for s in re.split(r"(?<=[.!?])\s+", body)]
            seen = Counter(w for _, words in sentences for w in words)
            out.append(max(sentences, key=lambda s: sum(seen[w] for w in s[1]) / (len(s[1]) or 1))[0])
        return out


def ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Workers then need no installed copy of the package to run the prompt
    chains (a caller's own model must still be picklable).
    """
    import lakeloom
    from pyspark import cloudpickle
    try:
        cloudpickle.register_pickle_by_value(lakeloom)
    except ValueError:
        pass


def _format(template: str, row: dict) -> str:
    return template.format(**{k: ("" if v is None else v) for k, v in row.items()})


def apply_prompts(rows: DataFrame, stages: Sequence[tuple[str, str]], model: Model,
                  key: str, inputs: Sequence[str], batch_size: int = 64) -> DataFrame:
    """Run ``stages`` (output name, template) on every row; adds one column per stage and ``error``.

    Templates use ``{column}`` for input columns and ``{stage_name}`` for an
    earlier stage's reply.  Output: ``key``, the stage columns, ``error``.
    """
    ship_by_value()
    names = [n for n, _ in stages]
    schema = T.StructType([rows.schema[key]] + [T.StructField(n, T.StringType()) for n in names]
                          + [T.StructField("error", T.StringType())])
    cols = [key, *inputs]

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow_schema = to_arrow_schema(schema)
        for batch in batches:
            records = batch.to_pylist()
            for r in records:
                r["error"] = None
            for start in range(0, len(records), batch_size):
                chunk = records[start:start + batch_size]
                for name, template in stages:
                    live = [r for r in chunk if r["error"] is None]
                    if not live:
                        break
                    try:
                        replies = model([_format(template, r) for r in live])
                        if len(replies) != len(live):
                            raise ValueError(f"model returned {len(replies)} replies for {len(live)} prompts")
                        for r, reply in zip(live, replies):
                            r[name] = reply
                    except Exception as err:  # recorded per row, the batch goes on
                        for r in live:
                            r["error"] = f"{name}: {type(err).__name__}: {err}"
            yield pa.RecordBatch.from_pylist(
                [{c: r.get(c) for c in arrow_schema.names} for r in records], schema=arrow_schema)

    return rows.select(*cols).mapInArrow(run, schema)
