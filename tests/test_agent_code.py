"""Code blocks of chat messages against a line-by-line reader."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lakeloom.operators import conversations as conv
from lakeloom.plans import chat_jobs

SCHEMA = "conv_id long, seq int, source string, content string, sent_at timestamp, app string"


def _blocks(content):
    """(language, code) of every closed block, one line after the other."""
    found, lines, language = [], None, None
    for line in (content or "").split("\n"):
        text = line.strip()
        if lines is not None and text.startswith("```"):
            found.append((language, "\n".join(lines)))
            lines = None
        elif lines is not None:
            lines.append(line)
        elif re.fullmatch(r"```\s*[^\s`]*", text):
            lines, language = [], text[3:].strip().lower() or None
    return found


def _expected(rows):
    blocks = [(c, s, k, app, source, *b) for c, s, source, text, _, app in set(rows) for k, b in enumerate(_blocks(text), 1)]
    last = {}
    for b in blocks:
        last[b[0]] = max(last.get(b[0], (0, 0)), b[1:3])
    return sorted((*b, b[1:3] == last[b[0]]) for b in blocks)


def _key(row):
    return tuple(str(x) for x in row)


def test_blocks_equal_reading_line_by_line(spark):
    # Made-up chat messages for the test.
    rng = random.Random(2)
    lines = ["```", "```sql", "  ``` Python \t", "``` STOP now", "````", "```a`b", "x ```", "", "select 1", "\r", "\t```\r", "é  "]
    rows = [(n % 7, n, "solver", "\n".join(rng.choices(lines, k=rng.randint(0, 12))), None, "code_assistant") for n in range(600)]
    rows += [rows[0], rows[1], (9, 1, "user", None, None, "x"), (9, 2, "user", "```sql\nnever closed", None, "x")]
    found = conv.mark_last_block(conv.code_blocks(spark.createDataFrame(rows, SCHEMA)))
    assert sorted(map(tuple, found.collect()), key=_key) == sorted(_expected(rows), key=_key)


def test_very_long_messages(spark):
    # Made-up texts: one long block, many short ones, and fences that never close.
    code = "x = 1\n" * 300_000
    texts = ["```py\n" + code + "``` done", "```\na\n```\n" * 50_000, "```py\n" + code, "``` no fence here\n" * 100_000]
    messages = spark.createDataFrame([(n, 1, "solver", t, None, "x") for n, t in enumerate(texts)], SCHEMA)
    found = conv.code_blocks(messages).groupBy("conv_id").agg(F.max("block"), F.max("code")).orderBy("conv_id").collect()
    assert [tuple(r) for r in found] == [(0, 1, code[:-1]), (1, 50_000, "a")]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sample_messages(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = [(r.conv_id, r.seq, r.source, r.content, r.sent_at, r.app) for r in spark.read.parquet(f"{path}/agent_messages.parquet").collect()]
    found = sorted(map(tuple, chat_jobs.collect_agent_code(spark, path).collect()), key=_key)
    assert found and found == sorted(_expected(rows), key=_key)
