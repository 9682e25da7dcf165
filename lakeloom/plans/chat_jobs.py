"""Chat-log and agent-reply jobs over ``agent_messages`` and ``model_replies``.

The ``*_SQL`` constants state the same results in SQL over views named like
the tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.operators import conversations as conv
from lakeloom.operators import payloads
from lakeloom.session import job_dir
from lakeloom.sources.storage import write_table
from lakeloom.sources.tables import read_table


def _cut(spark: SparkSession, tables: str):
    return conv.cut(read_table(spark, tables, "agent_messages"))


def cut_conversations(spark, tables):
    """Per conversation: kept messages, last kept seq, total and stop reason."""
    return _cut(spark, tables)[1]


def render_transcripts(spark, tables):
    """'speaker : content' lines of the kept messages with display roles."""
    return conv.render(_cut(spark, tables)[0])


def agent_session_logs(spark, tables):
    """Whole chat-log job: one transcript per conversation, closed by its stop reason."""
    kept, summary = _cut(spark, tables)
    out = conv.session_logs(conv.render(kept), summary)
    return write_table(out, f"{job_dir(spark, tables, 'agent_session_logs')}/transcripts")


def stop_reason_summary(spark, tables):
    """Conversations and kept messages per application and stop reason."""
    return conv.stop_summary(_cut(spark, tables)[1])


def triage_payloads(spark, tables):
    """Tool call, fallback or unknown tool for every agent reply."""
    return payloads.triage(read_table(spark, tables, "model_replies"))


def collect_agent_code(spark, tables):
    """Every code block that the assistants wrote, with the last one of each conversation marked."""
    base = job_dir(spark, tables, "collect_agent_code")
    blocks = write_table(conv.code_blocks(read_table(spark, tables, "agent_messages")), f"{base}/blocks")
    return conv.mark_last_block(blocks)


_RULES = ", ".join(f"('{a}', '{p}', {c})" for a, (p, c) in conv.STOP_RULES.items())
_ROLES = ", ".join(f"('{a}', '{s}', '{r}')" for a, m in conv.DISPLAY_ROLES.items() for s, r in m.items())

CUT_CONVERSATIONS_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM agent_messages),
r AS (SELECT * FROM (VALUES {_RULES}) t(app, phrase, cap)),
x AS (SELECT m.*, r.phrase, r.cap, row_number() OVER (PARTITION BY conv_id ORDER BY seq) AS rn
      FROM m LEFT JOIN r USING (app)),
c AS (SELECT conv_id, any_value(app) AS app, count(*) AS total, max(seq) AS mx,
             min(CASE WHEN contains(content, phrase) THEN seq END) AS p,
             max(CASE WHEN rn = cap THEN seq END) AS capseq FROM x GROUP BY conv_id),
d AS (SELECT *, CASE WHEN p IS NOT NULL AND (capseq IS NULL OR p <= capseq) THEN 'phrase'
                     WHEN capseq IS NOT NULL THEN 'cap' ELSE 'open' END AS stop_reason FROM c),
e AS (SELECT *, CASE stop_reason WHEN 'phrase' THEN p WHEN 'cap' THEN capseq ELSE mx END AS last_seq FROM d)
SELECT e.conv_id, e.app,
  CAST((SELECT count(*) FROM m WHERE m.conv_id = e.conv_id AND m.seq <= e.last_seq) AS INTEGER) AS kept,
  CAST(last_seq AS INTEGER) AS last_seq, CAST(total AS INTEGER) AS total, stop_reason FROM e
"""

RENDER_TRANSCRIPTS_SQL = f"""
WITH c AS ({CUT_CONVERSATIONS_SQL}),
roles AS (SELECT * FROM (VALUES {_ROLES}) t(app, source, role))
SELECT m.conv_id, m.seq, roles.role, m.source || ' : ' || coalesce(m.content, '') AS line
FROM (SELECT DISTINCT * FROM agent_messages) m JOIN c ON c.conv_id = m.conv_id AND m.seq <= c.last_seq
JOIN roles ON roles.app = m.app AND roles.source = m.source
"""

AGENT_SESSION_LOGS_SQL = f"""
WITH c AS ({CUT_CONVERSATIONS_SQL}), l AS ({RENDER_TRANSCRIPTS_SQL}),
g AS (SELECT conv_id, string_agg(line, chr(10) ORDER BY seq) AS body, count(*) AS n FROM l GROUP BY conv_id)
SELECT c.conv_id, c.app,
  CASE WHEN g.body IS NULL THEN 'Stop Reason : ' || c.stop_reason
       ELSE g.body || chr(10) || 'Stop Reason : ' || c.stop_reason END AS transcript,
  CAST(coalesce(g.n, 0) AS INTEGER) AS n_lines
FROM c LEFT JOIN g ON g.conv_id = c.conv_id
"""

STOP_REASON_SUMMARY_SQL = f"""
WITH c AS ({CUT_CONVERSATIONS_SQL})
SELECT app, stop_reason, count(*) AS conversations, sum(kept) AS kept_messages,
       count(*) / sum(count(*)) OVER (PARTITION BY app) AS share
FROM c GROUP BY app, stop_reason
"""
