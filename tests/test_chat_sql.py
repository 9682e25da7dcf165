"""Chat-log jobs against SQL, and reply triage against a plain JSON parser."""

import json
import math

import pytest
from pyspark.sql import functions as F

from lakeloom.operators import conversations as conv
from lakeloom.operators import payloads
from lakeloom.plans import approx_jobs as aj
from lakeloom.plans import chat_jobs as cj
from lakeloom.plans import warehouse_jobs as wj
from oracle import assert_same, duck

CASES = {
    "cut_conversations": (cj.cut_conversations, cj.CUT_CONVERSATIONS_SQL),
    "render_transcripts": (cj.render_transcripts, cj.RENDER_TRANSCRIPTS_SQL),
    "agent_session_logs": (cj.agent_session_logs, cj.AGENT_SESSION_LOGS_SQL),
    "stop_reason_summary": (cj.stop_reason_summary, cj.STOP_REASON_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    job, sql = CASES[name]
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def _python_triage(text):
    def parse(s):
        try:
            return True, json.loads(s, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            return False, None
    if text is None:
        return ("fallback", None, None, None, None)
    s = text.strip()
    ok, v = parse(s)
    if not ok and "{" in s and s.rfind("}") > s.find("{"):
        ok, v = parse(s[s.find("{"): s.rfind("}") + 1])
    if ok and isinstance(v, dict) and "tool" in v:
        t = v["tool"]
        tool = t if isinstance(t, str) else json.dumps(t, separators=(",", ":"))
        args = v.get("args")
        args = args if isinstance(args, dict) else {}
        def val(k):
            x = args.get(k)
            return x if isinstance(x, str) else None
        kind = "call" if isinstance(t, str) and t in payloads.REGISTERED_TOOLS else "unknown_tool"
        return (kind, tool, val("text"), val("model"), None)
    return ("fallback", None, None, None, text)


def test_tools_that_are_no_strings_keep_their_text(spark):
    # Made-up replies for the test.
    tools = ["2.0", "1e3", '{"b": 1.50, "a": [1, "2 3"]}', "null", "true", '"-7"', "-7"]
    replies = spark.createDataFrame([(n, f'Use {{"x": "tool 5", "tool": 1, "tool": {t}, "args": {{"text": 5}}}} now')
                                     for n, t in enumerate(tools)], "reply_id long, reply_text string")
    found = payloads.triage(replies).orderBy("reply_id").collect()
    assert [r.tool for r in found] == ["2.0", "1e3", '{"b":1.50,"a":[1,"2 3"]}', "null", "true", "-7", "-7"]
    assert {(r.kind, r.arg_text) for r in found} == {("unknown_tool", None)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_triage_matches_a_json_parser(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{path}/model_replies.parquet").collect()
    want = {r.reply_id: _python_triage(r.reply_text) for r in rows}
    got = {r.reply_id: (r.kind, r.tool, r.arg_text, r.arg_model, r.fallback_text)
           for r in cj.triage_payloads(spark, path).collect()}
    assert got == want


def test_triage_edge_cases(spark):
    # Made-up agent replies for the test.
    texts = ['{"tool": "build_from_text", "args": {"text": "t", "model": "m"}}',
             'Sure! {"tool": "build_from_text", "args": {"text": "x"}} done',
             '{"tool": "Build_From_Text"}', '{"tool": "a"} {"tool": "b"}', "{'tool': 'x'}",
             '{"tool": "x", "tool": "build_from_text"}', '["tool"]', "plain", None, "  ",
             '{"args": {}}', '{"tool": null}']
    df = spark.createDataFrame(list(enumerate(texts)), "reply_id long, reply_text string")
    got = {r.reply_id: (r.kind, r.tool, r.arg_text) for r in payloads.triage(df).collect()}
    assert got == {0: ("call", "build_from_text", "t"), 1: ("call", "build_from_text", "x"),
                   2: ("unknown_tool", "Build_From_Text", None), 3: ("fallback", None, None),
                   4: ("fallback", None, None), 5: ("call", "build_from_text", None),
                   6: ("fallback", None, None), 7: ("fallback", None, None),
                   8: ("fallback", None, None), 9: ("fallback", None, None),
                   10: ("fallback", None, None), 11: ("unknown_tool", "null", None)}


def test_cut_rules_on_hand_made_logs(spark):
    # Made-up chat messages for the test.
    rows = [(1, 1, "user", "hi TERMINATE", "news_digest"), (1, 2, "analyst", "x", "news_digest"),
            (2, 1, "user", "a", "news_digest"), (2, 2, "analyst", "b", "news_digest"),
            (2, 3, "analyst", "TERMINATE", "news_digest"), (2, 4, "user", "z", "news_digest"),
            (3, 1, "user", "a", "code_assistant"), (3, 2, "solver", "stop", "code_assistant"),
            (4, 1, "user", None, "db_analyzer"), (4, 1, "user", None, "db_analyzer"),
            (4, 5, "system_probe", "x", "db_analyzer")]
    df = spark.createDataFrame(rows, "conv_id long, seq int, source string, content string, app string") \
        .withColumn("sent_at", F.current_timestamp())
    kept, summary = conv.cut(df)
    got = {r.conv_id: (r.kept, r.last_seq, r.total, r.stop_reason) for r in summary.collect()}
    assert got == {1: (1, 1, 2, "phrase"), 2: (3, 3, 4, "phrase"), 3: (2, 2, 2, "open"),
                   4: (2, 5, 2, "open")}
    logs = {r.conv_id: (r.transcript, r.n_lines) for r in conv.session_logs(conv.render(kept), summary).collect()}
    assert logs[4] == ("user : \nStop Reason : open", 1)


def _exact(path, sql):
    return {r[0]: r[1:] for r in duck(path).sql(sql).fetchall()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_within_bounds(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = _exact(path, """SELECT CAST(timestamp_utc AS DATE), count(*),
        count(DISTINCT CASE WHEN cookie_id <> '' THEN cookie_id END) FROM stg_web_clickstream
        WHERE timestamp_utc IS NOT NULL GROUP BY 1""")
    got = {r.hit_date: (r.hits, r.approx_cookies) for r in aj.approx_daily_distinct_cookies(spark, path).collect()}
    assert set(got) == set(exact)
    for d, (hits, approx) in got.items():
        assert hits == exact[d][0] and abs(approx - exact[d][1]) <= 0.05 * exact[d][1]
    exact = _exact(path, """SELECT CAST(order_date AS DATE), count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM stg_orders WHERE order_date IS NOT NULL GROUP BY 1""")
    got = {r.order_date: (r.orders, r.approx_customers) for r in aj.approx_daily_distinct_customers(spark, path).collect()}
    assert set(got) == set(exact)
    for d, (orders, approx) in got.items():
        assert orders == exact[d][0] and abs(approx - exact[d][1]) <= 0.05 * exact[d][1]
    durations = {}
    for r in wj.sessionize_clicks(spark, path).collect():
        durations.setdefault(r.session_start_utc.date(), []).append(r.session_duration_sec)
    for r in aj.approx_session_duration_quantiles(spark, path).collect():
        ds = sorted(durations[r.session_date])
        n = len(ds)
        assert r.sessions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(ds) if x == v]
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            assert any(abs(k - target) <= slack for k in ranks)
