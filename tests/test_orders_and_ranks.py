"""Rebuild order, checkout steps, companions and importance on hand-made rows."""

import datetime as dt

import numpy as np

from lakeloom.operators import graph, lineage, ranking, sessions, warehouse
from lakeloom.plans.graph_jobs import rank_graph_entities


def test_rebuild_order_of_cycles_loops_and_long_chains(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "b"), ("c", "d"), ("a", "d"), ("d", "d"), ("x", "x"), ("B", "d")]
    edges += [(f"n{k:02}", f"n{k + 1:02}") for k in range(24)]
    got = {r.table_name: (r.wave, r.group_name, r.group_size)
           for r in lineage.rebuild_order(spark.createDataFrame(edges, "src string, dst string")).collect()}
    want = {"a": (1, "a", 1), "b": (2, "b", 2), "c": (2, "b", 2), "d": (3, "d", 1), "x": (1, "x", 1), "B": (1, "B", 1)}
    assert got == want | {f"n{k:02}": (k + 1, f"n{k:02}", 1) for k in range(25)}
    assert lineage.rebuild_order(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_funnel_steps_follow_each_other(spark):
    noon = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)
    hits = [("a", 0, "https://s.test/pay"), ("a", 1, "HTTP://s.test/Cart/?x=/pay"), ("a", 40, "/cart"),   # paid too early
            ("b", 0, "/cart#top"), ("b", 20, "/other"), ("b", 45, "/pay//"), ("b", 45, "/pay//"),         # across two slots
            ("c", 5, "/cart"), ("c", 5, "/pay"),                                                          # at the same time
            ("d", 0, "/cart"), ("d", 31, "/pay"), ("", 0, "/cart"), (None, 0, "/cart"),                   # two sessions
            ("e", 0, "/cartoon"), ("e", 24 * 60, "/pay"), ("f", None, "/cart")]
    rows = [(c, None if m is None else noon + dt.timedelta(minutes=m), u) for c, m, u in hits]
    clicks = spark.createDataFrame(rows, "cookie_id string, timestamp_utc timestamp, page_url string")
    got = {(r.day.day, r.step): (r.page, r.sessions, r.day_sessions) for r in sessions.funnel(clicks, ["/cart", "/pay"]).collect()}
    assert got == {(1, 1): ("/cart", 5, 7), (1, 2): ("/pay", 2, 7), (2, 1): ("/cart", 0, 1), (2, 2): ("/pay", 0, 1)}


def test_companions_of_products(spark):
    lines = [(1, 10), (1, 10), (1, 20), (1, 30), (2, 10), (2, 30), (3, 40), (3, None), (4, 20), (4, 10)]
    got = warehouse.bought_together(spark.createDataFrame(lines, "order_id long, product_id long"), top=1).collect()
    assert sorted(tuple(r) for r in got) == [(10, 1, 20, 2, 3), (20, 1, 10, 2, 2), (30, 1, 10, 2, 2)]


def _solution(links):
    """Scores by solving the equations as a whole."""
    names = sorted({v for link in links for v in link})
    n, at = len(names), {v: k for k, v in enumerate(names)}
    flow = np.zeros((n, n))
    for a, b in set(links):
        flow[at[b], at[a]] = 1
    out = flow.sum(0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))))


def _assert_ranked(got, links):
    want = _solution(links)
    assert {r.entity for r in got} == set(want) and abs(sum(r.score for r in got) - 1) < 1e-6
    assert all(abs(r.score / want[r.entity] - 1) < 0.01 for r in got)
    assert {r.entity: r.links_in for r in got} == {v: sum(b == v for _, b in set(links)) for v in want}


def test_importance_equals_the_solution(spark, odd):
    links = [(f"v{k}", "hub") for k in range(60)] + [("hub", "hub"), ("hub", "end"), ("v1", "v2"), ("v1", "v2"), ("v2", "v1")]
    _assert_ranked(ranking.rank_entities(spark.createDataFrame(links, "subject string, object string")).collect(), links)
    triples = graph.relation_triples(spark.read.parquet(f"{odd}/graph_documents.parquet")).collect()
    _assert_ranked(rank_graph_entities(spark, odd).collect(), [(r.subject, r.object) for r in triples])
