"""Dense keys over many ranges and sessions across days, against plain-Python versions."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakeloom.operators import keys, sessions

RUN = dt.datetime(2026, 7, 1)


@pytest.mark.parametrize("buckets", [1, 3, 7, 50])
def test_dense_keys_over_ranges(spark, buckets):
    rng = random.Random(buckets)
    ids = rng.sample(range(-10**12, 10**12), 900) + [2**62, -(2**62), 0]
    df = spark.createDataFrame([(i, f"x{i}") for i in ids], "id long, v string").repartition(5)
    got = {r.id: (r.sk, r.v) for r in keys.assign_surrogate_keys(df, "id", start_after=41, sk="sk",
                                                              buckets=buckets).collect()}
    want = {i: (42 + n, f"x{i}") for n, i in enumerate(sorted(ids))}
    assert got == want


def test_dense_keys_empty_input(spark):
    df = spark.createDataFrame([], "id long")
    assert keys.assign_surrogate_keys(df, "id", buckets=4).count() == 0


def _brute_sessions(rows, gap):
    by = {}
    for c, t, p in rows:
        if c and t is not None:
            by.setdefault(c, []).append((t, p))
    out = set()
    for c, hits in by.items():
        hits.sort()
        n, start, end, pages, prev = 0, None, None, set(), None
        for t, p in hits:
            if prev is None or (t - prev) > dt.timedelta(seconds=gap):
                if start is not None:
                    out.add((f"{c}-{n}", start, end, len(pages)))
                n, start, pages = n + 1, t, set()
            end, prev = t, t
            pages.add(p)
        out.add((f"{c}-{n}", start, end, len(pages)))
    return out


def test_sessions_across_days_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 1, 22, 0, 0)
    rows = []
    # Made-up clicks for the test: a crawler hitting every 20 minutes for three days
    # (one session across two midnights), cookies with gaps of exactly and just over
    # 30 minutes, equal times, sub-second times across a second boundary, nulls.
    for k in range(3 * 72):
        rows.append(("crawler", base + dt.timedelta(minutes=20 * k), f"/p{k % 7}"))
    t = base
    for k in range(40):
        t += dt.timedelta(minutes=30) if k % 3 else dt.timedelta(minutes=30, microseconds=1)
        rows.append(("edge", t, "/a" if k % 2 else "/A"))
    rows += [("tie", base, "/x"), ("tie", base, "/x"), ("tie", base, "/y")]
    rows += [("sub", dt.datetime(2026, 3, 2, 0, 0, 0, 900000), "/s"),
             ("sub", dt.datetime(2026, 3, 2, 0, 0, 1, 100000), "/s")]
    rows += [(None, base, "/n"), ("", base, "/e"), ("nul", None, "/z")]
    for c in range(30):
        t = base + dt.timedelta(minutes=rng.randint(0, 3000))
        for _ in range(rng.randint(1, 25)):
            t += dt.timedelta(seconds=rng.choice([1, 60, 1799, 1800, 1801, 7200, 90000]))
            rows.append((f"c{c}", t, f"/q{rng.randint(0, 5)}"))
    df = spark.createDataFrame(rows, "cookie_id string, timestamp_utc timestamp, page_url string")
    got = {(r.unique_session_id, r.session_start_utc, r.session_end_utc, r.total_pages_viewed)
           for r in sessions.sessionize(df, RUN).collect()}
    assert got == _brute_sessions(rows, 1800)
    durations = {r.unique_session_id: r.session_duration_sec for r in sessions.sessionize(df, RUN).collect()}
    assert durations["sub-1"] == 1
    assert durations["crawler-1"] == int((rows[3 * 72 - 1][1] - base).total_seconds())
