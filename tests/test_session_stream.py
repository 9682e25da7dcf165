"""The session stream equals the sessionization of all hits, whatever order they arrive in."""

import datetime as dt
import random
from collections import Counter

from lakeloom.operators import sessions
from lakeloom.sources.tables import SCHEMAS
from lakeloom.streaming import jobs

NIGHT = dt.datetime(2026, 3, 1, 23, 0, tzinfo=dt.timezone.utc)
RUN_TIME = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
CLICKS = SCHEMAS["stg_web_clickstream"]


def hit(cookie, minute, page):
    at = None if minute is None else NIGHT + dt.timedelta(minutes=minute)
    return cookie, at, page, None, 200, NIGHT


def arrive(spark, folder, hits):
    spark.createDataFrame(hits, CLICKS).coalesce(1).write.mode("append").parquet(f"{folder}/in")


def sessions_so_far(spark, folder):
    stream = spark.readStream.schema(CLICKS).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
    return Counter(map(tuple, jobs.stream_sessions(stream, f"{folder}/state", RUN_TIME).collect()))


def sessions_of_all(spark, hits):
    return Counter(map(tuple, sessions.sessionize(spark.createDataFrame(hits, CLICKS), RUN_TIME).collect()))


def test_late_hits_join_and_renumber_sessions(spark, tmp_path):
    # Made-up visits: later batches fill the gaps between sessions, come before them or repeat them.
    batches = [[hit("a", 0, "/1"), hit("a", 60, "/2"), hit("a", 121, "/1"), hit("b", 5, "/1"), hit("", 1, "/1")],
               [hit("a", 30, "/1"), hit("b", 5, "/1"), hit("c", None, "/1"), hit(None, 3, "/2")],
               [hit("a", 90, "/3"), hit("b", -100, "/9"), hit("b", 400, None)],
               [hit("a", 91, "/3"), hit("a", -31, "/4"), hit("b", 371, "/2")]]
    rng = random.Random(5)
    batches.append([hit(rng.choice("abcd"), rng.randrange(-500, 3000), f"/{rng.randrange(5)}") for _ in range(80)])
    seen = []
    for batch in batches:
        arrive(spark, tmp_path, batch)
        seen += batch
        assert sessions_so_far(spark, tmp_path) == sessions_of_all(spark, seen)


def test_stored_hits_are_not_read_again(spark, tmp_path):
    first, second = [hit("a", 0, "/1"), hit("a", 100, "/2")], [hit("a", 20, "/2"), hit("a", 129, "/2")]
    arrive(spark, tmp_path, first)
    sessions_so_far(spark, tmp_path)
    spark.createDataFrame([], CLICKS).write.mode("overwrite").parquet(f"{tmp_path}/state/hits/batch_id=0")
    arrive(spark, tmp_path, second)
    assert sessions_so_far(spark, tmp_path) == sessions_of_all(spark, first + second)
