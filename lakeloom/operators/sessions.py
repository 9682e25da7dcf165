"""Sessionization of a clickstream that stays parallel when one cookie is huge.

Hits of one cookie within one slot as long as the session gap always share a
session.  So hits are first reduced to slots, which partial aggregation does
before the shuffle, and only slots are put in order: at a gap of 30 minutes at
most 48 rows per cookie and day, however many hits a crawler makes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_SECONDS = 30 * 60


def _number_within(df: DataFrame, key: str, order: str, chunk: str, out: str) -> DataFrame:
    """Number rows 1.. per ``key`` in ``order``, windows only per (key, chunk)."""
    local = F.row_number().over(Window.partitionBy(key, chunk).orderBy(order))
    sizes = df.groupBy(key, chunk).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, chunk, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (df.withColumn("_local", local)
            .join(offsets, [key, chunk])
            .withColumn(out, F.col("_off") + F.col("_local"))
            .drop("_local", "_off"))


def session_pages(clicks: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """(cookie_id, session_start, page_url, _first, _last): each page of each slot of each session.

    Hits with a null or empty cookie or a null time are ignored.  A hit more
    than ``gap_seconds`` after the cookie's previous hit opens a session; a
    gap of exactly ``gap_seconds`` continues it and equal times stay together.
    """
    gap = gap_seconds * 1_000_000
    # Never null, so that the join below adds no filter to one of its sides and both share one shuffle.
    slot = F.coalesce(F.floor(F.unix_micros("timestamp_utc") / gap), F.lit(0))
    pages = (clicks.filter((F.col("cookie_id") != "") & F.col("timestamp_utc").isNotNull())
             .groupBy("cookie_id", slot.alias("_slot"), "page_url")
             .agg(F.min("timestamp_utc").alias("_first"), F.max("timestamp_utc").alias("_last")))
    in_time = Window.partitionBy("cookie_id").orderBy("_slot")
    slots = pages.groupBy("cookie_id", "_slot").agg(F.min("_first").alias("_from"), F.max("_last").alias("_to"))
    before = F.lag("_to").over(in_time)
    opens = before.isNull() | (F.unix_micros("_from") - F.unix_micros(before) > gap)
    starts = (slots.withColumn("_opens", F.when(opens, F.col("_from")))
              .select("cookie_id", "_slot", F.max("_opens").over(in_time).alias("session_start")))
    return (pages.join(starts, ["cookie_id", "_slot"])
            .select("cookie_id", "session_start", "page_url", "_first", "_last"))


def sessionize(clicks: DataFrame, run_time, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Silver user_sessions: one row per cookie session.

    Sessions are numbered 1.. per cookie in time order; the id is
    ``<cookie>-<number>``.  Pages are distinct URL strings; the duration is
    whole seconds between the start and end truncated to the second.
    Repeated rows and arrival order do not change the result.
    """
    pages = session_pages(clicks, gap_seconds)
    sessions = (pages.groupBy("cookie_id", "session_start")
                .agg(F.max("_last").alias("session_end_utc"),
                     F.countDistinct("page_url").alias("total_pages_viewed"))
                .withColumn("_day", F.to_date("session_start")))
    return session_rows(_number_within(sessions, "cookie_id", "session_start", "_day", "_no"), run_time)


def session_rows(numbered: DataFrame, run_time, *others: str) -> DataFrame:
    """Rows of user_sessions from sessions with their number ``_no``; ``others`` are columns to keep beside them."""
    return numbered.select(
        F.concat(F.col("cookie_id"), F.lit("-"), F.col("_no").cast("string")).alias("unique_session_id"),
        "cookie_id",
        F.col("session_start").alias("session_start_utc"),
        "session_end_utc",
        F.col("total_pages_viewed").cast("long").alias("total_pages_viewed"),
        (F.unix_seconds("session_end_utc") - F.unix_seconds("session_start")).cast("long")
        .alias("session_duration_sec"),
        F.lit(run_time).cast("timestamp").alias("ingestion_dt"), *others)


def merge_sessions(parts: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Sessions of all hits, from sessions that were found in separate sets of these hits.

    ``parts`` has cookie_id, session_start, session_end_utc and ``_new``, whether the part is a new
    one, and any other columns.  More hits never split a session, so parts of a cookie that overlap or lie
    at most ``gap_seconds`` apart are one session.  The result has, for each cookie, the sessions from the first one
    with a new part on; those before it keep their number and content.  ``_no`` is the session's
    number, ``_parts`` the list of its parts and ``_since`` the start of the cookie's first session here.
    """
    earlier = Window.partitionBy("cookie_id").orderBy("session_start").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("cookie_id").orderBy("session_start").rowsBetween(Window.unboundedPreceding, 0)
    before = F.max("session_end_utc").over(earlier)
    opens = before.isNull() | (F.unix_micros("session_start") - F.unix_micros(before) > gap_seconds * 1_000_000)
    found = (parts.withColumn("_opens", opens)
             .select("cookie_id", "session_end_utc", "_new", F.struct(*parts.columns).alias("_part"),
                     F.max(F.when(F.col("_opens"), F.col("session_start"))).over(so_far).alias("session_start"),
                     F.count_if("_opens").over(so_far).alias("_no"))
             .groupBy("cookie_id", "session_start")
             .agg(F.max("session_end_utc").alias("session_end_utc"), F.max("_no").alias("_no"),
                  F.collect_list("_part").alias("_parts"), F.bool_or("_new").alias("_new")))
    since = F.min(F.when(F.col("_new"), F.col("session_start"))).over(Window.partitionBy("cookie_id"))
    return found.withColumn("_since", since).filter(F.col("session_start") >= F.col("_since")).drop("_new")


def page_moves(clicks: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """(from_page, to_page, moves): how often visitors went from one page to the next within a session.

    Sessions are those of :func:`sessionize`.  A session enters its first page from null and leaves
    its last page to null, so every page is entered as often as it is left.  Hits of equal time follow one another by
    page; hits equal in cookie, time and page count once.

    Neighbours are paired within slots as long as the gap, which never cross a session; then
    one row per slot, with its first and last hit, pairs the slots of a cookie.  So no window holds more than a
    slot's hits or a cookie's slots.
    """
    gap = gap_seconds * 1_000_000
    hits = (clicks.filter((F.col("cookie_id") != "") & F.col("timestamp_utc").isNotNull())
            .select("cookie_id", F.floor(F.unix_micros("timestamp_utc") / gap).alias("_slot"),
                    F.col("timestamp_utc").alias("_time"), "page_url").distinct())
    # Both steps need a slot's hits together; dealing them out once serves the two.
    hits = hits.repartition("cookie_id", "_slot")
    follows = F.lead("page_url").over(Window.partitionBy("cookie_id", "_slot").orderBy("_time", "page_url"))
    inside = (hits.select(F.col("page_url").alias("from_page"), follows.alias("to_page"))
              .filter(F.col("to_page").isNotNull()))
    hit = F.struct("_time", "page_url")
    slots = hits.groupBy("cookie_id", "_slot").agg(F.min(hit).alias("_first"), F.max(hit).alias("_last"))
    in_time = Window.partitionBy("cookie_id").orderBy("_slot")
    slots = slots.select("_first", "_last", F.lag("_last").over(in_time).alias("_before"), F.lead("_first").over(in_time).alias("_after"))

    def joined(earlier: Column, later: Column) -> Column:
        return F.coalesce(F.unix_micros(later["_time"]) - F.unix_micros(earlier["_time"]) <= gap, F.lit(False))

    came, went = joined(F.col("_before"), F.col("_first")), joined(F.col("_last"), F.col("_after"))
    # Into each slot, from the slot before or from outside; out of it only when the session ends there.
    into = F.struct(F.when(came, F.col("_before")["page_url"]).alias("from_page"), F.col("_first")["page_url"].alias("to_page"))
    out = F.when(~went, F.struct(F.col("_last")["page_url"].alias("from_page"), F.lit(None).cast("string").alias("to_page")))
    across = slots.select(F.explode(F.filter(F.array(into, out), lambda m: m.isNotNull())).alias("m")).select("m.*")
    return inside.unionByName(across).groupBy("from_page", "to_page").agg(F.count("*").alias("moves"))


def page_path(url: Column) -> Column:
    """Path of a page in lower case, without scheme, host, query string, fragment and trailing slashes."""
    path = F.regexp_replace(F.regexp_replace(url, r"^([A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*", ""), r"(?s)[?#].*", "")
    return F.lower(F.rtrim(path, F.lit("/")))


def funnel(clicks: DataFrame, pages: list[str], gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """(day, step, page, sessions, day_sessions): how many sessions get through ``pages`` in this order.

    Sessions are those of :func:`sessionize` and count on the UTC day they start.  A session
    reaches a step with its first hit on that page that is not earlier than the hit with which it
    reached the step before.  Every day with sessions has a row for every step.

    Only hits on the funnel's pages are joined to the sessions, once per step and by the
    session, so one long session is never put in order as a whole.
    """
    slot = F.floor(F.unix_micros("_first") / (gap_seconds * 1_000_000))
    session = ["cookie_id", "session_start"]
    slots = session_pages(clicks, gap_seconds).select(*session, slot.alias("_slot")).distinct()
    hits = (clicks.withColumns({"_page": page_path(F.col("page_url")), "_first": F.col("timestamp_utc")})
            .filter(F.col("_page").isin(pages) & (F.col("cookie_id") != "") & F.col("_first").isNotNull())
            .select("cookie_id", slot.alias("_slot"), "_page", F.col("_first").alias("_time")).distinct()
            .join(slots, ["cookie_id", "_slot"]))
    reached = slots.select(*session).distinct().withColumn("_at", F.col("session_start"))
    for n, page in enumerate(pages):
        on_page = hits.filter(F.col("_page") == page).select(*session, "_time")
        in_time = F.min(F.when(F.col("_time") >= F.col("_at"), F.col("_time"))).alias("_at")
        before = [f"_step{k}" for k in range(n)]
        reached = (reached.join(on_page, session, "left").groupBy(*session, *before).agg(in_time)
                   .withColumn(f"_step{n}", F.col("_at").isNotNull()))
    days = (reached.groupBy(F.to_date("session_start").alias("day"))
            .agg(F.count("*").alias("day_sessions"), *[F.count_if(f"_step{n}").alias(f"_step{n}") for n in range(len(pages))]))
    steps = F.array(*[F.struct(F.lit(n + 1).alias("step"), F.lit(page).alias("page"), F.col(f"_step{n}").alias("sessions"))
                      for n, page in enumerate(pages)])
    return days.select("day", F.inline(steps), "day_sessions")
