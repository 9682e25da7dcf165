"""Streaming versions of the sessionization, daily sales, traffic, chat-stop and triage jobs.

All of them follow one restart-safe pattern on Structured Streaming:

* each micro-batch's input rows are written to a store under
  ``batch_id=<id>`` with overwrite, so a batch replayed after a failure
  replaces its own rows instead of adding them twice;
* outputs are recomputed from the store, only for the keys the batch
  touched (cookies, conversations, days), and written as that batch's
  version of those keys; readers take the latest version per key, so the
  sink holds each result once and no job overwrites a path it reads;
* the query's checkpoint (under the caller's state folder, which must be
  shared storage on a cluster) records which batches are done.

Sessions are the exception: hits never split a session, so each batch's own
sessions are merged with the stored ones, and older hits are not read again.
A late hit can merge sessions and renumber a cookie's later ones; these are
written anew, and readers take each session from the last batch that wrote it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.operators import conversations, payloads, sessions, warehouse
from lakeloom.sources.storage import path_exists, written

def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>`` (a replay overwrites them)."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def rewrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace only the partitions of ``column`` present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch_id")


def run_to_end(stream: DataFrame, process, checkpoint: str) -> None:
    """Process everything available now through ``process(batch_df, batch_id)``, then stop."""
    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def latest_versions(path: str, spark: SparkSession, key: str) -> DataFrame:
    """Rows of each ``key`` from the latest batch that wrote it (an upsert read as a view).

    Each batch writes the complete current rows of the keys it touched under
    its own ``batch_id``; the newest batch per key wins.  The per-key maximum
    is an aggregate (partial before the shuffle), so a hot key costs one
    small row per task.
    """
    rows = spark.read.parquet(path)
    latest = rows.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    cols = [c for c in rows.columns if c != "batch_id"]
    return rows.join(latest, [key, "batch_id"], "left_semi").select(*cols)


def _touched(batch: DataFrame, key: str) -> DataFrame:
    return batch.select(key).distinct()


def _current_sessions(versions: DataFrame) -> DataFrame:
    """Sessions that no later batch replaced: a batch replaces a cookie's sessions from ``_since`` on."""
    later = (Window.partitionBy("cookie_id").orderBy(F.col("batch_id").desc())
             .rangeBetween(Window.unboundedPreceding, -1))
    return (versions.withColumn("_replaced", F.min("_since").over(later))
            .filter(F.col("_replaced").isNull() | (F.col("session_start_utc") < F.col("_replaced"))).drop("_replaced"))


def stream_sessions(clicks: DataFrame, state_dir: str, run_time, late_after: dt.timedelta | None = None,
                    gap_seconds: int = sessions.DEFAULT_GAP_SECONDS) -> DataFrame:
    """Keep ``user_sessions`` equal to the sessionization of all hits received so far.

    Each micro-batch sessionizes its own hits and merges these sessions with
    the stored ones of the same cookies.  Stored hits are not read again:
    ``session_pages`` holds the distinct pages of each session, and only
    those of sessions that grow or merge are read, to count their pages
    anew.  A late hit can renumber a cookie's later sessions, so a batch
    writes the cookie's sessions from the first changed one on.  With
    ``late_after``, hits received more than that after their time go
    unchanged to ``late_hits`` and are not sessionized.
    """
    spark = clicks.sparkSession
    hits_path, pages_path, out_path = f"{state_dir}/hits", f"{state_dir}/session_pages", f"{state_dir}/user_sessions"
    late_us = int(late_after.total_seconds() * 1_000_000) if late_after else None
    session = ["cookie_id", "session_start"]

    def process(batch: DataFrame, batch_id: int) -> None:
        if late_us is not None:
            lateness = F.unix_micros("received_at") - F.unix_micros("timestamp_utc")
            late = F.coalesce(lateness > late_us, F.lit(False))
            write_batch(batch.filter(late), f"{state_dir}/late_hits", batch_id)
            batch = batch.filter(~late)
        write_batch(batch, hits_path, batch_id)
        hits = spark.read.parquet(f"{hits_path}/batch_id={batch_id}")
        write_batch(sessions.session_pages(hits, gap_seconds).groupBy(*session, "page_url")
                    .agg(F.max("_last").alias("_last")),
                    f"{pages_path}/kind=found", batch_id)
        parts = (spark.read.parquet(f"{pages_path}/kind=found/batch_id={batch_id}").groupBy(*session)
                 .agg(F.max("_last").alias("session_end_utc"), F.count("page_url").alias("_pages"))
                 .withColumns({"_pages_in": F.lit(batch_id).cast("long"), "_new": F.lit(True)}))
        if path_exists(spark, out_path):
            # A batch that is replayed after a failure may have left its own version.
            stored = spark.read.parquet(out_path).filter(F.col("batch_id") < batch_id)
            stored = _current_sessions(stored.join(_touched(parts, "cookie_id"), "cookie_id", "left_semi"))
            parts = parts.unionByName(stored.select(
                "cookie_id", F.col("session_start_utc").alias("session_start"), "session_end_utc",
                F.col("total_pages_viewed").alias("_pages"), "_pages_in", F.lit(False).alias("_new")))
        changed = written(sessions.merge_sessions(parts, gap_seconds), "changed_sessions")
        merged = written(changed.filter(F.size("_parts") > 1).select(*session, F.explode("_parts").alias("_part"))
                         .select(*session, F.col("_part.session_start").alias("_start"), "_part._pages_in"),
                         "merged_sessions")
        held_in = [r[0] for r in merged.select("_pages_in").distinct().collect()]
        pages = (spark.read.parquet(pages_path).filter(F.col("batch_id").isin(held_in))
                 .select("cookie_id", F.col("session_start").alias("_start"),
                         F.col("batch_id").cast("long").alias("_pages_in"), "page_url")
                 .join(merged, ["cookie_id", "_start", "_pages_in"]).select(*session, "page_url").distinct())
        write_batch(pages, f"{pages_path}/kind=merged", batch_id)
        counted = (spark.read.parquet(f"{pages_path}/kind=merged/batch_id={batch_id}")
                   .groupBy(*session).agg(F.count("page_url").alias("_counted")))
        only = F.col("_parts")[0]
        done = changed.join(counted, session, "left").withColumns({
            "total_pages_viewed": F.coalesce("_counted", only["_pages"]),
            "_pages_in": F.when(F.size("_parts") > 1, F.lit(batch_id)).otherwise(only["_pages_in"])})
        write_batch(sessions.session_rows(done, run_time, "_pages_in", "_since"), out_path, batch_id)

    run_to_end(clicks, process, f"{state_dir}/_checkpoint")
    empty = sessions.sessionize(spark.createDataFrame([], clicks.schema), run_time)
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], empty.schema)
    return _current_sessions(spark.read.parquet(out_path)).select(*empty.columns)


def stream_daily_sales(orders: DataFrame, items: DataFrame, test_accounts: DataFrame,
                       state_dir: str, run_time, country: str = "USA") -> DataFrame:
    """Keep ``agg_regional_daily`` current while headers and lines arrive in any relative order.

    Each batch of either stream recomputes the days it can affect: the days
    of its headers, or the days of the stored headers its lines belong to.
    The two streams are consumed one after the other, so their updates
    never race.
    """
    spark = orders.sparkSession
    o_path, i_path, out_path = f"{state_dir}/orders", f"{state_dir}/items", f"{state_dir}/agg_regional_daily"

    def recompute(days: DataFrame) -> None:
        if not (path_exists(spark, o_path) and path_exists(spark, i_path)):
            return
        # Only the stored headers of the touched days, and only their lines, are joined.
        heads = (read_store(spark, o_path)
                 .withColumn("_day", F.coalesce(F.to_date("order_date").cast("string"), F.lit("none")))
                 .join(days, "_day", "left_semi").drop("_day"))
        lines_in = read_store(spark, i_path).join(heads.select("order_id").distinct(), "order_id", "left_semi")
        lines = warehouse.enrich_orders(heads, lines_in, test_accounts, run_time)
        day_key = F.coalesce(F.col("order_date").cast("string"), F.lit("none"))
        daily = warehouse.daily_sales(lines, country).withColumn("_day", day_key)
        rewrite_partitions(daily, out_path, "_day")

    def day_of(df: DataFrame) -> DataFrame:
        # One row per day touched by the batch: bounded by the number of days.
        return F.broadcast(df.select(F.coalesce(F.to_date("order_date").cast("string"),
                                                F.lit("none")).alias("_day")).distinct())

    def process_orders(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, o_path, batch_id)
        recompute(day_of(batch))

    def process_items(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, i_path, batch_id)
        if path_exists(spark, o_path):
            heads = read_store(spark, o_path).join(batch.select("order_id").distinct(), "order_id", "left_semi")
            recompute(day_of(heads))

    run_to_end(orders, process_orders, f"{state_dir}/_checkpoint_orders")
    run_to_end(items, process_items, f"{state_dir}/_checkpoint_items")
    return spark.read.parquet(out_path).drop("_day")


def stream_hourly_traffic(clicks: DataFrame, state_dir: str, lateness: dt.timedelta = dt.timedelta(hours=2)
                          ) -> DataFrame:
    """Append each closed UTC hour's hits, distinct cookies and error hits to ``hourly_traffic``.

    Hits received more than ``lateness`` after their time are dropped.  The
    arrival mark is the latest ``received_at`` seen; an hour is closed once
    its end plus ``lateness`` is at or before the mark, since any later hit
    of it would be dropped.  Each batch aggregates only the hits of hours
    that close between the previous mark and its own (a time-range filter
    that Parquet statistics prune), so every hour is written exactly once,
    and a replayed batch writes the same hours again.  Hours still open when
    the input ends are written last.
    """
    spark = clicks.sparkSession
    lag_us = int(lateness.total_seconds() * 1_000_000)
    hour_us = 3_600_000_000
    store, marks, out = f"{state_dir}/hits", f"{state_dir}/marks", f"{state_dir}/hourly_traffic"

    def previous_mark(batch_id) -> int | None:
        if not path_exists(spark, marks):
            return None
        done = spark.read.parquet(marks).filter(F.col("batch_id").cast("string") != str(batch_id))
        return done.agg(F.max("mark")).first()[0]

    def write_hours(lo_end: int | None, hi_end: int | None, batch_id) -> None:
        ts = F.unix_micros("timestamp_utc")
        hits = read_store(spark, store)
        if lo_end is not None:
            hits = hits.filter(ts >= F.lit(lo_end - hour_us))
        if hi_end is not None:
            hits = hits.filter(ts < F.lit(hi_end))
        agg = (hits.groupBy(F.window("timestamp_utc", "1 hour").alias("w"))
               .agg(F.count(F.lit(1)).alias("hits"),
                    F.countDistinct(F.when(F.col("cookie_id") != "", F.col("cookie_id"))).alias("distinct_cookies"),
                    F.count(F.when(F.col("http_status") >= 400, 1)).alias("error_hits"))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "hits", "distinct_cookies", "error_hits"))
        end = F.unix_micros("window_end")
        if lo_end is not None:
            agg = agg.filter(end > F.lit(lo_end))
        if hi_end is not None:
            agg = agg.filter(end <= F.lit(hi_end))
        write_batch(agg, out, batch_id)

    def process(batch: DataFrame, batch_id: int) -> None:
        kept = batch.filter(F.col("timestamp_utc").isNotNull()
                            & ((F.unix_micros("received_at") - F.unix_micros("timestamp_utc")) <= lag_us))
        write_batch(kept, store, batch_id)
        prev = previous_mark(batch_id)
        newest = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        seen = [x for x in (prev, newest) if x is not None]
        mark = max(seen) if seen else None
        spark.createDataFrame([(mark,)], "mark long").write.mode("overwrite").parquet(
            f"{marks}/batch_id={batch_id}")
        if mark is not None:
            write_hours(None if prev is None else prev - lag_us, mark - lag_us, batch_id)

    run_to_end(clicks, process, f"{state_dir}/_checkpoint")
    if path_exists(spark, store):
        last = previous_mark("final")
        write_hours(None if last is None else last - lag_us, None, "final")
    return spark.read.parquet(out).drop("batch_id")


def stream_conversation_stops(messages: DataFrame, state_dir: str) -> DataFrame:
    """Keep one stop row per conversation current as messages arrive.

    Each micro-batch recomputes the conversations it touched from their
    stored messages and writes them as that batch's version.
    """
    spark = messages.sparkSession
    store, out = f"{state_dir}/messages", f"{state_dir}/conversation_stops"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, store, batch_id)
        msgs = read_store(spark, store).join(_touched(batch, "conv_id"), "conv_id", "left_semi")
        write_batch(conversations.cut(msgs)[1], out, batch_id)

    run_to_end(messages, process, f"{state_dir}/_checkpoint")
    return latest_versions(out, spark, "conv_id")


def stream_tool_triage(replies: DataFrame, state_dir: str) -> DataFrame:
    """Classify each arriving reply once; a replayed batch overwrites its own output."""
    spark = replies.sparkSession
    out = f"{state_dir}/triaged"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(payloads.triage(batch), out, batch_id)

    run_to_end(replies, process, f"{state_dir}/_checkpoint")
    return spark.read.parquet(out).drop("batch_id")
