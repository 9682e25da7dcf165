"""Chat logs of the assistant applications: stop rules, transcripts, summaries.

A log stops at the first message containing the application's stop phrase
(case-sensitive) or at its message cap, whichever comes first.  Nothing
here holds a whole conversation in one task: totals and the first phrase
position are aggregates, and the capped prefix comes from
``row_number() <= cap``, which Spark plans as a partial per-group limit
before the shuffle, so even a huge log moves at most ``cap`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Stop phrase and message cap of each application.
STOP_RULES = {
    "db_analyzer": ("TERMINATE", 15),
    "code_assistant": ("STOP", 15),
    "news_digest": ("TERMINATE", 3),
}

# Display role of each speaker, per application; other speakers are not shown.
DISPLAY_ROLES = {
    "db_analyzer": {"user": "User", "planner": "Planner", "sql_writer": "SQL Writer",
                    "sql_checker": "SQL Checker"},
    "code_assistant": {"user": "user", "solver": "assistant", "code_runner": "assistant"},
    "news_digest": {"user": "user", "digest_writer": "assistant", "analyst": "assistant"},
}


def rules_table(spark: SparkSession, rules: dict[str, tuple[str, int]] = STOP_RULES) -> DataFrame:
    return spark.createDataFrame([(a, p, c) for a, (p, c) in rules.items()],
                                 "app string, phrase string, cap int")


def roles_table(spark: SparkSession, roles: dict[str, dict[str, str]] = DISPLAY_ROLES) -> DataFrame:
    return spark.createDataFrame([(a, s, r) for a, m in roles.items() for s, r in m.items()],
                                 "app string, source string, role string")


def cut(messages: DataFrame, rules: dict[str, tuple[str, int]] = STOP_RULES) -> tuple[DataFrame, DataFrame]:
    """Return (kept messages, one row per conversation with its stop reason).

    Exact repeated rows count once.  Conversations of an application without
    a rule are kept whole with reason 'open'.
    """
    spark = messages.sparkSession
    max_cap = max(c for _, c in rules.values())
    msgs = messages.distinct().join(F.broadcast(rules_table(spark, rules)), "app", "left")
    first_phrase = (msgs.filter(F.col("content").contains(F.col("phrase")))
                    .groupBy("conv_id").agg(F.min("seq").alias("_p")))
    totals = msgs.groupBy("conv_id", "app").agg(F.count(F.lit(1)).cast("int").alias("total"),
                                                F.max("seq").alias("_max_seq"))
    rn = F.row_number().over(Window.partitionBy("conv_id").orderBy("seq"))
    head = (msgs.withColumn("_rn", rn).filter(F.col("_rn") <= max_cap)
            .filter(F.col("cap").isNull() | (F.col("_rn") <= F.col("cap"))))
    cap_at = (head.filter(F.col("_rn") == F.col("cap"))
              .select("conv_id", F.col("seq").alias("_cap_seq")))
    conv = (totals.join(first_phrase, "conv_id", "left").join(cap_at, "conv_id", "left"))
    phrase_wins = F.col("_p").isNotNull() & (F.col("_cap_seq").isNull() | (F.col("_p") <= F.col("_cap_seq")))
    conv = conv.withColumn(
        "stop_reason", F.when(phrase_wins, F.lit("phrase"))
        .when(F.col("_cap_seq").isNotNull(), F.lit("cap")).otherwise(F.lit("open")))
    conv = conv.withColumn("_end", F.when(F.col("stop_reason") == "phrase", F.col("_p"))
                           .when(F.col("stop_reason") == "cap", F.col("_cap_seq"))
                           .otherwise(F.col("_max_seq")))
    # Kept messages are bounded by the cap, except for logs of apps without a rule.
    kept = (msgs.join(conv.select("conv_id", "_end", "stop_reason"), "conv_id")
            .filter(F.col("seq") <= F.col("_end")))
    n_kept = kept.groupBy("conv_id").agg(F.count(F.lit(1)).cast("int").alias("kept"))
    summary = conv.join(n_kept, "conv_id").select(
        "conv_id", "app", "kept", F.col("_end").cast("int").alias("last_seq"), "total", "stop_reason")
    return kept.select("conv_id", "seq", "source", "content", "sent_at", "app"), summary


def render(kept: DataFrame, roles: dict[str, dict[str, str]] = DISPLAY_ROLES) -> DataFrame:
    """(conv_id, seq, role, line): 'speaker : content' lines of known speakers."""
    table = F.broadcast(roles_table(kept.sparkSession, roles))
    return kept.join(table, ["app", "source"]).select(
        "conv_id", "seq", "role",
        F.concat(F.col("source"), F.lit(" : "), F.coalesce(F.col("content"), F.lit(""))).alias("line"))


def session_logs(lines: DataFrame, summary: DataFrame) -> DataFrame:
    """One transcript per conversation: its lines in order, then the stop reason line.

    The lines of a conversation are the kept messages, at most its cap, so
    each transcript is assembled from a bounded list.
    """
    per = lines.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "line"))).alias("_l"))
    j = summary.join(per, "conv_id", "left")
    body = F.transform(F.coalesce(F.col("_l"), F.array().cast("array<struct<seq:int,line:string>>")),
                       lambda x: x["line"])
    stop_line = F.concat(F.lit("Stop Reason : "), F.col("stop_reason"))
    return j.select("conv_id", "app",
                    F.array_join(F.concat(body, F.array(stop_line)), "\n").alias("transcript"),
                    F.size(body).cast("int").alias("n_lines"))


def stop_summary(summary: DataFrame) -> DataFrame:
    """Conversations and kept messages per (app, stop_reason), with the share of the app."""
    g = summary.groupBy("app", "stop_reason").agg(
        F.count(F.lit(1)).alias("conversations"), F.sum("kept").cast("long").alias("kept_messages"))
    # One row per (app, reason): a small table.
    share = F.col("conversations") / F.sum("conversations").over(Window.partitionBy("app"))
    return g.select("app", "stop_reason", "conversations", "kept_messages", share.alias("share"))


_SPACE = r"[\s&&[^\n]]*+"
# A fenced block: a line of three backticks and at most one word, lines that don't start with three
# backticks, and the first line that does.  Every repetition is possessive, so the search never goes
# back and takes time in proportion to the text.
CODE_BLOCK = (rf"(?mdU)^{_SPACE}```{_SPACE}([^\s`]*+){_SPACE}\n"
              rf"((?:(?!{_SPACE}```)[^\n]*+\n)*+){_SPACE}```[^\n]*+")


def code_blocks(messages: DataFrame) -> DataFrame:
    """(conv_id, seq, block, app, source, language, code): the fenced blocks of all messages.

    Blocks are numbered from 1 within their message.  What follows the backticks of a closing
    line is ignored, and a block that never closes gives no row.  ``language`` is the word after
    the opening backticks in lower case, null without one; ``code`` holds the lines in between
    unchanged.  Exact repeated messages count once; null content holds no code.
    """
    coded = messages.filter(F.col("content").contains("```")).distinct()
    found = coded.select("conv_id", "seq", "app", "source", F.posexplode_outer(
        F.regexp_extract_all("content", F.lit(CODE_BLOCK), F.lit(0))).alias("_at", "_text")).filter(F.col("_at").isNotNull())
    lines = F.regexp_extract("_text", CODE_BLOCK, 2)
    return found.select(
        "conv_id", "seq", (F.col("_at") + 1).cast("int").alias("block"), "app", "source",
        F.nullif(F.lower(F.regexp_extract("_text", CODE_BLOCK, 1)), F.lit("")).alias("language"),
        F.substr(lines, F.lit(1), F.greatest(F.length(lines) - 1, F.lit(0))).alias("code"))


def mark_last_block(blocks: DataFrame) -> DataFrame:
    """Add ``is_last``: whether no later block of the conversation exists.

    The last place of each conversation is an aggregate joined back, so a long conversation is never one task's window.
    """
    last = blocks.groupBy("conv_id").agg(F.max(F.struct("seq", "block")).alias("_last"))
    return (blocks.join(last, "conv_id").withColumn("is_last", F.struct("seq", "block") == F.col("_last")).drop("_last"))
