"""Approximate daily distinct counts, quantiles and heavy hitters.

Spark's own sketches keep a state of fixed size per group and merge partial
states before the shuffle, so a day holding a third of all rows still costs
one small state per task.  Every group is treated alike, in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Logarithm of the sketch's size: a standard error of about 0.3%, and none for small groups.
DISTINCT_LG_K = 16
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_per_group(df: DataFrame, group: str, value, counts: dict, out: str) -> DataFrame:
    """Per ``group``: the given aggregates and an estimate of distinct ``value``."""
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(DISTINCT_LG_K)))
    return df.groupBy(group).agg(*[c.alias(n) for n, c in counts.items()],
                                 F.coalesce(sketch, F.lit(0)).cast("long").alias(out))


def daily_distinct_cookies(clicks: DataFrame) -> DataFrame:
    """Hits and estimated distinct non-empty cookies per day."""
    cookie = F.when(F.col("cookie_id") != "", F.col("cookie_id"))
    days = clicks.filter(F.col("timestamp_utc").isNotNull()).withColumn(
        "hit_date", F.to_date("timestamp_utc"))
    return distinct_per_group(days, "hit_date", cookie,
                              {"hits": F.count(F.lit(1)).cast("long")}, "approx_cookies")


def daily_distinct_customers(orders: DataFrame) -> DataFrame:
    """Exact distinct orders and estimated distinct customers per order date."""
    days = orders.filter(F.col("order_date").isNotNull()).withColumn(
        "order_date", F.to_date("order_date"))
    return distinct_per_group(days, "order_date", "customer_id",
                              {"orders": F.countDistinct("order_id").cast("long")},
                              "approx_customers")


def daily_duration_quantiles(sessions: DataFrame) -> DataFrame:
    """Sessions and the approximate 50th, 90th and 99th percentile duration per start date."""
    q = F.percentile_approx("session_duration_sec", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (sessions.groupBy(F.to_date("session_start_utc").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
            .select("session_date", "sessions",
                    *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


# Values the heavy-hitter sketch keeps track of; its counts are off by at most rows / TRACKED.
TRACKED = 100_000


def approx_top_values(df: DataFrame, col: str, n: int, out: str, count_name: str) -> DataFrame:
    """(rank, value, count) of the ``n`` most frequent values, ties by value, in one pass."""
    top = (df.filter(F.col(col).isNotNull())
           .agg(F.expr(f"approx_top_k(`{col}`, {int(n)}, {TRACKED})").alias("top")))
    ordered = F.sort_array(F.transform("top", lambda t: F.struct((-t["count"]).alias("less"), t["item"].alias("item"))))
    return top.select(F.posexplode(ordered).alias("pos", "t")).select(
        (F.col("pos") + 1).cast("int").alias("rank"), F.col("t.item").alias(out),
        (-F.col("t.less")).cast("long").alias(count_name))
