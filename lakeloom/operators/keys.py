"""Dense, ordered surrogate keys without a single-partition window.

A global ``ROW_NUMBER() OVER (ORDER BY key)`` moves every row into one task.
Instead Spark deals the keys into ordered ranges, each range is numbered by its
own window, and its offset is the number of keys in the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.operators.iterate import checkpointed


def assign_surrogate_keys(keys: DataFrame, key: str, start_after: int = 0,
                          sk: str = "sk", buckets: int | None = None) -> DataFrame:
    """Number the distinct non-null values of ``key`` densely in ascending order.

    The smallest key gets ``start_after + 1``.  Keys may be of any type that
    can be sorted.  Other columns of ``keys`` are carried along; ``keys`` must
    hold each key once.  The number of ranges follows the session's shuffle
    partitions unless ``buckets`` is given.
    """
    dealt = keys.repartitionByRange(*([buckets] if buckets else []), key)
    # Stored, because the ranges are sampled anew whenever the plan runs again.
    ranged = checkpointed(dealt.withColumn("_range", F.spark_partition_id()))
    # One row per range: this window and the broadcast see a bounded table.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(key))
    return (ranged.withColumn("_rn", local).join(F.broadcast(offsets), "_range")
            .withColumn(sk, (F.lit(start_after) + F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_range", "_offset", "_rn"))


def max_key(dim: DataFrame, sk: str) -> int:
    """Largest surrogate key in a dimension, 0 when it is empty (one scalar)."""
    value = dim.agg(F.max(sk)).first()[0]
    return int(value) if value is not None else 0
