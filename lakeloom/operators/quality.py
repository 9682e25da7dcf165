"""Profiles of raw tables before they are loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def missing_key(df: DataFrame, key: str):
    """A null key, or a text key that is empty after removing surrounding white space."""
    col = F.col(key)
    if isinstance(df.schema[key].dataType, T.StringType):
        return col.isNull() | (F.regexp_replace(col, r"(?U)^\s+|\s+$", "") == "")
    return col.isNull()


def profile_table(name: str, df: DataFrame, key: str) -> DataFrame:
    """One row: rows, rows minus distinct rows, and rows with a missing key.

    Rows are grouped on all columns (null equal to null), so each group is a
    distinct row; partial aggregation collapses repeats before the shuffle.
    """
    groups = (df.withColumn("_missing", missing_key(df, key))
              .groupBy(*df.columns, "_missing").agg(F.count(F.lit(1)).alias("_n")))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col("_missing"), F.col("_n"))), F.lit(0)).cast("long")
        .alias("missing_key"),
    ).select(F.lit(name).alias("table_name"), "rows", "repeated_rows", "missing_key")


def profile_tables(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Profiles of several tables, one row each."""
    parts = [profile_table(name, df, keys[name]) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
