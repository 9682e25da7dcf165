"""Keyed tables with all-or-nothing batch appends, and parallel reads from a database."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.sources.storage import is_complete


@dataclass
class AppendReport:
    """Outcome of a series of appends: batch numbers appended and failed."""

    appended: list[int] = field(default_factory=list)
    failed: list[int] = field(default_factory=list)


def repeated_keys(batch: DataFrame, table: DataFrame | None, key: str) -> DataFrame:
    """Keys that repeat inside the batch or already exist in the table."""
    inside = batch.groupBy(key).count().filter(F.col("count") > 1).select(key)
    if table is None:
        return inside
    stored = batch.select(key).join(table.select(key), key, "left_semi")
    return inside.unionByName(stored).distinct()


def append_batches(spark: SparkSession, batches: list[DataFrame], path: str, key: str,
                   failures_path: str) -> AppendReport:
    """Append batches in order to the Parquet table at ``path``, creating it when absent.

    A batch whose key repeats inside itself or matches a stored row fails
    whole and adds nothing; its repeated keys are written to
    ``failures_path`` (partitioned by batch number) instead of being
    collected.  Only the batch numbers come back to the driver.
    """
    report = AppendReport()
    for number, batch in enumerate(batches, start=1):
        table = spark.read.parquet(path) if is_complete(spark, path) else None
        bad = repeated_keys(batch, table, key).withColumn("batch", F.lit(number))
        bad = bad.cache()
        if not bad.isEmpty():
            bad.write.mode("overwrite").parquet(f"{failures_path}/batch={number}")
            report.failed.append(number)
        else:
            batch.write.mode("append" if table is not None else "overwrite").parquet(path)
            report.appended.append(number)
        bad.unpersist()
    return report


# Settings a MySQL connection needs; a missing one is named in the error.
MYSQL_SETTINGS = ["host", "user", "password", "database"]
MYSQL_PORT = 3306


def jdbc_url(kind: str, settings: dict) -> str:
    """Connection URL for a database kind from its settings, naming the first missing one."""
    if kind == "mysql":
        missing = [k for k in MYSQL_SETTINGS if not settings.get(k)]
        if missing:
            raise ValueError(f"missing MySQL connection setting: {missing[0]}")
        return f"jdbc:mysql://{settings['host']}:{settings.get('port') or MYSQL_PORT}/{settings['database']}"
    if kind == "sqlite":
        if not settings.get("path"):
            raise ValueError("missing SQLite connection setting: path")
        return f"jdbc:sqlite:file:{settings['path']}?mode=ro"
    if kind == "jdbc":
        if not settings.get("url"):
            raise ValueError("missing connection setting: url")
        return settings["url"]
    raise ValueError(f"unknown database kind {kind!r}")


def read_database(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                  num_partitions: int = 8, bounds: tuple | None = None,
                  properties: dict | None = None) -> DataFrame:
    """Read a table through JDBC, in ``num_partitions`` parallel ranges of a numeric column.

    Without ``bounds`` the least and greatest values are read first (one
    small query).  Spark's range partitioning covers every row exactly once,
    including rows outside the bounds and rows whose column is null.  The
    read only issues SELECT statements.
    """
    if not table:
        raise ValueError("missing connection setting: table")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is None:
        return reader.load()
    if bounds is None:
        row = (reader.option("dbtable", f"(SELECT MIN({partition_column}) AS lo, "
                                        f"MAX({partition_column}) AS hi FROM {table}) b").load().first())
        bounds = (row[0], row[1])
    if bounds[0] is None:
        return reader.load()
    return (reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions)).load())
