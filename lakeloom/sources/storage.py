"""Writing tables and checking what a previous run already wrote."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeloom.session import checkpoint_dir


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder was fully written (Spark leaves ``_SUCCESS`` last)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the written table.

    Overwriting makes a rerun give the same files; reading back cuts the
    lineage, so later steps start from storage, not from the whole plan.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` unless a complete copy is already there (resume after a stop)."""
    spark = df.sparkSession
    if not is_complete(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one column of text as plain text files, one line per row."""
    df.select(column).write.mode("overwrite").text(path)


def write_text_per_key(df: DataFrame, key: str, column: str, path: str) -> None:
    """Write ``column`` as text with one folder, holding one file, per value of ``key``."""
    (df.select(key, column).repartition(key)
     .write.mode("overwrite").partitionBy(key).text(path))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new shared folder and read it back.

    Cuts the lineage like a checkpoint, computes the plan once, and survives
    lost executors because the files are on shared storage.
    """
    path = f"{new_folder(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
