"""Helpers for iterative jobs: graph walks, fixed points, level by level builds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeloom.session import checkpoint_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of a loop's state into the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input has fewer splits than cores.

    For CPU-heavy per-row work on a few large files (one Parquet row group is
    one task).  Large inputs already have more splits than cores and are
    left as they are, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
