"""Spark session settings and shared storage locations.

Every job in this package is a plain DataFrame function.  The only session
state they rely on is:

* ``spark.sql.session.timeZone`` = UTC, so calendar dates of timestamps are
  UTC dates;
* ``spark.checkpoint.dir`` (a shared folder on a cluster) for cutting the
  lineage of iterative jobs;
* ``spark.sql.warehouse.dir`` as the root under which whole jobs write their
  bronze, silver and gold tables.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "lakeloom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


# Settings every job relies on: UTC calendar dates, and the last value of a
# repeated JSON key (as standard JSON parsers keep it).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def apply_job_settings(spark: SparkSession) -> None:
    """Set the session settings the jobs rely on (see ``JOB_SETTINGS``)."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``.  Where that is unset it
    lies under the warehouse folder, which all workers share as well; it is
    never a machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_root(spark)}/checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for tables written by whole jobs."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def job_dir(spark: SparkSession, source_dir: str, job: str, run: str | None = None) -> str:
    """Output folder of one run of a job over one input folder.

    Every call gives a new folder, so jobs that run at the same time, or over
    a table that has grown, never meet each other's files.  A caller that
    wants to resume a stopped run names it, and gets that run's folder again.
    """
    key = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/lakeloom/{key}/{job}/run={run or uuid.uuid4().hex}"


_shipping = threading.Lock()
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's modules to the workers, once per application.

    Functions that run in Python workers import the package there; this spares
    a cluster from installing it on every machine.  The archive stays in the
    driver's temporary folder, from where Spark serves it to new executors.
    """
    context = spark.sparkContext
    with _shipping:
        if context.applicationId in _shipped:
            return
        package = os.path.dirname(os.path.abspath(__file__))
        path = os.path.join(tempfile.mkdtemp(prefix="lakeloom-code-"), "lakeloom-code.zip")
        with zipfile.ZipFile(path, "w") as out:
            for at, _, files in os.walk(package):
                for f in files:
                    if f.endswith(".py"):
                        full = os.path.join(at, f)
                        out.write(full, os.path.relpath(full, os.path.dirname(package)))
        context.addPyFile(path)
        _shipped.add(context.applicationId)
