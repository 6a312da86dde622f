"""Spark session settings and the shared working folder.

Jobs that cut lineage or publish tables write under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be shared storage; only a local
session without the setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs at any scale: adaptive execution re-plans joins from runtime
# sizes (broadcasting a side only when its measured size is under the threshold), merges
# small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "vitrine", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    # "local-cluster" runs executors of their own.
    return spark.sparkContext.master.startswith("local") and not spark.sparkContext.master.startswith("local-cluster")


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and job outputs, read from ``spark.checkpoint.dir``.

    When the setting is absent, a local session gets a new temporary folder, set as its
    checkpoint folder; a cluster session without the setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    # The setting itself comes first: the context's folder below it belongs to one session, and
    # published tables must be found by the next.
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="vitrine-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder; return it."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Where jobs publish tables: ``vitrine.warehouse.dir`` if set, else the shared folder."""
    root = spark.conf.get("vitrine.warehouse.dir", None)
    return (root or f"{shared_dir(spark)}/vitrine-warehouse").rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder path no other run uses, under the output root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{label}/run-{stamp}-{os.getpid()}-{uuid.uuid4().hex[:8]}"


def ship_python_code() -> None:
    """Let Python tasks run this package's functions without it being installed on the
    executors: functions of the package are pickled by value into the tasks."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["vitrine"])
