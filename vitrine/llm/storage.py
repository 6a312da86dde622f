"""Intermediate tables in the shared folder, and the package's code on the executors."""

from __future__ import annotations

import os
import shutil
import tempfile
from functools import lru_cache
from weakref import WeakKeyDictionary

import vitrine
from pyspark.sql import DataFrame, SparkSession
from vitrine.session import new_run_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, label: str, **options: object) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and return the written table.

    Later steps read the files, so the loss of an executor costs no recomputation. What was shuffled
    to compute them is no longer needed, so Spark removes it once they are written.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(compression="zstd", **options).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before or "false")
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Remove the files of a table that ``stored`` returned, once nothing reads them any more."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def partitions_for(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not it is installed there."""
    _ship_once(spark.sparkContext.applicationId)


@lru_cache(maxsize=None)
def _ship_once(application: str) -> None:
    root = os.path.dirname(os.path.dirname(os.path.abspath(vitrine.__file__)))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="vitrine-code-"), "vitrine_code"), "zip", root, "vitrine")
    SparkSession.active().sparkContext.addPyFile(archive)
