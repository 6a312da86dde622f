"""Storing sets of Parquet tables that readers see only when complete, and tables that grow by batches.

Every run writes its tables into a folder of its own. Once all are written, the folder's path goes
into the ``published`` log beside the runs. A run stopped half-way is not in the log, so readers keep
the set before it. Nothing is ever deleted; old runs can be expired by the storage's own retention.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                   partition_by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Write ``tables`` as one set under ``root`` and publish it. Returns the stored tables."""
    # The name sorts by time.
    run = f"{root}/run-{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:8]}"

    def write(name: str) -> None:
        parts = (partition_by or {}).get(name, [])
        ordered = tables[name].sortWithinPartitions(*parts) if parts else tables[name]
        ordered.write.partitionBy(*parts).parquet(f"{run}/{name}")

    # The tables are independent Spark jobs; submitted together they fill the cluster.
    with ThreadPoolExecutor(max_workers=min(8, max(1, len(tables)))) as pool:
        list(pool.map(write, tables))
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").text(f"{root}/published")
    return {name: spark.read.parquet(f"{run}/{name}") for name in tables}


def published_runs(spark: SparkSession, root: str) -> list[str]:
    """The folders of all complete sets under ``root``, oldest first; none if nothing was published."""
    try:
        return sorted(row.value for row in spark.read.text(f"{root}/published").collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the newest complete set under ``root``."""
    runs = published_runs(spark, root)
    if not runs:
        raise FileNotFoundError(f"no published tables under {root}")
    return spark.read.parquet(f"{runs[-1]}/{name}")


def append_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Add ``rows`` to the table at ``path`` as batch number ``batch``.

    A job that is stopped and repeats a batch adds its rows again, so readers of such a table
    must not count a batch's row twice.
    """
    rows.withColumn("batch", F.lit(batch).cast("int")).write.mode("append").partitionBy("batch").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows added to the table at ``path``, with their ``batch``; none before the first batch."""
    schema = f"{schema}, batch int"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
