"""A stored table of sales whose purchase years can be replaced one at a time.

Each load of a year goes into a folder of its own below the year's partition, and the newest load
counts. So a correction writes that year alone, readers never see half of it, and nothing is deleted;
the storage's own retention can expire older loads.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.arithmetic import blank_add, money
from vitrine.functions.columns import lower_code
from vitrine.operators.star import build_items

SALES = "order_id string, order_status string, revenue decimal(18,2), purchase_year int, load string"


def sales_rows(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """One row per order of ``orders`` (each order once), with its purchase year, status and revenue."""
    worth = build_items(order_lines).groupBy("order_id").agg(
        money(blank_add(F.sum("price"), F.sum("freight_value"))).alias("revenue"))
    return orders.where("order_id IS NOT NULL").join(worth, "order_id", "left").select(
        "order_id", lower_code("order_status").alias("order_status"), F.coalesce("revenue", money(F.lit(0))).alias("revenue"),
        F.year("order_purchase_timestamp").alias("purchase_year"))


def store_sales(sales: DataFrame, path: str) -> None:
    """Store ``sales`` at ``path``; each purchase year in it takes the place of the year stored before."""
    # The name sorts by time.
    load = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    # One year may hold most rows: it is spread over tasks, and each task writes few years' files.
    sales.withColumn("load", F.lit(load)).sortWithinPartitions("purchase_year") \
        .write.mode("append").partitionBy("purchase_year", "load").parquet(path)


def replace_year(sales: DataFrame, path: str, year: int) -> None:
    """Put the orders of ``sales`` that were bought in ``year`` in the place of that stored year. No file
    of another year is touched."""
    # A row without an order makes the new load count even if the year has no orders left.
    blank = sales.sparkSession.range(1).select(F.lit(year).alias("purchase_year"))
    store_sales(sales.where(F.col("purchase_year") == year).unionByName(blank, allowMissingColumns=True), path)


def read_sales(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """The stored orders of all years, or of one. Only the files of loads that count are read."""
    stored = spark.read.schema(SALES).parquet(path)
    if year is not None:
        stored = stored.where(F.col("purchase_year") == year)
    # One row per year, from the folder names.
    newest = stored.groupBy("purchase_year").agg(F.max("load").alias("load")).collect()
    counts = [F.col("purchase_year").eqNullSafe(F.lit(r.purchase_year)) & (F.col("load") == r.load) for r in newest]
    return stored.where(reduce(or_, counts, F.lit(False))).where("order_id IS NOT NULL").drop("load")


def sales_by_year_and_status(sales: DataFrame) -> DataFrame:
    return sales.groupBy("purchase_year", "order_status").agg(
        F.count(F.lit(1)).alias("orders"), money(F.sum("revenue")).alias("revenue"))
