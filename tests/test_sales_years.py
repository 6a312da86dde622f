"""Stored sales: a year is replaced alone, also by nothing, and read alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.plans.sales_years import read_sales, replace_year, sales_by_year_and_status, sales_rows, store_sales
from vitrine.sources.schemas import ORDER_LINES


def sales(spark, *rows):
    orders = spark.createDataFrame(rows, "order_id string, order_status string, bought string") \
        .withColumn("order_purchase_timestamp", F.col("bought").cast("timestamp_ntz"))
    lines = spark.createDataFrame([("a", 1, "p", None, None, None, None)] * 2, ORDER_LINES) \
        .withColumns({"price": F.lit(2).cast("decimal(12,2)"), "freight_value": F.lit(None).cast("decimal(12,2)")})
    return sales_rows(orders, lines)


def figures(spark, path, year=None):
    return sorted(tuple(r) for r in sales_by_year_and_status(read_sales(spark, path, year)).collect())


def test_a_year_is_replaced_alone(spark, tmp_path):
    path = str(tmp_path / "sales")
    store_sales(sales(spark, ("a", " Shipped", "2023-05-01"), ("b", "created", "2022-01-01"), ("c", "created", "2023-02-01"),
                      (None, "created", "2023-02-01")), path)
    before = set((tmp_path / "sales" / "purchase_year=2022").rglob("*.parquet"))
    assert figures(spark, path) == [(2022, "created", 1, 0), (2023, "created", 1, 0), (2023, "shipped", 1, 2)]

    corrected = sales(spark, ("a", "delivered", "2023-05-01"), ("b", "delivered", "2022-01-01"), ("c", "created", "2024-02-01"))
    for _ in range(2):
        replace_year(corrected, path, 2023)
        assert figures(spark, path) == [(2022, "created", 1, 0), (2023, "delivered", 1, 2)]
    assert set((tmp_path / "sales" / "purchase_year=2022").rglob("*.parquet")) == before

    replace_year(sales(spark, ("b", "created", "2022-01-01")), path, 2023)
    assert figures(spark, path) == [(2022, "created", 1, 0)]


def test_one_year_reads_only_its_files(spark, tmp_path):
    path = str(tmp_path / "sales")
    store_sales(sales(spark, ("a", "shipped", "2023-05-01"), ("b", "created", "2022-01-01")), path)
    assert figures(spark, path, 2023) == [(2023, "shipped", 1, 2)]
    plan = read_sales(spark, path, 2023)._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert "purchase_year" in filters and "2023" in filters and "load" in filters
