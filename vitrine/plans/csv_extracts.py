"""Loading the raw extracts from CSV deliveries into typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.cleaning import EXTRACT_RULES
from vitrine.plans.refresh import store_tables
from vitrine.sources.csv_delivery import filled, read_delivery
from vitrine.sources.schemas import EXTRACT_SCHEMAS


def load_csv_extracts(spark: SparkSession, source_dir: str, tables=tuple(EXTRACT_RULES)) -> DataFrame:
    """Store the extracts ``tables`` from their folders of CSV files (``<table>.csv``) as typed tables,
    with a list of the rejected files and the columns that these lack. Returns what was loaded."""
    found = {name: read_delivery(spark, f"{source_dir.rstrip('/')}/{name}.csv", EXTRACT_SCHEMAS[name]) for name in tables}
    rejected = [(name, file, missing) for name, delivery in found.items() for file, missing in delivery.rejected]
    stored = store_tables(spark, "csv_extracts", {name: delivery.rows for name, delivery in found.items()} | {
        "rejected_files": spark.createDataFrame(rejected, "table_name string, file string, missing_columns array<string>")})
    return reduce(DataFrame.unionByName, [filled(stored[name]).select(
        F.lit(name).alias("table_name"), "rows_loaded", F.lit(delivery.rows_rejected).cast("long").alias("rows_rejected"),
        "text_characters", "filled_values") for name, delivery in found.items()])
