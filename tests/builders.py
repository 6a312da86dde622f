"""Building small extracts by hand for tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from vitrine.sources.extracts import Extracts
from vitrine.sources.schemas import EXTRACT_SCHEMAS


def make_extracts(spark: SparkSession, **tables: list[dict]) -> Extracts:
    """Extracts whose tables hold the given rows (dicts by column name, missing columns NULL);
    tables not given are empty."""
    frames = {}
    for name, schema in EXTRACT_SCHEMAS.items():
        rows = [tuple(row.get(f.name) for f in schema.fields) for row in tables.get(name, [])]
        frames[name] = spark.createDataFrame(rows, schema)
    return Extracts(**frames)
