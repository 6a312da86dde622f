"""CSV deliveries: every file's header counts, and no value changes on the way."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from vitrine.sources.csv_delivery import CSV_FORMAT, filled, read_delivery

SCHEMA = StructType([StructField("id", StringType()), StructField("note", StringType()), StructField("n", IntegerType()),
                     StructField("paid", DecimalType(12, 2)), StructField("at", TimestampNTZType())])
# Texts made up to be hard to carry in CSV.
NOTES = ["plain", "", None, " two spaces  ", "a,b", 'say "so"', '"', '""', "a\\", '\\"', "\\", "line\nbreak", "cr\rin", "end\r", "\r\n", "\n",
         "\ttab\t", "smile \U0001F600", "00123", "null", "#x", "'", 'x",\n"y', " ", " ", "﻿x"]
ROWS = [(f"{i:04d}", note, i if i % 3 else None, Decimal(i) / 4 if i % 2 else None, dt.datetime(2024, 1, 1, 0, 0, 1, i) if i % 5 else None)
        for i, note in enumerate(NOTES)] + [(None,) * 5, ("0001", "", 1, Decimal("0.25"), None)]


def write(df, path):
    df.write.mode("append").options(**CSV_FORMAT, emptyValue='""').csv(path)


def test_values_survive(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    write(df.repartition(3), str(tmp_path / "t"))
    write(df.select(*SCHEMA.names[::-1]), str(tmp_path / "t"))
    found = read_delivery(spark, str(tmp_path / "t"), SCHEMA)
    assert found.rows.schema == SCHEMA and found.rejected == [] and found.rows_rejected == 0
    assert sorted(map(repr, map(tuple, found.rows.collect()))) == sorted(map(repr, ROWS * 2))


def test_a_file_that_lacks_a_column_is_rejected_whole(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    write(df.coalesce(1), str(tmp_path / "t"))
    write(df.drop("at", "n").coalesce(1), str(tmp_path / "t"))
    found = read_delivery(spark, str(tmp_path / "t"), SCHEMA)
    assert found.rows.count() == len(ROWS) and found.rows_rejected == len(ROWS)
    assert [missing for _, missing in found.rejected] == [["n", "at"]]


def test_a_value_of_another_type_stops_the_job(spark, tmp_path):
    write(spark.createDataFrame([("1", "a", "many", "1.00", None)], "id string, note string, n string, paid string, at string"), str(tmp_path / "t"))
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|many"):
        read_delivery(spark, str(tmp_path / "t"), SCHEMA).rows.collect()


def test_counts_of_an_empty_table_are_zero(spark):
    assert tuple(filled(spark.createDataFrame([], SCHEMA)).first()) == (0, 0, 0)
