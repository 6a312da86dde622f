"""Loading tables delivered as folders of CSV files.

Spark gives all files of a folder the columns of one of them, by position. Here the header of every
file is read: a file that lacks a declared column is rejected whole, and files that order their
columns differently are read each by its own header.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: How files are written and read so that no value changes: quotes doubled, NULL as an
#: empty field and an empty text as a pair of quotes, UTF-8, lines ended by \n alone so that
#: a \r stays part of its value, and times to the microsecond.
CSV_FORMAT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8", "nullValue": "",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
              "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


@dataclass
class Delivery:
    """The rows of a table's accepted files, the number of rows in rejected ones, and these files
    with the columns that each lacks."""

    rows: DataFrame
    rows_rejected: int
    rejected: list[tuple[str, list[str]]]


def read_delivery(spark: SparkSession, path: str, schema: StructType) -> Delivery:
    """The CSV files of folder ``path``, their values typed as ``schema`` declares.

    Other columns than the declared ones are left out. A value that doesn't fit its type stops the job.
    As values may hold line breaks, one task reads one file: large tables should come as many files.
    """
    # Spark gives an empty field this value before it becomes NULL. It must differ from an empty text.
    missing_field = {"nullValue": uuid.uuid4().hex, "emptyValue": ""}
    reader = spark.read.options(**CSV_FORMAT | missing_field, multiLine="true", mode="FAILFAST")
    files = spark.read.format("binaryFile").load(path).select("path").inputFiles()

    # Each header is read by a small task on the executors.
    with ThreadPoolExecutor(max_workers=32) as pool:
        headers = list(pool.map(lambda file: tuple(reader.csv(file).columns), files))
    alike = defaultdict(list)
    for file, header in zip(files, headers):
        alike[header].append(file)

    accepted, rejected, rows_rejected = [spark.createDataFrame([], schema)], [], 0
    for header, group in alike.items():
        missing = [name for name in schema.names if name not in header]
        types = StructType([schema[name] if name in schema.names else StructField(name, StringType()) for name in header])
        if missing:
            rejected += [(file, missing) for file in group]
            rows_rejected += reader.schema(types).csv(group).count() if header else 0
        else:
            accepted.append(reader.schema(types).csv(group).select(*schema.names))
    return Delivery(reduce(DataFrame.unionByName, accepted), rows_rejected, rejected)


def filled(df: DataFrame) -> DataFrame:
    """One row: how many rows ``df`` has, the characters in its text columns, and the filled values in
    its other columns."""
    texts = [f.name for f in df.schema if f.dataType == StringType()]
    characters = sum((F.coalesce(F.char_length(c), F.lit(0)).cast("long") for c in texts), F.lit(0).cast("long"))
    values = sum((F.col(c).isNotNull().cast("long") for c in df.columns if c not in texts), F.lit(0).cast("long"))
    return df.agg(F.count(F.lit(1)).alias("rows_loaded"), F.coalesce(F.sum(characters), F.lit(0)).alias("text_characters"),
                  F.coalesce(F.sum(values), F.lit(0)).alias("filled_values"))
