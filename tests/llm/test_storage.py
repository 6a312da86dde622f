"""Intermediate tables take disk only while they are needed."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from vitrine.llm import pitman_yor
from vitrine.llm.storage import discard, stored


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}


def test_a_stored_table_leaves_no_shuffled_rows_behind(spark):
    before = shuffle_files(spark)
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "storage-test")
    until = time.time() + 20
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.2)
    assert not left and table.count() == 7
    discard(table)
    with pytest.raises(Exception, match="PATH_NOT_FOUND|FILE_NOT_EXIST|FileNotFound|does not exist"):
        table.count()


def test_the_language_model_removes_the_vocabularies_it_replaces(spark, tmp_path):
    spark.conf.set("vitrine.warehouse.dir", str(tmp_path))
    try:
        docs = spark.createDataFrame([(i, "a few plain words " * 3) for i in range(9)], "doc_id long, text string")
        assert pitman_yor.score(docs, F.col("doc_id") > 6).count() == 9
    finally:
        spark.conf.unset("vitrine.warehouse.dir")
    assert {p.parent.name for p in tmp_path.glob("*/run-*")} == {"numbered-texts", "counted-pairs", "word-prices"}
