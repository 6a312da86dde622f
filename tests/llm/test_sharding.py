"""Sharding of documents: whole results, kept groups and balance. The rows are made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from vitrine.llm import sharding

SCHEMA = "doc_id long, text string, shard string, size string"


def random_texts(n: int) -> list[str]:
    draw = random.Random(3)
    return [" ".join(draw.choices(["ash", "birch", "cedar", "élan"], k=int(draw.paretovariate(1.1) * 5) % 3000)) for _ in range(n)]


def test_every_row_has_its_place_and_equal_texts_stay_together(spark):
    texts = [None, "", "", *random_texts(400), *["twin text"] * 3]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "no id", None, None), (5, texts[5], "x", "y")]
    placed = sharding.assign(spark.createDataFrame(rows, SCHEMA).repartition(5), shards=4).collect()
    assert sorted((r.row.doc_id or -1, r.row.text or "", r.row.shard or "") for r in placed) \
        == sorted((i or -1, t or "", s or "") for i, t, s, _ in rows)
    slots, homes = defaultdict(list), defaultdict(set)
    for r in placed:
        text = r.row.text or ""
        assert (r["size"], r.tokens, r.text_crc32) == (len(text.encode()) + 1, len(text.split()), zlib.crc32(text.encode()))
        slots[r.shard].append(r.slot)
        homes[text].add(r.shard)
    assert set(slots) == {0, 1, 2, 3}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_shards_are_equal_in_all_measures_though_one_text_holds_a_third_of_the_rows(spark):
    texts = random_texts(4000) + ["the same text again and again " * 4] * 2000
    placed = sharding.assign(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA), keep=["doc_id"])
    sums = placed.groupBy("shard").sum("size", "tokens").join(placed.groupBy("shard").count(), "shard").drop("shard").collect()
    assert len(sums) == 16
    for measure in zip(*sums):
        assert max(measure) - min(measure) < 0.03 * sum(measure) / 16


def test_an_empty_table_and_a_single_row(spark):
    assert sharding.assign(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [(r.shard, r.slot) for r in sharding.assign(spark.createDataFrame([(1, None, "", "")], SCHEMA)).collect()] == [(0, 0)]


def test_written_shards_hold_all_columns(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i % 7}", "a", "b") for i in range(50)], SCHEMA)
    sharding.write_shards(docs, f"{tmp_path}/shards", shards=3)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert back.select("shard").distinct().count() == 3
    assert sorted(r.row for r in back.collect()) == sorted(docs.collect())
