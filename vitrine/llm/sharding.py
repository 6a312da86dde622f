"""Shards of equal bytes, tokens and rows, with equal texts kept together.

Every group of equal texts is an item with three sizes: bytes, tokens and rows. It goes to the
shard where the product of its sizes and the shard's free capacity is highest, so a group heavy in
one measure lands where that measure has room.

Large groups are few, whatever the corpus size, and are placed first, in one list. One that alone
would fill a good part of a shard is split. All other groups are dealt into blocks; each block
fills its share of the capacity left, so blocks can be placed side by side.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.storage import ship_package, stored
from vitrine.llm.text_columns import words

#: A group is placed on its own from this share of a shard's capacity on, and split above that one.
LARGE, WHOLE = 1 / 256, 1 / 8
#: Groups in a block, about.
BLOCK = 1 << 15
MEASURES = ["size", "tokens", "rows"]


def place(items: np.ndarray, free: np.ndarray) -> np.ndarray:
    """The shard of each item. ``items`` has a row of sizes each, ``free`` a row of free capacity
    for each shard, which is used up in place. The largest items come first; ties keep their order,
    and of equal shards the first wins."""
    shards = np.zeros(len(items), dtype=np.int32)
    for i in np.argsort(-items.max(axis=1, initial=0), kind="stable"):
        shards[i] = at = (free @ items[i]).argmax()
        free[at] -= items[i]
    return shards


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"),
                                   F.count(F.lit(1)).alias("rows"))


def _place_large(groups: DataFrame, rows: DataFrame, total: dict, shards: int) -> tuple[DataFrame, np.ndarray]:
    """The shards of each large group's parts, and the capacity left as shares of all sizes."""
    def share(of: Column | None = None) -> Column:
        return F.greatest(*[F.col(m) * shards / max(total[m], 1) for m in MEASURES])

    # At most 3 * shards / LARGE groups can be this large.
    large = groups.where(share() >= LARGE).withColumn("parts", F.when(share() > WHOLE, F.ceil(share() / WHOLE)).otherwise(1))
    split = F.broadcast(large.where("parts > 1").select("a", "b", "parts"))
    parts = _sums(rows.join(split, ["a", "b"]).withColumn("part", _part()), "a", "b", "parts", "part") \
        .unionByName(large.where("parts = 1").withColumn("part", F.lit(0).cast("long")))
    found = sorted(parts.collect(), key=lambda r: (r.a, r.b, r.part))
    free = np.full((shards, len(MEASURES)), 1 / shards)
    items = np.array([[r[m] / max(total[m], 1) for m in MEASURES] for r in found]).reshape(-1, len(MEASURES))
    placed: dict[tuple, list[int]] = {}
    for r, shard in zip(found, place(items, free)):
        placed.setdefault((r.a, r.b), [0] * r.parts)[r.part] = int(shard)
    return rows.sparkSession.createDataFrame([(*k, v) for k, v in placed.items()], "a long, b long, at array<int>"), free


def _part() -> Column:
    return F.pmod(F.xxhash64("row_id"), F.col("parts"))


def assign(docs: DataFrame, shards: int = 16, text: str = "text", keep: Iterable[str] | None = None,
           tokens: Column | None = None) -> DataFrame:
    """One row per input row: ``row`` (a struct of the columns ``keep``, by default all), ``size``
    (bytes of the text and one end mark), ``tokens``, ``text_crc32``, ``shard`` and ``slot`` (the
    place in the shard, from 0 without gaps).

    ``tokens`` is a column that counts a text's tokens, by default its words. A null text counts as
    empty. Equal texts, repeated rows included, share a shard unless they would fill over an eighth
    of one. Slots follow the input's order. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = F.coalesce(F.col(text), F.lit(""))
    # Row ids differ between runs of a plan, so the table is written before they are used.
    rows = stored(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]).alias("row"),
        F.monotonically_increasing_id().alias("row_id"), F.xxhash64(content).alias("a"), F.xxhash64(F.lit(1), content).alias("b"),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        (F.size(words(content)) if tokens is None else F.coalesce(tokens, F.lit(0))).cast("long").alias("tokens"),
        F.crc32(content.cast("binary")).alias("text_crc32")), "sharding-rows")
    groups = stored(_sums(rows, "a", "b"), "sharding-groups")
    total = groups.agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("groups")).first().asDict()
    large, free = _place_large(groups, rows, total, shards)
    large = F.broadcast(large)

    def fill(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["a", "b"], ignore_index=True)
        items = block[MEASURES].to_numpy(dtype=float) / [max(total[m], 1) for m in MEASURES]
        left = np.maximum(free, 0)
        own = left / np.maximum(left.sum(axis=0), 1e-300) * items.sum(axis=0)
        return block[["a", "b"]].assign(shard=place(items, own))

    blocks = total["groups"] // BLOCK + 1
    small = groups.join(large, ["a", "b"], "left_anti").groupBy(F.pmod(F.xxhash64("b"), F.lit(blocks))) \
        .applyInPandas(fill, "a long, b long, shard int")
    marked = rows.join(large, ["a", "b"], "left").withColumn("parts", F.size("at"))
    columns = ["row", "row_id", "size", "tokens", "text_crc32", "shard"]
    placed = marked.where("at IS NOT NULL").withColumn("shard", F.get("at", _part().cast("int"))).select(columns) \
        .unionByName(marked.where("at IS NULL").join(small, ["a", "b"]).select(columns))
    return _numbered(stored(placed, "sharding-placed"))


def _numbered(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard. Rows are numbered within the input partition they came from,
    after the rows of the partitions before it, so no task sees a whole shard."""
    placed = placed.withColumn("source_part", F.shiftright("row_id", 33))
    counts = placed.groupBy("shard", "source_part").agg(F.count(F.lit(1)).alias("own"))
    before = counts.select("shard", "source_part", (
        F.sum("own").over(Window.partitionBy("shard").orderBy("source_part")) - F.col("own")).alias("before"))
    own = F.row_number().over(Window.partitionBy("shard", "source_part").orderBy("row_id"))
    return placed.withColumn("own", own).join(before, ["shard", "source_part"]) \
        .select("row", "size", "tokens", "text_crc32", "shard", (F.col("before") + F.col("own") - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 16, text: str = "text") -> None:
    """Write all columns of ``docs`` as Parquet below ``path``, in a folder per shard, with each row's ``slot``."""
    assign(docs, shards, text).select("shard", "slot", "row").write.partitionBy("shard").parquet(path)
