"""Exact top-k search by inner product, skipping blocks that cannot matter.

Vectors are sorted so that alike ones are neighbours and cut into blocks. Each block knows the
largest and smallest value of every component, which bounds the score any of its vectors can
reach for a query. A query visits blocks from the highest bound down and stops when the next
bound is below its k-th best score. Nothing is lost, since a skipped block holds only lower
scores.

Blocks are grouped into shards. Every group of queries meets every shard in a task of its own;
the shards' top lists are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.storage import partitions_for, ship_package, stored

PIVOTS, BLOCK_ROWS, SHARD_BLOCKS, QUERY_GROUP = 64, 256, 32, 1024
EXACT = 2.0 ** 53


def best_in_shard(ids: np.ndarray, queries: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]],
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best (scores, vector ids) of each query within the blocks, best first; missing
    places have the score -inf. Ties go to the smaller id. A query's own id is left out."""
    high = np.array([v.max(axis=0) for _, v in blocks])
    low = np.array([v.min(axis=0) for _, v in blocks])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    for turn in range(len(blocks)):
        block = order[:, turn]
        live = bounds[np.arange(len(queries)), block] >= scores[:, -1]
        if not live.any():
            break
        for b in np.unique(block[live]):
            rows = np.flatnonzero(live & (block == b))
            own_ids, vectors = blocks[b]
            new = queries[rows] @ vectors.T
            new[ids[rows, None] == own_ids[None, :]] = -np.inf
            all_scores = np.hstack([scores[rows], new])
            all_ids = np.hstack([found[rows], np.broadcast_to(own_ids, new.shape)])
            first = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
            scores[rows] = np.take_along_axis(all_scores, first, 1)
            found[rows] = np.take_along_axis(all_ids, first, 1)
    return scores, found


def search(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id",
           vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """For each query row, its ``k`` best other vectors: ``query_id``, ``rank`` from 1, ``key``
    and ``score``.

    Components are first turned into the integers ``floor(scale * x)``; the score is their inner
    product, computed exactly. Rows with a null key, a null or empty vector, or null or non-finite
    components take no part. Repeated rows count once. A query meets only vectors of its own
    length. With fewer than ``k`` others, all are returned. An
    empty table has no matches.
    """
    ship_package(vectors.sparkSession)
    parts = partitions_for(vectors.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    codes = F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("double"))
    usable = vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite) \
        .select(F.col(key).cast("long").alias("id"), codes.alias("v"), F.size(vector).alias("width"),
                is_query.alias("asks")).distinct()
    table = stored(usable, "search-vectors")
    # A fixed number of rows, by hash of their id, to sort alike vectors together.
    pivots = [(r["width"], np.array(r["v"])) for r in table.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()]

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell = []
            for v, width in zip(batch["v"], batch["width"]):
                near = [-np.inf if w != width else float(p @ v) - float(p @ p) / 2 for w, p in pivots]
                cell.append(int(np.argmax(near)) if near else 0)
            yield batch.assign(cell=cell)

    def grouped(size: int):
        """Rows into blocks of ``size`` rows of one width, in the order given."""
        def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            number = TaskContext.get().partitionId() << 32
            rest = None
            for batch in batches:
                rest = batch if rest is None else pd.concat([rest, batch])
                while len(rest) >= size or rest["width"].nunique() > 1:
                    run = int((rest["width"] == rest["width"].iloc[0]).cummin().sum())
                    yield block(rest.iloc[:min(size, run)], number)
                    rest, number = rest.iloc[min(size, run):], number + 1
            if rest is not None and len(rest):
                yield block(rest, number)

        def block(rows: pd.DataFrame, number: int) -> pd.DataFrame:
            return pd.DataFrame({"number": [number], "width": [int(rows["width"].iloc[0])],
                                 "ids": [rows["id"].to_numpy("<i8").tobytes()],
                                 "values": [np.stack(rows["v"].to_list()).astype("<f8").tobytes()]})
        return of

    blocked = "number long, width int, ids binary, values binary"
    in_cells = table.mapInPandas(cells, table.select("*", F.lit(0).alias("cell")).schema)
    blocks = in_cells.repartitionByRange(parts, "width", "cell", "id").sortWithinPartitions("width", "cell", "id") \
        .select("id", "v", "width").mapInPandas(grouped(BLOCK_ROWS), blocked) \
        .withColumn("shard", F.floor(F.col("number") / SHARD_BLOCKS))
    blocks = stored(blocks, "search-blocks")
    queries = table.where("asks").repartitionByRange(parts, "width", "id").sortWithinPartitions("width", "id") \
        .select("id", "v", "width").mapInPandas(grouped(QUERY_GROUP), blocked).withColumnRenamed("number", "asked")
    queries = stored(queries, "search-queries")
    # Every query group meets every shard: one task for each pair of the two short lists.
    meetings = queries.select("asked", "width").distinct().join(blocks.select("shard", "width").distinct(), "width")
    left = queries.join(meetings, ["asked", "width"])
    right = blocks.join(meetings, ["shard", "width"]).select(
        F.col("asked").alias("met_by"), F.col("shard").alias("met"), F.col("width").alias("wide"), "width", "ids", "values")

    def meet(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        unpack = lambda r: (np.frombuffer(r.ids, "<i8"), np.frombuffer(r.values, "<f8").reshape(-1, r.width))
        parts_of_shard = [unpack(r) for r in shard.itertuples()]
        ids, q = unpack(next(asked.itertuples()))
        if q.size and np.abs(q).max() * max(np.abs(v).max() for _, v in parts_of_shard) * q.shape[1] >= EXACT:
            raise ValueError("components are too large for exact scores")
        scores, found = best_in_shard(ids, q, parts_of_shard, k)
        real = np.isfinite(scores)
        return pd.DataFrame({"query_id": np.repeat(ids, real.sum(axis=1)), "found": found[real],
                             "score": scores[real].astype(np.int64)})

    best = left.groupBy("asked", "shard", "width").cogroup(right.groupBy("met_by", "met", "wide")) \
        .applyInPandas(meet, "query_id long, found long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "found"))
    return best.withColumn("rank", place).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("found").alias(key), "score")
