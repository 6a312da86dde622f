"""Hard negatives: vectors of another label that score close to an anchor's positives, but below them.

All vectors are indexed by a tree (``hyperplane_tree``). Its first level spans the whole table: each
vector goes to the nearest of a fixed number of split points. Below that, each branch is cut into
blocks of bounded size, and each block is a tree stored as one row. A search first looks into one
promising block, which narrows the ring of distances that still matter, and then only into branches
that the ring can meet. Anchors travel in groups of bounded size.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.hyperplane_tree import Leaf, Search, Split, build, distances, lifted
from vitrine.llm.storage import ship_package, stored

#: Split points of the first level at most, and rows in a block and a group of queries, about.
POINTS, BLOCK_ROWS, QUERY_ROWS = 64, 4096, 1024
#: Scores up to this size are exact, and so are hundredths of them.
EXACT = 2.0 ** 44
QUERY = "anchor long, positive long, score long, label long, v array<double>, low double, high double"


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()) if len(column) else np.empty((0, 0))


class _Index:
    """The stored blocks, and the first level's split points with the distances to all branches."""

    def __init__(self, table: DataFrame):
        whole = table.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("s"), F.count(F.lit(1)).alias("n")).first()
        longest = whole.s or 0.0
        if longest >= EXACT:
            raise ValueError("components are too large for exact scores")
        self.length = length = float(np.sqrt(longest)) + 1.0
        # Rows by hash of their id, as many as there are blocks to fill.
        sample = table.orderBy(F.xxhash64("id"), "id").select("v").limit(min(POINTS, whole.n // BLOCK_ROWS + 1)).collect()
        self.points = points = lifted(np.array([r.v for r in sample], dtype=float), length) if sample else np.empty((0, 1))

        def branches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    yield batch.assign(branch=distances(lifted(_matrix(batch["v"]), length), points).argmin(axis=1))

        def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            low, high = np.full((len(points), len(points)), np.inf), np.full((len(points), len(points)), -np.inf)
            rows = np.zeros(len(points), dtype=np.int64)
            for batch in batches:
                if len(batch):
                    away, branch = distances(points, lifted(_matrix(batch["v"]), length)), batch["branch"].to_numpy()
                    for j in np.unique(branch):
                        own = away[:, branch == j]
                        low[:, j], high[:, j] = np.minimum(low[:, j], own.min(axis=1)), np.maximum(high[:, j], own.max(axis=1))
                        rows[j] += own.shape[1]
            i, j = np.nonzero(high >= 0)
            yield pd.DataFrame({"point": i, "branch": j, "low": low[i, j], "high": high[i, j], "rows": rows[j]})

        placed = stored(table.mapInPandas(branches, "id long, label long, v array<double>, branch long"), "negatives-branches")
        found = placed.mapInPandas(spans, "point long, branch long, low double, high double, rows long") \
            .groupBy("point", "branch").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("rows").alias("rows")).collect()
        low, high = np.full((len(points), len(points)), np.inf), np.full((len(points), len(points)), -np.inf)
        blocks = {}
        for r in found:  # at most POINTS squared
            low[r.point, r.branch], high[r.point, r.branch] = r.low, r.high
            blocks[r.branch] = r.rows // BLOCK_ROWS + 1
        self.split, self.blocks = Split(points, low, high), blocks

        def plant(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("id")
            tree = build(Leaf(rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["v"])), length)
            return pd.DataFrame({"branch": rows["branch"].iloc[:1], "part": rows["part"].iloc[:1], "tree": [pickle.dumps(tree)]})

        part = F.pmod(F.xxhash64("id"), _looked_up(blocks, "branch"))
        self.trees = stored(placed.withColumn("part", part).groupBy("branch", "part")
                            .applyInPandas(plant, "branch long, part long, tree binary"), "negatives-trees")


def _looked_up(numbers: dict[int, int], key: str) -> Column:
    """The number for each value of ``key``, from a short table."""
    return F.get(F.array(*[F.lit(numbers.get(i, 1)) for i in range(POINTS)]), F.col(key).cast("int")).cast("long")


def _search(index: _Index, queries: DataFrame, k: int, alike: bool) -> DataFrame:
    """The ``k`` best vectors within the limits of each query: ``anchor``, ``positive``, ``score``,
    ``found``, ``found_score`` and ``rank``."""
    split, length = index.split, index.length
    searched = lambda rows: Search(rows["anchor"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["v"]),
                                   rows["low"].to_numpy(), rows["high"].to_numpy(), k, alike, length)

    def starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The branch whose split point is closest to the inner edge of the query's ring."""
        for batch in batches:
            if len(batch):
                search, rows = searched(batch), np.arange(len(batch))
                gap = np.abs(search.to_points(split, rows) - search.ring(rows)[0][:, None])
                yield batch.assign(start=np.where(split.high.max(axis=0) >= 0, gap, np.inf).argmin(axis=1))

    def targets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                search, rows = searched(batch), np.arange(len(batch))
                to_points, ring = search.to_points(split, rows), search.ring(rows)
                held = np.array([split.may_hold(j, to_points, *ring) for j in range(len(split.points))]).T
                yield batch.assign(branches=[np.flatnonzero(h) for h in held])

    def meet(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        search = searched(asked)
        for tree in block["tree"]:
            search.visit(pickle.loads(tree), np.arange(len(asked)))
        q, place = np.nonzero(np.isfinite(search.scores))
        return asked[["anchor", "positive", "score"]].iloc[q].assign(found=search.found[q, place],
                                                                     found_score=search.scores[q, place].astype(np.int64))

    def met(asked: DataFrame, trees: DataFrame, pairs: DataFrame) -> DataFrame:
        """Groups of queries with the blocks that ``pairs`` names for them."""
        left = asked.join(pairs, "team").groupBy("team", "branch", "part")
        right = trees.join(pairs, ["branch", "part"]).select(
            F.col("team").alias("met_by"), F.col("branch").alias("of"), F.col("part").alias("number"), "tree") \
            .groupBy("met_by", "of", "number")
        return left.cogroup(right).applyInPandas(
            lambda a, b: meet(a, b) if len(a) and len(b) else pd.DataFrame(columns=["anchor", "positive", "score", "found", "found_score"]),
            "anchor long, positive long, score long, found long, found_score long")

    first = stored(queries.mapInPandas(starts, f"{QUERY}, start long"), "negatives-queries")
    teams = {r.start: r.n // QUERY_ROWS + 1 for r in first.groupBy("start").agg(F.count(F.lit(1)).alias("n")).collect()}
    team = F.struct("start", F.pmod(F.xxhash64("anchor", "positive"), _looked_up(teams, "start")).alias("number"))
    first = first.withColumn("team", team)
    begun = stored(met(first, index.trees, first.select("team", F.col("start").alias("branch"), F.lit(0).cast("long").alias("part"))
                       .distinct()), "negatives-begun")
    # With k found, only scores from the worst of them on still matter.
    reached = begun.groupBy("anchor", "positive").agg(F.count(F.lit(1)).alias("n"), F.min("found_score").alias("worst"))
    narrowed = first.join(reached, ["anchor", "positive"], "left") \
        .withColumn("low", F.when(F.col("n") >= k, F.greatest("low", "worst")).otherwise(F.col("low"))).drop("n", "worst")
    columns = [f.strip().split()[0] for f in QUERY.split(", ")]
    aimed = stored(narrowed.select(*columns, "start", "team").mapInPandas(
        targets, f"{QUERY}, start long, team struct<start: long, number: long>, branches array<long>"), "negatives-aimed")
    blocks = index.trees.select("branch", "part")
    pairs = aimed.select("team", F.explode("branches").alias("branch")).distinct().join(blocks, "branch") \
        .where("NOT (branch = team.start AND part = 0)")
    found = begun.unionByName(met(aimed, index.trees, pairs))
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("found_score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
         key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best ``negatives`` of
    other labels that score from ``least`` to ``most`` per cent of the positive.

    Components become the integers ``floor(scale * x)``; a score is their inner product. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Ties go to the smaller id. Rows with a null key, label or vector, an empty
    vector, or null or non-finite components take no part. Of rows that share a key, the one with the
    largest label and vector counts. All vectors must have one length. An anchor without positives,
    or without negatives in the range, has no rows.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    codes = F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("double"))
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & finite) \
        .select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), codes.alias("v"),
                is_anchor.alias("asks"))
    table = stored(usable.groupBy("id").agg(F.max(F.struct("label", "v", "asks")).alias("r")).select("id", "r.*"), "negatives-vectors")
    index = _Index(table.select("id", "label", "v"))
    anchors = table.where("asks")
    none = F.lit(0).cast("long")
    near = stored(_search(index, anchors.select(
        F.col("id").alias("anchor"), none.alias("positive"), none.alias("score"), "label", "v",
        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")), positives, alike=True), "negatives-positives")
    ranges = near.select("anchor", F.col("found").alias("positive"), F.col("found_score").alias("score")) \
        .withColumn("low", F.ceil(F.col("score") * least / 100).cast("double")) \
        .withColumn("high", F.floor(F.col("score") * most / 100).cast("double")).where("low <= high")
    queries = ranges.join(anchors.select(F.col("id").alias("anchor"), "label", "v"), "anchor") \
        .select("anchor", "positive", "score", "label", "v", "low", "high")
    return _search(index, queries, negatives, alike=False).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("found").alias("negative_id"), F.col("score").alias("positive_score"), F.col("found_score").alias("negative_score"))
