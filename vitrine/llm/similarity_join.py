"""Groups of texts whose word shingles are similar (Jaccard), found exactly.

1. Equal sets are joined first; from then on each distinct set counts once.
2. All shingles get one order: frequent ones last, the others by length, since long words are
   rare. Similar sets must share one of their first shingles, so only those are indexed, and most
   index lists hold a single set.
3. Sets that share an index list are compared in families. Short signatures tell which of them can
   be similar at all; only their texts are fetched. Within a family the overlaps of one set with
   all others are derived from those of the set before it: only the shingles in which the two
   differ are looked up. Families too long for one task are dealt into blocks that have some
   members in common; a second pass joins groups that such families have left apart.
4. Index lists that still hold sets of different groups are cut into blocks of similar sizes. From
   its own size and position in the list, a set knows which blocks can hold a partner, and skips
   the others. Pairs found there are checked by signature, then by text. Long lists are compared
   tile by tile instead, and only pairs with similar signatures become rows.

Work grows with the number of sets, not with the square of a group's size: pairs inside a
group that is already connected are never formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import components
from vitrine.llm.shingles import folded, measured_shingles, mix, shingle_set, signature
from vitrine.llm.storage import ship_package, stored

#: How many of the most frequent shingles are moved to the end of the order at most (16 bytes each on
#: the driver). The list only makes the index lists shorter; any order gives the same result.
FREQUENT = 1 << 19
#: Sets compared in one task, and those of a long family that are in each of its blocks.
FAMILY_BLOCK, ANCHORS = 512, 16
#: Index lists with more sets than this are compared in tiles of about as many.
LONG_LIST = 128


def similar(shared: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether 100 * intersection >= percent * union."""
    return (100 + percent) * shared >= percent * (size + sizes)


def can_link(sizes: np.ndarray, signatures: list[bytes], percent: int) -> np.ndarray:
    """Which sets can be similar to another one of the list, going by their signatures."""
    widths, can = np.array([len(s) for s in signatures]), np.zeros(len(sizes), bool)
    for width in np.unique(widths):
        # Similar sets have similar sizes, so their signatures are about as long.
        mine = np.flatnonzero((widths >= width) & (percent * widths <= 200 * width))
        mine = mine[np.argsort(widths[mine], kind="stable")]
        bits = folded([signatures[i] for i in mine], width)
        for i in range(min((widths == width).sum(), len(mine) - 1)):
            rest = mine[i + 1:]
            differ = np.bitwise_count(bits[i + 1:] ^ bits[i]).sum(axis=1, dtype=np.int64)
            near = similar((sizes[mine[i]] + sizes[rest] - differ) // 2, sizes[mine[i]], sizes[rest], percent)
            can[rest[near]] = True
            can[mine[i]] |= near.any()
    return can


def near_between(one: list[dict], other: list[dict], percent: int) -> list[tuple[int, int]]:
    """Which sets of two lists can be similar and are in different groups, going by their signatures."""
    width = min(len(x["bits"]) for x in [*one, *other])
    bits, others = (folded([x["bits"] for x in side], width) for side in (one, other))
    sizes, groups = (np.array([x[k] for x in other]) for k in ("n", "c"))
    found = []
    for i, x in enumerate(one):
        differ = np.bitwise_count(others ^ bits[i]).sum(axis=1, dtype=np.int64)
        near = similar((x["n"] + sizes - differ) // 2, x["n"], sizes, percent) & (groups != x["c"])
        found += [(i, j) for j in np.flatnonzero(near)]
    return found


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of its group: sets connected by links within the list."""
    sizes = np.array([len(s) for s in sets])
    tokens, where = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(where, kind="stable")
    holders, counts = owner[order], np.bincount(where, minlength=len(tokens))
    begins = np.cumsum(counts) - counts
    own = np.split(where, np.cumsum(sizes)[:-1])

    def holding(chosen: np.ndarray) -> np.ndarray:
        """How many of the chosen tokens each set holds."""
        lengths = counts[chosen]
        jumps = np.repeat(begins[chosen] - np.cumsum(lengths) + lengths, lengths)
        return np.bincount(holders[jumps + np.arange(len(jumps))], minlength=len(sets))

    group = np.arange(len(sets))
    before, answers = np.empty(0, np.int64), np.zeros(len(sets), np.int64)
    for i in np.argsort(sizes, kind="stable"):
        if (group == group[i]).all():
            break
        fresh, gone = (np.setdiff1d(x, y, assume_unique=True) for x, y in ((own[i], before), (before, own[i])))
        if len(fresh) + len(gone) < len(own[i]):
            answers = answers + holding(fresh) - holding(gone)
        else:
            answers = holding(own[i])
        before = own[i]
        joined = np.unique(group[similar(answers, sizes[i], sizes, percent)])
        group[np.isin(group, joined)] = joined[0]
    return group


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, key: str = "doc_id",
                   text: str = "text", frequent_shingles: int = FREQUENT) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component``, the smallest key that is
    reachable by links (itself included).

    Two texts link if they share at least ``percent`` of the union of their shingles. Texts
    without words are linked with nothing. Rows with a null key have no component. Rows that share
    a key are one node.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("t"))

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, n = np.unique(np.concatenate([shingle_set(t, shingle_words) for t in batch["t"]]), return_counts=True)
            yield pd.DataFrame({"h": hashes[n > 1].view(np.int64), "n": n[n > 1]})

    counts = stored(texts.select("t").mapInPandas(repeated, "h long, n long").groupBy("h").agg(F.sum("n").alias("n")), "shingle-counts")
    # Counts in steps of a quarter of a power of two. The list begins with the first step that fits.
    step, least, listed = F.floor(4 * F.log2("n")), 0, 0
    for r in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        listed += r["count"]
        if listed > frequent_shingles:
            least = r["step"] + 1
            break
    # As Arrow, since rows of Python objects take twenty times the memory.
    frequent = counts.where(step >= least).select("h", "n").toArrow().sort_by("h")
    ranking = spark.sparkContext.broadcast((frequent["h"].to_numpy(), frequent["n"].to_numpy()))

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hot, weight = ranking.value
        for batch in batches:
            rows = []
            for k, t in zip(batch["id"], batch["t"]):
                s, letters = measured_shingles(t, shingle_words)
                n = len(s)
                h = s.view(np.int64)
                if len(hot):
                    at = np.minimum(np.searchsorted(hot, h), len(hot) - 1)
                    heavy = np.where(hot[at] == h, weight[at], 0)
                else:
                    heavy = np.zeros(n, np.int64)
                first = n - -(-percent * n // 100) + 1 if n else 0
                digest = np.array([s.sum(dtype=np.uint64), mix(s ^ np.uint64(n)).sum(dtype=np.uint64)]).tobytes()
                rows.append((k, n, digest, h[np.lexsort((h, -letters, heavy))[:first]], signature(s)))
            yield pd.DataFrame(rows, columns=["id", "n", "digest", "first", "bits"]).astype({"id": "Int64"})

    sets = stored(texts.mapInPandas(indexed, "id long, n long, digest binary, first array<long>, bits binary"), "shingle-sets")
    heads = stored(sets.where("n > 0 AND id IS NOT NULL").groupBy("digest").agg(F.min("id").alias("head")), "set-heads")
    bits = sets.where("n > 0 AND id IS NOT NULL").select("id", "n", "bits")
    distinct = sets.join(heads.withColumnRenamed("digest", "d"), (F.col("digest") == F.col("d")) & (F.col("id") == F.col("head")))
    entries = distinct.select("id", "n", F.posexplode("first").alias("place", "token"))
    # A list matters if it can hold two sets of similar size.
    shared = entries.groupBy("token").agg(F.count(F.lit(1)).alias("holders"), F.min("n").alias("small"), F.max("n").alias("large")) \
        .where((F.col("holders") > 2) | ((F.col("holders") == 2) & (100 * F.col("small") >= percent * F.col("large")))) \
        .select("token", "holders")
    index = stored(entries.join(shared, "token"), "shingle-index")

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        group = linked_groups([shingle_set(t, shingle_words) for t in rows["t"]], percent)
        least = pd.Series(ids).groupby(group).transform("min").to_numpy()
        return pd.DataFrame({"a": ids, "b": least})

    def promising(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for family, block, held in zip(batch["family"], batch["block"], batch["held"]):
                can = can_link(np.array([x["n"] for x in held]), [x["bits"] for x in held], percent)
                rows += [(family, block, held[i]["id"]) for i in np.flatnonzero(can)]
            yield pd.DataFrame(rows, columns=["family", "block", "id"])

    def compared(lists: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Each set's family, its longest list among ``lists``, and the links within families."""
        size = F.col("f.holders")
        blocks = F.ceil(size / FAMILY_BLOCK)
        family = stored(lists.groupBy("id").agg(F.max(F.struct("holders", "token")).alias("f")).select(
            "id", F.col("f.token").alias("family"), F.pmod(F.xxhash64("id"), blocks).alias("block"), blocks.alias("blocks"),
            (F.pmod(F.xxhash64("id", F.lit(1)), size) < ANCHORS).alias("anchor")), "families")
        everywhere = F.when(F.col("anchor"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
        # A list holds the members of a block, whose number is bounded.
        chosen = stored(family.join(bits, "id").select("id", "n", "bits", "family", F.explode(everywhere).alias("block"))
                        .groupBy("family", "block").agg(F.collect_list(F.struct("id", "n", "bits")).alias("held")).where(F.size("held") > 1)
                        .mapInPandas(promising, "family long, block long, id long"), "promising")
        found = chosen.distinct().join(texts, "id").groupBy("family", "block").applyInPandas(links, "a long, b long")
        return family.select("id", "family", "block"), stored(found.where("a <> b"), "links")

    def with_groups(labels: DataFrame) -> DataFrame:
        return index.join(labels, F.col("id") == F.col("node"), "left") \
            .select(*index.columns, F.coalesce("component", "id").alias("c"))

    family, within = compared(index)
    near = components(within)
    apart = with_groups(near).where(F.col("holders") > ANCHORS)
    apart = apart.join(apart.groupBy("token").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low < high"), "token")
    again, between = compared(apart)
    near = components(within.union(between))
    grouped = stored(with_groups(near).join(family, "id").join(
        again.select(F.col("id").alias("i"), F.col("family").alias("family2"), F.col("block").alias("block2")),
        F.col("id") == F.col("i"), "left").drop("i", "holders"), "grouped-index")

    # In a list, each remaining pair has a set outside the list's largest group.
    largest = grouped.groupBy("token", "c").count().groupBy("token") \
        .agg(F.max(F.struct("count", "c")).alias("top"), F.count(F.lit(1)).alias("groups"), F.sum("count").alias("held")) \
        .where("groups > 1").select("token", F.col("top.c").alias("top"), "held")
    # Sizes of one class differ by less than similar sets may, so partners are at most one class away.
    growth = 1.0001 * log(100 / percent) if percent < 100 else 1.0
    mixed = grouped.join(largest, "token").withColumn("class", F.floor(F.log("n") / growth).cast("int"))
    least_size = lambda c: F.exp(c * growth) * 0.999999  # for rounding
    # With what stands after its position, a set can match partners only up to some size.
    blocks = F.filter(F.sequence(F.col("class") - 1, F.col("class") + 1), lambda c:
                      (100 + percent) * (F.col("n") - F.col("place")) >= percent * (F.col("n") + least_size(c)))
    short = mixed.where(F.col("held") <= LONG_LIST)
    one, other = short.where("c <> top").withColumn("block_class", F.explode(blocks)).alias("x"), short.alias("y")
    possible = (F.col("x.token") == F.col("y.token")) & (F.col("x.block_class") == F.col("y.class")) & (F.col("x.c") != F.col("y.c")) \
        & ((F.col("y.c") == F.col("y.top")) | (F.col("x.id") < F.col("y.id"))) \
        & ~((F.col("x.family") == F.col("y.family")) & (F.col("x.block") == F.col("y.block"))) \
        & ~((F.col("x.family2") == F.col("y.family2")) & (F.col("x.block2") == F.col("y.block2"))).eqNullSafe(True) \
        & ((100 + percent) * F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
           >= percent * (F.col("x.n") + F.col("y.n")))
    pairs = one.join(other, possible).select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"),
        F.when(F.col("x.id") < F.col("y.id"), F.col("x.c")).otherwise(F.col("y.c")).alias("ca"),
        F.when(F.col("x.id") < F.col("y.id"), F.col("y.c")).otherwise(F.col("x.c")).alias("cb")).distinct()

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            holds = []
            for one_text, other_text in zip(batch["ta"], batch["tb"]):
                x, y = shingle_set(one_text, shingle_words), shingle_set(other_text, shingle_words)
                holds.append(bool(similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent)))
            yield batch.loc[holds, ["a", "b"]]

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[[bool(can_link(np.array(n), list(b), percent).all())
                             for n, b in zip(zip(batch["na"], batch["nb"]), zip(batch["bitsa"], batch["bitsb"]))], ["a", "b", "ca", "cb"]]

    def with_both(of: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
        for k in "ab":
            side = table.select(F.col("id").alias(f"id{k}"), *[F.col(c).alias(f"{c}{k}") for c in columns])
            of = of.join(side, F.col(k) == F.col(f"id{k}")).drop(f"id{k}")
        return of

    def between_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for one_tile, other_tile in zip(batch["one"], batch["other"]):
                rows = [(x, y) if x["id"] < y["id"] else (y, x) for i, j in near_between(one_tile, other_tile, percent)
                        for x, y in [(one_tile[i], other_tile[j])]]
                yield pd.DataFrame([(x["id"], y["id"], x["c"], y["c"]) for x, y in rows], columns=["a", "b", "ca", "cb"])

    # A tile holds a bounded number of sets. As above, one of a pair is outside the largest group.
    tiles = mixed.where(F.col("held") > LONG_LIST).join(bits.select("id", "bits"), "id") \
        .groupBy("token", "class", (F.col("c") == F.col("top")).alias("in_top"),
                 F.pmod(F.xxhash64("id"), F.ceil(F.col("held") / LONG_LIST)).alias("tile")) \
        .agg(F.collect_list(F.struct("id", "n", "c", "bits")).alias("sets"))
    near_classes = F.sequence(F.col("class") - 1, F.col("class") + 1)
    meet = (F.col("x.token") == F.col("y.token")) & (F.col("x.near_class") == F.col("y.class")) \
        & (F.col("y.in_top") | (F.struct("x.class", "x.tile") <= F.struct("y.class", "y.tile")))
    tiled = tiles.where("NOT in_top").withColumn("near_class", F.explode(near_classes)).alias("x").join(tiles.alias("y"), meet) \
        .select(F.col("x.sets").alias("one"), F.col("y.sets").alias("other")) \
        .mapInPandas(between_tiles, "a long, b long, ca long, cb long").distinct()
    near_pairs = stored(with_both(pairs, bits, "n", "bits").mapInPandas(alike, "a long, b long, ca long, cb long").union(tiled), "near-pairs")
    # Texts without a pair are left out before any shuffle of texts.
    paired = stored(near_pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "paired-sets")
    late = with_both(near_pairs.distinct(), texts.join(paired, "id", "left_semi"), "t") \
        .select(F.col("ca").alias("a"), F.col("cb").alias("b"), "ta", "tb").mapInPandas(verified, "a long, b long")
    merged = components(late).select(F.col("node").alias("c"), F.col("component").alias("whole"))
    groups = near.select(F.col("node").alias("head"), F.col("component").alias("c"))
    of_head = heads.join(groups, "head", "left").withColumn("c", F.coalesce("c", "head")).join(merged, "c", "left") \
        .select(F.col("digest").alias("d"), F.coalesce("whole", "c").alias("component"))
    return sets.join(of_head, F.col("digest") == F.col("d"), "left") \
        .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                F.when(F.col("n") == 0, F.col("id")).when(F.col("id").isNotNull(), F.col("component")).alias("component"))
