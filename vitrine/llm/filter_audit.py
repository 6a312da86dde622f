"""What each text filter costs, for every order in which the filters can run.

Five filters allow 32 subsets. A document becomes a 32-bit word whose bit S says whether it
survives the subset S. Adding the words up bit by bit gives the survivors of every subset, and all
figures for all 120 orders follow from these 32 sums. The sums are made with carry-save adders:
plain bit operations on whole columns of words, 32 subsets at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import ship_package, stored
from vitrine.llm.text_columns import count_of, let, words

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
#: For each set of failed filters, the word of the subsets that hold none of them.
SURVIVED = [sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)]


def bit_sums(column: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set."""
    sums, weight = np.zeros(32, dtype=np.int64), 1
    while len(column):
        carried = []
        while len(column) >= 3:
            # Three words of a weight become one of that weight and one of twice the weight.
            n = len(column) // 3
            a, b, c = column[:n], column[n:2 * n], column[2 * n:3 * n]
            either = a ^ b
            carried.append(a & b | either & c)
            column = np.concatenate([either ^ c, column[3 * n:]])
        for word in column:
            sums += weight * (int(word) >> np.arange(32) & 1)
        column, weight = np.concatenate(carried) if carried else column[:0], 2 * weight
    return sums


def failures(text: Column) -> Column:
    """The filters among A to D that a text fails, as bits: under 200 words, under half of its words
    distinct, over 3 % capital letters, and any of the characters ``#$%&*|``."""
    few = let(words(text), lambda w: F.when(F.size(w) < 200, 1).otherwise(0)
              + F.when(100 * F.size(F.array_distinct(w)) < 50 * F.size(w), 2).otherwise(0))
    capitals = count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return few + F.when(100 * capitals > 3 * F.length(text), 4).otherwise(0) + F.when(text.rlike(r"[#$%&*|]"), 8).otherwise(0)


def survivors(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """For each value of ``part`` (null: the empty string), the survivors of each subset of filters:
    arrays ``total``, ``good`` and ``toxic`` with a place for each subset.

    Filter E fails a text that equals the text of any smaller key. A row without a key has no smaller
    one and passes it; rows that repeat the smallest key pass it too. A null text counts as empty.
    Of repeated labels the largest counts.
    """
    ship_package(docs.sparkSession)
    content = F.coalesce(F.col(text), F.lit(""))
    judged = stored(docs.select(
        F.col(key).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.xxhash64(content).alias("a"),
        F.xxhash64(F.lit(1), content).alias("b"), failures(content).alias("failed")), "filter-audit")
    # Joined on text and key together, so that the copies of one text spread over all tasks.
    first = judged.where("id IS NOT NULL").groupBy("a", "b").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col(key).alias("id")).agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
                                                       F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    copy = F.when(F.col("id").isNotNull() & F.col("first").isNull(), 16).otherwise(0)
    rows = judged.join(first, ["a", "b", "id"], "left").join(marks, "id", "left").select(
        "part", (F.col("failed") + copy).alias("failed"), F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"))
    table = np.array(SURVIVED, dtype=np.uint32)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.assign(word=table[batch["failed"].to_numpy()])
            found = [(part, *[bit_sums(column.to_numpy()) for column in (
                group["word"], group["word"][group["good"]], group["word"][group["toxic"]])])
                for part, group in batch.groupby("part")]
            yield pd.DataFrame(found, columns=["part", "total", "good", "toxic"])

    sums = rows.mapInPandas(summed, "part string, total array<long>, good array<long>, toxic array<long>")
    each = ["total", "good", "toxic"]
    return sums.groupBy("part").agg(*[F.sum(F.get(m, F.lit(s))).alias(f"{m}{s}") for m in each for s in range(SUBSETS)]) \
        .select("part", *[F.array(*[f"{m}{s}" for s in range(SUBSETS)]).alias(m) for m in each])


def audit(counts: DataFrame) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step`` from the ``survivors`` of every subset.

    ``kept`` after the step, ``removed`` in it, ``redundant`` (fails the step's filter, but was removed
    earlier), ``unique_fails`` (fails this filter only), ``good_lost`` and ``toxic_lost`` (removed in the
    step, by label) and ``shapley`` (removed by this filter, summed over all orders).
    """
    everything = SUBSETS - 1
    steps, removals = [], {f: [] for f in FILTERS}
    for order in permutations(FILTERS):
        before = 0
        for step, f in enumerate(order, 1):
            bit = FILTERS.index(f)
            after = before | 1 << bit
            steps.append(("".join(order), step, bit, before, after))
            removals[f].append((before, after))
            before = after

    def at(counted: str, subset) -> Column:
        return F.get(counted, subset if isinstance(subset, Column) else F.lit(subset))

    def over_all_orders(f: str) -> Column:
        times = {pair: removals[f].count(pair) for pair in removals[f]}
        return sum((n * (at("total", b) - at("total", a)) for (b, a), n in times.items()), F.lit(0))

    alone = F.array(*[at("total", 0) - at("total", 1 << i) for i in range(len(FILTERS))])
    only = F.array(*[at("total", everything - (1 << i)) - at("total", everything) for i in range(len(FILTERS))])
    listed = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, bit int, before int, after int")
    bit = F.col("bit")
    removed = at("total", F.col("before")) - at("total", F.col("after"))
    rows = counts.select("*", alone.alias("alone"), only.alias("only"), F.array(*map(over_all_orders, FILTERS)).alias("all_orders"))
    # The list of steps has 600 rows for any input.
    return rows.crossJoin(F.broadcast(listed)).select(
        "part", "filter_order", "step", at("total", F.col("after")).alias("kept"), removed.alias("removed"),
        (F.get("alone", bit) - removed).alias("redundant"), F.get("only", bit).alias("unique_fails"),
        (at("good", F.col("before")) - at("good", F.col("after"))).alias("good_lost"),
        (at("toxic", F.col("before")) - at("toxic", F.col("after"))).alias("toxic_lost"),
        F.get("all_orders", bit).alias("shapley"))
