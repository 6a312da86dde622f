"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node of the
    edges ``a``, ``b``.

    Each pass gives a node the smallest label among its neighbours and then the label of its
    label, so long chains shorten quickly. Passes go on until no label changes.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                    .select("node", F.least("node", "near").alias("label")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(near, F.col("node") == F.col("a")).select("node", F.least("label", "near").alias("closer"), "label")
        far = labels.select(F.col("node").alias("n"), F.col("label").alias("further"))
        passed = stored(closer.join(far, F.col("closer") == F.col("n"))
                        .select("node", F.least("closer", "further").alias("next"), "label"), "labels")
        changed = not passed.where("next <> label").isEmpty()
        labels = passed.select("node", F.col("next").alias("label"))
        if not changed:
            return labels.select("node", F.col("label").alias("component"))
