"""Quality classifier: a sparse ensemble of readable rules.

Trees over text statistics are cut into their paths. Each path is a
conjunction of thresholds ("few capitals and many repeated words"). A logistic regression with
an L1 penalty keeps the few rules that matter, and the result is compiled into one Spark column
expression, so scoring a corpus runs no Python.
"""

from __future__ import annotations

import re
from functools import reduce
from math import log
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm import text_columns as tc
from vitrine.llm.quality_rules import CAPITALS, MARKS
from vitrine.llm.storage import stored

#: A condition is (statistic, "<=" or ">", threshold); a rule is a tuple of conditions.
Condition = tuple[str, str, float]
Rule = tuple[Condition, ...]

STATISTICS = ("log_words", "word_length", "capitals", "marks", "exclamations", "symbols", "bars", "digits",
              "echoes", "distinct", "log_lines", "repeated_lines")


def with_statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (input columns, or only ``keep``, as a struct) and the text's statistics."""
    t = F.coalesce(F.col(text), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in keep]) if keep else F.struct("*")
    base = docs.select(row.alias("row"), t.alias("t")).select(
        "row", "t", tc.words(F.col("t")).alias("w"), tc.lines(F.col("t")).alias("l"),
        tc.visible_length(tc.words(F.col("t"))).alias("visible"))
    visible = F.greatest(F.col("visible"), F.lit(1))
    n = F.greatest(F.size("w"), F.lit(1))
    n_lines = F.greatest(F.size("l"), F.lit(1))
    echoes = tc.let(F.col("w"), lambda w: F.size(F.filter(w, lambda x, i: F.get(w, i - 1).eqNullSafe(x))))
    return base.select(
        "row",
        F.log1p(F.size("w")).alias("log_words"),
        (F.col("visible") / n).alias("word_length"),
        (tc.count_of(F.col("t"), CAPITALS) / visible).alias("capitals"),
        (tc.count_of(F.col("t"), MARKS) / visible).alias("marks"),
        (tc.count_of(F.col("t"), "!") / visible).alias("exclamations"),
        (tc.count_of(F.col("t"), "#*$%&<>") / visible).alias("symbols"),
        (tc.count_of(F.col("t"), "|") / visible).alias("bars"),
        (tc.count_of(F.col("t"), "0123456789") / visible).alias("digits"),
        (echoes / n).alias("echoes"),
        (F.size(F.array_distinct("w")) / n).alias("distinct"),
        F.log1p(F.size("l")).alias("log_lines"),
        (tc.repeated_items(F.col("l")) / n_lines).alias("repeated_lines"))


def paths(tree_text: str, names: tuple[str, ...]) -> list[Rule]:
    """The root-to-node paths of trees printed by Spark, each as a rule."""
    found: list[Rule] = []
    above: list[Condition] = []
    for line in tree_text.splitlines():
        split = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if "Tree " in line:
            above = []
        if not split:
            continue
        depth = len(split[1])
        above = [c for c in above if c[0] < depth] + [(depth, (names[int(split[2])], split[3], float(split[4])))]
        found.append(tuple(c[1] for c in above))
    return found


def condition_column(rule: Rule) -> Column:
    """The rule as a number: 1 where all its conditions hold, else 0."""
    tests = [F.col(name) <= limit if sign == "<=" else F.col(name) > limit for name, sign, limit in rule]
    return reduce(and_, tests).cast("double")


def fit(labelled: DataFrame, label: str = "label", trees: int = 24, depth: int = 3,
        penalty: float = 0.002, seed: int = 7) -> tuple[float, list[tuple[float, Rule]]]:
    """Fit on rows of statistics with a 0/1 ``label``; returns the intercept and weighted rules.

    Without rows of both labels there is nothing to tell apart: the intercept then is the log
    odds of the labels seen, smoothed by one row each, and there are no rules.
    """
    counts = labelled.groupBy(label).count().collect()
    seen = {int(r[0]): r[1] for r in counts}
    if len(seen) < 2:
        return log((seen.get(1, 0) + 1) / (seen.get(0, 0) + 1)), []
    table = VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(labelled)
    forest = RandomForestClassifier(labelCol=label, featuresCol="statistics", numTrees=trees, maxDepth=depth,
                                    featureSubsetStrategy="onethird", seed=seed).fit(table)
    rules = list(dict.fromkeys(paths(forest.toDebugString, STATISTICS)))
    if not rules:
        return log((seen[1] + 1) / (seen[0] + 1)), []
    fired = labelled.select(label, F.array(*[condition_column(r) for r in rules]).alias("fired"))
    model = LogisticRegression(labelCol=label, featuresCol="rules", elasticNetParam=1.0, regParam=penalty,
                               standardization=False, maxIter=200) \
        .fit(fired.select(label, array_to_vector("fired").alias("rules")))
    weights = model.coefficients.toArray()
    return float(model.intercept), [(float(w), r) for w, r in zip(weights, rules) if w != 0]


def score_column(intercept: float, rules: list[tuple[float, Rule]]) -> Column:
    """The probability of label 1 as one column expression over the statistics."""
    odds = reduce(add, [F.lit(weight) * condition_column(rule) for weight, rule in rules], F.lit(intercept))
    return 1 / (1 + F.exp(-odds))


def score(docs: DataFrame, labels: DataFrame, target: str = "quality", key: str = "doc_id", text: str = "text",
          held_out: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """``row`` (input columns, or only ``keep``, as a struct) and ``score``, the probability that
    ``target`` is 1.

    ``labels`` holds ``key`` and ``target``; keys for which ``held_out`` is true are not learnt
    from. Null keys and null labels teach nothing. A key labelled more than once counts once,
    with its most frequent label (1 in a tie). Null and empty texts are scored like any other.
    """
    measured = stored(with_statistics(docs, text, keep), "classifier-statistics")
    known = (labels if held_out is None else labels.where(~held_out)) \
        .select(F.col(key).alias("k"), F.col(target).alias("label")) \
        .where(F.col("k").isNotNull() & F.col("label").isNotNull())
    known = known.groupBy("k").agg((F.avg("label") >= 0.5).cast("double").alias("label"))
    labelled = stored(measured.join(known, F.col(f"row.`{key}`") == F.col("k")).select("label", *STATISTICS),
                      "classifier-training")
    intercept, rules = fit(labelled)
    return measured.select("row", score_column(intercept, rules).alias("score"))
