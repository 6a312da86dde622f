"""Prepare a corpus for training: from raw documents to packed sequences.

Every stage takes ``(spark, docs, source)``, where ``docs`` is what the stage before it kept and
``source`` the folder of the input tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import curve_packing, quality_rules, rule_classifier, secret_scan, similarity_join
from vitrine.llm.jobs import table, vocabulary
from vitrine.llm.storage import stored


def keep_ordinary(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that the quality rules reject, those without text included."""
    return quality_rules.screen(docs).where("kept").select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3. Without usable labels all stay."""
    return rule_classifier.score(docs, table(spark, source, "labels")).where("score >= 0.3").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that lack an id or share one are told apart by their texts: equal rows count as one, and of a
    group that also holds ordinary documents, one of those stays. An empty table stays empty.
    """
    reused = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                    .select(F.col("doc_id").alias("reused")), "reused-ids")
    rows = docs.select(F.struct("*").alias("row")).join(reused, F.col("row.doc_id") == F.col("reused"), "left")
    odd = F.col("row.doc_id").isNull() | F.col("reused").isNotNull()
    # Above all ordinary ids.
    by_text = F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(1 << 61)) + F.lit(1 << 62)
    nodes = rows.select("row", F.col("row.text").alias("text"), odd.alias("odd"),
                        F.when(odd, by_text).otherwise(F.col("row.doc_id")).alias("node"))
    groups = similarity_join.similar_groups(nodes, key="node")
    # Stored, so that Spark knows its size: while it is small, the texts need no shuffle to leave it out.
    others = stored(groups.where("node <> component").select(F.col("node").alias("other")).distinct(), "near-duplicates")
    kept = nodes.join(others, F.col("node") == F.col("other"), "left_anti")
    return kept.where("NOT odd").unionByName(kept.where("odd").dropDuplicates(["node"])).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replace secrets in the texts by a mask; a null text without secrets stays null."""
    found = secret_scan.scan(docs)
    clean = F.when(F.size("spans") > 0, secret_scan.masked(F.col("t"), F.col("spans"))).otherwise(F.col("row.text"))
    columns = {"text": clean, "n_chars": F.when(F.size("spans") > 0, F.length(clean)).otherwise(F.col("row.n_chars"))}
    return found.select(*[columns.get(c, F.col(f"row.`{c}`")).cast(t).alias(c) for c, t in docs.dtypes])


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Pack the documents into training sequences, alike ones together. A null text is its end mark alone."""
    return curve_packing.pack(docs, vocabulary("byte_bpe_50k.json")).withColumnRenamed("key", "doc_id")


STAGES = [
    ("quality rules", keep_ordinary),
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored in the shared
    folder and read by the next."""
    docs = table(spark, source, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source), name.replace(" ", "-"))
    return docs
