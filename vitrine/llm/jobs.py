"""The operators applied to the tables of a folder.

Every job is a function ``job(spark, source)``; ``source`` holds ``documents.parquet`` and the
other tables. Each returns one row per document, or as its docstring says.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    curve_packing,
    filter_audit,
    license_scan,
    piece_encoding,
    pitman_yor,
    quality_rules,
    rule_classifier,
    secret_scan,
    sharding,
    similarity_join,
    token_files,
    vector_search,
)
from vitrine.session import new_run_dir


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, parts: int = 5) -> Column:
    """A stable fold of a row: the CRC-32 of its key as text, modulo ``parts``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts


def quality_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Text statistics and whether each document is kept by the quality rules."""
    judged = quality_rules.screen(table(spark, source, "documents"), keep=["doc_id"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """A quality score from 0 to 1, learnt from four fifths of the labelled documents."""
    scored = rule_classifier.score(table(spark, source, "documents"), table(spark, source, "labels"),
                                   held_out=fold("doc_id") == 0, keep=["doc_id"])
    return scored.select("row.doc_id", (fold("row.doc_id") == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """The secrets in each document, by kind, with their places."""
    found = secret_scan.scan(table(spark, source, "documents").select("doc_id", "text"))

    def number(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")

    return found.select("row.doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"),
                        number("hex").alias("n_hex"), F.sha2(secret_scan.described(F.col("known")), 256).alias("base_sha256"),
                        secret_scan.described(F.col("spans")).alias("spans"))


def token_shards(spark: SparkSession, source: str) -> DataFrame:
    """All documents encoded into compressed token files, and described as read back from them."""
    path = new_run_dir(spark, "token-shards")
    token_files.write_shards(table(spark, source, "documents"), path, vocabulary("word_bpe_49k.json"))
    return token_files.read_documents(spark, path).withColumnRenamed("key", "doc_id")


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 ids, alike documents together."""
    pieces = curve_packing.pack(table(spark, source, "documents"), vocabulary("byte_bpe_50k.json"))
    return pieces.withColumnRenamed("key", "doc_id")


def piece_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Each document's sentence-piece ids and its text decoded from them, as digests."""
    return piece_encoding.digests(table(spark, source, "documents"), vocabulary("piece_bpe_32k.model")) \
        .withColumnRenamed("key", "doc_id")


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """The license notices in the documents, one row each."""
    return license_scan.scan(table(spark, source, "documents"))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    return vector_search.search(table(spark, source, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Documents grouped by links between texts that share 85 % of their four-word shingles."""
    return similarity_join.similar_groups(table(spark, source, "documents"), shingle_words=4, percent=85) \
        .withColumnRenamed("component", "component_id")


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Log probabilities of all documents, learnt from four fifths of them."""
    return pitman_yor.score(table(spark, source, "documents"), held_out=fold("doc_id") == 1)


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """All documents dealt into 16 shards of nearly equal bytes, tokens and rows."""
    dealt = sharding.assign(table(spark, source, "documents"), shards=16, keep=["doc_id"])
    return dealt.select("row.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "tokens")


def filter_costs(spark: SparkSession, source: str) -> DataFrame:
    """What five text filters remove in each language, for every order of the filters."""
    return filter_audit.audit(filter_audit.survivors(table(spark, source, "documents"), table(spark, source, "labels")))
