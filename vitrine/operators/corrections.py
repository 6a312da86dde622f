"""Summaries kept current by corrections.

Facts such as order snapshots arrive in batches, and a newer row replaces the older one with the same
key. Recomputing a summary for every batch would read everything again. Instead each batch notes which
keys it moves, and adds one correction per group: minus what those keys counted before, plus what they
count now. The summary is the sum of all corrections, a few rows per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.sources.tables import append_batch, read_batches


@dataclass(frozen=True)
class Summary:
    """Sums by group over the newest row (by ``version``) of each ``key``, stored below ``root``.

    ``groups`` and ``sums`` name and type the columns, as in ``"year_month string"``. A null version
    counts as the oldest; rows without a key are left out.
    """

    root: str
    key: str
    version: str
    groups: str
    sums: str

    def apply(self, rows: DataFrame, batch: int) -> None:
        """Take in ``rows`` as batch number ``batch``. Rows no newer than the stored ones change
        nothing, and neither does a batch applied again."""
        spark, key, version = rows.sparkSession, self.key, self.version
        groups, sums = StructType.fromDDL(self.groups), StructType.fromDDL(self.sums)
        columns = [key, version, *groups.names, *sums.names]
        row_type = f"struct<{key}: string, {version}: timestamp_ntz, {_fields(groups)}, {_fields(sums)}>"
        moves, path = f"now {row_type}, before {row_type}", f"{self.root}/moves"

        def newest(of: DataFrame, name: str) -> DataFrame:
            best = of.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.max_by(c, F.struct(version)).alias(c) for c in columns[1:]])
            return best.select(key, F.struct(*columns).cast(row_type).alias(name))

        new = newest(rows, "now")
        # Only earlier batches count as known, so a repeated batch finds what it found at first.
        stored = read_batches(spark, path, moves).where(F.col("batch") < batch).select("now.*")
        known = newest(stored.join(new.select(key), key, "left_semi"), "before")
        newer = F.col("before").isNull() | F.coalesce(F.col(f"now.{version}") > F.col(f"before.{version}"), F.col(f"before.{version}").isNull())
        append_batch(new.join(known, key, "left").where(newer).select("now", "before"), path, batch)

        moved = read_batches(spark, path, moves).where(F.col("batch") == batch) \
            .withColumn("id", F.col(f"now.{key}")).dropDuplicates(["id"])
        sides = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("of")),
                                  F.struct(F.lit(-1).alias("sign"), F.col("before").alias("of"))))
        corrections = moved.select(sides.alias("side")).where("side.of IS NOT NULL").select(
            F.struct(*[F.col(f"side.of.{g}") for g in groups.names]).alias("group"),
            *[(F.col("side.sign") * F.col(f"side.of.{s}")).alias(s) for s in sums.names]) \
            .groupBy("group").agg(F.struct(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in sums]).alias("change"))
        append_batch(corrections, f"{self.root}/corrections", batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """The summary after all batches, with the columns ``groups`` and ``sums``."""
        groups, sums = StructType.fromDDL(self.groups), StructType.fromDDL(self.sums)
        stored = read_batches(spark, f"{self.root}/corrections", f"group struct<{_fields(groups)}>, change struct<{_fields(sums)}>")
        return stored.dropDuplicates(["batch", "group"]).groupBy("group") \
            .agg(*[F.sum(f"change.{f.name}").cast(f.dataType).alias(f.name) for f in sums]).select("group.*", *sums.names)


def _fields(of: StructType) -> str:
    return ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in of)
