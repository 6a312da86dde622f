"""Compressed token files with random access: one wavelet matrix per shard.

A shard holds the token ids of neighbouring documents as bit planes. Plane by plane, from the
highest bit down, ids are stably sorted by that bit, and only the bits are kept, with the number
of ones before every block. That is enough to read the id at a position (access), to count a
token before a position (rank) and to find its n-th occurrence (select), without unpacking the
shard.

Each shard is a Parquet file of one row, so any storage that Spark reads can hold it. Documents
lie in ascending order of their key across the files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.chunk_encoding import word_encoder
from vitrine.llm.storage import partitions_for, ship_package

BLOCK = 512
SHARD = ("part int, part_start long, n_tokens long, keys array<long>, lengths array<long>, "
         "planes array<binary>, ones array<binary>")


class WaveletMatrix:
    """Bit planes over a sequence of ids, the highest bit first."""

    def __init__(self, n: int, planes: list[bytes], ones: list[bytes]):
        self.n = n
        self.bits = [np.unpackbits(np.frombuffer(p, np.uint8), count=n) for p in planes]
        self.before = [np.frombuffer(o, "<u4") for o in ones]
        self.zeros = [n - self._ones(i, n) for i in range(len(planes))]

    @staticmethod
    def build(ids: np.ndarray, depth: int) -> tuple[list[bytes], list[bytes]]:
        """The planes and, per plane, the ones before each block."""
        planes, ones, rest = [], [], ids.astype(np.uint16 if depth <= 16 else np.uint32)
        for bit in reversed(range(depth)):
            plane = (rest >> bit & 1).astype(bool)
            packed = np.packbits(plane)
            words = np.frombuffer(packed.tobytes() + bytes(-len(packed) % (BLOCK // 8)), np.uint64)
            blocks = np.bitwise_count(words).reshape(-1, BLOCK // 64).sum(axis=1)
            planes.append(packed.tobytes())
            ones.append(np.concatenate([[0], np.cumsum(blocks)]).astype("<u4").tobytes())
            # Places first: several times faster than masks on planes without a pattern.
            rest = rest[np.concatenate([np.flatnonzero(~plane), np.flatnonzero(plane)])]
        return planes, ones

    def _ones(self, level: int, i: int) -> int:
        block = i // BLOCK
        return int(self.before[level][block]) + int(self.bits[level][block * BLOCK:i].sum())

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for level, bits in enumerate(self.bits):
            bit = int(bits[i])
            ones = self._ones(level, i)
            i = self.zeros[level] + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, i: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``i`` stand below the last plane."""
        low = 0
        for level in range(len(self.bits)):
            bit = token >> (len(self.bits) - 1 - level) & 1
            a, b = self._ones(level, low), self._ones(level, i)
            low, i = (self.zeros[level] + a, self.zeros[level] + b) if bit else (low - a, i - b)
        return low, i

    def rank(self, token: int, i: int) -> int:
        """How often ``token`` occurs before position ``i``."""
        low, high = self._range(token, i)
        return high - low if token >> len(self.bits) == 0 else 0

    def select(self, token: int, k: int) -> int:
        """The position of occurrence ``k`` of ``token``, from 0; -1 if there are fewer."""
        if k >= self.rank(token, self.n):
            return -1
        at = self._range(token, self.n)[0] + k
        for level in reversed(range(len(self.bits))):
            bit = token >> (len(self.bits) - 1 - level) & 1
            at = self._nth(level, bit, at - self.zeros[level] if bit else at)
        return at

    def _nth(self, level: int, bit: int, k: int) -> int:
        """The position of set (or clear) bit ``k`` of a plane."""
        ones = self.before[level].astype(np.int64)
        counts = ones if bit else np.minimum(np.arange(len(ones)) * BLOCK, self.n) - ones
        block = int(np.searchsorted(counts, k, side="right")) - 1
        found = np.flatnonzero(self.bits[level][block * BLOCK:(block + 1) * BLOCK] == bit)
        return block * BLOCK + int(found[k - counts[block]])

    def ids(self) -> np.ndarray:
        """All ids in order, by undoing the sorts from the last plane up."""
        kind = np.uint16 if len(self.bits) <= 16 else np.uint32
        values = np.zeros(self.n, dtype=kind)
        for level in reversed(range(len(self.bits))):
            bits = self.bits[level].view(bool)
            back = np.empty(self.n, dtype=kind)
            back[np.flatnonzero(~bits)] = values[:self.zeros[level]]
            back[np.flatnonzero(bits)] = values[self.zeros[level]:] | kind(1 << (len(self.bits) - 1 - level))
            values = back
        return values


def write_shards(docs: DataFrame, path: str, vocabulary: str, end_id: int = 1, key: str = "doc_id",
                 text: str = "text", shard_tokens: int = 1 << 20) -> None:
    """Encode every text, append ``end_id`` and write the shards below ``path``.

    Null texts count as empty and hold only the end id. Null keys come first; rows that share a
    key are ordered by their text. A document is never cut, so a shard closes with the document
    that fills it. A shard has as many planes as its largest id has bits. An empty table gives no shards.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, start = word_encoder(vocabulary), TaskContext.get().partitionId(), 0
        keys, lengths, ids, held = [], [], [], 0

        def close() -> pd.DataFrame:
            values = np.frombuffer(b"".join(ids), "<u4")
            planes, ones = WaveletMatrix.build(values, max(1, int(values.max()).bit_length()))
            return pd.DataFrame({"part": [part], "part_start": [start], "n_tokens": [held], "keys": [keys],
                                 "lengths": [lengths], "planes": [planes], "ones": [ones]})

        for batch in batches:
            for k, encoded in zip(batch["k"], encode(batch["t"].tolist())):
                encoded += end
                keys.append(None if pd.isna(k) else int(k))
                lengths.append(len(encoded) // 4)
                ids.append(encoded)
                held += lengths[-1]
                if held >= shard_tokens:
                    yield close()
                    keys, lengths, ids, start, held = [], [], [], start + held, 0
        if held:
            yield close()

    ordered = docs.select(F.col(key).cast("long").alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t")) \
        .withColumn("tie", F.xxhash64("t")) \
        .repartitionByRange(partitions_for(docs.sparkSession), "k", "tie").sortWithinPartitions("k", "tie")
    ordered.select("k", "t").mapInPandas(shards, SHARD) \
        .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files: ``key``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers)."""
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples():
                ids = WaveletMatrix(shard.n_tokens, list(shard.planes), list(shard.ones)).ids().astype("<u4")
                ends = np.cumsum(np.array(shard.lengths, dtype=np.int64))
                starts = ends - np.array(shard.lengths, dtype=np.int64)
                yield pd.DataFrame({
                    "part": shard.part, "key": pd.array([None if pd.isna(k) else int(k) for k in shard.keys], dtype="Int64"),
                    "start": shard.part_start + starts, "n_tokens": ends - starts,
                    "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]})

    ship_package(spark)
    shards = spark.read.schema(SHARD).parquet(path)
    # One row per writing task, so this window stays small.
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("own"))
    before = totals.select(F.col("part").alias("p"), (
        F.sum("own").over(Window.orderBy("part")) - F.col("own")).alias("before"))
    rows = shards.mapInPandas(documents, "part int, key long, start long, n_tokens long, ids_crc32 long")
    return rows.join(before, F.col("part") == F.col("p")) \
        .select("key", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every place of ``token``: ``key`` of the document and ``position`` within it."""
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples():
                matrix = WaveletMatrix(shard.n_tokens, list(shard.planes), list(shard.ones))
                at = np.array([matrix.select(token, k) for k in range(matrix.rank(token, matrix.n))], dtype=np.int64)
                ends = np.cumsum(np.array(shard.lengths, dtype=np.int64))
                doc = np.searchsorted(ends, at, side="right")
                starts = ends - np.array(shard.lengths, dtype=np.int64)
                keys = pd.array([None if pd.isna(k) else int(k) for k in shard.keys], dtype="Int64")
                yield pd.DataFrame({"key": keys[doc], "position": at - starts[doc]})

    ship_package(spark)
    return spark.read.schema(SHARD).parquet(path).mapInPandas(places, "key long, position long")
