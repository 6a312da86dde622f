"""Packing documents into training sequences along a space-filling curve.

Each text becomes a vector of hashed character groups, projected to a few dimensions. A Hilbert
curve through that space gives every document one number, and documents with near numbers are
alike. The corpus is range-sorted by it and cut into full sequences in that order, so a sequence
holds related documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.chunk_encoding import byte_encoder
from vitrine.llm.storage import partitions_for, ship_package, stored

DIMENSIONS, BITS, BUCKETS = 4, 12, 1 << 12
PIECE = ("key long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


@lru_cache(maxsize=1)
def _projection() -> np.ndarray:
    return np.random.default_rng(11).standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32)


def document_point(text: str) -> np.ndarray:
    """The text's place in the projected space, each coordinate from 0 to 2**BITS - 1.

    Counts of hashed groups of four bytes are projected by a fixed random matrix. Dividing by
    the root of their number keeps long and short texts comparable.
    """
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    if len(data) < 4:
        return np.zeros(DIMENSIONS, dtype=np.int64)
    groups = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    counts = np.bincount((groups * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    weights = np.sqrt(counts[used]).astype(np.float32)
    sums = weights @ _projection().take(used, axis=0) / np.sqrt(np.float32(counts.sum()))
    return np.clip((np.tanh(sums / 3) + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """The position of each point (one a row) along the Hilbert curve (Skilling's method)."""
    x = points.T.copy()
    top = 1 << (BITS - 1)
    q = top
    while q > 1:
        p = q - 1
        for i in range(len(x)):
            swap = (x[0] ^ x[i]) & p
            high = (x[i] & q) != 0
            x[0] ^= np.where(high, p, swap)
            x[i] ^= np.where(high, 0, swap)
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    keys = np.zeros(points.shape[0], dtype=np.int64)
    for bit in reversed(range(BITS)):
        for row in x:
            keys = keys << 1 | (row >> bit) & 1
    return keys


def curve_keys(texts: pd.Series) -> pd.Series:
    """Each text's position along the curve."""
    points = [document_point(t) for t in texts]
    return pd.Series(hilbert_keys(np.array(points, dtype=np.int64).reshape(-1, DIMENSIONS)))


def pack(docs: DataFrame, vocabulary: str, end_id: int = 1, key: str = "doc_id", text: str = "text",
         capacity: int = 2048) -> DataFrame:
    """Cut all documents into sequences of at most ``capacity`` ids; one row per piece.

    Returns ``key``, ``start`` (the document's ids before the piece), ``length``, ``ids_crc32``,
    ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` within the sequence.

    Sequences are full, except at the end of each sorted part: what is left there is cut into
    sequences whose lengths are powers of two, so nothing needs padding. A null or empty text is
    its end id alone. ``capacity`` must be a power of two. Rows with null or repeated keys are
    packed like any other.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, sequence = byte_encoder(vocabulary), TaskContext.get().partitionId() << 40
        waiting, held = [], 0  # (key, start, ids, doc_tokens) not yet in a sequence

        def fill(size: int) -> Iterator[tuple]:
            """Take ``size`` ids from what waits, as one sequence."""
            nonlocal sequence, held
            offset, used = 0, 0
            while offset < size:
                k, start, ids, total = waiting[used]
                part = ids[:4 * (size - offset)]
                yield k, start, len(part) // 4, zlib.crc32(part), total, sequence, offset
                offset += len(part) // 4
                if len(part) < len(ids):
                    waiting[used] = k, start + len(part) // 4, ids[len(part):], total
                else:
                    used += 1
            del waiting[:used]
            sequence, held = sequence + 1, held - size

        def frame(rows: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
            return out.astype({"key": "Int64"})

        for batch in batches:
            rows = []
            for k, ids in zip(batch["k"], encode(batch["t"].tolist())):
                ids += end
                waiting.append((None if pd.isna(k) else int(k), 0, memoryview(ids), len(ids) // 4))
                held += len(ids) // 4
                while held >= capacity:
                    rows += fill(capacity)
            yield frame(rows)
        rows = []
        while held:
            rows += fill(1 << (held.bit_length() - 1))
        yield frame(rows)

    placed = docs.select(F.col(key).cast("long").alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t")) \
        .withColumn("place", F.pandas_udf(curve_keys, "long")("t"))
    # Stored, since sorting by range reads the places twice: for the ranges and for the sort.
    ordered = stored(placed, "curve-places").repartitionByRange(partitions_for(docs.sparkSession), "place", "k") \
        .sortWithinPartitions("place", "k")
    return ordered.select("k", "t").mapInPandas(pieces, PIECE)
