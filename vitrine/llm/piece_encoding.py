"""Sentence-piece encoding in linear time through a table of last tokens.

For merge-type models the encoding of a text's prefix ends in exactly one token, and what comes
before that token is again the encoding of a prefix. So one table over the prefixes is enough: an
automaton lists the vocabulary's pieces ending at each place, and the one that fits behind the
last token of the prefix before it is kept. The ids are read off backwards. A piece fits if the
model, given the two tokens' characters alone, would leave exactly these two tokens.

No piece has a space mark after another character, so texts are cut before each run of spaces
and repeated chunks are looked up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.chunk_encoding import ChunkEncoder
from vitrine.llm.storage import ship_package

MARK = "▁"


class PieceModel:
    """The pieces of a merge-type model and the table-based encoder."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        lib = self.library
        normal = [i for i in range(lib.vocab_size())
                  if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
        self.ids = {lib.id_to_piece(i): i for i in normal}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the characters of both leaves exactly ``left`` and ``right`` (only
        ``right`` if ``left`` is empty)."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > 2_000_000:
                self.pairs.clear()
            known = self.pairs[left, right] = self._merges_apart(left, right)
        return known

    def _merges_apart(self, left: str, right: str) -> bool:
        parts, scores = list(left + right), self.scores
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts == ([left, right] if left else [right])
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def encode_chunk(self, chunk: str) -> bytes:
        """The ids of a chunk in which spaces are marks."""
        last: list[str | None] = [None] * (len(chunk) + 1)
        last[0] = ""
        for end, piece in self.automaton.iter(chunk):
            if last[end + 1] is None:
                start = end + 1 - len(piece)
                if last[start] is None:  # no piece ends there: a character outside the vocabulary
                    last[start] = chunk[start - 1]
                if self.fits(last[start], piece):
                    last[end + 1] = piece
        ids: list[int] = []
        at = len(chunk)
        while at:
            piece = last[at] or chunk[at - 1]
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in reversed(piece.encode())]
            at -= len(piece)
        return np.array(ids[::-1], dtype="<u4").tobytes()


@lru_cache(maxsize=None)
def piece_encoder(path: str) -> tuple[PieceModel, ChunkEncoder]:
    model = PieceModel(path)
    cut = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+").findall

    def split(text: str) -> list[str]:
        return cut(MARK + text.replace(" ", MARK)) if text else []

    return model, ChunkEncoder(split, lambda chunks: map(model.encode_chunk, chunks))


def digests(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text with begin and end ids, and decode it again.

    Returns ``key``, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned 32-bit integers)
    and ``decoded_sha256`` (the decoded text in UTF-8). Null texts count as empty and hold the
    begin and end ids. Null and repeated keys are returned as they are.
    """
    ship_package(docs.sparkSession)
    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, encode = piece_encoder(path)
        first, final = (np.array([i], "<u4").tobytes() for i in (model.library.bos_id(), model.library.eos_id()))
        for batch in batches:
            rows = []
            for k, ids in zip(batch["k"], encode(batch["t"].tolist())):
                ids = first + ids + final
                decoded = model.library.decode(np.frombuffer(ids, "<u4").tolist())
                rows.append((k, len(ids) // 4, sha256(ids).hexdigest(), sha256(decoded.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(key).cast("string").alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t")) \
        .mapInPandas(encoded, "key string, n_tokens long, ids_sha256 string, decoded_sha256 string") \
        .withColumn("key", F.col("key").cast(docs.schema[key].dataType))
