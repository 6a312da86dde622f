"""Encoding texts chunk by chunk with a memory of chunks already seen.

A tokenizer that never merges across certain places gives the same ids for a text as for its
chunks one after the other. Words repeat so often that looking chunks up is several times faster
than encoding every text in full.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes, about, that one Python worker spends on known chunks before it drops those not used of late
#: (twice that is held), what a chunk takes besides its characters, and texts encoded at a time.
REMEMBERED, CHUNK_BYTES, TOGETHER = 100_000_000, 200, 256
#: Characters of text that are cut into runs at a time.
TOGETHER_CHARACTERS = 1 << 22


class ChunkEncoder:
    """``split`` cuts a text into chunks, ``learn`` encodes new chunks into bytes of ids.

    Known chunks are kept in two generations. When the young one is full it becomes the old one,
    and chunks still in use move back, so frequent ones are never learnt again. Long chunks, such
    as whole lines of a script without spaces, fill it sooner.
    """

    def __init__(self, split: Callable[[str], list[str]], learn: Callable[[list[str]], Iterable[bytes]],
                 remembered: int = REMEMBERED):
        self.split, self.learn, self.remembered = split, learn, remembered
        self.held = 0
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def __call__(self, texts: Sequence[str]) -> Iterator[bytes]:
        """The ids of each text, as bytes."""
        for at in range(0, len(texts), TOGETHER):
            chunks = [self.split(t) for t in texts[at:at + TOGETHER]]
            known = self.known(set().union(*chunks)).__getitem__
            yield from [b"".join(map(known, c)) for c in chunks]

    def known(self, chunks: set[str]) -> dict[str, bytes]:
        """The ids of these chunks, and maybe of others."""
        if self.held > self.remembered:
            self.old, self.young, self.held = self.young, {}, 0
        new = chunks.difference(self.young)
        again = new.intersection(self.old)
        self.young.update((c, self.old[c]) for c in again)
        fresh = list(new.difference(again))
        self.young.update(zip(fresh, self.learn(fresh)))
        self.held += CHUNK_BYTES * len(new) + 5 * sum(map(len, new))
        return self.young


class WordEncoder(ChunkEncoder):
    """For tokenizers that drop white space: chunks are the runs between it, without the ASCII
    ``marks`` around a word, which are chunks of their own. So a word is learnt once, whatever marks
    follow it.

    Arrow cuts the texts and numbers their distinct runs, so that Python handles each of these once
    for many texts.
    """

    def __init__(self, learn: Callable[[list[str]], Iterable[bytes]], marks: str = "", remembered: int = REMEMBERED):
        super().__init__(str.split, learn, remembered)
        self.mark = np.isin(np.arange(256), list(marks.encode()))

    def __call__(self, texts: Sequence[str]) -> Iterator[bytes]:
        group = np.cumsum([len(t) for t in texts], dtype=np.int64) // TOGETHER_CHARACTERS
        bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for first, last in zip(bounds, bounds[1:]):
            runs, starts = self.runs(pa.array(texts[first:last], pa.large_string()))
            numbered = runs.dictionary_encode()
            distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
            known = self.known(set(distinct))
            ids = pa.array([known[c] for c in distinct], pa.large_binary()).take(numbered.indices)
            places = np.frombuffer(ids.buffers()[1], np.int64)[starts].tolist() if len(ids) else [0] * len(starts)
            data = memoryview(ids.buffers()[2] or b"")
            yield from (bytes(data[a:b]) for a, b in zip(places, places[1:]))

    def runs(self, texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
        """The runs of all texts, and where each text's begin, with their number at the end."""
        split = pc.ascii_split_whitespace(texts)
        visible = split.flatten()
        data, bounds, characters = _bytes(visible)
        mark, letter = self.mark[data], _letter_ends(data)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = letter[:-1] & mark[1:] | mark[:-1] & (letter & (data < 128))[1:]
        cut[bounds] = True
        return _between(cut, characters, bounds[split.offsets.to_numpy()])


def _bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, pa.Buffer]:
    """The bytes of all texts, where each text begins, with their number at the end, and their buffer."""
    _, offsets, characters = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[:len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(characters or b"", np.uint8)[:bounds[-1]], bounds, characters


def _letter_ends(data: np.ndarray) -> np.ndarray:
    """Which bytes end a letter from A to Z, a to z or À to ÿ."""
    letter = (data | 32) - np.uint8(97) < 26
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # × and ÷
    return letter


def _between(cut: np.ndarray, characters: pa.Buffer, starts: np.ndarray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The runs between cuts, and which of them stand at ``starts``."""
    places = np.flatnonzero(cut)
    return pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), characters), np.searchsorted(places, starts)


class ByteEncoder(WordEncoder):
    """For byte-level tokenizers, which keep white space and put a space with the word behind it.

    Texts are cut only where such a tokenizer always cuts, whatever else stands around: behind the
    letters of a word, before white space, and behind a single line end.
    """

    def __init__(self, learn: Callable[[list[str]], Iterable[bytes]], special: Sequence[str], remembered: int = REMEMBERED):
        super().__init__(learn, remembered=remembered)
        self.special = [t.encode() for t in sorted(special, key=len, reverse=True)]

    def runs(self, texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
        data, bounds, characters = _bytes(texts)
        accented = np.zeros(len(data), bool)  # the second byte of a letter from À to ÿ, or of × and ÷
        accented[1:] = data[:-1] == 0xC3
        letter = _letter_ends(data)
        visible = (data > 32) & (data < 127) | accented
        line = data == 10
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = letter[:-1] & ~letter[1:] & (data[1:] < 128) | visible[:-1] & (line | (data == 32))[1:]
        cut[2:-1] |= visible[:-2] & line[1:-1] & (visible & ~accented | (data == 0xC3))[2:]
        self._keep_special(data, bounds, cut)
        cut[bounds] = True
        return _between(cut, characters, bounds)

    def _keep_special(self, data: np.ndarray, bounds: np.ndarray, cut: np.ndarray) -> None:
        """Special tokens are taken out of a text first, so each is a run of its own."""
        whole = data.tobytes()
        if not any(t in whole for t in self.special):
            return
        find = re.compile(b"|".join(map(re.escape, self.special))).finditer
        for first, last in zip(bounds.tolist(), bounds[1:].tolist()):
            for found in find(whole[first:last]):
                a, b = first + found.start(), first + found.end()
                cut[a:b], cut[a], cut[b] = False, True, True


_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]"


def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _library(tokenizer) -> Callable[[list[str]], Iterable[bytes]]:
    """Encodes chunks with the tokenizer.

    A plain word is one piece to the tokenizer, so its letters are normalized from a table and the
    word goes straight to the model, which takes a third of the time.
    """
    model, normalizer, splitter = tokenizer.model, tokenizer.normalizer, tokenizer.pre_tokenizer
    plain = re.compile(f" ?{_LETTERS}+").fullmatch

    def normal(letter: str) -> str:
        return "".join(p for p, _ in splitter.pre_tokenize_str(normalizer.normalize_str(letter) if normalizer else letter))

    table = {i: normal(chr(i)) for i in range(256) if plain(chr(i)) or i == 32}

    def learn(chunks: list[str]) -> Iterable[bytes]:
        words = [c for c in chunks if plain(c)]
        ids = {}
        if words:
            for word, pieces in zip(words, "\n".join(words).translate(table).split("\n")):
                ids[word] = array("I", [t.id for t in model.tokenize(pieces)]).tobytes()
        rest = [c for c in chunks if c not in ids]
        for at in range(0, len(rest), 10_000):
            part = rest[at:at + 10_000]
            for chunk, encoded in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                ids[chunk] = array("I", encoded.ids).tobytes()
        return map(ids.__getitem__, chunks)

    return learn


@lru_cache(maxsize=None)
def word_encoder(path: str) -> ChunkEncoder:
    """For a vocabulary whose tokenizer drops white space and cuts between letters and symbols."""
    tokenizer = _tokenizer(path)
    # An apostrophe may belong to letters, and special tokens stay whole.
    kept = {"'"}.union(*(t.content for t in tokenizer.get_added_tokens_decoder().values()))
    return WordEncoder(_library(tokenizer), "".join(set(string.punctuation) - kept))


@lru_cache(maxsize=None)
def byte_encoder(path: str) -> ChunkEncoder:
    """For a byte-level vocabulary that keeps white space."""
    tokenizer = _tokenizer(path)
    return ByteEncoder(_library(tokenizer), [t.content for t in tokenizer.get_added_tokens_decoder().values()])
