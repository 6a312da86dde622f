"""License notices found by conditional compression.

A block of text compresses better when the compressor has just read something like it. A block is
the text around words that licenses use, over as many lines as a notice may take. Each notice with
enough of its words in the block is laid beside it word by word, so line breaks and comment marks
don't matter. The passage it matches is compressed once alone and once with the notice as a raw
zstandard dictionary. Of notices that match the same passage, the one that agrees in most words
and then saves most is reported, with the differences in wording.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import ship_package

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met")
_BSD_TWO = (_BSD + ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
            "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")


def _gnu(kind: str, name: str, version: str) -> tuple[str, str]:
    """A short statement and the notice that GNU licenses ask for in each file."""
    return (f"This {kind} is licensed under the {name}, version {version}.",
            f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the {name} as "
            f"published by the Free Software Foundation, either version {version} of the License")


def _creative(code: str, name: str) -> tuple[str, str]:
    return (f"Licensed under CC {code} 4.0.",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.")


#: Standard notices by license identifier.
NOTICES = {
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    "ISC": ("Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                *_gnu("program", "GNU General Public License", "3")),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",
                *_gnu("program", "GNU General Public License", "2")),
    "LGPL-3.0": _gnu("library", "GNU Lesser General Public License", "3"),
    "LGPL-2.1": _gnu("library", "GNU Lesser General Public License", "2.1"),
    "AGPL-3.0": _gnu("program", "GNU Affero General Public License", "3"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", _BSD_TWO),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", _BSD,
                     _BSD_TWO + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission."),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "EPL-2.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0",),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "Zlib": ("Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC0-1.0": ("Licensed under CC0 1.0.", "This work is licensed under the Creative Commons CC0 1.0 Universal License."),
    "CC-BY-4.0": _creative("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}
CANDIDATE = re.compile(r"licen[cs]e|hereby|permission|redistribut|free software|public domain", re.IGNORECASE)
WORD = re.compile(r"[A-Za-z0-9]+(?:\.[A-Za-z0-9]+)*")
#: Characters to each side of a candidate word that may belong to its notice.
REACH = 2 * max(len(notice) for notices in NOTICES.values() for notice in notices)


@dataclass(frozen=True)
class Match:
    """A notice found in a list of words: its place there and how the wording differs."""

    license: str
    first: int
    last: int
    agreeing: int
    saved: float
    missing: str
    added: str


@lru_cache(maxsize=1)
def _notices() -> list[tuple[str, list[str], zstandard.ZstdCompressor]]:
    """Each notice's license, words and a compressor that has read it."""
    def primed(words: list[str]) -> zstandard.ZstdCompressor:
        read = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(level=19, dict_data=read)

    listed = [(name, WORD.findall(notice.lower())) for name, notices in NOTICES.items() for notice in notices]
    return [(name, words, primed(words)) for name, words in listed]


@lru_cache(maxsize=100_000)
def _saved(passage: str, notice: int) -> float:
    """The share of the passage's compressed size that reading the notice first saves."""
    data = passage.encode()
    alone = len(zstandard.ZstdCompressor(level=19).compress(data))
    return 1 - len(_notices()[notice][2].compress(data)) / alone


def _compared(present: list[str], notice: int, agreement: float) -> Match | None:
    """The notice's best place in ``present``, if at least ``agreement`` of its words stand there
    in order. Text around it doesn't count as a difference."""
    name, wanted, _ = _notices()[notice]
    anchor = SequenceMatcher(None, wanted, present, autojunk=False).find_longest_match()
    slack = 2 + len(wanted) // 4
    low = max(0, anchor.b - anchor.a - slack)
    near = present[low:anchor.b - anchor.a + len(wanted) + slack]
    matches = [m for m in SequenceMatcher(None, wanted, near, autojunk=False).get_matching_blocks() if m.size]
    # A few words far from the rest belong to the text around the notice.
    while len(matches) > 1 and matches[1].b - matches[0].b - matches[0].size > matches[0].size:
        del matches[0]
    while len(matches) > 1 and matches[-1].b - matches[-2].b - matches[-2].size > matches[-1].size:
        del matches[-1]
    same = sum(m.size for m in matches)
    if not matches or same < agreement * len(wanted):
        return None
    first, last = matches[0].b, matches[-1].b + matches[-1].size
    kept = {i for m in matches for i in range(m.a, m.a + m.size)}
    held = {i for m in matches for i in range(m.b, m.b + m.size)}
    missing = [w for i, w in enumerate(wanted) if i not in kept]
    added = [near[i] for i in range(first, last) if i not in held]
    saved = _saved(" ".join(near[first:last]), notice)
    return Match(name, low + first, low + last, same - len(missing) - len(added), saved, " ".join(missing), " ".join(added)) \
        if saved > 0 else None


def identify(present: list[str], agreement: float = 0.8) -> list[Match]:
    """All notices in a list of lower-case words, in order."""
    there = set(present)
    likely = [i for i, (_, wanted, _) in enumerate(_notices()) if sum(w in there for w in wanted) >= agreement * len(wanted)]
    present, found = list(present), []
    while matches := [m for i in likely if (m := _compared(present, i, agreement))]:
        best = max(matches, key=lambda m: (m.agreeing, m.saved))
        found.append(best)
        present[best.first:best.last] = [""] * (best.last - best.first)
    return sorted(found, key=lambda m: m.first)


def blocks(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the parts of a text that may hold notices."""
    start = end = -1
    for m in CANDIDATE.finditer(text):
        if end >= 0 and m.start() - REACH > end:
            yield start, end
            start = -1
        start = max(0, m.start() - REACH) if start < 0 else start
        end = min(len(text), m.end() + REACH)
    if end >= 0:
        yield start, end


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The license notices in all texts: ``key``, ``start`` and ``end`` of its lines (code points,
    end exclusive), ``license``, ``saved`` (share of its compressed size that the notice explains),
    ``missing`` and ``added`` words.

    Notices that share a line each get a row. Null and empty texts have no notices; repeated rows
    each report theirs.
    """
    ship_package(docs.sparkSession)

    def notices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for k, t in zip(batch["k"], batch["t"]):
                for start, end in blocks(t):
                    words = list(WORD.finditer(t, start, end))
                    for m in identify([w[0].lower() for w in words]):
                        line = t.rfind("\n", 0, words[m.first].start()) + 1
                        after = t.find("\n", words[m.last - 1].end())
                        rows.append((k, line, after if after >= 0 else len(t), m.license, m.saved, m.missing, m.added))
            yield pd.DataFrame(rows, columns=["key", "start", "end", "license", "saved", "missing", "added"])

    return docs.select(F.col(key).cast("string").alias("k"), F.col(text).alias("t")) \
        .where(F.col("t").rlike(f"(?i){CANDIDATE.pattern}")) \
        .mapInPandas(notices, "key string, start long, end long, license string, saved double, missing string, added string") \
        .select(F.col("key").cast(docs.schema[key].dataType).alias(key), "start", "end", "license", "saved", "missing", "added")
