"""The filter audit against running the filters one after the other. The rows are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from vitrine.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(text: str) -> set[str]:
    words = WORD.findall(text)
    return {f for f, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text) is not None}.items() if fails}


def test_bit_sums_equal_counting():
    words = np.random.default_rng(1).integers(0, 2 ** 32, 1000, dtype=np.uint32)
    for n in (0, 1, 2, 3, 4, 1000):
        assert filter_audit.bit_sums(words[:n]).tolist() == [sum(int(w) >> b & 1 for w in words[:n]) for b in range(32)]


def test_all_orders_equal_filtering_step_by_step(spark):
    draw = random.Random(2)
    base = [f"{a}{b}" for a in "abcdefghijklmnop" for b in "qrstuvwxyz0123456789"]
    texts = [None, "", " \t\n", "UPPER Case"]
    for _ in range(60):
        words = draw.sample(base, draw.choice([150, 250])) * draw.choice([1, 1, 3])
        texts.append(draw.choice(["", "", "# ", "LOUD " * 30]) + " ".join(words))
    texts += draw.choices(texts, k=30)
    rows = [(i, t, draw.choice(["en", "de", None, ""]), "x") for i, t in enumerate(texts)]
    marks = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, len(rows), 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, total string").repartition(4)
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): r[3:] for r in filter_audit.audit(filter_audit.survivors(docs, labels)).collect()}

    seen, fails = set(), {}
    for i, t, *_ in rows:
        fails[i] = failed(t or "") | ({"E"} if (t or "") in seen else set())
        seen.add(t or "")
    expected, removed_by = {}, {}
    for part in {lang or "" for _, _, lang, _ in rows}:
        ids = [i for i, _, lang, _ in rows if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in fails[i]]
                left = [i for i in left if f not in fails[i]]
                expected[part, order, step] = (
                    len(left), len(gone), sum(f in fails[i] for i in ids) - len(gone), sum(fails[i] == {f} for i in ids),
                    sum(marks.get(i, (0, 0))[0] == 1 for i in gone), sum(marks.get(i, (0, 0))[1] == 1 for i in gone))
                removed_by[part, f] = removed_by.get((part, f), 0) + len(gone)
    assert got == {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_rows_without_a_key_and_repeated_rows_are_no_later_copies(spark):
    docs = spark.createDataFrame([(None, "a", "en"), (None, "a", "en"), (3, "a", "en"), (3, "a", "en"), (4, "a", "en")],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = filter_audit.survivors(docs, labels)
    assert counts.first().total[16] == 4
    assert filter_audit.audit(counts.limit(0)).count() == 0
    assert filter_audit.survivors(docs.limit(0), labels).count() == 0
