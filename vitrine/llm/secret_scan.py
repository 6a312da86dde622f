"""Secret scan: known shapes plus strings that pass a battery of randomness tests.

Known shapes (assignments to password-like names, access key ids, long hexadecimal strings) are
always reported. Other unbroken runs of letters and digits are candidates. Each gets an encoding
by its alphabet and three tests of how close it is to uniform random characters:

- alphabet: how often two of its characters are equal;
- runs: changes between kinds of characters (capitals, small letters, digits; in numbers, low and
  high digits);
- serial correlation of neighbouring characters.

What ordinary strings score is learnt from the corpus, for each encoding and class of lengths. The
three results are combined with the weights that best tell such strings from random ones, and the
p-value is the chance that an ordinary string comes as close to random. The p-values of the whole
corpus are then cut by the Benjamini-Hochberg rule within each class of lengths, which bounds the
expected share of ordinary strings among those reported.

Everything runs as column expressions and aggregations.
"""

from __future__ import annotations

from functools import reduce
from math import erfc
from operator import add, or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import stored
from vitrine.llm.text_columns import let

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]+"
LONG_HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: (name, what a candidate must match, alphabet in order); the first match counts.
ENCODINGS = (
    ("decimal", "^[0-9]+$", "0123456789"),
    ("hex", "^[0-9a-f]+$", "0123456789abcdef"),
    ("upper_hex", "^[0-9A-F]+$", "0123456789ABCDEF"),
    ("base32", "^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("lower36", "^[a-z0-9]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("upper36", "^[A-Z0-9]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("base62", "^[A-Za-z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    ("base64", "", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
#: What ordinary strings are taken to score before any are seen, and how many seen ones that weighs
#: as much as: equal pairs beyond those of random strings, changes of kind as a share of theirs,
#: correlation; and the standard deviations.
ORDINARY, ORDINARY_SPREAD, ORDINARY_WEIGHT = (0.035, 0.4, 0.45), (0.02, 0.08, 0.15), 10
#: Strings whose three results are this near to random ones (99 % of those are) teach nothing about
#: ordinary strings: the chi-squared quantile for three results.
NEAR_RANDOM = 11.34
LENGTH_CLASSES = (24, 32, 48, 64, 128)
#: Distances from ordinary strings are compared in steps of a twentieth of a standard deviation.
STEPS = 20
#: Neighbours that are a change of kind, by the letters of ``_kinds``. A small letter after a capital
#: goes on with a word, and a separator divides words, so neither counts.
CHANGES = ("aA", "ad", "Ad", "da", "dA", "lh", "hl")
KINDS = ("assign", "access", "hex", "random")
Span = "array<struct<start:int,end:int,kind:int,value:string>>"


def spans(text: Column, pattern: str, kind: str, holds: Column | None = None) -> Column:
    """Non-overlapping matches from the left, with their places in code points.

    Splitting at a pattern and extracting it walk the same matches, so each match starts where
    the gaps and matches before it end.
    """
    def placed(gaps: Column, matches: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(Span).alias("found"))
        steps = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: F.struct(F.length(g).alias("g"), m.alias("m")))
        return F.aggregate(steps, start, lambda s, x: F.struct(
            (s["at"] + x["g"] + F.length(x["m"])).alias("at"),
            F.concat(s["found"], F.array(F.struct(
                (s["at"] + x["g"]).alias("start"), (s["at"] + x["g"] + F.length(x["m"])).alias("end"),
                F.lit(KINDS.index(kind)).alias("kind"), x["m"].alias("value")))).alias("found")), lambda s: s["found"])

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                lambda m: let(F.split(text, pattern, -1), lambda g: placed(g, m)))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(Span))


def known_shapes(text: Column) -> Column:
    return F.concat(
        F.filter(spans(text, ASSIGNMENT, "assign"),
                 lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= 8),
        F.filter(spans(text, ACCESS_KEY, "access"), lambda s: s["end"] - s["start"] >= 16),
        spans(text, LONG_HEX, "hex"))


def _kinds(alphabet: str) -> str:
    """The kind of each character of an alphabet, as one letter."""
    if alphabet.isdigit():
        return "".join("l" if c < "5" else "h" for c in alphabet)
    return "".join("d" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "+" for c in alphabet)


def _random_changes(alphabet: str) -> float:
    """The share of neighbours in a random string that are a change of kind."""
    kinds = _kinds(alphabet)
    return sum(kinds.count(a) * kinds.count(b) for a, b in CHANGES) / len(kinds) ** 2


def randomness(value: Column) -> Column:
    """The results of the three tests (``x0`` to ``x2``) with the string's ``encoding``, its class of
    lengths ``size`` and whether it is ``near`` random. Null for strings that are
    neither digits alone nor hold both digits and letters; they aren't tested."""
    encoding = reduce(lambda rest, i: F.when(value.rlike(ENCODINGS[i][1]), F.lit(i)).otherwise(rest),
                      reversed(range(len(ENCODINGS) - 1)), F.lit(len(ENCODINGS) - 1))

    def of(values: list) -> Column:
        return F.array(*[F.lit(v) for v in values])

    def tested(e: Column) -> Column:
        alphabet, kinds = F.get(of([a for _, _, a in ENCODINGS]), e), F.get(of([_kinds(a) for _, _, a in ENCODINGS]), e)
        k, changes = F.length(alphabet), F.get(of([_random_changes(a) for _, _, a in ENCODINGS]), e)
        plain = F.translate(value, "-_", "+/")
        places = F.transform(F.split(plain, ""), lambda c: F.instr(alphabet, c))

        def results(codes: Column) -> Column:
            n = F.size(codes).cast("double")
            equal = F.aggregate(F.transform(F.array_distinct(codes), lambda c: F.size(F.filter(codes, lambda x: x == c)).cast("double")),
                                F.lit(0.0), lambda total, c: total + c * (c - 1)) / (n * (n - 1))
            pairs = F.transform(F.sequence(F.lit(1), F.size(codes) - 1), lambda i: F.struct(
                F.get(codes, i - 1).alias("a"), F.get(codes, i).alias("b")))
            changed = F.size(F.filter(pairs, lambda p: F.concat(
                F.substring(kinds, p["a"], F.lit(1)), F.substring(kinds, p["b"], F.lit(1))).isin(*CHANGES))) / (n - 1)
            product = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["a"] - (k + 1) / 2) * (p["b"] - (k + 1) / 2))
            return F.struct(equal.alias("x0"), changed.alias("x1"), (product / (n - 1) / ((k * k - 1) / 12)).alias("x2"), n.alias("n"))

        def described(x: Column) -> Column:
            n = x["n"]
            far = (x["x0"] - 1 / k) ** 2 * k * k * n * (n - 1) / (2 * (k - 1)) \
                + (x["x1"] - changes) ** 2 * (n - 1) / (changes * (1 - changes)) + x["x2"] ** 2 * (n - 1)
            size = reduce(add, [(n >= c).cast("int") for c in LENGTH_CLASSES])
            return F.struct(e.alias("encoding"), size.alias("size"), x["x0"].alias("x0"), x["x1"].alias("x1"),
                            x["x2"].alias("x2"), (far <= NEAR_RANDOM).alias("near"))

        return let(let(places, results), described)

    return F.when(value.rlike("[0-9]") & (value.rlike("[A-Za-z]") | value.rlike(ENCODINGS[0][1])), let(encoding, tested))


def _measured(docs: DataFrame, text: str) -> DataFrame:
    """``row``, the known spans and the other candidates with their test results."""
    t = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.struct("*").alias("row"), t.alias("t")).select(
        "row", "t", known_shapes(F.col("t")).alias("known"), spans(F.col("t"), CANDIDATE, "random").alias("other"))
    fresh = F.filter("other", lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return found.select("row", "t", "known", F.transform(fresh, lambda s: F.struct(
        s.alias("span"), randomness(s["value"]).alias("m"))).alias("graded"))


def _weights(tested: DataFrame) -> list[list[float]]:
    """For each encoding and class of lengths: the weights of the three results and a constant that
    give the distance from ordinary strings towards random ones, in standard deviations."""
    axes = ("x0", "x1", "x2")
    seen = {(r["encoding"], r["size"]): r for r in tested.where("NOT near").groupBy("encoding", "size").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(x).alias(x) for x in axes],
        *[F.covar_pop(x, y).alias(x + y) for x in axes for y in axes]).collect()}
    weights = []
    for e, (_, _, alphabet) in enumerate(ENCODINGS):
        random = np.array([1 / len(alphabet), _random_changes(alphabet), 0.0])
        expected = np.array([random[0] + ORDINARY[0], random[1] * ORDINARY[1], ORDINARY[2]])
        for size in range(len(LENGTH_CLASSES) + 1):
            mean, spread = expected, np.diag(np.square(ORDINARY_SPREAD))
            if r := seen.get((e, size)):
                own, share = np.array([r[x] for x in axes]), r["n"] / (r["n"] + ORDINARY_WEIGHT)
                mean = share * own + (1 - share) * expected
                spread = share * np.array([[r[x + y] for y in axes] for x in axes]) + (1 - share) * spread \
                    + share * (1 - share) * np.outer(own - expected, own - expected)
            w = np.linalg.solve(spread, random - mean)
            w /= np.sqrt(w @ spread @ w)
            weights.append([*map(float, w), float(-w @ mean)])
    return weights


def _step(m: Column, weights: list[list[float]]) -> Column:
    """A tested string's distance from ordinary ones, in steps."""
    w = F.get(F.array(*[F.array(*[F.lit(x) for x in row]) for row in weights]), m["encoding"] * (len(LENGTH_CLASSES) + 1) + m["size"])
    return F.floor(STEPS * (w[0] * m["x0"] + w[1] * m["x1"] + w[2] * m["x2"] + w[3])).cast("int")


def accepted_steps(counts: dict[int, dict[int, int]], false_share: float) -> dict[int, int]:
    """The Benjamini-Hochberg cut per length class: the smallest step whose strings may be
    reported, given how many tested strings reached each step."""
    cuts = {}
    for size, steps in counts.items():
        total, reached = sum(steps.values()), 0
        for step in sorted(steps, reverse=True):
            reached += steps[step]
            if erfc(step / STEPS / 2 ** 0.5) / 2 <= false_share * reached / total:
                cuts[size] = step
    return cuts


def scan(docs: DataFrame, text: str = "text", false_share: float = 0.05) -> DataFrame:
    """Every document's secrets.

    Returns ``row`` (the input columns as a struct), ``t`` (its text, empty for null), ``known``
    (spans of known shapes) and ``spans`` (those and the random strings), each sorted by start,
    then kind. Spans are code points, end exclusive. Texts without secrets have empty lists.
    ``false_share`` bounds the expected share of ordinary strings among the random ones. Only
    moments and counts per encoding, length class and step reach the driver.
    """
    measured = _measured(docs, text)
    tested = stored(measured.select(F.explode("graded.m").alias("m")).where("m IS NOT NULL").select("m.*"), "tested-strings")
    weights = _weights(tested)
    results = F.struct("encoding", "size", "x0", "x1", "x2")
    seen = tested.groupBy("size", _step(results, weights).alias("step")).count().collect()
    counts: dict[int, dict[int, int]] = {}
    for r in seen:
        counts.setdefault(r["size"], {})[r["step"]] = r["count"]
    cuts = accepted_steps(counts, false_share)
    random = F.transform(F.filter("graded", lambda g: reduce(
        or_, [(g["m"]["size"] == size) & (_step(g["m"], weights) >= step) for size, step in cuts.items()], F.lit(False))), lambda g: g["span"])
    return measured.select("row", "t", _in_order(F.col("known")).alias("known"),
                           _in_order(F.concat("known", random)).alias("spans"))


def _in_order(found: Column) -> Column:
    """By start, then kind."""
    keyed = F.transform(found, lambda s: F.struct(s["start"], s["kind"], s["end"], s["value"]))
    return F.transform(F.sort_array(keyed), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value")))


def described(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, found: Column, mask: str = "[secret]") -> Column:
    """The text with each span replaced by ``mask``; overlapping spans give one mask."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(s: Column, x: Column) -> Column:
        before = F.concat(s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(mask))
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"),
                        F.when(x["start"] >= s["at"], before).otherwise(s["out"]).alias("out"))

    rebuilt = F.aggregate(found, start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(found) == 0, text).otherwise(rebuilt)
