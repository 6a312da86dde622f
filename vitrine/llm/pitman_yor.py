"""Language-model scores from a hierarchical Pitman-Yor model.

Every word is a context with a restaurant of its own, whose customers are the words that follow
it. When a customer opens a new table there, it sends a customer to the parent that all contexts
share: one restaurant for words as such. Its tables in turn draw their dishes from a model of
spelling: restaurants for the next letter, one for each context of the three letters before it,
sharing parents with shorter contexts. Frequent pairs and words are thus known as wholes, and
rare ones lean on how they are spelt.

Seating is sampled by Gibbs sweeps. Each sweep seats every word's customers again, given the
current spelling model, and then the letters, given the tables that the words sent down. The
sweeps of the burn-in first seat the pairs, given the words. After it, the pairs stay seated, and
the predictive probabilities of the following sweeps are averaged.

In the score, all words not seen in training are one event, "a new word", as in the smoothed word
frequencies it is compared with. What their spelling costs beyond that is reported beside it.

The corpus is read once. Each task replaces words by numbers in blocks of its own. The distinct
words of a block travel to be counted, and its distinct pairs as sorted, compressed arrays. Only the
totals of the pairs travel back, in the same order. Intermediate tables are removed once they are
replaced, so the disk holds the numbered texts and little more than one step's data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shingles import mix
from vitrine.llm.storage import discard, ship_package, stored

BLOCK_CHARACTERS = 1 << 25
#: The tokens of a block are priced about so many at a time.
PRICED_AT_ONCE = 1 << 18
#: Letters: 0 stands before a word, 1 ends it, 2 is any rare byte, the others are common bytes.
#: Tables over a letter and three before it have at most LETTERS ** 4 entries.
LETTERS, CONTEXT = 32, 3
LETTER_DISCOUNT, LETTER_STRENGTH, WORD_STRENGTH, PAIR_STRENGTH = 0.5, 1.0, 10.0, 1.0
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: A row per block: its texts as word numbers, and its words with their counts outside held-out texts.
CODED = "block long, id array<string>, held_out array<boolean>, codes array<binary>, words binary, n binary"
COUNTED = "block long, part int, totals binary, context long, dish long, total long"


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed byte plane by byte plane."""
    size = numbers.dtype.itemsize
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, size).T).tobytes(), 3)


def unpack(packed: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as word numbers, in blocks. The end of a text is the empty word."""
    block = TaskContext.get().partitionId() << 32
    words: defaultdict = defaultdict()
    words.default_factory = words.__len__
    ids, held, coded, learnt, characters = [], [], [], np.zeros(0, np.int64), 0

    def closed() -> pd.DataFrame:
        counts = np.zeros(len(words), np.int64)
        counts[:len(learnt)] = learnt[:len(words)]
        return pd.DataFrame({"block": [block], "id": [ids], "held_out": [held], "codes": [coded],
                             "words": [zstandard.compress(b" ".join(words), 3)], "n": [pack(counts)]})

    for batch in batches:
        for key, text, held_out in zip(batch["id"], batch["t"], batch["held_out"]):
            tokens = text.encode().translate(_LOWER).split()
            tokens.append(b"")
            codes = np.array(list(map(words.__getitem__, tokens)), np.int64)
            ids.append(key)
            held.append(bool(held_out))
            coded.append(pack(codes.astype("<u4")))
            characters += len(text)
            if not held_out:
                if len(learnt) < len(words):
                    learnt = np.concatenate([learnt, np.zeros(2 * len(words) - len(learnt), np.int64)])
                np.add.at(learnt, codes, 1)
            if characters >= BLOCK_CHARACTERS:
                yield closed()
                words.clear()
                ids, held, coded, learnt, characters, block = [], [], [], np.zeros(0, np.int64), 0, block + 1
    if ids:
        yield closed()


def words_of(packed: bytes) -> list[bytes]:
    return zstandard.decompress(packed).split(b" ")


def block_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each word of each block."""
    for batch in batches:
        for row in batch.itertuples():
            yield pd.DataFrame({"word": pd.Series(words_of(row.words), dtype=object), "n": unpack(row.n, "<i8")})


def block_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of each word of each block, with its number there."""
    for batch in batches:
        for row in batch.itertuples():
            ids = word_ids(words_of(row.words))
            yield pd.DataFrame({"b": row.block, "id": ids, "code": np.arange(len(ids), dtype=np.int32)})


def word_ids(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every block."""
    return mix(pd.util.hash_array(np.array(words, dtype=object), categorize=False)).view(np.int64)


def pair_keys(contexts: np.ndarray, dishes: np.ndarray) -> np.ndarray:
    return mix(mix(contexts.view(np.uint64)) + dishes.view(np.uint64))


def distinct(keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys``, sorted, and where each key stands among them. No key exceeds ``most``.

    The place of each key is sorted along with it in the bits that keys leave free. That takes less
    time and memory than a second array for the order, which is needed where the bits are too few.
    """
    bits = len(keys).bit_length()
    if most.bit_length() + bits > 63:
        found, where = np.unique(keys, return_inverse=True)
        return found, where.astype(np.int32)
    keys = keys << bits
    keys += np.arange(len(keys), dtype=np.int32)
    keys.sort()
    places = (keys & ((1 << bits) - 1)).astype(np.int32)
    keys >>= bits
    new = np.append(True, keys[1:] != keys[:-1])
    where = np.empty(len(keys), np.int32)
    where[places] = np.cumsum(new, dtype=np.int32) - 1
    return keys[new], where


class Pairs:
    """The distinct pairs of neighbouring words in a block, dealt into parts.

    Every text ends with the empty word, which is also the context of a first word. So the word
    before each in the row, and the last one for the first, is its context in any order of texts.
    A block has millions of tokens and pairs, so what is kept for each is a 32-bit number.
    """

    def __init__(self, codes: list[bytes], held_out: list[bool], ids: np.ndarray, parts: int):
        texts = [unpack(c, "<u4") for c in codes]
        lengths = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(lengths) - lengths
        self.own = np.concatenate(texts).astype(np.int32)
        del texts
        self.before = np.roll(self.own, 1)
        order = np.argsort(ids).astype(np.int32)
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        keys = (rank * len(ids))[self.before]
        keys += rank[self.own]
        pairs, self.where = distinct(keys, len(ids) ** 2)
        del keys
        self.ids, self.left, self.right = ids, order[pairs // len(ids)], order[pairs % len(ids)]
        self.learnt = np.bincount(self.where[np.repeat(~np.array(held_out, bool), lengths)], minlength=len(pairs)).astype("<i8")
        del pairs
        # What follows a frequent word is spread over eight parts.
        part = mix(ids.view(np.uint64)[self.left] ^ (ids.view(np.uint64) & np.uint64(7))[self.right]) % np.uint64(parts)
        part = part.astype(np.min_scalar_type(parts))
        self.order = np.argsort(part, kind="stable").astype(np.int32)
        self.bounds = np.cumsum(np.append(0, np.bincount(part, minlength=parts)))

    def part(self, number: int) -> np.ndarray:
        """Where the pairs of a part stand, sorted by the hashes of their words."""
        return self.order[self.bounds[number]:self.bounds[number + 1]]


def steps(numbers: np.ndarray) -> np.ndarray:
    return np.diff(numbers.view(np.uint64), prepend=np.uint64(0))


def unsteps(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, "<u8"), dtype=np.uint64).view(np.int64)


def count_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Of the pairs in a part: the totals outside held-out texts for each block, in its order, and the
    pairs that occur there more than once."""
    contexts, dishes = (np.concatenate([unsteps(x) for x in rows[c]]) for c in ("contexts", "dishes"))
    counts = [unpack(x, "<i8") for x in rows["n"]]
    order = np.lexsort((dishes, contexts))
    contexts, dishes = contexts[order], dishes[order]
    new = np.append(True, (contexts[1:] != contexts[:-1]) | (dishes[1:] != dishes[:-1]))
    total = np.add.reduceat(np.concatenate(counts)[order], np.flatnonzero(new))
    back = np.empty(len(order), np.int64)
    back[order] = total[np.cumsum(new) - 1]
    totals = [pack(x) for x in np.split(back, np.cumsum([len(n) for n in counts])[:-1])]
    often = np.flatnonzero(new)[total > 1]
    return pd.concat([pd.DataFrame({"block": rows["block"], "part": rows["part"], "totals": totals}),
                      pd.DataFrame({"context": contexts[often], "dish": dishes[often], "total": total[total > 1]}, dtype="Int64")]) \
        .astype({"block": "Int64", "part": "Int32"})[["block", "part", "totals", "context", "dish", "total"]]


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, keys: np.ndarray) -> np.ndarray:
    """Sample each dish's number of tables.

    The first customer opens a table; customer k + 1 opens another with probability
    pull / (k - discount * tables + pull), where ``pull`` is the restaurant's strength times the
    dish's probability in the parent. From the ninth customer on, small groups are seated at once
    (an eighth of those seated), with the expected number of new tables rounded at random.
    ``keys`` make the draws repeatable.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    seated, step = 1, 0
    live = np.flatnonzero(customers > 1)
    while len(live):
        size = np.minimum(max(1, seated // 8), customers[live] - seated)
        opens = pull[live] / (seated - discount * tables[live] + pull[live])
        luck = (mix(keys[live] + np.uint64(step)) >> np.uint64(11)).astype(np.float64) / 2 ** 53
        tables[live] += np.floor(size * opens + luck)
        seated, step = seated + max(1, seated // 8), step + 1
        live = live[customers[live] > seated]
    return np.minimum(tables, customers)


@dataclass
class Spelling:
    """Probabilities of the next letter: one table for each length of context, as flat arrays."""

    common: np.ndarray  # byte -> letter
    rare: int  # how many bytes share the letter 2
    levels: list[np.ndarray]

    @staticmethod
    def flat(byte_counts: np.ndarray) -> Spelling:
        """All letters equally likely."""
        common = np.full(256, 2)
        top = np.argsort(-byte_counts, kind="stable")[:LETTERS - 3]
        common[top] = np.arange(3, 3 + len(top))
        return Spelling(common, 256 - len(top), [np.full(LETTERS ** (k + 1), 1 / LETTERS) for k in range(CONTEXT + 1)])

    def places(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every letter of every word, its end included: the word's number, the place of
        letter and context in the longest table, and whether the byte is rare."""
        lengths = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        width = lengths + CONTEXT + 1
        starts = np.cumsum(width) - width
        letters = np.zeros(int(width.sum()), np.int64)
        owner = np.repeat(np.arange(len(words)), lengths)
        at = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[owner] + CONTEXT
        letters[at] = self.common[data]
        letters[starts + width - 1] = 1
        code = letters.copy()
        for k in range(1, CONTEXT + 1):
            code[k:] += letters[:-k] * LETTERS ** k
        real = letters > 0
        return np.repeat(np.arange(len(words)), width)[real], code[real], letters[real] == 2

    def chance(self, words: list[bytes]) -> np.ndarray:
        """The probability of each word's spelling."""
        owner, code, rare = self.places(words)
        logs = np.log(self.levels[-1][code]) - rare * np.log(max(self.rare, 1))
        return np.exp(np.maximum(np.bincount(owner, logs, minlength=len(words)), -650.0))

    def resampled(self, code: np.ndarray, n: np.ndarray, sweep: int) -> Spelling:
        """Seat the letters again, longest context first; each table sends a customer to the
        parent."""
        seating = []
        for level in reversed(range(CONTEXT + 1)):
            above = self.levels[level - 1][code % LETTERS ** level] if level else np.full(len(code), 1 / LETTERS)
            room = code // LETTERS
            tables = np.ones(len(code))
            for turn in range(2):
                strength = LETTER_STRENGTH + LETTER_DISCOUNT * np.bincount(room, tables)[room]
                keys = mix(code.astype(np.uint64) * np.uint64(64) + np.uint64(sweep * 8 + level * 2 + turn))
                tables = seat(n, strength * above, LETTER_DISCOUNT, keys)
            seating.append((code, n, tables))
            code, where = np.unique(code % LETTERS ** level, return_inverse=True)
            n = np.bincount(where, tables).astype(np.int64)
        levels: list[np.ndarray] = []
        for level, (code, n, tables) in enumerate(reversed(seating)):
            rooms = LETTERS ** level
            held, opened = np.bincount(code // LETTERS, n, rooms), np.bincount(code // LETTERS, tables, rooms)
            rest = (LETTER_STRENGTH + LETTER_DISCOUNT * opened) / (LETTER_STRENGTH + held)
            parent = np.tile(levels[-1].reshape(-1, LETTERS), (LETTERS, 1)) if level else np.full((1, LETTERS), 1 / LETTERS)
            now = (parent * rest[:, None]).ravel()
            now[code] += (n - LETTER_DISCOUNT * tables) / (LETTER_STRENGTH + held[code // LETTERS])
            levels.append(now)
        return Spelling(self.common, self.rare, levels)


@dataclass
class Sweep:
    """What a sweep's seating of words depends on."""

    number: int
    spelling: Spelling
    tables: float
    discount: float
    customers: int
    spelt_known: float = 0.0  # the spelling model's share on words seen in training

    def for_words(self) -> Sweep:
        """A smaller copy to send to tasks: words need only the table with the longest context."""
        spelling = Spelling(self.spelling.common, self.spelling.rare, [self.spelling.levels[-1].astype(np.float32)])
        return replace(self, spelling=spelling)

    def seating(self, words: list[bytes], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled tables and the probability of the spelling, for each word."""
        spelt = self.spelling.chance(words)
        keys = mix(pd.util.hash_array(np.array(words, dtype=object), categorize=False) + np.uint64(self.number))
        return seat(counts, (WORD_STRENGTH + self.discount * self.tables) * spelt, self.discount, keys), spelt

    def predictive(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """The probability that the next word is each of ``words``; for one not seen in training
        (a count of 0), that it is any such word."""
        tables, spelt = self.seating(words, counts)
        new = WORD_STRENGTH + self.discount * self.tables
        drawn = np.where(counts > 0, spelt, max(1 - self.spelt_known, 1e-9))
        return (np.maximum(counts - self.discount * tables, 0) + new * drawn) / (WORD_STRENGTH + self.customers)


def score(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", burn_in: int = 2,
          samples: int = 3) -> DataFrame:
    """Score every text, learning from those that are not ``held_out``.

    Returns ``key``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    frequencies), ``score`` (under the model) and ``spelling_score`` (log10 probability of the
    spelling of words not seen in training, given that they are new). Perplexity is
    10 ** (-score / n_tokens), or with both scores added if each new word is to count as itself. Null
    texts count as empty and hold only the end. Null keys and repeated rows are scored like any
    other. With nothing to learn from, words are scored by their length alone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(key).cast("string").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.coalesce(F.col(text), F.lit("")).alias("t"))
    coded = stored(texts.mapInPandas(numbered, CODED), "numbered-texts", maxRecordsPerFile=1)
    # A part holds about as many pairs as a block.
    parts = max(coded.count(), 1)

    def block_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                pairs = Pairs(row.codes, row.held_out, word_ids(words_of(row.words)), parts)
                for part in range(parts):
                    at = pairs.part(part)
                    if len(at):
                        yield pd.DataFrame({"part": [part], "block": [row.block], "contexts": [pack(steps(pairs.ids[pairs.left[at]]))],
                                            "dishes": [pack(steps(pairs.ids[pairs.right[at]]))], "n": [pack(pairs.learnt[at])]})

    counted = stored(coded.mapInPandas(block_pairs, "part int, block long, contexts binary, dishes binary, n binary")
                     .groupBy("part").applyInPandas(count_pairs, COUNTED), "counted-pairs")
    pairs = counted.where("total IS NOT NULL").select("context", "dish", "total")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(id=word_ids(list(batch["word"])), chance=0.0, pull=0.0)

    def with_tables(words: DataFrame, seated: DataFrame) -> DataFrame:
        """``words`` with their customers (tables in all contexts) and ``followers`` (tables in
        their own). Both are their count less the customers who joined a table."""
        joined = F.col("total") - F.col("tables")
        sides = F.array(F.struct(F.col("dish").alias("id"), joined.alias("d"), F.lit(0).cast("long").alias("c")),
                        F.struct(F.col("context").alias("id"), F.lit(0).cast("long").alias("d"), joined.alias("c")))
        less = seated.select(F.inline(sides)).groupBy("id").agg(F.sum("d").alias("d"), F.sum("c").alias("c"))
        return stored(words.join(less, "id", "left").select(
            "word", "id", "n", "chance", "pull", (F.col("n") - F.coalesce("d", F.lit(0))).alias("customers"),
            (F.col("n") - F.coalesce("c", F.lit(0))).alias("followers")), "vocabulary")

    def frequencies(table: DataFrame, n: str) -> tuple[int, int, int, int]:
        """The sum of ``n``, and how many rows have any, one and two."""
        return tuple(int(x or 0) for x in table.agg(
            F.sum(n), *[F.count(F.when(c, 1)) for c in (F.col(n) > 0, F.col(n) == 1, F.col(n) == 2)]).first())

    def discount_for(once: int, twice: int) -> float:
        return min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)

    vocabulary = with_tables(coded.select("words", "n").mapInPandas(block_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).mapInPandas(
        hashed, "word binary, n long, id long, chance double, pull double"), pairs.withColumn("tables", F.lit(1).cast("long")))
    tokens, distinct, _, _ = frequencies(vocabulary, "n")
    in_repeated, _, _, twice = frequencies(pairs, "total")
    pair_discount = discount_for(tokens - in_repeated, twice)
    customers, _, once, twice = frequencies(vocabulary, "customers")
    discount = discount_for(once, twice)

    def byte_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = np.bincount(np.frombuffer(b"".join(batch["word"]), np.uint8), minlength=256)
            yield pd.DataFrame({"byte": np.flatnonzero(n), "n": n[n > 0]})

    # At most 256 rows.
    seen = vocabulary.select("word").mapInPandas(byte_counts, "byte int, n long").groupBy("byte").agg(F.sum("n").alias("n")).toPandas()
    n_bytes = np.zeros(256, np.int64)
    n_bytes[seen["byte"]] = seen["n"]
    sweep = Sweep(0, Spelling.flat(n_bytes), float(distinct), discount, customers)
    kept: list[Sweep] = []
    for number in range(1, burn_in + samples + 1):
        current = spark.sparkContext.broadcast(sweep.for_words())

        def offered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                chance = current.value.predictive(list(batch["word"]), batch["customers"].to_numpy())
                yield batch[["word", "id", "n"]].assign(chance=chance, pull=PAIR_STRENGTH + pair_discount * batch["followers"])

        def seated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                contexts, dishes, total, chance, pull = (batch[c].to_numpy() for c in ("context", "dish", "total", "chance", "pull"))
                tables = seat(total, pull * chance, pair_discount, pair_keys(contexts, dishes))
                yield batch[["context", "dish", "total"]].assign(tables=tables.astype(np.int64))

        if number <= burn_in:
            words = stored(vocabulary.mapInPandas(offered, "word binary, id long, n long, chance double, pull double"), "offered-words")
            chosen = pairs.join(words.select(F.col("id").alias("dish"), "chance"), "dish") \
                .join(words.select(F.col("id").alias("context"), "pull"), "context")
            discard(vocabulary)
            vocabulary = with_tables(words, chosen.mapInPandas(seated, "context long, dish long, total long, tables long"))
            discard(words)
            customers = frequencies(vocabulary, "customers")[0]
            sweep = replace(sweep, customers=customers)
            current.destroy()
            current = spark.sparkContext.broadcast(sweep.for_words())

        def letters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                words = list(batch["word"])
                tables, _ = current.value.seating(words, batch["customers"].to_numpy())
                owner, code, _ = current.value.spelling.places(words)
                codes, where = np.unique(code, return_inverse=True)
                yield pd.DataFrame({"code": np.append(codes, -1), "n": np.append(np.bincount(where, tables[owner]), tables.sum())})

        # At most LETTERS ** 4 rows; code -1 counts all tables.
        sent = vocabulary.where("n > 0").mapInPandas(letters, "code long, n double").groupBy("code") \
            .agg(F.sum("n").alias("n")).toPandas()
        current.destroy()
        opened = sent.loc[sent["code"] < 0, "n"].sum()
        sent = sent[(sent["code"] >= 0) & (sent["n"] > 0)].sort_values("code")
        spelling = sweep.spelling.resampled(sent["code"].to_numpy(), sent["n"].to_numpy().astype(np.int64), number)
        sweep = Sweep(number, spelling, float(opened), discount, customers)
        if number > burn_in:
            kept.append(sweep.for_words())
    models = spark.sparkContext.broadcast(kept)

    def spelt_known(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = list(batch["word"])
            yield pd.DataFrame({"model": range(len(models.value)),
                                "share": [m.spelling.chance(words).sum() for m in models.value]})

    shares = vocabulary.where("n > 0").mapInPandas(spelt_known, "model int, share double").groupBy("model") \
        .agg(F.sum("share").alias("share")).collect()
    models.destroy()
    for r in shares:
        kept[r["model"]].spelt_known = r["share"]
    models = spark.sparkContext.broadcast(kept)
    smooth = tokens + 0.5 * (distinct + 1)

    def chances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, known = list(batch["word"]), batch["n"].to_numpy() > 0
            mean = sum(m.predictive(words, batch["customers"].to_numpy()) for m in models.value) / len(models.value)
            spelt = sum(m.spelling.chance(words) / max(1 - m.spelt_known, 1e-9) for m in models.value) / len(models.value)
            yield batch[["id", "n", "chance", "pull", "followers"]].assign(
                model=np.maximum(mean, 1e-300), spelling=np.where(known, 0.0, np.log10(np.maximum(spelt, 1e-300))))

    priced = vocabulary.mapInPandas(chances, "id long, n long, chance double, pull double, followers long, model double, spelling double")
    prices = stored(coded.select("block", "words").mapInPandas(block_places, "b long, id long, code int").join(priced, "id"), "word-prices")
    discard(vocabulary)
    # Neither hashes nor codes may be null here, as pandas would round them to floats.
    totals = counted.where("totals IS NOT NULL").select(
        F.col("block").alias("b"), F.lit(0).cast("long").alias("id"), (-1 - F.col("part")).alias("code"), "totals")

    def total(texts_of_block: pd.DataFrame, known_of_block: pd.DataFrame) -> pd.DataFrame:
        words = known_of_block[known_of_block["code"] >= 0].sort_values("code")
        met = known_of_block[known_of_block["code"] < 0]
        texts = texts_of_block.iloc[0]
        n, model, chance, pull, followers, spelling = (
            words[c].to_numpy(float) for c in ("n", "model", "chance", "pull", "followers", "spelling"))
        pairs = Pairs(texts["codes"], texts["held_out"], words["id"].to_numpy(np.int64), parts)
        customers = np.zeros(len(pairs.learnt), np.int64)
        for part, packed in zip(-1 - met["code"], met["totals"]):
            customers[pairs.part(part)] = unpack(packed, "<i8")
        # These draws are keyed by hashes rounded to 53 bits.
        rounded = pairs.ids.astype(float).astype(np.int64)
        tables = seat(customers, pull[pairs.left] * chance[pairs.right], pair_discount,
                      pair_keys(rounded[pairs.left], rounded[pairs.right]))
        # Customers who count for the pair itself, each table less a discount.
        held = customers - pair_discount * tables
        del customers, tables
        new = PAIR_STRENGTH + pair_discount * followers
        known, base = (n > 0).astype(float), np.log10((n + 0.5) / smooth)
        bounds, sums = np.append(pairs.starts, len(pairs.own)), []
        # Whole texts, about PRICED_AT_ONCE tokens at a time.
        _, at = np.unique(pairs.starts // PRICED_AT_ONCE, return_index=True)
        for one, following in zip(at, np.append(at[1:], len(pairs.starts))):
            first, last = bounds[one], bounds[following]
            own, before = pairs.own[first:last], pairs.before[first:last]
            likely = (held[pairs.where[first:last]] + new[before] * model[own]) / (PAIR_STRENGTH + n[before])
            sums.append([np.add.reduceat(values, pairs.starts[one:following] - first) for values in (
                known[own], base[own], np.log10(np.maximum(likely, 1e-300)), spelling[own])])
        sums = dict(zip(("n_known", "base_score", "score", "spelling_score"), map(np.concatenate, zip(*sums))))
        return pd.DataFrame({"id": texts["id"], "held_out": texts["held_out"],
                             "n_tokens": np.diff(bounds), **sums})

    scored = coded.select("block", "id", "held_out", "codes").groupBy("block") \
        .cogroup(prices.unionByName(totals, allowMissingColumns=True).groupBy("b")) \
        .applyInPandas(total, "id string, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
                              "spelling_score double")
    return scored.select(F.col("id").cast(docs.schema[key].dataType).alias(key), "held_out", "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score", "spelling_score")
