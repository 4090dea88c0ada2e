"""Perplexity of texts under a hierarchical Pitman-Yor model of the corpus.

Each word has a restaurant for the words that follow it. All of these draw their dishes
from one restaurant over the vocabulary, and that one from a uniform choice among the known
words and one unknown. How many tables serve each dish is sampled by Gibbs sweeps.

Counts cover every pair of neighbouring words of the training texts. Words that hold at least
KNOWN_SHARE of all tokens are frequent: there is a bounded number of them, so each task knows
their counts, tables and chances. Every token is sent once, to the bucket of its rare word. There
all that is needed about that word is at hand, be it the word itself or the one before it:

* a rare word after a frequent one goes to the bucket of the word,
* a frequent word after a rare one to the bucket of the context,
* two frequent ones to a cell of a grid, so that no word's tokens meet in one task,
* two rare ones to both buckets, each of which adds its part of the chance.

Two rare words have one table per pair, as the chance of a second one is below the square of
KNOWN_SHARE times the number of tokens. For the same reason, a known pair of them owes nothing to
the chance of the word alone. Pairs that hold about PAIR_SHARE of all tokens are counted before they are
sent, and scored where the texts are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bullion.llm import vectors
from bullion.session import materialize

KNOWN_SHARE, PAIR_SHARE = 5e-7, 5e-5
DISCOUNT, STRENGTH = 0.7, 1.0
END = np.uint64(1)

#: Frequent words are numbered by frequency. Others have their hash with the first bit set, and the second one where their bucket holds them as words, not as contexts.
RARE, AS_WORD = np.uint64(1 << 63), np.uint64(1 << 62)

#: `count` is 1 in training texts and 0 in others; tokens that were counted before have no row (-1).
TOKENS = np.dtype([("home", "<u8"), ("other", "<u8"), ("row", "<i8"), ("count", "<i4")])
#: Distinct pairs of a bucket by home, then other: occurrences in training texts, and tokens to score.
PAIRS = np.dtype([("home", "<u8"), ("other", "<u8"), ("count", "<i8"), ("size", "<i4")])


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of each token: lower-cased words between white space, and an end for each text."""
    data, offsets = vectors.text_bytes(column)
    found = vectors.words(data, offsets, vectors.WHITE_SPACE)
    ends = np.searchsorted(found.text, np.arange(len(column)), "right")
    return np.insert(found.text, ends, np.arange(len(column))), np.insert(found.hash, ends, END)


class Vocabulary(NamedTuple):
    """The frequent words by hash, with where each value of a hash's first bits begins, and their numbers; counts by number; and the keys of the frequent pairs."""

    hashes: np.ndarray
    starts: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    pairs: np.ndarray

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        # Hashes are spread evenly, so the place is the start or a few steps after it.
        place, last = self.starts[hashes >> np.uint64(65 - len(self.starts).bit_length())], len(self.hashes) - 1
        before = np.flatnonzero(self.hashes[place] < hashes)
        while len(before := before[place[before] < last]):
            place[before] += 1
            before = before[self.hashes[place[before]] < hashes[before]]
        return np.where(self.hashes[place] == hashes, self.numbers[place], hashes >> np.uint64(2) | RARE)

    def read(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text index, context and word of each token, and the place of its pair among the frequent ones or -1."""
        text, hashes = tokens(column)
        word = self.codes(hashes)
        # The end of a text comes before the first word of the next.
        context = np.concatenate([self.codes(np.array([END])), word[:-1]])
        pair = np.full(len(word), -1)
        # Words of frequent pairs are among the most frequent ones, which have the lowest numbers.
        last_context, last_word = (x.max(initial=0) for x in (self.pairs >> np.uint64(32), self.pairs & np.uint64(0xFFFFFFFF)))
        both = np.flatnonzero((context <= last_context) & (word <= last_word))
        pair[both] = find(self.pairs, pair_keys(context[both], word[both]))
        return text, context, word, pair


def starts(hashes: np.ndarray) -> np.ndarray:
    """Place in the sorted `hashes` where each value of the first bits begins, for about four values a hash."""
    bits = len(hashes).bit_length() + 1
    first = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    return np.minimum(first, len(hashes) - 1).astype(np.int32)


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return context << np.uint64(32) | word


def find(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in the sorted array `known`, or -1."""
    if not len(known):
        return np.full(len(keys), -1)
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[place] == keys, place, -1)


def read_vocabulary(documents: DataFrame) -> tuple[Vocabulary, int, int]:
    """The frequent words and pairs of the texts, and the numbers of all tokens and of all distinct words."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.slices(batches):
            word = tokens(batch.column("text"))[1]
            context = np.concatenate([[END], word[:-1]])
            words, count = np.unique(word, return_counts=True)
            keys = vectors.mixed(context * np.uint64(0x9E3779B97F4A7C15) + word)
            pairs, often = np.unique(keys, return_counts=True)
            # A pair with twice this share of all tokens reaches it in slices that hold half of its tokens or more.
            pairs, often = (x[often >= PAIR_SHARE * len(word)] for x in (pairs, often))
            place, first = find(pairs, keys), np.zeros(len(pairs), np.int64)
            first[place[place >= 0]] = np.flatnonzero(place >= 0)
            columns = np.concatenate([np.zeros(len(words), np.uint64), context[first]]), np.concatenate([words, word[first]]), np.concatenate([count, often])
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in columns], names=["context", "word", "count"])

    counted = documents.select("text").mapInArrow(count_batches, "context long, word long, count long")
    counted = materialize(counted.groupBy("context", "word").agg(F.sum("count").alias("count")))
    all_tokens, types = counted.where("context = 0").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    share = F.when(F.col("context") == 0, KNOWN_SHARE).otherwise(PAIR_SHARE)
    often = counted.where(F.col("count") >= share * all_tokens).toArrow()
    context, word, count = (often.column(c).to_numpy() for c in ("context", "word", "count"))
    context, word = context.view(np.uint64), word.view(np.uint64)
    alone = np.flatnonzero(context == 0)
    alone = alone[np.lexsort((word[alone], -count[alone]))]
    # No word has the hash 0, so its number is never used.
    hashes = np.concatenate([word[alone], np.zeros(1, np.uint64)])
    order = np.argsort(hashes)
    known = Vocabulary(hashes[order], starts(hashes[order]), order.astype(np.uint64), count[alone], np.zeros(0, np.uint64))
    context, word = known.codes(context[context > 0]), known.codes(word[context > 0])
    both = (context < RARE) & (word < RARE)
    return known._replace(pairs=np.sort(pair_keys(context[both], word[both]))), all_tokens, types


def gather_pairs(rows: DataFrame, known: Vocabulary, bucket_count: int) -> DataFrame:
    """(bucket, pairs, rows): the distinct pairs of each bucket, and the rows of their tokens in the same order."""
    side = np.uint64(math.isqrt(bucket_count))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.slices(batches):
            text, context, word, pair = known.read(batch.column("text"))
            row, trained = batch.column("row").to_numpy(), ~batch.column("held_out").to_numpy(zero_copy_only=False)
            often = np.bincount(pair[(pair >= 0) & trained[text]], minlength=len(known.pairs))
            counted, rest = np.flatnonzero(often), np.flatnonzero(pair < 0)
            twice = rest[(word[rest] >= RARE) & (context[rest] >= RARE)]
            found = np.zeros(len(rest) + len(twice) + len(counted), TOKENS)
            parts = found[: len(rest)], found[len(rest) : len(rest) + len(twice)], found[len(rest) + len(twice) :]
            by_word = word[rest] >= RARE
            parts[0]["home"], parts[0]["other"] = np.where(by_word, word[rest] | AS_WORD, context[rest]), np.where(by_word, context[rest], word[rest])
            parts[1]["home"], parts[1]["other"] = context[twice], word[twice]
            parts[2]["home"], parts[2]["other"] = known.pairs[counted] >> np.uint64(32), known.pairs[counted] & np.uint64(0xFFFFFFFF)
            for part, places in zip(parts, (rest, twice)):
                part["row"], part["count"] = row[text[places]], trained[text[places]]
            parts[2]["row"], parts[2]["count"] = -1, often[counted]
            home, other = found["home"], found["other"]
            bucket = np.where(home >= RARE, (home & ~(RARE | AS_WORD)) % np.uint64(bucket_count), home % side * side + other % side)
            yield vectors.scattered(bucket.astype(np.int32), found, vectors.squeezed)

    def gather(table: pa.Table) -> pa.Table:
        found = np.concatenate([vectors.unsqueezed(x.as_py(), TOKENS) for x in table.column("rows")])
        found = found[np.lexsort((found["other"], found["home"]))]
        first = np.flatnonzero(np.concatenate([[True], (found["home"][1:] != found["home"][:-1]) | (found["other"][1:] != found["other"][:-1])]))
        pairs = np.zeros(len(first), PAIRS)
        pairs["home"], pairs["other"] = found["home"][first], found["other"][first]
        pairs["count"], pairs["size"] = np.add.reduceat(found["count"], first, dtype=np.int64), np.add.reduceat(found["row"] >= 0, first, dtype=np.int64)
        rows = found["row"][found["row"] >= 0]
        return pa.table({"bucket": table.column("bucket")[:1], "pairs": pa.array([vectors.squeezed(pairs)], pa.binary()), "rows": pa.array([vectors.squeezed(rows)], pa.binary())})

    dealt = rows.select("row", "held_out", "text").mapInArrow(deal, "bucket int, rows binary")
    return materialize(dealt.groupBy("bucket").applyInArrow(gather, "bucket int, pairs binary, rows binary"))


def seat(counts: np.ndarray, base: np.ndarray, others: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Seats the customers of each dish one after the other while the other dishes' tables stay.

    Returns the tables of each dish and the log weight by which such a seating is proposed too
    rarely. Once 16 sit, they come in groups of up to a sixteenth of those seated.
    """
    tables, weight = np.minimum(counts, 1).astype(float), np.zeros(len(counts))
    # Dishes with customers left have all seated the same number, `now`. Only these are kept at hand.
    waiting, now = np.flatnonzero(counts > 1), 1
    counts, base, others, opened, weights = counts[waiting], base[waiting], others[waiting], tables[waiting], weight[waiting]
    while len(waiting):
        group = max(now // 16, 1)
        new = (STRENGTH + DISCOUNT * (others + opened)) * base
        total = new + now - DISCOUNT * opened
        chance, drawn = new / total, random.random(len(waiting))
        if group == 1:
            weights += np.log(total)
            opened += drawn < chance
        else:
            groups = np.minimum(group, counts - now)
            weights += groups * np.log(total)
            more, many = (drawn < chance).astype(np.int64), np.flatnonzero(groups > 1)
            more[many] = random.binomial(groups[many], np.clip(chance[many], 0, 1))
            opened += more
        now += group
        done = counts <= now
        ready, rest = np.flatnonzero(done), np.flatnonzero(~done)
        if len(ready):
            tables[waiting[ready]], weight[waiting[ready]] = opened[ready], weights[ready]
            waiting, counts, base, others, opened, weights = (x[rest] for x in (waiting, counts, base, others, opened, weights))
    return tables, weight


def reseat(state: tuple[np.ndarray, np.ndarray], counts: np.ndarray, base: np.ndarray, others: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """One Gibbs step for every dish: a new seating, accepted against the old one by weight."""
    tables, weight = seat(counts, base, others, random)
    taken = np.log(random.random(len(counts))) < weight - state[1]
    return np.where(taken, tables, state[0]), np.where(taken, weight, state[1])


def seat_words(customers: np.ndarray, types: int, seated: float | None, random: np.random.Generator) -> np.ndarray:
    """Tables of words in the restaurant over the vocabulary, which has `seated` tables; None: as many for each word as these have."""
    base = np.full(len(customers), 1 / (types + 1))
    state = seat(customers, base, np.full(len(customers), float(seated or types)), random)
    for _ in range(4):
        total = state[0].mean() * types if seated is None and len(customers) else seated
        state = reseat(state, customers, base, np.maximum((total or 0) - state[0], 0), random)
    return state[0]


def word_chances(words: DataFrame, types: int, sweep: int = 0, seated: float | None = None, rest: tuple[float, float] = (0, 0)) -> tuple[DataFrame, float]:
    """Adds each word's `chance` in the restaurant over the vocabulary, by its customers; and the chance of an unknown word.

    `rest` has the customers and tables of words that aren't among these.
    """

    def seat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            # Random numbers of their own for each sweep, partition and batch, and the same ones if a task runs again.
            random = np.random.default_rng((sweep, TaskContext.get().partitionId(), number))
            tables = seat_words(batch.column("customers").to_numpy(), types, seated, random)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables)], names=["word", "count", "customers", "tables"])

    found = materialize(words.select("word", "count", "customers").mapInArrow(seat_batches, "word long, count long, customers long, tables double"))
    sums = found.agg(F.sum("customers"), F.sum("tables")).first()
    total, fresh = STRENGTH + (sums[0] or 0) + rest[0], (STRENGTH + DISCOUNT * ((sums[1] or 0) + rest[1])) / (types + 1)
    return found.select("word", "count", ((F.col("customers") - DISCOUNT * F.col("tables") + fresh) / total).alias("chance")), fresh / total


class Model(NamedTuple):
    """What all tasks know after a sweep: each frequent word's tables as a context and chance as a word, and the vocabulary's customers, tables and chance of an unknown word."""

    served: np.ndarray
    chance: np.ndarray
    customers: float
    seated: float
    unknown: float


class Seating:
    """The pairs of one bucket, with their tables after some sweeps. The same sweeps give the same tables each time."""

    def __init__(self, bucket: int, pairs: np.ndarray, types: int):
        self.bucket, self.types, self.count = bucket, types, pairs["count"]
        home, other = pairs["home"], pairs["other"]
        self.as_word = home >= (RARE | AS_WORD)
        self.context, self.word = np.where(self.as_word, other, home), np.where(self.as_word, home, other)
        self.both_rare = (home >= RARE) & (other >= RARE)
        self.first = np.flatnonzero(np.concatenate([[True], home[1:] != home[:-1]]))
        self.run = np.cumsum(np.concatenate([[0], home[1:] != home[:-1]]))
        self.words = self.as_word[self.first]
        # The tables at the end of a sweep, and their mean over its last samples.
        self.last = self.mean = np.minimum(self.count, 1).astype(float)
        self.seat_rare_words(0, None)

    def of_home(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.first)

    def seat_rare_words(self, sweep: int, seated: float | None) -> None:
        self.customers = self.of_home(self.last)[self.words]
        self.tables = seat_words(self.customers.astype(np.int64), self.types, seated or float(self.types), np.random.default_rng((sweep, self.bucket, 0)))

    def surroundings(self, model: Model) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's tables of its context, and chance of its word alone; of two rare words, only what belongs to their home."""
        served, chance = self.of_home(self.mean)[self.run], np.zeros(len(self.first))
        chance[self.words] = (self.customers - DISCOUNT * self.tables) / (STRENGTH + model.customers) + model.unknown
        chance = chance[self.run]
        known = self.context < RARE
        served[known] = model.served[self.context[known].astype(np.int64)]
        known = self.word < RARE
        chance[known] = model.chance[self.word[known].astype(np.int64)]
        return served, chance

    def sweep(self, number: int, model: Model) -> None:
        served, chance = self.surroundings(model)
        open_ = np.flatnonzero((self.count > 1) & ~self.both_rare)
        count, chance, others = self.count[open_], chance[open_], np.maximum(served - self.mean, 0)[open_]
        random = np.random.default_rng((number, self.bucket, 1))
        state, mean = seat(count, chance, others, random), np.zeros(len(count))
        for _ in range(4):
            state = reseat(state, count, chance, others, random)
            mean += state[0] / 4
        self.last, self.mean = self.last.copy(), self.mean.copy()
        self.last[open_], self.mean[open_] = state[0], mean
        self.seat_rare_words(number + 1, model.seated)

    def values(self, model: Model, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logarithm of each pair's chance, and the training count of its word if this is the word's home, else -1."""
        served, chance = self.surroundings(model)
        of_home = self.of_home(self.count)[self.run]
        known = self.context < RARE
        total = of_home.astype(float)
        total[known] = counts[self.context[known].astype(np.int64)]
        left, own = STRENGTH + DISCOUNT * served, self.count - DISCOUNT * self.mean
        with np.errstate(divide="ignore"):
            whole = np.log10((own + left * chance) / (STRENGTH + total))
            by_context = np.log10(np.where(self.count > 0, own, left) / (STRENGTH + total))
            by_word = np.where(self.count > 0, 0, np.log10(chance))
        return np.where(self.both_rare, np.where(self.as_word, by_word, by_context), whole), np.where(self.as_word, of_home, -1)


def seatings(batches: Iterator[pa.RecordBatch], models: list[Model], types: int) -> Iterator[tuple[Seating, np.ndarray, pa.RecordBatch]]:
    """Each bucket after a sweep by each of the models, with its pairs and its row."""
    for batch in batches:
        for k in range(batch.num_rows):
            pairs = vectors.unsqueezed(batch.column("pairs")[k].as_py(), PAIRS)
            found = Seating(batch.column("bucket")[k].as_py(), pairs, types)
            for number, model in enumerate(models):
                found.sweep(number, model)
            yield found, pairs, batch.slice(k, 1)


def fit(pairs: DataFrame, known: Vocabulary, types: int, sweeps: int = 2) -> tuple[list[Model], np.ndarray]:
    """What all tasks have to know before each sweep and after the last one, and the logarithm of each frequent pair's chance."""
    models: list[Model] = []
    size = len(known.counts)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # By number: customers and tables of frequent words, those of all rare words together, and count and tables of frequent pairs.
        sums = np.zeros((2, size + 1 + len(known.pairs)))
        for found, _, _ in seatings(batches, models, types):
            for line, words, tables in ((0, found.word, found.last), (1, found.context, found.mean)):
                frequent = words < RARE
                sums[line, :size] += np.bincount(words[frequent].astype(np.int64), tables[frequent], size)
            sums[:, size] += found.customers.sum(), found.tables.sum()
            both = np.flatnonzero((found.word < RARE) & (found.context < RARE))
            place = find(known.pairs, pair_keys(found.context[both], found.word[both]))
            both, place = both[place >= 0], place[place >= 0] + size + 1
            sums[0, place] += found.count[both]
            sums[1, place] += found.mean[both]
        some = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[0, some]), pa.array(sums[1, some])], names=["word", "customers", "tables"])

    counts = known.counts
    for sweep in range(sweeps + 1):
        summed = materialize(pairs.select("bucket", "pairs").mapInArrow(add_up, "word long, customers double, tables double").groupBy("word").agg(F.sum("customers").alias("customers"), F.sum("tables").alias("tables")))
        found, sums = summed.toArrow(), np.zeros((2, size + 1 + len(known.pairs)))
        sums[:, found.column("word").to_numpy()] = found.column("customers").to_numpy(), found.column("tables").to_numpy()
        customers, rare_tables = sums[:, size]
        frequent = summed.where(F.col("word") < size).select("word", F.lit(0).cast("long").alias("count"), F.col("customers").cast("long").alias("customers"))
        seated = models[-1].seated if models else float(types)
        chances, unknown = word_chances(frequent, types, sweep, seated, (customers, rare_tables))
        chances, chance = chances.toArrow(), np.full(size, unknown)
        chance[chances.column("word").to_numpy()] = chances.column("chance").to_numpy()
        customers += sums[0, :size].sum()
        tables = (unknown * (STRENGTH + customers) * (types + 1) - STRENGTH) / DISCOUNT
        models = [*models, Model(sums[1, :size], chance, customers, tables, unknown)]
    context, word = (known.pairs >> np.uint64(32)).astype(np.int64), (known.pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
    count, tables = sums[:, size + 1 :]
    left = STRENGTH + DISCOUNT * models[-1].served[context]
    return models, np.log10((count - DISCOUNT * tables + left * models[-1].chance[word]) / (STRENGTH + counts[context]))


def score(spark: SparkSession, documents: DataFrame, held_out: Column) -> DataFrame:
    """Scores every row's whole text by a model of the rows that aren't held out.

    Returns doc_id, held_out, n_tokens, n_known (seen in training), train_tokens, base_score (log10
    probability by add-one word frequencies) and score (by the model). A null text is empty and has
    only its end. Repeated rows are scored, and counted, each. The documents have to come from a
    stored table, which gives its rows in the same order each time.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), held_out.alias("held_out")).withColumn("row", F.monotonically_increasing_id())
    known, all_tokens, types = read_vocabulary(rows.where(~F.col("held_out")))
    # Small buckets cost time and large ones memory.
    bucket_count = max(int(spark.conf.get("spark.sql.shuffle.partitions")), min(all_tokens // 200_000, 256), all_tokens // 2_000_000)
    pairs = gather_pairs(rows, known, bucket_count)
    models, of_pairs = fit(pairs, known, types)
    base_total = np.log10(all_tokens + types + 1)

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sizes of the texts, and what frequent words and pairs add to their scores."""
        of_words = np.log10(known.counts + 1.0)
        for batch in vectors.slices(batches):
            text, _, word, pair = known.read(batch.column("text"))
            n, frequent, found = batch.num_rows, word < RARE, pair >= 0
            sums = np.bincount(text[found], of_pairs[pair[found]], n), np.bincount(text[frequent], of_words[word[frequent].astype(np.int64)], n), np.bincount(text[frequent], minlength=n).astype(float)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "doc_id", "held_out")), pa.array(np.bincount(text, minlength=n)), *(pa.array(x.astype(float)) for x in sums)], names=names)

    def score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, pairs, bucket in seatings(batches, models[:-1], types):
            row, text = np.unique(vectors.unsqueezed(bucket.column("rows")[0].as_py(), np.dtype("<i8")), return_inverse=True)
            value, count = found.values(models[-1], known.counts)
            sums = (np.bincount(text, np.repeat(x, pairs["size"]), len(row)) for x in (value, np.log10(np.maximum(count, 0) + 1.0), count > 0))
            yield pa.RecordBatch.from_arrays([pa.array(row), *(pa.array(x.astype(float)) for x in sums)], names=["row", "score", "base", "known"])

    fields = "row long, doc_id long, held_out boolean, n_tokens long, score double, base double, known double"
    names = [x.split()[0] for x in fields.split(", ")]
    texts = rows.select("row", "doc_id", "held_out", "text").mapInArrow(score_texts, fields)
    parts = texts.unionByName(pairs.mapInArrow(score_pairs, "row long, score double, base double, known double"), allowMissingColumns=True)
    whole = parts.groupBy("row").agg(*(F.max(c).alias(c) for c in ("doc_id", "held_out", "n_tokens")), *(F.sum(c).alias(c) for c in ("score", "base", "known")))
    return whole.select(
        "doc_id", "held_out", "n_tokens", F.col("known").cast("long").alias("n_known"), F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(float(base_total))).alias("base_score"), "score",
    )
