"""Phrases of up to four words that occur together far more often than their parts do apart.

Phrases grow by one word in each pass over the texts: two phrases that overlap in all but
one word make a longer one, and both must be frequent for it to be. In a task, the phrases
that the last pass found most frequent are ranked, which addresses a pair of them directly:
the plane of rank pairs is cut into tiles, and a tile with many pairs is counted as a dense
matrix. All other pairs are counted as sorted coordinates. Spark adds up the counts of tasks.

A phrase is known by a 64-bit hash of its words and language until it proves frequent. The
table of frequent phrases is never broadcast: tasks get a filter of fixed size, which may let a
rare phrase pass (that only costs traffic), and the hashes of the RANKED most frequent ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bullion.llm import vectors
from bullion.session import materialize

#: Bytes that end a piece of text, and those that end a word.
PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
WORD_ENDS = PIECE_ENDS | np.isin(np.arange(256), list(b" \t"))

RANKED, TILE = 4096, 512
#: Pairs that a task holds before it counts them.
HELD_PAIRS = 1 << 21
FILTER_BITS = 27
#: Parts that the candidates of a language are ranked in before the best of all parts are.
PARTS = 64


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a phrase from those of the phrases without its last and without its first word."""
    return vectors.mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)


def read_words(batch: pa.RecordBatch) -> tuple[vectors.Words, np.ndarray, np.ndarray]:
    """Words of the texts, hashed with their language, and whether the next word is in the same piece; and all bytes in lower case."""
    data, offsets = vectors.text_bytes(batch.column("text"))
    found = vectors.words(data, offsets, WORD_ENDS)
    name, begins = vectors.text_bytes(batch.column("lang"))
    language = vectors.SpanHashes(name).of(begins[:-1], begins[1:])
    piece = np.cumsum(PIECE_ENDS[data], dtype=np.int32)[found.start]
    follows = (found.text[1:] == found.text[:-1]) & (piece[1:] == piece[:-1])
    return found._replace(hash=joined(language[found.text], found.hash)), follows, vectors.LOWER[data]


def phrases(word: np.ndarray, follows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the `size` words from each word on, and whether they are in one piece."""
    phrase, whole = word, np.ones(len(word), bool)
    for _ in range(1, size):
        phrase = joined(phrase[:-1], phrase[1:])
        whole = whole[1:] & follows[: len(phrase)]
    return phrase, whole


def count_words(documents: DataFrame) -> DataFrame:
    """(lang, word, phrase, count) of every word, phrase being its hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.slices(batches):
            found, _, data = read_words(batch)
            hashes, first, counts = np.unique(found.hash, return_index=True, return_counts=True)
            start, size = found.start[first], found.end[first] - found.start[first]
            ends = np.cumsum(size)
            letters = data[np.repeat(start - (ends - size), size) + np.arange(size.sum())]
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            word = pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(found.text[first])), word, pa.array(hashes.view(np.int64)), pa.array(counts)], names=["lang", "word", "phrase", "count"])

    counted = documents.select("lang", "text").mapInArrow(count, "lang string, word string, phrase long, count long")
    return counted.groupBy("lang", "word", "phrase").agg(F.sum("count").alias("count"))


def filter_bits(frequent: DataFrame) -> np.ndarray:
    """Words of 64 bits, one bit set for each phrase by the first FILTER_BITS of its hash."""
    bit = F.shiftrightunsigned("phrase", 64 - FILTER_BITS)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    found = frequent.groupBy(F.shiftrightunsigned(bit, 6).alias("place")).agg(F.bit_or(one).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[found.column("place").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bits


def count_pairs(left: np.ndarray, right: np.ndarray, ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs and their counts. `ranked` holds the hashes of frequent phrases, the most frequent first."""
    order = np.argsort(ranked)

    def rank(hashes: np.ndarray) -> np.ndarray:
        place = order[np.minimum(np.searchsorted(ranked, hashes, sorter=order), len(ranked) - 1)]
        return np.where(ranked[place] == hashes, place, -1)

    across = RANKED // TILE
    i, j = (rank(x) if len(ranked) else np.full(len(x), -1) for x in (left, right))
    tile = np.where((i >= 0) & (j >= 0), i // TILE * across + j // TILE, across * across).astype(np.int16)
    by_tile = np.argsort(tile, kind="stable")
    sizes = np.bincount(tile, minlength=across * across + 1)
    ends = np.cumsum(sizes)
    found, sparse = [], [by_tile[ends[-1] - sizes[-1] :]]
    for t in np.flatnonzero(sizes[:-1]):
        members = by_tile[ends[t] - sizes[t] : ends[t]]
        if len(members) < TILE * TILE // 16:
            sparse.append(members)
            continue
        cells = np.bincount(i[members] % TILE * TILE + j[members] % TILE, minlength=TILE * TILE)
        filled = np.flatnonzero(cells)
        found.append((ranked[t // across * TILE + filled // TILE], ranked[t % across * TILE + filled % TILE], cells[filled]))
    rest = np.concatenate(sparse)
    _, first, count = np.unique(joined(left[rest], right[rest]), return_index=True, return_counts=True)
    found.append((left[rest][first], right[rest][first], count))
    return tuple(np.concatenate(x) for x in zip(*found))


def count_longer(documents: DataFrame, size: int, known: Broadcast, ranked: np.ndarray) -> DataFrame:
    """(left, right, count) of phrases of `size` words, by the two phrases of one word less within them that pass the filter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> pa.RecordBatch:
            pairs = count_pairs(*(np.concatenate(x) for x in zip(*held)), ranked)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in pairs], names=["left", "right", "count"])

        for batch in vectors.slices(batches):
            found, follows, _ = read_words(batch)
            phrase, whole = phrases(found.hash, follows, size - 1)
            bit = phrase >> np.uint64(64 - FILTER_BITS)
            frequent = whole & ((known.value[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1)
            both = np.flatnonzero(frequent[:-1] & frequent[1:] & follows[: max(len(phrase) - 1, 0)])
            held.append((phrase[both], phrase[both + 1]))
            if sum(len(x[0]) for x in held) >= HELD_PAIRS:
                yield counted()
        if held:
            yield counted()

    counts = documents.select("lang", "text").mapInArrow(count, "left long, right long, count long")
    # Tasks have merged what they can, so the counts are dealt out before they are added up.
    return counts.repartition("left", "right").groupBy("left", "right").agg(F.sum("count").alias("count"))


def longer_phrases(counted: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent phrases with their text, and the counts of their beginnings and of their ends, by increasing cut."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
            yield pa.RecordBatch.from_arrays([pa.array(joined(left, right).view(np.int64)), *batch.columns], names=["phrase", "left", "right", "count"])

    named = counted.mapInArrow(name, "phrase long, left long, right long, count long")
    beginning = shorter.select(F.col("phrase").alias("left"), "lang", F.col("text").alias("start"), F.array_append("firsts", F.col("count")).alias("firsts"))
    end = shorter.select(F.col("phrase").alias("right"), "last", F.array_prepend("lasts", F.col("count")).alias("lasts"))
    text = F.concat_ws(" ", "start", "last").alias("text")
    return named.join(beginning, "left").join(end, "right").select("phrase", "left", "right", "lang", text, "last", "count", "firsts", "lasts")


def judged(phrases: DataFrame, longer: DataFrame | None, covered: int) -> DataFrame:
    """The phrases with the score and counts of their weakest cut, but for those that a longer one covers."""
    if longer is not None:
        inner = longer.select(F.explode(F.array("left", "right")).alias("phrase"), F.col("count").alias("outer"))
        phrases = phrases.join(inner.groupBy("phrase").agg(F.max("outer").alias("outer")), "phrase", "left")
        phrases = phrases.where(F.coalesce(100 * F.col("outer") < covered * F.col("count"), F.lit(True)))
    parts = F.arrays_zip("firsts", "lasts")
    share = "cast(2000000 * cast(count as decimal(20, 0)) div (cast(x.firsts as decimal(20, 0)) + x.lasts) as long)"
    phrases = phrases.withColumn("parts", parts)
    cut = F.expr(f"array_min(transform(parts, (x, k) -> struct({share} as score, k, x.firsts as l, x.lasts as r)))")
    return phrases.withColumn("cut", cut).select("lang", F.col("text").alias("phrase"), F.col("count").alias("a"), "cut.l", "cut.r", "cut.score")


def mine_phrases(documents: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Words are lower-cased (A-Z only) and end at white space; a phrase never crosses a punctuation
    mark or a line end. A phrase of two to `longest` words counts if it occurs `least` times (a). It is
    cut in two where that scores least: 2,000,000 * a over the sum of the parts' counts (l, r), rounded down.
    A phrase goes if one with more words holds it in `covered` per cent of its occurrences. n is the number
    of words of the language. Ties go to the higher count, then to the smaller text. A null text is empty,
    a null lang `und`, and repeated rows count each. Other columns don't matter.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = materialize(count_words(texts))
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    none = F.array().cast("array<bigint>")
    levels = [words.where(F.col("count") >= least).select("phrase", "lang", F.col("word").alias("text"), F.col("word").alias("last"), "count", none.alias("firsts"), none.alias("lasts"))]
    for size in range(2, longest + 1):
        shorter = levels[-1]
        known = spark.sparkContext.broadcast(filter_bits(shorter))
        ranked = shorter.orderBy(F.desc("count"), "phrase").limit(RANKED).select("phrase").toArrow().column(0).to_numpy().view(np.uint64)
        counted = materialize(count_longer(texts, size, known, ranked).where(F.col("count") >= least))
        levels.append(materialize(longer_phrases(counted, shorter)))
        known.unpersist()
    found = judged(levels[-1], None, covered)
    for shorter, longer in zip(levels[1:], levels[2:]):
        found = found.union(judged(shorter, longer, covered))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    found = found.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("place") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return found.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
