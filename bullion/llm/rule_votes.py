"""Text quality by weak supervision, in DataFrame operations only.

Each rule looks at one property of a text and votes for good, for bad, or not at all. Nobody
says which texts are good: expectation maximisation finds out how often each rule is right about
good and about bad texts from how the rules agree. It works on the distinct combinations of votes,
of which there are at most 3 to the number of rules, however many texts there are. The
votes, weighed by these accuracies, give the probability that a text is good.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bullion.session import materialize

#: White space between words: blank, tab, line feed, vertical tab, form feed, return.
SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5

#: The rules draw their lines far outside ordinary prose: so rarely, at most, does a good text get a vote for bad.
FALSE_ALARMS = 0.001

#: When each rule votes for good and for bad. In between, and where a text has no words, it abstains.
RULES = {
    "length": ("n_words >= 50", "n_words < 10"),
    "word_length": ("try_divide(word_chars, n_words) between 3 and 9", "try_divide(word_chars, n_words) not between 2 and 14"),
    "symbols": ("try_divide(n_symbols, n_words) < 0.02", "try_divide(n_symbols, n_words) > 0.1"),
    "letters": ("try_divide(n_marks, word_chars) < 0.15", "try_divide(n_marks, word_chars) > 0.25"),
    "exclamations": ("try_divide(n_exclamations, n_words) < 0.02", "try_divide(n_exclamations, n_words) > 0.1"),
    "capitals": ("try_divide(n_capitals, word_chars) < 0.15", "try_divide(n_capitals, word_chars) > 0.4"),
    "digits": ("try_divide(n_digits, word_chars) < 0.05", "try_divide(n_digits, word_chars) > 0.2"),
    "sentences": ("try_divide(n_sentences, n_words) between 0.02 and 0.3", "try_divide(n_sentences, n_words) not between 0.005 and 0.5"),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines) < 0.1", "try_divide(n_dup_lines, n_lines) > 0.3"),
    "repeated_words": ("try_divide(n_repeat_words, n_words) < 0.05", "try_divide(n_repeat_words, n_words) > 0.2"),
}


def occurrences(characters: str) -> Column:
    """How often any of the characters occurs among the text's marks: all of ASCII but small letters, space and control characters."""
    return (F.length("marks") - F.length(F.translate("marks", characters, ""))).cast("long")


def without(pattern: str) -> Column:
    return F.regexp_replace("text", pattern, "")


def measure(documents: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules read, for every row's whole text. Null counts as empty."""
    # Columns that later steps use several times stay apart, so each is worked out once.
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        (F.length("text") - F.length(without(r"[.?!](?=\s|$)"))).cast("long").alias("n_sentences"),
        without("[^!-`{-~]+").alias("marks"),
        F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(SPACE)) != "").alias("lines"),
        F.filter(F.split("text", f"[{SPACE}]+"), lambda word: word != "").alias("words"),
    )
    window = lambda start: F.xxhash64(*(F.get("words", start + k) for k in range(WINDOW)))
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW)).otherwise(F.array().cast("array<int>"))
    hashed = texts.select(
        *("doc_id", "n_sentences"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        occurrences(SYMBOLS).alias("n_symbols"),
        occurrences("!").alias("n_exclamations"),
        occurrences(CAPITALS).alias("n_capitals"),
        occurrences("0123456789").alias("n_digits"),
        (F.length("marks") - occurrences(CAPITALS)).alias("n_marks"),
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(starts, window).alias("windows"),
    )
    # Most texts repeat no window; only the others sort theirs.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda window, place: F.struct(window.alias("window"), place.alias("place"))))
    ordered = hashed.withColumn("placed", F.when(repeats, placed)).drop("windows")
    again = F.filter("placed", lambda x, k: (x["window"] == F.get("placed", k - 1)["window"]) | (x["window"] == F.get("placed", k + 1)["window"]))
    found = F.array_sort(F.transform(again, lambda x: x["place"]))
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    add = lambda sums, start: F.struct((start + WINDOW).alias("end"), (sums["words"] + start + WINDOW - F.greatest(start, sums["end"])).alias("words"))
    covered = F.aggregate(found, none, add, lambda sums: sums["words"])
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("placed")


def vote(rule: str) -> Column:
    """1 for good, -1 for bad, else 0."""
    good, bad = RULES[rule]
    return F.when(F.expr(good), 1).when(F.expr(bad), -1).otherwise(0)


def probability(prior: float, weights: dict[str, tuple[float, float]]) -> Column:
    """Chance of a good text from its votes, by the weight of each rule's votes for good and for bad."""
    terms = [F.when(F.col(f"votes.{rule}") > 0, good).when(F.col(f"votes.{rule}") < 0, bad).otherwise(0.0) for rule, (good, bad) in weights.items()]
    return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(prior))))


def learn(voted: DataFrame, rounds: int = 40, tolerance: float = 1e-4) -> Column:
    """The chance of a good text as a column over `votes`, a struct with a field for each rule."""
    combinations = materialize(voted.groupBy("votes").count().repartition(1))
    # At first every rule is right four times out of five.
    prior, weights = 0.0, {rule: (math.log(4), -math.log(4)) for rule in RULES}
    for _ in range(rounds):
        good = combinations.select("votes", F.col("count"), (F.col("count") * probability(prior, weights)).alias("good"))
        sums = good.agg(
            F.sum("good").alias("good"), F.sum("count").alias("all"),
            *(F.sum(F.when(F.col(f"votes.{rule}") == sign, F.col(of))).alias(f"{rule} {sign} {of}") for rule in RULES for sign in (1, -1) for of in ("good", "count")),
        ).first()
        if not sums["all"]:
            break
        before, prior = (prior, weights), math.log((sums["good"] + 1) / (sums["all"] - sums["good"] + 1))
        weights = {}
        for rule in RULES:
            right, missed = (sums[f"{rule} {sign} good"] or 0.0 for sign in (1, -1))
            wrong, caught = ((sums[f"{rule} {sign} count"] or 0) - x for sign, x in ((1, right), (-1, missed)))
            # Shares of the votes for bad among those on good and on bad texts. A vote never counts against itself.
            alarms, catches = min((missed + 1) / (right + missed + 2), FALSE_ALARMS), (caught + 1) / (wrong + caught + 2)
            weights[rule] = (max(math.log((1 - alarms) / (1 - catches)), 0.0), min(math.log(alarms / catches), 0.0))
        moved = [abs(prior - before[0]), *(abs(x - y) for rule in RULES for x, y in zip(weights[rule], before[1][rule]))]
        if max(moved) < tolerance:
            break
    return probability(prior, weights)


def judge(documents: DataFrame) -> DataFrame:
    """doc_id, the counts of `measure` and `quality`, the chance that the text is good, for every row.

    A text without words gets what its few votes say. Repeated rows count each; an empty table gives an empty one.
    """
    measured = materialize(measure(documents).withColumn("votes", F.struct(*(vote(rule).alias(rule) for rule in RULES))))
    return measured.withColumn("quality", learn(measured)).drop("votes")
