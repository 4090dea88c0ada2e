"""Phrases, hard negatives and voting rules, against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from bullion.llm import collocations, hard_negatives, rule_votes, topk_search


def best_phrases(rows, least, top):
    counts = {}
    for lang, text in rows:
        found = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        scored = []
        for p, a in candidates.items():
            if not any(len(q) > len(p) and 100 * b >= 80 * a and inside(p, q) for q, b in candidates.items()):
                score, cut = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        n = sum(a for p, a in found.items() if len(p) == 1)
        yield from ((lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1))


def test_phrases(spark, documents, no_documents, monkeypatch):
    choose, words = random.Random(8), ["New", "york", "CITY", "of", "the", "été", "de", "en"]
    texts = [(lang, "".join(choose.choice(words) + choose.choice([" "] * 8 + ["\t", ", ", "\n", ". "]) for _ in range(choose.randint(0, 60)))) for lang in ["en", "de", "", None] for _ in range(60)]
    texts += [("en", "new york city of the")] * 40 + [("en", None), ("de", "")]
    rows = spark.createDataFrame([(*x, 1) for x in texts], "lang string, text string, phrase int")
    expected = sorted(best_phrases(texts, 5, 40))
    assert sorted(map(tuple, collocations.mine_phrases(rows, least=5, top=40).collect())) == expected
    monkeypatch.setattr(collocations, "TILE", 4096)  # one tile, too large to be dense
    assert sorted(map(tuple, collocations.mine_phrases(rows, least=5, top=40).collect())) == expected
    assert collocations.mine_phrases(no_documents.withColumn("lang", F.lit("en"))).count() == 0
    assert collocations.mine_phrases(documents.withColumn("lang", F.lit("en"))).count() > 0


def test_dense_and_sparse_tiles_count_alike():
    choose = np.random.default_rng(2)
    ranked = choose.permutation(np.arange(1, 4097, dtype=np.uint64) * np.uint64(977))
    left, right = (np.where(choose.random(60_000) < 0.8, ranked[choose.integers(0, 300, 60_000)], choose.integers(1, 1 << 40, 60_000).astype(np.uint64) % np.uint64(5000)) for _ in range(2))
    found = {(int(a), int(b)): int(c) for a, b, c in zip(*collocations.count_pairs(left, right, ranked))}
    assert found == Counter(zip(left.tolist(), right.tolist()))


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "QUERY_ROWS", 7)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 10)
    choose = np.random.default_rng(4)
    x = np.floor(256 * choose.normal(size=(500, 6))).astype(int)
    x[100:140] = x[7]  # one vector many times
    labels = choose.integers(0, 4, 500)
    rows = [(k, int(labels[k]), x[k].tolist()) for k in range(500)]
    odd = [(1000, None, [1] * 6), (1001, 1, None), (None, 1, [1] * 6), rows[3], rows[50]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, x array<long>")
    expected = []
    for anchor in range(0, 500, 25):
        score = x @ x[anchor]
        order = sorted((k for k in range(500) if k != anchor), key=lambda k: (-score[k], k))
        for positive in [k for k in order if labels[k] == labels[anchor]][:5]:
            fits = [k for k in order if labels[k] != labels[anchor] and 50 * score[positive] <= 100 * score[k] <= 95 * score[positive]]
            expected += [(anchor, positive, rank, k, score[positive], score[k]) for rank, k in enumerate(fits[:3], 1)]
    assert sorted(map(tuple, hard_negatives.mine_negatives(vectors, "vec_id % 25 = 0").collect())) == sorted(expected)
    assert hard_negatives.mine_negatives(vectors.limit(0), "vec_id % 25 = 0").count() == 0


def test_rings_leave_most_of_a_clustered_block_out():
    choose = np.random.default_rng(1)
    x = np.floor(256 * (choose.normal(size=(40, 16)).repeat(100, 0) + 0.05 * choose.normal(size=(4000, 16)))).astype(int)
    tree = hard_negatives.RangeTree(np.arange(4000), np.zeros(4000, int), x)
    tree = hard_negatives.RangeTree.load(tree.save())
    queries, limit = np.arange(0, 4000, 50), np.full(80, 2**62)
    ids, scores, compared = tree.best(queries, np.zeros(80, int), x[queries], -limit, limit, 5, True)
    assert compared < 0.3 * 80 * 4000
    for row, query in enumerate(queries):
        best = sorted((-int(x[k] @ x[query]), k) for k in range(4000) if k != query)[:5]
        assert list(zip(-scores[row], ids[row])) == best


def test_rule_counts_and_votes(spark, documents, no_documents):
    texts = {x["doc_id"]: x["text"] or "" for x in documents.collect()}
    for found in rule_votes.judge(documents).collect():
        text = texts[found["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        assert (found["n_words"], found["word_chars"], found["n_dup_lines"], found["n_repeat_words"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert 0 <= found["quality"] <= 1
    assert rule_votes.judge(no_documents).count() == 0


def test_votes_tell_junk_from_prose(spark):
    choose = random.Random(3)
    prose = lambda: " ".join(choose.choice(["river", "stone", "walks", "under", "light"]) + str("." if k % 9 == 8 else "") + ("" if k % 9 else chr(97 + k % 26)) for k in range(choose.randint(60, 200)))
    # Made-up junk of two kinds: shouting, and words with symbols stuck to them.
    rows = [(k, prose() if k % 5 else (prose().upper().replace(" ", "!! ") if k % 10 else prose().replace(" ", "$$$ "))) for k in range(600)]
    found = rule_votes.judge(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "quality", "n_repeat_words").collect()
    assert np.mean([(x["quality"] >= 0.5) == (x["doc_id"] % 5 > 0) for x in found]) > 0.95
