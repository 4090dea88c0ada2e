"""Operators with exact results, against brute force or a round trip on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import pathlib
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from bullion.llm import byte_pairs, decontaminate, host_reputation, language_model, line_dedup, repeated_bytes, shingle_join, topk_search
from bullion.session import shared_root


def test_byte_pairs_equal_the_reference_encoder(vocabulary):
    ranks = byte_pairs.read_ranks(vocabulary)
    pairs = byte_pairs.BytePairs(ranks)
    expected = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    choose = random.Random(3)
    for letters in ("abcdefgh", "aab", "=-_*#!", " \t\n\r\x1c\x85\u3000x", "\u00e9\u00fc\u00df\u4f60\u597d\U0001f642"):
        for size in (1, 5, 60, 900):
            text = "".join(choose.choice(letters) for _ in range(size))
            found = [t for piece in byte_pairs.regex.findall(byte_pairs.SPLIT, text) for t in pairs.encode_piece(piece.encode())]
            assert found == expected.encode_ordinary(text)


def test_byte_pairs_round_trip(documents, no_documents, vocabulary):
    encoded = byte_pairs.encode(documents, vocabulary, keep_tokens=True)
    texts = sorted((x["doc_id"] or 0, x["text"] or "") for x in documents.collect())
    assert sorted((x["doc_id"] or 0, x["text"]) for x in byte_pairs.decode(encoded, vocabulary).collect()) == texts
    assert byte_pairs.encode(no_documents, vocabulary).count() == 0


def test_repeated_bytes(spark, documents, no_documents, tmp_path):
    documents.coalesce(1).write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    seen, expected = set(), []
    for doc_id, text in sorted(((x["doc_id"], x["text"]) for x in stored.collect()), key=lambda x: (x[0] is not None, x[0] or 0)):
        data, removed = (text or "").encode(), set()
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                removed.update(range(at, at + 100))
            seen.add(data[at : at + 100])
        expected.append((doc_id or 0, len(data), len(removed), hashlib.sha256(bytes(b for k, b in enumerate(data) if k not in removed)).hexdigest()))
    found = repeated_bytes.remove_repeated(spark, stored).collect()
    assert sorted((x["doc_id"] or 0, x["n_bytes"], x["n_removed"], x["kept_sha256"]) for x in found) == sorted(expected)
    assert repeated_bytes.remove_repeated(spark, no_documents).count() == 0


def test_top_k(spark):
    random_rows = np.random.default_rng(1).normal(size=(400, 8))
    random_rows[5] = random_rows[9]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")]), (None, [1.0] * 8)]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(random_rows)] + odd, "vec_id long, embedding array<double>")
    vectors = topk_search.integer_vectors(rows, 1024)
    found = topk_search.search(vectors, vectors.where("vec_id % 100 = 0"), 10).orderBy("query_id", "rank").collect()
    x = np.floor(random_rows * 1024).astype(int)
    expected = []
    for query in range(0, 400, 100):
        best = sorted((-int(x[k] @ x[query]), k) for k in range(400) if k != query)[:10]
        expected += [(query, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected
    assert topk_search.search(vectors.limit(0), vectors.limit(0)).count() == 0


def test_top_k_over_several_blocks_with_ties(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", 50)
    x = np.random.default_rng(2).integers(-3, 4, (240, 5))
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, x array<long>")
    found = topk_search.search(vectors, vectors.where("vec_id % 3 = 0"), 7).orderBy("query_id", "rank").collect()
    expected = []
    for query in range(0, 240, 3):
        best = sorted((-int(x[k] @ x[query]), k) for k in range(240) if k != query)[:7]
        expected += [(query, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected


def test_the_index_leaves_most_vectors_out():
    random = np.random.default_rng(3)
    x = random.normal(size=(4000, 64))
    x = np.floor(1024 * x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.int64)
    index = topk_search.ImpactIndex(np.arange(4000), x)
    for query in range(20):
        members = index.possible(x[query], index.ids == query, 10)
        score = x @ x[query]
        score[query] = -(2**62)
        assert set(np.argsort(-score, kind="stable")[:10]) <= set(members)
        assert len(members) < 200


def test_near_duplicate_classes(spark, documents, no_documents):
    found = {(x["doc_id"], x["class_id"], x["n_links"]) for x in shingle_join.near_duplicates(spark, documents).collect()}
    assert {(1, 1, 3), (2, 1, 3), (3, 1, 3), (8, 1, 3), (4, 4, 0), (5, 5, 0), (6, 6, 0), (7, 7, 1), (9, 9, 0), (None, None, 0)} <= found
    kept = shingle_join.keep_first(spark, documents)
    assert kept.columns == documents.columns
    assert sorted(x["doc_id"] or 0 for x in kept.collect()) == [0, 1, 4, 5, 6, 7, 9]
    assert shingle_join.near_duplicates(spark, no_documents).count() == 0


def test_copies_that_are_only_similar_to_their_original(spark):
    choose, words = random.Random(3), [f"word{k}" for k in range(600)]
    texts = [words]
    for k in range(1, 200):
        places = set(choose.sample(range(5, 595), 10))
        texts.append([f"edit{k}x{i}" if i in places else word for i, word in enumerate(words)])
    sets = [{tuple(x[i : i + 5]) for i in range(596)} for x in texts]
    links = [sum(a is not b and len(a & b) >= 0.8 * len(a | b) for b in sets) for a in sets]
    assert links[0] == 199 and sum(links) < 1000
    documents = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(texts)], "doc_id long, text string")
    found = shingle_join.near_duplicates(spark, documents).orderBy("doc_id").collect()
    assert [(x["class_id"], x["n_links"]) for x in found] == [(0, n) for n in links]


def test_similar_lines(spark, no_documents):
    line = " ".join(f"word{k}" for k in range(50))
    near = line.replace("word49", "other")
    rows = [(1, f"{line}\nshort one"), (2, f"short one\n{near}\n{line}"), (3, f"{line} and quite a lot of other words that make it another line altogether"), (4, None), (5, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {x["doc_id"]: (x["text"], x["n_removed"]) for x in line_dedup.remove_similar_lines(documents).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("", 3), 3: (rows[2][1], 0), 4: (None, 0), 5: ("", 0)}
    assert line_dedup.remove_similar_lines(no_documents).count() == 0


def test_copies_of_short_lines(spark):
    rows = [(1, "Contents\n\nRead more here"), (2, "contents\n\n Read  more here\r\nNew\nNew"), (3, "Contents\n\nNew")]
    found = line_dedup.remove_similar_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(x["text"], x["n_removed"]) for x in found] == [(rows[0][1], 0), ("contents\n\nNew", 2), ("", 2)]


def test_similar_lines_in_a_group_of_near_copies(spark):
    choose, lines = random.Random(5), []
    for k in range(60):
        words = [f"word{i}" for i in range(60)]
        for _ in range(choose.randint(0, 3)):
            words[choose.randrange(60)] = f"other{choose.randrange(9)}"
        lines.append(" ".join(words))
    sets = [{tuple(x.split()[i : i + 5]) for i in range(56)} for x in lines]
    expected = [any(len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) for a in range(b)) for b in range(60)]
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = line_dedup.remove_similar_lines(documents).orderBy("doc_id").collect()
    assert [x["n_removed"] == 1 for x in found] == expected


def test_texts_encode_alike_when_old_pieces_are_dropped(vocabulary, monkeypatch):
    monkeypatch.setattr(byte_pairs, "CACHED_PIECES", 5)
    ranks = byte_pairs.read_ranks(vocabulary)
    pieces = byte_pairs.Pieces(byte_pairs.BytePairs(ranks))
    expected = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    choose = random.Random(4)
    for _ in range(3000):
        text = "".join(choose.choice(["a", "b's", "'s", "'", " ", "  ", "\n", "\t", ".", "1", "\u00e9", "\x1c", "\x85", "\u3000", " x"]) for _ in range(choose.randint(0, 14)))
        assert pieces.encode(text) == (found := expected.encode_ordinary(text), ",".join(map(str, found)), text.encode())
        assert len(pieces) <= 5 and len(pieces.older) <= 5


def test_least_edits():
    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            above, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
        return min(row)

    choose = random.Random(2)
    for _ in range(500):
        item, text = ("".join(choose.choice("abc") for _ in range(choose.randint(low, 14))) for low in (1, 0))
        assert decontaminate.least_edits(len(item), decontaminate.letter_masks(item), text) == plain(item, text)


def test_benchmark_items(spark, documents):
    item = "Which of the seven rivers of the old kingdom ran through the capital, and when did it dry up?"
    texts = [(20, f"Before. {item.upper()} After."), (21, "x " + item.replace("seven", "eight") + " y"), (22, item[:50])]
    rows = documents.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    assert {(x["doc_id"], x["item_id"]) for x in decontaminate.find_items(rows, benchmark).collect()} == {(20, 1), (21, 1)}
    assert decontaminate.find_items(rows, benchmark.limit(0)).count() == 0


def test_benchmark_item_that_repeats_its_edited_start(spark):
    item = "say never now say never now she told Henry"
    documents = spark.createDataFrame([(1, "sax" + item[3:])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    assert [tuple(x) for x in decontaminate.find_items(documents, benchmark).collect()] == [(1, 5, 1)]


def test_contaminated_rows_go_whatever_their_id(spark):
    item = "Which of the seven rivers of the old kingdom ran through the capital?"
    documents = spark.createDataFrame([(None, item), (1, item), (1, "A clean text."), (None, None)], "doc_id long, text string")
    kept = decontaminate.drop_contaminated(documents, spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert kept.columns == documents.columns
    assert {tuple(x) for x in kept.collect()} == {(1, "A clean text."), (None, None)}


def test_word_frequencies(spark, documents, no_documents):
    scored = language_model.score(spark, documents, F.coalesce(F.col("doc_id") == 9, F.lit(False))).collect()
    texts = [(x["doc_id"], (x["text"] or "").lower().split() + [None]) for x in documents.collect()]
    counts = {}
    for doc_id, tokens in texts:
        for token in tokens if doc_id != 9 else []:
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    expected = sorted((d or 0, len(t), sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in t)) for d, t in texts)
    for found, (doc_id, size, base) in zip(sorted((x["doc_id"] or 0, x["n_tokens"], x["base_score"]) for x in scored), expected, strict=True):
        assert found[:2] == (doc_id, size) and math.isclose(found[2], base, rel_tol=1e-9)
    assert all(x["score"] < 0 and x["train_tokens"] == total for x in scored)
    assert language_model.score(spark, no_documents, F.lit(False)).count() == 0


def test_rare_words_and_their_pairs(spark):
    choose, words = random.Random(6), [f"rare{k}" for k in range(4000)]
    rows = [(k, " ".join(words[k * 10 : k * 10 + 10] + choose.choices(["the", "of", "and"], k=40))) for k in range(400)] * 2
    known, apart = " ".join(words[100:110]), " ".join(words[100:2100:200])
    # The last text is made up of words that no other text has.
    rows += [(1000, known), (1001, apart), (1002, " ".join(f"qzx{k}" for k in range(10)))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {x["doc_id"]: x["score"] for x in language_model.score(spark, documents, F.col("doc_id") >= 1000).collect()}
    assert found[1000] > found[1001] + 5 and found[1001] > found[1002]


def zipf_texts(spark, rows, size, types):
    choose, words = random.Random(8), [f"w{k}" for k in range(types)]
    weights = list(itertools.accumulate(1 / (k + 1) for k in range(types)))
    return spark.createDataFrame([(k, " ".join(choose.choices(words, cum_weights=weights, k=size))) for k in range(rows)], "doc_id long, text string")


def test_scores_do_not_depend_on_which_words_are_frequent(spark, monkeypatch):
    documents = zipf_texts(spark, 60, 300, 2000)
    score = lambda: {x["doc_id"]: x for x in language_model.score(spark, documents, F.col("doc_id") % 6 == 0).collect()}
    expected = score()
    for known, pairs in ((language_model.KNOWN_SHARE, 1.0), (1e-3, 1.0), (1e-3, 1e-3)):
        monkeypatch.setattr(language_model, "KNOWN_SHARE", known)
        monkeypatch.setattr(language_model, "PAIR_SHARE", pairs)
        found = score()
        for doc_id, x in expected.items():
            assert (found[doc_id]["n_tokens"], found[doc_id]["n_known"]) == (x["n_tokens"], x["n_known"])
            assert math.isclose(found[doc_id]["base_score"], x["base_score"], rel_tol=1e-9)
            assert math.isclose(found[doc_id]["score"], x["score"], rel_tol=0.02)


def test_pairs_of_words_are_stored_in_less_room_than_the_texts(spark):
    files = lambda: {path: path.stat().st_size for path in pathlib.Path(shared_root(spark).removeprefix("file:")).rglob("*") if path.is_file()}
    documents, before = zipf_texts(spark, 500, 2000, 50_000), files()
    language_model.score(spark, documents, F.lit(False)).count()
    size = documents.agg(F.sum(F.length("text"))).first()[0]
    assert 0 < sum(x for path, x in files().items() if path not in before) < size


def test_frequent_words_are_found_by_the_first_bits_of_their_hashes():
    random_hashes = np.random.default_rng(5).integers(0, 1 << 64, 3000, np.uint64)
    # Neighbours of one hash share their first bits.
    hashes = np.unique(np.concatenate([np.array([0, 1, (1 << 64) - 1], np.uint64), random_hashes[:1000], random_hashes[0] + np.arange(20, dtype=np.uint64)]))
    for known in (hashes, hashes[:1], hashes[-2:]):
        numbers = np.arange(len(known), dtype=np.uint64)[::-1]
        vocabulary = language_model.Vocabulary(known, language_model.starts(known), numbers, np.ones(len(known)), np.zeros(0, np.uint64))
        by_hash = dict(zip(known.tolist(), numbers.tolist()))
        keys = np.concatenate([hashes, random_hashes])
        assert vocabulary.codes(keys).tolist() == [by_hash.get(x, x >> 2 | 1 << 63) for x in keys.tolist()]


def test_an_unknown_word_has_one_share(spark):
    words = spark.createDataFrame([(k, k, 1 + k % 5) for k in range(1, 1001)], "word long, count long, customers long")
    chances, unknown = language_model.word_chances(words, 1000)
    found = chances.agg(F.sum("chance"), F.min("chance")).first()
    assert math.isclose(found[0] + unknown, 1, rel_tol=1e-9) and unknown < found[1]


def test_urls(spark):
    urls = ["http://A.Example.com/en/1?q", "https://www.example.com/en/", "http://b.net/es/x", "http://b.net", "no scheme", None, "x://h.org/#/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    found = host_reputation.filter_urls(pages, rules, F.lit(0)).orderBy("page_id")
    assert [tuple(x)[1:5] for x in found.collect()] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"), ("b.net", "/es/x", "net/es/", "block"),
        ("b.net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("h.org", "/", None, "allow"),
    ]
    bad = spark.createDataFrame([(k, f"http://{'bad' if k % 2 else 'good'}.org/{k}") for k in range(80)], "page_id long, url string")
    verdicts = host_reputation.filter_urls(bad, {}, (F.col("page_id") % 2).cast("int")).select("host", "verdict").distinct()
    assert {tuple(x) for x in verdicts.collect()} == {("bad.org", "block"), ("good.org", "allow")}
    worse = spark.range(2000).select(F.col("id").alias("page_id"), F.format_string("http://h%d.org/", F.col("id") % 10).alias("url"))
    often_bad = F.when(F.col("url") == "http://h3.org/", F.col("page_id") % 30 < 10).otherwise(F.col("page_id") % 200 < 10).cast("int")
    verdicts = host_reputation.filter_urls(worse, {}, often_bad).where("verdict = 'block'").select("host").distinct()
    assert [x["host"] for x in verdicts.collect()] == ["h3.org"]
    assert host_reputation.filter_urls(pages.limit(0), rules, F.lit(0)).count() == 0


def test_line_ends_and_clashing_columns(spark):
    line = "one two three four five six"
    rows = [(1, line, 5, "a"), (2, f"{line}\r\n  {line} \nleft", 6, "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row int, removed string")
    found = line_dedup.remove_similar_lines(documents).orderBy("doc_id")
    assert found.columns == [*documents.columns, "n_lines", "n_removed"]
    assert [tuple(x) for x in found.collect()] == [(1, line, 5, "a", 1, 0), (2, "left", 6, "b", 3, 2)]


def test_similar_lines_among_others_and_with_repeated_words(spark):
    choose = random.Random(3)
    lines = [" ".join(f"word{choose.randrange(10**6)}" for _ in range(40)) for _ in range(30)]
    repeated = " ".join(["one two three four five six"] * 9)
    rows = [*enumerate([*lines, lines[0].replace(" ", " more ", 1), repeated, repeated + " seven"])]
    found = line_dedup.remove_similar_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {x["doc_id"] for x in found.where("n_removed = 1").collect()} == {30, 32}
