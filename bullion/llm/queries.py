"""Each training-data job over a folder of tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bullion.llm import byte_pairs, collocations, decontaminate, hard_negatives, host_reputation, labels, language_model, line_dedup, quality_rules, repeated_bytes, rule_votes, shingle_join, topk_search, toxicity

URL_RULES = {
    "com/": host_reputation.ALLOW,
    "example.com/en/": host_reputation.BLOCK,
    "www.example.com/en/": host_reputation.ALLOW,
    "net/es/": host_reputation.BLOCK,
    "net/fr/": host_reputation.BLOCK,
}

#: Labelled documents that a classifier is fitted on, at most.
SAMPLE_ROWS = 20_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL_RULES, else by the reputation of its host."""
    return host_reputation.filter_urls(table(spark, data_dir, "pages"), URL_RULES, host_reputation.looks_bad())


def judged(scores: DataFrame, held_out) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one fold of three is held out from fitting."""
    documents, held_out = table(spark, data_dir, "documents"), F.coalesce(labels.fold("doc_id", 3) == 1, F.lit(False))
    sample = labels.labelled_sample(documents, table(spark, data_dir, "labels").where(~held_out), "toxic", SAMPLE_ROWS)
    return judged(toxicity.score(documents, toxicity.fit(sample)), held_out)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; one fold of four is held out from fitting."""
    documents, held_out = table(spark, data_dir, "documents"), F.coalesce(labels.fold("doc_id", 4) == 2, F.lit(False))
    sample = labels.labelled_sample(documents, table(spark, data_dir, "labels").where(~held_out), "quality", SAMPLE_ROWS)
    return judged(quality_rules.score(documents, quality_rules.fit(sample)), held_out)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of each embedding whose id is divisible by 100 among all others."""
    vectors = topk_search.integer_vectors(table(spark, data_dir, "embeddings"), scale=1024)
    return topk_search.search(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def encode_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document, by the multilingual vocabulary in TOKENIZER_DIR unless another is given."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_pairs.encode(table(spark, data_dir, "documents"), vocabulary)


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item that a document holds, with the edits between them."""
    return decontaminate.find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of the corpus; one fold of seven is held out from it."""
    held_out = F.coalesce(labels.fold("doc_id", 7) == 2, F.lit(False))
    return language_model.score(spark, table(spark, data_dir, "documents"), held_out)


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occurred before."""
    return repeated_bytes.remove_repeated(spark, table(spark, data_dir, "documents"))


def remove_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that are similar to earlier ones."""
    return line_dedup.remove_similar_lines(table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to, and how many others are like it."""
    return shingle_join.near_duplicates(spark, table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of two to four words in each language of the documents."""
    return collocations.mine_phrases(table(spark, data_dir, "documents"))


def vote_on_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts, and whether it passes two plain limits and the vote of the quality rules."""
    judged = rule_votes.judge(table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(*counts, failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def mine_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every embedding whose id is divisible by 50, after one label in seven is moved on."""
    embeddings = table(spark, data_dir, "embeddings").where("label is not null")
    labels = embeddings.select("vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"), "embedding")
    return hard_negatives.mine_negatives(topk_search.integer_vectors(labels, 256, "label"), "vec_id % 50 = 0")
