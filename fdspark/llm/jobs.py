"""Corpus jobs over the stored tables of a data folder; each returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fdspark.llm import (
    language_model,
    lexical_search,
    mixing,
    near_duplicates,
    nearest,
    packing,
    phrases,
    repeated_passages,
    secrets,
    sharding,
    toxicity,
    url_filter,
)
from fdspark.sources.tables import load_table


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place all documents in 40 shards that keep their rows when a shard is added."""
    return sharding.shard_documents(load_table(spark, sf_dir, "documents"), 40)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    docs = load_table(spark, sf_dir, "documents")
    return packing.packed_digests(packing.pack(docs, packing.default_tokenizer(), 2048))


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find credentials in all documents."""
    return secrets.span_digests(secrets.find_secrets(load_table(spark, sf_dir, "documents")))


def find_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose sets of three-word shingles have a similarity of at least 0.85."""
    return near_duplicates.near_duplicates(load_table(spark, sf_dir, "documents"), words=3, percent=85)


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents for toxicity."""
    docs, labels = load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels")
    return toxicity.score_documents(docs, labels).drop("spans")


# Shares of all tokens, and how many times the tokens of the documents the mixture holds.
MIXTURE = {"en": 0.58, "de": 0.15, "fr": 0.145, "es": 0.105, "junk": 0.02}
GROWTH = 1.1


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit how often to use each document so that languages and junk meet their target shares."""
    docs, labels = load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels")
    return mixing.mix(docs, mixing.labelled_domains(docs, labels), MIXTURE, GROWTH)


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the urls of all pages by site rules and by the names of their hosts."""
    blocked, allowed = ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]
    return url_filter.judge_urls(load_table(spark, sf_dir, "pages"), blocked, allowed)


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest inner product."""
    return nearest.top_products(nearest.scaled(load_table(spark, sf_dir, "embeddings")))


def score_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with the language model."""
    return language_model.score_texts(load_table(spark, sf_dir, "documents"))


def search_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every benchmark item, the ten documents that share the weightiest terms with it."""
    return lexical_search.search(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark"))


def mine_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return phrases.collocations(load_table(spark, sf_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from all documents the passages of 20 words or more that occurred earlier."""
    return repeated_passages.kept_digests(repeated_passages.earlier_passages(load_table(spark, sf_dir, "documents"), 20))
