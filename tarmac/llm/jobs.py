"""The operators over the tables of a data folder, each with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import archives, decontamination, mixing, quality, sharding, simhash, tokens, toxicity, urls, vectors
from tarmac.session import work_folder
from tarmac.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
# Which sites' pages to take or leave whatever their addresses look like.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    return archives.archived_pages(read_table(spark, root, "pages"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score the toxicity of all documents."""
    return toxicity.toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents by close fingerprints."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_bits=2)


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Decide how often a mixture by source weights takes each document."""
    return mixing.mixture(read_table(spark, root, "documents"), weights=(1, 2, 3), max_repeats=3)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of all documents."""
    return quality.quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Assign all documents to 24 shards along a curve through their metadata."""
    return sharding.curve_shards(read_table(spark, root, "documents"), shards=24).withColumn(
        "grown_shard", F.lit(None).cast("int"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Measure how much of each document stands in benchmark items."""
    return decontamination.contamination(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), width=10)


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all embedding vectors of cosine 0.95 or more."""
    return vectors.near_vectors(read_table(spark, root, "embeddings"), min_cosine=0.95)


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of ``docs`` to a new folder on shared storage and index them from there.

    ``tokenizer_dir`` holds the vocabulary file; the environment variable
    TOKENIZER_DIR names it by default.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    folder = work_folder(docs.sparkSession, "tokens")
    tokens.write_tokens(docs, folder, tokenizer)
    return tokens.token_index(tokens.read_tokens(docs.sparkSession, folder))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents and index them."""
    return tokenized(read_table(spark, root, "documents"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.filtered_urls(read_table(spark, root, "pages"), urls.labelled_urls(spark), URL_RULES)
