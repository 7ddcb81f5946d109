"""From raw documents to token ids: the stages that prepare a corpus for training, in order.

Each stage takes (spark, docs, root), where ``docs`` is what the stage before
it kept and ``root`` the data folder, and returns what it keeps.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import decontamination, mixing, quality, simhash
from tarmac.llm.jobs import tokenized
from tarmac.sources.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of close fingerprints."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontamination.decontaminated(docs, read_table(spark, root, "benchmark"), width=10)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return mixing.mixed(docs, weights=(1, 2, 3), max_repeats=3)


def write_token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token ids of what is left, and return their index."""
    return tokenized(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder, storing what each returns."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
