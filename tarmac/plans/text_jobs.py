"""Text queries and jobs over the ``text_lines`` table: line, word and token counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import collocations, keywords, similar_files, text
from tarmac.plans import inputs
from tarmac.session import work_folder
from tarmac.sources import sinks


def corpus_words(spark: SparkSession, root: str) -> DataFrame:
    """Every word occurrence with its file, line and position."""
    return text.corpus_words(inputs.text_lines(spark, root))


def corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every token occurrence with its file, line and position."""
    return text.corpus_tokens(inputs.text_lines(spark, root))


def line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each whole trimmed line."""
    return text.line_counts(inputs.text_lines(spark, root))


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each lower-cased word."""
    return text.word_counts(inputs.text_lines(spark, root))


def word_length_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences by length."""
    return text.word_length_counts(inputs.text_lines(spark, root))


def initial_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences by first character."""
    return text.initial_counts(inputs.text_lines(spark, root))


def token_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the occurrences of each case-sensitive token as ``(token,n)`` lines, and read them back.

    Without ``out`` the files go to a new folder under the session's
    checkpoint root.
    """
    out = out or work_folder(spark, "token-counts")
    sinks.write_pairs(text.token_counts(inputs.text_lines(spark, root)), out, "token")
    return sinks.read_pairs(spark, out, "token")


def word_count_shards(spark: SparkSession, root: str, shards: int = 3, out: str | None = None) -> DataFrame:
    """Write word counts in ``shards`` files and read them back with the number of each word's file.

    Without ``out`` the files go to a new folder under the session's
    checkpoint root.
    """
    out = out or work_folder(spark, "word-counts")
    sinks.write_counts(text.word_counts(inputs.text_lines(spark, root)), out, "word", shards=shards)
    return sinks.read_counts(spark, out, "word")


def word_counts_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences per file."""
    return text.word_counts_by_file(inputs.text_lines(spark, root))


def document_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The words that set each corpus file apart."""
    return keywords.document_keywords(inputs.text_lines(spark, root), k)


def similar_corpus_files(spark: SparkSession, root: str, min_similarity: float = 0.5) -> DataFrame:
    """Pairs of corpus files that share most of their words without being copies."""
    return similar_files.similar_files(inputs.text_lines(spark, root), min_similarity)


def top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most frequent words, ties at the cut kept."""
    return text.top_words(inputs.text_lines(spark, root), k)


def corpus_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Lines, blank lines, words, tokens, characters and bytes per file."""
    return text.corpus_file_stats(inputs.text_lines(spark, root))


def word_counts_by_landing_month(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences per calendar month of file landing."""
    return text.word_counts_by_landing_month(inputs.text_lines(spark, root))


def text_count_totals(spark: SparkSession, root: str) -> DataFrame:
    """Corpus totals, failing when the three word totals disagree."""
    return text.text_count_totals(inputs.text_lines(spark, root))


def word_collocations(spark: SparkSession, root: str, min_count: int = 5, min_score: float = 10.83) -> DataFrame:
    """Neighbouring words that occur together more often than chance explains."""
    return collocations.word_collocations(inputs.text_lines(spark, root), min_count, min_score)


# Jobs that write text -----------------------------------------------------

def line_counts_job(spark: SparkSession, text_path: str, out: str) -> None:
    """Write ``line<TAB>n`` in one file ordered by the line's UTF-8 bytes."""
    sinks.write_counts(text.line_counts(inputs.lines_at(spark, text_path)), out, "line", shards=1)


def word_counts_job(spark: SparkSession, text_path: str, out: str, shards: int = 3) -> None:
    """Write ``word<TAB>n`` in ``shards`` files, each sorted by word."""
    sinks.write_counts(text.word_counts(inputs.lines_at(spark, text_path)), out, "word",
                       shards=shards)


def word_length_counts_job(spark: SparkSession, text_path: str, out: str, shards: int = 3) -> None:
    """Write ``length<TAB>n`` in ``shards`` files, each sorted by length."""
    sinks.write_counts(text.word_length_counts(inputs.lines_at(spark, text_path)), out, "length",
                       shards=shards)


def initial_counts_job(spark: SparkSession, text_path: str, out: str, shards: int = 3) -> None:
    """Write ``initial<TAB>n`` in ``shards`` files, each sorted by initial."""
    sinks.write_counts(text.initial_counts(inputs.lines_at(spark, text_path)), out, "initial",
                       shards=shards)


def token_counts_job(spark: SparkSession, text_path: str, out: str) -> None:
    """Write ``(token,n)`` lines in no set order."""
    sinks.write_pairs(text.token_counts(inputs.lines_at(spark, text_path)), out, "token")


def text_files_line_counts_job(spark: SparkSession, files: str, out: str) -> None:
    """Count whole trimmed lines of delivered text files (a file, folder or glob)."""
    from tarmac.sources.tables import read_text_files

    counts = text.line_counts(read_text_files(spark, files).select(F.col("line")))
    sinks.write_counts(counts, out, "line", shards=1)
