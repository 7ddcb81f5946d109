"""Plain-text counting: lines, words, word lengths and initials, tokens.

Two splitting rules are used, each applied after one trailing carriage
return is removed:

* **words** split on runs of space and ``. , ; ? ( ) ' : _ # $ "``; each
  piece is trimmed of characters up to U+0020, lower-cased with the
  locale-independent Unicode full mapping, and dropped when empty.  ``!``,
  ``-`` and tab are not separators.
* **tokens** split on runs of U+0020 to U+002E and ``: ; ?`` and keep
  case.  A leading separator before text gives an empty first token, an
  empty line gives one empty token, a line of separators gives none.

Words and tokens are built as arrays inside one projection, then exploded
or sized, so the whole line is processed in the JVM and counts are
combined map-side before any shuffle, whatever the word frequencies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import strip_cr, trim_control
from tarmac.operators.ranking import top_ranked

WORD_SEPARATORS = "[ .,;?()':_#$\"]+"
TOKEN_SEPARATORS = "[ -.:;?]+"


def _line() -> Column:
    return strip_cr(F.col("line"))


def word_array(text: Column) -> Column:
    """The words of a line of text, in order."""
    pieces = F.split(text, WORD_SEPARATORS, -1)
    lowered = F.transform(pieces, lambda p: F.lower(trim_control(p)))
    return F.filter(lowered, lambda w: w != "")


def token_array(text: Column) -> Column:
    """The case-preserving tokens of a line of text, in order."""
    kept = F.regexp_replace(text, TOKEN_SEPARATORS + r"\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(kept == "", F.array().cast("array<string>"))
        .otherwise(F.split(kept, TOKEN_SEPARATORS, -1))
    )


def corpus_words(lines: DataFrame) -> DataFrame:
    """One row per word occurrence: ``src_file, byte_offset, pos, word`` (pos from 1)."""
    return lines.select(
        "src_file", "byte_offset", F.posexplode(word_array(_line())).alias("pos", "word")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def corpus_tokens(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: ``src_file, byte_offset, pos, token`` (pos from 1)."""
    return lines.select(
        "src_file", "byte_offset", F.posexplode(token_array(_line())).alias("pos", "token")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def word_occurrences(lines: DataFrame, *keep: str) -> DataFrame:
    """One ``word`` row per occurrence, with the ``keep`` columns of its line."""
    return lines.select(*keep, F.explode(word_array(_line())).alias("word"))


_words = word_occurrences


def line_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each whole line trimmed of characters up to U+0020; case-sensitive."""
    trimmed = lines.select(trim_control(F.col("line")).alias("line"))
    return trimmed.groupBy("line").agg(F.count(F.lit(1)).alias("n"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased word."""
    return _words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_length_counts(lines: DataFrame) -> DataFrame:
    """Word occurrences by length in Unicode code points."""
    words = _words(lines).select(F.length("word").cast("int").alias("length"))
    return words.groupBy("length").agg(F.count(F.lit(1)).alias("n"))


def initial_counts(lines: DataFrame) -> DataFrame:
    """Word occurrences by first code point of the lower-cased word."""
    words = _words(lines).select(F.substring("word", 1, 1).alias("initial"))
    return words.groupBy("initial").agg(F.count(F.lit(1)).alias("n"))


def token_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each token compared exactly, the empty token included."""
    tokens = lines.select(F.explode(token_array(_line())).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def word_counts_by_file(lines: DataFrame) -> DataFrame:
    """Occurrences of each word per file; a copied file has its own rows."""
    return _words(lines, "src_file").groupBy("src_file", "word").agg(
        F.count(F.lit(1)).alias("n"))


def word_counts_by_landing_month(lines: DataFrame) -> DataFrame:
    """Occurrences of each word per calendar month in which its file landed.

    Months follow the session time zone, which :func:`tarmac.session.build_session` sets to UTC.

    Following the counts month by month shows how the vocabulary of the
    deliveries drifts.  Counts combine map-side, so a frequent word costs one
    row per month and task before the shuffle.
    """
    words = _words(lines, "loaded_at").select(
        F.trunc("loaded_at", "month").alias("landing_month"), "word")
    return words.groupBy("landing_month", "word").agg(F.count(F.lit(1)).alias("n"))


def _blank() -> Column:
    return trim_control(F.col("line")) == ""


def corpus_file_stats(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, words, tokens, characters and bytes.

    Characters are code points without the trailing CR; bytes are the UTF-8
    length of each stored line plus one for its newline.
    """
    text = _line()
    per_line = lines.select(
        "src_file", "loaded_at",
        _blank().alias("_blank"),
        F.size(word_array(text)).alias("_words"),
        F.size(token_array(text)).alias("_tokens"),
        F.length(text).alias("_chars"),
        (F.octet_length(F.col("line")) + 1).alias("_bytes"),
    )
    return per_line.groupBy("src_file").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_blank")).alias("blank_lines"),
        F.sum("_words").cast("bigint").alias("words"),
        F.sum("_tokens").cast("bigint").alias("tokens"),
        F.sum("_chars").cast("bigint").alias("chars"),
        F.sum("_bytes").cast("bigint").alias("bytes"),
    )


def text_count_totals(lines: DataFrame) -> DataFrame:
    """One row of corpus totals, checking that the three word totals agree.

    Each line gives its keys of every kind at once: the trimmed line, its
    words, their lengths and initials, and its tokens.  All are counted in one
    aggregation, so the corpus is read once.  The job fails at run time when the
    word count, the sum of the length counts and the sum of the initial counts
    differ.
    """
    def keys(kind: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("key")))

    parts = lines.select(trim_control(F.col("line")).alias("line"), word_array(_line()).alias("words"),
                         token_array(_line()).alias("tokens"))
    counts = parts.select(F.inline(F.concat(
        keys("line", F.array("line")), keys("word", F.col("words")), keys("token", F.col("tokens")),
        keys("length", F.transform("words", lambda w: F.length(w).cast("string"))),
        keys("initial", F.transform("words", lambda w: F.substring(w, 1, 1))),
    ))).groupBy("kind", "key").agg(F.count(F.lit(1)).alias("n"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    kind = F.col("kind")
    out = counts.agg(
        total(kind == "line").alias("lines"),
        total((kind == "line") & (F.col("key") == "")).alias("blank_lines"),
        total(kind == "word").alias("words"),
        total(kind == "length").alias("words_by_length"),
        total(kind == "initial").alias("words_by_initial"),
        total(kind == "token").alias("tokens"),
        F.count_if(kind == "line").alias("distinct_lines"),
        F.count_if(kind == "word").alias("distinct_words"),
        F.count_if(kind == "token").alias("distinct_tokens"),
    )
    agree = (F.col("words") == F.col("words_by_length")) & (F.col("words") == F.col("words_by_initial"))
    checked = F.when(agree, F.col("words")).otherwise(
        F.raise_error(F.lit("word, length and initial totals differ")).cast("bigint"))
    return out.withColumn("words", checked)


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words with competition ranks; ties at the cut are kept."""
    ranked = top_ranked(word_counts(lines), "n", k)
    return ranked.select("rank", "word", "n")
