"""Text-line jobs: word counts, searches, token filters and file round trips.

Words are split on the single space character only (tabs are ordinary
characters) and compared exactly: case and Unicode matter. Counting is a
grouped aggregate with a partial phase, so frequent words are combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.text import first_code_point, split_keep_inner, split_non_empty
from larkspur.operators.ranking import top_n
from larkspur.session import work_dir
from larkspur.sinks.files import write_sequence_file, write_text
from larkspur.sources.files import read_lines, read_sequence_file
from larkspur.tables import read_table

SPACE, TAB = " ", "\t"


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def words(df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per token of ``line``."""
    tokens = split_keep_inner(F.col("line"), SPACE) if keep_empty else split_non_empty(F.col("line"), SPACE)
    return df.select(F.explode(tokens).alias("word"))


def count_words(df: DataFrame, keep_empty: bool = False) -> DataFrame:
    return words(df, keep_empty).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every space-separated token, the empty token included."""
    return count_words(lines(spark, root).select("line"), keep_empty=True)


def top_words(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n most frequent non-empty words, ties by word."""
    counts = count_words(lines(spark, root).select("line")).withColumnRenamed("n", "count")
    return top_n(counts, [F.col("count").desc(), F.col("word")], n).select("position", "word", "count")


def words_by_first_char(spark: SparkSession, root: str) -> DataFrame:
    """Per first character: token count and the sorted distinct tokens.

    Tokens are first counted per word, so the per-character list is built from
    the vocabulary, not from every occurrence.
    """
    counts = count_words(lines(spark, root).select("line"))
    return (counts.groupBy(first_code_point("word").alias("first_char"))
            .agg(F.sum("n").alias("n_tokens"), F.array_sort(F.collect_list("word")).alias("words")))


def keyword_line_search(spark: SparkSession, root: str, query: str = "stream") -> DataFrame:
    """Lines containing ``query`` literally (case-sensitive)."""
    return lines(spark, root).filter(F.col("line").contains(query)).select("line_id", "line")


def long_tokens(df: DataFrame, min_length: int = 8) -> DataFrame:
    """Tab-separated tokens of at least ``min_length`` code points, with their 1-based position."""
    tokens = df.select("line_id", F.posexplode(split_keep_inner(F.col("line"), TAB)).alias("pos", "token"))
    return tokens.filter(F.length("token") >= min_length).select(
        "line_id", (F.col("pos") + 1).alias("position"), "token")


def token_length_filter(spark: SparkSession, root: str, min_length: int = 8, output: str | None = None) -> DataFrame:
    """Tokens of the word lists with at least ``min_length`` characters, also saved
    as text files (one token per line)."""
    wordlists = lines(spark, root).filter(F.col("source_file").startswith("wordlist/"))
    tokens = long_tokens(wordlists, min_length)
    path = output or f"{work_dir(spark, 'token_length_filter')}/tokens"
    write_text(tokens.select(F.col("token").alias("value")), path)
    return tokens


def whole_file_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per source file: its lines in order joined by newlines, and the line count.

    A file is one group: its lines are gathered as (line_no, line) pairs and
    sorted, so the work per file is bounded by the file's own size.
    """
    df = lines(spark, root)
    grouped = df.groupBy("source_file").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_l"), F.count(F.lit(1)).alias("n_lines"))
    return grouped.select(F.col("source_file").alias("path"),
                          F.array_join(F.transform("_l", lambda x: x["line"]), "\n").alias("content"), "n_lines")


def saved_text_reload(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write every line as a text line to a folder and read the folder back."""
    path = output or f"{work_dir(spark, 'saved_text_reload')}/lines"
    write_text(lines(spark, root).select(F.col("line").alias("value")), path)
    return read_lines(spark, path)


def sequence_file_reload(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Word counts written as a (text, long) sequence file and read back."""
    counts = count_words(lines(spark, root).select("line"))
    path = output or f"{work_dir(spark, 'sequence_file_reload')}/counts"
    write_sequence_file(counts, path, "word", "n")
    return read_sequence_file(spark, path, "word", "n")
