"""Word-count and corpus-comparison jobs over ``text_lines`` (two corpora, A and B)."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import NOT_ASCII_LETTER, SPACE_OR_COMMA
from tessera.operators import wordcount as W
from tessera.operators.partitions import for_each_row
from tessera.operators.relational import rows_containing
from tessera.session import run_dir
from tessera.sources import files
from tessera.sources.tables import read_table

KEYWORDS = ("aa", "bb")


def lines(spark: SparkSession, folder: str, corpus: str | None = None) -> DataFrame:
    """Distinct lines (``line_id``, ``value``) of one corpus or both."""
    t = read_table(spark, folder, "text_lines")
    if corpus is not None:
        t = t.where(F.col("corpus") == corpus)
    return W.unique_lines(t)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count space-separated words, save them as ``(word,count)`` lines and return what was saved."""
    out = run_dir(spark, "word_count")
    files.write_text(W.pair_lines(W.word_counts(lines(spark, folder))), out)
    return W.parse_pair_lines(files.read_text(spark, out))


def word_count_top3(spark: SparkSession, folder: str) -> DataFrame:
    return W.top_words(W.word_counts(lines(spark, folder), pattern=SPACE_OR_COMMA), 3)


def word_count_letters_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Count runs of ASCII letters and save them ordered by ascending count."""
    counts = W.word_counts(lines(spark, folder), pattern=NOT_ASCII_LETTER)
    out = run_dir(spark, "word_count_letters")
    files.write_text(W.pair_lines(counts.orderBy("count", "word")), out)
    return W.parse_pair_lines(files.read_text(spark, out))


def word_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    return W.pair_slot_counts(lines(spark, folder))


def keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    return W.keyword_counts(lines(spark, folder, "A"), KEYWORDS)


def vocabulary_difference(spark: SparkSession, folder: str) -> DataFrame:
    return W.vocabulary_difference(lines(spark, folder, "A"), lines(spark, folder, "B"))


def shared_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return W.shared_vocabulary(lines(spark, folder, "A"), lines(spark, folder, "B"))


def corpus_comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword counts of A as ``word,n`` lines plus A's words missing from B, saved and read back."""
    a, b = lines(spark, folder, "A"), lines(spark, folder, "B")
    counted = W.keyword_counts(a, KEYWORDS).select(F.concat("word", F.lit(","), F.col("count").cast("string")).alias("value"))
    missing = W.vocabulary_difference(a, b).select(F.col("word").alias("value"))
    out = run_dir(spark, "corpus_report")
    files.write_text(counted.unionByName(missing), out)
    return files.read_text(spark, out).select(F.col("value").alias("line"))


def unknown_words(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of corpus A with the words that corpus B, as the dictionary, does not know."""
    return W.unknown_words(lines(spark, folder, "A"), lines(spark, folder, "B"))


def note_line(row: Row) -> None:
    """What a line search does with a found line unless told otherwise: note its id in the executor's log."""
    logging.getLogger("tessera.line_search").info("found in line %s", row["line_id"])


def line_search(spark: SparkSession, folder: str, text: str = "aa", action: Callable[[Row], None] = note_line) -> DataFrame:
    """Lines of either corpus that contain ``text``, after running ``action`` for each of them on the executors."""
    found = rows_containing(W.unique_lines(read_table(spark, folder, "text_lines"), ["line_id", "corpus", "ts", "value"]), "value", text)
    out = run_dir(spark, "found_lines")
    found.write.parquet(out)
    found = spark.read.schema(found.schema).parquet(out)
    for_each_row(found, action)
    return found


def letter_s_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count lower-case 's' while the lines stream through a sink, like an accumulator.

    The observation runs in a session of its own: an observed session keeps a
    manager object that cannot be serialised, and MLlib summaries computed
    later in the same session would then fail.
    """
    side = spark.newSession()
    counted, obs = W.counted_characters(lines(side, folder), "s")
    counted.write.format("noop").mode("overwrite").save()
    return spark.createDataFrame([(int(obs.get["n"]),)], "s_count bigint")


def word_count_sequence_file(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts written as a (Text, LongWritable) SequenceFile and read back."""
    out = run_dir(spark, "word_count_seq")
    files.write_sequence_file(W.word_counts(lines(spark, folder)), out)
    return files.read_sequence_file(spark, out, "word string, count bigint")


# Reference SQL (DuckDB) over a view named text_lines.
_UNIQUE_LINES = "(SELECT DISTINCT ON (line_id) * FROM text_lines{where})"
_SPACE_WORDS = "SELECT unnest(string_split(value, ' ')) AS word FROM " + _UNIQUE_LINES

WORD_COUNT_SQL = "SELECT word, count(*) AS count FROM (" + _SPACE_WORDS.format(where="") + ") WHERE word <> '' GROUP BY word"

WORD_COUNT_TOP3_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INT) AS rank, word, count FROM (
  SELECT word, count(*) AS count FROM (
    SELECT unnest(regexp_split_to_array(value, '[ ,]')) AS word FROM """ + _UNIQUE_LINES.format(where="") + """
  ) WHERE word <> '' GROUP BY word) ORDER BY count DESC, word LIMIT 3"""

WORD_COUNT_LETTERS_SAVED_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(value, '[^A-Za-z]')) AS word FROM """ + _UNIQUE_LINES.format(where="") + """
) WHERE word <> '' GROUP BY word"""

WORD_PAIR_COUNT_SQL = """
WITH w AS (SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS ws FROM """ + _UNIQUE_LINES.format(where="") + """),
p AS (SELECT unnest(ws) AS word, unnest(range(len(ws))) AS pos, len(ws) AS k FROM w)
SELECT word, sum(CAST(pos > 0 AS BIGINT) + CAST(pos < k - 1 AS BIGINT)) AS count FROM p
GROUP BY word HAVING sum(CAST(pos > 0 AS BIGINT) + CAST(pos < k - 1 AS BIGINT)) > 0"""

KEYWORD_COUNTS_SQL = "SELECT word, count(*) AS count FROM (" + _SPACE_WORDS.format(where=" WHERE corpus = 'A'") + \
    ") WHERE word IN ('aa', 'bb') GROUP BY word"

VOCABULARY_DIFFERENCE_SQL = "SELECT DISTINCT word FROM (" + _SPACE_WORDS.format(where=" WHERE corpus = 'A'") + \
    ") WHERE word <> '' EXCEPT SELECT word FROM (" + _SPACE_WORDS.format(where=" WHERE corpus = 'B'") + ")"

UNKNOWN_WORDS_SQL = """
WITH l AS (SELECT line_id, list_filter(string_split(value, ' '), lambda x: x <> '') AS ws FROM """ + _UNIQUE_LINES.format(where=" WHERE corpus = 'A'") + """),
w AS (SELECT line_id, unnest(ws) AS word, unnest(range(len(ws))) AS pos FROM l)
SELECT line_id, list(word ORDER BY pos) AS unknown FROM w
WHERE word IN (""" + VOCABULARY_DIFFERENCE_SQL + ") GROUP BY line_id"
LINE_SEARCH_SQL = "SELECT DISTINCT line_id, corpus, ts, value FROM text_lines WHERE contains(value, 'aa')"

SHARED_VOCABULARY_SQL = "SELECT DISTINCT word FROM (" + _SPACE_WORDS.format(where=" WHERE corpus = 'A'") + \
    ") WHERE word <> '' INTERSECT SELECT word FROM (" + _SPACE_WORDS.format(where=" WHERE corpus = 'B'") + ")"

CORPUS_COMPARISON_REPORT_SQL = "SELECT word || ',' || CAST(count AS VARCHAR) AS line FROM (" + KEYWORD_COUNTS_SQL + \
    ") UNION ALL SELECT word AS line FROM (" + VOCABULARY_DIFFERENCE_SQL + ")"

LETTER_S_COUNT_SQL = "SELECT CAST(coalesce(sum(length(value) - length(replace(value, 's', ''))), 0) AS BIGINT) AS s_count FROM " + \
    _UNIQUE_LINES.format(where="")

WORD_COUNT_SEQUENCE_FILE_SQL = WORD_COUNT_SQL
