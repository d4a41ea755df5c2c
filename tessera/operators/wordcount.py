"""Word counts and corpus comparisons.

Every count is an ``explode`` followed by ``groupBy().count()``: Spark adds a
map-side partial count before the shuffle, so even a word holding a third of
all occurrences ships one row per task, not one per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tessera.functions.text import SPACE, explode_words, words


def unique_lines(lines: DataFrame, columns: Sequence[str] = ("line_id", "value")) -> DataFrame:
    """One row per line id, keeping only ``columns``.

    Redelivered lines are exact copies, so a plain ``distinct`` over the
    projected columns removes them: a hash aggregate with a map-side partial
    step that ships only the columns the job needs.
    """
    return lines.select(*columns).distinct()


def word_counts(lines: DataFrame, col: str = "value", pattern: str = SPACE) -> DataFrame:
    """``(word, count)`` over all lines, case-sensitive."""
    return lines.select(explode_words(col, pattern)).groupBy("word").count()


def keyword_counts(lines: DataFrame, keywords: Sequence[str], col: str = "value", pattern: str = SPACE) -> DataFrame:
    """Counts of the chosen words only; the filter runs before the shuffle, and absent words give no row."""
    exploded = lines.select(explode_words(col, pattern))
    return exploded.where(F.col("word").isin(list(keywords))).groupBy("word").count()


def top_words(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` most frequent words, ties by word, numbered 1..n (a distributed top-k)."""
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")


def pair_slot_counts(lines: DataFrame, col: str = "value", pattern: str = SPACE) -> DataFrame:
    """How often each word fills a slot of the adjacent word pairs of its line.

    A line of k words has pairs (w1,w2)..(wk-1,wk); an inner word fills two
    slots and an end word one, so each occurrence carries its weight and no
    pair is ever materialised.
    """
    ws = lines.select(words(col, pattern).alias("ws"))
    pos = ws.select(F.posexplode("ws").alias("pos", "word"), F.size("ws").alias("k"))
    weight = (F.col("pos") > 0).cast("long") + (F.col("pos") < F.col("k") - 1).cast("long")
    return pos.select("word", weight.alias("w")).where(F.col("w") > 0).groupBy("word").agg(F.sum("w").alias("count"))


def weighted_word_totals(rows: DataFrame, text_col: str, weight_col: str, pattern: str = SPACE) -> DataFrame:
    """Each word of ``text_col`` adds the row's weight; NULL weights add nothing."""
    exploded = rows.select(explode_words(text_col, pattern), F.col(weight_col).alias("w"))
    return exploded.groupBy("word").agg(F.sum("w").alias("total"))


def vocabulary(lines: DataFrame, col: str = "value", pattern: str = SPACE) -> DataFrame:
    return lines.select(explode_words(col, pattern)).distinct()


def vocabulary_difference(a: DataFrame, b: DataFrame, col: str = "value", pattern: str = SPACE) -> DataFrame:
    """Distinct words of ``a`` that never occur in ``b`` (an anti join, duplicates of ``a`` removed first)."""
    return vocabulary(a, col, pattern).join(vocabulary(b, col, pattern), "word", "left_anti")


def shared_vocabulary(a: DataFrame, b: DataFrame, col: str = "value", pattern: str = SPACE) -> DataFrame:
    return vocabulary(a, col, pattern).join(vocabulary(b, col, pattern), "word", "left_semi")


def unknown_words(lines: DataFrame, dictionary: DataFrame, key: str = "line_id", col: str = "value", pattern: str = SPACE) -> DataFrame:
    """Per line of ``lines``, the words that no line of ``dictionary`` has, in their order and once per occurrence.

    The vocabularies are compared first, so only unknown words are looked up
    per occurrence, however often the known ones occur.
    """
    unknown = vocabulary_difference(lines, dictionary, col, pattern)
    placed = lines.select(key, F.posexplode(words(col, pattern)).alias("place", "word")).join(unknown, "word", "left_semi")
    found = placed.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("found"))
    return found.select(key, F.col("found.word").alias("unknown"))


def counted_characters(lines: DataFrame, char: str, col: str = "value") -> tuple[DataFrame, Observation]:
    """Pass the lines through while counting ``char``; the count is ready after an action.

    Run it in a dedicated session (``spark.newSession()``) when the same
    session will later fit MLlib models: observing makes the session itself
    unserialisable, which breaks model summaries.
    """
    obs = Observation("character_count")
    c = F.col(col)
    counted = lines.observe(obs, F.coalesce(F.sum(F.length(c) - F.length(F.replace(c, F.lit(char), F.lit("")))), F.lit(0)).alias("n"))
    return counted, obs


def pair_lines(counts: DataFrame, key: str = "word", value: str = "count") -> DataFrame:
    """Text lines ``(key,value)``, the form a key/value pair prints in."""
    return counts.select(F.format_string("(%s,%s)", F.col(key), F.col(value)).alias("value"))


def parse_pair_lines(text: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Inverse of :func:`pair_lines` for a numeric value; the key may itself hold commas."""
    m = r"^\((.*),(-?[0-9]+)\)$"
    return text.select(
        *keep, F.regexp_extract("value", m, 1).alias("word"), F.regexp_extract("value", m, 2).cast("bigint").alias("count")
    )
