"""Streaming jobs over ``text_lines`` (delivery batches of two corpora) and ``case_reports``.

Each job stages its whole table as files in a landing area, releases them to
the stream in two deliveries and runs the same streaming query after each one
with one checkpoint, so every job also proves that a stop and restart neither
repeats nor loses rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import date_parts, whole_number
from tessera.functions.text import explode_words
from tessera.operators.partitions import spread
from tessera.operators.snapshots import MEASURES, SNAPSHOT_COLUMNS, conform_snapshots
from tessera.operators.wordcount import parse_pair_lines
from tessera.plans.cases import CONFORMED_SNAPSHOTS_SQL
from tessera.session import run_dir
from tessera.sources.tables import read_table
from tessera.streaming import jobs as J
from tessera.streaming.current import SESSIONS, last_sessions, session_changes, upsert_sink
from tessera.streaming.landing import CSV_OPTIONS, Landing, run_available, use_disk_backed_state

LINE_SCHEMA = "line_id bigint, corpus string, batch_no int, ts timestamp, value string"
CASE_TEXT_SCHEMA = ", ".join(f"{c} string" for c in SNAPSHOT_COLUMNS)
ALLOW_LIST = ("a", "b")
REGION = ["country", "country_code", "province", "province_code", "city", "city_code"]
TRIGGERS_PER_DELIVERY = 2
LINES_PER_TASK = 50_000


def _in_two_deliveries(spark: SparkSession, landing: Landing, base: str, writer: Callable[[DataFrame], object],
                       schema: str) -> None:
    """Release the staged files in two halves, running the query to completion after each with one checkpoint."""
    files = -(-landing.waiting // (2 * TRIGGERS_PER_DELIVERY))
    for count in (landing.waiting // 2, None):
        landing.release(count)
        run_available(writer(landing.stream(schema, max(1, files))), f"{base}/checkpoint")


def _deliver_into(spark: SparkSession, folder: str, base: str, writer: Callable[[DataFrame], object]) -> str:
    """Replay ``text_lines`` in batch order through ``writer`` under ``base``; returns ``base``."""
    use_disk_backed_state(spark)
    landing = Landing(spark, f"{base}/landing")
    lines = read_table(spark, folder, "text_lines").select("line_id", "corpus", "batch_no", "ts", "value")
    landing.publish(lines, "batch_no", 2 * TRIGGERS_PER_DELIVERY)
    _in_two_deliveries(spark, landing, base, writer, LINE_SCHEMA)
    return base


def _per_batch(spark: SparkSession, folder: str, name: str, transform, schema: str) -> DataFrame:
    """Run a stateless per-micro-batch ``transform`` into epoch folders and read all of them back."""
    base = run_dir(spark, name)
    _deliver_into(spark, folder, base, lambda s: s.writeStream.foreachBatch(J.epoch_sink(f"{base}/out", transform)))
    return J.read_epochs(spark, f"{base}/out", schema)


def _unique(batch: DataFrame) -> DataFrame:
    """A micro-batch without redelivered copies (they arrive in the same delivery batch).

    Lines are dealt to tasks by number, since a task that counts words needs far more memory than its lines take.
    """
    return spread(batch, batch.count(), "line_id", per_task=LINES_PER_TASK).distinct()


def stream_batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return _per_batch(spark, folder, "stream_batch_word_count",
                      lambda b, e: J.batch_word_counts(_unique(b)), "batch_no int, word string, count bigint")


def stream_allowlist_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return _per_batch(spark, folder, "stream_allowlist_word_count",
                      lambda b, e: J.batch_word_counts(_unique(b), allow=ALLOW_LIST), "batch_no int, word string, count bigint")


def stream_line_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return _per_batch(spark, folder, "stream_line_frequency",
                      lambda b, e: _unique(b).groupBy("batch_no", "value").count(), "batch_no int, value string, count bigint")


def stream_batch_word_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch counts saved as one text folder per delivery batch; a rerun replaces its batch's folder."""
    base = run_dir(spark, "stream_batch_word_files")
    out = f"{base}/out"

    def save(batch: DataFrame, epoch: int) -> None:
        counts = J.batch_word_counts(_unique(batch))
        text = counts.select("batch_no", F.format_string("(%s,%s)", "word", "count").alias("value"))
        # one writer per delivery batch: each folder gets one file instead of one per task
        (text.repartition("batch_no").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_no").text(out))

    _deliver_into(spark, folder, base, lambda s: s.writeStream.foreachBatch(save))
    back = spark.read.text(out)
    return parse_pair_lines(back, keep=["batch_no"]).select(F.col("batch_no").cast("int"), "word", "count")


def stream_word_state_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "stream_word_state_by_batch")
    handler = J.running_totals_sink(f"{base}/out", f"{base}/state", lambda b: J.batch_word_counts(_unique(b)))
    _deliver_into(spark, folder, base, lambda s: s.writeStream.foreachBatch(handler))
    return J.read_epochs(spark, f"{base}/out", "batch_no int, word string, total bigint")


def _latest_epoch(spark: SparkSession, out: str, schema: str) -> DataFrame:
    every = spark.read.schema(schema + ", epoch bigint").parquet(out)
    last = every.agg(F.max("epoch")).first()[0]
    cols = [c.split()[0] for c in schema.split(", ")]
    return every.where(F.col("epoch") == last).select(*cols)


def _complete(spark, folder, name, build, schema):
    """Run a complete-mode aggregation; each trigger rewrites the whole result, the last one is returned."""
    base = run_dir(spark, name)
    out = f"{base}/out"
    _deliver_into(spark, folder, base, lambda s: build(J.unique_stream_lines(s)).writeStream.outputMode("complete")
                  .foreachBatch(J.epoch_sink(out, lambda b, e: b)))
    return _latest_epoch(spark, out, schema)


def stream_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return _complete(spark, folder, "stream_running_word_count",
                     lambda s: s.select(explode_words("value")).groupBy("word").count(), "word string, count bigint")


def _updated(spark, folder, name, build, key):
    """Run a windowed count in update mode (only changed windows leave each trigger); return each window's last update."""
    base = run_dir(spark, name)
    out = f"{base}/out"
    _deliver_into(spark, folder, base, lambda s: J.flatten_window(build(J.unique_stream_lines(s)), key)
                  .writeStream.outputMode("update").foreachBatch(J.epoch_sink(out, lambda b, e: b)))
    every = spark.read.schema(f"window_start timestamp, window_end timestamp, {key} string, count bigint, epoch bigint").parquet(out)
    last = every.groupBy("window_start", key).agg(F.max_by(F.struct("window_end", "count"), "epoch").alias("r"))
    return last.select("window_start", F.col("r.window_end").alias("window_end"), key, F.col("r.count").alias("count"))


def _sliding(spark, folder, name, rows, key, size, slide, start=None):
    """Count each micro-batch by pane, then add up the panes of all batches and assemble the sliding windows.

    Copies of a line arrive in one batch and are removed there, so the stream
    keeps no state and no line can be late.
    """
    pane = f"{J.pane_seconds(size, slide, start)} seconds"
    counts = _per_batch(spark, folder, name, lambda b, _: J.flatten_window(J.windowed_counts(rows(_unique(b)), key, pane), key),
                        f"window_start timestamp, window_end timestamp, {key} string, count bigint")
    return J.windows_from_panes(counts.withColumnRenamed("window_start", "pane_start"), key, size, slide, start)


def stream_sliding_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts over 15 s windows ending on every multiple of 10 s (so they start at 5 s past)."""
    return _sliding(spark, folder, "stream_sliding_line_count", lambda s: s, "value", "15 seconds", "10 seconds", "5 seconds")


def stream_sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over 20 s windows sliding every 5 s; no line is dropped as late."""
    return _sliding(spark, folder, "stream_sliding_word_count", J.word_events, "word", "20 seconds", "5 seconds")


def stream_tumbling_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute word counts in update mode, never closed; the result is each window's last update."""
    return _updated(spark, folder, "stream_tumbling_word_count",
                    lambda s: J.windowed_counts(J.word_events(s), "word", "1 minute"), "word")


def stream_trending_words(spark: SparkSession, folder: str, most: int = 10) -> DataFrame:
    """Per minute, the words whose use rose most against the minute before; late lines count in their own minute."""
    counts = _sliding(spark, folder, "stream_trending_words", J.word_events, "word", "1 minute", "1 minute")
    # each count is this minute's and the next one's previous
    zero = F.lit(0).cast("bigint")
    both = F.explode(F.array(F.struct("window_start", F.col("count"), zero.alias("previous")),
                             F.struct(F.col("window_end").alias("window_start"), zero.alias("count"), F.col("count").alias("previous"))))
    pairs = counts.select("word", both.alias("c")).groupBy("c.window_start", "word").agg(F.sum("c.count").alias("count"), F.sum("c.previous").alias("previous"))
    rise = F.col("count") - F.col("previous")
    risen = pairs.where(rise > 0).withColumn("score", (rise * rise) / (F.col("count") + F.col("previous")))
    place = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("score"), "word"))
    return risen.withColumn("rank", place).where(F.col("rank") <= most).select("window_start", "rank", "word", "count", "previous", "score")


def stream_watermark_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute word counts, each window emitted once after a one-minute watermark passes its end."""
    base = run_dir(spark, "stream_watermark_word_count")
    counter = J.WatermarkedWindowCounts(f"{base}/out", f"{base}/state")
    _deliver_into(spark, folder, base, lambda s: s.writeStream.foreachBatch(lambda b, e: counter.handle(_unique(b), e)))
    counter.finish(spark)
    return J.read_epochs(spark, f"{base}/out", "window_start timestamp, window_end timestamp, word string, count bigint")


def stream_word_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's occurrences in sessions that end when it stays away for more than a minute; late lines still count."""
    return last_sessions(_per_batch(spark, folder, "stream_word_sessions", lambda b, _: session_changes(J.word_events(_unique(b))), SESSIONS))


def stream_token_events(spark: SparkSession, folder: str) -> DataFrame:
    """One event per word with its line's time, appended exactly once to a Parquet sink."""
    base = run_dir(spark, "stream_token_events")
    out = f"{base}/out"
    _deliver_into(spark, folder, base, lambda s: J.word_events(J.unique_stream_lines(s))
                  .writeStream.format("parquet").option("path", out))
    return spark.read.schema("word string, ts timestamp").parquet(out)


def stream_line_csv_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Append every delivered line and its time to CSV files; copies are kept."""
    base = run_dir(spark, "stream_line_csv_archive")
    out = f"{base}/out"
    _deliver_into(spark, folder, base, lambda s: s.select("value", "ts").writeStream.format("csv")
                  .options(**CSV_OPTIONS).option("path", out))
    return spark.read.schema("value string, ts timestamp").options(**CSV_OPTIONS).csv(out)


def _deliver_cases(spark: SparkSession, folder: str, base: str, writer) -> None:
    """Publish the raw snapshot text as headerless CSV files and stream them in two deliveries."""
    landing = Landing(spark, f"{base}/landing", fmt="csv", options=CSV_OPTIONS)
    landing.publish(read_table(spark, folder, "case_reports").toDF(*SNAPSHOT_COLUMNS), None, 2 * TRIGGERS_PER_DELIVERY)
    _in_two_deliveries(spark, landing, base, writer, CASE_TEXT_SCHEMA)


def case_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot CSV files picked up as a stream with a declared schema; measures as 32-bit numbers."""
    base = run_dir(spark, "case_file_stream")
    out = f"{base}/out"
    text = [c for c in SNAPSHOT_COLUMNS if c not in MEASURES]
    _deliver_cases(spark, folder, base, lambda s: s.select(*text, *[whole_number(m, "int").alias(m) for m in MEASURES])
                   .writeStream.format("parquet").option("path", out))
    schema = ", ".join([f"{c} string" for c in text] + [f"{m} int" for m in MEASURES])
    return spark.read.schema(schema).parquet(out)


def newest_figures(rows: DataFrame) -> DataFrame:
    """Per region the figures of its newest date, each the largest reported; rows without a date are the oldest."""
    # one number that sorts by date, then by figure, with a missing figure below all others of its date
    day = F.coalesce(F.unix_date("report_date"), F.lit(-10**8)).cast("decimal(10,0)") * F.lit(f"{10**20}").cast("decimal(21,0)")
    place = lambda m: day + F.coalesce(F.col(m).cast("decimal(20,0)"), F.lit(f"{-10**19}").cast("decimal(20,0)"))
    return rows.groupBy(*REGION).agg(F.max("report_date").alias("report_date"), *[F.max_by(m, place(m)).alias(m) for m in MEASURES])


def region_current_figures(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per country, province and city from streamed snapshot rows; late reports never replace newer ones."""
    base = run_dir(spark, "region_current_figures")
    table = f"{base}/current"
    keep_current = upsert_sink(table, REGION, newest_figures)
    _deliver_cases(spark, folder, base, lambda s: s.writeStream.foreachBatch(
        lambda batch, epoch: keep_current(conform_snapshots(batch).drop("level"), epoch)))
    return spark.read.parquet(table).drop("part")


def case_stream_first_of_month(spark: SparkSession, folder: str) -> DataFrame:
    """Stream snapshot rows through a view, split the date into numbers and keep first-of-month reports."""
    base = run_dir(spark, "case_stream_first_of_month")
    out = f"{base}/out"

    def build(s: DataFrame):
        y, m, d = date_parts("report_date")
        typed = s.select(y.alias("year"), m.alias("month"), d.alias("day"),
                         *[c for c in SNAPSHOT_COLUMNS[1:] if c not in MEASURES],
                         *[whole_number(x, "int").alias(x) for x in MEASURES])
        typed.createOrReplaceTempView("case_stream_rows")
        first = s.sparkSession.sql("SELECT * FROM case_stream_rows WHERE day = 1")
        return first.writeStream.format("parquet").option("path", out)

    _deliver_cases(spark, folder, base, build)
    cols = ["year int", "month int", "day int"] + [f"{c} string" for c in SNAPSHOT_COLUMNS[1:] if c not in MEASURES] + \
        [f"{x} int" for x in MEASURES]
    return spark.read.schema(", ".join(cols)).parquet(out)


# Reference SQL (DuckDB): each stream's final result equals a batch query over the whole table.
_U = "(SELECT DISTINCT ON (line_id) * FROM text_lines)"
_W = "(SELECT batch_no, ts, unnest(string_split(value, ' ')) AS word FROM " + _U + ")"

STREAM_BATCH_WORD_COUNT_SQL = "SELECT batch_no, word, count(*) AS count FROM " + _W + " WHERE word <> '' GROUP BY ALL"
STREAM_BATCH_WORD_FILES_SQL = STREAM_BATCH_WORD_COUNT_SQL
STREAM_ALLOWLIST_WORD_COUNT_SQL = "SELECT batch_no, word, count(*) AS count FROM " + _W + " WHERE word IN ('a', 'b') GROUP BY ALL"
STREAM_LINE_FREQUENCY_SQL = "SELECT batch_no, value, count(*) AS count FROM " + _U + " GROUP BY ALL"
STREAM_RUNNING_WORD_COUNT_SQL = "SELECT word, count(*) AS count FROM " + _W + " WHERE word <> '' GROUP BY ALL"
STREAM_WORD_STATE_BY_BATCH_SQL = """
SELECT batch_no, word, CAST(sum(c) OVER (PARTITION BY word ORDER BY batch_no) AS BIGINT) AS total FROM (
  SELECT batch_no, word, count(*) AS c FROM """ + _W + """ WHERE word <> '' GROUP BY ALL)"""
STREAM_TOKEN_EVENTS_SQL = "SELECT word, ts FROM " + _W + " WHERE word <> ''"
STREAM_LINE_CSV_ARCHIVE_SQL = "SELECT value, ts FROM text_lines"
_US = "epoch_us(ts)"
STREAM_SLIDING_LINE_COUNT_SQL = """
WITH s AS (SELECT value, """ + _US + """ AS t, ((""" + _US + """ - 5000000) // 10000000) * 10000000 + 5000000 AS s1 FROM """ + _U + """),
w AS (SELECT value, s1 AS st FROM s UNION ALL SELECT value, s1 - 10000000 FROM s WHERE t < s1 + 5000000)
SELECT make_timestamp(st) AS window_start, make_timestamp(st + 15000000) AS window_end, value, count(*) AS count
FROM w GROUP BY ALL"""
STREAM_SLIDING_WORD_COUNT_SQL = """
WITH s AS (SELECT word, (""" + _US + """ // 5000000) * 5000000 AS s4 FROM """ + _W + """ WHERE word <> ''),
w AS (SELECT word, s4 - k * 5000000 AS st FROM s, range(4) r(k))
SELECT make_timestamp(st) AS window_start, make_timestamp(st + 20000000) AS window_end, word, count(*) AS count
FROM w GROUP BY ALL"""
STREAM_TUMBLING_WORD_COUNT_SQL = """
SELECT make_timestamp((""" + _US + """ // 60000000) * 60000000) AS window_start,
       make_timestamp((""" + _US + """ // 60000000) * 60000000 + 60000000) AS window_end, word, count(*) AS count
FROM """ + _W + " WHERE word <> '' GROUP BY ALL"
STREAM_WATERMARK_WORD_COUNT_SQL = """
WITH w AS (SELECT batch_no, (""" + _US + """ // 60000000) * 60000000 AS st, word FROM """ + _W + """ WHERE word <> ''),
b AS (SELECT batch_no, max(""" + _US + """) AS bmax FROM """ + _U + """ GROUP BY batch_no),
wm AS (SELECT batch_no, max(bmax) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000000 AS wm FROM b
       UNION ALL SELECT 2147483647, max(bmax) - 60000000 FROM b),
closes AS (SELECT st, min(wm.batch_no) AS close FROM (SELECT DISTINCT st FROM w) d JOIN wm ON d.st + 60000000 <= wm.wm GROUP BY st)
SELECT make_timestamp(st) AS window_start, make_timestamp(st + 60000000) AS window_end, word, count(*) AS count
FROM w JOIN closes USING (st) WHERE w.batch_no <= closes.close GROUP BY ALL"""

_INT = "CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$') " \
    "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS INT) END AS {c}"
CASE_FILE_STREAM_SQL = "SELECT report_date, country, country_code, province, province_code, city, city_code, " + \
    ", ".join(_INT.format(c=m) for m in MEASURES) + " FROM case_reports"
_PART = "CASE WHEN len(p) = 3 AND regexp_matches(regexp_replace(p[{i}], '^\\s+|\\s+$', '', 'g'), '^[0-9]+$') " \
    "THEN TRY_CAST(regexp_replace(p[{i}], '^\\s+|\\s+$', '', 'g') AS INT) END"
CASE_STREAM_FIRST_OF_MONTH_SQL = "SELECT * FROM (SELECT " + _PART.format(i=1) + " AS year, " + _PART.format(i=2) + \
    " AS month, " + _PART.format(i=3) + " AS day, country, country_code, province, province_code, city, city_code, " + \
    ", ".join(_INT.format(c=m) for m in MEASURES) + \
    " FROM (SELECT *, string_split(report_date, '-') AS p FROM case_reports)) WHERE day = 1"
STREAM_WORD_SESSIONS_SQL = """
WITH o AS (SELECT word, ts, coalesce(ts - lag(ts) OVER (PARTITION BY word ORDER BY ts) > INTERVAL 1 MINUTE, true) AS first
           FROM """ + _W + """ WHERE word <> ''),
s AS (SELECT word, ts, sum(CAST(first AS INT)) OVER (PARTITION BY word ORDER BY ts) AS session FROM o)
SELECT word, min(ts) AS session_start, max(ts) AS session_end, count(*) AS occurrences FROM s GROUP BY word, session"""
REGION_CURRENT_FIGURES_SQL = "WITH " + CONFORMED_SNAPSHOTS_SQL + """,
d AS (SELECT country, country_code, province, province_code, city, city_code, report_date,
             max(confirmed) AS confirmed, max(suspected) AS suspected, max(cured) AS cured, max(dead) AS dead FROM conformed GROUP BY ALL)
SELECT * FROM d QUALIFY row_number() OVER (
  PARTITION BY country, country_code, province, province_code, city, city_code ORDER BY report_date DESC NULLS LAST) = 1"""
STREAM_TRENDING_WORDS_SQL = """
WITH c AS (SELECT date_trunc('minute', ts) AS m, word, count(*) AS n FROM """ + _W + """ WHERE word <> '' GROUP BY ALL),
p AS (SELECT c.m, c.word, c.n, coalesce(b.n, 0) AS previous FROM c LEFT JOIN c b ON b.word = c.word AND b.m = c.m - INTERVAL 1 MINUTE)
SELECT m AS window_start, row_number() OVER (PARTITION BY m ORDER BY (n - previous) * (n - previous) / (n + previous) DESC, word) AS rank,
       word, n AS count, previous, (n - previous) * (n - previous) / (n + previous) AS score
FROM p WHERE n > previous QUALIFY rank <= 10"""
