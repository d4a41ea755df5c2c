"""Streams on hand-built deliveries: exact CSV text, late rows, restarts, per-batch output."""

import datetime as dt
import os
import tempfile
from collections import Counter

from helpers import duck, rows_of, sql_rows
from tessera.plans import streams
from tessera.sources import files


def test_csv_keeps_text_exactly(spark):
    # made-up strings that CSV tends to mangle
    odd = ["", " lead", "trail ", 'quo"te', "a,b", "back\\slash", "\t", "多字节", None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(odd)], "k int, v string")
    out = tempfile.mkdtemp(prefix="tessera-csv-") + "/t"
    files.write_csv(df, out)
    back = {r["k"]: r["v"] for r in files.read_csv(spark, out, "k int, v string").collect()}
    assert back == dict(enumerate(odd))


def _lines_folder(spark, rows):
    folder = tempfile.mkdtemp(prefix="tessera-lines-")
    spark.createDataFrame(rows, "line_id long, corpus string, batch_no int, ts timestamp, value string") \
        .coalesce(1).write.parquet(os.path.join(folder, "text_lines.parquet"))
    return folder


def _t(minute, second=0):
    return dt.datetime(2030, 3, 1, 0, minute, second)


def test_watermark_drops_rows_after_their_window_closed(spark):
    # made-up deliveries: batch 3 holds a late 'x' for minute 0 after the watermark passed it
    rows = [
        (1, "A", 0, _t(0, 10), "x y"),
        (2, "A", 1, _t(1, 30), "x"),
        (3, "A", 2, _t(3, 0), "y"),
        (4, "A", 3, _t(0, 40), "x"),
        (4, "A", 3, _t(0, 40), "x"),
        (5, "A", 4, _t(2, 10), "x"),
        (6, "A", 5, _t(6, 0), "z"),
    ]
    folder = _lines_folder(spark, rows)
    got = rows_of(streams.stream_watermark_word_count(spark, folder))
    assert got == sql_rows(duck(folder), streams.STREAM_WATERMARK_WORD_COUNT_SQL)
    # watermarks by batch: none, 23:59:10, 00:00:30, 00:02:00, 00:02:00, 00:02:00, then 00:05:00 at the end;
    # minute 0 closes at batch 3 (its late 'x' still counts), minute 6 never closes
    as_dict = {(k[0][11:16], k[2]): k[3] for k in got}
    assert as_dict == {("00:00", "x"): 2, ("00:00", "y"): 1, ("00:01", "x"): 1, ("00:02", "x"): 1, ("00:03", "y"): 1}


def test_running_state_survives_restart(spark):
    # made-up deliveries over eight batches, with a redelivered copy
    rows = [(i, "A", i, _t(0, i), "w v" if i % 2 else "w") for i in range(8)] + [(3, "A", 3, _t(0, 3), "w v")]
    folder = _lines_folder(spark, rows)
    got = rows_of(streams.stream_word_state_by_batch(spark, folder))
    want = Counter()
    total = Counter()
    for b in range(8):
        words = ["w", "v"] if b % 2 else ["w"]
        for w in words:
            total[w] += 1
        for w in words:
            want[(b, w, total[w])] += 1
    assert got == want


def test_per_batch_text_folders(spark):
    rows = [(1, "A", 4, _t(0, 1), "a b a"), (2, "B", 4, _t(0, 2), "b"), (3, "A", 9, _t(0, 3), "a,b")]
    folder = _lines_folder(spark, rows)
    got = rows_of(streams.stream_batch_word_files(spark, folder))
    assert got == Counter({(4, "a", 2): 1, (4, "b", 2): 1, (9, "a,b", 1): 1})


def test_pane_assembly_equals_direct_sliding_windows(spark):
    import random

    from pyspark.sql import functions as F

    from tessera.streaming import jobs as J
    rnd = random.Random(9)
    rows = [(_t(rnd.randint(0, 9), rnd.randint(0, 59)) + dt.timedelta(microseconds=rnd.randint(0, 999999)),
             rnd.choice(["a", "b", "c"])) for _ in range(400)]
    df = spark.createDataFrame(rows, "ts timestamp, word string")
    for size, slide, start in [("20 seconds", "5 seconds", None), ("15 seconds", "10 seconds", "5 seconds"),
                               ("1 minute", "1 minute", None)]:
        pane = f"{J.pane_seconds(size, slide, start)} seconds"
        panes = J.flatten_window(J.windowed_counts(df, "word", pane), "word").withColumnRenamed("window_start", "pane_start")
        assembled = J.windows_from_panes(panes, "word", size, slide, start)
        direct = J.flatten_window(J.windowed_counts(df, "word", size, slide, start), "word")
        assert rows_of(assembled) == rows_of(direct.select("window_start", "window_end", "word", F.col("count")))


def test_no_job_loses_delivery_batch_0(spark):
    rows = [(i, "A", i // 2, _t(0, i), "a b") for i in range(8)]
    folder = _lines_folder(spark, rows + rows[:1])
    assert streams.stream_token_events(spark, folder).count() == 16
    assert {r["word"]: r["count"] for r in streams.stream_tumbling_word_count(spark, folder).collect()} == {"a": 8, "b": 8}
    assert sum(r["count"] for r in streams.stream_sliding_word_count(spark, folder).collect()) == 64


def test_tasks_hold_no_more_lines_or_windows_when_a_batch_grows(spark, monkeypatch):
    from tessera.operators import partitions
    from tessera.streaming import jobs as J
    monkeypatch.setattr(streams, "LINES_PER_TASK", 50, raising=False)
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100, raising=False)
    held = lambda df: df.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    lines = spark.createDataFrame([(i % 1900, "A", 0, _t(0, i % 1900 % 60), "a b") for i in range(2000)], streams.LINE_SCHEMA)
    unique = held(streams._unique(lines))
    assert sum(unique) == 1900 and max(unique) < 100
    panes = spark.createDataFrame([(_t(0, 0), f"w{i}", 1) for i in range(1000)], "pane_start timestamp, word string, count bigint")
    windows = held(J.windows_from_panes(panes, "word", "20 seconds", "5 seconds"))
    assert sum(windows) == 4000 and max(windows) < 200
