"""Tables of current rows and word sessions give the same result for any order and borders of deliveries."""

import datetime as dt
import os
import random
import tempfile

from helpers import duck, rows_of, sql_rows
from tessera.plans import streams
from tessera.streaming.landing import CSV_OPTIONS, Landing


def test_late_lines_lengthen_and_join_sessions(spark):
    # made-up deliveries: batch 3 brings the line that joins two sessions, and one before the first
    at = lambda minute, second: dt.datetime(2030, 3, 1, 0, minute, second)
    rows = [(1, "A", 0, at(1, 0), "x y x"), (2, "A", 1, at(3, 0), "x"), (3, "A", 2, at(9, 0), "x"), (4, "A", 3, at(2, 0), "x"), (4, "A", 3, at(2, 0), "x"), (5, "A", 3, at(0, 10), "x")]
    folder = tempfile.mkdtemp(prefix="tessera-lines-")
    spark.createDataFrame(rows, "line_id long, corpus string, batch_no int, ts timestamp, value string").write.parquet(os.path.join(folder, "text_lines.parquet"))
    got = rows_of(streams.stream_word_sessions(spark, folder))
    assert got == sql_rows(duck(folder), streams.STREAM_WORD_SESSIONS_SQL)
    assert {(k[0], k[3]) for k in got} == {("x", 5), ("x", 1), ("y", 1)}


def test_rows_in_any_order_are_published_where_they_were_read(spark):
    landing = Landing(spark, tempfile.mkdtemp(prefix="tessera-landing-"), fmt="csv", options=CSV_OPTIONS)
    assert landing.publish(spark.range(0, 100, 1, 2), None, 4) >= 4
    landing.release()
    rows = spark.read.schema("id long").csv(f"{landing.folder}/d*").selectExpr("id", "input_file_name() AS file").collect()
    assert sorted(r.id for r in rows) == list(range(100))
    files = {f: [r.id for r in rows if r.file == f] for f in {r.file for r in rows}}
    assert all(f.endswith(".gz") and ids == list(range(ids[0], ids[0] + len(ids))) for f, ids in files.items())


def test_newest_figures_take_one_shuffle_and_no_sort(spark, capsys):
    columns = ", ".join(f"{c} string" for c in streams.REGION) + ", report_date date, confirmed long, suspected long, cured long, dead long"
    streams.newest_figures(spark.createDataFrame([], columns)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "Sort" not in plan
