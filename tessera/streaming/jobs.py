"""Streaming transformations and idempotent micro-batch sinks.

Per-batch results go through ``foreachBatch``: every micro-batch overwrites
its own ``epoch=<id>`` folder, so a retried micro-batch replaces its output
instead of adding to it.  State that must survive restarts lives either in
Spark's state store (the query checkpoint) or, for running totals reported per
delivery batch, in versioned state tables beside the checkpoint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import SPACE, explode_words
from tessera.operators.partitions import spread
from tessera.session import hadoop_fs


# Output folder number of the step that runs after the last micro-batch.
FINAL_EPOCH = 1 << 62


def batch_clock(batch_col: str = "batch_no"):
    """A timestamp that advances with the delivery batch number, used to bound deduplication state.

    A stream's first watermark stands at the epoch and whatever is not after it
    counts as late, so batch 0 is one second past it.
    """
    return F.timestamp_seconds(F.col(batch_col).cast("long") + 1)


def unique_stream_lines(stream: DataFrame, key: str = "line_id", batch_col: str = "batch_no") -> DataFrame:
    """Drop redelivered copies of a line within its delivery batch.

    Copies arrive in the same batch, so the state for a batch is dropped as
    soon as a later batch is seen: a zero-delay watermark on the batch clock.
    """
    return stream.withColumn("_batch_clock", batch_clock(batch_col)).withWatermark("_batch_clock", "0 seconds") \
        .dropDuplicates([key, "_batch_clock"]).drop("_batch_clock")


def epoch_sink(out: str, transform: Callable[[DataFrame, int], DataFrame], fmt: str = "parquet") -> Callable:
    """A ``foreachBatch`` function writing ``transform(batch)`` to ``out/epoch=<id>``, replacing any earlier try."""
    def handle(batch: DataFrame, epoch: int) -> None:
        transform(batch, epoch).write.mode("overwrite").format(fmt).save(f"{out}/epoch={epoch}")
    return handle


def read_epochs(spark: SparkSession, out: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Everything an :func:`epoch_sink` wrote, without the epoch column."""
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.read.schema(schema + ", epoch bigint").format(fmt).load(out).select(*cols)


def batch_word_counts(lines: DataFrame, batch_col: str = "batch_no", pattern: str = SPACE,
                      allow: Sequence[str] | None = None) -> DataFrame:
    """Word counts per delivery batch inside one micro-batch of unique lines."""
    w = lines.select(F.col(batch_col), explode_words("value", pattern))
    if allow is not None:
        allowed = lines.sparkSession.createDataFrame([(a,) for a in dict.fromkeys(allow)], "word string")
        w = w.join(F.broadcast(allowed), "word", "left_semi")
    return w.groupBy(batch_col, "word").count()


def _latest_version(spark: SparkSession, root: str, before: int) -> str | None:
    fs, path = hadoop_fs(spark, root)
    if not fs.exists(path):
        return None
    versions = [int(s.getPath().getName()[2:]) for s in fs.listStatus(path) if s.getPath().getName().startswith("v=")]
    older = [v for v in versions if v < before]
    return f"{root}/v={max(older)}" if older else None


class _Versions:
    """State versions written by this process; all but the two newest are removed once superseded.

    A retried epoch reads the newest version older than itself, so the
    previous version is always kept.  Versions left by an earlier process
    are never touched.
    """

    def __init__(self):
        self.made: dict[str, list[int]] = {}

    def wrote(self, spark: SparkSession, root: str, epoch: int) -> None:
        mine = self.made.setdefault(root, [])
        mine.append(epoch)
        keep = sorted(set(mine))[-2:]
        fs, _ = hadoop_fs(spark, root)
        jvm = spark.sparkContext._jvm
        for old in [v for v in mine if v not in keep]:
            fs.delete(jvm.org.apache.hadoop.fs.Path(f"{root}/v={old}"), True)
        self.made[root] = keep


def running_totals_sink(out: str, state: str, counts: Callable[[DataFrame], DataFrame],
                        batch_col: str = "batch_no") -> Callable:
    """``foreachBatch`` function: per (batch, word) totals over all batches so far.

    ``counts`` turns a micro-batch into (batch, word, count).  Totals carried
    from earlier micro-batches are read from the newest state version older
    than this epoch, so a retried epoch recomputes from the same state.
    """
    versions = _Versions()

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        c = counts(batch)
        prev_path = _latest_version(spark, state, epoch)
        prev = (spark.read.parquet(prev_path) if prev_path
                else spark.createDataFrame([], "word string, total bigint"))
        w = Window.partitionBy("word").orderBy(batch_col).rowsBetween(Window.unboundedPreceding, 0)
        joined = c.join(prev.withColumnRenamed("total", "_prev"), "word", "left")
        out_rows = joined.select(batch_col, "word", (F.sum("count").over(w) + F.coalesce(F.col("_prev"), F.lit(0))).alias("total"))
        out_rows.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")
        added = c.groupBy("word").agg(F.sum("count").alias("_add"))
        new_state = prev.join(added, "word", "full").select(
            "word", (F.coalesce(F.col("total"), F.lit(0)) + F.coalesce(F.col("_add"), F.lit(0))).alias("total"))
        new_state.write.mode("overwrite").parquet(f"{state}/v={epoch}")
        versions.wrote(spark, state, epoch)
    return handle


def word_events(lines: DataFrame, pattern: str = SPACE) -> DataFrame:
    """One row per word occurrence with its line's time."""
    return lines.select(explode_words("value", pattern), "ts")


def windowed_counts(rows: DataFrame, key: str, size: str, slide: str | None = None, start: str | None = None) -> DataFrame:
    """Counts per event-time window and ``key``; windows start at the epoch shifted by ``start``."""
    if slide:
        win = F.window("ts", size, slide, start) if start else F.window("ts", size, slide)
    else:
        win = F.window("ts", size)
    return rows.groupBy(win.alias("w"), key).count()


def _seconds(text: str) -> int:
    n, unit = text.split()
    return int(n) * {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]


def pane_seconds(size: str, slide: str, start: str | None = None) -> int:
    """Largest pane that tiles every window exactly: gcd of size, slide and start offset."""
    from math import gcd
    return gcd(gcd(_seconds(size), _seconds(slide)), _seconds(start) if start else 0) or 1


def windows_from_panes(panes: DataFrame, key: str, size: str, slide: str, start: str | None = None) -> DataFrame:
    """Sliding-window counts assembled from per-pane counts (``pane_start``, ``key``, ``count``).

    Each row of the stream is counted once, in its pane; a window's count is
    the sum of the panes it covers ("no pane, no gain").  This keeps the
    streaming state size/pane times smaller than counting every window.  A pane
    may come in several rows, one for each batch that had a part of it.
    """
    size_s, slide_s = _seconds(size), _seconds(slide)
    offset = _seconds(start) if start else 0
    pane = pane_seconds(size, slide, start)
    p = F.unix_seconds("pane_start")
    starts = F.array(*[p - j * pane for j in range(size_s // pane)])
    w = panes.select(F.explode(F.filter(starts, lambda st: F.pmod(st - offset, F.lit(slide_s)) == 0)).alias("st"), key, "count")
    out = spread(w, panes.count() * -(-size_s // slide_s), "st", key).groupBy("st", key).agg(F.sum("count").alias("count"))
    return out.select(F.timestamp_seconds("st").alias("window_start"), F.timestamp_seconds(F.col("st") + size_s).alias("window_end"),
                      key, "count")


def flatten_window(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "count")


class WatermarkedWindowCounts:
    """Per-minute word counts emitted once, when the watermark passes the window's end.

    The watermark for delivery batch k is the latest ``ts`` of the batches
    before k minus ``delay``.  A window is emitted at the first batch whose
    watermark reaches its end, counting that batch and all earlier ones;
    occurrences delivered later are dropped.  Several delivery batches can
    share one micro-batch: their watermarks are computed from the per-batch
    maxima, which is a table as small as the micro-batch's batch count.
    Open-window counts and the running maximum are versioned state tables.
    """

    def __init__(self, out: str, state: str, delay_seconds: int = 60, window_seconds: int = 60,
                 batch_col: str = "batch_no"):
        self.out, self.state, self.delay, self.size, self.batch_col = out, state, delay_seconds, window_seconds, batch_col
        self.versions = _Versions()

    def _load(self, spark, epoch):
        prev = _latest_version(spark, f"{self.state}/open", epoch)
        meta = _latest_version(spark, f"{self.state}/meta", epoch)
        open_ = spark.read.parquet(prev) if prev else spark.createDataFrame([], "window_start timestamp, word string, count bigint")
        m = spark.read.parquet(meta).first() if meta else None
        return open_, (m["max_ts"] if m else None), (m["last_wm"] if m else None)

    def handle(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        open_, max_ts, last_wm = self._load(spark, epoch)
        b = self.batch_col
        maxima = batch.groupBy(b).agg(F.max("ts").alias("bmax"))
        prior = F.max("bmax").over(Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1))
        seen = F.greatest(prior, F.lit(max_ts).cast("timestamp")) if max_ts is not None else prior
        delay = F.expr(f"INTERVAL {self.delay} SECONDS")
        # one row per delivery batch of this micro-batch, so it stays small
        wms = maxima.select(b, "bmax", (seen - delay).alias("wm")).cache()
        words = batch.select(b, F.window("ts", f"{self.size} seconds").start.alias("window_start"), explode_words("value"))
        end = F.col("window_start") + F.expr(f"INTERVAL {self.size} SECONDS")
        if last_wm is not None:
            words = words.where(end > F.lit(last_wm))
        # the first batch whose watermark reaches each window's end
        windows = words.select("window_start").unionByName(open_.select("window_start")).distinct()
        closes = windows.join(F.broadcast(wms.where(F.col("wm").isNotNull())), end <= F.col("wm")) \
            .groupBy("window_start").agg(F.min(b).alias("_close"))
        tagged = words.join(closes, "window_start", "left").where(F.col("_close").isNull() | (F.col(b) <= F.col("_close")))
        fresh = tagged.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))
        merged = open_.unionByName(fresh).groupBy("window_start", "word").agg(F.sum("count").alias("count")) \
            .join(closes, "window_start", "left")
        emitted = merged.where(F.col("_close").isNotNull()).select("window_start", end.alias("window_end"), "word", "count")
        emitted.write.mode("overwrite").parquet(f"{self.out}/epoch={epoch}")
        merged.where(F.col("_close").isNull()).drop("_close").write.mode("overwrite").parquet(f"{self.state}/open/v={epoch}")
        m = wms.agg(F.max("bmax").alias("bmax"), F.max("wm").alias("wm")).first()
        wms.unpersist()
        new_max = max(x for x in (m["bmax"], max_ts) if x is not None)
        new_wm = max((x for x in (m["wm"], last_wm) if x is not None), default=None)
        spark.createDataFrame([(new_max, new_wm)], "max_ts timestamp, last_wm timestamp") \
            .write.mode("overwrite").parquet(f"{self.state}/meta/v={epoch}")
        self.versions.wrote(spark, f"{self.state}/open", epoch)
        self.versions.wrote(spark, f"{self.state}/meta", epoch)

    def finish(self, spark: SparkSession) -> None:
        """The step after the last batch: watermark = latest ts minus the delay."""
        open_, max_ts, _ = self._load(spark, 1 << 62)
        if max_ts is None:
            return
        final_wm = max_ts - dt.timedelta(seconds=self.delay)
        end = F.col("window_start") + F.expr(f"INTERVAL {self.size} SECONDS")
        open_.where(end <= F.lit(final_wm)).select("window_start", end.alias("window_end"), "word", "count") \
            .write.mode("overwrite").parquet(f"{self.out}/epoch={FINAL_EPOCH}")
