"""Partition-level operators: batch-wise Python transforms, per-partition side effects and layout."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row

#: Rows that a task should hold at most when it gathers them by key.
ROWS_PER_TASK = 500_000


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to Arrow batches of every partition (iterator in, iterator out).

    For logic that column expressions cannot state; rows cross into Python in
    columnar batches, never one by one.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)
    return df.mapInPandas(run, schema)


def foreach_partition(df: DataFrame, open_writer: Callable[[], object], write: Callable[[object, object], None],
                      close: Callable[[object], None]) -> None:
    """Run a side effect for every row on the executors, opening one writer per partition."""
    def run(rows):
        w = open_writer()
        try:
            for r in rows:
                write(w, r)
        finally:
            close(w)
    df.foreachPartition(run)


def for_each_row(df: DataFrame, action: Callable[[Row], None]) -> None:
    """Run ``action`` on the executors for every row.

    No row is left out.  A task that is retried runs its rows again, so an
    action can see a row more than once: it should write under the row's key, or
    otherwise allow for repeats.
    """
    def run(rows: Iterator[Row]) -> None:
        for row in rows:
            action(row)
    df.foreachPartition(run)


def colocate(df: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """Hash-partition on ``keys`` so that equal keys share a partition (and a file when written)."""
    return df.repartition(partitions, *keys)


def spread(df: DataFrame, rows: int, *keys: str, per_task: int | None = None) -> DataFrame:
    """Hash-partition the about ``rows`` rows of ``df`` on ``keys``, ``per_task`` to a partition.

    An aggregation by these keys then needs no further shuffle, and its tasks
    need no more memory when the table grows.  That suits tables in which few
    rows share a key: counting them before a shuffle fills memory and saves nothing.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // (per_task or ROWS_PER_TASK)))
    return colocate(df, parts, *keys)


def fewer_partitions(df: DataFrame, partitions: int) -> DataFrame:
    """Merge partitions without a shuffle."""
    return df.coalesce(partitions)
