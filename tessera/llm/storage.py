"""Intermediate tables and size-checked joins shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import saved, scratch_tables

#: A list of ids is broadcast up to this many rows (about 16 bytes each); longer lists are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def broadcast_if_short(table: DataFrame) -> DataFrame:
    """``table`` as the side of a join that is sent to every task while it is short; beyond that the join shuffles.

    The rows are counted, so pass a table that was saved.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def matching_rows(rows: DataFrame, ids: DataFrame, column: str, keep: bool = True) -> DataFrame:
    """The rows whose ``column`` is among ``ids`` (or, with ``keep=False``, is not).

    ``ids`` has that one column.  It is sent to every task while it is short, so
    long texts are rarely shuffled.  Null matches nothing.
    """
    return rows.join(broadcast_if_short(ids), column, "left_semi" if keep else "left_anti")
