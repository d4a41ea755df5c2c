"""Relational building blocks: distributed global rank, per-group top-n, set difference, lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_rank(df: DataFrame, by: Sequence[str], col: str, *, ascending: bool = True, nulls_first: bool = True,
               name: str = "rank", partitions: int = 64) -> DataFrame:
    """SQL ``rank()`` within each group of ``by`` (or over the whole table when ``by`` is empty).

    rank(v) = 1 + number of rows of the same group ordered strictly before v.
    Rows are reduced to one count per (group, value); these are range
    partitioned on (group, value), so a group holding a third of all rows is
    spread over many tasks instead of one.  Each range gets, per group, the
    counts of that group's earlier ranges (a table of at most ``partitions``
    rows per group), and the rank is joined back on group and value with a
    null-safe equality.  Ties share a rank and gaps follow.
    """
    by = list(by)
    key = F.col(col)
    order = (key.asc_nulls_first() if nulls_first else key.asc_nulls_last()) if ascending else \
        (key.desc_nulls_first() if nulls_first else key.desc_nulls_last())
    counts = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(partitions, *[F.col(g).asc_nulls_first() for g in by], order) \
        .withColumn("_part", F.spark_partition_id())
    totals = ranged.groupBy(*by, "_part").agg(F.sum("_n").alias("_part_n"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1) if by else \
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_part", F.coalesce(F.sum("_part_n").over(earlier), F.lit(0)).alias("_offset"))
    before_in_part = F.coalesce(
        F.sum("_n").over(Window.partitionBy("_part", *by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    if by:
        o = offsets.select(*[F.col(g).alias(f"_o{i}") for i, g in enumerate(by)], F.col("_part").alias("_opart"), "_offset")
        match = ranged["_part"] == o["_opart"]
        for i, g in enumerate(by):
            match = match & ranged[g].eqNullSafe(o[f"_o{i}"])
        joined = ranged.join(o, match)
    else:
        joined = ranged.join(F.broadcast(offsets), "_part")
    ranks = joined.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(by)], F.col(col).alias("_v"),
                          (F.lit(1) + F.col("_offset") + before_in_part).cast("int").alias(name))
    cond = df[col].eqNullSafe(ranks["_v"])
    for i, g in enumerate(by):
        cond = cond & df[g].eqNullSafe(ranks[f"_g{i}"])
    return df.join(ranks, cond).drop("_v", *[f"_g{i}" for i in range(len(by))])


def global_rank(df: DataFrame, col: str, *, ascending: bool = True, nulls_first: bool = True,
                name: str = "rank", partitions: int = 64) -> DataFrame:
    """SQL ``rank()`` over the whole table without funnelling it through one task (see :func:`group_rank`)."""
    return group_rank(df, [], col, ascending=ascending, nulls_first=nulls_first, name=name, partitions=partitions)


def top_n_per_group(df: DataFrame, by: Sequence[str] | str, measure: Column | str, n: int,
                    name: str = "rank") -> DataFrame:
    """Rows ranked ``rank() <= n`` within each group, largest ``measure`` first, ties kept."""
    by = [by] if isinstance(by, str) else list(by)
    m = F.col(measure) if isinstance(measure, str) else measure
    w = Window.partitionBy(*by).orderBy(m.desc_nulls_last())
    return df.withColumn(name, F.rank().over(w).cast("int")).where(F.col(name) <= n)


def subtract_keep_duplicates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` with no equal row in ``right``; duplicates on the left survive, NULLs match NULLs."""
    cond = None
    for c in left.columns:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return left.join(right, cond, "left_anti")


def semi_join_list(df: DataFrame, col: str, values: Sequence, value_type: str = "string") -> DataFrame:
    """Keep rows whose ``col`` is in a short literal list, shipped to every task as a broadcast.

    The broadcast side is the literal list itself, so its size is known.
    """
    spark = df.sparkSession
    small = spark.createDataFrame([(v,) for v in dict.fromkeys(values)], f"{col} {value_type}")
    return df.join(F.broadcast(small), col, "left_semi")


def mean_skipping_nulls(col: str) -> Column:
    """A mergeable mean: partial sums and counts per task, one division at the end; NULL for no values."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def rows_containing(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` contains ``text`` (case-sensitive substring)."""
    return df.where(F.col(col).contains(text))
