"""Loading named Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def from_rows(spark: SparkSession, rows, schema: str, partitions: int | None = None) -> DataFrame:
    """A small literal table (parameters, allow-lists, test rows), optionally spread over ``partitions``."""
    df = spark.createDataFrame(list(rows), schema)
    return df.repartition(partitions) if partitions else df
