"""Relational databases over JDBC: partitioned reads, appends, replacements and per-batch upserts.

URLs, tables and credentials are arguments; nothing is hard-coded.  Reads are
split into ``partitions`` range queries on a numeric column so that a large
table is not pulled through one connection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, props: dict | None = None, *, column: str | None = None,
               lower: int | None = None, upper: int | None = None, partitions: int = 1) -> DataFrame:
    """Read a table, in ``partitions`` parallel range queries on ``column`` when given."""
    props = dict(props or {})
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def append(df: DataFrame, url: str, table: str, props: dict | None = None, batch_size: int = 1000) -> None:
    """Insert the rows in batches, one connection per task."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=dict(props or {}))


def overwrite(df: DataFrame, url: str, table: str, props: dict | None = None, truncate: bool = True) -> None:
    """Replace the table's rows; ``truncate`` keeps its definition and grants."""
    df.write.option("truncate", str(truncate).lower()).jdbc(url, table, mode="overwrite", properties=dict(props or {}))


def register_view(spark: SparkSession, name: str, url: str, table: str, props: dict | None = None) -> None:
    """A session view backed by the table, so that ``INSERT INTO name VALUES ...`` writes through to it."""
    options = ", ".join(f"{k} '{v}'" for k, v in {"url": url, "dbtable": table, **(props or {})}.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} USING org.apache.spark.sql.jdbc OPTIONS ({options})")


def _execute(spark: SparkSession, url: str, props: dict, sql: str, params: Sequence) -> None:
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        info.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        stmt = conn.prepareStatement(sql)
        for i, p in enumerate(params, start=1):
            stmt.setObject(i, p)
        stmt.executeUpdate()
    finally:
        conn.close()


def batch_upsert_sink(url: str, table: str, key_col: str, props: dict | None = None):
    """A ``foreachBatch`` function that replaces the rows of every ``key_col`` value present in the batch.

    The delete runs first, with the distinct key values of the micro-batch (a
    list bounded by the micro-batch), then the rows are appended; a retried
    micro-batch therefore replaces its own rows instead of duplicating them.
    """
    props = dict(props or {})

    def handle(batch: DataFrame, epoch: int) -> None:
        keys = [r[0] for r in batch.select(key_col).distinct().collect()]
        for start in range(0, len(keys), 500):
            chunk = keys[start:start + 500]
            marks = ", ".join("?" for _ in chunk)
            _execute(batch.sparkSession, url, props, f"DELETE FROM {table} WHERE {key_col} IN ({marks})", chunk)
        append(batch, url, table, props)
    return handle
