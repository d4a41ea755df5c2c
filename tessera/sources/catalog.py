"""Catalog tables and views: saving, listing and cross-session views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, name: str, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as catalog table ``name`` stored at ``path``, replacing earlier contents.

    With ``partition_by``, filters on these columns read only the folders they need.

    The explicit path keeps the data in shared storage rather than in a
    session-local warehouse.
    """
    df.write.mode("overwrite").option("path", path).saveAsTable(name, partitionBy=list(partition_by) or None)
    return df.sparkSession.table(name).select(*df.columns)


def publish_global_view(df: DataFrame, name: str) -> str:
    """Expose ``df`` to every session of this application as ``global_temp.<name>``."""
    df.createOrReplaceGlobalTempView(name)
    return f"global_temp.{name}"


def catalog_listing(spark: SparkSession) -> DataFrame:
    """Every database, table and view with its columns and types, one row per column.

    Built from the catalog's own SQL commands; temporary views appear with a
    NULL database.
    """
    rows = []
    for db in spark.catalog.listDatabases():
        for table in spark.catalog.listTables(db.name):
            qualified = table.name if table.isTemporary else f"{db.name}.{table.name}"
            for col in spark.catalog.listColumns(qualified):
                rows.append((db.name if not table.isTemporary else None, table.name, table.tableType,
                             bool(table.isTemporary), col.name, col.dataType))
    schema = "database string, table_name string, table_type string, is_temporary boolean, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)
