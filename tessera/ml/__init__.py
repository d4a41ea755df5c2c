"""MLlib-based statistics, features, models, pattern mining, recommendation and tuning."""

import json

from pyspark.sql import DataFrame, SparkSession

from tessera.session import run_dir
from tessera.sources.catalog import replace_table


def report(job: str, **figures) -> DataFrame:
    """Save a job's summary figures (scores, chosen settings, model sizes) as catalog table ``<job>_figures``.

    There is one row per figure, its value as JSON; a later run replaces the table.
    """
    spark = SparkSession.active()
    rows = [(name, json.dumps(value, default=float)) for name, value in figures.items()]
    table = f"{job}_figures"
    return replace_table(spark.createDataFrame(rows, "figure string, value string").coalesce(1), table, run_dir(spark, table))
