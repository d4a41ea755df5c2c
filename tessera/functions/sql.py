"""SQL-callable functions for ad-hoc queries over the same data the jobs use.

Each is a temporary SQL function whose body is a native expression, so
queries that call them stay inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# name -> (parameters, body) of each temporary SQL function.
FUNCTIONS = {
    "to_double": ("x BIGINT", "DOUBLE", "CAST(x AS DOUBLE)"),
    "whole_number": ("s STRING", "BIGINT",
                     r"CASE WHEN regexp_replace(s, '^\\s+|\\s+$', '') RLIKE '^[+-]?[0-9]+$' "
                     r"THEN try_cast(regexp_replace(s, '^\\s+|\\s+$', '') AS BIGINT) END"),
    "packed_name": ("s STRING", "STRING", r"nullif(regexp_replace(get(split(s, ','), 0), '^\\s+|\\s+$', ''), '')"),
    "packed_age": ("s STRING", "INT", "try_cast(get(split(s, ','), 1) AS INT)"),
    "packed_sex": ("s STRING", "STRING", r"nullif(regexp_replace(get(split(s, ','), 2), '^\\s+|\\s+$', ''), '')"),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Define every function in ``FUNCTIONS`` for this session and return their names."""
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(FUNCTIONS)
