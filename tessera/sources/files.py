"""Text, SequenceFile, CSV and JSON-lines sinks with their matching readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.streaming.landing import CSV_OPTIONS as EXACT_CSV


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One line per row of a single string column; by default fails if ``path`` exists."""
    df.write.mode(mode).text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def write_sequence_file(pairs: DataFrame, path: str) -> None:
    """Save a two-column DataFrame as a Hadoop SequenceFile of (key, value) writables.

    There is no DataFrame writer for SequenceFiles, so the pairs go through
    the RDD API; every partition writes its own part file.  Keys and values are
    stored as text, which holds numbers of any size.
    """
    pairs.rdd.map(lambda r: (str(r[0]), str(r[1]))).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, schema: str,
                       key_class: str = "org.apache.hadoop.io.Text",
                       value_class: str = "org.apache.hadoop.io.Text") -> DataFrame:
    """Read (key, value) pairs back into a DataFrame with ``schema``, whose types texts are cast to."""
    pairs = spark.sparkContext.sequenceFile(path, key_class, value_class).map(lambda r: (str(r[0]), str(r[1])))
    (key, key_type), (value, value_type) = (c.split() for c in schema.split(", "))
    return spark.createDataFrame(pairs, "key string, value string").select(F.col("key").cast(key_type).alias(key), F.col("value").cast(value_type).alias(value))


def write_csv(df: DataFrame, path: str, mode: str = "append") -> None:
    """Headerless CSV that keeps text exactly (see ``EXACT_CSV``)."""
    df.write.mode(mode).options(**EXACT_CSV).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Headerless CSV with a declared schema, read back exactly as :func:`write_csv` wrote it."""
    return spark.read.schema(schema).options(**EXACT_CSV).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: str, corrupt_col: str = "_corrupt_record") -> DataFrame:
    """JSON lines with a declared schema; unparseable lines keep their text in ``corrupt_col``."""
    return (spark.read.schema(f"{schema}, {corrupt_col} string").option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", corrupt_col).json(path))


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM text (1-based indices) as ``label double, features vector`` with 0-based slots."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def write_libsvm(df: DataFrame, path: str) -> None:
    """Save ``label`` and a vector column ``features`` as LIBSVM text."""
    df.select("label", "features").write.format("libsvm").save(path)
