"""Session defaults and the shared scratch area used by sinks, checkpoints and models."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution with skew
# handling, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster's setting always wins.  Only a local-mode session without the
    setting gets a fresh temporary folder, so tests and laptops work; on a
    cluster a machine-local folder would be invisible to the executors, so a
    missing setting is an error there.  (The setting itself cannot change at
    run time, so the fallback goes through ``setCheckpointDir``.)
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir")
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of one job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tessera-runs/{name}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, name: str) -> str:
    """The one folder for a job's named output below the shared checkpoint folder; each run replaces what is there."""
    return f"{checkpoint_root(spark)}/tessera-outputs/{name}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem for ``path`` and the JVM Path object."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the cluster's shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor never repeats the work
    behind them, and Spark plans joins by the files' true size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a :func:`saved` whose tables are deleted at the end of the ``with`` block.

    What outlives the block must have been saved elsewhere by then.
    """
    made = []

    def kept(df: DataFrame, name: str) -> DataFrame:
        made.append(run_dir(spark, name))
        df.write.parquet(made[-1])
        return spark.read.schema(df.schema).parquet(made[-1])

    try:
        yield kept
    finally:
        for path in made:
            remove_own_dir(spark, path)
