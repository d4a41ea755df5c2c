"""Landing folders that a file stream picks up in delivery order.

A file-source stream takes new files oldest first.  :class:`Landing` writes a
table (or a slice of it) as range-partitioned files and stamps their
modification times in key order, so one trigger per file replays the rows in
that order: a backfill of history through the same streaming job that
handles live deliveries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import hadoop_fs

# CSV settings that keep text exactly: no trimming, RFC 4180 quote doubling, microsecond
# timestamps, and NULL written as the \N marker so that empty strings stay distinct.
CSV_OPTIONS = {
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


#: Rows that a published file has at most.
ROWS_PER_FILE = 1_000_000


@dataclass
class Landing:
    spark: SparkSession
    folder: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)
    _clock: int = 0
    _pending: list = field(default_factory=list)

    def publish(self, df: DataFrame, order_col: str | None = None, least_files: int = 4) -> int:
        """Stage ``df`` as files that each hold one contiguous ``order_col`` range, or any rows without ``order_col``.

        There are as many files as ``df`` has partitions, so writing spreads over
        the cluster as the table grows, and ``least_files`` at least.  Rows in any
        order are written where they were read, without a shuffle; long files are
        cut instead.

        Files wait in a staging folder until :meth:`release` hands them to the
        stream; returns how many files are waiting.
        """
        if order_col:
            files = max(least_files, df.rdd.getNumPartitions())
            writer = df.repartitionByRange(files, F.col(order_col)).sortWithinPartitions(order_col).write
        else:
            writer = df.write.option("maxRecordsPerFile", min(ROWS_PER_FILE, max(1, df.count() // least_files)))
        if self.fmt == "csv":
            writer = writer.option("compression", "gzip")
        staging = f"{self.folder}/_staging/{self._clock:06d}-{len(self._pending):06d}"
        writer.mode("overwrite").options(**self.options).format(self.fmt).save(staging)
        fs, _ = hadoop_fs(self.spark, staging)
        jvm = self.spark.sparkContext._jvm
        names = sorted(s.getPath().getName() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging))
                       if s.getPath().getName().startswith("part-"))
        self._pending.extend(f"{staging}/{n}" for n in names)
        return len(self._pending)

    @property
    def waiting(self) -> int:
        """Staged files not yet released."""
        return len(self._pending)

    def release(self, count: int | None = None) -> None:
        """Move the next ``count`` staged files (all by default) into the landing folder, oldest key range first."""
        fs, root = hadoop_fs(self.spark, self.folder)
        jvm = self.spark.sparkContext._jvm
        take = self._pending if count is None else self._pending[:count]
        self._pending = [] if count is None else self._pending[count:]
        for staged in take:
            target = jvm.org.apache.hadoop.fs.Path(root, f"d{self._clock:06d}-{staged.rsplit('/', 1)[1]}")
            fs.rename(jvm.org.apache.hadoop.fs.Path(staged), target)
            fs.setTimes(target, 1_000_000_000_000 + self._clock * 1000, -1)
            self._clock += 1

    def stream(self, schema: str, files_per_trigger: int = 1) -> DataFrame:
        """The landing folder as a stream with a declared schema, one file per trigger by default."""
        reader = (self.spark.readStream.schema(schema).format(self.fmt).options(**self.options)
                  .option("maxFilesPerTrigger", files_per_trigger).option("pathGlobFilter", "d*"))
        return reader.load(self.folder)


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
HEAP_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
DISK_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (local disk plus checkpoint) rather than on the JVM heap.

    Window and deduplication state can outgrow executor memory; the heap-based
    default is replaced only when the session has not chosen another store.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, HEAP_STATE_PROVIDER)
    if current in (HEAP_STATE_PROVIDER, "", None):
        spark.conf.set(STATE_PROVIDER_KEY, DISK_STATE_PROVIDER)


def run_available(writer, checkpoint: str) -> None:
    """Process everything in the landing folder, then stop; progress is kept in ``checkpoint``."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
