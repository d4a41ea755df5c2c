"""Stable assignment of documents to shards by jump consistent hashing.

A key walks through ever larger shard counts; at each count where its own
pseudo-random sequence says so, it jumps to the newest shard.  No table of
ranges or ring is kept, and with one more shard a key either stays or moves
into the new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import saved
from tessera.sources.tables import read_table

#: Rows numbered together.
ROWS_PER_PART = 50_000
#: Jumps that nearly every key gets by with; the rest takes as many as it needs.
USUAL_JUMPS = 16


def jumps(key: Column, shards: int) -> Column:
    """``shard, next``: the key's shard among ``shards``, and the shard count less one at which it moves again."""
    def jump(at: Column, _: Column) -> Column:
        # uniform in (0, 1], decided by the key and the shard it stands on
        chance = (F.shiftrightunsigned(F.xxhash64(key, at.next), 33) + 1) / F.lit(float(1 << 31))
        moved = F.struct(at.next.alias("shard"), F.least(F.floor((at.next + 1) / chance), F.lit(1 << 40)).alias("next"))
        return F.when(at.next < shards, moved).otherwise(at)

    start = F.struct(F.lit(-1).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    usual = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, USUAL_JUMPS))), start, jump)
    if shards <= USUAL_JUMPS:
        return usual
    left = F.when(usual.next < shards, F.sequence(F.lit(1), F.lit(shards))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(left, usual, jump)


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for each row of ``docs``.

    ``size`` is the text's UTF-8 bytes and 8 for the id; a null text has none
    and the checksum 0.  ``slot`` numbers the rows of a shard from 0 without
    gaps.  ``grown_shard`` is the shard with one more of them.  Rows with equal
    ids share a shard; those without an id do, too.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    at = F.col("at")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), (F.octet_length(body) + 8).cast("bigint").alias("size"), F.crc32(body).alias("text_crc32"))
    rows = rows.withColumn("at", jumps(F.col("doc_id"), shards)).select(
        "doc_id", "size", "text_crc32", at.shard.cast("int").alias("shard"),
        F.when(at.next == shards, shards).otherwise(at.shard).cast("int").alias("grown_shard"), F.monotonically_increasing_id().alias("row"))
    rows = saved(rows, "sharded")
    # rows are numbered in parts, and each part starts where the ones before it end
    parts = 1 + rows.count() // (ROWS_PER_PART * shards)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    starts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    starts = starts.select("shard", "part", F.expr("sum(n) OVER (PARTITION BY shard ORDER BY part) - n").alias("start"))
    within = F.expr("row_number() OVER (PARTITION BY shard, part ORDER BY row) - 1")
    return rows.withColumn("within", within).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("start") + F.col("within")).alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards."""
    return shard_documents(read_table(spark, folder, "documents"), 24)
