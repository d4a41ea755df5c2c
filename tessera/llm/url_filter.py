"""Verdicts on URLs from a list of hosts and paths, however long the list is.

A blocked Bloom filter holds the list: each entry sets one bit in each of eight
words of one block, so a lookup reads a single row.  Its size is bounded, and it
goes to every task.  What it lets through is joined with the list itself, which
removes false hits; all other URLs never meet the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import from_rows, read_table

#: The filter has at most this many blocks of 64 bytes; a longer list only raises the share of false hits.
MOST_BLOCKS = 1 << 16
ENTRIES_PER_BLOCK = 32
WORDS = 8

#: Host, start of the path, verdict.
DEFAULT_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def canonical_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def _bits() -> list[Column]:
    """For each word of a block, the bit that ``host, path`` sets there."""
    spread = F.xxhash64("path", "host")
    return [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int")).alias(f"w{i}")
            for i in range(WORDS)]


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("host", "path"), F.lit(blocks)).cast("int").alias("block")


def url_verdicts(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``url, host, path, rule, verdict`` for each distinct non-null ``url``.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all
    subdomains when the path starts with the rule's; the longest one wins, and
    among equal rules the verdict that comes last in the alphabet.  Without a
    rule, ``rule`` is null and the verdict is ``default``.  Incomplete rules are
    left out.
    """
    host, path = canonical_parts(F.col("url"))
    urls = urls.select("url").where(F.col("url").isNotNull()).distinct().select("url", host.alias("url_host"), path.alias("url_path"))
    rules = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    # entries of one shape have as many labels in the host and characters in the path
    shapes = rules.select(F.size(F.split("host", "\\.")).alias("labels"), F.length("path").alias("chars")).distinct().collect()
    blocks = min(MOST_BLOCKS, 1 + rules.count() // ENTRIES_PER_BLOCK)
    bloom = rules.select(_block(blocks), *_bits()).groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"has{i}") for i in range(WORDS)])
    if not shapes:
        return urls.select("url", F.col("url_host").alias("host"), F.col("url_path").alias("path"), F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    entries = F.array(*[F.when(F.length("url_path") >= s["chars"], F.struct(
        F.substring_index("url_host", ".", -s["labels"]).alias("host"), F.substring("url_path", 1, s["chars"]).alias("path"))) for s in shapes])
    possible = urls.select("url", F.explode(F.array_distinct(F.array_compact(entries))).alias("e")).select("url", "e.host", "e.path")
    passed = possible.select("*", _block(blocks), *_bits()).join(F.broadcast(bloom), "block")
    for i in range(WORDS):
        passed = passed.where(F.col(f"has{i}").bitwiseAND(F.col(f"w{i}")) != 0)
    fitting = passed.select("url", "host", "path").join(rules, ["host", "path"])
    rule = F.concat("host", "path")
    longest = fitting.groupBy("url").agg(F.max(F.struct(F.length(rule).alias("chars"), rule.alias("rule"), "verdict")).alias("best"))
    return urls.join(longest, "url", "left").select(
        "url", F.col("url_host").alias("host"), F.col("url_path").alias("path"), "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judge_pages(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages``; a null URL gets the default verdict."""
    verdicts = url_verdicts(pages.select("url"), rules, default)
    empty = {c: F.coalesce(c, F.lit("")) for c in ("host", "path")}
    return pages.select("page_id", "url").join(verdicts, "url", "left").select(
        "page_id", empty["host"].alias("host"), empty["path"].alias("path"), "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, folder: str, rules: tuple = DEFAULT_RULES) -> DataFrame:
    """Whether each page may be used, by its URL."""
    return judge_pages(read_table(spark, folder, "pages"), from_rows(spark, rules, "host string, path string, verdict string"))
