"""Text quality rules, with verdicts on whole hosts.

Every document is measured by simple rules.  A host's share of failing
documents is then shrunk toward the usual share by a beta prior fitted to all
hosts, so that a host with three bad pages out of three is not judged like one
with three thousand.  Documents of hosts that mostly fail go, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import broadcast_if_short, saved
from tessera.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: A host is rejected when its shrunk share of failing documents exceeds this.
MOST_FAILING = 0.5


def measured(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with a column ``measures``: the counts that the rules use.

    Each step is a projection of its own, so that arrays used several times are
    computed once.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.btrim(body, F.lit(SPACES))
    words = F.when(words == "", F.array().cast("array<string>")).otherwise(F.split(words, "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    docs = docs.withColumns({
        "_words": F.transform(words, lambda w: F.xxhash64(w)), "_lines": lines,
        "_word_chars": F.length(F.translate(body, SPACES, "")),
        "_symbols": F.length(body) - F.length(F.translate(body, SYMBOLS, ""))})
    window = lambda first, i: F.xxhash64(first, *[F.get("_words", i + k) for k in range(1, WINDOW)])
    docs = docs.withColumn("_windows", F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))), window))
    # most texts repeat no window and skip the sorting
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    all_but_one = F.size("_sorted") - 1
    equal = F.zip_with(F.slice("_sorted", 1, all_but_one), F.slice("_sorted", 2, all_but_one),
                       lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)).otherwise(F.array().cast("array<int>")))
    docs = docs.withColumn("_places", F.when(F.col("_sorted").isNotNull(), F.sort_array(F.array_distinct(F.flatten(equal)))))
    steps = F.zip_with(F.slice("_places", 1, F.size("_places") - 1), F.slice("_places", 2, F.size("_places") - 1),
                       lambda a, b: F.least(b - a, F.lit(WINDOW)))
    covered = F.when(F.size("_places") > 0, F.aggregate(steps, F.lit(WINDOW), lambda total, step: total + step)).otherwise(0)
    long = lambda c: c.cast("bigint")
    return docs.withColumn("measures", F.struct(
        long(F.size("_words")).alias("n_words"), long(F.col("_word_chars")).alias("word_chars"), long(F.col("_symbols")).alias("n_symbols"),
        long(F.size("_lines")).alias("n_lines"), long(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        long(covered).alias("n_repeat_words"))).drop("_words", "_lines", "_word_chars", "_symbols", "_windows", "_sorted", "_places")


def base_failed(m: str = "measures") -> Column:
    """Too short, or more than a fifth of the words lie in repeated five-word windows."""
    return (F.col(f"{m}.n_words") < 10) | (100 * F.col(f"{m}.n_repeat_words") > 20 * F.col(f"{m}.n_words"))


def any_rule_failed(m: str = "measures") -> Column:
    """What counts against a host: the above, over a fifth of symbols, or over a third of repeated lines."""
    return base_failed(m) | (5 * F.col(f"{m}.n_symbols") > F.col(f"{m}.word_chars")) | (3 * F.col(f"{m}.n_dup_lines") > F.col(f"{m}.n_lines"))


def host_rates(judged: DataFrame) -> DataFrame:
    """``host, n, failed, rate`` from rows of ``host, failed``; ``rate`` is shrunk by the prior."""
    hosts = judged.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("failed").cast("int")).alias("failed"))
    share = F.col("failed") / F.col("n")
    # the spread between hosts is what is left of the variance without the noise of counting
    prior = hosts.agg(F.avg(share).alias("mean"), F.var_pop(share).alias("variance"), F.avg(share * (1 - share) / F.col("n")).alias("noise")).first()
    mean = min(max(prior["mean"] or 0.0, 0.001), 0.999)
    spread = max((prior["variance"] or 0.0) - (prior["noise"] or 0.0), 1e-6)
    weight = min(max(mean * (1 - mean) / spread - 1, 2.0), 1000.0)
    return hosts.withColumn("rate", (F.col("failed") + mean * weight) / (F.col("n") + weight))


def rejected_hosts(rows: DataFrame) -> DataFrame:
    """The hosts in ``rows`` of ``host, failed`` that fail too often, as a saved table."""
    return saved(host_rates(rows).where(F.col("rate") > MOST_FAILING).select("host"), "rejected-hosts")


def judge_documents(docs: DataFrame, carry: list[str], text: str = "text", host: str = "source") -> DataFrame:
    """``document, measures, base_failed, kept`` for each row; ``document`` holds the columns named in ``carry``.

    A null or empty text has no words and fails.  Rows without a host are
    judged by their own text alone.  Repeated rows count each time.
    """
    rows = docs.select(F.struct(*carry).alias("document"), F.col(host).alias("host"), F.col(text).alias("body"))
    rows = measured(rows, "body").drop("body").withColumns({"base_failed": base_failed(), "failed": any_rule_failed()})
    rows = saved(rows, "quality-measures")
    rejected = broadcast_if_short(rejected_hosts(rows).withColumn("rejected", F.lit(True)))
    return rows.join(rejected, "host", "left").select(
        "document", "measures", "base_failed", (~F.col("base_failed") & F.col("rejected").isNull()).alias("kept"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns.

    They are stored with their measures first: a filter on measures that are not
    stored is worked out once for each of its terms.
    """
    return judge_documents(docs, docs.columns).where("kept").select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    judged = judge_documents(read_table(spark, folder, "documents"), ["doc_id"])
    return judged.select("document.doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines",
                         "measures.n_repeat_words", "base_failed", "kept")
