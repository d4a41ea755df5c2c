"""Text features as column expressions: tokens, stop-word removal and exact TF-IDF."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = r"[ \t\n\r\f\u000B]"


def tokens(col: str | Column) -> Column:
    """Lower-case, then split at each single white-space character, as MLlib's ``Tokenizer`` does.

    Leading and inner empty tokens stay; trailing ones are dropped; a NULL
    text gives NULL.  Written natively so NULL rows pass through.
    """
    c = F.col(col) if isinstance(col, str) else col
    low = F.lower(c)
    body = F.regexp_replace(low, WHITESPACE + "+$", "")
    return (F.when(c.isNull(), F.lit(None).cast("array<string>"))
            .when((body == "") & (low != ""), F.array().cast("array<string>"))
            .otherwise(F.split(body, WHITESPACE)))


def drop_words(col: str | Column, stop_words: Sequence[str]) -> Column:
    """Remove listed words from a token array, ignoring case; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    stop = F.array(*[F.lit(w.lower()) for w in stop_words])
    return F.filter(c, lambda t: ~F.array_contains(stop, F.lower(t)))


def tf_idf(docs: DataFrame, doc_id: str, toks: str) -> DataFrame:
    """Exact TF-IDF per (document, term): idf = ln((N + 1) / (df + 1)) over documents with tokens.

    Two aggregations, each with a map-side partial step, and one join on the
    term; the document count is a single number computed first.
    """
    n_docs = docs.where(F.col(toks).isNotNull()).count()
    terms = docs.select(doc_id, F.explode(toks).alias("term")).where(F.col("term") != "")
    tf = terms.groupBy(doc_id, "term").agg(F.count(F.lit(1)).alias("tf"))
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = df_.select("term", F.log((F.lit(n_docs) + 1) / (F.col("df") + 1)).alias("idf"))
    return tf.join(idf, "term").select(doc_id, "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tf_idf"))
