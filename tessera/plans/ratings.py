"""Rating parsing and ALS recommendation jobs over ``rating_lines`` (``user::movie::rating::ts``)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.ml import report
from tessera.ml.models import rmse
from tessera.session import saved
from tessera.sources.tables import read_table

SEED = 7
TOP = 10
CHOSEN = 3
#: Users whose ratings are multiplied as dense matrices, and pairs of movies or ratings held at once.
BUSY_USERS = 256
STRIP = 1 << 20


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Split ``::``-delimited lines into typed ratings; any line without exactly four fields fails the job."""
    parts = F.split(F.col("value"), "::")
    checked = F.when(F.size(parts) != 4, F.raise_error(F.concat(F.lit("rating line without four fields: "), F.col("value"))))
    p = lines.select(parts.alias("p"), checked.alias("_check"))
    return p.select(
        F.coalesce(F.col("_check").cast("int"), F.col("p")[0].cast("int")).alias("user_id"),
        F.col("p")[1].cast("int").alias("movie_id"),
        F.col("p")[2].cast("float").alias("rating"),
        F.col("p")[3].cast("bigint").alias("ts"),
    )


def rating_parse(spark: SparkSession, folder: str) -> DataFrame:
    return parse_ratings(read_table(spark, folder, "rating_lines"))


def _best_of_cell(cell: pa.Table, most: int, least_common: int) -> pa.Table:
    """For each movie of the cell's rows the ``most`` alike of its columns, a strip of movies at a time.

    The users with most ratings are multiplied as dense matrices.  For the
    others only what they rated is multiplied and added up.
    """
    row, column, block, user, movie, rating = (cell.column(i).to_numpy() for i in range(6))
    user = np.unique(user, return_inverse=True)[1]
    mine, theirs = block == row, block == column
    movies, at = np.unique(movie[mine], return_inverse=True)
    order = np.argsort(at, kind="stable")
    at, by, a = at[order], user[mine][order], rating[mine][order]
    others, other = np.unique(movie[theirs], return_inverse=True)
    order = np.argsort(user[theirs], kind="stable")
    other, other_by, b = other[order], user[theirs][order], rating[theirs][order]
    width, found = len(others), []
    squares, other_squares = np.bincount(at, a * a, len(movies)), np.bincount(other, b * b, width)

    rated = np.bincount(other_by, minlength=len(cell))
    busy = np.argsort(-rated, kind="stable")[:BUSY_USERS]
    place = np.full(len(cell), -1)
    place[busy] = np.arange(len(busy))

    def dense(movie: np.ndarray, count: int, user: np.ndarray, rating: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ratings, known = np.zeros((count, len(busy))), np.zeros((count, len(busy)), np.float32)
        held = place[user] >= 0
        ratings[movie[held], place[user[held]]] = rating[held]
        known[movie[held], place[user[held]]] = 1
        return ratings, known

    (rows, known), (columns, other_known) = dense(at, len(movies), by, a), dense(other, width, other_by, b)
    first = np.cumsum(rated) - rated
    rated[busy] = 0
    pairs = rated[by]
    entry = np.searchsorted(at, np.arange(len(movies) + 1))
    before = np.concatenate(([0], np.cumsum(pairs)))[entry]
    start = 0
    while start < len(movies) and width:
        end = min(start + max(1, STRIP // width), int(np.searchsorted(before, before[start] + STRIP, "right")) - 1)
        end = max(start + 1, end)
        own = np.repeat(np.arange(entry[start], entry[end]), pairs[entry[start]: entry[end]])
        part = pairs[entry[start]: entry[end]]
        match = first[by[own]] + np.arange(len(own)) - np.repeat(np.cumsum(part) - part, part)
        cells = (at[own] - start) * width + other[match]
        shape = (end - start, width)
        common = np.bincount(cells, minlength=shape[0] * width).reshape(shape) + known[start:end] @ other_known.T
        product = np.bincount(cells, a[own] * b[match], shape[0] * width).reshape(shape) + rows[start:end] @ columns.T
        size = squares[start:end, None] * other_squares
        fits = (common >= least_common) & (size > 0) & (movies[start:end, None] != others)
        # a half is rounded up, also where the division left it a trifle short
        similarity = np.where(fits, np.floor(product / np.sqrt(np.where(fits, size, 1)) * 1e6 + (0.5 + 1e-9)) / 1e6, -np.inf)
        if width > most:
            fits &= similarity >= np.partition(similarity, width - most, axis=1)[:, width - most, None]
        i, j = np.nonzero(fits)
        order = np.lexsort((j, -similarity[i, j], i))
        i, j = i[order], j[order]
        kept = np.arange(len(i)) - np.searchsorted(i, i) < most
        i, j = i[kept], j[kept]
        found.append((movies[start + i], others[j], similarity[i, j], common[i, j].astype(np.int64)))
        start = end
    return pa.table([pa.array(np.concatenate(c)) if found else [] for c in (zip(*found) if found else [[]] * 4)],
                    schema=pa.schema([("movie_id", pa.int32()), ("other_id", pa.int32()), ("similarity", pa.float64()), ("common_users", pa.int64())]))


def alike(ratings: DataFrame, most: int = TOP, least_common: int = 2, block: int = 1_000_000) -> DataFrame:
    """``movie_id, rank, other_id, similarity, common_users``: for each movie the ``most`` that the same users rated alike (cosine).

    ``ratings`` has one ``rating`` per ``user_id`` and ``movie_id``; it is read
    more than once.  Movies are dealt into blocks of about ``block`` ratings, and
    each pair of blocks is compared in a task of its own.  So ratings are
    shuffled, once for each block, and never the pairs of movies, which are as
    many as the square of what a busy user rated.
    """
    known = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    blocks = max(1, -(-known.count() // block))
    own, every = F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int"), F.sequence(F.lit(0), F.lit(blocks - 1))
    cells = F.array_union(F.transform(every, lambda x: F.struct(F.col("block").alias("row"), x.alias("column"))),
                          F.transform(every, lambda x: F.struct(x.alias("row"), F.col("block").alias("column"))))
    dealt = known.withColumn("block", own).select(F.explode(cells).alias("cell"), "block", "user_id", "movie_id", F.col("rating").cast("double").alias("rating"))
    best = dealt.select("cell.*", "block", "user_id", "movie_id", F.coalesce("rating", F.lit(0.0)).alias("rating")).groupBy("row", "column").applyInArrow(
        lambda cell: _best_of_cell(cell, most, least_common), "movie_id int, other_id int, similarity double, common_users bigint")
    place = F.row_number().over(Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "other_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= most).select("movie_id", "rank", "other_id", "similarity", "common_users")


def similar_movies(spark: SparkSession, folder: str, most: int = TOP) -> DataFrame:
    """For each movie those that the same users rated most alike; a user's latest rating of a movie counts."""
    latest = rating_parse(spark, folder).groupBy("user_id", "movie_id").agg(F.max(F.struct("ts", "rating")).alias("last")).select("user_id", "movie_id", "last.rating")
    return alike(saved(latest, "latest-ratings"), most).withColumnRenamed("other_id", "similar_id")


def als() -> ALS:
    return ALS(maxIter=5, regParam=0.01, seed=SEED, userCol="user_id", itemCol="movie_id", ratingCol="rating",
               coldStartStrategy="drop")


def _hash_fraction(cols) -> Column:
    return (F.abs(F.xxhash64(*cols, F.lit(SEED))) % 1_000_000) / 1_000_000.0


def als_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on 80% of ratings (a seeded hash split), predict the rest; unseen users and movies drop out."""
    r = rating_parse(spark, folder).withColumn("_u", _hash_fraction(["user_id", "movie_id", "rating", "ts"]))
    train, test = r.where("_u < 0.8").drop("_u"), r.where("_u >= 0.8").drop("_u")
    model = als().fit(train)
    scored = model.transform(test)
    mean = train.agg(F.avg("rating")).first()[0]
    report("als_rating_model", test_rmse=rmse(scored, "rating"),
           mean_baseline_rmse=rmse(test.withColumn("prediction", F.lit(mean)), "rating"))
    return scored.select("user_id", "movie_id", "rating", "prediction")


def _ranked(recs: DataFrame, key: str, other: str) -> DataFrame:
    """Explode a recommendation list into ranked rows; equal scores go to the smaller id."""
    ordered = F.array_sort(
        "recommendations",
        lambda a, b: F.when(a["rating"] > b["rating"], -1).when(a["rating"] < b["rating"], 1)
        .when(a[other] < b[other], -1).when(a[other] > b[other], 1).otherwise(0),
    )
    ex = recs.select(key, F.posexplode(ordered).alias("pos", "r"))
    return ex.select(key, (F.col("pos") + 1).cast("int").alias("rank"), F.col(f"r.{other}").alias(other),
                     F.col("r.rating").alias("score"))


def als_top_movies_per_user(spark: SparkSession, folder: str) -> DataFrame:
    model = als().fit(rating_parse(spark, folder))
    return _ranked(model.recommendForAllUsers(TOP), "user_id", "movie_id")


def als_top_users_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    model = als().fit(rating_parse(spark, folder))
    return _ranked(model.recommendForAllItems(TOP), "movie_id", "user_id")


def als_movies_for_chosen_users(spark: SparkSession, folder: str) -> DataFrame:
    r = rating_parse(spark, folder)
    model = als().fit(r)
    chosen = r.select("user_id").distinct().orderBy("user_id").limit(CHOSEN)
    return _ranked(model.recommendForUserSubset(chosen, TOP), "user_id", "movie_id")


def als_users_for_chosen_movies(spark: SparkSession, folder: str) -> DataFrame:
    r = rating_parse(spark, folder)
    model = als().fit(r)
    chosen = r.select("movie_id").distinct().orderBy("movie_id").limit(CHOSEN)
    return _ranked(model.recommendForItemSubset(chosen, TOP), "movie_id", "user_id")


# Reference SQL (DuckDB) over a view named rating_lines.
RATING_PARSE_SQL = """
SELECT CAST(p[1] AS INT) AS user_id, CAST(p[2] AS INT) AS movie_id, CAST(p[3] AS FLOAT) AS rating, CAST(p[4] AS BIGINT) AS ts
FROM (SELECT string_split(value, '::') AS p FROM rating_lines)"""
SIMILAR_MOVIES_SQL = "WITH r AS (" + RATING_PARSE_SQL + """),
l AS (SELECT user_id, movie_id, CAST(arg_max(rating, (ts, rating)) AS DOUBLE) AS rating FROM r GROUP BY ALL),
q AS (SELECT movie_id, sum(rating * rating) AS s FROM l GROUP BY 1),
p AS (SELECT a.movie_id, b.movie_id AS other, sum(a.rating * b.rating) AS product, count(*) AS n
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING n >= 2)
SELECT p.movie_id, row_number() OVER (PARTITION BY p.movie_id ORDER BY round(product / sqrt(x.s * y.s), 6) DESC, other) AS rank,
       other, round(product / sqrt(x.s * y.s), 6) AS similarity, n
FROM p JOIN q x ON x.movie_id = p.movie_id JOIN q y ON y.movie_id = other WHERE x.s * y.s > 0 QUALIFY rank <= 10"""
