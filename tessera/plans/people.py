"""People (JSON lines) and exam-score jobs: parsing, catalog tables, views, ranks and groupings."""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.sql import register_functions
from tessera.operators import records as R
from tessera.operators import relational as Rel
from tessera.operators import wordcount as W
from tessera.session import run_dir
from tessera.sources import files
from tessera.sources.catalog import catalog_listing as list_catalog
from tessera.sources.catalog import publish_global_view, replace_table
from tessera.sources.tables import read_table

ALLOWED_COURSES = ("mathematics", "physics")


def people(spark: SparkSession, folder: str, rejected_path: str | None = None) -> DataFrame:
    """Distinct unpacked people.  Lines that are not JSON are written to ``rejected_path`` if given."""
    good, bad = R.parse_json_lines(read_table(spark, folder, "people_json"))
    if rejected_path:
        bad.write.mode("overwrite").text(rejected_path)
    return R.unpack_people(good).distinct()


def people_table(spark: SparkSession, folder: str, table: str = "people") -> DataFrame:
    """Store the unpacked people as a catalog table and read them back from the catalog."""
    return replace_table(people(spark, folder), table, run_dir(spark, table))


def people_json_unpack(spark: SparkSession, folder: str) -> DataFrame:
    return people(spark, folder, rejected_path=run_dir(spark, "people_rejected"))


def people_under_20(spark: SparkSession, folder: str) -> DataFrame:
    return people(spark, folder).where(F.col("age") < 20)


def people_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    return people(spark, folder).agg(F.count(F.lit(1)).alias("people"), F.count("sex").alias("with_sex"))


def people_age_rank(spark: SparkSession, folder: str) -> DataFrame:
    ranked = Rel.global_rank(people_table(spark, folder), "age", ascending=True, nulls_first=True)
    return ranked.select("id", "name", "age", "rank")


def people_age_total(spark: SparkSession, folder: str) -> DataFrame:
    return people_table(spark, folder).agg(F.sum("age").cast("bigint").alias("total_age"))


def people_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return people(spark, folder).groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("people"))


def catalog_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Register the people as a table and a view, then list databases, tables and column types."""
    people_table(spark, folder, "people_catalog")
    read_table(spark, folder, "exam_scores").createOrReplaceTempView("exam_scores_view")
    return list_catalog(spark)


def scores(spark: SparkSession, folder: str) -> DataFrame:
    """Exam rows, each score_id once; repeats are exact copies, so ``distinct`` (a hash aggregate) suffices."""
    return read_table(spark, folder, "exam_scores").select("score_id", "student_id", "name", "course", "score").distinct()


def student_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """People from JSON files, each with the number, total and mean of their exam scores.

    Lines that are not JSON are saved as table ``people_broken_lines``.
    """
    path = run_dir(spark, "people_files")
    files.write_text(read_table(spark, folder, "people_json").select("record"), path)
    good, bad = R.parse_json_lines(files.read_text(spark, path), "value")
    replace_table(bad, "people_broken_lines", run_dir(spark, "people_broken_lines"))
    register_functions(spark)
    good.createOrReplaceTempView("people_records")
    persons = spark.sql("SELECT DISTINCT id, packed_name(userInfo) AS name, packed_age(userInfo) AS age, packed_sex(userInfo) AS sex FROM people_records")
    exams = scores(spark, folder).groupBy(F.col("student_id").alias("id")).agg(
        F.count("*").alias("exams"), F.sum("score").alias("total_score"), F.avg("score").alias("avg_score"))
    return persons.join(exams, "id", "left").select(
        "id", "name", "age", "sex", F.coalesce("exams", F.lit(0)).cast("bigint").alias("exams"), "total_score", "avg_score")


def student_total_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the scores as an application-wide view and total them per name from a second session."""
    view = publish_global_view(scores(spark, folder), "exam_scores_shared")
    other = spark.newSession()
    return other.sql(f"SELECT name, CAST(sum(score) AS BIGINT) AS total_score FROM {view} GROUP BY name")


def course_average_score(spark: SparkSession, folder: str) -> DataFrame:
    return scores(spark, folder).groupBy("course").agg(Rel.mean_skipping_nulls("score").alias("avg_score"))


def scores_by_student(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null score of a student as one ascending list (the list is the result itself)."""
    rows = scores(spark, folder).where(F.col("student_id").isNotNull())
    return rows.groupBy("student_id").agg(F.sort_array(F.collect_list("score")).alias("scores"))


def course_allowlist_scores(spark: SparkSession, folder: str) -> DataFrame:
    return Rel.semi_join_list(scores(spark, folder), "course", ALLOWED_COURSES).select(
        "score_id", "student_id", "name", "course", "score")


def course_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index courses by frequency (ties alphabetical), decode the indices and check the round trip."""
    rows = scores(spark, folder)
    model = StringIndexer(inputCol="course", outputCol="course_idx", stringOrderType="frequencyDesc").fit(rows)
    counts = rows.groupBy("course").agg(F.count(F.lit(1)).alias("rows"))
    indexed = model.transform(counts)
    decoded = IndexToString(inputCol="course_idx", outputCol="decoded", labels=model.labels).transform(indexed)
    mismatch = F.when(F.col("decoded") != F.col("course"), F.raise_error(F.lit("course index does not decode back")))
    return decoded.select("course", F.coalesce(mismatch, F.col("course_idx")).cast("int").alias("course_index"), "rows")


def exam_course_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Per course, each student's total score and its rank, highest first (ties shared, no total last).

    The rank is computed per (course, total) range, so the most common course
    never sits in a single task.
    """
    totals = scores(spark, folder).where(F.col("student_id").isNotNull()).groupBy("course", "student_id") \
        .agg(F.sum("score").cast("bigint").alias("total_score"))
    ranked = Rel.group_rank(totals, ["course"], "total_score", ascending=False, nulls_first=False)
    return ranked.select("course", "student_id", "total_score", "rank")


def course_word_score_totals(spark: SparkSession, folder: str) -> DataFrame:
    return W.weighted_word_totals(scores(spark, folder), "course", "score")


# Reference SQL (DuckDB) over views named people_json and exam_scores.
_PEOPLE = r"""
people AS (
  SELECT DISTINCT id,
    CASE WHEN f1 <> '' THEN f1 END AS name,
    CASE WHEN regexp_matches(f2, '^[+-]?[0-9]+$') THEN TRY_CAST(f2 AS INT) END AS age,
    CASE WHEN f3 <> '' THEN f3 END AS sex
  FROM (
    SELECT TRY_CAST(j->>'id' AS BIGINT) AS id,
           regexp_replace(string_split(j->>'userInfo', ',')[1], '^\s+|\s+$', '', 'g') AS f1,
           regexp_replace(string_split(j->>'userInfo', ',')[2], '^\s+|\s+$', '', 'g') AS f2,
           regexp_replace(string_split(j->>'userInfo', ',')[3], '^\s+|\s+$', '', 'g') AS f3
    FROM (SELECT try(json(record)) AS j FROM people_json) WHERE j IS NOT NULL))"""

PEOPLE_JSON_UNPACK_SQL = "WITH " + _PEOPLE + " SELECT * FROM people"
PEOPLE_UNDER_20_SQL = "WITH " + _PEOPLE + " SELECT * FROM people WHERE age < 20"
PEOPLE_FIELD_COUNTS_SQL = "WITH " + _PEOPLE + " SELECT count(*) AS people, count(sex) AS with_sex FROM people"
PEOPLE_AGE_RANK_SQL = "WITH " + _PEOPLE + \
    " SELECT id, name, age, CAST(rank() OVER (ORDER BY age ASC NULLS FIRST) AS INT) AS rank FROM people"
PEOPLE_AGE_TOTAL_SQL = "WITH " + _PEOPLE + " SELECT CAST(sum(age) AS BIGINT) AS total_age FROM people"
PEOPLE_BY_AGE_BAND_SQL = "WITH " + _PEOPLE + \
    " SELECT CAST(floor(age / 10) * 10 AS INT) AS band, count(*) AS people FROM people GROUP BY 1"

_SCORES = "(SELECT DISTINCT ON (score_id) * FROM exam_scores)"
STUDENT_TOTAL_BY_NAME_SQL = "SELECT name, CAST(sum(score) AS BIGINT) AS total_score FROM " + _SCORES + " GROUP BY name"
STUDENT_PROFILES_SQL = "WITH " + _PEOPLE + """, e AS (
  SELECT student_id, count(*) AS exams, CAST(sum(score) AS BIGINT) AS total_score, avg(score) AS avg_score FROM """ + _SCORES + """ GROUP BY 1)
SELECT id, name, age, sex, coalesce(exams, 0) AS exams, total_score, avg_score FROM people LEFT JOIN e ON id = student_id"""
COURSE_AVERAGE_SCORE_SQL = "SELECT course, avg(score) AS avg_score FROM " + _SCORES + " GROUP BY course"
SCORES_BY_STUDENT_SQL = "SELECT student_id, coalesce(list_sort(list(score) FILTER (WHERE score IS NOT NULL)), []) AS scores FROM " + \
    _SCORES + " WHERE student_id IS NOT NULL GROUP BY student_id"
COURSE_ALLOWLIST_SCORES_SQL = "SELECT score_id, student_id, name, course, score FROM " + _SCORES + \
    " WHERE course IN ('mathematics', 'physics')"
COURSE_INDEX_SQL = "SELECT course, CAST(row_number() OVER (ORDER BY count(*) DESC, course) - 1 AS INT) AS course_index, " \
    "count(*) AS rows FROM " + _SCORES + " GROUP BY course"
EXAM_COURSE_RANK_SQL = "SELECT course, student_id, total_score, CAST(rank() OVER (PARTITION BY course ORDER BY total_score DESC NULLS LAST) AS INT) AS rank " \
    "FROM (SELECT course, student_id, CAST(sum(score) AS BIGINT) AS total_score FROM " + _SCORES + \
    " WHERE student_id IS NOT NULL GROUP BY course, student_id)"
COURSE_WORD_SCORE_TOTALS_SQL = "SELECT word, CAST(sum(score) AS BIGINT) AS total FROM (SELECT unnest(string_split(course, ' ')) AS word, score FROM " + \
    _SCORES + ") WHERE word <> '' GROUP BY word"
