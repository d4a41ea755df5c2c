"""Epidemic snapshot jobs over the raw ``case_reports`` table.

Each job types the raw text (see :mod:`tessera.operators.snapshots`), drops
exact repeats and builds one report.  At very large scale, run
:func:`case_report_ingest` once and point the reports at its date-partitioned
output so that date filters prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import snapshots as S
from tessera.session import run_dir
from tessera.sources.catalog import replace_table
from tessera.sources.tables import read_table

EARLY_DATE = "2030-02-01"
LATE_DATE = "2030-02-28"


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return S.distinct_snapshots(read_table(spark, folder, "case_reports"))


def case_report_ingest(spark: SparkSession, folder: str, table: str = "case_snapshots") -> DataFrame:
    """Type the raw rows, drop exact repeats and write a table partitioned by report date, replacing the previous one."""
    return replace_table(snapshots(spark, folder), table, run_dir(spark, table), ["report_date"])


def province_level_table(spark: SparkSession, folder: str, table: str = "province_snapshots") -> DataFrame:
    """All distinct province-level rows, written to a catalog table that replaces the previous one."""
    rows = S.at_level(snapshots(spark, folder), "province").select(
        "report_date", "country", "country_code", "province", "province_code", *S.MEASURES
    )
    return replace_table(rows, table, run_dir(spark, table))


def top_provinces_by_confirmed(spark: SparkSession, folder: str, date: str = LATE_DATE) -> DataFrame:
    return S.top_provinces(snapshots(spark, folder), date)


def top_cities_per_province(spark: SparkSession, folder: str, date: str = LATE_DATE,
                            table: str = "top_cities_per_province") -> DataFrame:
    ranked = S.top_cities_per_province(snapshots(spark, folder), date)
    return replace_table(ranked, table, run_dir(spark, table))


def national_rate_report(spark: SparkSession, folder: str) -> DataFrame:
    return S.rate_report(snapshots(spark, folder))


def city_change_report(spark: SparkSession, folder: str, early: str = EARLY_DATE, late: str = LATE_DATE,
                       table: str = "city_changes") -> DataFrame:
    return replace_table(S.city_changes(snapshots(spark, folder), early, late), table, run_dir(spark, table))


def city_growth_top10(spark: SparkSession, folder: str, early: str = EARLY_DATE, late: str = LATE_DATE) -> DataFrame:
    return S.growth_top(snapshots(spark, folder), early, late, 10)


def city_change_with_listed(spark: SparkSession, folder: str, early: str = EARLY_DATE, late: str = LATE_DATE,
                            table: str = "city_changes_with_listed") -> DataFrame:
    rows = S.changes_with_listed(snapshots(spark, folder), early, late)
    return replace_table(rows, table, run_dir(spark, table))


def case_measure_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return S.measure_vectors(snapshots(spark, folder))


def city_case_forecast(spark: SparkSession, folder: str, last_day: str = LATE_DATE) -> DataFrame:
    """Every city's confirmed cases expected for the week after the latest known report."""
    return S.city_forecast(S.conform_snapshots(read_table(spark, folder, "case_reports")), last_day)


def province_recovery_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Per report date, provinces ranked by cured over confirmed (the province-level form of the rate report)."""
    return S.recovery_ranking(snapshots(spark, folder))


def case_daily_new_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Per province code and report date, the cumulative confirmed count and its change since the previous report."""
    return S.daily_changes(snapshots(spark, folder), "province", "province_code")


def province_city_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return S.province_against_cities(snapshots(spark, folder))


def case_feed_faults(spark: SparkSession, folder: str) -> DataFrame:
    return S.feed_faults(read_table(spark, folder, "case_reports"))


# Reference SQL (DuckDB) for the reports above, over a view named case_reports.
CONFORMED_SNAPSHOTS_SQL = r"""
conformed AS (
  SELECT DISTINCT
    CASE WHEN len(p) = 3
          AND regexp_matches(regexp_replace(p[1], '^\s+|\s+$', '', 'g'), '^[0-9]+$')
          AND regexp_matches(regexp_replace(p[2], '^\s+|\s+$', '', 'g'), '^[0-9]+$')
          AND regexp_matches(regexp_replace(p[3], '^\s+|\s+$', '', 'g'), '^[0-9]+$')
         THEN try(make_date(CAST(trim(p[1]) AS INT), CAST(trim(p[2]) AS INT), CAST(trim(p[3]) AS INT))) END AS report_date,
    country, country_code, province,
    CASE WHEN regexp_matches(regexp_replace(province_code, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(province_code, '^\s+|\s+$', '', 'g') AS BIGINT) END AS province_code,
    city,
    CASE WHEN regexp_matches(regexp_replace(city_code, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(city_code, '^\s+|\s+$', '', 'g') AS BIGINT) END AS city_code,
    CASE WHEN regexp_matches(regexp_replace(confirmed, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(confirmed, '^\s+|\s+$', '', 'g') AS BIGINT) END AS confirmed,
    CASE WHEN regexp_matches(regexp_replace(suspected, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(suspected, '^\s+|\s+$', '', 'g') AS BIGINT) END AS suspected,
    CASE WHEN regexp_matches(regexp_replace(cured, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(cured, '^\s+|\s+$', '', 'g') AS BIGINT) END AS cured,
    CASE WHEN regexp_matches(regexp_replace(dead, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(dead, '^\s+|\s+$', '', 'g') AS BIGINT) END AS dead,
    CASE WHEN province IS NULL AND city IS NULL THEN 'country'
         WHEN city IS NULL THEN 'province' ELSE 'city' END AS level
  FROM (SELECT *, string_split(report_date, '-') AS p FROM case_reports)
)"""

CASE_REPORT_INGEST_SQL = "WITH " + CONFORMED_SNAPSHOTS_SQL + " SELECT * FROM conformed"

PROVINCE_LEVEL_TABLE_SQL = "WITH " + CONFORMED_SNAPSHOTS_SQL + """
SELECT report_date, country, country_code, province, province_code, confirmed, suspected, cured, dead
FROM conformed WHERE level = 'province'"""

TOP_PROVINCES_BY_CONFIRMED_SQL = "WITH " + CONFORMED_SNAPSHOTS_SQL + """
SELECT province, province_code, confirmed,
       CAST(row_number() OVER (ORDER BY confirmed DESC NULLS LAST, province_code ASC NULLS FIRST, province ASC NULLS FIRST) AS INT) AS rank
FROM conformed WHERE level = 'province' AND report_date = DATE '2030-02-28'
ORDER BY rank LIMIT 3"""

TOP_CITIES_PER_PROVINCE_SQL = "WITH " + CONFORMED_SNAPSHOTS_SQL + """
SELECT * FROM (
  SELECT report_date, province, city, city_code, confirmed, suspected, cured, dead,
         CAST(rank() OVER (PARTITION BY province ORDER BY confirmed DESC NULLS LAST) AS INT) AS rank
  FROM conformed
  WHERE report_date = DATE '2030-02-28'
    AND (level = 'city' OR (level = 'province' AND province_code IN (710000, 810000, 820000)))
) WHERE rank <= 3"""

_HUNDREDTHS = "(CASE WHEN {n} IS NULL OR {d} IS NULL OR {d} = 0 THEN NULL ELSE " \
    "sign({n}) * sign({d}) * ((abs({n}) * 20000 + abs({d})) // (2 * abs({d}))) END)"
_PCT = "(CASE WHEN {h} IS NULL THEN NULL ELSE concat(CASE WHEN {h} < 0 THEN '-' ELSE '' END, CAST(abs({h}) // 100 AS VARCHAR), '.', " \
    "CASE WHEN abs({h}) % 100 = 0 THEN '0' WHEN abs({h}) % 10 = 0 THEN CAST((abs({h}) % 100) // 10 AS VARCHAR) " \
    "ELSE lpad(CAST(abs({h}) % 100 AS VARCHAR), 2, '0') END, '%') END)"

NATIONAL_RATE_REPORT_SQL = "WITH " + CONFORMED_SNAPSHOTS_SQL + """,
totals AS (SELECT report_date, sum(confirmed) AS c, sum(cured) AS cu, sum(dead) AS de
           FROM conformed WHERE level = 'country' GROUP BY report_date)
SELECT report_date, """ + _PCT.format(h="hc") + """ AS cured_pct, """ + _PCT.format(h="hd") + """ AS dead_pct
FROM (SELECT report_date, """ + _HUNDREDTHS.format(n="cu", d="c") + """ AS hc, """ + _HUNDREDTHS.format(n="de", d="c") + """ AS hd FROM totals)"""

CITY_CHANGE_REPORT_SQL = "WITH " + CONFORMED_SNAPSHOTS_SQL + """
SELECT l.report_date, l.province, l.province_code, l.city, l.city_code,
       l.confirmed - coalesce(e.confirmed, 0) AS add_confirmed,
       l.suspected - coalesce(e.suspected, 0) AS add_suspected,
       l.cured - coalesce(e.cured, 0) AS add_cured,
       l.dead - coalesce(e.dead, 0) AS add_dead
FROM (SELECT * FROM conformed WHERE level = 'city' AND report_date = DATE '2030-02-28') l
LEFT JOIN (SELECT * FROM conformed WHERE level = 'city' AND report_date = DATE '2030-02-01') e
  ON l.province_code = e.province_code AND l.city_code = e.city_code"""

CITY_CHANGE_WITH_LISTED_SQL = "WITH " + CONFORMED_SNAPSHOTS_SQL + """
SELECT l.report_date, l.province, l.province_code, l.city, l.city_code,
       l.confirmed - coalesce(e.confirmed, 0) AS add_confirmed,
       l.suspected - coalesce(e.suspected, 0) AS add_suspected,
       l.cured - coalesce(e.cured, 0) AS add_cured,
       l.dead - coalesce(e.dead, 0) AS add_dead
FROM (SELECT * FROM conformed WHERE level = 'city' AND report_date = DATE '2030-02-28') l
LEFT JOIN (SELECT * FROM conformed WHERE level = 'city' AND report_date = DATE '2030-02-01') e
  ON l.province_code = e.province_code AND l.city_code = e.city_code
UNION
SELECT l.report_date, l.province, l.province_code, NULL, NULL,
       l.confirmed - e.confirmed, l.suspected - e.suspected, l.cured - e.cured, l.dead - e.dead
FROM (SELECT * FROM conformed WHERE level = 'province' AND report_date = DATE '2030-02-28'
      AND province_code IN (710000, 810000, 820000)) l
LEFT JOIN (SELECT * FROM conformed WHERE level = 'province' AND report_date = DATE '2030-02-01') e
  ON l.province_code = e.province_code"""

CITY_GROWTH_TOP10_SQL = "WITH " + CONFORMED_SNAPSHOTS_SQL + """,
pairs AS (
  SELECT l.report_date, l.province, l.city, l.city_code,
         coalesce(e.confirmed, 0) AS base, l.confirmed - coalesce(e.confirmed, 0) AS add_confirmed
  FROM (SELECT * FROM conformed WHERE level = 'city' AND report_date = DATE '2030-02-28') l
  LEFT JOIN (SELECT * FROM conformed WHERE level = 'city' AND report_date = DATE '2030-02-01') e
    ON l.province_code = e.province_code AND l.city_code = e.city_code),
g AS (SELECT report_date, province, city, city_code,
             CASE WHEN base = 0 THEN add_confirmed ELSE base END AS early_confirmed, add_confirmed FROM pairs)
SELECT report_date, province, city, city_code, early_confirmed, add_confirmed,
       CAST(""" + _HUNDREDTHS.format(n="add_confirmed", d="early_confirmed") + """ AS DOUBLE) / 100.0 AS add_pct
FROM g ORDER BY add_pct DESC NULLS LAST, add_confirmed DESC NULLS LAST, city_code ASC NULLS FIRST LIMIT 10"""

PROVINCE_RECOVERY_RANKING_SQL = "WITH " + CONFORMED_SNAPSHOTS_SQL + """,
p AS (SELECT report_date, province, province_code, confirmed, cured,
             CAST(""" + _HUNDREDTHS.format(n="cured", d="confirmed") + """ AS DOUBLE) / 100.0 AS recovery_pct
      FROM conformed WHERE level = 'province' AND report_date IS NOT NULL)
SELECT *, CAST(rank() OVER (PARTITION BY report_date ORDER BY recovery_pct DESC NULLS LAST) AS INT) AS rank FROM p"""

CASE_DAILY_NEW_CASES_SQL = "WITH " + CONFORMED_SNAPSHOTS_SQL + """
SELECT report_date, province_code, confirmed,
       confirmed - lag(confirmed) OVER (PARTITION BY province_code ORDER BY report_date) AS new_confirmed
FROM (SELECT report_date, province_code, max(confirmed) AS confirmed FROM conformed
      WHERE level = 'province' AND report_date IS NOT NULL AND province_code IS NOT NULL
      GROUP BY report_date, province_code)"""

CASE_MEASURE_VECTORS_SQL = "WITH " + CONFORMED_SNAPSHOTS_SQL + """
SELECT report_date, city_code,
       [CAST(confirmed AS DOUBLE), CAST(suspected AS DOUBLE), CAST(cured AS DOUBLE), CAST(dead AS DOUBLE)] AS features
FROM conformed WHERE level = 'city' AND confirmed IS NOT NULL AND suspected IS NOT NULL
  AND cured IS NOT NULL AND dead IS NOT NULL"""

PROVINCE_CITY_RECONCILIATION_SQL = "WITH " + CONFORMED_SNAPSHOTS_SQL + """,
m AS (SELECT report_date, province_code, city_code, level, unnest(['confirmed', 'suspected', 'cured', 'dead']) AS measure,
             unnest([confirmed, suspected, cured, dead]) AS figure, row_number() OVER () AS line FROM conformed WHERE level <> 'country'),
c AS (SELECT report_date, province_code, level, measure, max(figure) AS figure FROM m
      GROUP BY report_date, province_code, level, measure, CASE WHEN level = 'city' THEN city_code END, CASE WHEN level = 'city' AND city_code IS NULL THEN line END),
t AS (SELECT report_date, province_code, measure, CAST(sum(figure) FILTER (WHERE level = 'province') AS BIGINT) AS province_total,
             CAST(sum(figure) FILTER (WHERE level = 'city') AS BIGINT) AS city_total FROM c GROUP BY ALL)
SELECT *, province_total - city_total AS difference FROM t"""
