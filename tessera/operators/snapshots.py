"""Dated epidemic snapshots: typing, level selection and the rank, rate and change reports.

One snapshot table mixes three levels.  A country row has no province and no
city, a province row has a province but no city, and a city row has a city.
Sum within one level only, or totals count twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import percent_text, ratio_hundredths, whole_number, ymd_date
from tessera.ml.vectors import assemble, to_array
from tessera.operators.partitions import spread

# Positional column order of the headerless snapshot CSV.
SNAPSHOT_COLUMNS = [
    "report_date", "country", "country_code", "province", "province_code",
    "city", "city_code", "confirmed", "suspected", "cured", "dead",
]
MEASURES = ["confirmed", "suspected", "cured", "dead"]
# Provinces that report only at province level and are ranked beside cities.
LISTED_PROVINCES = (710000, 810000, 820000)


def name_by_position(raw: DataFrame, names: Sequence[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """Rename the columns of a headerless file by position."""
    return raw.toDF(*names)


def level_of(province, city):
    return (
        F.when(province.isNull() & city.isNull(), F.lit("country"))
        .when(city.isNull(), F.lit("province"))
        .otherwise(F.lit("city"))
    )


def conform_snapshots(raw: DataFrame) -> DataFrame:
    """Type raw snapshot text: dates from y-m-d numbers, codes and measures as whole numbers.

    Unparseable values become NULL.  Adds ``level``.  Rows are not deduplicated
    here; callers use :func:`distinct_snapshots`.
    """
    r = name_by_position(raw)
    return r.select(
        ymd_date("report_date").alias("report_date"),
        "country",
        "country_code",
        "province",
        whole_number("province_code").alias("province_code"),
        "city",
        whole_number("city_code").alias("city_code"),
        *[whole_number(m).alias(m) for m in MEASURES],
        level_of(F.col("province"), F.col("city")).alias("level"),
    )


def city_forecast(rows: DataFrame, last_day: str, days: int = 7, recent_days: int = 7, kept_growth: float = 0.8) -> DataFrame:
    """Each city's expected confirmed cases on each of the ``days`` after ``last_day``; later rows play no part.

    ``expected_confirmed`` goes on from the city's latest figure with
    ``kept_growth`` of its mean daily increase over the last ``recent_days``, since
    growth tends to slow down.  It never falls, also where the figures did.  A
    city's figure on a date is the largest reported.  Repeated rows change nothing.
    """
    last = F.lit(last_day).cast("date")
    at = F.struct("report_date", "confirmed")
    # the least of these is the earliest date's largest figure
    recent = F.when(F.col("report_date") >= F.date_sub(last, recent_days), F.struct("report_date", (-F.col("confirmed").cast("double")).alias("minus")))
    known = rows.where(F.col("city").isNotNull() & F.col("province_code").isNotNull() & F.col("city_code").isNotNull()
                       & F.col("confirmed").isNotNull() & (F.col("report_date") <= last))
    cities = known.groupBy("province_code", "city_code").agg(F.max(at).alias("latest"), F.min(recent).alias("earlier"))
    grown = (F.col("latest.confirmed") + F.col("earlier.minus")) / F.greatest(F.lit(1), F.date_diff("latest.report_date", "earlier.report_date"))
    daily = kept_growth * F.greatest(F.lit(0.0), F.coalesce(grown, F.lit(0.0)))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead")
    return cities.select("province_code", "city_code", F.col("latest.confirmed").alias("last_confirmed"), daily.alias("daily"), ahead).select(
        "province_code", "city_code", F.date_add(last, F.col("ahead")).alias("forecast_date"), "last_confirmed",
        (F.col("last_confirmed") + F.col("daily") * F.col("ahead")).alias("expected_confirmed"))


def distinct_snapshots(raw: DataFrame) -> DataFrame:
    """Conformed rows, each distinct row once (raw feeds repeat about 1% of rows)."""
    rows = conform_snapshots(raw)
    return spread(rows, raw.count(), *rows.columns).distinct()


def at_level(snap: DataFrame, level: str, date: dt.date | str | None = None) -> DataFrame:
    """Rows of one level, optionally of one report date.

    The date filter sits on a grouping column of the distinct, so Catalyst
    applies it before the deduplicating shuffle.
    """
    out = snap.where(F.col("level") == level)
    if date is not None:
        out = out.where(F.col("report_date") == F.lit(_as_date(date)))
    return out


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def top_provinces(snap: DataFrame, date, n: int = 3) -> DataFrame:
    """The ``n`` province rows of ``date`` with most confirmed cases, numbered 1..n.

    Ties break on province code, then name, so the answer is deterministic.
    The limit runs as a distributed top-k; only ``n`` rows are numbered.
    """
    order = [F.col("confirmed").desc_nulls_last(), F.col("province_code").asc_nulls_first(), F.col("province").asc_nulls_first()]
    top = at_level(snap, "province", date).orderBy(*order).limit(n)
    return top.select(
        "province", "province_code", "confirmed",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


def top_cities_per_province(snap: DataFrame, date, n: int = 3, listed: Sequence[int] = LISTED_PROVINCES) -> DataFrame:
    """Rank a day's city rows, plus the listed provinces' own rows, by confirmed within each province.

    ``rank`` leaves gaps after ties and NULL counts rank last, so a province can
    keep more than ``n`` rows.  Filtering on the rank lets Spark cut each
    partition to its top rows before the shuffle.
    """
    day = snap.where(F.col("report_date") == F.lit(_as_date(date)))
    candidates = day.where(
        (F.col("level") == "city")
        | ((F.col("level") == "province") & F.col("province_code").isin(list(listed)))
    )
    w = Window.partitionBy("province").orderBy(F.col("confirmed").desc_nulls_last())
    ranked = candidates.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("report_date", "province", "city", "city_code", *MEASURES, "rank")


def rate_report(snap: DataFrame) -> DataFrame:
    """Per date, cured and dead as percent strings of confirmed, over all country rows."""
    totals = at_level(snap, "country").groupBy("report_date").agg(
        F.sum("confirmed").alias("confirmed"), F.sum("cured").alias("cured"), F.sum("dead").alias("dead")
    )
    return totals.select(
        "report_date",
        percent_text(ratio_hundredths(F.col("cured"), F.col("confirmed"))).alias("cured_pct"),
        percent_text(ratio_hundredths(F.col("dead"), F.col("confirmed"))).alias("dead_pct"),
    )


def _late_early(snap: DataFrame, level: str, early, late):
    late_rows = at_level(snap, level, late).alias("l")
    early_rows = at_level(snap, level, early).alias("e")
    return late_rows, early_rows


def city_changes(snap: DataFrame, early, late) -> DataFrame:
    """Per city row of ``late``, the change since each matching city row of ``early``.

    Rows match on (province_code, city_code).  A new city starts from 0 and a
    vanished one gives no row; a NULL late value stays NULL.
    """
    late_rows, early_rows = _late_early(snap, "city", early, late)
    joined = late_rows.join(
        early_rows,
        (F.col("l.province_code") == F.col("e.province_code")) & (F.col("l.city_code") == F.col("e.city_code")),
        "left",
    )
    return joined.select(
        F.col("l.report_date").alias("report_date"),
        F.col("l.province").alias("province"),
        F.col("l.province_code").alias("province_code"),
        F.col("l.city").alias("city"),
        F.col("l.city_code").alias("city_code"),
        *[(F.col(f"l.{m}") - F.coalesce(F.col(f"e.{m}"), F.lit(0))).alias(f"add_{m}") for m in MEASURES],
    )


def listed_province_changes(snap: DataFrame, early, late, listed: Sequence[int] = LISTED_PROVINCES) -> DataFrame:
    """Province-level changes for the listed codes; a missing baseline gives NULL changes."""
    late_rows, early_rows = _late_early(snap, "province", early, late)
    late_rows = late_rows.where(F.col("l.province_code").isin(list(listed)))
    joined = late_rows.join(early_rows, F.col("l.province_code") == F.col("e.province_code"), "left")
    return joined.select(
        F.col("l.report_date").alias("report_date"),
        F.col("l.province").alias("province"),
        F.col("l.province_code").alias("province_code"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("bigint").alias("city_code"),
        *[(F.col(f"l.{m}") - F.col(f"e.{m}")).alias(f"add_{m}") for m in MEASURES],
    )


def changes_with_listed(snap: DataFrame, early, late, listed: Sequence[int] = LISTED_PROVINCES) -> DataFrame:
    """City changes plus the listed provinces' own changes, each row once."""
    return city_changes(snap, early, late).unionByName(listed_province_changes(snap, early, late, listed)).distinct()


def growth_top(snap: DataFrame, early, late, n: int = 10) -> DataFrame:
    """Cities whose confirmed count grew most relative to the early snapshot.

    A zero baseline is replaced by the change itself (so such a city shows
    100%), in the output too.  ``add_pct`` is rounded half up to 2 decimals.
    """
    late_rows, early_rows = _late_early(snap, "city", early, late)
    joined = late_rows.join(
        early_rows,
        (F.col("l.province_code") == F.col("e.province_code")) & (F.col("l.city_code") == F.col("e.city_code")),
        "left",
    )
    base = F.coalesce(F.col("e.confirmed"), F.lit(0))
    add = F.col("l.confirmed") - base
    rows = joined.select(
        F.col("l.report_date").alias("report_date"),
        F.col("l.province").alias("province"),
        F.col("l.city").alias("city"),
        F.col("l.city_code").alias("city_code"),
        F.when(base == 0, add).otherwise(base).alias("early_confirmed"),
        add.alias("add_confirmed"),
    )
    pct = ratio_hundredths(F.col("add_confirmed"), F.col("early_confirmed")) / F.lit(100.0)
    rows = rows.withColumn("add_pct", pct.cast("double"))
    return rows.orderBy(
        F.col("add_pct").desc_nulls_last(), F.col("add_confirmed").desc_nulls_last(), F.col("city_code").asc_nulls_first()
    ).limit(n)


def measure_vectors(snap: DataFrame) -> DataFrame:
    """Each complete city row's four measures assembled into one feature vector, returned as doubles."""
    rows = at_level(snap, "city").where(" AND ".join(f"{m} IS NOT NULL" for m in MEASURES))
    vec = assemble(rows.select("report_date", "city_code", *MEASURES), MEASURES, "vec")
    return vec.select("report_date", "city_code", to_array("vec").alias("features"))


def daily_changes(snap: DataFrame, level: str, key: str) -> DataFrame:
    """Per ``key`` and report date, the largest cumulative confirmed count and its change since the key's previous date.

    A key has one row per date, so each window partition holds only that
    key's dates, however many rows the key has in the raw feed.
    """
    daily = (at_level(snap, level).where(F.col("report_date").isNotNull() & F.col(key).isNotNull())
             .groupBy("report_date", key).agg(F.max("confirmed").alias("confirmed")))
    prev = F.lag("confirmed").over(Window.partitionBy(key).orderBy("report_date"))
    return daily.select("report_date", key, "confirmed", (F.col("confirmed") - prev).alias("new_confirmed"))


def recovery_ranking(snap: DataFrame) -> DataFrame:
    """Per report date, province rows ranked by cured as a percentage of confirmed.

    The percentage is rounded half up to two decimals with exact integer
    arithmetic; rows without a percentage rank last, ties share a rank.  Each
    window partition holds one date's province rows.
    """
    rows = at_level(snap, "province").where(F.col("report_date").isNotNull())
    pct = (ratio_hundredths(F.col("cured"), F.col("confirmed")) / F.lit(100.0)).cast("double")
    rows = rows.select("report_date", "province", "province_code", "confirmed", "cured", pct.alias("recovery_pct"))
    w = Window.partitionBy("report_date").orderBy(F.col("recovery_pct").desc_nulls_last())
    return rows.withColumn("rank", F.rank().over(w).cast("int"))


def province_against_cities(rows: DataFrame) -> DataFrame:
    """Per date, province code and measure: the province's figure, the sum of its cities' figures, and the difference.

    A figure is the largest that a province or city reports for a date.  A city
    without a code is told apart from others by its row alone.
    """
    key = ["report_date", "province_code"]
    figures = lambda df, by: df.groupBy(*by).agg(*[F.max(m).alias(m) for m in MEASURES]).select(*key, *MEASURES)
    cities = at_level(rows, "city")
    coded, uncoded = cities.where(F.col("city_code").isNotNull()), cities.where(F.col("city_code").isNull())
    cities = figures(coded, [*key, "city_code"]).unionByName(uncoded.select(*key, *MEASURES))
    sides = figures(at_level(rows, "province"), key).withColumn("side", F.lit("province")).unionByName(cities.withColumn("side", F.lit("city")))
    totals = sides.groupBy(*key).agg(*[F.sum(F.when(F.col("side") == side, F.col(m))).alias(f"{side}_{m}") for side in ("province", "city") for m in MEASURES])
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"province_{m}").alias("province_total"), F.col(f"city_{m}").alias("city_total")) for m in MEASURES]))
    return totals.select(*key, each.alias("t")).select(*key, "t.*", (F.col("t.province_total") - F.col("t.city_total")).alias("difference"))


def feed_faults(raw: DataFrame) -> DataFrame:
    """Region, date, ``field`` and ``fault`` for what is wrong with raw snapshot rows.

    ``unreadable``: text that is no date or number.  ``conflict``: different
    numbers for one region and date.  ``fall``: a cumulative figure below the one
    of the latest earlier date that has any.  Rows without a readable date count
    as one date and are left out of the last check.
    """
    region = ["country", "country_code", "province", "province_code", "city", "city_code"]
    checked = ["report_date", *MEASURES]
    texts = name_by_position(raw).withColumns({f"text_{c}": F.col(c) for c in checked})
    typed = texts.withColumns({"report_date": ymd_date("report_date"), **{c: whole_number(c) for c in ("province_code", "city_code", *MEASURES)}})
    unreadable = {c: F.col(c).isNull() & F.col(f"text_{c}").rlike(r"\S") for c in checked}
    days = typed.groupBy(*region, "report_date").agg(
        *[F.bool_or(F.coalesce(bad, F.lit(False))).alias(f"bad_{c}") for c, bad in unreadable.items()],
        *[F.min(m).alias(f"least_{m}") for m in MEASURES], *[F.max(m).alias(m) for m in MEASURES])
    fault = lambda c, kind, holds: F.when(holds, F.struct(F.lit(c).alias("field"), F.lit(kind).alias("fault")))
    # one window for all figures; a row without a readable date has none to compare
    earlier = Window.partitionBy(*region).orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1)
    dated = lambda m: F.when(F.col("report_date").isNotNull(), F.col(m))
    cumulative = [m for m in MEASURES if m != "suspected"]
    days = days.withColumns({f"before_{m}": F.last(dated(m), ignorenulls=True).over(earlier) for m in cumulative})
    found = F.array(*[fault(c, "unreadable", F.col(f"bad_{c}")) for c in checked], *[fault(m, "conflict", F.col(f"least_{m}") < F.col(m)) for m in MEASURES],
                    *[fault(m, "fall", dated(m) < F.col(f"before_{m}")) for m in cumulative])
    return days.select(*region, "report_date", F.explode(F.array_compact(found)).alias("f")).select(*region, "report_date", "f.*")
