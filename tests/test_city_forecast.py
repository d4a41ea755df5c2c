"""Forecasts on made-up figures, and their error on the days that followed."""

import datetime

from tessera.operators import snapshots as S
from tessera.plans import cases

COLUMNS = "report_date date, city string, province_code long, city_code long, confirmed long"


def test_forecast_continues_recent_growth(spark):
    day = lambda n: datetime.date(2030, 2, n)
    rows = [(day(n), "grows", 1, 1, 10 * n) for n in range(1, 21)] + [(day(20), "grows", 1, 1, 5), (day(21), "grows", 1, 1, 10**9)]
    rows += [(day(15), "falls", 1, 2, 9), (day(20), "falls", 1, 2, 4), (day(1), "silent", 2, 1, 7), (day(20), "once", 2, 2, 3)]
    rows += [(day(20), None, 3, 1, 1), (day(20), "no code", None, 1, 1), (day(20), "no figure", 3, 2, None), (None, "no date", 3, 3, 1), (day(21), "late", 3, 4, 1)]
    got = S.city_forecast(spark.createDataFrame(rows, COLUMNS), "2030-02-20", days=3).collect()
    assert {(r.province_code, r.city_code, r.forecast_date.day, r.last_confirmed, round(r.expected_confirmed, 6)) for r in got} == {
        (1, 1, 20 + k, 200, 200 + 8.0 * k) for k in (1, 2, 3)} | {
        (p, c, 20 + k, n, float(n)) for p, c, n in ((1, 2, 4), (2, 1, 7), (2, 2, 3)) for k in (1, 2, 3)}
    assert len(got) == 12


def test_forecast_beats_repeating_the_last_figure(spark, medium):
    later = {}
    for r in cases.snapshots(spark, medium).where("city IS NOT NULL AND report_date > '2030-02-28' AND confirmed IS NOT NULL").collect():
        key = (r.province_code, r.city_code, r.report_date)
        later[key] = max(later.get(key, 0), r.confirmed)
    got = [(r, later[r[:3]]) for r in cases.city_case_forecast(spark, medium).collect() if r[:3] in later]
    assert len(got) > 1000
    assert sum(abs(n - r.expected_confirmed) for r, n in got) <= 0.7 * sum(abs(n - r.last_confirmed) for r, n in got)
