"""Reports from stored daily summaries against exact figures."""

from __future__ import annotations

import datetime

from meridian.operators.delay_reports import daily_summaries, period_reports
from meridian.plans.flights import delay_period_reports

from .conftest import duck, tables_dir
from .rows import flights

EXACT = """
SELECT date_trunc('{unit}', make_date(Year, Month, DayofMonth))::DATE AS first_date, UniqueCarrier AS carrier, count(*) AS flights,
       list_sort(list(ArrDelay) FILTER (WHERE ArrDelay IS NOT NULL)) AS delays,
       count(DISTINCT TailNum) FILTER (WHERE TailNum NOT IN ('', '0')) AS aircraft
FROM flights GROUP BY 1, 2
"""


def test_within_the_stated_errors(spark):
    folder = tables_dir("sf0.01")
    got = {(r["first_date"], (r["last_date"] - r["first_date"]).days // 85, r["carrier"]): r for r in delay_period_reports(spark, folder).collect()}
    count = 0
    for length, unit in ((0, "month"), (1, "quarter"), (4, "year")):
        for first, carrier, n, delays, aircraft in duck(folder).execute(EXACT.format(unit=unit)).fetchall():
            row, count = got[first, length, carrier], count + 1
            assert row["flights"] == n and abs(row["aircraft"] - aircraft) <= max(2, aircraft / 10)
            for q, value in ((0.5, row["p50"]), (0.95, row["p95"])):
                places = [i + 1 for i, d in enumerate(delays or []) if d == value]
                assert min(abs(i - q * len(delays)) for i in places) <= 0.01 * len(delays) + 1 if delays else value is None
    assert count == len(got)


def test_any_range_of_dates(spark):
    rows = [{"DayofMonth": d, "ArrDelay": d, "TailNum": t} for d, t in ((1, "N1"), (2, "0"), (2, "N2"), (3, ""), (4, None), (30, "N3"))]
    rows += [{"Month": 2, "DayofMonth": 30, "ArrDelay": 5}, {"UniqueCarrier": "BB", "DayofMonth": 3}]
    summaries = daily_summaries(flights(spark, rows))
    day = [datetime.date(2008, 1, i) for i in range(1, 6)]
    ranges = spark.createDataFrame([(day[1], day[3]), (day[1], day[3]), (day[4], day[4]), (day[3], day[0])], "first_date date, last_date date")
    got = sorted(tuple(r) for r in period_reports(summaries, ranges).collect())
    assert got == [(day[1], day[3], "AA", 4, 2, 4, 1), (day[1], day[3], "BB", 1, None, None, 0)]
    assert period_reports(summaries.limit(0)).count() == 0
