"""Flight jobs: each reads the flight tables from a folder and runs one operator.

``tables`` is a folder with one ``<name>.parquet`` per table.  The ``*_SQL`` constants state
what each job returns as SQL (DuckDB dialect, over views named like the tables); the
test suite compares the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import flights as ops
from ..operators import connections, delay_reports, itineraries, late_arrivals
from ..session import written
from ..sources.readers import load


def _flights(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "flights")


def flight_count_by_tail(spark: SparkSession, tables: str) -> DataFrame:
    return ops.count_by_tail(_flights(spark, tables))


TAIL_COUNTS_SQL = """
SELECT TailNum, count(*) AS count FROM flights GROUP BY TailNum
"""


def cancelled_for_reason(spark: SparkSession, tables: str, code: str = "D") -> DataFrame:
    return ops.cancelled_for_reason(_flights(spark, tables), code)


SECURITY_CANCELLATIONS_SQL = """
SELECT FlightNum, Dest FROM flights WHERE CancellationCode = 'D'
"""


def longest_weather_delay(spark: SparkSession, tables: str) -> DataFrame:
    return ops.longest_weather_delay(_flights(spark, tables))


FIRST_QUARTER_MAX_WEATHER_DELAY_SQL = """
SELECT max(WeatherDelay) AS max_weather_delay FROM flights WHERE Month <= 3
"""


def carriers_without_flights(spark: SparkSession, tables: str) -> DataFrame:
    return ops.carriers_without_flights(load(spark, tables, "carriers"), _flights(spark, tables))


UNFLOWN_CARRIERS_SQL = """
SELECT Description FROM carriers c
WHERE NOT EXISTS (SELECT 1 FROM flights f WHERE f.UniqueCarrier = c.Code)
"""


def route_carrier_counts(
    spark: SparkSession, tables: str, origin: str = "LAS", dest: str = "JFK"
) -> DataFrame:
    return ops.route_carrier_counts(
        _flights(spark, tables), load(spark, tables, "carriers"), origin, dest
    )


LAS_JFK_CARRIER_COUNTS_SQL = """
SELECT c.Description, r.Num
FROM (SELECT UniqueCarrier, count(*) AS Num FROM flights
      WHERE Origin = 'LAS' AND Dest = 'JFK' GROUP BY UniqueCarrier) r
JOIN carriers c ON c.Code = r.UniqueCarrier
"""


def taxi_time_by_airport(spark: SparkSession, tables: str) -> DataFrame:
    return ops.taxi_time_by_airport(_flights(spark, tables))


TAXI_TIME_SQL = """
SELECT airport, sum(t) / count(*) AS taxi
FROM (SELECT Origin AS airport, TaxiIn AS t FROM flights
      UNION ALL SELECT Dest, TaxiOut FROM flights)
GROUP BY airport
"""


def distance_median(spark: SparkSession, tables: str) -> DataFrame:
    return ops.distance_median(_flights(spark, tables))


DISTANCE_MEDIAN_SQL = """
SELECT quantile_cont(Distance, 0.5) AS median_distance FROM flights
"""


def carrier_delay_p95(spark: SparkSession, tables: str) -> DataFrame:
    return ops.carrier_delay_percentile(_flights(spark, tables), 0.95)


CARRIER_DELAY_P95_SQL = """
SELECT quantile_cont(CarrierDelay, 0.95) AS delay_percentile FROM flights
"""


def cancellation_rate_by_airport(spark: SparkSession, tables: str) -> DataFrame:
    return ops.cancellation_rate(_flights(spark, tables), load(spark, tables, "airports"))


CANCELLATION_RATE_SQL = """
SELECT a.airport, a.city, r.percentage
FROM (SELECT Origin, (count(*) FILTER (WHERE Cancelled <> 0)) / count(*) AS percentage
      FROM flights GROUP BY Origin) r
JOIN airports a ON a.iata = r.Origin
WHERE r.percentage > 0
"""


def delay_least_squares(spark: SparkSession, tables: str) -> DataFrame:
    return ops.delay_least_squares(_flights(spark, tables))


WEATHER_DELAY_LINE_SQL = """
WITH pts AS (
  SELECT DepDelay AS x, avg(WeatherDelay) AS y FROM flights
  WHERE DepDelay >= 0 GROUP BY DepDelay),
fit AS (
  SELECT regr_intercept(y, x) AS i, regr_slope(y, x) AS s, count(y) AS n
  FROM pts WHERE y IS NOT NULL)
SELECT CASE WHEN n >= 2 THEN i ELSE 0.0 END AS intercept,
       CASE WHEN n >= 2 THEN s ELSE 0.0 END AS slope
FROM fit
"""


def delay_least_squares_by_carrier(spark: SparkSession, tables: str) -> DataFrame:
    return ops.delay_least_squares_by_carrier(_flights(spark, tables))


WEATHER_DELAY_LINE_BY_CARRIER_SQL = """
WITH pts AS (
  SELECT UniqueCarrier AS carrier, CASE WHEN DepDelay >= 0 THEN DepDelay END AS x,
         avg(WeatherDelay) AS y
  FROM flights GROUP BY 1, 2),
fit AS (
  SELECT carrier, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS points,
         regr_intercept(y, x) AS i, regr_slope(y, x) AS s
  FROM pts GROUP BY carrier)
SELECT carrier, points,
       CASE WHEN points >= 2 THEN i ELSE 0.0 END AS intercept,
       CASE WHEN points >= 2 THEN s ELSE 0.0 END AS slope
FROM fit
"""


def delay_moving_average(spark: SparkSession, tables: str) -> DataFrame:
    return ops.delay_moving_average(_flights(spark, tables), 5, "days")


def delay_moving_average_rows(spark: SparkSession, tables: str) -> DataFrame:
    return ops.delay_moving_average(_flights(spark, tables), 5, "rows")


_DAILY_DELAY = """
WITH d AS (
  SELECT make_date(Year, Month, DayofMonth) AS dt, sum(DepDelay) AS s, count(DepDelay) AS c
  FROM flights GROUP BY 1)
"""

DELAY_MOVING_AVERAGE_DAYS_SQL = _DAILY_DELAY + """
SELECT strftime(dt, '%Y-%m-%d') AS date,
       sum(s) OVER w / nullif(sum(c) OVER w, 0) AS moving_average
FROM d
WINDOW w AS (ORDER BY dt RANGE BETWEEN INTERVAL 5 DAY PRECEDING AND INTERVAL 5 DAY FOLLOWING)
"""

DELAY_MOVING_AVERAGE_ROWS_SQL = _DAILY_DELAY + """
SELECT strftime(dt, '%Y-%m-%d') AS date,
       sum(s) OVER w / nullif(sum(c) OVER w, 0) AS moving_average
FROM d
WINDOW w AS (ORDER BY dt ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
"""


def delay_moving_average_by_airport(spark: SparkSession, tables: str) -> DataFrame:
    return ops.delay_moving_average_by_airport(_flights(spark, tables), 5)


DELAY_MOVING_AVERAGE_BY_AIRPORT_SQL = """
WITH d AS (
  SELECT Origin, make_date(Year, Month, DayofMonth) AS dt, sum(DepDelay) AS s,
         count(DepDelay) AS c
  FROM flights GROUP BY 1, 2)
SELECT Origin, dt AS date, sum(s) OVER w / nullif(sum(c) OVER w, 0) AS moving_average
FROM d
WINDOW w AS (PARTITION BY Origin ORDER BY dt
             RANGE BETWEEN INTERVAL 5 DAY PRECEDING AND INTERVAL 5 DAY FOLLOWING)
"""


def carrier_monthly_performance(spark: SparkSession, tables: str) -> DataFrame:
    return ops.carrier_monthly_performance(_flights(spark, tables))


CARRIER_MONTHLY_SQL = """
SELECT UniqueCarrier AS carrier, Year, Month, count(*) AS flights,
       count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE Diverted = 1) AS diverted,
       count(*) FILTER (WHERE ArrDelay < 15) AS on_time,
       (count(*) FILTER (WHERE ArrDelay < 15)) / nullif(count(ArrDelay), 0) AS on_time_rate,
       avg(ArrDelay) AS avg_arr_delay, avg(DepDelay) AS avg_dep_delay
FROM flights GROUP BY 1, 2, 3
"""


def airport_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    return ops.airport_daily_summary(_flights(spark, tables))


AIRPORT_DAILY_SQL = """
WITH legs AS (
  SELECT Origin AS airport, make_date(Year, Month, DayofMonth) AS date, 1 AS dep,
         Cancelled, DepDelay FROM flights
  UNION ALL
  SELECT Dest, make_date(Year, Month, DayofMonth), 0, NULL, NULL FROM flights)
SELECT airport, date, count(*) FILTER (WHERE dep = 1) AS departures,
       count(*) FILTER (WHERE dep = 0) AS arrivals,
       count(*) FILTER (WHERE dep = 1 AND Cancelled = 1) AS cancelled,
       avg(DepDelay) AS avg_dep_delay
FROM legs GROUP BY 1, 2
"""


def route_summary(spark: SparkSession, tables: str) -> DataFrame:
    return ops.route_summary(_flights(spark, tables))


ROUTE_SUMMARY_SQL = """
SELECT Origin, Dest, count(*) AS flights, count(DISTINCT UniqueCarrier) AS carriers,
       min(Distance) AS min_distance, max(Distance) AS max_distance,
       quantile_cont(ArrDelay, 0.5) AS median_arr_delay,
       (count(*) FILTER (WHERE Cancelled = 1)) / count(*) AS cancel_rate
FROM flights GROUP BY 1, 2
"""


def delay_cause_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    return ops.delay_cause_breakdown(_flights(spark, tables))


DELAY_CAUSES_SQL = """
WITH a AS (
  SELECT UniqueCarrier AS carrier, Year,
         coalesce(sum(CarrierDelay), 0)::BIGINT AS carrier_min,
         coalesce(sum(WeatherDelay), 0)::BIGINT AS weather_min,
         coalesce(sum(NASDelay), 0)::BIGINT AS nas_min,
         coalesce(sum(SecurityDelay), 0)::BIGINT AS security_min,
         coalesce(sum(LateAircraftDelay), 0)::BIGINT AS late_aircraft_min,
         count(*) FILTER (WHERE CarrierDelay IS NOT NULL OR WeatherDelay IS NOT NULL
                          OR NASDelay IS NOT NULL OR SecurityDelay IS NOT NULL
                          OR LateAircraftDelay IS NOT NULL) AS delayed_flights
  FROM flights GROUP BY 1, 2),
t AS (SELECT *, carrier_min + weather_min + nas_min + security_min + late_aircraft_min
                AS total_min FROM a)
SELECT carrier, Year, carrier_min, weather_min, nas_min, security_min, late_aircraft_min,
       total_min, weather_min / nullif(total_min, 0) AS weather_share, delayed_flights
FROM t
"""


def carrier_arrival_delay_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    return ops.carrier_arrival_delay_percentiles(_flights(spark, tables))


CARRIER_ARRIVAL_PERCENTILES_SQL = """
SELECT UniqueCarrier AS carrier, count(*) AS flights, count(ArrDelay) AS delays,
       quantile_cont(ArrDelay, 0.5) AS p50, quantile_cont(ArrDelay, 0.95) AS p95
FROM flights GROUP BY 1
"""


def top_routes_per_carrier(spark: SparkSession, tables: str) -> DataFrame:
    return ops.top_routes_per_carrier(_flights(spark, tables), 5)


TOP_ROUTES_SQL = """
WITH c AS (SELECT UniqueCarrier AS carrier, Origin, Dest, count(*) AS flights
           FROM flights GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY carrier
                                   ORDER BY flights DESC, Origin, Dest) AS rank FROM c)
SELECT carrier, rank::INTEGER AS rank, Origin, Dest, flights FROM r WHERE rank <= 5
"""


def delay_rollup_cube(spark: SparkSession, tables: str) -> DataFrame:
    return ops.delay_rollup_cube(_flights(spark, tables))


DELAY_CUBE_SQL = """
SELECT UniqueCarrier AS carrier, Origin AS origin, Year AS year, count(*) AS flights,
       count(*) FILTER (WHERE Cancelled = 1) AS cancelled, avg(ArrDelay) AS avg_arr_delay
FROM flights GROUP BY CUBE (UniqueCarrier, Origin, Year)
"""


def route_distance_check(spark: SparkSession, tables: str) -> DataFrame:
    return ops.route_distance_check(_flights(spark, tables), load(spark, tables, "airports"))


ROUTE_DISTANCE_SQL = """
WITH r AS (SELECT Origin, Dest, min(Distance) AS reported_min, max(Distance) AS reported_max
           FROM flights GROUP BY 1, 2),
g AS (
  SELECT r.*, 2 * 3958.8 * asin(least(sqrt(
           pow(sin(radians(d.lat - o.lat) / 2), 2)
           + cos(radians(o.lat)) * cos(radians(d.lat))
             * pow(sin(radians(d.long - o.long) / 2), 2)), 1)) AS great_circle_miles
  FROM r JOIN airports o ON o.iata = r.Origin JOIN airports d ON d.iata = r.Dest)
SELECT Origin, Dest, reported_min, reported_max, great_circle_miles,
       reported_max / nullif(great_circle_miles, 0) AS ratio
FROM g
"""


def aircraft_daily_rotation(spark: SparkSession, tables: str) -> DataFrame:
    return ops.aircraft_daily_rotation(_flights(spark, tables))


AIRCRAFT_ROTATION_SQL = """
WITH legs AS (
  SELECT DISTINCT * FROM flights
  WHERE Cancelled = 0 AND TailNum IS NOT NULL AND TailNum NOT IN ('', '0')),
o AS (
  SELECT TailNum, make_date(Year, Month, DayofMonth) AS date, Origin, Dest, AirTime,
         lag(Dest) OVER w AS prev_dest, row_number() OVER w AS n,
         count(*) OVER (PARTITION BY TailNum, Year, Month, DayofMonth) AS legs
  FROM legs
  WINDOW w AS (PARTITION BY TailNum, Year, Month, DayofMonth
               ORDER BY DepTime NULLS LAST, CRSDepTime NULLS LAST, FlightNum NULLS LAST,
                        Origin NULLS LAST, Dest NULLS LAST))
SELECT TailNum, date, count(*) AS legs, coalesce(sum(AirTime), 0)::BIGINT AS air_minutes,
       count(*) FILTER (WHERE prev_dest IS NOT NULL AND prev_dest <> Origin) AS breaks,
       max(CASE WHEN n = 1 THEN Origin END) AS first_origin,
       max(CASE WHEN n = legs THEN Dest END) AS last_dest
FROM o GROUP BY TailNum, date
"""


def delay_propagation_chains(spark: SparkSession, tables: str) -> DataFrame:
    return ops.delay_propagation_chains(_flights(spark, tables))


def flight_rule_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Violations per validation rule, without writing the quarantine (see ``sources.ingest``)."""
    rows = ops.distinct_with_rules(
        _flights(spark, tables), load(spark, tables, "airports"), load(spark, tables, "carriers")
    )
    return ops.rule_counts_from_distinct(rows)


FLIGHT_RULES_SQL = """
WITH f AS (SELECT * FROM flights),
dup AS (SELECT (SELECT count(*) FROM f) - (SELECT count(*) FROM (SELECT DISTINCT * FROM f))
        AS n),
c AS (
  SELECT
    count(*) FILTER (WHERE Origin NOT IN (SELECT iata FROM airports)) AS unknown_origin,
    count(*) FILTER (WHERE Dest NOT IN (SELECT iata FROM airports)) AS unknown_dest,
    count(*) FILTER (WHERE UniqueCarrier NOT IN (SELECT Code FROM carriers
                                                 WHERE Code IS NOT NULL)) AS unknown_carrier,
    count(*) FILTER (WHERE TailNum IS NULL OR TailNum IN ('', '0')) AS missing_tail,
    count(*) FILTER (WHERE Cancelled = 1 AND (CancellationCode IS NULL
                                              OR CancellationCode = '')) AS cancelled_without_code,
    count(*) FILTER (WHERE
      (DepTime IS NOT NULL AND (DepTime < 1 OR DepTime > 2400 OR DepTime % 100 > 59)) OR
      (ArrTime IS NOT NULL AND (ArrTime < 1 OR ArrTime > 2400 OR ArrTime % 100 > 59)) OR
      (CRSDepTime IS NOT NULL AND (CRSDepTime < 1 OR CRSDepTime > 2400 OR CRSDepTime % 100 > 59)) OR
      (CRSArrTime IS NOT NULL AND (CRSArrTime < 1 OR CRSArrTime > 2400 OR CRSArrTime % 100 > 59))
    ) AS bad_clock,
    count(*) FILTER (WHERE Distance IS NULL) AS missing_distance
  FROM f)
SELECT 'duplicate_row' AS rule, (SELECT n FROM dup)::BIGINT AS rows
UNION ALL SELECT 'unknown_origin', unknown_origin FROM c
UNION ALL SELECT 'unknown_dest', unknown_dest FROM c
UNION ALL SELECT 'unknown_carrier', unknown_carrier FROM c
UNION ALL SELECT 'missing_tail', missing_tail FROM c
UNION ALL SELECT 'cancelled_without_code', cancelled_without_code FROM c
UNION ALL SELECT 'bad_clock', bad_clock FROM c
UNION ALL SELECT 'missing_distance', missing_distance FROM c
"""


def approx_distinct_tails_by_carrier(spark: SparkSession, tables: str) -> DataFrame:
    return ops.approx_distinct_tails_by_carrier(_flights(spark, tables))


def approx_arr_delay_quantiles_by_origin(spark: SparkSession, tables: str) -> DataFrame:
    return ops.approx_arr_delay_quantiles_by_origin(_flights(spark, tables))


def approx_distance_median(spark: SparkSession, tables: str) -> DataFrame:
    return ops.approx_distance_median(_flights(spark, tables))


def late_arrival_model(spark: SparkSession, tables: str) -> DataFrame:
    """Chance of arriving late for flights from 2008 on, learnt from earlier ones."""
    return late_arrivals.predict_late_arrivals(_flights(spark, tables))


def carrier_route_delay_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    return ops.carrier_route_delay_percentiles(_flights(spark, tables))


CARRIER_ROUTE_PERCENTILES_SQL = """
SELECT UniqueCarrier AS carrier, Origin, Dest, count(*) AS flights, count(ArrDelay) AS delays,
       quantile_cont(ArrDelay, 0.5) AS p50, quantile_cont(ArrDelay, 0.95) AS p95
FROM flights GROUP BY 1, 2, 3
"""


def airport_hourly_congestion(spark: SparkSession, tables: str) -> DataFrame:
    return ops.airport_hourly_congestion(_flights(spark, tables))


_HOUR = ("CASE WHEN {c} BETWEEN 1 AND 2400 AND {c} % 100 <= 59 "
         "THEN (({c} // 100) % 24)::INTEGER END")

AIRPORT_HOURLY_SQL = f"""
WITH s AS (
  SELECT Origin AS airport, {_HOUR.format(c='CRSDepTime')} AS hour, true AS dep,
         TaxiOut AS taxi FROM flights
  UNION ALL
  SELECT Dest, {_HOUR.format(c='CRSArrTime')}, false, TaxiIn FROM flights)
SELECT airport, hour, count(*) FILTER (WHERE dep) AS departures,
       count(*) FILTER (WHERE NOT dep) AS arrivals,
       avg(CASE WHEN dep THEN taxi END) AS avg_taxi_out,
       avg(CASE WHEN NOT dep THEN taxi END) AS avg_taxi_in
FROM s WHERE hour IS NOT NULL GROUP BY 1, 2
"""


def missed_connections(spark: SparkSession, tables: str) -> DataFrame:
    return connections.missed_connections(_flights(spark, tables))


_MINUTES = "CASE WHEN {c} BETWEEN 1 AND 2400 AND {c} % 100 <= 59 THEN {c} // 100 * 60 + {c} % 100 END"

MISSED_CONNECTIONS_SQL = f"""
WITH f AS (
  SELECT *, (try_cast(format('{{}}-{{}}-{{}}', Year, Month, DayofMonth) AS DATE) - DATE '1970-01-01') * 1440 AS day,
         {_MINUTES.format(c='CRSDepTime')} AS dep, {_MINUTES.format(c='CRSArrTime')} AS arr
  FROM (SELECT DISTINCT * FROM flights)),
legs AS (SELECT *, day + dep AS leaves, day + arr + CASE WHEN arr < dep - 60 THEN 1440 ELSE 0 END AS lands
         FROM f WHERE dep IS NOT NULL),
pairs AS (
  SELECT b.Origin AS airport,
         coalesce(b.leaves + b.DepDelay - a.lands - a.ArrDelay >= 30, false) AS held
  FROM legs a JOIN legs b ON b.Origin = a.Dest AND b.Dest <> a.Origin
   AND b.leaves BETWEEN a.lands + 30 AND a.lands + 240)
SELECT airport, count(*) AS connections, count(*) FILTER (WHERE NOT held) AS broken,
       count(*) FILTER (WHERE NOT held) / count(*) AS broken_rate
FROM pairs GROUP BY airport
"""


def earliest_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    return itineraries.earliest_arrivals(load(spark, tables, "legs"))


EARLIEST_ARRIVALS_SQL = """
WITH RECURSIVE l AS (
  SELECT DISTINCT flight_date, origin, dest, sched_dep_ms AS dep, sched_arr_ms AS arr FROM legs
  WHERE sched_arr_ms > sched_dep_ms),
r AS (
  SELECT flight_date, origin, dest, arr, 1 AS legs FROM l
  UNION
  SELECT r.flight_date, r.origin, l.dest, l.arr, r.legs + 1 FROM r JOIN l
    ON l.flight_date = r.flight_date AND l.origin = r.dest AND l.dep >= r.arr + 1800000)
SELECT flight_date, origin, dest, min(arr) AS arrival_ms, arg_min(legs, (arr, legs)) AS legs
FROM r WHERE origin <> dest GROUP BY 1, 2, 3
"""


def delay_period_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Each calendar month, quarter and year, answered from summaries that are stored first."""
    summaries = written(delay_reports.daily_summaries(_flights(spark, tables)), "daily-delay-summaries")
    return delay_reports.period_reports(summaries)
