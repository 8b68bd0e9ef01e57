"""Flight jobs against SQL statements of their results, on the shared tables and the odd copy."""

from __future__ import annotations

import pytest

from meridian.plans import flights as plans

from .conftest import assert_same_rows, duck, tables_dir

CASES = [
    (plans.flight_count_by_tail, plans.TAIL_COUNTS_SQL),
    (plans.cancelled_for_reason, plans.SECURITY_CANCELLATIONS_SQL),
    (plans.longest_weather_delay, plans.FIRST_QUARTER_MAX_WEATHER_DELAY_SQL),
    (plans.carriers_without_flights, plans.UNFLOWN_CARRIERS_SQL),
    (plans.route_carrier_counts, plans.LAS_JFK_CARRIER_COUNTS_SQL),
    (plans.taxi_time_by_airport, plans.TAXI_TIME_SQL),
    (plans.distance_median, plans.DISTANCE_MEDIAN_SQL),
    (plans.carrier_delay_p95, plans.CARRIER_DELAY_P95_SQL),
    (plans.cancellation_rate_by_airport, plans.CANCELLATION_RATE_SQL),
    (plans.delay_least_squares, plans.WEATHER_DELAY_LINE_SQL),
    (plans.delay_least_squares_by_carrier, plans.WEATHER_DELAY_LINE_BY_CARRIER_SQL),
    (plans.delay_moving_average, plans.DELAY_MOVING_AVERAGE_DAYS_SQL),
    (plans.delay_moving_average_rows, plans.DELAY_MOVING_AVERAGE_ROWS_SQL),
    (plans.delay_moving_average_by_airport, plans.DELAY_MOVING_AVERAGE_BY_AIRPORT_SQL),
    (plans.carrier_monthly_performance, plans.CARRIER_MONTHLY_SQL),
    (plans.airport_daily_summary, plans.AIRPORT_DAILY_SQL),
    (plans.route_summary, plans.ROUTE_SUMMARY_SQL),
    (plans.delay_cause_breakdown, plans.DELAY_CAUSES_SQL),
    (plans.carrier_arrival_delay_percentiles, plans.CARRIER_ARRIVAL_PERCENTILES_SQL),
    (plans.top_routes_per_carrier, plans.TOP_ROUTES_SQL),
    (plans.delay_rollup_cube, plans.DELAY_CUBE_SQL),
    (plans.route_distance_check, plans.ROUTE_DISTANCE_SQL),
    (plans.aircraft_daily_rotation, plans.AIRCRAFT_ROTATION_SQL),
    (plans.flight_rule_counts, plans.FLIGHT_RULES_SQL),
    (plans.carrier_route_delay_percentiles, plans.CARRIER_ROUTE_PERCENTILES_SQL),
    (plans.airport_hourly_congestion, plans.AIRPORT_HOURLY_SQL),
    (plans.missed_connections, plans.MISSED_CONNECTIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)
