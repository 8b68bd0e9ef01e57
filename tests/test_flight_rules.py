"""Flight operators on small made-up rows: NULL handling, ties and empty input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meridian.operators import flights as ops

from .rows import flights


def test_taxi_divisor_counts_null_rows(spark):
    df = flights(spark, [
        {"Origin": "X", "Dest": "Y", "TaxiIn": 10, "TaxiOut": 4},
        {"Origin": "X", "Dest": "Y", "TaxiIn": None, "TaxiOut": None},
        {"Origin": "Z", "Dest": "W", "TaxiIn": None, "TaxiOut": None},
    ])
    got = {r["airport"]: r["taxi"] for r in ops.taxi_time_by_airport(df).collect()}
    assert got["X"] == pytest.approx(5.0)
    assert got["Y"] == pytest.approx(2.0)
    assert got["Z"] is None
    plain = {r["airport"]: r["taxi"] for r in ops.taxi_time_by_airport(df, skip_nulls=True).collect()}
    assert plain["X"] == pytest.approx(10.0)


def test_tail_counts_order_and_null_group(spark):
    df = flights(spark, [{"TailNum": t} for t in ["B", None, "A", "", "B", None, "0"]])
    got = [tuple(r) for r in ops.count_by_tail(df).collect()]
    assert got == [(None, 2), ("B", 2), ("", 1), ("0", 1), ("A", 1)]


def test_cancelled_for_reason_ignores_flag_and_blank(spark):
    df = flights(spark, [
        {"CancellationCode": "D", "Cancelled": 0, "FlightNum": 1, "Dest": "Q"},
        {"CancellationCode": "D", "Cancelled": 0, "FlightNum": 1, "Dest": "Q"},
        {"CancellationCode": "d", "FlightNum": 2}, {"CancellationCode": "", "FlightNum": 3},
        {"CancellationCode": None, "FlightNum": 4},
    ])
    assert [tuple(r) for r in ops.cancelled_for_reason(df).collect()] == [(1, "Q"), (1, "Q")]


def test_longest_weather_delay_empty_gives_null_row(spark):
    df = flights(spark, [{"Month": 4, "WeatherDelay": 50}])
    assert [tuple(r) for r in ops.longest_weather_delay(df).collect()] == [(None,)]


def test_carriers_without_flights_keeps_repeats_and_null(spark):
    carriers = spark.createDataFrame(
        [("AA", "Flown"), ("ZZ", "One"), ("ZZ", "Two"), (None, "Nameless"), ("aa", None)],
        "Code string, Description string")
    df = flights(spark, [{"UniqueCarrier": "AA"}])
    got = sorted(r["Description"] or "" for r in ops.carriers_without_flights(carriers, df).collect())
    assert got == ["", "Nameless", "One", "Two"]


def test_cancellation_rate_drops_zero_and_unlisted(spark):
    airports = spark.createDataFrame(
        [("AAA", "Alpha", None), ("CCC", "Gamma", "Town")], "iata string, airport string, city string")
    df = flights(spark, [{"Origin": "AAA", "Cancelled": 1}, {"Origin": "AAA"},
                         {"Origin": "CCC"}, {"Origin": "DDD", "Cancelled": 1}])
    got = [tuple(r) for r in ops.cancellation_rate(df, airports).collect()]
    assert got == [("Alpha", None, 0.5)]
    with_zero = ops.cancellation_rate(df, airports, include_zero=True).collect()
    assert len(with_zero) == 2


def test_least_squares_line_and_degenerate_cases(spark):
    pts = [{"DepDelay": x, "WeatherDelay": 3 + 2 * x} for x in (0, 1, 2, 5)]
    pts += [{"DepDelay": 1, "WeatherDelay": 5}, {"DepDelay": -3, "WeatherDelay": 100},
            {"DepDelay": 7, "WeatherDelay": None}]
    row = ops.delay_least_squares(flights(spark, pts)).first()
    assert row["intercept"] == pytest.approx(3.0) and row["slope"] == pytest.approx(2.0)
    one = ops.delay_least_squares(flights(spark, [{"DepDelay": 4, "WeatherDelay": 1}])).first()
    assert (one["intercept"], one["slope"]) == (0.0, 0.0)


def test_moving_average_frames_differ_on_missing_days(spark):
    rows = [{"DayofMonth": d, "DepDelay": d * 10} for d in (1, 2, 3, 20, 21)]
    rows.append({"DayofMonth": 2, "DepDelay": None})
    df = flights(spark, rows)
    days = {r["date"]: r["moving_average"] for r in ops.delay_moving_average(df).collect()}
    by_rows = {r["date"]: r["moving_average"] for r in ops.delay_moving_average(df, frame="rows").collect()}
    assert days["2008-01-01"] == pytest.approx(20.0)
    assert days["2008-01-20"] == pytest.approx(205.0)
    assert by_rows["2008-01-01"] == pytest.approx((10 + 20 + 30 + 200 + 210) / 5)
    assert list(days) == sorted(days)


def test_moving_average_null_when_no_delays(spark):
    df = flights(spark, [{"DepDelay": None}])
    assert ops.delay_moving_average(df).first()["moving_average"] is None


def test_rotation_breaks_and_repeats(spark):
    leg = {"TailNum": "N1", "Cancelled": 0}
    df = flights(spark, [
        {**leg, "DepTime": 800, "Origin": "A", "Dest": "B", "AirTime": 60},
        {**leg, "DepTime": 800, "Origin": "A", "Dest": "B", "AirTime": 60},
        {**leg, "DepTime": 1000, "Origin": "B", "Dest": "C", "AirTime": 30},
        {**leg, "DepTime": 1300, "Origin": "D", "Dest": "E", "AirTime": None},
        {**leg, "DepTime": None, "Origin": "E", "Dest": "F"},
        {**leg, "DepTime": 900, "Origin": "X", "Dest": "Y", "Cancelled": 1},
        {"TailNum": "0", "DepTime": 900, "Origin": "X", "Dest": "Y"},
    ])
    got = [tuple(r) for r in ops.aircraft_daily_rotation(df).collect()]
    assert len(got) == 1
    tail, _, legs, air, breaks, first, last = got[0]
    assert (tail, legs, air, breaks, first, last) == ("N1", 4, 90, 1, "A", "F")


def test_delay_chain_attribution(spark):
    leg = {"TailNum": "N2"}
    df = flights(spark, [
        {**leg, "CRSDepTime": 700, "DepTime": 730, "FlightNum": 1, "ArrDelay": 40, "LateAircraftDelay": 7},
        {**leg, "CRSDepTime": 900, "DepTime": 930, "FlightNum": 2, "ArrDelay": 30, "LateAircraftDelay": 25},
        {**leg, "CRSDepTime": 1100, "DepTime": 1120, "FlightNum": 3, "ArrDelay": -2, "LateAircraftDelay": 10},
        {**leg, "CRSDepTime": 1500, "DepTime": 1500, "FlightNum": 4, "ArrDelay": 20, "LateAircraftDelay": 5},
    ])
    # Leg 1 has no leg before it, and leg 3 before leg 4 arrived early: 7 + 5 minutes stay open.
    got = {r["attributed"]: r for r in ops.delay_propagation_chains(df).collect()}
    assert (got[True]["root_flight"], got[True]["downstream_legs"], got[True]["minutes"]) == (1, 2, 35)
    assert (got[False]["root_flight"], got[False]["downstream_legs"], got[False]["minutes"]) == (None, 2, 12)


def test_validation_flags_every_rule(spark):
    airports = spark.createDataFrame([("AAA",), ("BBB",)], "iata string")
    carriers = spark.createDataFrame([("AA",), (None,)], "Code string")
    df = flights(spark, [
        {"TailNum": "N1", "Distance": 10, "DepTime": 2460},
        {"TailNum": "N1", "Distance": 10, "DepTime": 2460},
        {"TailNum": "", "Origin": "QQQ", "Dest": "RRR", "UniqueCarrier": "ZZ", "Cancelled": 1},
    ])
    flagged = ops.flag_flight_rules(df, airports, carriers)
    counts = {r["rule"]: r["rows"] for r in ops.rule_counts(flagged).collect()}
    assert counts == {"duplicate_row": 1, "unknown_origin": 1, "unknown_dest": 1,
                      "unknown_carrier": 1, "missing_tail": 1, "cancelled_without_code": 1,
                      "bad_clock": 2, "missing_distance": 1}


def test_cube_grand_total(spark):
    df = flights(spark, [{"ArrDelay": 10}, {"ArrDelay": None, "Origin": "Q", "Cancelled": 1}])
    cube = ops.delay_rollup_cube(df)
    total = cube.filter(F.col("carrier").isNull() & F.col("origin").isNull() & F.col("year").isNull()).first()
    assert (total["flights"], total["cancelled"], total["avg_arr_delay"]) == (2, 1, 10.0)
    assert cube.count() == 1 + 1 + 2 + 1 + 2 + 1 + 2 + 2


def test_heavily_repeated_record_is_spread_and_counted(spark, monkeypatch):
    monkeypatch.setattr(ops, "COPY_BLOCK", 7)
    airports = spark.createDataFrame([("AAA",), ("BBB",)], "iata string")
    carriers = spark.createDataFrame([("AA",)], "Code string")
    df = flights(spark, [{"TailNum": "N1", "Distance": 10}] * 50 + [{"TailNum": "N2", "Distance": 5}])
    flagged = ops.flag_flight_rules(df, airports, carriers)
    assert flagged.count() == 49
    assert flagged.filter(F.array_contains("rules", "duplicate_row")).count() == 49
    counts = {r["rule"]: r["rows"] for r in ops.rule_counts_from_distinct(
        ops.distinct_with_rules(df, airports, carriers)).collect()}
    assert counts["duplicate_row"] == 49 and sum(counts.values()) == 49
