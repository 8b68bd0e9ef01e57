"""Plan-level invariants: JVM-only plans, and results independent of input partitioning."""

from __future__ import annotations

import pytest

from meridian.operators import flights as fops
from meridian.operators import graph as gops
from meridian.operators import places as pops
from meridian.plans import flights as fplans
from meridian.plans import places as pplans
from meridian.sources.readers import load

from .conftest import normalise, tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")

JVM_ONLY = [
    fplans.flight_count_by_tail, fplans.taxi_time_by_airport, fplans.cancellation_rate_by_airport,
    fplans.delay_moving_average, fplans.route_summary, fplans.aircraft_daily_rotation,
    fplans.top_routes_per_carrier, fplans.route_distance_check, fplans.flight_rule_counts,
    pplans.common_place_words, pplans.hotels_in_area, pplans.hotels_near_airports,
    pplans.place_words_by_country,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_plan_has_no_python_evaluation(spark, job):
    plan = job(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_radius_search_pushes_latitude_band_to_scan(spark):
    plan = pplans.hotels_in_area(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.find("PushedFilters"):].split("ReadSchema")[0]
    assert "GreaterThanOrEqual(lat," in pushed
    assert "ReadSchema: struct<name:string,lat:double,lon:double>" in plan


def test_hotel_join_does_not_shuffle_the_gazetteer(spark):
    df = pplans.hotels_near_airports(spark, tables_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("op", [fops.route_summary, fops.aircraft_daily_rotation,
                                fops.delay_moving_average, fops.top_routes_per_carrier],
                         ids=lambda o: o.__name__)
def test_flight_results_ignore_partitioning(spark, op):
    flights = load(spark, tables_dir("odd"), "flights")
    a = normalise([tuple(r) for r in op(flights).collect()])
    b = normalise([tuple(r) for r in op(flights.repartition(17)).collect()])
    assert a == b


def test_graph_results_ignore_line_order(spark):
    lines = load(spark, tables_dir("odd"), "social_dump")
    a = gops.triangle_counts(gops.build_edges(lines))
    b = gops.triangle_counts(gops.build_edges(lines.repartition(11)))
    assert normalise([tuple(r) for r in a.collect()]) == normalise([tuple(r) for r in b.collect()])


def test_word_counts_ignore_partitioning(spark):
    places = load(spark, tables_dir("odd"), "places")
    a = pops.words_by_country(places)
    b = pops.words_by_country(places.repartition(9))
    assert normalise([tuple(r) for r in a.collect()]) == normalise([tuple(r) for r in b.collect()])
