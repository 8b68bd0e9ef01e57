"""Ingest and merge jobs against SQL statements of their results."""

from __future__ import annotations

import pytest

from meridian.plans import flights as flight_plans
from meridian.plans import ingest as plans

from .conftest import assert_same_rows, duck, tables_dir

CASES = [
    (plans.flights_register, plans.REGISTERED_FLIGHTS_SQL),
    (plans.flights_ingest, plans.FLIGHTS_INGEST_SQL),
    (plans.flight_dimensions_ingest, plans.DIMENSIONS_SQL),
    (plans.places_ingest, plans.PLACES_INGEST_SQL),
    (plans.players_ingest, plans.PLAYERS_INGEST_SQL),
    (plans.social_graph_build, plans.SOCIAL_GRAPH_BUILD_SQL),
    (plans.flight_record_validation, flight_plans.FLIGHT_RULES_SQL),
    (plans.place_updates_merge, plans.PLACE_MERGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)
