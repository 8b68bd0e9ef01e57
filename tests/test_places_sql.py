"""Place jobs against SQL statements of their results."""

from __future__ import annotations

import pytest

from meridian.plans import places as plans

from .conftest import assert_same_rows, duck, tables_dir

CASES = [
    (plans.project_places, plans.PROJECT_PLACES_SQL),
    (plans.country_elevations, plans.US_ELEVATIONS_SQL),
    (plans.elevation_average, plans.US_ELEVATION_AVERAGE_SQL),
    (plans.common_place_words, plans.PLACE_WORD_COUNTS_SQL),
    (plans.place_words_by_country, plans.TOP_WORDS_BY_COUNTRY_SQL),
    (plans.most_common_country, plans.MOST_COMMON_COUNTRY_SQL),
    (plans.country_place_summary, plans.COUNTRY_SUMMARY_SQL),
    (plans.duplicate_place_listings, plans.DUPLICATE_LISTINGS_SQL),
    (plans.hotels_in_area, plans.HOTELS_IN_AREA_SQL),
    (plans.hotels_near_airports, plans.HOTELS_NEAR_AIRPORTS_SQL),
    (plans.airport_catchments, plans.AIRPORT_CATCHMENTS_SQL),
    (plans.place_history, plans.PLACE_HISTORY_SQL),
    (plans.place_insert_matches, plans.INSERT_MATCHES_SQL),
    (plans.airport_city_places, plans.AIRPORT_CITIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)
