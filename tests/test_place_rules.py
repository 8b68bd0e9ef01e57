"""Place operators on small made-up rows: words, codes and the radius searches."""

from __future__ import annotations

import datetime

from meridian.operators import places as ops

from .rows import places

D = datetime.date(2015, 1, 1)


def test_words_split_on_single_spaces_only(spark):
    df = places(spark, [{"id": 1, "name": "  Hotel  Inn\tSuites. ", "lat": 0.0, "lon": 0.0, "modified": D},
                        {"id": 2, "name": "hotel Inn", "lat": 0.0, "lon": 0.0, "modified": D}])
    got = [tuple(r) for r in ops.common_words(df).collect()]
    assert got == [("Hotel", 1), ("Inn", 1), ("Inn\tSuites.", 1), ("hotel", 1)]


def test_most_common_country_lookup(spark):
    codes = spark.createDataFrame([("Namibia", "NA"), ("Korea, Republic of", "KR")], "Name string, Code string")
    rows = [{"id": i, "name": "x", "lat": 0.0, "lon": 0.0, "modified": D, "country_code": c}
            for i, c in enumerate(["NA", "KR", "KR", "NA", None, None, None])]
    got = ops.most_common_country(places(spark, rows), codes).collect()
    assert [tuple(r) for r in got] == [("Korea, Republic of",)]
    rows = [{"id": 1, "name": "x", "lat": 0.0, "lon": 0.0, "modified": D, "country_code": ""}]
    assert ops.most_common_country(places(spark, rows), codes).first()["country"] == ""


def test_hotels_in_area_dedupes_and_uses_radius(spark):
    rows = [
        {"id": 1, "name": "Grand Hotel", "lat": 37.80626, "lon": -122.41628},
        {"id": 2, "name": "Grand Hotel", "lat": 37.80626, "lon": -122.41628},
        {"id": 3, "name": "HOTELS Row", "lat": 37.85, "lon": -122.41628},
        {"id": 4, "name": "Far Hotel", "lat": 37.99, "lon": -122.41628},
        {"id": 5, "name": "Motel", "lat": 37.80626, "lon": -122.41628},
    ]
    df = places(spark, [{**r, "modified": D} for r in rows])
    assert ops.hotels_in_area(df).first()["hotels"] == 2


def test_hotels_near_airports_across_date_line_and_pole(spark):
    airports = spark.createDataFrame(
        [("DLA", 10.0, 179.99), ("POL", 89.95, 0.0), ("NON", -40.0, 20.0)],
        "iata string, lat double, long double")
    rows = [
        {"id": 1, "name": "Edge hotel", "lat": 10.0, "lon": -179.99},
        {"id": 2, "name": "Polar Hotel", "lat": 89.96, "lon": 150.0},
        {"id": 3, "name": "hotel far", "lat": 10.0, "lon": 179.0},
    ]
    df = places(spark, [{**r, "modified": D} for r in rows])
    got = {r["iata"]: r["hotels"] for r in ops.hotels_near_airports(airports, df).collect()}
    assert got == {"DLA": 1, "POL": 1, "NON": 0}


def test_duplicate_listings_list_ids(spark):
    rows = [{"id": i, "name": n, "lat": 1.0, "lon": 2.0, "modified": D}
            for i, n in [(5, "A"), (3, "A"), (4, "a"), (9, "A")]]
    got = [tuple(r) for r in ops.duplicate_listings(places(spark, rows)).collect()]
    assert got == [("A", 1.0, 2.0, 3, [3, 5, 9])]


def test_elevation_average_null_when_no_match(spark):
    rows = [{"id": 1, "name": "US", "lat": 0.0, "lon": 0.0, "modified": D, "country_code": "CA", "dem": 5}]
    assert ops.elevation_average(places(spark, rows)).first()["avg_elevation"] is None
