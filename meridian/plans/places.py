"""Place jobs over the gazetteer tables in a folder.

The ``*_SQL`` constants state each job's result in SQL (DuckDB dialect, views named like
the tables); the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import nearest, place_names
from ..operators import places as ops
from ..sources import place_table
from ..sources.readers import load


def _places(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "places")


def project_places(spark: SparkSession, tables: str) -> DataFrame:
    return ops.project_places(_places(spark, tables))


PROJECT_PLACES_SQL = "SELECT name, country_code, dem FROM places"


def country_elevations(spark: SparkSession, tables: str, code: str = "US") -> DataFrame:
    return ops.country_elevations(_places(spark, tables), code)


US_ELEVATIONS_SQL = "SELECT dem FROM places WHERE country_code = 'US'"


def elevation_average(spark: SparkSession, tables: str, code: str = "US") -> DataFrame:
    return ops.elevation_average(_places(spark, tables), code)


US_ELEVATION_AVERAGE_SQL = (
    "SELECT avg(dem) AS avg_elevation FROM places WHERE country_code = 'US'"
)


def common_place_words(spark: SparkSession, tables: str) -> DataFrame:
    return ops.common_words(_places(spark, tables))


_WORDS = "(SELECT country_code, unnest(string_split(name, ' ')) AS word FROM places)"

PLACE_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM {_WORDS} WHERE word <> '' GROUP BY word
"""


def place_words_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return ops.words_by_country(_places(spark, tables), 10)


TOP_WORDS_BY_COUNTRY_SQL = f"""
WITH c AS (SELECT country_code, word, count(*) AS count FROM {_WORDS}
           WHERE word <> '' AND country_code IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY country_code
                                   ORDER BY count DESC, word) AS rank FROM c)
SELECT country_code, word, count, rank::INTEGER AS rank FROM r WHERE rank <= 10
"""


def most_common_country(spark: SparkSession, tables: str) -> DataFrame:
    return ops.most_common_country(_places(spark, tables), load(spark, tables, "country_codes"))


MOST_COMMON_COUNTRY_SQL = """
WITH c AS (SELECT country_code, count(*) AS n FROM places WHERE country_code IS NOT NULL
           GROUP BY 1 ORDER BY n DESC, country_code LIMIT 1)
SELECT coalesce(cc.Name, '') AS country FROM c
LEFT JOIN country_codes cc ON cc.Code = c.country_code
"""


def country_place_summary(spark: SparkSession, tables: str) -> DataFrame:
    return ops.country_place_summary(_places(spark, tables), load(spark, tables, "country_codes"))


COUNTRY_SUMMARY_SQL = """
WITH a AS (
  SELECT country_code, count(*) AS places,
         count(*) FILTER (WHERE contains(lower(name), 'hotel')) AS hotels,
         sum(population)::BIGINT AS population,
         avg(CASE WHEN dem <> -9999 THEN dem END) AS avg_dem
  FROM places WHERE country_code IS NOT NULL GROUP BY 1)
SELECT a.country_code, coalesce(cc.Name, '') AS country, places, hotels, population, avg_dem
FROM a LEFT JOIN country_codes cc ON cc.Code = a.country_code
"""


def duplicate_place_listings(spark: SparkSession, tables: str) -> DataFrame:
    return ops.duplicate_listings(_places(spark, tables))


DUPLICATE_LISTINGS_SQL = """
SELECT name, lat, lon, count(*) AS listings, list_sort(list(id)) AS ids
FROM places GROUP BY name, lat, lon HAVING count(*) >= 2
"""


def hotels_in_area(spark: SparkSession, tables: str) -> DataFrame:
    return ops.hotels_in_area(_places(spark, tables))


def _haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"2 * 6371.0 * asin(least(sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) "
        f"+ cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lon2} - {lon1}) / 2), 2)), 1))"
    )


HOTELS_IN_AREA_SQL = f"""
SELECT count(*) AS hotels FROM (
  SELECT DISTINCT name, lat, lon FROM places
  WHERE contains(lower(name), 'hotel')
    AND {_haversine_km('37.80626', '-122.41628', 'lat', 'lon')} <= 10.0)
"""


def hotels_near_airports(spark: SparkSession, tables: str) -> DataFrame:
    return ops.hotels_near_airports(load(spark, tables, "airports"), _places(spark, tables))


HOTELS_NEAR_AIRPORTS_SQL = f"""
WITH h AS (SELECT DISTINCT name, lat, lon FROM places WHERE contains(lower(name), 'hotel')),
m AS (SELECT a.iata, count(*) AS n FROM airports a JOIN h
        ON {_haversine_km('a.lat', 'a.long', 'h.lat', 'h.lon')} <= 10.0
      GROUP BY a.iata)
SELECT a.iata, coalesce(m.n, 0)::BIGINT AS hotels FROM airports a LEFT JOIN m USING (iata)
"""


def approx_top_place_words(spark: SparkSession, tables: str) -> DataFrame:
    return ops.approx_top_words(_places(spark, tables), 100)


def airport_catchments(spark: SparkSession, tables: str) -> DataFrame:
    return nearest.airport_catchments(load(spark, tables, "airports"), _places(spark, tables))


AIRPORT_CATCHMENTS_SQL = f"""
WITH near AS (
  SELECT p.id, any_value(p.population) AS population,
         min((({_haversine_km('a.lat', 'a.long', 'p.lat', 'p.lon')}), a.iata)) AS n
  FROM (SELECT *, row_number() OVER () AS row FROM places WHERE feature_class = 'P') p, airports a
  GROUP BY p.row, p.id)
SELECT a.iata, count(n.id) AS places, coalesce(sum(n.population), 0)::BIGINT AS population, max(n.n[1]) AS farthest_km
FROM airports a LEFT JOIN near n ON n.n[2] = a.iata GROUP BY a.iata
"""


def place_history(spark: SparkSession, tables: str) -> DataFrame:
    return place_table.history(_places(spark, tables), load(spark, tables, "place_updates"))


PLACE_HISTORY_SQL = """
WITH w AS (
  SELECT *, lead(modified) OVER (PARTITION BY id ORDER BY modified) AS valid_to FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, modified
      ORDER BY (change = 'D') DESC, name DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) AS n
    FROM place_updates) WHERE n = 1)
SELECT id, NULL::DATE AS valid_from, (SELECT min(modified) FROM place_updates u WHERE u.id = p.id) AS valid_to,
       name, lat, lon, feature_class, feature_code, country_code, population, dem
FROM places p
UNION ALL
SELECT id, modified, valid_to, name, lat, lon, feature_class, feature_code, country_code, population, dem
FROM w WHERE change <> 'D'
"""


def place_insert_matches(spark: SparkSession, tables: str) -> DataFrame:
    return place_names.insert_matches(_places(spark, tables), load(spark, tables, "place_updates"))


def _plain(name: str) -> str:
    return f"trim(regexp_replace(lower({name}), '\\s+', ' ', 'g'))"


def _groups(name: str) -> str:
    return f"list_distinct(list_transform(range(1, greatest(length({name}) - 1, 2)), lambda i: substring({name}, i, 3)))"


_SIMILARITY = "len(list_intersect(a.g, b.g)) / (len(a.g) + len(b.g) - len(list_intersect(a.g, b.g)))"

INSERT_MATCHES_SQL = f"""
WITH a AS (SELECT DISTINCT id, lat, lon, {_groups(_plain('name'))} AS g FROM place_updates
           WHERE change = 'I' AND name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
b AS (SELECT id, lat, lon, {_groups(_plain('name'))} AS g FROM places WHERE name IS NOT NULL),
m AS (SELECT a.id AS new_id, b.id AS place_id, {_SIMILARITY} AS similarity,
             {_haversine_km('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS km
      FROM a JOIN b ON a.id <> b.id AND b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02)
SELECT new_id, place_id, max(similarity) AS similarity, arg_min(km, (-similarity, km)) AS distance_km
FROM m WHERE similarity >= 0.5 AND km <= 2 GROUP BY new_id, place_id
"""


def airport_city_places(spark: SparkSession, tables: str) -> DataFrame:
    return place_names.airport_cities(load(spark, tables, "airports"), _places(spark, tables))


AIRPORT_CITIES_SQL = f"""
WITH a AS (SELECT iata, lat, long, {_groups(_plain('city'))} AS g FROM airports WHERE {_plain('city')} <> ''),
b AS (SELECT id, lat, lon, {_groups(_plain('ascii_name'))} AS g FROM places WHERE feature_class = 'P' AND ascii_name IS NOT NULL),
m AS (SELECT a.iata, b.id, {_SIMILARITY} AS similarity, {_haversine_km('a.lat', 'a.long', 'b.lat', 'b.lon')} AS km FROM a, b),
n AS (SELECT *, row_number() OVER (PARTITION BY iata ORDER BY km, similarity DESC, id) AS place
      FROM m WHERE similarity >= 0.5 AND km IS NOT NULL)
SELECT a.iata, n.id AS place_id, n.similarity, n.km AS distance_km
FROM airports a LEFT JOIN n ON n.iata = a.iata AND n.place = 1
"""
