"""Declared schemas of the raw inputs.

Every reader passes one of these to Spark, so no job pays for schema inference and
every column has the same type whatever file format it is read from.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
    "date": DateType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
}


def struct(ddl: str) -> StructType:
    """Build a nullable StructType from ``"name type, name type, ..."``."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(StructField(name, _TYPES[typ.lower()], True))
    return StructType(fields)


# The 29 columns of the on-time performance layout, in file order.
FLIGHTS = struct(
    "Year int, Month int, DayofMonth int, DayOfWeek int, DepTime int, CRSDepTime int, "
    "ArrTime int, CRSArrTime int, UniqueCarrier string, FlightNum int, TailNum string, "
    "ActualElapsedTime int, CRSElapsedTime int, AirTime int, ArrDelay int, DepDelay int, "
    "Origin string, Dest string, Distance int, TaxiIn int, TaxiOut int, Cancelled int, "
    "CancellationCode string, Diverted int, CarrierDelay int, WeatherDelay int, "
    "NASDelay int, SecurityDelay int, LateAircraftDelay int"
)
FLIGHT_COLUMNS = [f.name for f in FLIGHTS.fields]

CARRIERS = struct("Code string, Description string")

AIRPORTS = struct(
    "iata string, airport string, city string, state string, country string, "
    "lat double, long double"
)

COUNTRY_CODES = struct("Name string, Code string")

# The 19 tab-separated fields of the gazetteer, in file order.
PLACES = struct(
    "id bigint, name string, ascii_name string, alternate_names string, lat double, "
    "lon double, feature_class string, feature_code string, country_code string, "
    "cc2 string, admin1 string, admin2 string, admin3 string, admin4 string, "
    "population bigint, elevation int, dem int, timezone string, modified date"
)
PLACE_COLUMNS = [f.name for f in PLACES.fields]

PLACE_UPDATES = struct(
    "id bigint, change string, modified date, name string, lat double, lon double, "
    "feature_class string, feature_code string, country_code string, population bigint, "
    "dem int, comment string"
)

SOCIAL_DUMP = struct("line string")

# The 16 comma-separated fields of the player export, in file order.
PLAYERS = struct(
    "id string, name string, email string, gender string, age int, address string, "
    "country string, signup_ms bigint, friend_count int, lifetime int, game1 int, "
    "game2 int, game3 int, game4 int, amount double, paid_customer string"
)

# Flight legs with an id, and the departure and arrival messages received for them.
LEGS = struct(
    "leg_id bigint, flight_date date, carrier string, flight_num int, tail string, "
    "origin string, dest string, sched_dep_ms bigint, sched_arr_ms bigint, dep_delay int, "
    "arr_delay int, late_aircraft_delay int, cancelled int"
)

LEG_MESSAGES = struct(
    "message_id bigint, file_no int, leg_id bigint, kind string, airport string, "
    "sched_ms bigint, actual_ms bigint"
)

TABLES: dict[str, StructType] = {
    "flights": FLIGHTS,
    "carriers": CARRIERS,
    "airports": AIRPORTS,
    "country_codes": COUNTRY_CODES,
    "places": PLACES,
    "place_updates": PLACE_UPDATES,
    "social_dump": SOCIAL_DUMP,
    "players": PLAYERS,
    "legs": LEGS,
    "leg_messages": LEG_MESSAGES,
}
