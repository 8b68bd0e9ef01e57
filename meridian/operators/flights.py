"""Flight analytics over the 29-column on-time performance table.

Every function takes the flights DataFrame (and small dimension tables where named) and
returns a lazy DataFrame.  Aggregations run map-side first, so a carrier or airport that
holds a large share of the rows costs one partial aggregate per input partition, not one
overloaded task.  Exact percentiles use Spark's ``percentile``, which keeps one counter per
distinct value of a group; flight minutes and miles are integers with few distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import date_text, flight_date
from ..functions.geo import EARTH_RADIUS_MILES, haversine
from ..functions.text import known_tail
from ..sources.schemas import FLIGHT_COLUMNS
from .common import ratio

# ---------------------------------------------------------------------------
# Counting and filtering


def count_by_tail(flights: DataFrame) -> DataFrame:
    """Rows per TailNum (NULL is its own group), busiest first, ties by TailNum."""
    return (
        flights.groupBy("TailNum")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("TailNum").asc_nulls_first())
    )


def cancelled_for_reason(flights: DataFrame, code: str = "D") -> DataFrame:
    """FlightNum and Dest of every row whose CancellationCode equals ``code`` exactly.

    The Cancelled flag is not consulted; repeated rows stay repeated.
    """
    return flights.filter(F.col("CancellationCode") == F.lit(code)).select("FlightNum", "Dest")


def longest_weather_delay(flights: DataFrame, last_month: int = 3) -> DataFrame:
    """Largest WeatherDelay among rows with Month <= ``last_month``; one row, NULL if none."""
    return flights.filter(F.col("Month") <= F.lit(last_month)).agg(
        F.max("WeatherDelay").alias("max_weather_delay")
    )


def carriers_without_flights(carriers: DataFrame, flights: DataFrame) -> DataFrame:
    """Description of each carriers row whose Code matches no UniqueCarrier.

    The flown codes are reduced to a distinct set first (a few dozen rows at any scale),
    then anti-joined, so the carrier list keeps its repeats and NULL codes.
    """
    flown = flights.select(F.col("UniqueCarrier").alias("_code")).distinct()
    return carriers.join(flown, carriers["Code"] == flown["_code"], "left_anti").select(
        "Description"
    )


def route_carrier_counts(
    flights: DataFrame, carriers: DataFrame, origin: str = "LAS", dest: str = "JFK"
) -> DataFrame:
    """Flights from ``origin`` to ``dest`` per carrier, named from the carrier list.

    Aggregates before the join; a code listed twice in the carrier list yields two rows.
    """
    counts = (
        flights.filter((F.col("Origin") == F.lit(origin)) & (F.col("Dest") == F.lit(dest)))
        .groupBy("UniqueCarrier")
        .agg(F.count(F.lit(1)).alias("Num"))
    )
    names = (carriers.select("Code", "Description"))
    return (
        counts.join(names, counts["UniqueCarrier"] == names["Code"], "inner")
        .select("Description", "Num")
        .orderBy(F.col("Num").desc(), F.col("Description").asc())
    )


def taxi_time_by_airport(flights: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Per airport: (sum TaxiIn as origin + sum TaxiOut as destination) / rows counted.

    By default the divisor counts rows whose taxi time is NULL, as the original definition
    does; ``skip_nulls=True`` gives the plain mean.  One scan: each row contributes an
    (origin, TaxiIn) and a (dest, TaxiOut) pair through ``inline``.
    """
    pairs = flights.select(
        F.inline(
            F.array(
                F.struct(F.col("Origin").alias("airport"), F.col("TaxiIn").alias("t")),
                F.struct(F.col("Dest").alias("airport"), F.col("TaxiOut").alias("t")),
            )
        )
    )
    divisor = F.count("t") if skip_nulls else F.count(F.lit(1))
    return (
        pairs.groupBy("airport")
        .agg(ratio(F.sum("t"), divisor).alias("taxi"))
        .orderBy(F.col("taxi").asc_nulls_first(), F.col("airport").asc())
    )


def distance_median(flights: DataFrame) -> DataFrame:
    """Exact, linearly interpolated median of Distance."""
    return flights.agg(F.percentile("Distance", 0.5).alias("median_distance"))


def carrier_delay_percentile(flights: DataFrame, q: float = 0.95) -> DataFrame:
    """Exact, linearly interpolated ``q``-percentile of CarrierDelay (NULLs ignored)."""
    return flights.agg(F.percentile("CarrierDelay", q).alias("delay_percentile"))


def cancellation_rate(
    flights: DataFrame, airports: DataFrame, include_zero: bool = False
) -> DataFrame:
    """Share of each listed origin's rows that are cancelled, with its name and city.

    Aggregates to one row per origin before joining the airport list.  Origins with no
    cancellation drop out unless ``include_zero``.
    """
    rates = flights.groupBy("Origin").agg(
        ratio(F.count_if(F.col("Cancelled") != 0), F.count(F.lit(1))).alias("percentage")
    )
    if not include_zero:
        rates = rates.filter(F.col("percentage") > 0)
    names = (airports.select("iata", "airport", "city"))
    return (
        rates.join(names, rates["Origin"] == names["iata"], "inner")
        .select("airport", "city", "percentage")
        .orderBy(F.col("percentage").desc(), F.col("airport").desc(), F.col("city").desc())
    )


# ---------------------------------------------------------------------------
# Trend fitting and moving averages


def _line(points: DataFrame, x: str, y: str, keys: list[str]) -> DataFrame:
    """Least-squares line through (x, y) points per ``keys``; 0.0, 0.0 below two points."""
    n = F.count_if(F.col(x).isNotNull() & F.col(y).isNotNull())
    enough = n >= 2
    agg = points.groupBy(*keys) if keys else points.groupBy()
    return agg.agg(
        n.alias("points"),
        F.when(enough, F.regr_intercept(F.col(y), F.col(x))).otherwise(F.lit(0.0)).alias("intercept"),
        F.when(enough, F.regr_slope(F.col(y), F.col(x))).otherwise(F.lit(0.0)).alias("slope"),
    )


def _delay_points(flights: DataFrame, keys: list[str]) -> DataFrame:
    """Mean WeatherDelay per distinct non-negative DepDelay (per ``keys``)."""
    x = F.when(F.col("DepDelay") >= 0, F.col("DepDelay"))
    return flights.groupBy(*keys, x.alias("x")).agg(F.avg("WeatherDelay").alias("y"))


def delay_least_squares(flights: DataFrame) -> DataFrame:
    """Line ``y = intercept + slope x`` of mean WeatherDelay against DepDelay >= 0.

    Each distinct DepDelay is one point, weighted equally whatever its row count.
    """
    return _line(_delay_points(flights, []), "x", "y", []).select("intercept", "slope")


def delay_least_squares_by_carrier(flights: DataFrame) -> DataFrame:
    """The same line fitted per UniqueCarrier; every carrier with rows gets a row."""
    pts = _delay_points(flights, ["UniqueCarrier"])
    return _line(pts, "x", "y", ["UniqueCarrier"]).select(
        F.col("UniqueCarrier").alias("carrier"), "points", "intercept", "slope"
    )


def _daily_delay(flights: DataFrame, keys: list[str]) -> DataFrame:
    return flights.filter(flight_date().isNotNull()).groupBy(*keys, flight_date().alias("date")).agg(
        F.sum("DepDelay").alias("s"), F.count("DepDelay").alias("c")
    )


def delay_moving_average(flights: DataFrame, days: int = 5, frame: str = "days") -> DataFrame:
    """Flight-weighted moving average of DepDelay over ``days`` either side of each date.

    ``frame="days"`` takes calendar days (missing days contribute nothing);
    ``frame="rows"`` takes the ``days`` present dates either side.  Rows are reduced to one
    per date before the window, so the ordered window sees a few thousand rows however
    large the input.
    """
    daily = _daily_delay(flights, [])
    if frame == "days":
        w = Window.orderBy(F.unix_date("date")).rangeBetween(-days, days)
    elif frame == "rows":
        w = Window.orderBy("date").rowsBetween(-days, days)
    else:
        raise ValueError(f"unknown frame {frame!r}")
    return (
        daily.select(
            date_text("date").alias("date"),
            ratio(F.sum("s").over(w), F.sum("c").over(w)).alias("moving_average"),
        )
        .orderBy("date")
    )


def delay_moving_average_by_airport(flights: DataFrame, days: int = 5) -> DataFrame:
    """Calendar-day moving average of DepDelay per Origin; date kept as DATE."""
    daily = _daily_delay(flights, ["Origin"])
    w = Window.partitionBy("Origin").orderBy(F.unix_date("date")).rangeBetween(-days, days)
    return daily.select(
        "Origin", "date", ratio(F.sum("s").over(w), F.sum("c").over(w)).alias("moving_average")
    )


# ---------------------------------------------------------------------------
# Per-group profiles


def carrier_monthly_performance(flights: DataFrame, on_time_minutes: int = 15) -> DataFrame:
    """Per carrier and month: counts, on-time rate and mean delays."""
    arr = F.col("ArrDelay")
    return flights.groupBy(F.col("UniqueCarrier").alias("carrier"), "Year", "Month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("Diverted") == 1).alias("diverted"),
        F.count_if(arr < on_time_minutes).alias("on_time"),
        ratio(F.count_if(arr < on_time_minutes), F.count(arr)).alias("on_time_rate"),
        F.avg(arr).alias("avg_arr_delay"),
        F.avg("DepDelay").alias("avg_dep_delay"),
    )


def airport_daily_summary(flights: DataFrame) -> DataFrame:
    """Per airport and date: departures, arrivals, cancelled departures, mean DepDelay.

    One scan: each row is expanded into a departure record for its Origin and an arrival
    record for its Dest, then aggregated once.
    """
    legs = flights.select(
        flight_date().alias("date"),
        F.inline(
            F.array(
                F.struct(
                    F.col("Origin").alias("airport"),
                    F.lit(True).alias("dep"),
                    F.col("Cancelled").alias("cancelled"),
                    F.col("DepDelay").alias("delay"),
                ),
                F.struct(
                    F.col("Dest").alias("airport"),
                    F.lit(False).alias("dep"),
                    F.lit(None).cast("int").alias("cancelled"),
                    F.lit(None).cast("int").alias("delay"),
                ),
            )
        ),
    )
    return legs.groupBy("airport", "date").agg(
        F.count_if(F.col("dep")).alias("departures"),
        F.count_if(~F.col("dep")).alias("arrivals"),
        F.count_if(F.col("dep") & (F.col("cancelled") == 1)).alias("cancelled"),
        F.avg("delay").alias("avg_dep_delay"),
    )


def route_summary(flights: DataFrame) -> DataFrame:
    """Per ordered (Origin, Dest): traffic, carriers, distance range, exact median ArrDelay.

    Flights are counted per delay first, so the median works on delays with frequencies.
    """
    per_delay = flights.groupBy("Origin", "Dest", "UniqueCarrier", "ArrDelay").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("Cancelled") == 1).alias("_cancelled"),
        F.min("Distance").alias("_min"),
        F.max("Distance").alias("_max"),
    )
    return per_delay.groupBy("Origin", "Dest").agg(
        F.sum("_n").alias("flights"),
        F.size(F.collect_set("UniqueCarrier")).cast("bigint").alias("carriers"),
        F.min("_min").alias("min_distance"),
        F.max("_max").alias("max_distance"),
        F.percentile("ArrDelay", 0.5, F.col("_n")).alias("median_arr_delay"),
        ratio(F.sum("_cancelled"), F.sum("_n")).alias("cancel_rate"),
    )


DELAY_CAUSES = [
    ("CarrierDelay", "carrier_min"),
    ("WeatherDelay", "weather_min"),
    ("NASDelay", "nas_min"),
    ("SecurityDelay", "security_min"),
    ("LateAircraftDelay", "late_aircraft_min"),
]


def delay_cause_breakdown(flights: DataFrame) -> DataFrame:
    """Per carrier and year: delay minutes by cause, their total and the weather share."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(a) for c, a in DELAY_CAUSES]
    any_cause = F.lit(False)
    for c, _ in DELAY_CAUSES:
        any_cause = any_cause | F.col(c).isNotNull()
    agg = flights.groupBy(F.col("UniqueCarrier").alias("carrier"), "Year").agg(
        *sums, F.count_if(any_cause).alias("delayed_flights")
    )
    total = sum((F.col(a) for _, a in DELAY_CAUSES), F.lit(0).cast("bigint"))
    return agg.withColumn("total_min", total).select(
        "carrier", "Year", *[a for _, a in DELAY_CAUSES], "total_min",
        ratio(F.col("weather_min"), F.col("total_min")).alias("weather_share"),
        "delayed_flights",
    )


def carrier_arrival_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Exact median and 95th percentile of ArrDelay per carrier (one percentile pass)."""
    agg = flights.groupBy(F.col("UniqueCarrier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("ArrDelay").alias("delays"),
        F.percentile("ArrDelay", F.array(F.lit(0.5), F.lit(0.95))).alias("_p"),
    )
    return agg.select(
        "carrier", "flights", "delays",
        F.get(F.col("_p"), 0).alias("p50"), F.get(F.col("_p"), 1).alias("p95"),
    )


def top_routes_per_carrier(flights: DataFrame, k: int = 5) -> DataFrame:
    """Each carrier's ``k`` busiest (Origin, Dest) routes, ties by Origin then Dest.

    The ``rank <= k`` filter over ``row_number`` lets Spark keep only the top ``k`` per
    carrier in every partition before the window's shuffle.
    """
    counts = flights.groupBy(F.col("UniqueCarrier").alias("carrier"), "Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights")
    )
    w = Window.partitionBy("carrier").orderBy(F.col("flights").desc(), "Origin", "Dest")
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("carrier", "rank", "Origin", "Dest", "flights")
    )


def delay_rollup_cube(flights: DataFrame) -> DataFrame:
    """Counts and mean ArrDelay for all 8 groupings of carrier, origin and year.

    The cube copies each of its input rows eight times, so it takes sums, not flights.
    """
    sums = flights.groupBy(
        F.col("UniqueCarrier").alias("carrier"), F.col("Origin").alias("origin"), F.col("Year").alias("year")
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("Cancelled") == 1).alias("_cancelled"),
        F.sum("ArrDelay").alias("_delay"),
        F.count("ArrDelay").alias("_delays"),
    )
    return sums.cube("carrier", "origin", "year").agg(
        F.sum("_n").alias("flights"),
        F.sum("_cancelled").alias("cancelled"),
        ratio(F.sum("_delay"), F.sum("_delays")).alias("avg_arr_delay"),
    )


def route_distance_check(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Reported distance range of each route against the airports' great-circle distance.

    Routes are aggregated first; the airport list joins the few route rows.
    """
    routes = flights.groupBy("Origin", "Dest").agg(
        F.min("Distance").alias("reported_min"), F.max("Distance").alias("reported_max")
    )
    ap = (airports.select("iata", "lat", "long"))
    o, d = ap.alias("o"), ap.alias("d")
    joined = routes.join(o, routes["Origin"] == F.col("o.iata")).join(
        d, routes["Dest"] == F.col("d.iata")
    )
    gc = haversine(F.col("o.lat"), F.col("o.long"), F.col("d.lat"), F.col("d.long"),
                   EARTH_RADIUS_MILES)
    return joined.select(
        "Origin", "Dest", "reported_min", "reported_max",
        gc.alias("great_circle_miles"),
    ).withColumn("ratio", ratio(F.col("reported_max"), F.col("great_circle_miles")))


# ---------------------------------------------------------------------------
# Aircraft rotations


def _legs(flights: DataFrame) -> DataFrame:
    """Distinct flown legs of identified aircraft, with their date.

    De-duplication aggregates map-side first, so even a group of identical copies holding
    a large share of the rows leaves each map task as a single row before any shuffle.
    """
    flown = flights.filter((F.col("Cancelled") == 0) & known_tail("TailNum"))
    return flown.dropDuplicates(FLIGHT_COLUMNS).withColumn("date", flight_date())


def _leg_order() -> list[Column]:
    return [
        F.col("DepTime").asc_nulls_last(), F.col("CRSDepTime").asc_nulls_last(),
        F.col("FlightNum").asc_nulls_last(), F.col("Origin").asc_nulls_last(),
        F.col("Dest").asc_nulls_last(),
    ]


def aircraft_daily_rotation(flights: DataFrame) -> DataFrame:
    """Per aircraft and day: legs, minutes in the air, breaks in the chain of airports."""
    legs = _legs(flights)
    key = ["TailNum", "Year", "Month", "DayofMonth"]
    w = Window.partitionBy(*key).orderBy(*_leg_order())
    ordered = legs.withColumn("_prev_dest", F.lag("Dest").over(w)).withColumn(
        "_n", F.row_number().over(w)
    )
    brk = F.col("_prev_dest").isNotNull() & (F.col("_prev_dest") != F.col("Origin"))
    return ordered.groupBy("TailNum", "date", *key[1:]).agg(
        F.count(F.lit(1)).alias("legs"),
        F.coalesce(F.sum("AirTime"), F.lit(0)).cast("bigint").alias("air_minutes"),
        F.count_if(brk).alias("breaks"),
        F.min_by("Origin", "_n").alias("first_origin"),
        F.max_by("Dest", "_n").alias("last_dest"),
    ).select("TailNum", "date", "legs", "air_minutes", "breaks", "first_origin", "last_dest")


def delay_propagation_chains(flights: DataFrame) -> DataFrame:
    """Late-aircraft delay attributed to the leg that started each chain of late legs.

    Per aircraft and day, legs in scheduled order: a leg with late-aircraft minutes continues
    the chain of the aircraft's previous leg if that one arrived late; any other leg starts a
    new chain.  One row per chain with inherited minutes (``attributed`` true): the root leg,
    the number of later legs and the minutes they carried.  Late-aircraft minutes of legs
    without a late leg before them stand in one row per aircraft and day, without a root and
    with ``attributed`` false, so all rows add up to the minutes of all legs.
    """
    w = Window.partitionBy("TailNum", "Year", "Month", "DayofMonth").orderBy(
        F.col("CRSDepTime").asc_nulls_last(), *_leg_order()
    )
    late = F.coalesce("LateAircraftDelay", F.lit(0)) > 0
    follows = F.coalesce(F.lag("ArrDelay").over(w) > 0, F.lit(False))
    staged = _legs(flights).withColumns({"_n": F.row_number().over(w), "_late": late, "_inherits": late & follows})
    starts = F.when(F.col("_inherits"), 0).otherwise(1)
    staged = staged.withColumn("_chain", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    root = {"FlightNum": "root_flight", "Origin": "root_origin", "Dest": "root_dest",
            "CRSDepTime": "root_crs_dep_time", "ArrDelay": "root_arr_delay"}
    minutes = F.sum("LateAircraftDelay").cast("bigint").alias("minutes")
    inherited = [F.count_if("_inherits").alias("downstream_legs"),
                 F.sum(F.when(F.col("_inherits"), F.col("LateAircraftDelay"))).cast("bigint").alias("minutes")]
    chains = staged.groupBy("TailNum", "date", "_chain").agg(
        *[F.min_by(c, "_n").alias(name) for c, name in root.items()], *inherited
    ).filter("downstream_legs > 0").drop("_chain").withColumn("attributed", F.lit(True))
    rest = staged.filter("_late AND NOT _inherits").groupBy("TailNum", "date").agg(
        F.count(F.lit(1)).alias("downstream_legs"), minutes
    ).withColumn("attributed", F.lit(False))
    return chains.unionByName(rest, allowMissingColumns=True)


# ---------------------------------------------------------------------------
# Validation

CLOCK_COLUMNS = ["DepTime", "ArrTime", "CRSDepTime", "CRSArrTime"]

# Rule names, in report order.
VALIDATION_RULES = [
    "duplicate_row", "unknown_origin", "unknown_dest", "unknown_carrier",
    "missing_tail", "cancelled_without_code", "bad_clock", "missing_distance",
]


def _bad_clock(c: str) -> Column:
    v = F.col(c)
    return v.isNotNull() & ((v < 1) | (v > 2400) | (F.pmod(v, F.lit(100)) > 59))


# Rows of one distinct record are emitted in blocks of this many, so the copies of a
# heavily repeated record are spread over many tasks.
COPY_BLOCK = 100_000


def _row_rules(airports: DataFrame, carriers: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``_rules``: the rules (other than duplicate_row) each row breaks."""
    iata = (airports.select(F.col("iata").alias("_code")).distinct())
    codes = (
        carriers.select(F.col("Code").alias("_code")).filter(F.col("_code").isNotNull()).distinct()
    )
    o = iata.select(F.col("_code").alias("_o"))
    d = iata.select(F.col("_code").alias("_d"))
    c = codes.select(F.col("_code").alias("_c"))
    df = (
        rows.join(o, rows["Origin"] == o["_o"], "left")
        .join(d, rows["Dest"] == d["_d"], "left")
        .join(c, rows["UniqueCarrier"] == c["_c"], "left")
    )
    code = F.col("CancellationCode")
    checks = {
        "unknown_origin": F.col("_o").isNull(),
        "unknown_dest": F.col("_d").isNull(),
        "unknown_carrier": F.col("_c").isNull(),
        "missing_tail": ~known_tail("TailNum"),
        "cancelled_without_code": (F.col("Cancelled") == 1) & (code.isNull() | (code == "")),
        "bad_clock": _bad_clock(CLOCK_COLUMNS[0]) | _bad_clock(CLOCK_COLUMNS[1])
        | _bad_clock(CLOCK_COLUMNS[2]) | _bad_clock(CLOCK_COLUMNS[3]),
        "missing_distance": F.col("Distance").isNull(),
    }
    rules = F.filter(
        F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in VALIDATION_RULES[1:]]),
        lambda x: x.isNotNull(),
    )
    return df.select(*rows.columns, rules.alias("_rules"))


def distinct_with_rules(flights: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """One row per distinct flights record: ``_copies`` and the other rules it breaks.

    Grouping by all 29 columns (NULLs equal) aggregates map-side, so copies collapse before
    the shuffle however many there are.
    """
    distinct = flights.groupBy(*FLIGHT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return _row_rules(airports, carriers, distinct)


def flag_flight_rules(flights: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Every flights row breaking a rule, with ``rules``: the names of the rules it breaks.

    The first copy of a record carries its own rules; every further copy also breaks
    ``duplicate_row``.  Copies are re-created from the distinct records in blocks of
    COPY_BLOCK rows, redistributed before the final expansion, so no task produces the
    copies of a hot record alone.
    """
    rows = distinct_with_rules(flights, airports, carriers)
    bad = rows.filter((F.size("_rules") > 0) | (F.col("_copies") > 1))
    blocks = bad.withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / COPY_BLOCK).cast("bigint")))
    ).repartition(F.col("_block"), *[F.col(c) for c in ("Year", "Month", "DayofMonth", "FlightNum")])
    start = F.col("_block") * COPY_BLOCK + 1
    stop = F.least(F.col("_copies"), start + COPY_BLOCK - 1)
    copies = blocks.withColumn("_k", F.explode(F.sequence(start, stop)))
    rules = F.when(
        F.col("_k") > 1, F.concat(F.array(F.lit("duplicate_row")), F.col("_rules"))
    ).otherwise(F.col("_rules"))
    return copies.select(*FLIGHT_COLUMNS, rules.alias("rules")).filter(F.size("rules") > 0)


def rule_counts_from_distinct(rows: DataFrame) -> DataFrame:
    """Rows breaking each rule, computed from ``distinct_with_rules`` without expansion."""
    dup = rows.agg(F.sum(F.col("_copies") - 1).alias("rows")).select(
        F.lit("duplicate_row").alias("rule"), "rows"
    )
    other = rows.select(F.explode("_rules").alias("rule"), "_copies").groupBy("rule").agg(
        F.sum("_copies").alias("rows")
    )
    return _all_rules(rows.sparkSession, dup.unionByName(other))


def _all_rules(spark, counts: DataFrame) -> DataFrame:
    names = spark.createDataFrame([(i, r) for i, r in enumerate(VALIDATION_RULES)], "ord int, rule string")
    return (
        F.broadcast(names).join(counts, "rule", "left")
        .select("rule", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "ord")
        .orderBy("ord")
        .drop("ord")
    )


def rule_counts(flagged: DataFrame) -> DataFrame:
    """Rows breaking each rule, from flagged rows; all eight rules listed (0 where none)."""
    counts = (
        flagged.select(F.explode("rules").alias("rule"))
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return _all_rules(flagged.sparkSession, counts)


# ---------------------------------------------------------------------------
# Approximate aggregates with stated error bounds


def approx_distinct_tails_by_carrier(flights: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL TailNum per carrier.

    With relative standard deviation 2% the estimate stays within 10% of the exact count
    with overwhelming probability; it does not depend on row order or repeats.
    """
    return flights.groupBy(F.col("UniqueCarrier").alias("carrier")).agg(
        F.approx_count_distinct("TailNum", rsd).alias("tails")
    )


def approx_arr_delay_quantiles_by_origin(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of ArrDelay per Origin, rank error <= n/accuracy."""
    agg = (
        flights.filter(F.col("ArrDelay").isNotNull())
        .groupBy("Origin")
        .agg(
            F.percentile_approx(
                "ArrDelay", [0.5, 0.9, 0.99], accuracy
            ).alias("_q")
        )
    )
    return agg.select(
        "Origin", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"),
        F.get("_q", 2).alias("p99"),
    )


def approx_distance_median(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median Distance from a quantile sketch, rank error at most n/accuracy."""
    return flights.agg(F.percentile_approx("Distance", 0.5, accuracy).alias("median_distance"))


# ---------------------------------------------------------------------------
# Route and hour profiles


def carrier_route_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Exact median and 95th percentile of ArrDelay per carrier and ordered route.

    Flights are counted per delay first; the percentiles take the counts as frequencies.
    """
    per_delay = flights.groupBy(F.col("UniqueCarrier").alias("carrier"), "Origin", "Dest", "ArrDelay").agg(
        F.count(F.lit(1)).alias("_n")
    )
    agg = per_delay.groupBy("carrier", "Origin", "Dest").agg(
        F.sum("_n").alias("flights"),
        F.coalesce(F.sum(F.when(F.col("ArrDelay").isNotNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("delays"),
        F.percentile("ArrDelay", F.array(F.lit(0.5), F.lit(0.95)), F.col("_n")).alias("_p"),
    )
    return agg.select(
        "carrier", "Origin", "Dest", "flights", "delays",
        F.get(F.col("_p"), 0).alias("p50"), F.get(F.col("_p"), 1).alias("p95"),
    )


def _clock_hour(c: str) -> Column:
    """Hour of an ``hhmm`` clock time, 0..23 (2400 is hour 0); NULL when not a valid clock."""
    v = F.col(c)
    ok = v.between(1, 2400) & (F.pmod(v, F.lit(100)) <= 59)
    return F.when(ok, F.pmod(F.floor(v / 100), F.lit(24)).cast("int"))


def airport_hourly_congestion(flights: DataFrame) -> DataFrame:
    """Per airport and scheduled hour: departures, arrivals and mean taxi-out / taxi-in.

    A departure counts at its Origin in the hour of CRSDepTime, an arrival at its Dest in
    the hour of CRSArrTime; rows whose scheduled clock is missing or invalid are left out
    of that side.  One scan expands each row into its two sides, then one aggregation.
    """
    sides = flights.select(
        F.inline(
            F.array(
                F.struct(F.col("Origin").alias("airport"), _clock_hour("CRSDepTime").alias("hour"),
                         F.lit(True).alias("dep"), F.col("TaxiOut").alias("taxi")),
                F.struct(F.col("Dest").alias("airport"), _clock_hour("CRSArrTime").alias("hour"),
                         F.lit(False).alias("dep"), F.col("TaxiIn").alias("taxi")),
            )
        )
    ).filter(F.col("hour").isNotNull())
    return sides.groupBy("airport", "hour").agg(
        F.count_if(F.col("dep")).alias("departures"),
        F.count_if(~F.col("dep")).alias("arrivals"),
        F.avg(F.when(F.col("dep"), F.col("taxi"))).alias("avg_taxi_out"),
        F.avg(F.when(~F.col("dep"), F.col("taxi"))).alias("avg_taxi_in"),
    )
