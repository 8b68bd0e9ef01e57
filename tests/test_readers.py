"""Text layouts: writing a table in its original layout and reading it back is exact."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from meridian.sources import ingest
from meridian.sources.readers import load, read_table, write_text

from .conftest import normalise, tables_dir


def _round_trip(spark, name):
    df = load(spark, tables_dir("odd"), name)
    path = tempfile.mkdtemp(prefix=f"meridian-{name}-") + "/text"
    write_text(df, path, name)
    back = read_table(spark, path, name, "text")
    return df, back


def _same(a, b):
    assert normalise([tuple(r) for r in a.collect()]) == normalise([tuple(r) for r in b.collect()])


def test_flights_csv_with_na(spark):
    df, back = _round_trip(spark, "flights")
    _same(df, back)


def test_places_tab_separated_without_quotes(spark):
    # The layout has no NULL token: NULL text is written as the empty field.
    df, back = _round_trip(spark, "places")
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    as_written = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in text else F.col(c)
                             for c in df.columns])
    _same(as_written, back)


def test_players_comma_separated_without_quotes(spark):
    df, back = _round_trip(spark, "players")
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    as_written = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in text else F.col(c)
                             for c in df.columns])
    _same(as_written, back)


def test_quoted_lookup_files(spark):
    for name in ("carriers", "airports", "country_codes"):
        df, back = _round_trip(spark, name)
        # Unquoted empty fields read back as NULL in the quoted CSV layouts.
        _same(df.na.fill(""), back.na.fill(""))


def test_social_dump_lines(spark):
    df, back = _round_trip(spark, "social_dump")
    _same(df, back)


def test_flight_ingest_quarantines_invalid_dates(spark):
    # Made-up CSV lines: one valid row, one with 30 February, one with month 13.
    header = ("Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,"
              "UniqueCarrier,FlightNum,TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,"
              "ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,TaxiOut,Cancelled,"
              "CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,"
              "LateAircraftDelay")
    body = ["2008,5,10,6,800,800,900,900,DL,1,N1,60,60,50,NA,0,ATL,PIT,500,5,10,0,,0,NA,NA,NA,NA,NA",
            "2008,2,30,6,800,800,900,900,DL,2,N2,60,60,50,1,0,ATL,PIT,500,5,10,0,,0,NA,NA,NA,NA,NA",
            "2008,13,1,6,800,800,900,900,DL,3,,60,60,50,1,0,ATL,PIT,500,5,10,0,,0,NA,NA,NA,NA,NA"]
    src = tempfile.mkdtemp(prefix="meridian-csv-")
    with open(f"{src}/flights.csv", "w") as fh:
        fh.write("\n".join([header] + body) + "\n")
    out = tempfile.mkdtemp(prefix="meridian-ingest-")
    table = ingest.ingest_flights(spark, src, f"{out}/t", "text")
    rows = table.collect()
    assert [r["FlightNum"] for r in rows] == [1]
    assert rows[0]["ArrDelay"] is None and rows[0]["CancellationCode"] == ""
    assert str(rows[0]["flight_date"]) == "2008-05-10"
    q = ingest.read_flight_quarantine(spark, f"{out}/t").collect()
    assert sorted(r["FlightNum"] for r in q) == [2, 3]
    assert {r["reason"] for r in q} == {"invalid_date"}
    assert spark.sql("SELECT count(*) FROM airtraffic").first()[0] == 1


def test_places_ingest_quarantines_repeated_ids(spark):
    # Made-up gazetteer lines; the second repeats id 7, the third has no id.
    lines = ["7\tA \"quoted\" Inn\tA Inn\t\t1.5\t2.5\tS\tHTL\tUS\t\t06\t\t\t\t0\t\t12\tUTC\t2015-01-01",
             "7\tOther\tOther\t\t1.5\t2.5\tS\tHTL\tUS\t\t\t\t\t\t0\t\t12\tUTC\t2015-01-01",
             "\tNo id\tNo id\t\t1.5\t2.5\tS\tHTL\tUS\t\t\t\t\t\t0\t\t12\tUTC\t2015-01-01"]
    src = tempfile.mkdtemp(prefix="meridian-tsv-")
    with open(f"{src}/places.txt", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    out = tempfile.mkdtemp(prefix="meridian-ingest-")
    rows = ingest.ingest_places(spark, src, f"{out}/places", "text").collect()
    assert len(rows) == 1
    assert rows[0]["name"] == 'A "quoted" Inn' and rows[0]["admin1"] == "06"
    reasons = sorted(r["reason"] for r in spark.read.parquet(ingest.place_quarantine_path(f"{out}/places")).collect())
    assert reasons == ["null_id", "repeated_id"]
