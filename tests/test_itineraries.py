"""Earliest arrivals against all itineraries of small made-up days."""

from __future__ import annotations

import datetime
import random

from meridian.operators.itineraries import earliest_arrivals
from meridian.plans import flights as plans
from meridian.sources import schemas

from .conftest import assert_same_rows, duck, tables_dir

DAY = datetime.date(2024, 5, 1)


def _legs(spark, rows: list[tuple]):
    """Legs of (origin, dest, departure minute, arrival minute[, day])."""
    full = [{"leg_id": i, "flight_date": r[4] if len(r) > 4 else DAY, "origin": r[0], "dest": r[1],
             "sched_dep_ms": r[2] * 60_000, "sched_arr_ms": r[3] * 60_000, "cancelled": i % 2} for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.LEGS.fieldNames()) for r in full], schemas.LEGS)


def _got(df) -> dict:
    return {(r["flight_date"], r["origin"], r["dest"]): (r["arrival_ms"] // 60_000, r["legs"]) for r in df.collect()}


def test_changes_and_ties(spark):
    rows = [("A", "B", 0, 60), ("B", "C", 89, 100), ("B", "C", 90, 200), ("A", "C", 10, 200), ("C", "D", 50, 50), ("A", "B", 0, 60),
            ("C", "E", 230, 300), ("C", "E", 229, 250), ("B", "B", 100, 110), ("C", "A", 240, 260), ("B", "X", 95, 99, DAY + datetime.timedelta(1))]
    got = _got(earliest_arrivals(_legs(spark, rows)))
    assert got == {
        (DAY, "A", "B"): (60, 1), (DAY, "A", "C"): (200, 1), (DAY, "A", "E"): (300, 2), (DAY, "B", "C"): (100, 1),
        (DAY, "B", "E"): (250, 2), (DAY, "B", "A"): (260, 2), (DAY, "C", "E"): (250, 1), (DAY, "C", "A"): (260, 1),
        (DAY + datetime.timedelta(1), "B", "X"): (99, 1),
    }
    assert earliest_arrivals(_legs(spark, rows).limit(0)).count() == 0


def test_equals_all_itineraries(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(150):
        start = rng.randint(0, 1200)
        rows.append((rng.choice("ABCDEFGH"), rng.choice("ABCDEFGH"), start, start + rng.randint(-5, 150)))
    want: dict[tuple, tuple] = {}
    flown = [r for r in rows if r[3] > r[2]]
    states = {(r[0], r[1], r[3], 1) for r in flown}
    while states:
        for origin, at, minute, legs in states:
            if at != origin:
                want[DAY, origin, at] = min(want.get((DAY, origin, at), (10**9, 0)), (minute, legs))
        states = {(o, r[1], r[3], n + 1) for o, at, minute, n in states for r in flown if r[0] == at and r[2] >= minute + 30}
    assert _got(earliest_arrivals(_legs(spark, rows))) == want


def test_matches_sql(spark):
    folder = tables_dir("sf0.01")
    assert_same_rows(plans.earliest_arrivals(spark, folder), duck(folder), plans.EARLIEST_ARRIVALS_SQL)
