"""Connections between flights, on small made-up schedules."""

from __future__ import annotations

import random

from meridian.operators.connections import missed_connections

from .rows import flights


def _got(df) -> dict:
    return {r["airport"]: (r["connections"], r["broken"]) for r in df.collect()}


def test_midnight_and_window_ends(spark):
    first = {"Origin": "AAA", "Dest": "HUB", "CRSDepTime": 2200, "CRSArrTime": 2400, "ArrDelay": 0}
    later = {"Origin": "HUB", "Dest": "BBB", "DayofMonth": 2, "CRSArrTime": 1000, "DepDelay": 0}
    rows = [first, first] + [{**later, "CRSDepTime": t} for t in (29, 30, 400, 401)] + [
        {**later, "CRSDepTime": 100, "DepDelay": None}, {**later, "CRSDepTime": 100, "Dest": "AAA"},
        {**later, "CRSDepTime": 100, "Month": 13}, {**later, "CRSDepTime": 175}, {**later, "CRSDepTime": 0},
    ]
    assert _got(missed_connections(flights(spark, rows))) == {"HUB": (3, 1)}
    # An arrival after midnight belongs to the next day; 20 minutes late leaves 29 of 49 minutes.
    rows = [{**first, "CRSArrTime": 11, "ArrDelay": 20}, {**later, "CRSDepTime": 100}, {**later, "CRSDepTime": 101}]
    assert _got(missed_connections(flights(spark, rows))) == {"HUB": (2, 1)}


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(8)
    rows = [{
        "Origin": rng.choice("ABC"), "Dest": rng.choice("ABC"), "DayofMonth": rng.randint(1, 3), "CRSDepTime": rng.randint(0, 23) * 100 + rng.randint(0, 59),
        "CRSArrTime": rng.randint(0, 23) * 100 + rng.randint(0, 62), "DepDelay": rng.choice([None, 0, 50]), "ArrDelay": rng.choice([None, -5, 70]), "FlightNum": i,
    } for i in range(300)]

    def minutes(t: int) -> int | None:
        return t // 100 * 60 + t % 100 if 1 <= t <= 2400 and t % 100 <= 59 else None

    want: dict[str, list[int]] = {}
    for a in rows:
        dep, arr = minutes(a["CRSDepTime"]), minutes(a["CRSArrTime"])
        if dep is None or arr is None:
            continue
        lands = a["DayofMonth"] * 1440 + arr + (1440 if arr < dep - 60 else 0)
        for b in rows:
            leaves = minutes(b["CRSDepTime"])
            if b["Origin"] != a["Dest"] or b["Dest"] == a["Origin"] or leaves is None:
                continue
            wait = b["DayofMonth"] * 1440 + leaves - lands
            if 30 <= wait <= 240:
                held = None not in (a["ArrDelay"], b["DepDelay"]) and wait + b["DepDelay"] - a["ArrDelay"] >= 30
                count = want.setdefault(a["Dest"], [0, 0])
                count[0] += 1
                count[1] += not held
    assert _got(missed_connections(flights(spark, rows))) == {k: tuple(v) for k, v in want.items()}
