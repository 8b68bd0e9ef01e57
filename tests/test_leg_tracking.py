"""Leg tracking with restarts against a plain replay of the messages, file by file."""

from __future__ import annotations

import random
import tempfile

from meridian.sources import schemas
from meridian.streaming.legs import read_tracked_legs, track_legs

HOUR = 3_600_000


def _replay(files: list[list[tuple]]) -> set[tuple]:
    """Rows of (leg, departed, arrived) after all files of (leg, kind, hour) messages."""
    clock, seen, rows = None, {}, set()
    for messages in files:
        for leg, kind, at in sorted(messages, key=lambda m: m[2]):
            if clock is None or at > clock - 24 * HOUR:
                seen.setdefault(leg, {}).setdefault(kind, at)
        clock = max([m[2] for m in messages] + ([clock] if clock is not None else []))
        for leg, kinds in seen.items():
            if len(kinds) == 2 or clock >= min(kinds.values()) + 48 * HOUR:
                rows.add((leg, kinds.get("D"), kinds.get("A")))
    return rows


def _run(spark, files: list[list[tuple]], stops: list[int]) -> list[tuple]:
    folder, out, checkpoint = (tempfile.mkdtemp(prefix=f"meridian-legs-{n}-") for n in ("in", "out", "cp"))
    for number, messages in enumerate(files):
        rows = [(number * 1000 + i, 3 * number, leg, kind, "AAA", at, at) for i, (leg, kind, at) in enumerate(messages)]
        spark.createDataFrame(rows, schemas.LEG_MESSAGES).coalesce(1).write.parquet(f"{folder}/f{number:03d}")
        if number in stops:
            track_legs(spark, f"{folder}/*/*.parquet", f"{out}/legs", f"{checkpoint}/legs")
    return [tuple(r) for r in read_tracked_legs(spark, f"{out}/legs").collect()]


def test_edges_of_the_clock(spark):
    start = 400_000 * HOUR
    at = [[(1, "D", 0), (2, "D", 0), (3, "D", 1), (4, "A", 5), (4, "A", 4)], [(5, "D", 24), (1, "A", 2), (6, "D", 24)],
          [(2, "A", 0), (3, "A", 1), (4, "D", 3), (1, "A", 1)], [(7, "D", 48)], [(8, "A", 60), (1, "D", 23)], [(9, "D", 71)], [(9, "A", 72)]]
    files = [[(leg, kind, start + h * HOUR) for leg, kind, h in f] for f in at]
    got = _run(spark, files, [1, 3, 6])
    hours = {(leg, *(None if t is None else (t - start) // HOUR for t in times)) for leg, *times in got}
    assert hours == {(1, 0, 2), (2, 0, None), (3, 1, 1), (4, 3, 4), (5, 24, None), (6, 24, None), (9, 71, 72)}
    assert len(got) == len(hours) and set(got) == _replay(files)


def test_equals_a_plain_replay(spark):
    rng = random.Random(2)
    files: list[list[tuple]] = [[] for _ in range(8)]
    for leg in range(400):
        departed = rng.randint(0, 150 * HOUR)
        for kind, time in (("D", departed), ("A", departed + rng.randint(1, 20 * HOUR))):
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                late = rng.choice([0, 0, 0, rng.randint(0, 3)])
                files[min(7, time // (24 * HOUR) + late)].append((leg, kind, 10**12 + time))
    got = _run(spark, files, [2, 7])
    assert len(got) == len({r[0] for r in got}) and set(got) == _replay(files)


def test_files_share_a_batch_and_change_nothing(spark):
    # Leg 1's arrival comes when the leg was due to be reported alone; leg 3's is late by a file of the same batch.
    hours = [[(1, "D", 1), (2, "D", 2)], [(2, "A", 9), (3, "D", 9)], [(4, "D", 50)], [(1, "A", 51), (3, "A", 12)], [(5, "D", 60), (4, "A", 55)]]
    rows = [(100 * n + i, n, leg, kind, "AAA", h * HOUR, h * HOUR) for n, f in enumerate(hours) for i, (leg, kind, h) in enumerate(f)]
    folder = tempfile.mkdtemp(prefix="meridian-legs-")
    for n in range(len(hours)):
        spark.createDataFrame([r for r in rows if r[1] == n], schemas.LEG_MESSAGES).coalesce(1).write.parquet(f"{folder}/in/f{n}")
    for name, most in (("all", None), ("two", 2)):
        query = track_legs(spark, f"{folder}/in/*/*.parquet", f"{folder}/{name}", f"{folder}/{name}-cp", files_per_batch=most)
        got = {tuple(None if t is None else t // (HOUR if i else 1) for i, t in enumerate(r)) for r in read_tracked_legs(spark, f"{folder}/{name}").collect()}
        assert got == {(1, 1, None), (2, 2, 9), (3, 9, None), (4, 50, 55)}
        assert query.lastProgress["batchId"] == (0 if most is None else 2)
