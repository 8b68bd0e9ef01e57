"""The command-line entry lists and runs jobs."""

from __future__ import annotations

from meridian.__main__ import jobs, main

from .conftest import tables_dir


def test_lists_jobs(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert "route_summary" in names and "pagerank_highest" in names and "flights_ingest" in names
    assert "_flights" not in names


def test_runs_a_job(spark, capsys):
    assert "distance_median" in jobs()
    main(["distance_median", tables_dir("sf0.001"), "--rows", "1"])
    assert "median_distance" in capsys.readouterr().out
