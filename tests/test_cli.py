"""The command line finds every job and runs one."""

from __future__ import annotations

from tests.conftest import scale_folder
from tripgraph import cli


def test_jobs_are_listed():
    names = cli.jobs()
    for expected in ("daily_leaderboard", "network_spend_batch", "live_cell_counts", "trips_csv_export",
                     "cohort_cell_counts", "friend_circles"):
        assert expected in names
    assert not any(n.startswith("load_") for n in names)


def test_runs_a_job_with_parameters(spark, capsys):
    cli.main(["daily_leaderboard", "--folder", scale_folder("sf0.001"), "--param", "k=3", "--show", "5"])
    out = capsys.readouterr().out
    assert "friend_spend" in out and out.count("2025-05-31") == 3
