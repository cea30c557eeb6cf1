"""Plan checks: no Python in the hot path, no window gathered into one partition."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from trackflow import jobs

PURE_JOBS = [
    "top_users_by_altitude_gain", "total_distance", "invalid_activities_per_user",
    "users_at_location", "activity_stats", "user_summary", "split_at_gaps", "speed_outliers",
    "build_trackpoints", "build_activities", "ingest_rejects", "scan_trajectories",
    "label_points_by_interval", "activity_label_overlaps", "grid_cell_visits",
    "top_cells_per_user", "user_colocation", "speed_quantiles_by_mode", "hourly_profile",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def plan_text(df, capsys) -> str:
    """The physical plan as printed by explain()."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PURE_JOBS)
def test_plan_has_no_python_and_no_single_partition_window(spark, capsys, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df, capsys)
    assert not any(node in text for node in PYTHON_NODES)
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line and i > 0:
            assert "Window" not in lines[i - 1] and "Sort" not in lines[i - 1]
    for line in lines:
        if line.strip().lstrip("+-: ").startswith("Window ["):
            assert "windowspecdefinition(activity_id" in line or "windowspecdefinition(path" in line \
                or "windowspecdefinition(user_id" in line


def test_filters_reach_the_scan(spark, capsys):
    df = jobs.users_at_location(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df, capsys)
    assert "PushedFilters: [IsNotNull(lat), IsNotNull(lon), GreaterThanOrEqual(lat" in text
