"""Every job that has reference SQL must return the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root, duck, normalise, rows
from trackflow import jobs
from trackflow.operators import approx as AP
from trackflow.operators import ingest as I
from trackflow.operators import labels as LB
from trackflow.operators import places as PL
from trackflow.operators import profiles as P
from trackflow.operators import quality as QA
from trackflow.operators import questions as Q
from trackflow.operators import reconcile as R
from trackflow.plans import erase as ER

REFERENCE_SQL = {
    "dataset_counts": Q.DATASET_COUNTS_SQL,
    "avg_activities_per_user": Q.AVG_ACTIVITIES_PER_USER_SQL,
    "top_users_by_activity_count": Q.TOP_USERS_BY_ACTIVITY_COUNT_SQL,
    "users_by_mode": Q.USERS_BY_MODE_SQL,
    "mode_counts": Q.MODE_COUNTS_SQL,
    "year_most_activities": Q.YEAR_MOST_ACTIVITIES_SQL,
    "year_most_hours": Q.YEAR_MOST_HOURS_SQL,
    "compare_peak_years": Q.COMPARE_PEAK_YEARS_SQL,
    "total_distance": Q.TOTAL_DISTANCE_SQL,
    "top_users_by_altitude_gain": Q.TOP_USERS_BY_ALTITUDE_GAIN_SQL,
    "invalid_activities_per_user": Q.INVALID_ACTIVITIES_PER_USER_SQL,
    "users_at_location": Q.USERS_AT_LOCATION_SQL,
    "most_used_mode_per_user": Q.MOST_USED_MODE_PER_USER_SQL,
    "recording_gaps": QA.RECORDING_GAPS_SQL,
    "split_at_gaps": QA.SPLIT_AT_GAPS_SQL,
    "backward_time_steps": QA.BACKWARD_TIME_STEPS_SQL,
    "repeated_fixes": QA.REPEATED_FIXES_SQL,
    "speed_outliers": QA.SPEED_OUTLIERS_SQL,
    "coordinate_quality": QA.COORDINATE_QUALITY_SQL,
    "activity_bounds": QA.ACTIVITY_BOUNDS_SQL,
    "activity_stats": P.ACTIVITY_STATS_SQL,
    "user_summary": P.USER_SUMMARY_SQL,
    "yearly_mode_distance": P.YEARLY_MODE_DISTANCE_SQL,
    "monthly_user_activity": P.MONTHLY_USER_ACTIVITY_SQL,
    "hourly_profile": P.HOURLY_PROFILE_SQL,
    "scan_trajectories": I.SCAN_TRAJECTORIES_SQL,
    "scan_labeled_ids": I.SCAN_LABELED_IDS_SQL,
    "scan_mode_labels": I.SCAN_MODE_LABELS_SQL,
    "build_users": I.BUILD_USERS_SQL,
    "derive_activity_ids": I.DERIVE_ACTIVITY_IDS_SQL,
    "oversized_files": I.OVERSIZED_FILES_SQL,
    "build_activities": I.BUILD_ACTIVITIES_SQL,
    "build_trackpoints": I.BUILD_TRACKPOINTS_SQL,
    "assign_point_ids": I.ASSIGN_POINT_IDS_SQL,
    "ingest_rejects": I.INGEST_REJECTS_SQL,
    "late_files": I.LATE_FILES_SQL,
    "check_integrity": I.CHECK_INTEGRITY_SQL,
    "users_with_labels": LB.USERS_WITH_LABELS_SQL,
    "user_activities": LB.USER_ACTIVITIES_SQL,
    "match_labels": LB.MATCH_LABELS_SQL,
    "label_coverage": LB.LABEL_COVERAGE_SQL,
    "verify_modes": LB.VERIFY_MODES_SQL,
    "mode_mismatches": LB.MODE_MISMATCHES_SQL,
    "label_points_by_interval": LB.LABEL_POINTS_BY_INTERVAL_SQL,
    "activity_label_overlaps": LB.ACTIVITY_LABEL_OVERLAPS_SQL,
    "grid_cell_visits": PL.GRID_CELL_VISITS_SQL,
    "top_cells_per_user": PL.TOP_CELLS_PER_USER_SQL,
    "user_colocation": PL.USER_COLOCATION_SQL,
    "colocation_components": PL.COLOCATION_COMPONENTS_SQL,
    "stay_points": PL.STAY_POINTS_SQL,
    "od_flows": PL.OD_FLOWS_SQL,
    "daily_user_distance": P.DAILY_USER_DISTANCE_SQL,
    "user_home_cell": PL.USER_HOME_CELL_SQL,
    "dwell_time_per_cell": PL.DWELL_TIME_PER_CELL_SQL,
    "label_segments": LB.LABEL_SEGMENTS_SQL,
    "approx_top_cells": AP.APPROX_TOP_CELLS_SQL,
    "mode_transitions": P.MODE_TRANSITIONS_SQL,
    "reconcile_store": R.RECONCILE_STORE_SQL,
    "erase_user": ER.ERASE_USER_SQL,
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_sql(spark, name, which):
    tables_dir = os.path.join(data_root(), which)
    got = rows(getattr(jobs, name)(spark, tables_dir))
    expected = duck(tables_dir).execute(REFERENCE_SQL[name]).fetchall()
    assert normalise(got) == normalise(expected)
