"""Runnable jobs: each takes a session and a tables folder and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  They read the
named Parquet tables of ``tables_dir`` and hand them to the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackflow import constants as C
from trackflow.operators import approx as AP
from trackflow.operators import cleaning as CL
from trackflow.operators import companions as CO
from trackflow.operators import contacts as CT
from trackflow.operators import ingest as I
from trackflow.operators import places as PL
from trackflow.operators import labels as LB
from trackflow.operators import modes as MD
from trackflow.operators import private as PR
from trackflow.operators import profiles as P
from trackflow.operators import quality as QA
from trackflow.operators import questions as Q
from trackflow.operators import reconcile as R
from trackflow.operators import routes as RT
from trackflow.operators import significant as SP
from trackflow.operators import similar as SM
from trackflow.operators import trip_time as TT
from trackflow.plans import erase as ER
from trackflow.plans import load as LD
from trackflow.plans import report as RP
from trackflow.plans import tables as TB
from trackflow.session import new_work_dir
from trackflow.sources import landing as L
from trackflow.sources.tables import (ACTIVITIES_SCHEMA, POINTS_SCHEMA, read_landing,
                                      read_store, read_table as read_stored_table, table_path)
from trackflow.sources import track_files as TF
from trackflow.sources.tree import read_landing_tree
from trackflow.streaming import jobs as SJ
from trackflow.streaming import zones as SZ


def dataset_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row with the row counts of users, activities and trackpoints."""
    s = read_store(spark, tables_dir)
    return Q.dataset_counts(s.users, s.activities, s.points)


def avg_activities_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean activities per user over users with at least one, 4 decimals half up."""
    return Q.avg_activities_per_user(read_store(spark, tables_dir).activities)


def top_users_by_activity_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users ranked by activity count, descending; ties by user id."""
    return Q.top_users_by_activity_count(read_store(spark, tables_dir).activities)


def users_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users with an activity of ``mode``, compared case-insensitively."""
    return Q.users_by_mode(read_store(spark, tables_dir).activities)


def mode_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities per lower-cased transport mode; NULL modes left out."""
    return Q.mode_counts(read_store(spark, tables_dir).activities)


def year_most_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The start year with the most activities; earliest on a tie; no row if empty."""
    return Q.year_most_activities(read_store(spark, tables_dir).activities)


def year_most_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The start year with the most recorded hours (2 decimals, half up)."""
    return Q.year_most_hours(read_store(spark, tables_dir).activities)


def compare_peak_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the peak-activity year is the peak-hours year (NULLs equal)."""
    return Q.compare_peak_years(read_store(spark, tables_dir).activities)


def total_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Haversine kilometres over consecutive pairs of one user's activities."""
    s = read_store(spark, tables_dir)
    return Q.total_distance(s.activities, s.points)


def top_users_by_altitude_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users ranked by metres climbed over valid consecutive pairs."""
    s = read_store(spark, tables_dir)
    return Q.top_users_by_altitude_gain(s.activities, s.points)


def invalid_activities_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, activities with a forward time step of at least ``gap_seconds``."""
    s = read_store(spark, tables_dir)
    return Q.invalid_activities_per_user(s.activities, s.points)


def users_at_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users with a point in the grid cell of (lat, lon)."""
    s = read_store(spark, tables_dir)
    return Q.users_at_location(s.activities, s.points)


def most_used_mode_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's most frequent lower-cased mode; smallest mode on a tie."""
    return Q.most_used_mode_per_user(read_store(spark, tables_dir).activities)


def recording_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every consecutive pair whose forward time step is at least ``gap_seconds``."""
    return QA.recording_gaps(read_store(spark, tables_dir).points)


def split_at_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut each activity into segments at forward gaps of at least ``gap_seconds``."""
    return QA.split_at_gaps(read_store(spark, tables_dir).points)


def backward_time_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points recorded earlier than their predecessor in track order."""
    return QA.backward_time_steps(read_store(spark, tables_dir).points)


def repeated_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points repeating the previous point's position and time exactly."""
    return QA.repeated_fixes(read_store(spark, tables_dir).points)


def speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points reached from their predecessor faster than ``max_mps`` metres/second."""
    return QA.speed_outliers(read_store(spark, tables_dir).points)


def coordinate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per activity: points, 0,0 fixes, out-of-range coordinates, unknown altitudes."""
    s = read_store(spark, tables_dir)
    return QA.coordinate_quality(s.activities, s.points)


def activity_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box, least and greatest time and point count per activity."""
    return QA.activity_bounds(read_store(spark, tables_dir).points)


def activity_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored activity: points, signed duration, km, metres climbed, largest gap."""
    s = read_store(spark, tables_dir)
    return P.activity_stats(s.activities, s.points)


def user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per stored user."""
    s = read_store(spark, tables_dir)
    return P.user_summary(s.users, s.activities, s.points)


def yearly_mode_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per start year and lower-cased mode: activities and kilometres (2 decimals)."""
    s = read_store(spark, tables_dir)
    return P.yearly_mode_distance(s.activities, s.points)


def monthly_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and start month: activities started and signed hours recorded."""
    return P.monthly_user_activity(read_store(spark, tables_dir).activities)


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of day: points, distinct activities and distinct users."""
    s = read_store(spark, tables_dir)
    return P.hourly_profile(s.activities, s.points)


def scan_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per track file: user, stem, path and its data lines in order."""
    return L.scan_trajectories(read_landing(spark, tables_dir).plt_lines)


def scan_labeled_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines of the labelled-id list, verbatim (no trimming)."""
    return L.scan_labeled_ids(read_landing(spark, tables_dir).labeled_ids)


def scan_mode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transport-mode intervals of listed users, one per readable label line."""
    land = read_landing(spark, tables_dir)
    return L.scan_mode_labels(land.label_lines, land.labeled_ids)


def build_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One user per directory; has_labels when a list line equals the name exactly."""
    land = read_landing(spark, tables_dir)
    return I.build_users(land.user_dirs, land.labeled_ids)


def derive_activity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each track file's activity id, NULL when user and stem are not one integer."""
    return I.derive_activity_ids(read_landing(spark, tables_dir).plt_lines)


def oversized_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track files with more data lines than the cap; the load drops them whole."""
    return I.oversized_files(read_landing(spark, tables_dir).plt_lines)


def build_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One activity per accepted track file, mode NULL, times in line order."""
    return I.build_activities(read_landing(spark, tables_dir).plt_lines)


def build_trackpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed GPS points in file order; a file with any failed line gives none."""
    return I.build_trackpoints(read_landing(spark, tables_dir).plt_lines)


def assign_point_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 64-bit ids 1..N in (user_id, activity_id, seq) order."""
    points = I.track_points(read_landing(spark, tables_dir).plt_lines)
    return I.assign_point_ids(points).select("id", "activity_id", "seq")


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected file, skipped line and bad label line of a load."""
    land = read_landing(spark, tables_dir)
    return I.ingest_rejects(land.plt_lines, land.label_lines, land.labeled_ids)


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities whose file landed more than ``max_delay_days`` after it ended."""
    return I.late_files(read_landing(spark, tables_dir).plt_lines)


def check_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven rows: primary-key, not-null and foreign-key violations, counted in rows."""
    s = read_store(spark, tables_dir)
    return I.check_integrity(s.users, s.activities, s.points)


def _label_inputs(spark: SparkSession, tables_dir: str):
    store, land = read_store(spark, tables_dir), read_landing(spark, tables_dir)
    labels = L.scan_mode_labels(land.label_lines, land.labeled_ids)
    return store, land, labels


def users_with_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored users flagged as having labels (NULL counts as not)."""
    return LB.users_with_labels(read_store(spark, tables_dir).users)


def user_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored activities of the given users (default: the users flagged as labelled)."""
    s = read_store(spark, tables_dir)
    return LB.user_activities(s.users, s.activities)


def match_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each activity of a labelled user, the label with exactly its interval."""
    s, land, labels = _label_inputs(spark, tables_dir)
    return LB.match_labels(s.users, s.activities, labels, land.label_lines, land.labeled_ids)


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged users whose label file is missing or matches none of their activities."""
    s, land, labels = _label_inputs(spark, tables_dir)
    return LB.label_coverage(s.users, s.activities, labels, land.label_lines, land.labeled_ids)


def verify_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: activities of labelled users whose stored mode equals the match, and all."""
    s, land, labels = _label_inputs(spark, tables_dir)
    return LB.verify_modes(s.users, s.activities, labels, land.label_lines, land.labeled_ids)


def mode_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched activities whose stored mode differs from the label (NULL differs)."""
    s, land, labels = _label_inputs(spark, tables_dir)
    return LB.mode_mismatches(s.users, s.activities, labels, land.label_lines, land.labeled_ids)


def label_points_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point with the mode of the lowest-line label of its user covering its time."""
    s, _, labels = _label_inputs(spark, tables_dir)
    return LB.label_points_by_interval(s.activities, s.points, labels)


def activity_label_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (activity, label) of one user whose intervals overlap, with the overlap."""
    s, _, labels = _label_inputs(spark, tables_dir)
    return LB.activity_label_overlaps(s.activities, labels)


def load_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load of the landing tree into a fresh folder; returns the activities."""
    target = new_work_dir(spark, "load")
    return LD.load_dataset(spark, read_landing(spark, tables_dir), target)


def label_store_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relabel the stored activities into a fresh folder; returns them."""
    target = new_work_dir(spark, "relabel")
    return LD.label_store_activities(spark, read_store(spark, tables_dir),
                                     read_landing(spark, tables_dir), target)


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landing tree into the store, written to a fresh folder."""
    target = new_work_dir(spark, "merge")
    return LD.incremental_load(spark, read_store(spark, tables_dir),
                               read_landing(spark, tables_dir), target)


def write_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace users, activities and trackpoints with the store's rows."""
    return TB.write_tables(spark, read_store(spark, tables_dir))


def read_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full scan of a catalog table by name."""
    TB.replace_table(read_store(spark, tables_dir).activities, "activities")
    return TB.read_table(spark, "activities")


def append_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append ``df`` to an existing table (column order taken from the table)."""
    TB.create_empty_points_table(spark, "trackpoints_appended")
    return TB.append_rows(read_store(spark, tables_dir).points, "trackpoints_appended")


def jdbc_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip through an embedded in-memory Derby database; returns the points."""
    back = TB.jdbc_roundtrip(spark, read_store(spark, tables_dir), TB.in_memory_derby_url())
    return back["trackpoints"]


def grid_cell_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visited cell: points, distinct activities and distinct users."""
    s = read_store(spark, tables_dir)
    return PL.grid_cell_visits(s.activities, s.points)


def top_cells_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's k most visited cells (ties by cell_lat, then cell_lon)."""
    s = read_store(spark, tables_dir)
    return PL.top_cells_per_user(s.activities, s.points)


def user_colocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of users sharing at least one (cell, hour) slot, with the slot count."""
    s = read_store(spark, tables_dir)
    return PL.user_colocation(s.activities, s.points)


def colocation_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of co-located users: each user with the smallest user reachable."""
    s = read_store(spark, tables_dir)
    return PL.colocation_components(s.activities, s.points)


def place_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of grid cells in the graph of moves between consecutive points."""
    s = read_store(spark, tables_dir)
    return PL.place_transition_rank(s.points)


def stay_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of an activity that stay within ``dist_m`` of their first point."""
    s = read_store(spark, tables_dir)
    return PL.stay_points(s.activities, s.points)


def approx_distinct_users_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visited cell: exact point count and a HyperLogLog++ estimate of its users."""
    s = read_store(spark, tables_dir)
    return AP.approx_distinct_users_per_cell(s.activities, s.points)


def speed_quantiles_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lower-cased mode: pair count and approximate p50, p90 and p99 speed (m/s)."""
    s = read_store(spark, tables_dir)
    return AP.speed_quantiles_by_mode(s.activities, s.points)


def approx_top_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k most visited cells by point count."""
    s = read_store(spark, tables_dir)
    return AP.approx_top_cells(s.points)


# The streaming jobs keep their result and progress in ``work_dir``.  Run again with the same folder,
# a job goes on where it stopped; without one it starts anew.

def _stream(spark: SparkSession, tables_dir: str, name: str, schema):
    """A table of ``tables_dir`` read as a file stream (the glob also matches a folder)."""
    return (spark.readStream.schema(schema).option("maxFileAge", C.MAX_FILE_AGE)
            .parquet(table_path(tables_dir, name) + "*"))


def stream_user_activity_counts(spark: SparkSession, tables_dir: str,
                                work_dir: str | None = None) -> DataFrame:
    """Running activity count per user over a stream of activity rows."""
    work = work_dir or new_work_dir(spark, "stream-activity-counts")
    source = _stream(spark, tables_dir, "geo_activities", ACTIVITIES_SCHEMA)
    return SJ.stream_user_activity_counts(spark, source, f"{work}/sink", f"{work}/checkpoint")


def stream_hourly_points(spark: SparkSession, tables_dir: str,
                         work_dir: str | None = None) -> DataFrame:
    """Points per event-time hour, however late a point arrives."""
    work = work_dir or new_work_dir(spark, "stream-hourly-points")
    source = _stream(spark, tables_dir, "geo_points", POINTS_SCHEMA)
    return SJ.stream_hourly_points(spark, source, f"{work}/sink", f"{work}/checkpoint")


def stream_user_sessions(spark: SparkSession, tables_dir: str,
                         work_dir: str | None = None) -> DataFrame:
    """Sessions of each user's points split by silences of at least ``gap_seconds``."""
    work = work_dir or new_work_dir(spark, "stream-user-sessions")
    source = _stream(spark, tables_dir, "geo_points", POINTS_SCHEMA)
    activities = read_store(spark, tables_dir).activities
    return SJ.stream_user_sessions(spark, source, activities, f"{work}/sink",
                                   f"{work}/checkpoint")


def stream_gap_alerts(spark: SparkSession, tables_dir: str,
                      work_dir: str | None = None) -> DataFrame:
    """Alert on every recording gap in track files as they land; each alert once."""
    work = work_dir or new_work_dir(spark, "stream-gap-alerts")
    source = SJ.file_lines_stream(spark, table_path(tables_dir, "plt_lines") + "*")
    return SJ.stream_gap_alerts(spark, source, f"{work}/sink", f"{work}/checkpoint")


def stream_ingest_tracks(spark: SparkSession, tables_dir: str,
                         work_dir: str | None = None) -> DataFrame:
    """Append the points of every newly landed track file; each file counts once."""
    work = work_dir or new_work_dir(spark, "stream-ingest-tracks")
    source = SJ.file_lines_stream(spark, table_path(tables_dir, "plt_lines") + "*")
    return SJ.stream_ingest_tracks(spark, source, f"{work}/sink", f"{work}/checkpoint")


def stream_zone_visits(spark: SparkSession, tables_dir: str, lat: float = 39.91, lon: float = 116.397,
                       radius_m: float = 1000.0, work_dir: str | None = None) -> DataFrame:
    """Who entered and left a zone when, over a stream of points in any order."""
    work = work_dir or new_work_dir(spark, "stream-zone-visits")
    source = _stream(spark, tables_dir, "geo_points", POINTS_SCHEMA)
    return SZ.stream_zone_visits(spark, source, read_store(spark, tables_dir).activities,
                                 f"{work}/sink", f"{work}/checkpoint", lat, lon, radius_m)


def mode_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted transport mode of every activity with at least two points."""
    s = read_store(spark, tables_dir)
    return MD.mode_classifier(s.activities, s.points)


RUN_SQL_DEFAULT = """
SELECT a.user_id, count(DISTINCT a.id) AS activity_count, count(p.id) AS point_count
FROM activities a LEFT JOIN trackpoints p ON p.activity_id = a.id
GROUP BY a.user_id
"""


def run_sql(spark: SparkSession, tables_dir: str, query: str = RUN_SQL_DEFAULT) -> DataFrame:
    """Ad-hoc Spark SQL over the stored tables as views users, activities and trackpoints."""
    return TB.run_sql(spark, read_store(spark, tables_dir), query)


def od_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination flows: activities per (first cell, last cell) of their tracks."""
    s = read_store(spark, tables_dir)
    return PL.od_flows(s.activities, s.points)


def daily_user_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and calendar day: kilometres travelled, points and activities."""
    s = read_store(spark, tables_dir)
    return P.daily_user_distance(s.activities, s.points)


def user_home_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's most frequent cell between midnight and ``night_end_hour``."""
    s = read_store(spark, tables_dir)
    return PL.user_home_cell(s.activities, s.points)


def dwell_time_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds spent per cell: forward time steps of consecutive points in the same cell."""
    s = read_store(spark, tables_dir)
    return PL.dwell_time_per_cell(s.activities, s.points)


def label_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut each activity into runs of consecutive points covered by the same label line."""
    s, _, labels = _label_inputs(spark, tables_dir)
    return LB.label_segments(s.activities, s.points, labels)


def speed_profile_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lower-cased mode and hour of day (of the later point): pairs, p50 and p90 speed."""
    s = read_store(spark, tables_dir)
    return AP.speed_profile_by_hour(s.activities, s.points)


def mode_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often one transport mode follows another in the travel study, per user."""
    return P.mode_transitions(read_stored_table(spark, tables_dir, C.TRIP_ACTIVITIES))


def answer_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer all standard questions and keep the answers in one table."""
    return RP.answer_questions(read_store(spark, tables_dir), new_work_dir(spark, "answers"))


def reconcile_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which landed activities are new, changed, the same or missing in the store."""
    s = read_store(spark, tables_dir)
    return R.reconcile_store(read_landing(spark, tables_dir).plt_lines, s.activities, s.points)


def clean_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the stored tracks into a fresh folder; returns the kept points."""
    return LD.clean_tracks(spark, read_store(spark, tables_dir), new_work_dir(spark, "clean"))


def simplify_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points that keep each stored track's shape within ten metres."""
    return CL.simplify_tracks(read_store(spark, tables_dir).points)


def drop_table(spark: SparkSession, tables_dir: str, table_name: str = "trackpoints") -> DataFrame:
    """Write the store's tables, drop one by name and list what remains."""
    TB.write_tables(spark, read_store(spark, tables_dir))
    return TB.drop_table(spark, table_name)


def erase_user(spark: SparkSession, tables_dir: str, user_id: str = "010") -> DataFrame:
    """Copy all tables without one person's rows into a fresh folder; returns the row counts."""
    return ER.erase_user(spark, read_landing(spark, tables_dir), read_store(spark, tables_dir),
                         user_id, new_work_dir(spark, "erase"))


def load_track_folder(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Full load of a device export, a folder with Data/ and labeled_ids.txt, into every table."""
    return LD.load_dataset(spark, read_landing_tree(spark, tables_dir),
                           target_dir or new_work_dir(spark, "load"))


def exposure_chain(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    """Everyone who can have caught something from ``source``, when and through whom."""
    return CT.exposure_chain(read_stored_table(spark, tables_dir, C.TRIP_ACTIVITIES),
                             read_stored_table(spark, tables_dir, C.TRIP_POINTS), source)


def significant_places(spark: SparkSession, tables_dir: str, link_m: float = 100.0) -> DataFrame:
    """Places where people of the travel study stayed, with visits, visitors and time spent."""
    return SP.significant_places(read_stored_table(spark, tables_dir, C.TRIP_ACTIVITIES),
                                 read_stored_table(spark, tables_dir, C.TRIP_POINTS), link_m)


def trip_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel time of every trip of the travel study, predicted from what is known at departure."""
    return TT.trip_time_model(read_stored_table(spark, tables_dir, C.TRIP_ACTIVITIES),
                              read_stored_table(spark, tables_dir, C.TRIP_POINTS))


def travelling_companions(spark: SparkSession, tables_dir: str, min_users: int = 2,
                          min_hours: int = 2) -> DataFrame:
    """Groups of the travel study that stay together for hours in a row, wherever they go."""
    return CO.travelling_companions(read_stored_table(spark, tables_dir, C.TRIP_ACTIVITIES),
                                    read_stored_table(spark, tables_dir, C.TRIP_POINTS), min_users, min_hours)


def frequent_routes(spark: SparkSession, tables_dir: str, min_users: int = 3, min_cells: int = 3) -> DataFrame:
    """Routes that many people of the travel study travel, as sequences of map cells."""
    return RT.frequent_routes(read_stored_table(spark, tables_dir, C.TRIP_ACTIVITIES),
                              read_stored_table(spark, tables_dir, C.TRIP_POINTS), min_users, min_cells)


def private_cell_counts(spark: SparkSession, tables_dir: str, epsilon: float = 1.0,
                        max_cells: int = 10) -> DataFrame:
    """Visitors per cell of the city, with noise that hides any single person."""
    s = read_store(spark, tables_dir)
    return PR.private_cell_counts(s.activities, s.points, epsilon, max_cells)


def read_track_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of the track files under a device-export folder, typed."""
    return TF.read_track_files(spark, folder)


def stream_track_files(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """The same rows, gathered by a stream that picks up files as they land."""
    work = work_dir or new_work_dir(spark, "stream-track-files")
    return SJ.stream_rows(spark, TF.stream_track_files(spark, folder), f"{work}/sink", f"{work}/checkpoint")


def similar_trips(spark: SparkSession, tables_dir: str, max_m: float = 50.0) -> DataFrame:
    """Pairs of trips of the travel study that follow nearly the same path from start to end."""
    return SM.similar_trips(read_stored_table(spark, tables_dir, C.TRIP_ACTIVITIES),
                            read_stored_table(spark, tables_dir, C.TRIP_POINTS), max_m)
