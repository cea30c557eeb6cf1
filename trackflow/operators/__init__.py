"""Trajectory operators: functions from DataFrames to a DataFrame."""
