"""Column expressions shared by the jobs: geometry, time parsing and text."""
