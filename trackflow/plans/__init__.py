"""Multi-step jobs that write tables: full load, incremental merge, relabelling, catalog and JDBC."""
