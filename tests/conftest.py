"""Shared fixtures: a local session and the test tables folder."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from trackflow.session import DEFAULT_CONF

TABLES = ["user_dirs", "labeled_ids", "plt_lines", "label_lines",
          "geo_users", "geo_activities", "geo_points", "trip_activities"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("trackflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trackflow-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def normalise(rows, digits: int = 6):
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    out = []
    for r in rows:
        out.append(tuple(round(float(v), digits) if isinstance(v, (float, Decimal)) else v
                         for v in r))
    return sorted(out, key=repr)


def rows(df):
    return [tuple(r) for r in df.collect()]
