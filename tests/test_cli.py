"""The command line runs a job and writes its result."""

from __future__ import annotations

import os
import tempfile

from tests.conftest import data_root
from trackflow.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert "load_dataset" in names and "top_users_by_altitude_gain" in names
    assert all(not n.startswith("_") for n in names)


def test_writes_a_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="trackflow-cli-"), "counts")
    assert main(["dataset_counts", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    got = spark.read.parquet(out).collect()
    assert len(got) == 1 and got[0]["user_count"] > 0
