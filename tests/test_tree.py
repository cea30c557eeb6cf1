"""Render the landing tables to a real folder tree, read it back, and load it."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

from tests.conftest import data_root, rows
from trackflow.__main__ import main
from trackflow.operators import ingest as I
from trackflow.plans.versions import read_version
from trackflow.sources.tables import read_landing
from trackflow.sources.tree import read_landing_tree


def render(landing, root: str) -> None:
    """Write every file of the landing tables under ``root``; rows keep their line numbers."""
    files = defaultdict(dict)
    stamps = {}
    for table in (landing.plt_lines, landing.label_lines):
        for r in table.collect():
            files[r["path"]][r["line_no"]] = r["line"]
            stamps[r["path"]] = r["modified"]
    for path, lines in files.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        text = "\n".join(lines[k] for k in sorted(lines))
        with open(target, "w", newline="") as out:
            out.write(text + "\n")
        when = stamps[path].timestamp()
        os.utime(target, (when, when))
    for r in landing.user_dirs.collect():
        os.makedirs(os.path.join(root, "Data", r["dir_name"]), exist_ok=True)
    with open(os.path.join(root, "labeled_ids.txt"), "w", newline="") as out:
        out.write("".join(r["line"] + "\n" for r in landing.labeled_ids.collect()))


def test_tree_round_trip_and_load(spark):
    tables = read_landing(spark, os.path.join(data_root(), "odd"))
    root = tempfile.mkdtemp(prefix="trackflow-tree-")
    render(tables, root)
    tree = read_landing_tree(spark, root)
    assert sorted(rows(tree.plt_lines)) == sorted(rows(tables.plt_lines.distinct()))
    assert sorted(rows(tree.label_lines)) == sorted(rows(tables.label_lines.distinct()))
    assert sorted(rows(tree.user_dirs)) == sorted(rows(tables.user_dirs))
    assert sorted(rows(tree.labeled_ids)) == sorted(rows(tables.labeled_ids))
    assert sorted(rows(I.build_trackpoints(tree.plt_lines))) == \
        sorted(rows(I.build_trackpoints(tables.plt_lines)))


def test_command_line_loads_a_folder(spark):
    tables = read_landing(spark, os.path.join(data_root(), "odd"))
    root = tempfile.mkdtemp(prefix="trackflow-tree-")
    render(tables, root)
    target = os.path.join(root, "tables")
    assert main(["load_track_folder", root, "--target", target]) == 0
    loaded = read_version(spark, target)["activities"]
    built = I.build_activities(tables.plt_lines)
    assert sorted(rows(loaded.select("id", "user_id"))) == sorted(rows(built.select("id", "user_id")))
    assert read_version(spark, target)["trackpoints"].count() == \
        I.build_trackpoints(tables.plt_lines).count()
