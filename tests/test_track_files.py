"""Track files read as a table and as a stream."""

from __future__ import annotations

import datetime as dt
import os

from tests.conftest import rows
from trackflow import jobs

HEADER = "header\n" * 6
NOTHING = (None,) * 5


def land(root, name, text, days_old=0):
    path = root / "Data" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    (root / "landing").write_bytes(text.encode())
    stamp = dt.datetime(2024, 5, 1).timestamp() - 86400 * days_old
    os.utime(root / "landing", (stamp, stamp))
    (root / "landing").rename(path)


def test_every_line_gives_a_row_and_fields_fail_alone(spark, tmp_path):
    # made-up lines with faults
    land(tmp_path, "007/Trajectory/a b+c.plt", HEADER + "1.5,2,0,-777,39000.5,2009-3-7,01:02:03\r\n"
         "\nabc,2,0,12.9,1e400,2009-02-30,01:02:03,more\n1,2,0,3\n,,,,,2009-03-07,24:00:00\n\n")
    land(tmp_path, "007/Trajectory/short.plt", "header\n" * 3)
    land(tmp_path, "007/Trajectory/empty.plt", "")
    land(tmp_path, "007/Trajectory/other.PLT", HEADER + "1,2,0,3,4,2009-03-07,01:02:03\n")
    land(tmp_path, "007/labels.txt", HEADER + "1,2\n")
    found = sorted(rows(jobs.read_track_files(spark, str(tmp_path))), key=lambda r: r[2])
    place = ("Data/007/Trajectory/a b+c.plt", "007")
    assert found == [
        (*place, 7, 1.5, 2.0, -777, 39000.5, dt.datetime(2009, 3, 7, 1, 2, 3)),
        (*place, 8, *NOTHING),
        (*place, 9, None, 2.0, 12, None, None),
        (*place, 10, 1.0, 2.0, 3, None, None),
        (*place, 11, *NOTHING),
        (*place, 12, *NOTHING)]


def test_a_restarted_stream_gives_the_rows_of_the_table(spark, tmp_path):
    root, work = tmp_path / "export", str(tmp_path / "work")
    root.mkdir()
    text = HEADER + "".join(f"{n},2,0,3,4,2009-03-07,01:02:03\n" for n in range(83))
    assert rows(jobs.stream_track_files(spark, str(root), work)) == []
    for step, (name, days_old) in enumerate([("1/Trajectory/b.plt", 0), ("1/Trajectory/a.plt", 900),
                                             ("2/Trajectory/a.plt", 30)], 1):
        land(root, name, text, days_old)
        for _ in range(2):  # the second start finds nothing new
            streamed = rows(jobs.stream_track_files(spark, str(root), work))
        assert len(streamed) == 83 * step
        assert sorted(streamed) == sorted(rows(jobs.read_track_files(spark, str(root))))
