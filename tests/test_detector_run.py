"""The rerunnable detector on a small log folder built here.

The log files are made up for the test: two preamble lines, a header, and
lines of TIME plus 0/1 signal levels, written in CP932.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from linewise.sources import logfiles
from linewise.streaming import detector

LINES_A = ["2026/01/05 08:00:00.000,0,0,0", "2026/01/05 08:00:01.000,1,0,0",
           "2026/01/05 08:00:02.500,1,1,0", "ERR,0,0,1"]
LINES_B = ["2026/01/05 09:00:00.000,0,0", "2026/01/05 09:00:04.000,0,1"]


def write_log(root, rel, header, lines, mtime):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="cp932", newline="") as fh:
        fh.write("\r\n".join(["# 記録 ①", "# line logger", header] + lines) + "\r\n")
    os.utime(path, (mtime.timestamp(), mtime.timestamp()))


@pytest.fixture()
def folder():
    root = tempfile.mkdtemp(prefix="linewise-logs-")
    t0 = dt.datetime(2026, 1, 5, 9, tzinfo=dt.timezone.utc)
    write_log(root, "L1/20260105/a.csv", "TIME,S.X1,S.Y1,S.Z", LINES_A, t0)
    write_log(root, "L1/20260105/hdr.csv", "TIME,S.X1,S.Y1", [], t0 + dt.timedelta(minutes=1))
    return root, t0


def smap(spark):
    return spark.createDataFrame([("cycle", "S.X1", "S.Y1"), ("cycle", "S.X1", "S.Y1")],
                                 "name string, x string, y string")


def test_scan_reads_mapped_signals_only(spark, folder):
    root, _ = folder
    wanted = spark.createDataFrame([("S.X1",), ("S.Y1",)], "signal string")
    rows = logfiles.scan_signal_csv(spark, root, wanted).collect()
    assert len(rows) == 8 and {r.signal for r in rows} == {"S.X1", "S.Y1"}
    assert {r.time_text for r in rows if r.row_no == 3} == {"ERR"}


def test_streams_read_files_of_any_name_once(spark, folder):
    root, t0 = folder
    work, seen = tempfile.mkdtemp(prefix="linewise-stream-"), []
    for names in (["_x.csv", ".x.csv", "é +%20_.csv"], ["L1/_y.csv"]):
        for name in names:
            write_log(root, name, "TIME,S.X1,S.Y1", LINES_B, t0 + dt.timedelta(hours=1))
        seen += names
        for _ in range(2):
            rows = detector.file_rows_stream(spark, root, f"{work}/copies")
            detector.run_available(rows, f"{work}/rows", f"{work}/checkpoint")
    found = spark.read.parquet(f"{work}/rows").groupBy("file_path").count().collect()
    assert {r.file_path: r["count"] for r in found} == {"L1/20260105/a.csv": 12} | {name: 4 for name in seen}


def test_many_files_are_looked_up_in_few_tasks(spark, tmp_path):
    sc = spark.sparkContext
    most = 4 * sc.defaultParallelism
    names = [f"{i}.csv" for i in range(most + 40)]
    for name in names:
        (tmp_path / name).write_text("TIME")
    sc.setJobGroup("look up", "look up")
    files = logfiles.read_log_files(spark, str(tmp_path), names)
    tracker = sc.statusTracker()
    tasks = [tracker.getStageInfo(stage).numTasks for job in tracker.getJobIdsForGroup("look up") for stage in tracker.getJobInfo(job).stageIds]
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert max(tasks) <= most
    assert files.count() == len(names)
