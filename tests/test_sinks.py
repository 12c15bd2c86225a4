"""Round trips through the CSV sinks and export formatting.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from linewise.sources import logfiles, sinks


def new_dir() -> str:
    return tempfile.mkdtemp(prefix="linewise-sink-")


def test_single_csv_cp932_round_trip(spark):
    rows = [("工程①", dt.datetime(2026, 1, 5, 8, 0, 1, 250999), " padded ", ""),
            ("ライン Ⅱ", None, None, "x")]
    df = spark.createDataFrame(rows, "name string, t timestamp_ntz, note string, e string")
    path = os.path.join(new_dir(), "out.csv")
    sinks.write_single_csv(df, path, encoding="CP932")
    with open(path, "rb") as fh:
        text = fh.read().decode("cp932")
    lines = text.splitlines()
    assert lines[0] == "name,t,note,e"
    assert lines[1] == "工程①,2026-01-05 08:00:01.250, padded ,"
    assert lines[2] == "ライン Ⅱ,,,x"
    back = sinks.read_csv_text(spark, path, df.columns, encoding="CP932").collect()
    assert back[0]["name"] == "工程①" and back[0]["note"] == " padded "


def test_pairs_append_and_group_by_file_name(spark):
    pairs = spark.createDataFrame(
        [("A/B", dt.datetime(2026, 1, 5, 8), dt.datetime(2026, 1, 5, 8, 0, 2), 2000),
         ("A:B", dt.datetime(2026, 1, 5, 9), dt.datetime(2026, 1, 5, 9, 0, 1), 1000),
         (" 溶着 ", dt.datetime(2026, 1, 5, 10), dt.datetime(2026, 1, 5, 10, 0, 3), 3000),
         ("/x", dt.datetime(2026, 1, 5, 11), dt.datetime(2026, 1, 5, 11, 0, 4), 4000)],
        "name string, x_time timestamp_ntz, y_time timestamp_ntz, duration_ms bigint")
    out = os.path.join(new_dir(), "pairs")
    sinks.write_pairs(pairs, out)
    sinks.write_pairs(pairs, out)
    back = logfiles.read_pairs(spark, out).collect()
    assert len(back) == 8
    names = ["A_B.csv", "_x.csv", "溶着.csv"]
    assert sorted({r.file_name for r in back}) == names
    assert sorted(n for n in os.listdir(out) if not n.endswith(".crc")) == names
    with open(os.path.join(out, "A_B.csv"), encoding="cp932") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "X_TIME,Y_TIME,DURATION_MS" and len(lines) == 5 and len(set(lines)) == 3
    assert {r.series for r in logfiles.scan_pair_files(spark, out).collect()} == {"A_B", "_x", "溶着"}
    assert sorted(r.x_time for r in back if r.file_name == "溶着.csv") == ["2026-01-05 10:00:00.000"] * 2


def test_open_start_snapshot(spark):
    opened = spark.createDataFrame([("B", dt.datetime(2026, 1, 5, 9)), ("A", dt.datetime(2026, 1, 5, 10)),
                                    ("A", dt.datetime(2026, 1, 5, 8))], "name string, x_time timestamp_ntz")
    path = os.path.join(new_dir(), "snap")
    assert sinks.write_open_starts(opened, path)
    back = [tuple(r) for r in sinks.read_csv_text(spark, path, sinks.SNAPSHOT_HEADER, "CP932").collect()]
    assert sorted(back) == [("A", "2026-01-05 08:00:00.000", "X"), ("A", "2026-01-05 10:00:00.000", "X"),
                            ("B", "2026-01-05 09:00:00.000", "X")]
    empty_path = os.path.join(new_dir(), "none")
    assert not sinks.write_open_starts(opened.limit(0), empty_path)
    assert not os.path.exists(empty_path)


def test_trimmed_series_written_per_name(spark):
    from linewise.plans.cleaning import write_trimmed
    series = spark.createDataFrame([("A", dt.datetime(2026, 1, 5), 10), ("B", dt.datetime(2026, 1, 5), 20)],
                                   "name string, time timestamp_ntz, value bigint")
    out = os.path.join(new_dir(), "trimmed")
    write_trimmed(series, out)
    read = lambda name: open(os.path.join(out, name), encoding="cp932").read().split("\n")
    assert sorted(n for n in os.listdir(out) if not n.endswith(".crc")) == ["A.csv", "B.csv"]
    assert read("A.csv") == ["time,value", "2026-01-05 00:00:00.000,10", ""] and read("B.csv")[1].endswith(",20")
