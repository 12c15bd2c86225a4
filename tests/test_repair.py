"""Pairs in time order, on random signal samples in files that are copied in any order."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, deque

from linewise.plans import cycles, repair

SAMPLES = ("file_path string, file_mtime timestamp, row_no int, time_text string, device_id string, "
           "signal string, level tinyint")


def in_order(files):
    """Pairs of a queue over all files in order of time."""
    events, level = [], {"S.X": 0, "S.Y": 0}
    for rows in files:
        for ts, *values in rows:
            for signal, value in zip(level, values):
                if value == 1 and level[signal] == 0:
                    events.append((ts, signal))
                level[signal] = value
    waiting, pairs = deque(), []
    for ts, signal in sorted(events):
        if signal == "S.X":
            waiting.append(ts)
        elif waiting:
            pairs.append(("cycle", waiting.popleft(), ts))
    return Counter(pairs)


def test_repaired_pairs_do_not_depend_on_when_files_were_copied(spark):
    rng, start = random.Random(3), dt.datetime(2026, 1, 5, 22)
    files = [[(start + dt.timedelta(minutes=20 * i, seconds=k), rng.randint(0, 1), rng.randint(0, 1)) for k in range(30)] for i in range(12)]
    signal_map = spark.createDataFrame([("cycle", "S.X", "S.Y")], "name string, x string, y string")
    expected = in_order(files)
    for late in (False, True):
        copied = rng.sample(range(12), 12) if late else range(12)
        samples = spark.createDataFrame(
            [(f"L1/{i}.csv", dt.datetime(2026, 2, 1, copied[i], tzinfo=dt.timezone.utc), k, f"{ts:%Y/%m/%d %H:%M:%S}", "d", signal, value)
             for i, rows in enumerate(files) for k, (ts, *values) in enumerate(rows)
             for signal, value in zip(("S.X", "S.Y"), values)], SAMPLES)
        repaired = repair.repaired_pairs(samples, signal_map)
        assert Counter((r.name, r.x_time, r.y_time) for r in repaired.collect()) == expected
        recorded = cycles.detect_cycles(samples, signal_map)
        corrected = Counter((r.name, r.x_time, r.y_time) for r in recorded.collect())
        changes = repair.pair_changes(recorded, repaired).collect()
        corrected |= {(r.name, r.x_time, r.y_time): 0 for r in changes}
        for r in changes:
            assert corrected[r.name, r.x_time, r.y_time] == r.n_recorded
            corrected[r.name, r.x_time, r.y_time] = r.n_repaired
        assert +corrected == expected and bool(changes) == late
