"""Utilization on stretches made up for the test, in hours since 1970."""

from __future__ import annotations

import datetime as dt

from linewise.operators.coverage import utilization

HOUR = 60 * 60 * 1000


def _stretches(spark, rows):
    return spark.createDataFrame([(name, int(a * HOUR), int(b * HOUR)) for name, a, b in rows], "name string, start_ms long, end_ms long")


def _report(spark, observed, busy):
    rows = utilization(_stretches(spark, observed), _stretches(spark, busy)).collect()
    return {(r.name, r.day): (r.observed_ms / HOUR, r.busy_ms / HOUR, r.longest_stop_ms / HOUR) for r in rows}


def test_overlapping_touching_and_empty_stretches(spark):
    day = dt.date(1970, 1, 1)
    observed = [("a", 0, 4), ("a", 1, 2), ("a", 4, 6), ("a", 8, 8), ("b", 1, 3), (None, 2, 3)]
    busy = [("a", 1, 2), ("a", 1.5, 2.5), ("a", 5.5, 7), ("b", 5, 6), ("c", 1, 2)]
    assert _report(spark, observed, busy) == {("a", day): (6, 2, 3), ("b", day): (2, 0, 2), (None, day): (1, 0, 1)}


def test_midnight_cuts_stretches(spark):
    days = [dt.date(1970, 1, 1) + dt.timedelta(days=i) for i in range(3)]
    assert _report(spark, [("a", 20, 50)], [("a", 22, 25)]) == {
        ("a", days[0]): (4, 2, 2), ("a", days[1]): (24, 1, 23), ("a", days[2]): (2, 0, 2)}


def test_no_stretches(spark):
    assert _report(spark, [], [("a", 1, 2)]) == {}
