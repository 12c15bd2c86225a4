"""Small hand-built cases for the operators, with edge cases spelled out.

All inputs here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linewise.functions import page_label, parse_time_text, sanitize_name, shortest_decimal_text
from linewise.functions.text import category_parts
from linewise.operators import condfreq, pairing, signals, trimming
from linewise.operators.ranking import paginate
from linewise.operators.signal_map import SignalMapError, signal_sides
from linewise.session import short_rows
from linewise.sources.logfiles import recent_files

T0 = dt.datetime(2026, 1, 5, 8, 0, 0)
MTIME = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def samples_df(spark, levels, signal="S", files=None):
    """One signal's samples; ``files`` splits them into consecutive files."""
    files = files or [len(levels)]
    rows, i = [], 0
    for f, n in enumerate(files):
        for r in range(n):
            t = (T0 + dt.timedelta(seconds=i)).strftime("%Y/%m/%d %H:%M:%S.%f")[:-3]
            rows.append((f"L/20260105/f{f}.csv", MTIME + dt.timedelta(hours=f), r, t, "D1",
                         signal, levels[i]))
            i += 1
    return spark.createDataFrame(
        rows, "file_path string, file_mtime timestamp, row_no int, time_text string, "
              "device_id string, signal string, level tinyint")


def edge_positions(edges_df, files=None):
    rows = edges_df.select("file_path", "row_no").collect()
    if not files:
        return sorted(r.row_no for r in rows)
    offsets = [sum(files[:k]) for k in range(len(files))]
    return sorted(offsets[int(r.file_path.split("/f")[1][0])] + r.row_no for r in rows)


@pytest.mark.parametrize("levels,expected", [
    ([0, 0, 0, 1, 1, 1, 0, 0, 0], [3]),
    ([1, 1, 0, 1], [0, 3]),
    ([1, None, 1], [0, 2]),
    ([0, 2, 1], []),
])
def test_rising_edges(spark, levels, expected):
    norm = signals.normalize_signals(samples_df(spark, levels))
    assert edge_positions(signals.rising_edges(norm)) == expected


def test_rising_edges_initial_level(spark):
    norm = signals.normalize_signals(samples_df(spark, [1, 1, 0, 1]))
    initial = spark.createDataFrame([("S", 1)], "signal string, level tinyint")
    assert edge_positions(signals.rising_edges(norm, initial)) == [3]


def test_rising_edges_across_files(spark):
    files = [2, 1, 3]
    levels = [0, 0, 1, 1, 0, 1]
    norm = signals.normalize_signals(samples_df(spark, levels, files=files))
    assert edge_positions(signals.rising_edges(norm), files) == [2, 5]


def test_repeated_rows_count_once(spark):
    df = samples_df(spark, [0, 1, 0, 1])
    norm = signals.normalize_signals(df.unionByName(df))
    assert edge_positions(signals.rising_edges(norm)) == [1, 3]


@pytest.mark.parametrize("files", [[9], [4, 5], [3, 1, 1, 4], [1] * 9])
def test_debounced_edges(spark, files):
    levels = [0, 1, 0, 1, 1, 1, 0, 1, 1]
    norm = signals.normalize_signals(samples_df(spark, levels, files=files))
    assert edge_positions(signals.debounced_edges(norm, 3), files) == [3]


def test_a_steady_signal_is_one_run(spark):
    runs = signals.level_runs(samples_df(spark, [0] * 400 + [1] * 500).coalesce(1)).collect()
    assert sorted((r.row_no, r.last_row, r.level) for r in runs) == [(0, 399, 0), (400, 899, 1)]


@pytest.mark.parametrize("most_rows,batches", [("50", [50, 50]), ("0", [1] * 100)])
def test_short_rows_are_batched_by_number(spark, most_rows, batches):
    """The limit on bytes only holds where there is none on rows."""
    def sizes(parts):
        yield from (pa.RecordBatch.from_pydict({"n": [len(part)]}) for part in parts)

    limits = {"spark.sql.execution.arrow.maxRecordsPerBatch": most_rows, "spark.sql.execution.arrow.maxBytesPerBatch": "1b"}
    before = {key: spark.conf.get(key) for key in limits}
    try:
        for key, value in limits.items():
            spark.conf.set(key, value)
        with short_rows(spark):
            found = [row.n for row in spark.range(0, 100, 1, 1).mapInArrow(sizes, "n bigint").collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == batches


def test_runs_are_not_cut_by_the_bytes_of_a_batch(spark):
    """Bytes are not added up for short samples, and the session's limit on them is back afterwards."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1000b")
    try:
        runs = signals.level_runs(samples_df(spark, [0] * 400 + [1] * 500).coalesce(1)).count()
        assert (runs, spark.conf.get(limit)) == (2, "1000b")
    finally:
        spark.conf.set(limit, before)


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_edges_of_runs_in_pieces(spark, n):
    """Lines that are missing, repeated or out of order, in batches that cut runs to pieces."""
    rng = random.Random(n)
    files = [30, 1, 2, 1, 40]
    levels = [rng.choice([0, 1, 1, 1, None, 2]) if rng.random() < 0.5 else 1 for _ in range(sum(files))]
    samples = samples_df(spark, levels, files=files)
    lines = [row for row in samples.collect() if row.row_no % 7 != 6]
    repeated = lines + [row for row in lines if rng.random() < 0.4]
    rng.shuffle(repeated)
    shuffled = spark.createDataFrame(lines + repeated, samples.schema)
    kept = [row.level or 0 for row in lines]
    places = [(row.file_path, row.row_no) for row in lines]
    want = [places[i] for i in range(len(kept) - n + 1) if (i == 0 or kept[i - 1] == 0) and kept[i:i + n] == [1] * n]
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    try:
        edges = signals.debounced_edges(signals.level_runs(shuffled), n).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert sorted((e.file_path, e.row_no) for e in edges) == sorted(want)
    assert all(e.ts is not None for e in edges)


def test_debounce_one_is_plain_edges(spark):
    norm = signals.normalize_signals(samples_df(spark, [0, 1, 0, 1]))
    assert edge_positions(signals.debounced_edges(norm, 1)) == [1, 3]


def events_df(spark, spec, name="A"):
    """'X10 Y40' -> events of one name; each token in its own file order."""
    rows = []
    for i, tok in enumerate(spec.split()):
        rows.append((name, tok[0], T0 + dt.timedelta(milliseconds=int(tok[1:])), "s", "f.csv", i, MTIME))
    return spark.createDataFrame(
        rows, "name string, io string, ts timestamp_ntz, signal string, file_path string, "
              "row_no int, file_mtime timestamp")


def ms_pairs(df):
    return sorted((int((r.x_time - T0).total_seconds() * 1000), int((r.y_time - T0).total_seconds() * 1000))
                  for r in df.collect())


def ms_open(df):
    return sorted(int((r.x_time - T0).total_seconds() * 1000) for r in df.collect())


def test_fifo_and_lifo_goldens(spark):
    ev = events_df(spark, "Y0 X10 X20 X30 Y40 Y50")
    assert ms_pairs(pairing.pair_events(ev, "fifo")) == [(10, 40), (20, 50)]
    assert ms_open(pairing.open_starts(ev, "fifo")) == [30]
    assert ms_pairs(pairing.pair_events(ev, "lifo")) == [(20, 50), (30, 40)]
    assert ms_open(pairing.open_starts(ev, "lifo")) == [10]


def test_start_sorts_before_end_at_same_time(spark):
    ev = events_df(spark, "Y10 X10")
    assert ms_pairs(pairing.pair_events(ev, "fifo")) == [(10, 10)]


def test_bounds_apply_after_pairing(spark):
    ev = events_df(spark, "X0 Y5 Y50")
    assert ms_pairs(pairing.pair_events(ev, "fifo", min_ms=10)) == []
    assert ms_open(pairing.open_starts(ev, "fifo")) == []


def test_carried_starts_full_and_latest(spark):
    ev = events_df(spark, "Y40 Y50")
    carried = spark.createDataFrame([("A", T0 + dt.timedelta(milliseconds=10)),
                                     ("A", T0 + dt.timedelta(milliseconds=20))],
                                    "name string, x_time timestamp_ntz")
    assert ms_pairs(pairing.pair_events(ev, "lifo", carried)) == [(10, 50), (20, 40)]
    latest = pairing.latest_per_name(carried)
    assert ms_pairs(pairing.pair_events(ev, "lifo", latest)) == [(20, 40)]


def brute_force(seq, policy):
    """Plain queue / stack pairing of (io, t) in order."""
    opened, pairs = [], []
    for io, t in seq:
        if io == "X":
            opened.append(t)
        elif opened:
            pairs.append((opened.pop(0) if policy == "fifo" else opened.pop(), t))
    return sorted(pairs), sorted(opened)


@pytest.mark.parametrize("policy", ["fifo", "lifo"])
def test_pairing_equals_queue_and_stack(spark, policy):
    rng = random.Random(7)
    rows, expected_pairs, expected_open = [], [], []
    for n in range(6):
        name = f"N{n}"
        seq = []
        for f in range(rng.randint(1, 4)):
            times = sorted(rng.randint(0, 50) + 100 * f for _ in range(rng.randint(0, 12)))
            for i, t in enumerate(times):
                io = rng.choice("XXY" if n % 2 else "XYY")
                seq.append((io, t, f, i))
        ordered = sorted(seq, key=lambda e: (e[2], e[1], e[0]))
        p, o = brute_force([(io, t) for io, t, _, _ in ordered], policy)
        expected_pairs += [(name, a, b) for a, b in p]
        expected_open += [(name, a) for a in o]
        for io, t, f, i in seq:
            rows.append((name, io, T0 + dt.timedelta(milliseconds=t), "s", f"f{f}.csv", i,
                         MTIME + dt.timedelta(hours=f)))
    ev = spark.createDataFrame(rows, "name string, io string, ts timestamp_ntz, signal string, "
                                     "file_path string, row_no int, file_mtime timestamp")
    got = sorted((r.name, int((r.x_time - T0).total_seconds() * 1000), int((r.y_time - T0).total_seconds() * 1000))
                 for r in pairing.pair_events(ev, policy).collect())
    got_open = sorted((r.name, int((r.x_time - T0).total_seconds() * 1000))
                      for r in pairing.open_starts(ev, policy).collect())
    assert got == sorted(expected_pairs)
    assert got_open == sorted(expected_open)


def test_signal_map_requires_columns(spark):
    bad = spark.createDataFrame([("a", "x1")], "name string, x string")
    with pytest.raises(SignalMapError):
        signal_sides(bad)


def test_trim_daily_quantiles(spark):
    rows = [("A", T0, v) for v in (10, 20, 30, 40, 50)]
    rows += [("B", T0, 7)] * 3 + [("C", T0, 1), ("C", T0, 2), ("D", T0, 5)]
    df = spark.createDataFrame(rows, "name string, x_time timestamp_ntz, duration_ms bigint")
    kept = trimming.trim_daily_quantiles(df, ["name"], "x_time", "duration_ms")
    assert sorted(r.duration_ms for r in kept.collect()) == [20, 30, 40]
    bounds = trimming.daily_trim_bounds(df, ["name"], "x_time", "duration_ms").filter("name = 'A'").first()
    assert bounds.lower == pytest.approx(10.4) and bounds.upper == pytest.approx(49.6)


def test_model_golden(spark):
    rows = [("a", 1.0), ("a", 1.0), ("a", 2.0), ("b", 2.0), ("b", 3.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "x string, y double").select(
        F.when(F.col("x") == "a", 1.0).when(F.col("x") == "b", 2.0).alias("x"), "y")
    model = condfreq.fit(df, ["x"], ["y"])
    pts = spark.createDataFrame([(1.0,), (2.0,), (9.0,), (None,)], "x0 double")
    proba = {(r.x0, r.y): r.p for r in condfreq.predict_proba(model, pts, ["x0"], ["y"]).collect()}
    assert proba[(1.0, 1.0)] == pytest.approx(3 / 6) and proba[(1.0, 3.0)] == pytest.approx(1 / 6)
    assert proba[(2.0, 2.0)] == pytest.approx(2 / 5) and proba[(2.0, 1.0)] == pytest.approx(1 / 5)
    assert proba[(9.0, 1.0)] == pytest.approx(3 / 8) and proba[(None, 3.0)] == pytest.approx(2 / 8)
    cls = {r.x0: r.y_pred for r in condfreq.predict_class(model, pts, ["x0"], ["y"]).collect()}
    assert cls == {1.0: 1.0, 2.0: 2.0, 9.0: 1.0, None: 1.0}


def test_seventy_levels(spark):
    rows = [(1.0, 3.05), (1.0, 3.45)] + [(2.0, 3.0 + i / 100) for i in range(70)]
    df = spark.createDataFrame(rows, "x double, y double")
    model = condfreq.fit(df, ["x"], ["y"])
    pts = spark.createDataFrame([(1.0,)], "x0 double")
    proba = {round(r.y, 2): r.p for r in condfreq.predict_proba(model, pts, ["x0"], ["y"]).collect()}
    assert len(proba) == 70 and proba[3.05] == pytest.approx(2 / 72) and proba[3.1] == pytest.approx(1 / 72)
    assert condfreq.predict_class(model, pts, ["x0"], ["y"]).first().y_pred == pytest.approx(3.05)


def test_expressions(spark):
    df = spark.createDataFrame([(1,), (26,), (27,), (52,), (53,), (702,)], "p long")
    assert [r.l for r in df.select(page_label(F.col("p")).alias("l")).collect()] == \
        ["A", "Z", "AA", "AA", "BB", "ZZ"]
    names = spark.createDataFrame([(" a/b:c ",), ("  ",), ("　x　",)], "n string")
    assert [r.s for r in names.select(sanitize_name(F.col("n")).alias("s")).collect()] == \
        ["a_b_c", "noname", "x"]
    code = spark.createDataFrame([("102030",), ("1020304",)], "c string")
    parts = [tuple(r) for r in code.select(*category_parts(F.col("c"))).collect()]
    assert parts == [("10", "20", "30"), ("10", "20", "04")]
    times = spark.createDataFrame([("2026/03/05 13:08:22.695",), ("2026-03-05 13:08",), (" 2026-03-05 13:08",),
                                   ("2026-02-30 10:00:00",), ("ERR",), (None,)], "t string")
    parsed = [r.ts for r in times.select(parse_time_text(F.col("t")).alias("ts")).collect()]
    assert parsed[0] == dt.datetime(2026, 3, 5, 13, 8, 22, 695000)
    assert parsed[1] == dt.datetime(2026, 3, 5, 13, 8) and parsed[2:] == [None] * 4
    dec = spark.createDataFrame([(0.07,), (0.1,), (0.0,), (12.0,), (0.0005,), (1.5e-7,), (12345678.5,),
                                 (-3.0,), (1e20,)], "v double")
    assert [r.s for r in dec.select(shortest_decimal_text(F.col("v")).alias("s")).collect()] == \
        ["0.07", "0.1", "0", "12", "0.0005", "0.00000015", "12345678.5", "-3", "100000000000000000000"]


def test_duration_truncates(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 0, 0, 900), dt.datetime(2026, 1, 1, 0, 0, 1, 1800))],
                               "x timestamp_ntz, y timestamp_ntz")
    from linewise.functions import duration_ms
    assert df.select(duration_ms(F.col("x"), F.col("y")).alias("d")).first().d == 1000


def test_pages_without_single_partition(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k").repartition(7)
    paged = paginate(df, [F.col("k").asc_nulls_last()], 2000)
    got = {r.k: r.pages for r in paged.collect()}
    assert got[0] == "A" and got[1999] == "A" and got[2000] == "B" and got[4999] == "C"


def test_recent_files(spark):
    df = spark.createDataFrame([("20260309/a.csv",), ("20260308/a.csv",), ("20261340/a.csv",), ("a.csv",),
                                ("20270101/a.csv",)], "file_path string")
    kept = recent_files(df, 2, dt.datetime(2026, 3, 10, 12, 0))
    assert sorted(r.file_path for r in kept.collect()) == ["20260309/a.csv", "20270101/a.csv"]
    assert recent_files(df, 0, dt.datetime(2026, 3, 10)).count() == 5
