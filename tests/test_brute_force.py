"""Jobs without a SQL restatement, checked against plain Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import functions as F
from linewise.plans import cycles, model
from linewise.tables import read_table

CUT = dt.datetime(2026, 1, 20, tzinfo=dt.timezone.utc)


def _python_two_run_lifo(events, carried):
    """Stack pairing in two runs, carrying only the newest open start."""
    by_name = defaultdict(list)
    for e in events:
        by_name[e["name"]].append(e)
    seeds = {}
    for name, t in carried:
        seeds[name] = max(seeds.get(name, t), t)
    pairs = Counter()
    names = set(by_name) | set(seeds)
    for name in names:
        evs = sorted(by_name.get(name, []),
                     key=lambda e: (e["file_mtime"], e["file_path"], e["ts"], e["io"], e["signal"], e["row_no"]))
        stack = [seeds[name]] if name in seeds else []
        first = [e for e in evs if e["file_mtime"] < CUT]
        second = [e for e in evs if e["file_mtime"] >= CUT]
        for run in (first, second):
            for e in run:
                if e["io"] == "X":
                    stack.append(e["ts"])
                elif stack:
                    pairs[(name, stack.pop(), e["ts"])] += 1
            stack = [max(stack)] if stack else []
    return pairs


def test_two_run_latest_only_lifo(spark, sf001):
    samples = read_table(spark, sf001, "signal_samples")
    smap = read_table(spark, sf001, "signal_map")
    events = [r.asDict() for r in cycles.signal_events(samples, smap).collect()]
    for e in events:
        e["file_mtime"] = e["file_mtime"].replace(tzinfo=dt.timezone.utc) if e["file_mtime"].tzinfo is None \
            else e["file_mtime"]
    carried = [(r.name, r.x_time) for r in
               cycles.readable_starts(read_table(spark, sf001, "carried_starts")).collect()]
    want = _python_two_run_lifo(events, carried)
    got = Counter((r.name, r.x_time, r.y_time) for r in cycles.cycle_times_lifo_latest(spark, sf001).collect())
    assert got == want


def _held_edges(samples, n):
    """Edges whose signal then stays at 1 for n samples, with the file of the n-th; in plain Python."""
    series = defaultdict(dict)
    for r in samples:
        series[r.signal][(r.file_mtime.replace(tzinfo=dt.timezone.utc), r.file_path, r.row_no)] = (r.level or 0, r.ts)
    for signal, rows in series.items():
        places = sorted(rows)
        levels = [0] + [rows[p][0] for p in places]
        for i, place in enumerate(places):
            if levels[i] == 0 and levels[i + 1:i + 1 + n] == [1] * n and rows[place][1]:
                yield signal, place, places[i + n - 1], rows[place][1]


def test_split_sizes_and_determinism(spark, sf001):
    df = read_table(spark, sf001, "measurements")
    a = {r.work_id: r.split for r in model.split_units(df, "work_id", seed=1).collect()}
    b = {r.work_id: r.split for r in model.split_units(df.repartition(7), "work_id", seed=1).collect()}
    c = {r.work_id: r.split for r in model.split_units(df, "work_id", seed=2).collect()}
    n = df.select("work_id").distinct().count()
    assert len(a) == n and sum(v == "train" for v in a.values()) == int(0.9 * n)
    assert a == b and a != c


def test_holdout_predictions_match_pandas(spark, sf001):
    seed = 11
    got = model.holdout_predictions(spark, sf001, seed=seed).toPandas()
    df = read_table(spark, sf001, "measurements")
    split = model.split_units(df, "work_id", seed=seed).toPandas()
    rows = df.select("work_id", F.col(model.SETTING).alias("x"), F.col(model.GAP).alias("y")).toPandas()
    rows = rows.merge(split, on="work_id")
    train = rows[(rows.split == "train") & rows.x.notna() & rows.y.notna()]
    counts = train.groupby(["x", "y"]).size().reset_index(name="n")
    best = (counts.sort_values(["x", "n", "y"], ascending=[True, False, True])
            .drop_duplicates("x").set_index("x")["y"].to_dict())
    marg = train.groupby("y").size().reset_index(name="n").sort_values(["n", "y"], ascending=[False, True])
    mode = marg.iloc[0]["y"]
    test = rows[(rows.split == "test") & rows.x.notna()]
    want = Counter((int(w), float(x), float(best.get(x, mode))) for w, x in zip(test.work_id, test.x))
    have = Counter((int(w), float(x), float(p)) for w, x, p in zip(got.work_id, got.x, got.pred))
    assert have == want
    assert all(isinstance(p, str) and not p.endswith(".0") for p in got.pred)
    assert len(pd.unique(got.work_id)) <= len(test)


def test_approximate_trim_keeps_rows_between_value_bounds(spark, sf001):
    from linewise.plans import cleaning
    legacy = read_table(spark, sf001, "legacy_cycles").toPandas().dropna(subset=["x_time", "duration_ms"])
    legacy["day"] = legacy.x_time.dt.date
    kept = cleaning.trim_daily_quantiles_approx(spark, sf001).toPandas()
    kept["day"] = kept.time.dt.date
    for (name, day), group in legacy.groupby(["name", "day"]):
        values = sorted(group.duration_ms)
        out = sorted(kept[(kept.name == name) & (kept.day == day)].value)
        if len(values) <= 2:
            assert out == []
            continue
        # The kept rows are exactly those strictly between two values of the group.
        if out:
            lo_candidates = [v for v in values if v < out[0]]
            hi_candidates = [v for v in values if v > out[-1]]
            assert lo_candidates and hi_candidates
            lo, hi = max(lo_candidates), min(hi_candidates)
            assert out == [v for v in values if lo < v < hi]
