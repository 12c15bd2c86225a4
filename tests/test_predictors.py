"""Predictions of each row from all others, against a plain count; the rows are random."""

from __future__ import annotations

import random
from collections import Counter

from linewise.operators.predictors import pair_counts, predictor_scores


def guess(values):
    counts = Counter(values)
    return min(counts, key=lambda v: (-counts[v], v)) if counts else None


def test_scores_equal_leaving_each_row_out(spark):
    rng = random.Random(6)
    tables = {}
    for size in (1, 2, 3, 5, 9, 40):
        for _ in range(3):
            tables[f"t{len(tables)}"] = [(rng.choice([None, *range(4)]), rng.choice([None, 0, 1, 1, 2])) for _ in range(size)]
    width = max(map(len, tables.values()))
    names = [f"{t}.{side}" for t in tables for side in "xy"]
    rows = [tuple(float(v) if v is not None else None for t in tables for v in (tables[t][i] if i < len(tables[t]) else (None, None)))
            for i in range(width)]
    df = spark.createDataFrame(rows, ", ".join(f"`{n}` double" for n in names))
    pairs = spark.createDataFrame([(f"{t}.x", f"{t}.y") for t in tables], "x_column string, y_column string")
    found = {r.x_column[:-2]: (r.n, r.hits, r.base_hits) for r in predictor_scores(pair_counts(df, pairs)).collect()}
    expected = {}
    for t, cells in tables.items():
        full = [(x, y) for x, y in cells if x is not None and y is not None]
        hits = base = 0
        for i, (x, y) in enumerate(full):
            others = full[:i] + full[i + 1:]
            usual = guess([b for _, b in others])
            same = guess([b for a, b in others if a == x])
            base += usual == y
            hits += (usual if same is None else same) == y
        if full:
            expected[t] = (len(full), hits, base)
    assert found == expected
    assert predictor_scores(pair_counts(df, pairs.limit(0))).count() == 0
