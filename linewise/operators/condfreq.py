"""Smoothed conditional-frequency models P(Y | X) as aggregates and joins.

Fitting is a grouped count; scoring is a join. For a key x and level y:
``p = (n_xy + alpha) / (n_x + alpha * K)`` with K the number of observed Y
levels; a key never seen in training gets the marginal
``(N_y + alpha) / (N + alpha * K)``. Keys match by exact equality, with no
binning. The model is a set of small tables (counts per key and level,
totals per key, the marginal), never collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.text import numeric_value

#: Parts that the keys of one target are spread over when each meets all levels.
KEY_PARTS = 32


def as_number(df: DataFrame, column: str) -> Column:
    """A column as double: NaN and non-numeric text become null."""
    dtype = dict(df.dtypes)[column]
    c = F.col(f"`{column}`")
    if dtype == "string":
        return numeric_value(c)
    v = c.cast("double")
    return F.when(~F.isnan(v), v)


def clean_rows(df: DataFrame, x_cols: list[str], y_cols: list[str]) -> DataFrame:
    """Rows with a number in every key and target column; others dropped.

    Columns are renamed ``x0..``, ``y0..`` so names with dots or spaces
    need no quoting downstream.
    """
    sel = ([as_number(df, c).alias(f"x{i}") for i, c in enumerate(x_cols)]
           + [as_number(df, c).alias(f"y{i}") for i, c in enumerate(y_cols)])
    out = df.select(*sel)
    return out.dropna(subset=[f"x{i}" for i in range(len(x_cols))]
                      + [f"y{i}" for i in range(len(y_cols))])


def condfreq_counts(rows: DataFrame, keys: list[str], y: str) -> DataFrame:
    """Joint counts n per (keys, y) and totals n_x per key."""
    counts = rows.groupBy(*keys, y).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("n_x", F.sum("n").over(Window.partitionBy(*keys)))


def _level_counts(rows: DataFrame, y: str) -> DataFrame:
    """Levels of y with n_level, and the totals n_total (rows) and k_levels (levels).

    The totals are one row, joined to the levels; many levels stay spread over tasks.
    """
    levels = rows.groupBy(y).agg(F.count(F.lit(1)).alias("n_level"))
    totals = levels.agg(F.sum("n_level").alias("n_total"), F.count(F.lit(1)).alias("k_levels"))
    return levels.crossJoin(F.broadcast(totals))


def condfreq_marginal(rows: DataFrame, y: str, alpha: float = 1.0) -> DataFrame:
    """Levels of y with their count n and smoothed probability p."""
    p = (F.col("n_level") + alpha) / (F.col("n_total") + alpha * F.col("k_levels"))
    return _level_counts(rows, y).select(y, F.col("n_level").alias("n"), p.alias("p"))


def fit(df: DataFrame, x_cols: list[str], y_cols: list[str], alpha: float = 1.0) -> DataFrame:
    """Fitted counts of every target, one long table.

    Columns: target, x0.. (key parts), y, n (count at key and level),
    n_x (count at key), k_levels (levels of the target), n_total (rows),
    n_level (count at level), alpha. (Spark names are case-insensitive, so
    the totals cannot be called N and K next to n.) Rows with a null in any key or target are dropped for
    all targets alike. Save it as a table; scoring needs nothing else.
    """
    rows = clean_rows(df, x_cols, y_cols)
    keys = [f"x{i}" for i in range(len(x_cols))]
    parts = []
    for i, target in enumerate(y_cols):
        y = f"y{i}"
        counts = condfreq_counts(rows, keys, y).withColumnRenamed(y, "y")
        marg = _level_counts(rows, y).withColumnRenamed(y, "y")
        parts.append(counts.join(marg, "y").withColumn("target", F.lit(target)))
    model = reduce(lambda a, b: a.unionByName(b), parts)
    return model.withColumn("alpha", F.lit(float(alpha)))


def each_with_all(keys: DataFrame, levels: DataFrame, on: list[str]) -> DataFrame:
    """Every row of ``keys`` with every row of ``levels`` that is equal in the columns ``on``.

    These columns may hold few values. The keys are therefore spread over ``KEY_PARTS`` parts, and each part gets
    its own copy of the levels, which are far fewer than the rows of the result.
    """
    part = F.pmod(F.xxhash64(*keys.columns), F.lit(KEY_PARTS)).cast("int").alias("part")
    copies = F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))).alias("part")
    return keys.select("*", part).join(levels.select("*", copies), [*on, "part"]).drop("part")


def _levels(model: DataFrame) -> DataFrame:
    return model.select("target", "y", "n_level", "n_total", "k_levels", "alpha").distinct()


def _seen_keys(model: DataFrame, keys: list[str]) -> DataFrame:
    return model.select("target", *keys, "n_x").distinct()


def model_distribution(model: DataFrame, keys: list[str]) -> DataFrame:
    """The fitted distribution: every seen key x every level, plus marginal.

    Columns: target, marginal, keys..., y, p. The key-by-level grid is an
    equi-join on target (keys times levels is the size of the answer).
    """
    levels = _levels(model)
    seen = _seen_keys(model, keys)
    grid = (each_with_all(seen, levels, ["target"])
            .join(model.select("target", *keys, "y", "n"), ["target", *keys, "y"], "left"))
    cond = grid.select("target", F.lit(False).alias("marginal"), *keys, "y",
                       ((F.coalesce("n", F.lit(0)) + F.col("alpha"))
                        / (F.col("n_x") + F.col("alpha") * F.col("k_levels"))).alias("p"))
    marg = levels.select("target", F.lit(True).alias("marginal"),
                         *[F.lit(None).cast("double").alias(k) for k in keys], "y",
                         ((F.col("n_level") + F.col("alpha"))
                          / (F.col("n_total") + F.col("alpha") * F.col("k_levels"))).alias("p"))
    return cond.unionByName(marg)


def _points_per_target(points: DataFrame, keys: list[str], targets: list[str]) -> DataFrame:
    """Distinct key values, one row per target (an unpivot, not a join)."""
    pts = points.select(*keys).distinct()
    return pts.select(F.explode(F.array(*[F.lit(t) for t in targets])).alias("target"), *keys)


def predict_proba(model: DataFrame, points: DataFrame, keys: list[str],
                  targets: list[str]) -> DataFrame:
    """Distribution of each target at each row of ``points`` (key columns).

    A key seen in training gets its smoothed conditional distribution; an
    unseen or null key gets the marginal.
    """
    levels = _levels(model)
    seen = _seen_keys(model, keys)
    scored = _points_per_target(points, keys, targets).join(seen, ["target", *keys], "left")
    grid = each_with_all(scored, levels, ["target"]).join(
        model.select("target", *keys, "y", "n"), ["target", *keys, "y"], "left")
    p_cond = (F.coalesce("n", F.lit(0)) + F.col("alpha")) / (F.col("n_x") + F.col("alpha") * F.col("k_levels"))
    p_marg = (F.col("n_level") + F.col("alpha")) / (F.col("n_total") + F.col("alpha") * F.col("k_levels"))
    return grid.select("target", *keys, "y",
                       F.when(F.col("n_x").isNotNull(), p_cond).otherwise(p_marg).alias("p"))


def predict_class(model: DataFrame, points: DataFrame, keys: list[str],
                  targets: list[str]) -> DataFrame:
    """Most probable level per target and key; ties go to the smallest level.

    For a seen key the most frequent level wins; an unseen or null key gets
    the marginal's most frequent level. No dense key-by-level grid is built.
    """
    best_seen = (model.groupBy("target", *keys)
                 .agg(F.min_by("y", F.struct(-F.col("n"), F.col("y"))).alias("y_seen")))
    mode = (_levels(model).groupBy("target")
            .agg(F.min_by("y", F.struct(-F.col("n_level"), F.col("y"))).alias("y_mode")))
    scored = (_points_per_target(points, keys, targets)
              .join(mode, "target").join(best_seen, ["target", *keys], "left"))
    return scored.select("target", *keys, F.coalesce("y_seen", "y_mode").alias("y_pred"))
