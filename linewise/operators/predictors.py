"""How values of two columns meet, for many column pairs at once, and how well one predicts the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.operators.condfreq import as_number
from linewise.session import cut_lineage

PAIR = ["x_column", "y_column"]


def pair_counts(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """How many rows hold x in ``x_column`` and y in ``y_column``: the pair's columns, x, y and n.

    ``pairs`` names the column pairs. Rows without a number in either column are left out. The plan has one expression
    per column, not per pair: each row's numbers are unfolded twice, and combinations that are not asked for
    are dropped before the counting.
    """
    pairs = cut_lineage(pairs.select(*PAIR), "pairs")           # a written table, so that its size decides the join
    names = [r[0] for r in pairs.select("x_column").union(pairs.select("y_column")).distinct().orderBy("x_column").collect()]
    if not names:
        return df.sparkSession.createDataFrame([], "x_column string, y_column string, x double, y double, n bigint")
    cells = F.array(*[F.struct(F.lit(name).alias("column"), as_number(df, name).alias("value")) for name in names])
    numbers = df.select(F.filter(cells, lambda cell: cell["value"].isNotNull()).alias("cells"))
    met = numbers.select("cells", F.explode("cells").alias("a")).select("a", F.explode("cells").alias("b"))
    met = met.select(F.col("a.column").alias("x_column"), F.col("b.column").alias("y_column"),
                     F.col("a.value").alias("x"), F.col("b.value").alias("y"))
    return met.join(pairs, PAIR, "left_semi").groupBy(*PAIR, "x", "y").agg(F.count(F.lit(1)).alias("n"))


def _two_most_frequent(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: the most frequent y with its count (``y``, ``n``) and the next one's (``y2``, ``n2``; 0 if there is none).

    Of equally frequent values the smaller comes first.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("n").desc(), "y"))
    ranked = counts.select(*keys, "y", "n", place.alias("place")).where("place <= 2")
    at = lambda i, c: F.max(F.when(F.col("place") == i, F.col(c)))
    return ranked.groupBy(*keys).agg(at(1, "y").alias("y"), at(1, "n").alias("n"), at(2, "y").alias("y2"),
                                     F.coalesce(at(2, "n"), F.lit(0)).alias("n2"))


def _stays_first() -> Column:
    """Whether the most frequent value is still first among the other rows, seen from a row that holds it."""
    return (F.col("n") - 1 > F.col("n2")) | ((F.col("n") - 1 == F.col("n2")) & (F.col("n2") > 0) & (F.col("y") < F.col("y2")))


def predictor_scores(counts: DataFrame) -> DataFrame:
    """How often x predicts y, each row being predicted from all others: n, hits, base_hits and gain per column pair.

    The prediction is the most frequent y among the other rows with the same x, or among all other rows if there is none; ties
    go to the smallest y. ``base_hits`` leaves x out of account. ``gain`` is (hits - base_hits) / n.

    Leaving a row out lowers only the count of its own y. So just rows with the most frequent y can be
    hits, and they are, all of them, if that value stays ahead of the second without one of them.
    """
    by_pair = counts.groupBy(*PAIR, "y").agg(F.sum("n").alias("n"))
    base = _two_most_frequent(by_pair, PAIR).select(
        *PAIR, F.when(_stays_first(), F.col("y")).alias("usual"), F.when(_stays_first(), F.col("n")).otherwise(0).alias("base_hits"))
    by_x = _two_most_frequent(counts, [*PAIR, "x"])
    alone = (F.col("n") == 1) & (F.col("n2") == 0)
    hits = by_x.select(*PAIR, F.when(_stays_first(), F.col("n")).otherwise(0).alias("hits"), F.when(alone, F.col("y")).alias("lone_y"))
    # Rows that are the only ones with their x are predicted from the whole pair; they are counted by y before they meet it.
    hits = hits.groupBy(*PAIR, "lone_y").agg(F.sum("hits").alias("hits"), F.count("lone_y").alias("lone"))
    found = hits.join(base, PAIR).groupBy(*PAIR).agg(
        (F.sum("hits") + F.sum(F.when(F.col("lone_y") == F.col("usual"), F.col("lone")).otherwise(0))).alias("hits"),
        F.max("base_hits").alias("base_hits"))
    return (found.join(by_pair.groupBy(*PAIR).agg(F.sum("n").alias("n")), PAIR)
            .select(*PAIR, "n", "hits", "base_hits", ((F.col("hits") - F.col("base_hits")) / F.col("n")).alias("gain")))
