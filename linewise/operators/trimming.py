"""Daily outlier trimming of cycle series.

Per series and calendar day, keep values strictly between the lower and
upper quantile of that day (linear interpolation at position (n - 1) * p).
The day's minimum and maximum therefore always go, and constant days and
days of at most two values vanish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LOWER = 0.01
DEFAULT_UPPER = 0.99


def _days(df: DataFrame, keys: list[str], ts: str, value: str) -> DataFrame:
    return (df.filter(F.col(ts).isNotNull() & F.col(value).isNotNull())
            .withColumn("day", F.to_date(F.col(ts))))


def daily_trim_bounds(df: DataFrame, keys: list[str], ts: str, value: str,
                      lower: float = DEFAULT_LOWER, upper: float = DEFAULT_UPPER) -> DataFrame:
    """Per key and day: n, and the exact lower and upper quantiles."""
    q = F.percentile(F.col(value), F.array(F.lit(lower), F.lit(upper)))
    return (_days(df, keys, ts, value).groupBy(*keys, "day")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(*keys, "day", "n", F.col("q")[0].alias("lower"), F.col("q")[1].alias("upper")))


def trim_daily_quantiles(df: DataFrame, keys: list[str], ts: str, value: str,
                         lower: float = DEFAULT_LOWER, upper: float = DEFAULT_UPPER) -> DataFrame:
    """Rows strictly inside their day's exact quantile bounds.

    One array ``percentile`` per (key, day) gives both bounds. It is a
    partial aggregate (value counts merge map-side), so a hot day costs
    memory per distinct value rather than per row; the bounds are joined
    back to the rows on (key, day), where adaptive execution can split a
    skewed key.
    """
    days = _days(df, keys, ts, value)
    q = F.percentile(F.col(value), F.array(F.lit(lower), F.lit(upper)))
    bounds = days.groupBy(*keys, "day").agg(q.alias("_q"))
    return (days.join(bounds, [*keys, "day"])
            .filter((F.col(value) > F.col("_q")[0]) & (F.col(value) < F.col("_q")[1]))
            .drop("_q", "day"))


def trim_daily_quantiles_approx(df: DataFrame, keys: list[str], ts: str, value: str,
                                lower: float = DEFAULT_LOWER, upper: float = DEFAULT_UPPER,
                                accuracy: int = 10_000) -> DataFrame:
    """Like :func:`trim_daily_quantiles` with sketch-based bounds.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error about 1 / ``accuracy``) and merges partial summaries map-side, so
    a very long day costs memory proportional to the sketch, not the day.
    The bounds are joined back to the rows on (key, day).
    """
    days = _days(df, keys, ts, value)
    bounds = (days.groupBy(*keys, "day")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.percentile_approx(F.col(value), [lower, upper], accuracy).alias("_q")))
    return (days.join(bounds, [*keys, "day"])
            .filter((F.col("_n") > 2) & (F.col(value) > F.col("_q")[0])
                    & (F.col(value) < F.col("_q")[1]))
            .drop("_q", "_n", "day"))
