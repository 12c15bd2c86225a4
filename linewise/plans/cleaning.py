"""Cleaning cycle histories: daily outlier trimming and its bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.functions.text import pair_file_name
from linewise.operators import trimming
from linewise.session import cut_lineage, new_work_dir
from linewise.sources.sinks import write_named_csv
from linewise.tables import read_table


def trimmed_series(pairs: DataFrame, approx: bool = False) -> DataFrame:
    """Per name, (time, value) = (x_time, duration_ms) inside daily bounds."""
    trim = trimming.trim_daily_quantiles_approx if approx else trimming.trim_daily_quantiles
    kept = trim(pairs, ["name"], "x_time", "duration_ms")
    return kept.select("name", F.col("x_time").alias("time"), F.col("duration_ms").alias("value"))


def write_trimmed(series: DataFrame, out_dir: str, encoding: str = "CP932") -> None:
    """One headed CSV file (time, value) per name, ``out_dir/<sanitized name>.csv``, in order of time.

    Names that differ only in characters that a file name cannot hold share a file.
    """
    write_named_csv(series.select(pair_file_name(F.col("name")).alias("file_name"), "time", "value"), out_dir,
                    ["time", "value"], encoding)


def clean_cycle_times(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Legacy cycle history with each day's extreme durations trimmed.

    Each name's series is also written as a CP932 CSV file under ``out_dir``, or else
    under a new folder in the checkpoint folder.
    """
    series = cut_lineage(trimmed_series(read_table(spark, tables_dir, "legacy_cycles")), "trimmed")
    write_trimmed(series, out_dir or f"{new_work_dir(spark, 'trimmed')}/series")
    return series


def daily_trim_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name and day: rows and the 1st / 99th percentile durations."""
    pairs = read_table(spark, tables_dir, "legacy_cycles")
    return trimming.daily_trim_bounds(pairs, ["name"], "x_time", "duration_ms")


def trim_daily_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trimming with sketch-based percentiles, for very long series."""
    return trimmed_series(read_table(spark, tables_dir, "legacy_cycles"), approx=True)


def daily_summary(series: DataFrame) -> DataFrame:
    """Per name and day of a (name, time, value) series: n, median, p95.

    Percentiles are exact and linear, computed as partial aggregates.
    """
    q = F.percentile(F.col("value"), F.array(F.lit(0.5), F.lit(0.95)))
    return (series.groupBy("name", F.to_date("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("name", "day", "n", F.col("_q")[0].alias("median_ms"),
                    F.col("_q")[1].alias("p95_ms")))


def cycle_time_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily line report: per cycle name and day, the trimmed cycle count,
    median and 95th percentile duration (outliers removed as in
    :func:`clean_cycle_times`)."""
    return daily_summary(trimmed_series(read_table(spark, tables_dir, "legacy_cycles")))


def weekly_drift(series: DataFrame) -> DataFrame:
    """Per name and week (its Monday) of a (name, time, value) series: median, and its change since the week before.

    The week before is the calendar week; if it has no row, the change is null.
    """
    weeks = (series.groupBy("name", F.to_date(F.date_trunc("week", "time")).alias("week"))
             .agg(F.count("*").alias("n"), F.percentile("value", F.lit(0.5)).alias("median_ms")))
    by_name = Window.partitionBy("name").orderBy("week")
    follows = F.lag("week").over(by_name) == F.date_sub("week", 7)
    change = F.col("median_ms") - F.col("prev_median_ms")
    return (weeks.withColumn("prev_median_ms", F.when(follows, F.lag("median_ms").over(by_name)))
            .select("name", "week", "n", "median_ms", "prev_median_ms", change.alias("change_ms"),
                    F.when(F.col("prev_median_ms") > 0, change / F.col("prev_median_ms")).alias("change_ratio")))


def cycle_time_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change of each cycle name's median duration without outliers, to spot wearing stations."""
    return weekly_drift(trimmed_series(read_table(spark, tables_dir, "legacy_cycles")))
