"""Trimmed cycle series that follow the detector, run by run.

The detector keeps every run's pairs. After a run, only the days on which a
series has gained pairs are trimmed anew, from all pairs of the day, and only the
CSV files of these series are replaced. Beside the detector's own files, a run folder then holds::

    days.parquet      series and days trimmed anew by this run
    trimmed.parquet   what is left of these days (series, day, time, value)
    _TRIMMED          written once the series' CSV files are in place
    series_csv/<series>.csv   (beside the run folders) the current series

What holds for a day is the work of the last run that trimmed it. A refresh that was
interrupted has no marker and is done again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.text import sanitize_name
from linewise.operators import trimming
from linewise.plans import incremental
from linewise.plans.cycles import DEFAULT_RUN_CUT
from linewise.session import new_work_dir
from linewise.sources.sinks import write_named_csv
from linewise.tables import read_table

MARKER = "_TRIMMED"
SERIES_DIR = "series_csv"
SERIES_DAY = ["series", "day"]


def _values(pairs: DataFrame) -> DataFrame:
    """Pairs as values of their series, dated by their start in milliseconds."""
    time = F.substring(F.col("x_time").cast("string"), 1, 23).cast("timestamp_ntz")     # cut as text: no zone has a say
    return (pairs.select(sanitize_name(F.col("name")).alias("series"), time.alias("time"), F.col("duration_ms").alias("value"))
            .withColumn("day", F.to_date("time")))


def _refresh_run(spark: SparkSession, state_dir: str, runs: list[str]) -> None:
    """Trim the days that the last of ``runs`` has added pairs to, and replace the files of their series."""
    run = runs[-1]
    _values(spark.read.parquet(f"{run}/pairs.parquet")).select(*SERIES_DAY).distinct().write.mode("overwrite").parquet(f"{run}/days.parquet")
    days = spark.read.parquet(f"{run}/days.parquet")
    first, last = days.agg(F.min("day"), F.max("day")).first()
    if first is not None:
        # The range of days reaches the scan, so that files of other weeks are passed over.
        since, until = (dt.datetime.combine(day, dt.time()) for day in (first, last + dt.timedelta(days=1)))
        pairs = spark.read.parquet(*[f"{r}/pairs.parquet" for r in runs]).where(
            (F.col("x_time") >= F.lit(since).cast("timestamp_ntz")) & (F.col("x_time") < F.lit(until).cast("timestamp_ntz")))
        again = _values(pairs).join(days, SERIES_DAY, "left_semi")
        (trimming.trim_daily_quantiles(again, ["series"], "time", "value").withColumn("day", F.to_date("time"))
         .write.mode("overwrite").parquet(f"{run}/trimmed.parquet"))
        changed = _current(spark, runs).join(days.select("series").distinct(), "series", "left_semi")
        write_named_csv(changed.select(F.concat("series", F.lit(".csv")).alias("file_name"), "time", "value"),
                        f"{state_dir.rstrip('/')}/{SERIES_DIR}", ["time", "value"])
    incremental.mark(spark, run, MARKER)


def _current(spark: SparkSession, runs: list[str]) -> DataFrame:
    """The trimmed values that hold after ``runs``."""
    numbered = [(run, F.lit(incremental.run_number(run)).alias("run")) for run in runs]
    days = trimmed = None
    for run, number in numbered:
        if incremental.marked(spark, run, "trimmed.parquet"):
            run_days = spark.read.parquet(f"{run}/days.parquet").select(*SERIES_DAY, number)
            run_values = spark.read.parquet(f"{run}/trimmed.parquet").select(*SERIES_DAY, "time", "value", number)
            days = run_days if days is None else days.union(run_days)
            trimmed = run_values if trimmed is None else trimmed.union(run_values)
    if trimmed is None:
        return spark.createDataFrame([], "series string, time timestamp_ntz, value bigint")
    latest = days.groupBy(*SERIES_DAY).agg(F.max("run").alias("run"))
    return trimmed.join(latest, [*SERIES_DAY, "run"], "left_semi").select("series", "time", "value")


def refresh_series(spark: SparkSession, state_dir: str) -> DataFrame:
    """Bring the trimmed series up to date with the detector's runs in ``state_dir``; returns all of them.

    Rows are ``series`` (file name without '.csv'), ``time`` and ``value`` (duration in ms), repeats kept. The result
    does not depend on how the log files were split into runs.
    """
    runs = incremental.committed_runs(spark, state_dir)
    for i, run in enumerate(runs):
        if not incremental.marked(spark, run, MARKER):
            _refresh_run(spark, state_dir, runs[:i + 1])
    return _current(spark, runs)


def trimmed_series_refresh(spark: SparkSession, tables_dir: str, cut: dt.datetime = DEFAULT_RUN_CUT) -> DataFrame:
    """From signal samples to trimmed cycle series, in one run for files modified before ``cut`` and one for the rest."""
    state_dir = new_work_dir(spark, "series")
    samples, signal_map = (read_table(spark, tables_dir, name) for name in ("signal_samples", "signal_map"))
    early = F.col("file_mtime") < F.lit(cut).cast("timestamp")
    for part in (samples.where(early), samples.where(~early)):
        incremental.run_on_samples(spark, part, signal_map, state_dir)
        refresh_series(spark, state_dir)
    return refresh_series(spark, state_dir)
