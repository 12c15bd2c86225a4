"""File-selection jobs over a log listing table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.sources import logfiles
from linewise.tables import read_table

RECENT_DAYS = 2
RECENT_NOW = dt.datetime(2026, 1, 20, 12, 0)


def recent_files(spark: SparkSession, tables_dir: str, days: int = RECENT_DAYS,
                 now: dt.datetime = RECENT_NOW) -> DataFrame:
    """Listed files whose path date lies within the last ``days`` days."""
    files = read_table(spark, tables_dir, "log_files")
    return logfiles.recent_files(files, days, now).select("file_path")


def stable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files whose size did not change between the two listings."""
    files = read_table(spark, tables_dir, "log_files")
    before = files.select("file_path", "size_bytes")
    after = files.select("file_path", F.col("size_bytes_recheck").alias("size_bytes"))
    return logfiles.stable_files(before, after).select("file_path")
