"""Line reports on stations: when their machines ran and when they stood still."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.times import parse_time_text
from linewise.operators.coverage import utilization, wall_ms
from linewise.operators.signal_map import check_signal_map
from linewise.plans.cycles import detect_cycles
from linewise.session import cut_lineage
from linewise.tables import read_table


def observed_stretches(samples: DataFrame, signal_map: DataFrame) -> DataFrame:
    """When each cycle name was logged: the time span of every file that holds one of its start signals.

    Returns name, start_ms and end_ms, once per name and file. Files without a readable time are left out.
    """
    time = wall_ms(parse_time_text(F.col("time_text")))
    logged = cut_lineage(samples.groupBy("file_path", "signal").agg(F.min(time).alias("start_ms"), F.max(time).alias("end_ms")), "logged")
    spans = logged.groupBy("file_path").agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")).where("start_ms is not null")
    starts = signal_map.select("name", F.col("x").alias("signal")).where("signal is not null").distinct()
    return (logged.select("file_path", "signal").join(starts, "signal").select("name", "file_path").distinct()
            .join(spans, "file_path").select("name", "start_ms", "end_ms"))


def station_utilization(spark: SparkSession, tables_dir: str, max_ms: int = 600_000) -> DataFrame:
    """Per cycle name and day: logged time, the share of it in which a cycle ran, and the longest stop.

    Ends close the newest open start. Cycles longer than ``max_ms`` are taken for missed ends and do not count.
    """
    samples, signal_map = read_table(spark, tables_dir, "signal_samples"), check_signal_map(read_table(spark, tables_dir, "signal_map"))
    cycles = detect_cycles(samples, signal_map, "lifo").select("name", wall_ms(F.col("x_time")).alias("start_ms"), wall_ms(F.col("y_time")).alias("end_ms"))
    return utilization(observed_stretches(samples, signal_map), cycles.where(F.col("end_ms") - F.col("start_ms") <= max_ms))
