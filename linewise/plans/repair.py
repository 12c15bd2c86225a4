"""Repair cycles that log files copied late have spoilt.

The detector takes files in the order of their modification times. A file that was copied late
is read after newer ones, so that edges between files are missed or invented and starts meet the wrong ends.
Here the same rules are applied in the order in which things happened, and both results are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.times import duration_ms, parse_time_text
from linewise.operators import pairing
from linewise.operators.signal_map import check_signal_map
from linewise.plans.cycles import detect_cycles, signal_events
from linewise.session import cut_lineage, new_work_dir
from linewise.tables import read_table

PAIR_KEY = ["name", "x_time", "y_time"]


def in_content_order(samples: DataFrame) -> DataFrame:
    """Samples whose ``file_mtime`` is the earliest readable time in their file, which then decides the order of files.

    Files without a readable time come last.
    """
    never = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    begins = samples.groupBy("file_path").agg(F.coalesce(F.min(parse_time_text(F.col("time_text"))), never).alias("file_mtime"))
    return samples.drop("file_mtime").join(begins, "file_path")


def in_time_order(events: DataFrame) -> DataFrame:
    """Events that pairing takes by time alone: their day stands in for their file.

    A name's running sums are thus worked out day by day, and no task holds all events of a busy name.
    """
    day = F.to_date("ts")
    return events.withColumn("file_mtime", day.cast("timestamp_ntz")).withColumn("file_path", day.cast("string"))


def repaired_pairs(samples: DataFrame, signal_map: DataFrame) -> DataFrame:
    """FIFO pairs in the order of the logged times, whenever the files were copied. No duration is negative."""
    events = cut_lineage(signal_events(in_content_order(samples), signal_map), "events")
    return pairing.pair_events(in_time_order(events), "fifo")


def pair_changes(recorded: DataFrame, repaired: DataFrame) -> DataFrame:
    """Pairs (name, x_time, y_time) that the two tables hold a different number of times.

    ``recorded`` with each pair's number set to ``n_repaired`` is exactly ``repaired``.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = (recorded.select(*PAIR_KEY, one.alias("recorded"), none.alias("repaired"))
            .union(repaired.select(*PAIR_KEY, none, one)))
    return (both.groupBy(*PAIR_KEY).agg(F.sum("recorded").alias("n_recorded"), F.sum("repaired").alias("n_repaired"))
            .where("n_recorded <> n_repaired")
            .select(*PAIR_KEY, duration_ms(F.col("x_time"), F.col("y_time")).alias("duration_ms"), "n_recorded", "n_repaired"))


def late_file_repair(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Recorded cycles that late files have spoilt, and those that should replace them.

    All repaired pairs are saved as a Parquet table at ``out_path``, or else in a new folder in the checkpoint folder.
    """
    samples = read_table(spark, tables_dir, "signal_samples")
    signal_map = check_signal_map(read_table(spark, tables_dir, "signal_map"))
    out_path = out_path or f"{new_work_dir(spark, 'repaired')}/pairs.parquet"
    repaired_pairs(samples, signal_map).write.mode("overwrite").parquet(out_path)
    return pair_changes(detect_cycles(samples, signal_map), spark.read.parquet(out_path))
