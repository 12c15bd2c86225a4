"""Time covered by stretches that may overlap, per name and day.

Stretches are cut at midnight and become steps: +1 where one begins, -1 where it
ends. Steps at the same millisecond are added up before any sort, so a day has a
bounded number of them however many stretches it holds. The running sums then tell
what is covered between two steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 24 * 60 * 60 * 1000


def wall_ms(ts: Column) -> Column:
    """Whole milliseconds of a zone-less time since 1970."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def _steps(stretches: DataFrame, kind: str) -> DataFrame:
    day = F.explode(F.sequence(F.floor(F.col("start_ms") / DAY_MS), F.floor((F.col("end_ms") - 1) / DAY_MS)))
    cut = (stretches.where("end_ms > start_ms").select("name", "start_ms", "end_ms", day.alias("day"))
           .select("name", "day", F.greatest("start_ms", F.col("day") * DAY_MS).alias("begin"),
                   F.least("end_ms", (F.col("day") + 1) * DAY_MS).alias("end")))
    ends = F.explode(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("step")),
                             F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"))))
    steps = cut.select("name", "day", ends.alias("e")).select("name", "day", "e.*")
    other = "busy" if kind == "observed" else "observed"
    return steps.select("name", "day", "at", F.col("step").alias(kind), F.lit(0).alias(other))


def utilization(observed: DataFrame, busy: DataFrame) -> DataFrame:
    """Per name and day with observed time: how much of it was busy, and the longest stop.

    Both frames have ``name``, ``start_ms`` and ``end_ms`` (see :func:`wall_ms`). Overlapping and touching
    stretches count once, empty ones not at all, and busy time outside observed time is left
    out. A stop is an unbroken stretch of a day that is observed and not busy.
    """
    steps = (_steps(observed, "observed").unionByName(_steps(busy, "busy"))
             .groupBy("name", "day", "at").agg(F.sum("observed").alias("observed"), F.sum("busy").alias("busy")))
    in_day = Window.partitionBy("name", "day").orderBy("at")
    parts = steps.select("name", "day", "at", (F.lead("at").over(in_day) - F.col("at")).alias("ms"),
                         (F.sum("observed").over(in_day) > 0).alias("seen"), (F.sum("busy").over(in_day) > 0).alias("runs"))
    stopped = F.col("seen") & ~F.col("runs")
    # The parts of one stop follow each other, so no other part is counted between them.
    parts = parts.withColumn("stop", F.sum(F.when(stopped, 0).otherwise(1)).over(in_day))

    def total(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col("ms"))), F.lit(0))

    return (parts.groupBy("name", "day", "stop")
            .agg(total(F.col("seen")).alias("seen"), total(F.col("seen") & F.col("runs")).alias("runs"), total(stopped).alias("stopped"))
            .groupBy("name", "day")
            .agg(F.sum("seen").alias("observed_ms"), F.sum("runs").alias("busy_ms"), F.max("stopped").alias("longest_stop_ms"))
            .where("observed_ms > 0")
            .select("name", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("day"), "observed_ms", "busy_ms",
                    (F.col("busy_ms") / F.col("observed_ms")).alias("utilization"), "longest_stop_ms"))
