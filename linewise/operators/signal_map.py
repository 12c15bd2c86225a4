"""The signal map: which signal starts (x) and ends (y) each cycle name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions.text import pair_file_name

REQUIRED_MAP_COLUMNS = ("name", "x", "y")


class SignalMapError(ValueError):
    """The signal map lacks a required column."""


def check_signal_map(signal_map: DataFrame) -> DataFrame:
    """Fail unless the map has name, x and y columns; cast signals to text."""
    missing = [c for c in REQUIRED_MAP_COLUMNS if c not in signal_map.columns]
    if missing:
        raise SignalMapError(f"signal map lacks column(s): {', '.join(missing)}")
    return signal_map.select(F.col("name").cast("string"), F.col("x").cast("string"),
                             F.col("y").cast("string"))


def signal_sides(signal_map: DataFrame) -> DataFrame:
    """One row per map row and side with a signal: name, io ('X'/'Y'), signal.

    Signals keep their exact text (no trimming, no case change); repeated map
    rows give repeated rows, so they later give repeated events.
    """
    m = check_signal_map(signal_map)
    return (m.unpivot(["name"], ["x", "y"], "side", "signal")
            .filter(F.col("signal").isNotNull())
            .select("name", F.upper("side").alias("io"), "signal"))


def mapped_signals(signal_map: DataFrame) -> DataFrame:
    """Distinct signals used by any map row (the scan's projection)."""
    return signal_sides(signal_map).select("signal").distinct()


def edges_to_events(edges: DataFrame, sides: DataFrame) -> DataFrame:
    """Fan each edge out to every (name, side) using its signal.

    Edges without a readable time give no events. The map is small next to
    the edges; the planner broadcasts it when its measured size allows.
    ``edge_mtime`` and ``edge_path`` are kept if the edges have them.
    """
    timed = edges.filter(F.col("ts").isNotNull())
    return (timed.join(sides, "signal")
            .select("name", "io", "ts", "signal", "file_path", "row_no", "file_mtime",
                    *[c for c in ("edge_mtime", "edge_path") if c in edges.columns]))


def pair_file_names(signal_map: DataFrame) -> DataFrame:
    """Output file of each distinct cycle name, flagging shared file names."""
    names = check_signal_map(signal_map).select("name").filter(F.col("name").isNotNull()).distinct()
    named = names.withColumn("file_name", pair_file_name(F.col("name")))
    shared = (named.groupBy("file_name").agg(F.count(F.lit(1)).alias("k"))
              .select("file_name", (F.col("k") > 1).alias("collides")))
    return named.join(shared, "file_name").select("name", "file_name", "collides")
