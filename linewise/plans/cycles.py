"""Cycle-time jobs: PLC signal samples to start/end pairs and their reports.

The functions under "jobs on tables" take ``(spark, tables_dir)`` and read
the named Parquet tables in that folder; the building blocks above them take
and return DataFrames and can be used on any source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.times import parse_time_text
from linewise.operators import pairing, signals
from linewise.operators.signal_map import (
    check_signal_map,
    edges_to_events,
    mapped_signals,
    pair_file_names,
    signal_sides,
)
from linewise.session import cut_lineage
from linewise.tables import read_table

# Runs of the two-run stack pairing are cut at this file modification time.
DEFAULT_RUN_CUT = dt.datetime(2026, 1, 20, 0, 0, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- building blocks

def mapped_samples(samples: DataFrame, signal_map: DataFrame) -> DataFrame:
    """Only the samples, or runs of samples, of signals some cycle uses (exact text match).

    Edges are found per signal, so dropping unmapped signals before any
    shuffle changes no result and removes most of the rows.
    """
    return samples.join(mapped_signals(signal_map), "signal", "left_semi")


def signal_events(samples: DataFrame, signal_map: DataFrame, debounce_n: int = 1,
                  initial: DataFrame | None = None) -> DataFrame:
    """X/Y events of every cycle name from raw samples."""
    sides = signal_sides(signal_map)
    # Runs first: should the map be too large to broadcast, this join shuffles runs, not samples.
    runs = mapped_samples(signals.level_runs(samples), signal_map)
    return edges_to_events(signals.debounced_edges(runs, debounce_n, initial), sides)


def detect_cycles(samples: DataFrame, signal_map: DataFrame, policy: str = "fifo",
                  debounce_n: int = 1, min_ms: int = 0, max_ms: int = 0,
                  carried: DataFrame | None = None,
                  initial: DataFrame | None = None) -> DataFrame:
    """The detector: samples -> edges -> events -> pairs -> bounds.

    The events (one row per edge and name, far fewer than the samples) are
    checkpointed to the shared checkpoint folder: pairing reads them several
    times, and a lost executor then replays only the pairing.

    ``policy`` 'fifo' pairs each end with the oldest open start of its name,
    'lifo' with the newest. ``carried`` (name, x_time) are open starts of an
    earlier run; ``initial`` (signal, level) the previous last levels.
    """
    events = cut_lineage(signal_events(samples, signal_map, debounce_n, initial))
    return pairing.pair_events(events, policy, carried, min_ms, max_ms)


def readable_starts(carried_starts: DataFrame) -> DataFrame:
    """Carried open starts whose time text can be read: name, x_time."""
    return (carried_starts
            .select("name", parse_time_text(F.col("time_text")).alias("x_time"))
            .filter(F.col("x_time").isNotNull()))


def two_run_lifo_latest(samples: DataFrame, signal_map: DataFrame, carried: DataFrame,
                        cut: dt.datetime = DEFAULT_RUN_CUT) -> DataFrame:
    """Stack pairing as two runs that carry only the newest open start.

    Run 1 takes files modified before ``cut``, run 2 the rest; edge levels
    run on across the cut. Each run starts from one open start per name (the
    newest), and only the newest survivor of run 1 reaches run 2.
    """
    events = cut_lineage(signal_events(samples, signal_map))
    cut_ts = F.lit(cut).cast("timestamp")
    first = events.filter(F.col("file_mtime") < cut_ts)
    second = events.filter(F.col("file_mtime") >= cut_ts)
    seed = pairing.latest_per_name(carried)
    match = cut_lineage(pairing.matched(first, "lifo", seed), "match")
    left_open = pairing.latest_per_name(pairing.open_of(match))
    return pairing.pairs_of(match).unionByName(pairing.pair_events(second, "lifo", left_open))


# ---------------------------------------------------------------- jobs on tables

def _tables(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "signal_samples"),
            check_signal_map(read_table(spark, tables_dir, "signal_map")))


def cycle_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycle durations, each end paired with the oldest open start (FIFO)."""
    samples, smap = _tables(spark, tables_dir)
    return detect_cycles(samples, smap, "fifo")


def cycle_times_lifo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycle durations, each end paired with the newest open start (LIFO)."""
    samples, smap = _tables(spark, tables_dir)
    return detect_cycles(samples, smap, "lifo")


def cycle_times_bounded(spark: SparkSession, tables_dir: str,
                        min_ms: int = 1000, max_ms: int = 600_000) -> DataFrame:
    """FIFO cycles kept only between plausible durations (inclusive)."""
    samples, smap = _tables(spark, tables_dir)
    return detect_cycles(samples, smap, "fifo", min_ms=min_ms, max_ms=max_ms)


def cycle_times_debounced(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """FIFO cycles where an edge counts only if the signal holds 1 for n samples."""
    samples, smap = _tables(spark, tables_dir)
    return detect_cycles(samples, smap, "fifo", debounce_n=n)


def cycle_times_lifo_latest(spark: SparkSession, tables_dir: str,
                            cut: dt.datetime = DEFAULT_RUN_CUT) -> DataFrame:
    """LIFO over two runs carrying only the newest open start per name."""
    samples, smap = _tables(spark, tables_dir)
    carried = readable_starts(read_table(spark, tables_dir, "carried_starts"))
    return two_run_lifo_latest(samples, smap, carried, cut)


def open_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starts still open after FIFO pairing of all samples."""
    samples, smap = _tables(spark, tables_dir)
    return pairing.open_starts(cut_lineage(signal_events(samples, smap)), "fifo")


def open_start_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: number of open starts, oldest and newest."""
    return pairing.open_start_counts(open_starts(spark, tables_dir))


def rising_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 0-to-1 transition of every logged signal."""
    samples = read_table(spark, tables_dir, "signal_samples")
    return signals.edge_report(signals.rising_edges(signals.level_runs(samples)))


def debounced_edges(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Rising edges that hold at 1 for n samples."""
    samples = read_table(spark, tables_dir, "signal_samples")
    return signals.edge_report(signals.debounced_edges(signals.level_runs(samples), n))


def signal_events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """X and Y events per cycle name from the rising edges."""
    samples, smap = _tables(spark, tables_dir)
    return signal_events(samples, smap).select("name", "io", "ts", "signal", "file_path", "row_no")


def normalize_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated samples with parsed time and null levels read as 0."""
    return signals.normalize_signals(read_table(spark, tables_dir, "signal_samples"))


def last_signal_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last level of every mapped signal (0 when never logged).

    Repeated samples are copies and change no maximum, so the raw samples are
    aggregated before any shuffle.
    """
    samples, smap = _tables(spark, tables_dir)
    levels = mapped_samples(samples, smap).withColumn("level", F.coalesce("level", F.lit(0)))
    return signals.last_signal_state(levels, mapped_signals(smap))


def latest_open_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest readable carried open start per cycle name."""
    carried = read_table(spark, tables_dir, "carried_starts")
    return pairing.latest_per_name(readable_starts(carried))


def signal_edge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rising edges per signal and day."""
    samples = read_table(spark, tables_dir, "signal_samples")
    return signals.signal_edge_counts(signals.rising_edges(signals.level_runs(samples)))


def signal_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped signals never logged, and logged signals no cycle uses."""
    samples, smap = _tables(spark, tables_dir)
    return signals.signal_coverage(samples, signal_sides(smap))


def time_parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: lines, and lines with an unreadable time."""
    return signals.time_parse_report(read_table(spark, tables_dir, "signal_samples"))


def load_signal_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map as one row per name, side and signal."""
    return signal_sides(read_table(spark, tables_dir, "signal_map"))


def pair_file_names_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output file name of each cycle name, with collisions flagged."""
    return pair_file_names(read_table(spark, tables_dir, "signal_map"))


def signal_chatter_report(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Per signal and day: rising edges, and how many fall back within n samples.

    An edge is short when the signal does not stay at 1 for n samples
    (the debounce rule); many short edges point at a chattering input.
    """
    samples = read_table(spark, tables_dir, "signal_samples")
    runs = signals.level_runs(samples)
    edges = signals.rising_edges(runs).select("signal", "file_path", "row_no", "ts")
    held = (signals.debounced_edges(runs, n).select("signal", "file_path", "row_no")
            .withColumn("_held", F.lit(1)))
    flagged = edges.join(held, ["signal", "file_path", "row_no"], "left")
    return (flagged.groupBy("signal", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_edges"),
                 F.count(F.when(F.col("_held").isNull(), 1)).alias("n_short")))
