"""Signal-log operators: cleaning, rising edges, debouncing, state and reports.

Scale design. A signal's samples form one long series ordered by
(file_mtime, file_path, row_no). A window partitioned by signal alone would
put a whole signal (a hot device can hold a third of all rows) into one task.
Instead every window here is partitioned by (signal, file_path): files are
bounded in size, so tasks are too. What crosses a file boundary (the level
before a file's first sample, the samples after a file's last edge) comes
from a per-(signal, file) summary that is orders of magnitude smaller than
the samples and is scanned per signal instead.

Signals seldom change. The edge search therefore works on runs of lines with
one level (:func:`level_runs`), which tasks form before anything is shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewise.functions.times import parse_time_text
from linewise.session import cut_lineage, short_rows

# Tasks get the functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE_KEY = ["file_path", "row_no", "signal"]
SEGMENT_KEY = ["signal", "file_path"]


def normalize_signals(samples: DataFrame, parse_time: bool = True) -> DataFrame:
    """One clean row per (file_path, row_no, signal).

    Repeated rows collapse (the input promises copies only), the time text is
    parsed zone-less (null when unreadable) and a null level reads as 0. Other
    levels, such as 2, are kept. The rows come out hash-partitioned by
    (signal, file_path), which the edge windows below reuse without a second
    shuffle. With ``parse_time=False`` the raw ``time_text`` is kept instead
    of ``ts``; the edge operators then parse only the edge rows. Jobs that need just the edges start from :func:`level_runs`.
    """
    cols = ["device_id", "file_path", "file_mtime", "row_no", "signal", "time_text", "level"]
    # Repeated (file_path, row_no, signal) rows are exact copies, so a plain
    # distinct removes them with a hash aggregate; keeping the first of each
    # key instead would force a sort-based aggregate over text columns.
    time = parse_time_text(F.col("time_text")).alias("ts") if parse_time else F.col("time_text")
    return (samples.select(*cols)
            .repartition(*[F.col(c) for c in SEGMENT_KEY])
            .distinct()
            .select("device_id", "file_path", "file_mtime", "row_no", "signal", time,
                    F.coalesce(F.col("level"), F.lit(0)).cast("tinyint").alias("level")))


def _runs_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of neighbouring lines in a batch on which a signal has one level."""
    for batch in batches:
        signal, path = (batch.column(name).dictionary_encode("encode").indices.to_numpy() for name in SEGMENT_KEY)
        changed, level = (batch.column(name).cast(pa.int64()).to_numpy(zero_copy_only=False) for name in ("file_mtime", "level"))
        line = batch.column("row_no").cast(pa.int64()).to_numpy(zero_copy_only=False)
        order = np.lexsort((line, path, signal))
        # A copy has the line of the row before it. No other line can lie between neighbours, whatever other batches hold.
        goes_on = np.diff(line[order]) <= 1
        for values in (signal, path, changed, level):
            goes_on &= values[order][1:] == values[order][:-1]
        first = np.flatnonzero(np.concatenate([np.ones(min(len(order), 1), bool), ~goes_on]))
        last = np.append(first[1:], len(order))[:len(first)] - 1
        runs = batch.take(pa.array(order[first]))
        yield pa.RecordBatch.from_arrays([*runs.columns, batch.column("row_no").take(pa.array(order[last]))],
                                         [*runs.schema.names, "last_row"])


def level_runs(samples: DataFrame) -> DataFrame:
    """The samples as runs of lines (``row_no`` to ``last_row``) on which a signal keeps its level.

    Takes raw samples; a null level reads as 0. A run has the ``time_text`` of
    its first line, the only one that can be an edge. Runs are formed within a task's batches of rows,
    before any shuffle, so a long run may come in several pieces, and repeated samples may give pieces that overlap. The
    edge search allows for both. The runs are written once, as several branches read them.
    """
    rows = samples.select("device_id", "file_path", "file_mtime", "row_no", "signal", "time_text",
                          F.coalesce(F.col("level"), F.lit(0)).cast("tinyint").alias("level"))
    with short_rows(samples.sparkSession):
        return cut_lineage(rows.mapInArrow(_runs_in_batch, T.StructType([*rows.schema.fields, T.StructField("last_row", T.IntegerType())])), "runs")


def _with_ts(edges: DataFrame) -> DataFrame:
    """Parse the time of edge rows that still carry their raw time text."""
    if "ts" in edges.columns:
        return edges
    return edges.withColumn("ts", parse_time_text(F.col("time_text"))).drop("time_text")


def _in_file_window() -> Window:
    return Window.partitionBy(*SEGMENT_KEY).orderBy("row_no", "last_row")


def _ordered_runs(rows: DataFrame) -> DataFrame:
    """Runs in which each sample counts once: ``n_rows``, and the level before them in the file, ``prev_in_file``.

    Rows without ``last_row`` are runs of one sample. Where pieces overlap they hold
    copies, so the later one goes on at the same level and lacks just the samples already seen.
    """
    runs = rows if "last_row" in rows.columns else rows.withColumn("last_row", F.col("row_no"))
    w = _in_file_window()
    seen = F.max("last_row").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return (runs.withColumn("seen", seen).where("seen IS NULL OR last_row > seen")
            .withColumn("n_rows", F.col("last_row") - F.greatest(F.col("row_no") - 1, F.col("seen")))
            .withColumn("prev_in_file", F.lag("level").over(w)).drop("seen"))


def _carried(seg: DataFrame, initial: DataFrame | None) -> DataFrame:
    """Add ``carry_in`` to a table of (signal, file) with their last levels.

    It is the last level of the same signal's previous file in
    (file_mtime, file_path) order; for a signal's first file it is the prior
    state from ``initial`` (signal, level), else 0.
    """
    by_signal = Window.partitionBy("signal").orderBy("file_mtime", "file_path")
    seg = seg.withColumn("carry_in", F.lag("last_level").over(by_signal))
    if initial is not None:
        seg = (seg.join(initial.select("signal", F.col("level").alias("initial_level")),
                        "signal", "left")
               .withColumn("carry_in", F.coalesce("carry_in", "initial_level"))
               .drop("initial_level"))
    return seg.withColumn("carry_in", F.coalesce(F.col("carry_in"), F.lit(0)))


def _rises() -> Column:
    """Level 1 after a 0 in the file, or first in the file."""
    return (F.col("level") == 1) & (F.col("prev_in_file").isNull() | (F.col("prev_in_file") == 0))


def rising_edges(norm: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Every 0-to-1 transition of every signal.

    ``norm`` is the output of :func:`level_runs` or :func:`normalize_signals`. The level before a
    signal's first sample is ``initial`` (a (signal, level) table of the
    previous run's last levels) or 0, so a leading 1 is an edge. A level of 2
    is never an edge and blocks one on the next sample. Returns the edge
    samples with all of their columns.

    Candidates are few, and only they meet the table of levels carried into files.
    """
    last_row = "last_row" if "last_row" in norm.columns else "row_no"
    seg = _carried(norm.groupBy("signal", "file_mtime", "file_path").agg(F.max_by("level", last_row).alias("last_level")), initial)
    edges = (_ordered_runs(norm).filter(_rises()).join(seg.select(*SEGMENT_KEY, "carry_in"), SEGMENT_KEY, "left")
             .filter(F.col("prev_in_file").isNotNull() | (F.col("carry_in") == 0)))
    return _with_ts(edges.drop("prev_in_file", "carry_in", "last_row", "n_rows"))


def debounced_edges(norm: DataFrame, n: int, initial: DataFrame | None = None) -> DataFrame:
    """Rising edges after which the signal holds 1 for ``n`` samples.

    The edge sample and the next ``n - 1`` samples of the same signal, in
    sample order and across files, must all be exactly 1; an edge with fewer
    later samples is dropped. ``n <= 1`` is :func:`rising_edges`.

    For edges within ``n`` samples of a file's end, the run of leading 1s of the following files
    (at most ``n - 1`` of them, each holding at least one sample) is folded
    from the per-file summary, so no window spans a whole signal.
    """
    if n <= 1:
        return rising_edges(norm, initial)
    return edges_so_far(norm, n, initial).filter("decided").drop("decided", "decided_in")


def edges_so_far(norm: DataFrame, n: int, initial: DataFrame | None = None) -> DataFrame:
    """Rising edges that have held 1 until now, while samples still arrive.

    ``decided`` is true for the edges of :func:`debounced_edges`, and
    ``decided_in`` is the file (file_mtime, file_path) of their ``n``-th
    sample. It is false where the signal has held 1 to its last sample, but
    for fewer than ``n`` samples, so that later ones decide.
    """
    own_file = F.struct("file_mtime", "file_path")
    if n <= 1:
        return rising_edges(norm, initial).withColumn("decided", F.lit(True)).withColumn("decided_in", own_file)
    w = _in_file_window()
    rows = _ordered_runs(norm).withColumn("pos", F.sum("n_rows").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_rows") + 1)
    seg = _carried(rows.groupBy("signal", "file_mtime", "file_path")
                   .agg(F.max_by("level", "last_row").alias("last_level"), F.sum("n_rows").alias("n_samples"),
                        F.min(F.when(F.col("level") != 1, F.col("pos"))).alias("first_not_one")), initial)
    by_signal = Window.partitionBy("signal").orderBy("file_mtime", "file_path")
    lead_ones = F.least(F.coalesce(F.col("first_not_one") - 1, F.col("n_samples")), F.lit(n))
    seg_next = (seg
                .withColumn("head", F.struct(
                    F.coalesce(lead_ones, F.lit(0)).cast("bigint").alias("ones"),
                    F.coalesce(lead_ones == F.col("n_samples"), F.lit(False)).alias("all_ones"),
                    own_file.alias("file")))
                .withColumn("next_heads", F.collect_list("head").over(by_signal.rowsBetween(1, n - 1)))
                .select(*SEGMENT_KEY, "n_samples", "carry_in", "next_heads"))
    # Where the signal goes to 1 or leaves it; an edge holds until the next such place (``falls``), or to the end of the file.
    turns = F.col("prev_in_file").isNull() | ((F.col("level") == 1) != (F.col("prev_in_file") == 1))
    cand = rows.filter(turns).withColumn("falls", F.lead("pos").over(w)).filter(
        _rises() & (F.col("falls").isNull() | (F.col("falls") - F.col("pos") >= n)))
    # One join brings the level carried in and the runs of 1s at the start of the next files.
    no_file = F.lit(None).cast(T.StructType([norm.schema[c] for c in ("file_mtime", "file_path")]))
    held = F.least(F.coalesce("falls", F.col("n_samples") + 1) - F.col("pos"), F.lit(n))
    after = F.aggregate(
        "next_heads",
        F.struct(F.col("held"), F.lit(True).alias("open"),
                 F.when(F.col("held") == n, own_file).otherwise(no_file).alias("file")),
        lambda acc, h: F.struct(
            F.when(acc["open"], acc["held"] + h["ones"]).otherwise(acc["held"]).alias("held"),
            (acc["open"] & h["all_ones"]).alias("open"),
            F.when(acc["file"].isNull() & acc["open"] & (acc["held"] + h["ones"] >= n), h["file"])
            .otherwise(acc["file"]).alias("file")))
    kept = (cand.join(seg_next, SEGMENT_KEY, "left")
            .filter(F.col("prev_in_file").isNotNull() | (F.col("carry_in") == 0))
            .withColumn("held", held).withColumn("after", after)
            .withColumn("decided", F.col("after.file").isNotNull())
            .withColumn("decided_in", F.col("after.file"))
            .filter(F.col("decided") | F.col("after.open")))
    return _with_ts(kept.drop("prev_in_file", "last_row", "n_rows", "pos", "falls", "held", "n_samples", "carry_in", "next_heads", "after"))


def edge_report(edges: DataFrame) -> DataFrame:
    """The public edge columns: signal, file_path, row_no, ts."""
    return edges.select("signal", "file_path", "row_no", "ts")


def last_signal_state(norm: DataFrame, signals: DataFrame,
                      prior: DataFrame | None = None) -> DataFrame:
    """Last level of each signal in ``signals`` (one ``signal`` column).

    The last sample is the greatest (file_mtime, file_path, row_no). A signal
    with no samples keeps its ``prior`` level, else 0. A partial aggregate
    (map-side combine) keeps this to one small shuffle.
    """
    last = (norm.groupBy("signal")
            .agg(F.max_by("level", F.struct("file_mtime", "file_path", "row_no")).alias("last")))
    out = signals.select("signal").distinct().join(last, "signal", "left")
    fallback: Column = F.lit(0)
    if prior is not None:
        out = out.join(prior.select("signal", F.col("level").alias("prior")), "signal", "left")
        fallback = F.coalesce(F.col("prior"), F.lit(0))
    return out.select("signal", F.coalesce(F.col("last"), fallback).cast("tinyint").alias("level"))


def signal_edge_counts(edges: DataFrame) -> DataFrame:
    """Rising edges per signal and calendar day of the edge time."""
    return (edges.groupBy("signal", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_edges")))


def time_parse_report(samples: DataFrame) -> DataFrame:
    """Per log file: distinct lines, and lines whose time cannot be read."""
    lines = (samples.groupBy("file_path", "row_no")
             .agg(F.max(parse_time_text(F.col("time_text")).isNull().cast("int")).alias("bad")))
    return (lines.groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("bad").cast("bigint").alias("n_unparsed")))


def signal_coverage(samples: DataFrame, sides: DataFrame) -> DataFrame:
    """Reconcile mapped signals with logged ones.

    ``sides`` is :func:`linewise.operators.signal_map.signal_sides`. Counts
    are built in two aggregation levels (line, then file) so each level is a
    partial aggregate rather than a distinct count over raw rows.
    """
    mapped = sides.groupBy("signal").agg(F.countDistinct("name").alias("n_names"))
    per_file = (samples.groupBy("signal", "file_path", "row_no").agg(F.lit(1).alias("one"))
                .groupBy("signal", "file_path").agg(F.count(F.lit(1)).alias("lines")))
    logged = per_file.groupBy("signal").agg(F.count(F.lit(1)).alias("n_files"),
                                            F.sum("lines").alias("n_rows"))
    return (mapped.withColumn("in_map", F.lit(True))
            .join(logged, "signal", "full")
            .select("signal",
                    F.coalesce("in_map", F.lit(False)).alias("in_map"),
                    F.coalesce("n_names", F.lit(0)).cast("bigint").alias("n_names"),
                    F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))
