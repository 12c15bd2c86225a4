"""Pairing start (X) and end (Y) events per cycle name, without a loop.

Per name, events are ordered by chunk (carried starts first, then log files
by (file_mtime, file_path)) and inside a chunk by (ts, X before Y). With
``s`` the running sum of +1 per X and -1 per Y, and ``lo`` the least of 0 and
every earlier ``s``:

* a Y finds something open iff ``s >= lo``; otherwise it is dropped;
* FIFO: the k-th X pairs with the Y whose rank ``X_count - s + lo`` is k;
* LIFO: the stack depth is ``s - lo`` after an X and ``s + 1 - lo`` before a
  matched Y; at one depth X and Y alternate, so the j-th X at a depth pairs
  with the j-th Y at that depth.

Running sums and minima are prefix scans. They are computed inside each
(name, chunk) and shifted by per-chunk offsets from a small chunk table, so a
hot name is spread over its files instead of one task. Each key (name, rank)
(FIFO) or (name, depth, rank) (LIFO) then holds one start and at most one
end, so pairs and open starts come from one grouped aggregate that shuffles
evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.times import duration_ms

CHUNK = ["name", "chunk_kind", "file_path"]
CHUNK_ORDER = ["chunk_kind", "file_mtime", "file_path"]
IN_CHUNK_ORDER = ["edge_mtime", "edge_path", "ts", "io_order", "signal", "row_no"]
PAIR_COLUMNS = ["name", "x_time", "y_time", "duration_ms"]
# An event that was certain only in a later file takes its turn there (``file_mtime``,
# ``file_path``), ordered by the file of the edge itself.
EDGE_FILE = {"edge_mtime": "timestamp", "edge_path": "string"}
ORIGIN = ["file_mtime", "file_path", *EDGE_FILE, "signal", "row_no"]


def _edge_file(df: DataFrame) -> list[Column]:
    return [(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in EDGE_FILE.items()]


def carried_events(carried: DataFrame) -> DataFrame:
    """Open starts of an earlier run as events queued before this run's own.

    ``carried`` has name and x_time. When it also carries the origin of each
    start (file_mtime, file_path, signal, row_no, as :func:`open_with_origin`
    gives), the starts keep their original queue order; starts without an
    origin (an imported snapshot) come first, in time order.
    """
    cols = set(carried.columns)

    def origin(c: str, kind: str, default):
        return (F.coalesce(F.col(c).cast(kind), F.lit(default).cast(kind)) if c in cols
                else F.lit(default).cast(kind)).alias(c)

    return (carried.filter(F.col("x_time").isNotNull())
            .select("name", F.lit("X").alias("io"), F.col("x_time").alias("ts"),
                    origin("signal", "string", ""), origin("file_path", "string", ""),
                    (F.col("row_no").cast("int") if "row_no" in cols
                     else F.lit(None).cast("int")).alias("row_no"),
                    (F.col("file_mtime").cast("timestamp") if "file_mtime" in cols
                     else F.lit(None).cast("timestamp")).alias("file_mtime"),
                    *_edge_file(carried), F.lit(0).alias("chunk_kind")))


def _ordered_events(events: DataFrame, carried: DataFrame | None) -> DataFrame:
    ev = events.select("name", "io", "ts", "signal", "file_path", "row_no", "file_mtime",
                       *_edge_file(events), F.lit(1).alias("chunk_kind"))
    if carried is not None:
        ev = carried_events(carried).unionByName(ev)
    return (ev.withColumn("io_order", F.when(F.col("io") == "X", 0).otherwise(1))
            .withColumn("d", F.when(F.col("io") == "X", 1).otherwise(-1))
            .withColumn("is_x", (F.col("io") == "X").cast("int")))


def _scan(events: DataFrame, carried: DataFrame | None) -> DataFrame:
    """Events with global running sum ``s``, floor ``lo`` and X count ``nx``."""
    ev = _ordered_events(events, carried)
    local = Window.partitionBy(*CHUNK).orderBy(*IN_CHUNK_ORDER)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    ev = (ev.withColumn("s_loc", F.sum("d").over(upto))
          .withColumn("nx_loc", F.sum("is_x").over(upto)))
    ev = ev.withColumn("min_before_loc", F.min("s_loc").over(before))

    chunks = (ev.groupBy(*CHUNK, "file_mtime")
              .agg(F.sum("d").alias("c_sum"), F.min("s_loc").alias("c_min"),
                   F.sum("is_x").alias("c_nx")))
    prev = Window.partitionBy("name").orderBy(*CHUNK_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    chunks = (chunks.withColumn("off", F.coalesce(F.sum("c_sum").over(prev), F.lit(0)))
              .withColumn("x_off", F.coalesce(F.sum("c_nx").over(prev), F.lit(0))))
    chunks = chunks.withColumn("min_prev", F.min(F.col("off") + F.col("c_min")).over(prev))
    offsets = chunks.select(*CHUNK, "off", "x_off", "min_prev")

    ev = ev.join(offsets, CHUNK)
    return (ev.withColumn("s", F.col("off") + F.col("s_loc"))
            .withColumn("lo", F.least(F.lit(0), F.col("min_prev"),
                                      F.col("off") + F.col("min_before_loc")))
            .withColumn("nx", F.col("x_off") + F.col("nx_loc")))


def _fifo(scanned: DataFrame) -> tuple[DataFrame, list[str]]:
    """Starts and matched ends keyed by (name, k): k-th start, k-th matched end."""
    live = scanned.filter((F.col("io") == "X") | (F.col("s") >= F.col("lo")))
    k = F.when(F.col("io") == "X", F.col("nx")).otherwise(F.col("nx") - F.col("s") + F.col("lo"))
    return live.withColumn("k", k), ["name", "k"]


def _lifo(scanned: DataFrame) -> tuple[DataFrame, list[str]]:
    """Starts and matched ends keyed by (name, depth, k)."""
    depth = (F.when(F.col("io") == "X", F.col("s") - F.col("lo"))
             .otherwise(F.col("s") + 1 - F.col("lo")))
    live = (scanned.filter((F.col("io") == "X") | (F.col("s") >= F.col("lo")))
            .withColumn("depth", depth))
    group = ["name", "chunk_kind", "file_path", "depth", "io"]
    local = Window.partitionBy(*group).orderBy(*IN_CHUNK_ORDER)
    live = live.withColumn("j_loc", F.row_number().over(local))
    counts = (live.groupBy(*group, "file_mtime").agg(F.count(F.lit(1)).alias("c_n")))
    prev = (Window.partitionBy("name", "depth", "io").orderBy(*CHUNK_ORDER)
            .rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.withColumn("j_off", F.coalesce(F.sum("c_n").over(prev), F.lit(0)))
    live = (live.join(counts.select(*group, "j_off"), group)
            .withColumn("k", F.col("j_off") + F.col("j_loc")))
    return live, ["name", "depth", "k"]


def matched(events: DataFrame, policy: str = "fifo", carried: DataFrame | None = None) -> DataFrame:
    """One row per start with its end, if any: name, x_time, y_time (null when open).

    Each key holds exactly one start and at most one end, so a single
    grouped aggregate (one shuffle on the key) replaces a self-join.
    """
    scanned = _scan(events, carried)
    if policy == "fifo":
        live, keys = _fifo(scanned)
    elif policy == "lifo":
        live, keys = _lifo(scanned)
    else:
        raise ValueError(f"unknown pairing policy: {policy!r} (use 'fifo' or 'lifo')")
    x_origin = F.struct(*[F.col(c) for c in ORIGIN])
    return (live.groupBy(*keys)
            .agg(F.max(F.when(F.col("io") == "X", F.col("ts"))).alias("x_time"),
                 F.max(F.when(F.col("io") == "Y", F.col("ts"))).alias("y_time"),
                 F.max(F.when(F.col("io") == "X", x_origin)).alias("x_origin"))
            .select("name", "x_time", "y_time", "x_origin"))


def pairs_of(match: DataFrame, min_ms: int = 0, max_ms: int = 0) -> DataFrame:
    """Closed pairs of :func:`matched` with their duration, within bounds."""
    pairs = (match.filter(F.col("y_time").isNotNull())
             .select("name", "x_time", "y_time",
                     duration_ms(F.col("x_time"), F.col("y_time")).alias("duration_ms")))
    return filter_duration(pairs, min_ms, max_ms)


def open_of(match: DataFrame) -> DataFrame:
    """Starts of :func:`matched` that no end took."""
    return match.filter(F.col("y_time").isNull()).select("name", "x_time")


def open_with_origin(match: DataFrame) -> DataFrame:
    """Open starts with their origin, to carry into the next run in queue order."""
    return (match.filter(F.col("y_time").isNull())
            .select("name", "x_time", *[F.col("x_origin")[c].alias(c) for c in ORIGIN]))


def pair_events(events: DataFrame, policy: str = "fifo", carried: DataFrame | None = None,
                min_ms: int = 0, max_ms: int = 0) -> DataFrame:
    """Start-to-end pairs per name: name, x_time, y_time, duration_ms.

    ``events`` has name, io, ts, signal, file_path, row_no, file_mtime (see
    :func:`linewise.operators.signal_map.edges_to_events`). ``carried``
    (name, x_time) are open starts from earlier runs, queued before the
    events. Bounds apply after pairing (inclusive, 0 disables each), so a
    rejected pair still used up its start.
    """
    return pairs_of(matched(events, policy, carried), min_ms, max_ms)


def open_starts(events: DataFrame, policy: str = "fifo",
                carried: DataFrame | None = None) -> DataFrame:
    """Starts no end took: name, x_time (repeats kept)."""
    return open_of(matched(events, policy, carried))


def filter_duration(pairs: DataFrame, min_ms: int = 0, max_ms: int = 0) -> DataFrame:
    """Keep pairs within inclusive bounds; a bound of 0 is off."""
    cond = F.lit(True)
    if min_ms:
        cond = cond & (F.col("duration_ms") >= min_ms)
    if max_ms:
        cond = cond & (F.col("duration_ms") <= max_ms)
    return pairs.filter(cond) if (min_ms or max_ms) else pairs


def latest_per_name(starts: DataFrame) -> DataFrame:
    """Newest start per name (name, x_time); null times are ignored."""
    return (starts.filter(F.col("x_time").isNotNull())
            .groupBy("name").agg(F.max("x_time").alias("x_time")))


def open_start_counts(opened: DataFrame) -> DataFrame:
    """Per name with open starts: how many, the oldest and the newest."""
    return (opened.groupBy("name")
            .agg(F.count(F.lit(1)).alias("n_open"), F.min("x_time").alias("oldest"),
                 F.max("x_time").alias("newest")))
