"""The detector as Structured Streaming queries over a folder of log files.

Two queries, linked by a Parquet folder:

1. **edges**: new log files (``binaryFile`` stream, each file once, oldest
   first, no age limit) -> long rows -> per micro-batch the same edge search
   as in a batch job, continued from the last levels and undecided edges that
   the previous micro-batch left -> X/Y events via the static signal map.
2. **pairs**: events -> per-name state holding the open starts (FIFO or
   LIFO) -> pairs.

Both keep their state beside their checkpoints, so a stop and restart neither
loses nor repeats work. The number of files in a micro-batch is limited, which
bounds the rows that a task or a state function holds. Open starts never
expire; :func:`open_start_state` reads them back from the checkpoint.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from linewise.functions.times import duration_ms, parse_time_text
from linewise.operators.carry import advance, load_carry, no_carry
from linewise.operators.signal_map import edges_to_events, mapped_signals, signal_sides
from linewise.session import shared_listing
from linewise.sources.logfiles import copy_hidden, original_path, qualified_root, signal_rows

# The state functions run in Python workers; shipping them by value means
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Log files, or files of events, that one micro-batch takes in.
FILES_PER_BATCH = 10_000
EVENT_SCHEMA = ("name string, io string, ts timestamp_ntz, signal string, file_path string, row_no int, "
                "file_mtime timestamp, edge_mtime timestamp, edge_path string, run bigint, batch int")
PAIR_STATE = "open array<bigint>, run bigint"
PAIR_OUT = "name string, x_micros bigint, y_micros bigint"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
NO_AGE_LIMIT = "36500d"     # file age is not a reason to skip a late file


def file_rows_stream(spark: SparkSession, root: str, copies: str, signals: DataFrame | None = None,
                     glob: str = "*.csv", files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Long rows of log files as they arrive under ``root``, each file once.

    Files are taken oldest first and never skipped for their age; the
    checkpoint records which files were ingested. File streams do not see names that start with '_' or '.';
    these few files are copied to the folder ``copies``, which belongs to the checkpoint and is read as well.
    """
    base = qualified_root(spark, root)
    copy_hidden(spark, root, copies, glob)

    def files(folder: str, pattern: str) -> DataFrame:
        return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                .option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
                .option("maxFileAge", NO_AGE_LIMIT).option("latestFirst", False)
                .option("maxFilesPerTrigger", files_per_trigger).load(folder))

    hidden = files(copies, "h*").withColumn("path", original_path(F.col("path"), base))
    return signal_rows(files(root, glob).unionByName(hidden), base, signals)


def detect_edges(spark: SparkSession, root: str, out_dir: str, checkpoint: str,
                 signal_map: DataFrame | None = None, debounce_n: int = 1, run_no: int = 0,
                 glob: str = "*.csv", files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Take in the log files that arrived under ``root`` and add what they hold to ``out_dir``.

    With ``signal_map`` these are the events of its cycle names, else the
    rising edges of all signals; each micro-batch adds a folder ``batch=<n>``.
    ``debounce_n`` is as in the batch detector, across files, micro-batches and
    restarts.
    """
    wanted = mapped_signals(signal_map) if signal_map is not None else None

    def take_in(rows: DataFrame, batch: int) -> None:
        session, target = rows.sparkSession, f"{out_dir}/batch={batch:08d}"
        if _exists(session, f"{target}/_SUCCESS"):     # finished before a restart
            return
        earlier = [run for run in _batches(session, f"{checkpoint}/carry") if run < f"batch={batch:08d}"]
        before = load_carry(session, f"{checkpoint}/carry/{earlier[-1]}") if earlier else no_carry(session)
        edges, carry = advance(rows.withColumn("device_id", F.lit(None).cast("string")), before, debounce_n, wanted)
        carry.save(f"{checkpoint}/carry/batch={batch:08d}")
        if signal_map is None:
            found = edges.select("signal", F.col("edge_path").alias("file_path"), "row_no", "ts")
        else:
            # One name's events stay in one file, so that the pairing takes them in together.
            found = (edges_to_events(edges, signal_sides(signal_map))
                     .withColumn("run", F.lit(run_no).cast("bigint")).repartition("name"))
        found.write.mode("overwrite").parquet(target)

    rows = file_rows_stream(spark, root, f"{checkpoint}-copies", wanted, glob, files_per_trigger)
    with shared_listing(spark):
        query = (rows.writeStream.foreachBatch(take_in)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()


def match_sequence(opened: list[int], io: np.ndarray, t: np.ndarray, policy: str):
    """Pair one name's ordered events after the already open starts.

    Vectorized with the same prefix-sum rules as the batch pairing: with
    ``s`` the running sum (+1 start, -1 end) and ``lo`` the least of 0 and
    every earlier ``s``, an end is matched iff ``s >= lo``; FIFO keys starts
    and matched ends by rank, LIFO by (depth, rank at that depth). Returns
    (pairs as (x, y) arrays, starts still open in queue order).
    """
    io_all = np.concatenate([np.ones(len(opened), dtype=bool), io == "X"])
    t_all = np.concatenate([np.asarray(opened, dtype="int64"), t.astype("int64")])
    d = np.where(io_all, 1, -1)
    s = np.cumsum(d)
    lo = np.minimum.accumulate(np.concatenate([[0], s]))[:-1]
    lo = np.minimum(lo, 0)
    nx = np.cumsum(io_all)
    live = io_all | (s >= lo)
    frame = pd.DataFrame({"x": io_all, "t": t_all, "s": s, "lo": lo, "nx": nx, "pos": np.arange(len(t_all))})[live]
    if policy == "fifo":
        frame["k"] = np.where(frame.x, frame.nx, frame.nx - frame.s + frame.lo)
        keys = ["k"]
    else:
        frame["depth"] = np.where(frame.x, frame.s - frame.lo, frame.s + 1 - frame.lo)
        frame["k"] = frame.groupby(["depth", "x"]).cumcount()
        keys = ["depth", "k"]
    xs, ys = frame[frame.x], frame[~frame.x]
    pairs = xs.merge(ys, on=keys, suffixes=("_x", "_y"))
    still = xs[~xs.set_index(keys).index.isin(ys.set_index(keys).index)].sort_values("pos")
    return pairs["t_x"].to_numpy(), pairs["t_y"].to_numpy(), [int(v) for v in still["t"]]


def _pairing_fn(policy: str, latest_only: bool):
    def pair_group(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(chunks), ignore_index=True)
        pdf["io_order"] = (pdf["io"] != "X").astype("int64")
        pdf = pdf.sort_values(["run", "batch", "file_mtime", "file_path", "edge_mtime", "edge_path",
                               "ts_micros", "io_order", "signal", "row_no"], kind="stable", na_position="first")
        if state.exists:
            opened, last_run = list(state.get[0] or []), int(state.get[1])
        else:
            opened, last_run = [], -1
        xs, ys = [], []
        for run, part in pdf.groupby("run", sort=True):
            if latest_only and last_run >= 0 and run != last_run and len(opened) > 1:
                opened = [max(opened)]
            last_run = int(run)
            x, y, opened = match_sequence(opened, part["io"].to_numpy(), part["ts_micros"].to_numpy(), policy)
            xs.append(x)
            ys.append(y)
        state.update((opened, last_run))
        x_all = np.concatenate(xs) if xs else np.array([], dtype="int64")
        y_all = np.concatenate(ys) if ys else np.array([], dtype="int64")
        yield pd.DataFrame({"name": [key[0]] * len(x_all), "x_micros": x_all, "y_micros": y_all})
    return pair_group


def pair_stream(events: DataFrame, policy: str = "fifo", latest_only: bool = False) -> DataFrame:
    """Streaming start/end pairs per name; open starts stay in state.

    ``latest_only`` keeps only the newest open start per name whenever a new
    run (the ``run`` column) begins.
    """
    if policy not in ("fifo", "lifo"):
        raise ValueError(f"unknown pairing policy: {policy!r}")
    ev = events.withColumn("ts_micros", F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts")))
    return ev.groupBy("name").applyInPandasWithState(
        _pairing_fn(policy, latest_only), PAIR_OUT, PAIR_STATE, "append",
        GroupStateTimeout.NoTimeout)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _batches(spark: SparkSession, folder: str) -> list[str]:
    """Names of the micro-batch folders in ``folder``, oldest first."""
    if not _exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(s.getPath().getName() for s in found if s.getPath().getName().startswith("batch="))


def micros_to_ntz(col: str) -> F.Column:
    return F.timestamp_add("MICROSECOND", F.col(col),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def pairs_table(raw_pairs: DataFrame) -> DataFrame:
    """Pairs with timestamps and durations from the stored micros."""
    return raw_pairs.select("name", micros_to_ntz("x_micros").alias("x_time"),
                            micros_to_ntz("y_micros").alias("y_time")).withColumn(
        "duration_ms", duration_ms(F.col("x_time"), F.col("y_time")))


def open_start_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Open starts held in a pairing query's state: name, x_time."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.name").alias("name"),
                        F.explode("value.groupState.open").alias("x_micros")).select(
        "name", micros_to_ntz("x_micros").alias("x_time"))


def run_available(df: DataFrame, sink_dir: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Process everything available now, then stop (one detector run)."""
    with shared_listing(df.sparkSession):
        q = (df.writeStream.format(fmt).option("path", sink_dir)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
        q.awaitTermination()


def carried_event_rows(carried: DataFrame) -> DataFrame:
    """Open starts of an earlier system (name, x_time) as X events that sort first."""
    return carried.filter(F.col("x_time").isNotNull()).select(
        "name", F.lit("X").alias("io"), F.col("x_time").alias("ts"), F.lit("").alias("signal"),
        F.lit("").alias("file_path"), F.lit(None).cast("int").alias("row_no"),
        F.lit(None).cast("timestamp").alias("file_mtime"),
        F.lit(None).cast("timestamp").alias("edge_mtime"), F.lit(None).cast("string").alias("edge_path"),
        F.lit(0).cast("bigint").alias("run"), F.lit(-1).alias("batch"))


def detector_runs(spark: SparkSession, root: str, signal_map: DataFrame, work: str,
                  policy: str = "fifo", latest_only: bool = False, run_no: int = 0,
                  carried: DataFrame | None = None, debounce_n: int = 1,
                  files_per_trigger: int = FILES_PER_BATCH) -> None:
    """One run of both queries: edges/events, then pairs, each to completion.

    ``carried`` open starts, given on the first run, are queued before any
    logged event.
    """
    detect_edges(spark, root, f"{work}/events", f"{work}/chk_events", signal_map, debounce_n, run_no,
                 files_per_trigger=files_per_trigger)
    if carried is not None:
        carried_event_rows(carried).write.mode("overwrite").parquet(f"{work}/carried")
    if not _exists(spark, f"{work}/events"):
        return                                          # no log file has arrived yet
    reader = spark.readStream.schema(EVENT_SCHEMA).option("maxFileAge", NO_AGE_LIMIT)
    stream = reader.option("maxFilesPerTrigger", files_per_trigger).parquet(f"{work}/events")
    if _exists(spark, f"{work}/carried"):
        reader = spark.readStream.schema(EVENT_SCHEMA).option("maxFileAge", NO_AGE_LIMIT)
        stream = stream.unionByName(reader.parquet(f"{work}/carried"))
    run_available(pair_stream(stream, policy, latest_only), f"{work}/pairs", f"{work}/chk_pairs")


def edge_count_stream(spark: SparkSession, edges_dir: str, out_dir: str, checkpoint: str) -> None:
    """Keep a table of rising edges per signal and day current.

    Reads the streamed edges folder and, per micro-batch, replaces the
    per-(signal, day) counts table with the running totals held in the
    aggregation state (complete output mode), so between batches the table
    reflects every file seen so far.
    """
    schema = spark.read.parquet(edges_dir).schema
    edges = spark.readStream.schema(schema).option("maxFileAge", NO_AGE_LIMIT).parquet(edges_dir)
    counts = (edges.groupBy("signal", F.to_date("ts").alias("day"))
              .agg(F.count(F.lit(1)).alias("n_edges")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:08d}")

    q = (counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest published counts table of :func:`edge_count_stream`."""
    return spark.read.parquet(f"{out_dir}/{_batches(spark, out_dir)[-1]}")
