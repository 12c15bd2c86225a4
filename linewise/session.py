"""Session helpers: a configured SparkSession and shared scratch locations."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Times in the data are zone-less text or UTC
# instants; a fixed session zone keeps instant <-> text conversions stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # CP932 / Shift-JIS CSV needs Java charset names.
    "spark.sql.legacy.javaCharsets": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "linewise",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs need to an existing session.

    Decoding and encoding CP932 / Shift-JIS needs Java charset names, which
    Spark accepts only with ``spark.sql.legacy.javaCharsets``; the readers
    and writers call this on the session they are given.
    """
    if spark.conf.get("spark.sql.legacy.javaCharsets", "false") != "true":
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return spark


@contextmanager
def short_rows(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside send rows to Python workers in batches that are limited by their number of rows only.

    Spark limits the bytes of a batch as well. It adds them up anew at every row, which takes longer than sending
    a short row. Only for rows that are all short; without a limit on the number of rows, that on the bytes stays.
    """
    rows, size = "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(size)
    if int(spark.conf.get(rows)) > 0:
        spark.conf.set(size, str(2**31 - 1))
    try:
        yield
    finally:
        spark.conf.set(size, before)


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Reads and streams of many files started inside look them up in a few tasks for each core.

    By default Spark starts a task for every path, up to 10,000, and starting one takes longer than looking up a file.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system, so it is read from the
    session. A session on a local master without the setting (tests, trials)
    gets a fresh temporary folder; any other session without it is an error,
    because executors would write where the others cannot read.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linewise-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


#: Work folders made by this process, for ``clear_work_dirs``.
_made: list[str] = []


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run's files."""
    path = f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    _made.append(path)
    return path


def clear_work_dirs(spark: SparkSession) -> int:
    """Delete the work folders that this process has made; returns their number.

    Call it once the results that read them are written. Frames returned by
    jobs may still read these folders until then.
    """
    jvm, count = spark.sparkContext._jvm, 0
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
        count += 1
    return count


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Materialise a DataFrame as a Parquet table in the shared checkpoint folder.

    Used where a small intermediate (such as the events of the detector) is
    read by several branches: the branches then share one computation, and a
    lost executor replays only the work after this point. Writing the table
    is one job, where an RDD checkpoint would compute the data twice.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, purpose)}/data.parquet"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
