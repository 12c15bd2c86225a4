"""CSV sinks: headed exports in CP932, Shift-JIS or UTF-8.

Spark writes CSV in parallel as a folder of part files. Text formatting
follows the export conventions of the factory tools: timestamps as
'yyyy-MM-dd HH:mm:ss.SSS' (no 'T', no zone), null as an empty field,
strings never trimmed, empty strings written as nothing.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewise.functions.text import pair_file_name
from linewise.functions.times import format_ts_ms
from linewise.session import prepare
from linewise.sources.formats import PAIR_HEADER, java_charset
from linewise.sources.logfiles import pair_lines

SNAPSHOT_HEADER = ["Name", "TIME", "IO"]


def csv_text(df: DataFrame) -> DataFrame:
    """Timestamps as millisecond text; everything else as it is."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(format_ts_ms(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def _writer(df: DataFrame, encoding: str, header: bool):
    prepare(df.sparkSession)
    return (df.write.option("header", header)
            .option("encoding", java_charset(encoding))
            .option("emptyValue", "")
            .option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False))


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8", mode: str = "overwrite",
              partition_by: list[str] | None = None) -> None:
    """Parallel headed CSV: one headed part file per task."""
    w = _writer(csv_text(df), encoding, True).mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def _header_file(spark: SparkSession, columns: list[str], folder: str, encoding: str) -> None:
    """The header line alone, encoded by Spark like the rows."""
    header = spark.createDataFrame([tuple(columns)], T.StructType([T.StructField(f"c{i}", T.StringType())
                                                                   for i in range(len(columns))]))
    _writer(header.coalesce(1), encoding, False).mode("overwrite").csv(folder)


def _parts(fs, jvm, folder: str) -> list[str]:
    return sorted(s.getPath().toString() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder))
                  if s.getPath().getName().startswith("part-"))


def _join_files(fs, jvm, sources: list[str], target: str) -> None:
    """Write the bytes of ``sources``, in order, to a new file in constant memory."""
    out = fs.create(jvm.org.apache.hadoop.fs.Path(target), True)
    try:
        for source in sources:
            stream = fs.open(jvm.org.apache.hadoop.fs.Path(source))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 16, False)
            finally:
                stream.close()
    finally:
        out.close()


def write_single_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> str:
    """One headed CSV file at ``path``.

    The rows are formatted and encoded by parallel tasks into headerless
    parts; the header is encoded by Spark too. The parts are then joined in
    partition order by a byte-stream copy through the Hadoop file system
    API (constant memory), and the temporary parts, made by this call, are
    removed.
    """
    spark = df.sparkSession
    scratch = f"{path}.parts-{uuid.uuid4().hex[:8]}"
    _header_file(spark, df.columns, f"{scratch}/header", encoding)
    _writer(csv_text(df), encoding, False).mode("overwrite").csv(f"{scratch}/rows")
    fs, _, jvm = _hadoop_fs(spark, path)
    _join_files(fs, jvm, _parts(fs, jvm, f"{scratch}/header") + _parts(fs, jvm, f"{scratch}/rows"), path)
    fs.delete(jvm.org.apache.hadoop.fs.Path(scratch), True)
    return path


def read_csv_text(spark: SparkSession, path: str, columns: list[str],
                  encoding: str = "UTF-8") -> DataFrame:
    """Read a headed CSV (file or folder) back as text columns."""
    prepare(spark)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.option("header", True).option("encoding", java_charset(encoding))
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema(schema).csv(path))


def write_named_csv(rows: DataFrame, out_dir: str, order: list[str], encoding: str = "CP932") -> None:
    """One headed CSV file ``out_dir/<file_name>`` for each value of the column ``file_name``.

    The other columns are the file's, but for those in ``order`` that start with '_'. A file's rows meet in one task,
    which sorts them by ``order`` (on disk if they are many) and writes the whole file. The driver then
    only renames: a new file takes an old one's place in one step, and files of other names stay.
    """
    spark, scratch = rows.sparkSession, f"{out_dir.rstrip('/')}.parts-{uuid.uuid4().hex[:8]}"
    sorted_rows = csv_text(rows).repartition("file_name").sortWithinPartitions("file_name", *order)
    kept = sorted_rows.drop(*[c for c in order if c.startswith("_")])
    _writer(kept, encoding, True).partitionBy("file_name").csv(scratch)

    fs, target_dir, jvm = _hadoop_fs(spark, out_dir)
    fs.mkdirs(target_dir)
    hadoop = jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename = getattr(hadoop, "Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE

    def put_in_place(folder: str) -> None:
        written, = _parts(fs, jvm, folder)
        target = hadoop.Path(target_dir, unquote(folder.rsplit("/file_name=", 1)[1]))
        context.rename(fs.makeQualified(hadoop.Path(written)), fs.makeQualified(target), overwrite)

    folders = [s.getPath().toString() for s in fs.listStatus(hadoop.Path(scratch)) if s.isDirectory()]
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(put_in_place, folders))
    fs.delete(hadoop.Path(scratch), True)


def write_pairs(pairs: DataFrame, out_dir: str, encoding: str = "CP932", replace: bool = False) -> None:
    """Append pairs to one CSV file per sanitized cycle name, ``out_dir/<name>.csv``.

    A file has one header line. Names that share a file name share the file, and names without pairs get
    none. Tasks read the old lines of the files that gain some and write these files anew, old lines first, so a
    reader never sees half an append. With ``replace`` the files hold just the given pairs.
    """
    fresh = csv_text(pairs.select(
        pair_file_name(F.col("name")).alias("file_name"), F.col("x_time").alias("X_TIME"), F.col("y_time").alias("Y_TIME"),
        F.col("duration_ms").cast("string").alias("DURATION_MS")))
    no_place = F.struct(F.lit(1).alias("new"), F.lit(0).cast("bigint").alias("block"), F.lit(0).cast("bigint").alias("line"))
    lines = fresh.withColumn("_place", no_place)
    fs, target_dir, _ = _hadoop_fs(pairs.sparkSession, out_dir)
    if not replace and fs.exists(target_dir):
        touched = [r.file_name for r in fresh.select("file_name").distinct().collect()]
        old = pair_lines(pairs.sparkSession, out_dir, encoding, touched)
        if old is not None:
            place = F.struct(F.lit(0).alias("new"), "block", "line")
            lines = old.select("file_name", *PAIR_HEADER, place.alias("_place")).unionByName(lines)
    write_named_csv(lines, out_dir, ["_place", "X_TIME", "Y_TIME"], encoding)


def write_open_starts(opened: DataFrame, path: str, encoding: str = "CP932") -> bool:
    """Write the open-start snapshot (Name, TIME, IO) sorted by name and time.

    ``path`` must be a new location, never the snapshot being read, so a
    failed run leaves the old one intact. Returns False, writing nothing,
    when no start is open: then no snapshot remains for the next run.
    """
    if opened.isEmpty():
        return False
    out = (opened.select(F.col("name").alias("Name"), F.col("x_time").alias("TIME"),
                         F.lit("X").alias("IO"))
           .orderBy(F.col("Name").asc_nulls_last(), F.col("TIME").asc_nulls_last()))
    write_csv(out, path, encoding=encoding, mode="errorifexists")
    return True
