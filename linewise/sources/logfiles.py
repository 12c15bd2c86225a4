"""Log folders: listing, file selection and raw signal CSV scanning.

A PLC log is a small wide CSV: preamble lines, a header ``TIME,<signal>...``
and one line per sample. Files are read whole with the ``binaryFile``
source (one row per file, so a file's lines stay in one task and keep their
order), decoded, split into lines and cells with column expressions, and
unpivoted to one row per (line, mapped signal).
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewise.functions.times import parse_time_text
from linewise.session import cut_lineage, new_work_dir, prepare, shared_listing
from linewise.sources.formats import PAIR_HEADER, java_charset

LOG_ENCODING = "CP932"
HEADER_LINE = 2            # 0-based, blank lines not counted
TIME_COLUMN = "TIME"

#: From this number of folders on, each is listed with all it holds.
MANY_FOLDERS = 64


class MissingRootError(FileNotFoundError):
    """The log root folder does not exist."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p, jvm


def qualified_root(spark: SparkSession, root: str) -> str:
    """The fully qualified URI of ``root`` without a trailing slash."""
    fs, p, _ = _fs(spark, root)
    return fs.makeQualified(p).toString().rstrip("/")


def _list_folders(matches: str, deep: bool):
    """A task that lists folders: their files whose names match, and their subfolders (or, if ``deep``, what those hold)."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(matches, re.DOTALL)
        for folder in (uri for batch in batches for uri in batch.column("uri").to_pylist()):
            system, path = FileSystem.from_uri(folder)
            # Paths go on from the folder's own URI, whatever the file system puts in front of them.
            waiting = [path]
            while waiting:
                found = system.get_file_info(FileSelector(waiting.pop()))
                if deep:
                    waiting += [entry.path for entry in found if entry.type == FileType.Directory]
                kept = [entry for entry in found if (entry.type == FileType.File and pattern.fullmatch(entry.base_name))
                        or (entry.type == FileType.Directory and not deep)]
                yield pa.RecordBatch.from_pydict({
                    "uri": pa.array([folder + quote(entry.path[len(path):]) for entry in kept], pa.string()),
                    "mtime": pa.array([(entry.mtime_ns or 0) // 1_000_000 * 1000 for entry in kept], pa.timestamp("us", "UTC")),
                    "size": pa.array([entry.size for entry in kept], pa.int64())})
    return entries


def file_manifest(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Every file under ``root`` (recursively) whose name matches ``glob``.

    Returns (path relative to root with '/' separators, mtime, size). Empty
    and header-only files are listed too; no content is read. Tasks list the folders level by level, and whole
    trees once there are many of them, so the driver holds no row per file. A
    missing root raises :class:`MissingRootError`.
    """
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        raise MissingRootError(f"log root does not exist: {root}")
    base = fs.makeQualified(p).toUri().toString().rstrip("/")
    if base.startswith("file:/") and not base.startswith("file://"):
        base = "file://" + base.removeprefix("file:")
    matches = jvm.org.apache.hadoop.fs.GlobPattern(glob).compiled().pattern()
    folders, many, found = spark.createDataFrame([(base,)], "uri string"), False, []
    while not many:
        count = folders.count()
        many = count >= MANY_FOLDERS
        if not count:
            break
        tasks = folders.repartition(min(count // 8 + 1, MANY_FOLDERS * 16)) if count > 1 else folders.coalesce(1)
        level = cut_lineage(tasks.mapInArrow(_list_folders(matches, many), "uri string, mtime timestamp, size bigint"), "listing")
        found.append(level.where("size IS NOT NULL"))
        folders = level.where("size IS NULL").select("uri")
    path = F.url_decode(F.replace(F.substring("uri", len(base) + 2, 1 << 30), F.lit("+"), F.lit("%2B")))
    return reduce(DataFrame.union, found).select(path.alias("path"), "mtime", "size")


def recent_files(files: DataFrame, days: int, now: dt.datetime, path_col: str = "file_path") -> DataFrame:
    """Files whose path date (first 8 consecutive digits) is recent enough.

    Kept when that date is a valid yyyyMMdd whose midnight is at or after
    ``now - days``; missing or invalid dates are dropped and future dates
    kept. ``days == 0`` keeps every file.
    """
    if days == 0:
        return files
    digits = F.regexp_extract(F.col(path_col), r"(\d{8})", 1)
    day = F.try_to_timestamp(F.when(digits != "", digits), F.lit("yyyyMMdd")).cast("timestamp_ntz")
    since_text = (now - dt.timedelta(days=days)).replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S")
    since = F.lit(since_text).cast("timestamp_ntz")     # zone-less, whatever the session zone
    return files.filter(day.isNotNull() & (day >= since))


def pending_files(files: DataFrame, ledger: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Files not in the ledger of processed paths (exact match).

    A path in the ledger is never pending again, even if the file changed.
    """
    done = ledger.select(F.col(ledger.columns[0]).alias(path_col))
    return files.join(done, path_col, "left_anti")


def stable_files(before: DataFrame, after: DataFrame, path_col: str = "file_path",
                 size_col: str = "size_bytes") -> DataFrame:
    """Files whose size is the same in two listings (safe to read).

    A file missing from the second listing (null size) is not stable.
    """
    second = after.select(path_col, F.col(size_col).alias("_after"))
    return (before.join(second, path_col)
            .filter(F.col("_after").isNotNull() & (F.col(size_col) == F.col("_after")))
            .drop("_after"))


def update_ledger(ledger: DataFrame, processed: DataFrame) -> DataFrame:
    """Old ledger plus newly processed paths, each once."""
    return ledger.select("path").unionByName(processed.select("path")).distinct()


def _lines(content: Column, encoding: str) -> Column:
    text = F.decode(content, java_charset(encoding))
    lines = F.split(F.regexp_replace(text, "\r", ""), "\n")
    return F.filter(lines, lambda line: line != "")


def _cells(line: Column) -> Column:
    """The fields of a CSV line; quotes around a field are taken off."""
    # A comma in front lets every field, an empty first one included, begin with one.
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]++|"")*+"|[^,]*)'), 1)
    plain = F.transform(quoted, lambda c: F.when(c.startswith('"'), F.replace(
        F.regexp_replace(c, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(c))
    return F.when(F.contains(line, F.lit('"')), plain).otherwise(F.split(line, ",", -1))


def log_tables(files: DataFrame, root_uri: str, header_line: int = HEADER_LINE, encoding: str = LOG_ENCODING) -> DataFrame:
    """Log files given as ``binaryFile`` rows: file_path, file_mtime, header (null if missing), time_at and data lines.

    ``time_at`` is the 1-based place of the TIME column, null if there is none.
    """
    prepare(files.sparkSession)
    base = root_uri.rstrip("/") + "/"
    per_file = files.select(
        F.when(F.col("path").startswith(base), F.substring(F.col("path"), len(base) + 1, 1 << 30))
        .otherwise(F.col("path")).alias("file_path"),
        F.col("modificationTime").alias("file_mtime"),
        _lines(F.col("content"), encoding).alias("lines"))
    per_file = per_file.select("file_path", "file_mtime", _cells(F.try_element_at("lines", F.lit(header_line + 1))).alias("header"),
                               F.slice("lines", header_line + 2, 1 << 30).alias("data"))
    time_at = F.nullif(F.array_position("header", TIME_COLUMN), F.lit(0)).cast("int")
    return per_file.select("file_path", "file_mtime", "header", time_at.alias("time_at"), "data")


def signal_rows(files: DataFrame, root_uri: str, signals: DataFrame | None,
                header_line: int = HEADER_LINE, encoding: str = LOG_ENCODING) -> DataFrame:
    """Long rows of raw log files given as ``binaryFile`` rows.

    Works on batch and streaming DataFrames alike (row-level expressions
    only). ``signals`` (one ``signal`` column) restricts the output to those
    signals; a file lacking one simply yields none for it. A file without a
    TIME column yields no rows; :func:`file_report` names it.
    """
    per_line = (log_tables(files, root_uri, header_line, encoding).where("time_at IS NOT NULL")
                .select("file_path", "file_mtime", "header", "time_at", F.posexplode("data").alias("row_no", "line"))
                .select("file_path", "file_mtime", "header", "time_at", "row_no", _cells(F.col("line")).alias("cells")))
    per_line = per_line.withColumn("time_text", F.nullif(F.try_element_at("cells", F.col("time_at")), F.lit("")))
    cells = per_line.select(
        "file_path", "file_mtime", "row_no", "time_text",
        F.inline(F.arrays_zip(F.col("header").alias("signal"), F.col("cells").alias("value"))))
    cells = cells.filter((F.col("signal") != TIME_COLUMN) & F.col("signal").isNotNull())
    if signals is not None:
        cells = cells.join(signals.select("signal"), "signal", "left_semi")
    return cells.select(
        "file_path", "file_mtime", F.col("row_no").cast("int"), "time_text", "signal",
        F.col("value").try_cast("double").try_cast("tinyint").alias("level"))


def file_report(listed: DataFrame, tables: DataFrame, signals: DataFrame) -> DataFrame:
    """What could be read of each file: path, status, n_lines, n_bad_times and n_signals.

    ``listed`` (path) names the files, ``tables`` is what :func:`log_tables` found in those that are not empty.
    Status is 'read', 'no_header' or 'no_time'; the numbers of data lines, of
    lines whose time cannot be read and of header columns in ``signals`` are null unless it is 'read'.
    """
    unreadable = lambda line: parse_time_text(F.try_element_at(_cells(line), F.col("time_at"))).isNull()
    sized = tables.select(F.col("file_path").alias("path"), "header", "time_at", F.size("data").cast("bigint").alias("lines"),
                          F.size(F.filter("data", unreadable)).cast("bigint").alias("bad"))
    known = (sized.select("path", F.explode("header").alias("signal")).join(signals.select("signal").distinct(), "signal", "left_semi")
             .groupBy("path").agg(F.count(F.lit(1)).alias("known")))
    status = (F.when(F.col("header").isNull(), "no_header").when(F.col("time_at").isNull(), "no_time").otherwise("read"))
    read = lambda value: F.when(F.col("status") == "read", value)
    return (listed.select("path").join(sized, "path", "left").join(known, "path", "left").withColumn("status", status)
            .select("path", "status", read(F.col("lines")).alias("n_lines"), read(F.col("bad")).alias("n_bad_times"),
                    read(F.coalesce("known", F.lit(0))).alias("n_signals")))


def _hidden(path: str) -> bool:
    """Whether Spark's readers pass over the file because of its name."""
    return path.rsplit("/", 1)[-1][:1] in ("_", ".")


def _escaped(path: str) -> str:
    """The path with characters that would be read as a pattern escaped."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _visible_copies(spark: SparkSession, base: str, paths: list[str]) -> tuple[str, DataFrame]:
    """Copy files that Spark passes over to names it reads: (folder, copy and original).

    Such names are rare (a leading ``_`` or ``.``), so the driver copies them
    one by one within the file system.
    """
    folder = new_work_dir(spark, "hidden")
    fs, _, jvm = _fs(spark, base)
    target_fs, _, _ = _fs(spark, folder)
    rows = []
    for i, path in enumerate(paths):
        source = jvm.org.apache.hadoop.fs.Path(f"{base}/{path}")
        jvm.org.apache.hadoop.fs.FileUtil.copy(fs, source, target_fs, jvm.org.apache.hadoop.fs.Path(f"{folder}/{i}.csv"),
                                               False, spark.sparkContext._jsc.hadoopConfiguration())
        changed = dt.datetime.fromtimestamp(fs.getFileStatus(source).getModificationTime() / 1000, tz=dt.timezone.utc)
        rows.append((f"{i}.csv", f"{base}/{path}", changed))
    return folder, spark.createDataFrame(rows, "copy string, path string, modificationTime timestamp")


def copy_hidden(spark: SparkSession, root: str, folder: str, glob: str = "*.csv") -> None:
    """Copy the log files that Spark passes over because of their names into ``folder``, each once.

    A copy's name is the file's relative path, encoded, behind a letter; it keeps the modification time.
    """
    fs, _, jvm = _fs(spark, root)
    target_fs, target, _ = _fs(spark, folder)
    target_fs.mkdirs(target)
    base, conf = qualified_root(spark, root), spark.sparkContext._jsc.hadoopConfiguration()
    listed = file_manifest(spark, root, glob).where(F.element_at(F.split("path", "/"), -1).rlike("^[_.]"))
    for row in listed.select("path", F.unix_millis("mtime").alias("changed")).collect():
        name = f"h{quote(row.path, safe='')}"
        copy = jvm.org.apache.hadoop.fs.Path(target, name)
        if not target_fs.exists(copy):
            # Named with a dot until it is whole, so that no stream reads half of it.
            unfinished = jvm.org.apache.hadoop.fs.Path(target, f".{name}")
            jvm.org.apache.hadoop.fs.FileUtil.copy(fs, jvm.org.apache.hadoop.fs.Path(f"{base}/{row.path}"), target_fs, unfinished, False, conf)
            target_fs.setTimes(unfinished, row.changed, -1)
            target_fs.rename(unfinished, copy)


def original_path(path: Column, root_uri: str) -> Column:
    """The path of the file that a copy made by :func:`copy_hidden` stands for."""
    name = F.replace(F.regexp_extract(path, "/h([^/]*)$", 1), F.lit("+"), F.lit("%2B"))
    return F.concat(F.lit(f"{root_uri}/"), F.url_decode(name))


def _read_hidden(spark: SparkSession, base: str, paths: list[str]) -> DataFrame:
    """``binaryFile`` rows of files that Spark passes over."""
    folder, names = _visible_copies(spark, base, paths)
    copies = spark.read.format("binaryFile").load(folder).select(
        F.element_at(F.split("path", "/"), -1).alias("copy"), "length", "content")
    return copies.join(names, "copy").select("path", "modificationTime", "length", "content")


def read_log_files(spark: SparkSession, root: str, paths: list[str] | None = None,
                   glob: str = "*.csv") -> DataFrame:
    """``binaryFile`` rows of the log files under ``root`` (or just ``paths``)."""
    base = qualified_root(spark, root)
    if paths is None:
        listed = file_manifest(spark, root, glob)
        hidden = [r.path for r in listed.where(F.element_at(F.split("path", "/"), -1).rlike("^[_.]")).collect()]
        seen = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
                .option("recursiveFileLookup", True).load(root))
    else:
        hidden, plain = [p for p in paths if _hidden(p)], [p for p in paths if not _hidden(p)]
        with shared_listing(spark):
            seen = (spark.read.format("binaryFile").load([f"{base}/{_escaped(p)}" for p in plain]) if plain else
                    spark.createDataFrame([], "path string, modificationTime timestamp, length bigint, content binary"))
    return seen.unionByName(_read_hidden(spark, base, hidden)) if hidden else seen


def scan_signal_csv(spark: SparkSession, root: str, signals: DataFrame | None = None,
                    paths: list[str] | None = None, header_line: int = HEADER_LINE,
                    encoding: str = LOG_ENCODING, glob: str = "*.csv") -> DataFrame:
    """Raw log CSVs under ``root`` as (file_path, file_mtime, row_no, time_text, signal, level).

    ``row_no`` is the 0-based data line; empty TIME reads as null and an
    empty level field as a null level. Header-only files give no rows.
    """
    files = read_log_files(spark, root, paths, glob)
    return signal_rows(files, qualified_root(spark, root), signals, header_line, encoding)


def pair_lines(spark: SparkSession, pair_dir: str, encoding: str = LOG_ENCODING,
               only: list[str] | None = None) -> DataFrame | None:
    """Data lines of the per-name pair files, all fields as text, with their place in the file (``block``, ``line``).

    Only the folder's own '*.csv' files are read, so an open-start snapshot kept elsewhere never mixes in. Names with a
    leading '_' or '.' count too. ``only`` lists the file names wanted. None if there is no such file.
    """
    prepare(spark)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in PAIR_HEADER])

    def lines(files: list[str]) -> DataFrame:
        # The file name comes URI-encoded; decode %XX escapes only ('+' is literal).
        name = F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B"))
        return (spark.read.option("header", True).option("encoding", java_charset(encoding))
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .schema(schema).csv([_escaped(f) for f in files])
                .select(name.alias("file_name"), *PAIR_HEADER, F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("line")))

    fs, path, _ = _fs(spark, pair_dir)
    base, wanted = qualified_root(spark, pair_dir), None if only is None else set(only)
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isFile() and s.getPath().getName().endswith(".csv")]
    names = [name for name in names if wanted is None or name in wanted]
    hidden, plain = [n for n in names if _hidden(n)], [n for n in names if not _hidden(n)]
    out = lines([f"{base}/{n}" for n in plain]) if plain else None
    if hidden:
        folder, copies = _visible_copies(spark, base, hidden)
        renamed = (lines([folder]).withColumnRenamed("file_name", "copy").join(copies, "copy")
                   .withColumn("file_name", F.element_at(F.split("path", "/"), -1))
                   .select("file_name", *PAIR_HEADER, "block", "line"))
        out = renamed if out is None else out.unionByName(renamed)
    return out


def read_pairs(spark: SparkSession, pair_dir: str, encoding: str = LOG_ENCODING) -> DataFrame:
    """Data lines of the per-name pair files: file_name, x_time and y_time as text, duration_ms."""
    found = pair_lines(spark, pair_dir, encoding)
    if found is None:
        return spark.createDataFrame([], "file_name string, x_time string, y_time string, duration_ms bigint")
    return found.select("file_name", F.col("X_TIME").alias("x_time"), F.col("Y_TIME").alias("y_time"),
                        F.col("DURATION_MS").try_cast("bigint").alias("duration_ms"))


def scan_pair_files(spark: SparkSession, pair_dir: str, encoding: str = LOG_ENCODING) -> DataFrame:
    """The pair files of one folder as one table; the series is the file name without '.csv'."""
    lines = read_pairs(spark, pair_dir, encoding)
    return lines.select(F.regexp_replace("file_name", r"\.csv$", "").alias("series"),
                        parse_time_text(F.col("x_time")).alias("x_time"),
                        parse_time_text(F.col("y_time")).alias("y_time"), "duration_ms")
