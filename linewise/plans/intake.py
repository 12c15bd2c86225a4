"""Take in a whole folder of raw log files, whatever their state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.signal_map import check_signal_map, mapped_signals
from linewise.session import cut_lineage
from linewise.sources import logfiles


def take_in_logs(spark: SparkSession, root: str, signal_map: DataFrame, out_dir: str) -> DataFrame:
    """Save the lines of all log files under ``root`` that can be read, and report on every file.

    ``out_dir`` gets two Parquet tables: ``lines``, in the form of :func:`linewise.sources.logfiles.scan_signal_csv` with all signals,
    and ``set_aside`` (path, status) with the files that cannot be read. Returns the report
    (:func:`linewise.sources.logfiles.file_report`). No file has a say in another one's row.
    """
    listed = cut_lineage(logfiles.file_manifest(spark, root), "listing")
    files = logfiles.read_log_files(spark, root)
    base = logfiles.qualified_root(spark, root)
    logfiles.signal_rows(files, base, None).write.mode("overwrite").parquet(f"{out_dir}/lines")
    wanted = mapped_signals(check_signal_map(signal_map))
    report = cut_lineage(logfiles.file_report(listed, logfiles.log_tables(files, base), wanted), "report")
    report.where(F.col("status") != "read").select("path", "status").write.mode("overwrite").parquet(f"{out_dir}/set_aside")
    return report
