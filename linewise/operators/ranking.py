"""Global ranks and page numbers without a single-partition sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the order key, sorted inside each partition
and written once with their partition and position. The counts per partition
and the ranks are both read from that table, so they always agree. The offset
table has one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.text import page_label
from linewise.session import cut_lineage

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "r",
                total_col: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank in the total order ``order`` (ties need a unique key).

    ``total_col``, when given, receives the total row count, which falls out
    of the same partition counts.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order)
                         .sortWithinPartitions(*order)
                         .withColumn("_mid", F.monotonically_increasing_id()), "ranked")
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", _POSITION_BITS))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(whole), F.lit(0)))
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("_n").over(Window.partitionBy()))
    position = F.col("_mid") - F.shiftleft("_pid", _POSITION_BITS)
    return (ranged.join(offsets.drop("_n"), "_pid")
            .withColumn(rank_col, F.col("_off") + position + 1)
            .drop("_pid", "_mid", "_off"))


def paginate(df: DataFrame, order: list[Column], page_size: int = 2000,
             label_col: str = "pages", keep_page_no: bool = False) -> DataFrame:
    """Page number floor((r - 1) / page_size) + 1 and its sheet label."""
    ranked = global_rank(df, order, "_r")
    page_no = (F.floor((F.col("_r") - 1) / page_size) + 1).cast("bigint")
    out = ranked.withColumn("page_no", page_no).withColumn(label_col, page_label(F.col("page_no")))
    out = out.drop("_r")
    return out if keep_page_no else out.drop("page_no")
