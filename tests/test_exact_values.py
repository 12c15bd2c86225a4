"""Ranks over many partitions, exact whole numbers in profiles, and time text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linewise.functions.times import parse_time_text
from linewise.operators.ranking import global_rank


@pytest.mark.parametrize("partitions", [3, 16])
def test_ranks_of_a_wide_table(spark, partitions):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("k"), *(F.repeat(F.lit("x"), i).alias(f"c{i}") for i in range(5)),
                                       F.col("id").alias("unused"))
    ranked = global_rank(rows, [F.col("k")], "r", partitions=partitions).select("k", "r").toPandas()
    assert (ranked.k.rank().astype(int) == ranked.r).all()


def test_time_text_with_a_line_break_is_unreadable(spark):
    rows = spark.createDataFrame([("2026/01/05 08:00:00",), ("2026/01/05 08:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_time_text(F.col("t"))).collect()] == [False, True]
