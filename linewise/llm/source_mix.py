"""Mix sources to target weights by thresholds on a hash of the document id.

Every document has a fixed hash. A source's share is met by taking the
documents whose hash lies under a threshold, so a larger budget always takes a
superset of a smaller one. The threshold comes from histograms: words are summed by
source and hash bucket, and only the bucket in which the budget ends is split
further. No documents are sorted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.operators.ranking import global_rank
from linewise.llm.text_hash import row_key
from linewise.session import cut_lineage
from linewise.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BUCKET_BITS = 10
HASH_BITS = 60


def word_array(text: Column) -> Column:
    """The words of a text: runs of characters other than space and ASCII tab to carriage return."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     ")
    return F.array_remove(F.split(spaced, " "), "")


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Share the sum of ``source_size`` among sources by weight and add ``target``.

    Sources in order of their names (null last) get the weights in turn. A
    target stops at ``max_repeats`` times its source's size; what is above goes
    to the others by weight. All targets then are the weight times one common
    level, or the limit, so only that level has to be found.
    """
    ranked = global_rank(totals, [F.col("source").asc_nulls_last()], "place")
    turn = (F.col("place") - 1) % len(weights)
    weight = reduce(lambda rest, i: F.when(turn == i, float(weights[i])).otherwise(rest), range(len(weights)), F.lit(0.0))
    ranked = cut_lineage(ranked.withColumn("weight", weight)
                         .withColumn("most", F.col("source_size") * float(max_repeats)), "weights")
    level, last = 0.0, -1.0
    while level > last:
        full = F.col("most") <= F.col("weight") * level
        total, fixed, open_weight = ranked.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        last = level
        if open_weight:
            level = max(level, ((total or 0) - (fixed or 0)) / open_weight)
    return ranked.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def budget_limits(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add to ``budgets`` (source, budget) the hash ``limit`` under which a source's words meet its budget.

    Only the bucket where the running sum passes the budget is split again,
    until it holds one hash or all bits are used. That last bucket is taken if
    this brings the sum nearer to the budget.
    """
    shift = HASH_BITS - BUCKET_BITS
    edge = budgets.select("source", F.lit(0).cast("bigint").alias("prefix"), F.col("budget").cast("double").alias("rest"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cells = sized.where("size > 0")
    while True:
        inside = cells.join(edge.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).where(
            F.shiftright("hash", shift + BUCKET_BITS) == F.col("prefix"))
        sums = (inside.groupBy("source", "rest", F.shiftright("hash", shift).alias("bucket"))
                .agg(F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high")))
        passed = sums.withColumn("under", F.coalesce(F.sum("words").over(before), F.lit(0)))
        edge = cut_lineage(passed.where("under <= rest and rest < under + words").select(
            "source", F.col("bucket").alias("prefix"), (F.col("rest") - F.col("under")).alias("rest"), "words",
            (F.col("low") == F.col("high")).alias("single")), "edges")
        if shift == 0 or edge.where("not single").isEmpty():
            break
        shift -= BUCKET_BITS
    taken = F.col("prefix") + (F.col("rest") * 2 >= F.col("words")).cast("bigint")
    return edge.select("source", F.shiftleft(taken, shift).alias("limit"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, source, text).

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words that the
    source should give), ``repeats`` (times the document is taken) and
    ``taken`` (words taken) and ``row_key`` (see ``text_hash.row_key``). All documents of a source are taken equally often, and
    those under its hash limit once more. Rows with the same doc_id are taken
    alike; null ids share one hash; documents without words count for nothing.
    Other columns are ignored.
    """
    sized = cut_lineage(docs.select(
        "doc_id", "source", F.size(word_array(F.col("text"))).cast("bigint").alias("size"), row_key(),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS).alias("hash")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = cut_lineage(targets.withColumn("whole", whole)
                          .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")), "targets")
    limits = budget_limits(sized, targets)
    plan = targets.join(limits.withColumnRenamed("source", "limited"), F.col("source").eqNullSafe(F.col("limited")), "left")
    plan = plan.select(F.col("source").alias("of"), "source_size", "target", "whole", F.coalesce("limit", F.lit(0)).alias("limit"))
    repeats = (F.col("whole") + (F.col("hash") < F.col("limit")).cast("bigint")).cast("bigint")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target", repeats.alias("repeats"),
                    (F.col("size") * repeats).alias("taken"), "row_key"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents with weights of 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "repeats")
