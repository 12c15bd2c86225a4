"""Quality rules whose limits adapt to each language and source.

For each document a few measures are taken. Their distribution per language
and source is kept as a quantile sketch: counts over buckets whose bounds grow by
a fixed ratio. Such sketches merge by adding counts, so the same rows
give the limits of a source and, merged, of a whole language. Documents far
outside the usual range of their own group are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm.source_mix import word_array
from linewise.session import cut_lineage
from linewise.tables import read_table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Each measure is a count per unit of size. Its margin is added to every limit, so that a group of
#: spotless documents does not condemn a small blemish.
MEASURES = {"symbol_share": ("n_symbols", "word_chars", 0.01),
            "repeated_line_share": ("n_dup_lines", "n_lines", 0.05),
            "word_length": ("word_chars", "n_words", 0.5)}
#: Bounds of sketch buckets grow by this ratio, which is the relative error of a quantile.
RATIO = 1.05
#: A limit is this many times the distance between median and upper quantile above the median.
UPPER, REACH = 0.9, 2.0
#: The limit of a language counts as much as so many documents of the group itself.
COMMON_WEIGHT = 200
#: Counts vary by chance: so many standard deviations above the expected count are usual.
CHANCE = 2.0

_BLANK = r"[^\x20\x09-\x0D]"


def _repeated_words(frame: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside five-word windows that occur twice or more in the text.

    The windows of most texts all differ, which a set of their hashes shows.
    Only for the others are (hash, position) pairs sorted.
    """
    size = F.size("words")
    starts = F.when(size >= WINDOW, F.sequence(F.lit(0), size - WINDOW)).otherwise(F.array().cast("array<int>"))
    words = F.col("words")
    frame = frame.withColumn("starts", starts)
    frame = frame.withColumn("windows", F.transform("starts", lambda i: F.xxhash64(*(words[i + k] for k in range(WINDOW)))))
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    frame = frame.withColumn("pairs", F.when(repeated, F.sort_array(F.arrays_zip("windows", "starts"))))
    pairs = F.col("pairs")
    same = lambda x, y: F.coalesce(x["windows"] == y["windows"], F.lit(False))
    found = F.filter("pairs", lambda x, i: same(F.get(pairs, i - 1), x) | same(F.get(pairs, i + 1), x))
    frame = frame.withColumn("hits", F.sort_array(F.transform(found, lambda x: x["starts"])))
    hits = F.col("hits")
    new = F.transform("hits", lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(hits, i + 1) - x, F.lit(WINDOW))))
    count = F.aggregate(new, F.lit(0).cast("bigint"), lambda total, x: total + x)
    return frame.withColumn("n_repeat_words", F.coalesce(count, F.lit(0).cast("bigint"))).drop(
        "starts", "windows", "pairs", "hits")


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of words, characters, symbols, repeated lines and repeated words of each text."""
    text = F.coalesce("text", F.lit(""))
    frame = docs.select("doc_id", "lang", "source", word_array(text).alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(_BLANK)).alias("lines"),
                        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
                        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("bigint").alias("word_chars"))
    frame = _repeated_words(frame)
    return frame.select("doc_id", "lang", "source", F.size("words").cast("bigint").alias("n_words"), "word_chars",
                        "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
                        "n_repeat_words", F.size("lines").alias("n_lines"))


def _measure_columns() -> dict[str, Column]:
    return {name: F.col(count) / F.greatest(size, F.lit(1)) for name, (count, size, _) in MEASURES.items()}


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Upper limit of each measure per language and source, from merged sketches.

    The fewer documents a group has, the nearer its limit is to that of its language.
    Returns ``lang``, ``source``, ``measure``, ``upper``. Null languages and sources are
    groups of their own.
    """
    rows = measured.select("lang", "source", F.explode(F.create_map(
        *(x for name in MEASURES for x in (F.lit(name), F.col(name))))).alias("measure", "value"))
    bucket = F.when(F.col("value") > 0, F.ceil(F.log(F.col("value")) / F.log(F.lit(RATIO)))).otherwise(-(1 << 30))
    sketch = cut_lineage(rows.groupBy("lang", "source", "measure", bucket.alias("bucket"))
                         .agg(F.count("*").alias("n")), "sketches")
    groups = sketch.groupBy("lang", "source", "measure").agg(F.sum("n").alias("rows"))
    whole = sketch.groupBy("lang", "measure", "bucket").agg(F.sum("n").alias("n"))
    own = _quantiles(sketch, ["lang", "source", "measure"])
    common = _quantiles(whole, ["lang", "measure"]).select(
        F.col("lang").alias("l"), F.col("measure").alias("m"), F.col("upper").alias("common"))
    found = groups.join(own.select(F.col("lang").alias("gl"), F.col("source").alias("gs"), F.col("measure").alias("gm"), "upper"),
                        F.col("lang").eqNullSafe(F.col("gl")) & F.col("source").eqNullSafe(F.col("gs")) & (F.col("measure") == F.col("gm")))
    found = found.join(common, F.col("lang").eqNullSafe(F.col("l")) & (F.col("measure") == F.col("m")))
    own_share = F.col("rows") / (F.col("rows") + COMMON_WEIGHT)
    margin = F.create_map(*(F.lit(x) for name, (_, _, margin) in MEASURES.items() for x in (name, margin)))[F.col("measure")]
    return found.select("lang", "source", "measure",
                        (own_share * F.col("upper") + (1 - own_share) * F.col("common") + margin).alias("upper"))


def _quantiles(sketch: DataFrame, group: list[str]) -> DataFrame:
    """The limit of each group from its sketch: the median plus a multiple of the upper spread."""
    running = Window.partitionBy(*group).orderBy("bucket")
    whole = Window.partitionBy(*group)
    ranked = sketch.withColumn("share", F.sum("n").over(running) / F.sum("n").over(whole))
    value = F.when(F.col("bucket") == -(1 << 30), 0.0).otherwise(F.pow(F.lit(RATIO), F.col("bucket")))
    at = lambda q: F.min(F.when(F.col("share") >= q, value))
    return ranked.groupBy(*group).agg((at(0.5) + REACH * (at(UPPER) - at(0.5))).alias("upper"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measure every row of ``docs`` (doc_id, text, lang, source) and say which to keep.

    ``base_failed`` marks texts of under 10 words or with over 20 % repeated
    words. The others are kept unless a measure is above the limit of their own
    language and source by more than chance: in a short text, one repeated line
    is a large share but says little. Null and empty texts have no words and fail. Repeated rows are judged alike.
    """
    measured = text_measures(docs).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    measured = cut_lineage(measured.withColumns(_measure_columns()), "measures")
    limits = (adaptive_limits(measured.where("not base_failed")).groupBy(F.col("lang").alias("l"), F.col("source").alias("s"))
              .pivot("measure", list(MEASURES)).agg(F.first("upper")))
    limits = limits.select("l", "s", *(F.col(name).alias(f"{name}_limit") for name in MEASURES))
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    outside = F.lit(False)
    for name, (count, size, _) in MEASURES.items():
        usual = F.col(f"{name}_limit") * F.greatest(size, F.lit(1))
        outside |= F.col(count) > usual + CHANCE * F.sqrt(usual + 1)
    return joined.withColumn("kept", ~F.col("base_failed") & ~outside).drop("l", "s")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge_quality(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *MEASURES)
