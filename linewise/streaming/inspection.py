"""Watch newly measured work pieces and flag results that are unusual for their machine setting.

The frequency model is fitted once and saved. The stream reads the saved counts, so a restart scores
by the same model. A work piece that is delivered again is recognised by its id,
which the stream keeps in its state, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import condfreq
from linewise.streaming.detector import NO_AGE_LIMIT, run_available

RARE = 0.02
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Keeps the ids seen on disk rather than in the executors' memory.
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def save_model(training: DataFrame, x: str, y: str, path: str) -> None:
    """Fit how often each result ``y`` comes with each setting ``x``, and save the counts."""
    condfreq.fit(training, [x], [y]).write.mode("overwrite").parquet(path)


def probability(pieces: DataFrame, model: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Add ``p``, the smoothed probability of y given x, to rows with x and y.

    A setting that the model has not seen gets the probability over all settings; a result that it has not
    seen counts 0. Without any training rows ``p`` is null. The counts are three small tables that join the rows one by one, so this
    works on streams.
    """
    total = model.agg(F.max("n_total").alias("n"), F.max("k_levels").alias("k")).first()
    n, k = total.n or 0, total.k or 0
    settings = model.groupBy(F.col("x0").alias("x")).agg(F.max("n_x").alias("n_x"))
    results = model.groupBy("y").agg(F.max("n_level").alias("n_y"))
    both = model.select(F.col("x0").alias("x"), "y", F.col("n").alias("n_xy"))
    found = pieces.join(settings, "x", "left").join(results, "y", "left").join(both, ["x", "y"], "left")
    smoothed = lambda count, of: F.try_divide(F.coalesce(F.col(count), F.lit(0)) + alpha, of + alpha * k)
    p: Column = F.when(F.col("n_x").isNotNull(), smoothed("n_xy", F.col("n_x"))).otherwise(smoothed("n_y", F.lit(n)))
    return found.withColumn("p", p if n else F.lit(None).cast("double")).drop("n_x", "n_y", "n_xy")


def watch(spark: SparkSession, arriving: str, model_path: str, x: str, y: str, out_dir: str, checkpoint: str,
          rare: float = RARE, files_per_trigger: int = 1000) -> None:
    """Score the work pieces in the Parquet files that have arrived under ``arriving`` and add them to ``out_dir``.

    Rows are ``work_id``, ``x``, ``y``, ``p`` and ``alert`` (``p`` under ``rare``), one per work piece whatever the number and order of its
    deliveries. Pieces without a number in either column are left out. A later call goes on where this one ended.
    """
    files = (spark.readStream.schema(spark.read.parquet(arriving).schema).option("maxFileAge", NO_AGE_LIMIT)
             .option("maxFilesPerTrigger", files_per_trigger).parquet(arriving))
    pieces = files.select("work_id", condfreq.as_number(files, x).alias("x"), condfreq.as_number(files, y).alias("y"))
    once = pieces.dropna(subset=["x", "y"]).dropDuplicates(["work_id"])
    scored = probability(once, spark.read.parquet(model_path))
    alerts = scored.select("work_id", "x", "y", "p", F.coalesce(F.col("p") < rare, F.lit(False)).alias("alert"))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        run_available(alerts, out_dir, checkpoint)
    finally:
        spark.conf.set(STATE_STORE, before)
