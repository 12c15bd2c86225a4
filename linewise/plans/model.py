"""Model jobs: conditional-frequency fits, scoring and holdout checks.

The measurement table relates process settings (X) to inspection results
(Y). Models are smoothed frequency tables fitted by aggregation and scored
by joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.text import shortest_decimal_text
from linewise.operators import condfreq, profiling
from linewise.operators.ranking import global_rank
from linewise.session import cut_lineage
from linewise.tables import read_table

SETTING = "k02_b_s2_p1_weld_tempset_zone1_val"
SETTING_2 = "k02_b_s2_p2_weld_zone1_val"
GAP = "k03_c_s3_p4_inspect_gap_upper_val"
STEP = "k03_c_s3_p5_inspect_step_upper_val"
TRAIN_MAX_SETTING = 4.50     # scoring jobs train below this to leave unseen settings
PROFILE_POINTS = (3.05, 3.45, 9.99)
DEFAULT_SEED = 20260105
TRAIN_FRACTION = 0.9


def _measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "measurements")


def condfreq_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint counts of setting and gap result, with totals per setting."""
    rows = condfreq.clean_rows(_measurements(spark, tables_dir), [SETTING], [GAP])
    return (condfreq.condfreq_counts(rows, ["x0"], "y0")
            .select(F.col("x0").alias("x"), F.col("y0").alias("y"), "n", "n_x"))


def condfreq_marginal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed marginal distribution of the gap result."""
    rows = condfreq.clean_rows(_measurements(spark, tables_dir), [SETTING], [GAP])
    return condfreq.condfreq_marginal(rows, "y0").select(F.col("y0").alias("y"), "n", "p")


def fit_condfreq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P(gap | setting pair) and P(step | setting pair), joint key."""
    model = cut_lineage(condfreq.fit(_measurements(spark, tables_dir), [SETTING, SETTING_2], [GAP, STEP]), "model")
    dist = condfreq.model_distribution(model, ["x0", "x1"])
    return dist.select("target", "marginal", F.col("x0").alias("x1"), F.col("x1").alias("x2"),
                       "y", "p")


def _scoring_model(df: DataFrame) -> DataFrame:
    train = df.filter(F.col(SETTING) <= TRAIN_MAX_SETTING)
    return cut_lineage(condfreq.fit(train, [SETTING], [GAP, STEP]), "model")


def _setting_points(df: DataFrame) -> DataFrame:
    return df.select(condfreq.as_number(df, SETTING).alias("x0"))


def predict_proba(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of both targets at every setting value of the table."""
    df = _measurements(spark, tables_dir)
    out = condfreq.predict_proba(_scoring_model(df), _setting_points(df), ["x0"], [GAP, STEP])
    return out.select("target", F.col("x0").alias("x"), "y", "p")


def predict_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most probable result of both targets at every setting value."""
    df = _measurements(spark, tables_dir)
    out = condfreq.predict_class(_scoring_model(df), _setting_points(df), ["x0"], [GAP, STEP])
    return out.select("target", F.col("x0").alias("x"), "y_pred")


def split_units(df: DataFrame, id_col: str, fraction: float = TRAIN_FRACTION,
                seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly floor(fraction * D) of the D distinct ids are 'train'.

    Each id gets a pseudo-random key from a hash of (seed, id), so the split
    depends only on seed and id, not on partitioning; ids are ranked by that
    key with the distributed global rank.
    """
    ids = df.select(id_col).distinct().filter(F.col(id_col).isNotNull())
    keyed = ids.withColumn("_h", F.xxhash64(F.lit(seed), F.col(id_col)))
    ranked = global_rank(keyed, [F.col("_h"), F.col(id_col)], "_r", total_col="_d")
    train = F.col("_r") <= F.floor(F.col("_d") * F.lit(fraction))
    return ranked.select(id_col, F.when(train, "train").otherwise("test").alias("split"))


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded 90/10 split of work pieces, exact sizes."""
    return split_units(_measurements(spark, tables_dir), "work_id", seed=seed)


def holdout_predictions(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit on the training pieces, predict the gap class of test pieces.

    The split is recorded as a table in the checkpoint folder first, so the
    fit and the scoring read the very same assignment.
    """
    df = _measurements(spark, tables_dir)
    split = cut_lineage(split_units(df, "work_id", seed=seed), "split")
    rows = df.join(split, "work_id")
    train = rows.filter(F.col("split") == "train")
    model = condfreq.fit(train, [SETTING], [GAP])
    test = (rows.filter(F.col("split") == "test")
            .select("work_id", condfreq.as_number(df, SETTING).alias("x0"))
            .filter(F.col("x0").isNotNull()))
    pred = condfreq.predict_class(model, test, ["x0"], [GAP])
    return (test.join(pred.select("x0", "y_pred"), "x0")
            .select("work_id", F.col("x0").alias("x"),
                    shortest_decimal_text(F.col("y_pred")).alias("pred")))


def conditional_profile(spark: SparkSession, tables_dir: str,
                        points: tuple[float, ...] = PROFILE_POINTS) -> DataFrame:
    """Distribution of the gap result at chosen settings, if supported.

    Supported only when both columns are low-cardinality; the two classes
    (two rows of an aggregate) decide which plan runs.
    """
    df = _measurements(spark, tables_dir)
    classes = profiling.classify_columns(df, "work_id", [SETTING, GAP])
    kinds = {r["column"]: r["class"] for r in classes.collect()}
    pts = spark.createDataFrame([(float(p),) for p in points], "x0 double")
    if all(kinds.get(c) == profiling.LOW_CARDINALITY for c in (SETTING, GAP)):
        model = condfreq.fit(df, [SETTING], [GAP])
        dist = condfreq.predict_proba(model, pts, ["x0"], [GAP])
        return dist.select(F.col("x0").alias("x"), "y", "p", F.lit(True).alias("supported"))
    return pts.select(F.col("x0").alias("x"), F.lit(None).cast("double").alias("y"),
                      F.lit(None).cast("double").alias("p"), F.lit(False).alias("supported"))
