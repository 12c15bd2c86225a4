"""Purchasing reports: prices against agreements, and spend by category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.session import cut_lineage, new_work_dir
from linewise.tables import read_table

CANCELLED = "取消"
AMOUNT = "decimal(38,5)"


def judged_lines(purchases: DataFrame, goods: DataFrame) -> DataFrame:
    """Purchase lines with their agreed price and site, and in ``reason`` why a line cannot be compared (else null)."""
    agreed = goods.select("item_code", "supplier_site_code", F.col("unit_price").alias("agreed_price"))
    reason = (F.when(F.col("item_code").isNull(), "no item code")
              .when(F.col("supplier_site_code").isNull(), "unknown item")
              .when(F.col("unit_price").isNull(), "no price")
              .when(F.col("agreed_price").isNull(), "no agreed price"))
    return (purchases.where(F.col("status") != CANCELLED).select("purchase_id", "item_code", "quantity", "unit_price")
            .join(agreed, "item_code", "left").withColumn("reason", reason))


def supplier_price_check(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """What was paid and what was agreed, per supplier site.

    Lines that cannot be compared are written to ``out_path`` (Parquet, with the reason), or else to a new folder under
    the checkpoint folder.
    """
    lines = cut_lineage(judged_lines(read_table(spark, tables_dir, "purchase_results"), read_table(spark, tables_dir, "agreed_goods")), "prices")
    lines.where("reason is not null").write.parquet(out_path or f"{new_work_dir(spark, 'unpriced')}/lines.parquet")
    paid, agreed = F.col("quantity") * F.col("unit_price"), F.col("quantity") * F.col("agreed_price")
    sites = read_table(spark, tables_dir, "supplier_sites").select("supplier_site_code", "supplier_name")
    return (lines.where("reason is null").groupBy("supplier_site_code")
            .agg(F.count("*").alias("n_lines"), F.count_if(F.col("unit_price") > F.col("agreed_price")).alias("n_above"),
                 F.sum(paid).cast(AMOUNT).alias("amount"), F.sum(agreed).cast(AMOUNT).alias("agreed_amount"))
            .join(sites, "supplier_site_code", "left")
            .select("supplier_site_code", "supplier_name", "n_lines", "n_above", "amount", "agreed_amount",
                    (F.col("amount") - F.col("agreed_amount")).cast(AMOUNT).alias("difference")))


def category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend per small, medium and large item category, for lines without a known one, and in total.

    Lines are added up per month and item before they meet the masters, so that an item
    that is ordered very often is one row by then.
    """
    items = (read_table(spark, tables_dir, "purchase_results").where(F.col("status") != CANCELLED)
             .groupBy(F.trunc("ordered_at", "month").alias("month"), "item_code")
             .agg(F.count("*").alias("n_lines"), F.count_if(F.col("unit_price").isNull()).alias("n_unpriced"),
                  F.sum(F.col("quantity") * F.col("unit_price")).cast(AMOUNT).alias("amount")))
    known = (read_table(spark, tables_dir, "agreed_goods").select("item_code", "category_no")
             .join(read_table(spark, tables_dir, "item_categories").select("category_no"), "category_no", "left_semi"))
    code, none = F.col("category_no"), F.lit(None).cast("string")

    def level(name: str, category: Column) -> Column:
        return F.struct(F.lit(name).alias("level"), category.alias("category"))

    levels = F.when(code.isNull(), F.array(level("unknown", none), level("total", none))).otherwise(F.array(
        level("small", code), level("medium", F.substring(code, 1, 4)), level("large", F.substring(code, 1, 2)), level("total", none)))
    return (items.join(known, "item_code", "left").select("month", F.explode(levels).alias("of"), "n_lines", "n_unpriced", "amount")
            .groupBy("month", "of.level", "of.category")
            .agg(F.sum("n_lines").alias("n_lines"), F.sum("n_unpriced").alias("n_unpriced"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT).alias("amount")))
