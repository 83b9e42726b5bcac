"""The record behind each business's page: profile, rating, latest reviews and tips, similar businesses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.columns import is_valid_id, parse_mdy_date
from reviewlens.operators.relational import top_k_per_group
from reviewlens.operators.similarity import both_directions
from reviewlens.plans import inputs


def listed(rows: DataFrame, name: str, k: int, order: list[Column], entry: Column) -> DataFrame:
    """(business_id, name): the `entry` of each business's first k rows, in order."""
    best = top_k_per_group(rows, "business_id", k, order).select("business_id", F.struct("rank", entry.alias("entry")).alias("e"))
    return best.groupBy("business_id").agg(F.transform(F.sort_array(F.collect_list("e")), lambda e: e["entry"]).alias(name))


def business_pages(spark: SparkSession, base_dir: str, n_reviews: int = 10, n_tips: int = 10, n_similar: int = 5) -> DataFrame:
    """One nested row per business, also for those without reviews or tips."""
    businesses = inputs.clean_businesses(spark, base_dir).select("business_id", "name", "city", "categories")
    reviews = inputs.current(spark, base_dir).where(is_valid_id("business_id"))
    latest_reviews = listed(
        reviews, "reviews", n_reviews, [F.desc_nulls_last("review_date"), F.desc("ingested_at"), F.asc("review_id")],
        F.struct("review_id", "user_id", "stars", "review_date", "text"))
    rating = inputs.current_facts(spark, base_dir).where(is_valid_id("business_id")).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars"))

    tips = inputs.table(spark, base_dir, "tips").where(is_valid_id("business_id")).distinct().withColumn(
        "tip_date", parse_mdy_date("tip_date"))
    latest_tips = listed(
        tips, "tips", n_tips, [F.desc_nulls_last("tip_date"), F.desc_nulls_last("likes"), F.asc_nulls_last("text"), F.asc("user_id")],
        F.struct("user_id", "tip_date", "likes", "text"))
    tipped = tips.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_tips"))

    partners = both_directions(inputs.supported_pairs(spark, base_dir)).select(
        F.col("src").alias("business_id"), F.col("dst").alias("partner"), "support", "cosine")
    named = partners.join(businesses.select(F.col("business_id").alias("partner"), "name"), "partner")
    similar = listed(named, "similar", n_similar, [F.desc("cosine"), F.desc("support"), F.asc("partner")],
                     F.struct(F.col("partner").alias("business_id"), "name", "cosine"))

    pages = businesses
    for part in (rating, latest_reviews, tipped, latest_tips, similar):
        pages = pages.join(part, "business_id", "left")

    def counted(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast("long").alias(column)

    def filled(column: str) -> Column:
        return F.coalesce(column, F.array()).alias(column)

    return pages.select("business_id", "name", "city", "categories", counted("n_reviews"), "avg_stars", filled("reviews"),
                        counted("n_tips"), filled("tips"), filled("similar"))


def write_pages(pages: DataFrame, path: str) -> None:
    """One JSON object per business and line, NULL fields included."""
    pages.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
