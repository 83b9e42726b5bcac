"""Learned analyses: ratings without the bias of their users, held-out rating prediction and text polarity classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.learning import classify_polarity, md5_prefix_in, predict_ratings, settled_item_biases
from reviewlens.plans import inputs
from reviewlens.session import checkpoint_root


def learned_rating_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted vs actual mean ratings for the held-out (user, business) pairs.

    A rating is held out when md5(user_id || '|' || business_id) starts with `0`.
    """
    checkpoint_root(spark)
    rated = inputs.user_ratings(spark, base_dir).checkpoint()
    held = md5_prefix_in(F.concat(F.col("user_id"), F.lit("|"), F.col("business_id")), "0")
    train = rated.where(~held)
    test = rated.where(held)
    return predict_ratings(train, test)


def review_polarity_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text-only positive/negative labels for held-out current reviews (md5 of review_id starts 0 or 1).

    Labels: 1 for stars >= 4, 0 for stars <= 2; the model sees only the text,
    through its opinion-word counts.
    """
    cur = inputs.current(spark, base_dir)
    labeled = cur.where((F.col("stars") >= 4) | (F.col("stars") <= 2)).select(
        "review_id", "text", (F.col("stars") >= 4).cast("int").alias("label")
    )
    labeled = labeled.withColumn("label", F.col("label").cast("double"))
    out = classify_polarity(labeled, md5_prefix_in(F.col("review_id"), "01"), inputs.lexicon(spark, base_dir))
    return out.select("review_id", F.col("label").cast("int").alias("label"), "predicted",
                      F.col("p1").alias("probability"))


def bias_adjusted_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rated business's mean rating, plain and after taking out how generous its raters are."""
    mean, items = settled_item_biases(inputs.user_ratings(spark, base_dir))
    return items.select("business_id", F.col("n").alias("n_ratings"), "avg_stars",
                        (F.lit(mean) + F.col("bias")).alias("adjusted_stars"))
