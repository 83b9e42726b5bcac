"""Learned models trained and applied as Spark jobs.

Rating prediction uses a regularized baseline (global mean plus user and
business offsets, fitted by alternating grouped aggregates). Text
polarity uses MLlib's logistic
regression over opinion-word rates computed from the review text.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.sentiment import with_sentiment
from reviewlens.session import checkpoint_root


def md5_prefix_in(c: Column, prefixes: str) -> Column:
    """True when the lower-case hex md5 of `c` starts with one of the given hex digits."""
    return F.substring(F.md5(c), 1, 1).isin(*list(prefixes))


def fit_biases(train: DataFrame, user: str, item: str, r: str, reg: float = 5.0, rounds: int = 5):
    """Global mean and regularized user and item offsets (alternating least squares on offsets)."""
    mu = train.agg(F.avg(r)).first()[0]
    b_user = train.select(user).distinct().withColumn("b_u", F.lit(0.0))
    b_item = None
    for _ in range(rounds):
        b_item = (
            train.join(b_user, user)
            .groupBy(item)
            .agg((F.sum(F.col(r) - F.lit(mu) - F.col("b_u")) / (F.count(F.lit(1)) + F.lit(reg))).alias("b_i"))
        )
        b_item = b_item.checkpoint()
        b_user = (
            train.join(b_item, item)
            .groupBy(user)
            .agg((F.sum(F.col(r) - F.lit(mu) - F.col("b_i")) / (F.count(F.lit(1)) + F.lit(reg))).alias("b_u"))
        )
        b_user = b_user.checkpoint()
    return mu, b_user, b_item


def predict_ratings(train: DataFrame, test: DataFrame, user: str = "user_id", item: str = "business_id",
                    r: str = "stars", reg: float = 5.0) -> DataFrame:
    """Predict `test` ratings (user and item seen in `train`) with the bias model."""
    mu, b_user, b_item = fit_biases(train, user, item, r, reg)
    scored = test.join(b_user, user, "inner").join(b_item, item, "inner")
    pred = F.least(F.greatest(F.lit(mu) + F.col("b_u") + F.col("b_i"), F.lit(1.0)), F.lit(5.0))
    return scored.select(user, item, F.col(r).alias("actual"), pred.alias("predicted"))


def settled_item_biases(rated: DataFrame, user: str = "user_id", item: str = "business_id", r: str = "stars",
                        weight: float = 5.0, tolerance: float = 1e-7) -> tuple[float, DataFrame]:
    """The mean rating m and (item, n, avg_r, bias): the offsets q of items that, with offsets h of users, minimise

    sum (r - m - h - q)^2 + weight * (sum h^2 + sum q^2). Users and items are
    fitted in turn until no item's offset moves by `tolerance`. One rating per user and item.
    """
    checkpoint_root(rated.sparkSession)
    rated = rated.select(user, item, r).checkpoint()
    mean = rated.agg(F.avg(r)).first()[0]
    items = rated.groupBy(item).agg(F.count(F.lit(1)).alias("n"), F.avg(r).alias(f"avg_{r}"), F.lit(0.0).alias("bias")).checkpoint()
    while True:
        shrunk = F.sum(F.col(r) - F.lit(mean) - F.col("bias")) / (F.count(F.lit(1)) + F.lit(weight))
        users = rated.join(items.select(item, "bias"), item).groupBy(user).agg(shrunk.alias("bias"))
        moved = rated.join(users, user).groupBy(item).agg(shrunk.alias("_new"))
        moved = items.join(moved, item).select(item, "n", f"avg_{r}", F.col("_new").alias("bias"),
                                               F.abs(F.col("_new") - F.col("bias")).alias("_step")).checkpoint()
        items = moved.drop("_step")
        step = moved.agg(F.max("_step")).first()[0]
        if step is None or step < tolerance:
            return mean, items


OPINION_FEATURES = ("positive_rate", "negative_rate", "n_positive", "n_negative")


def opinion_features(scored: DataFrame) -> DataFrame:
    """Text features from lexicon-scored rows: opinion-word rates and counts."""
    n = F.greatest(F.col("n_tokens"), F.lit(1))
    return scored.withColumns({
        "positive_rate": F.col("n_positive") / n,
        "negative_rate": F.col("n_negative") / n,
        "n_positive": F.col("n_positive").cast("double"),
        "n_negative": F.col("n_negative").cast("double"),
    })


def polarity_pipeline(reg: float = 0.0) -> Pipeline:
    """Opinion-word features -> logistic regression, label column `label`."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(OPINION_FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
    ])


def classify_polarity(labeled: DataFrame, held_out: Column, lexicon: DataFrame, text: str = "text",
                      key: str = "review_id") -> DataFrame:
    """Fit on the rows of `labeled` (label column `label`) not `held_out`, and label the held-out rows.

    Each text is scored once against the opinion lexicon (counts of positive
    and negative words among its tokens) and the scores are checkpointed, so
    the optimizer's passes over the training rows never rescore texts; the
    classifier sees nothing but those text features.
    """
    checkpoint_root(labeled.sparkSession)
    scored = opinion_features(with_sentiment(labeled.withColumn("_held", held_out), lexicon, text=text))
    scored = scored.drop(text).checkpoint()
    model = polarity_pipeline().fit(scored.where(~F.col("_held")))
    out = model.transform(scored.where(F.col("_held")))
    return out.select(
        "*",
        F.col("prediction").cast("int").alias("predicted"),
        vector_to_array("probability").getItem(1).alias("p1"),
    )
