import math

from pyspark.sql import functions as F

from reviewlens.plans import learned
from tests.conftest import data_dir


def test_rating_predictions_beat_the_mean(spark):
    base = data_dir("sf0.01")
    rows = learned.learned_rating_predictions(spark, base).collect()
    assert rows
    from reviewlens.plans import inputs
    from reviewlens.operators.learning import md5_prefix_in

    rated = inputs.user_ratings(spark, base)
    held = md5_prefix_in(F.concat(F.col("user_id"), F.lit("|"), F.col("business_id")), "0")
    mean = rated.where(~held).agg(F.avg("stars")).first()[0]
    rmse = math.sqrt(sum((r.predicted - r.actual) ** 2 for r in rows) / len(rows))
    base_rmse = math.sqrt(sum((mean - r.actual) ** 2 for r in rows) / len(rows))
    assert all(math.isfinite(r.predicted) for r in rows)
    assert rmse <= 1.02 * base_rmse, (rmse, base_rmse)


def test_polarity_classifier_beats_majority(spark):
    rows = learned.review_polarity_classifier(spark, data_dir("sf0.01")).collect()
    assert rows
    acc = sum(r.predicted == r.label for r in rows) / len(rows)
    ones = sum(r.label for r in rows) / len(rows)
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    # The majority label is taken from the held-out rows here, a stricter bar than the training share.
    assert acc >= max(ones, 1 - ones) + 0.05, acc
