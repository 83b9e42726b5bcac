"""Laws the analyses promise, checked on the table folders with dirt in them."""

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.sentiment import with_sentiment
from reviewlens.plans import activity, archives, cities, inputs, sentiment, similarity
from tests.conftest import data_dir, rows_of_spark


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_city_counts_sum_to_joined_rows(spark, folder):
    base = data_dir(folder)
    joined = cities.business_tip_join(spark, base).where(F.col("city").isNotNull() & (F.col("city") != ""))
    total = cities.city_tip_counts(spark, base).agg(F.sum("n")).first()[0]
    assert total == joined.count()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_sentiment_bounds_and_case(spark, folder):
    base = data_dir(folder)
    rows = sentiment.review_sentiment_scores(spark, base).collect()
    for r in rows:
        assert r.n_positive + r.n_negative <= r.n_tokens
        assert r.sentiment is None if r.n_tokens == 0 else -1.0 <= r.sentiment <= 1.0


def test_upper_casing_text_changes_no_score(spark):
    from reviewlens.operators.sentiment import with_sentiment
    from reviewlens.plans import inputs

    base = data_dir("odd")
    cur = inputs.current(spark, base).select("review_id", "text")
    lex = inputs.lexicon(spark, base)
    upper = cur.withColumn("text", F.upper("text"))
    cols = ["review_id", "n_tokens", "n_positive", "n_negative", "sentiment"]
    a = with_sentiment(cur, lex).select(*cols)
    b = with_sentiment(upper, lex).select(*cols)
    assert rows_of_spark(a) == rows_of_spark(b)


def test_year_archive_is_disjoint_and_complete(spark):
    base = data_dir("odd")
    rows = archives.tips_by_year_archive(spark, base)
    per_year = rows.groupBy("year").count().agg(F.sum("count")).first()[0]
    assert per_year == rows.count() == rows.select("line_id").distinct().count()


def test_results_survive_repartitioning(spark, tmp_out):
    base = data_dir("odd")
    for table in ("reviews", "tips"):
        spark.read.parquet(f"{base}/{table}.parquet").repartition(7).write.parquet(f"{tmp_out}/{table}.parquet")
    for analysis in (similarity.supported_business_pairs, activity.user_tip_activity, activity.user_review_activity):
        assert rows_of_spark(analysis(spark, base)) == rows_of_spark(analysis(spark, tmp_out))


def test_sample_size_within_binomial_bounds(spark):
    base = data_dir("sf0.01")
    lines = spark.read.parquet(f"{base}/tip_feed_lines.parquet")
    n = lines.count()
    kept = archives.sample_tip_lines(spark, base)
    k = kept.count()
    assert abs(k - 0.8 * n) <= 5 * (0.16 * n) ** 0.5 + 1
    assert kept.select("line_id").distinct().count() == k
    assert kept.join(lines, ["line_id", "source_file", "line_no", "line"], "left_anti").count() == 0
    for r in kept.groupBy("source_file").count().join(lines.groupBy("source_file").count()
                                                      .withColumnRenamed("count", "n"), "source_file").collect():
        assert abs(r["count"] - 0.8 * r.n) <= 5 * (0.16 * r.n) ** 0.5 + 1


def test_plans_have_no_python_or_cartesian_nodes(spark):
    base = data_dir("sf0.01")
    for df in (cities.top_cities(spark, base), similarity.similar_businesses(spark, base),
               sentiment.monthly_sentiment(spark, base), activity.user_tip_activity(spark, base)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan
    top = cities.top_cities(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in top


def test_large_lexicon_scores_like_a_small_one(spark):
    cur = inputs.current(spark, data_dir("odd"))
    lexicon = inputs.lexicon(spark, data_dir("odd"))
    more = spark.range(101_000).selectExpr("concat('no-such-word-', id) AS word", "1 AS polarity")
    cols = ["review_id", "n_tokens", "n_positive", "n_negative", "sentiment"]
    large = with_sentiment(cur, lexicon.unionByName(more)).select(*cols)
    assert rows_of_spark(large) == rows_of_spark(with_sentiment(cur, lexicon).select(*cols))
