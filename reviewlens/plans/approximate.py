"""Approximate analyses: distinct reviewers, length quantiles, frequent tokens, similar rater sets.

Distinct counts and quantiles use Spark's mergeable sketches
(HyperLogLog++ and the Greenwald-Khanna quantile summary), which combine
map-side, so each task ships one small sketch per group instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.columns import is_valid_id, n_tokens, tokens
from reviewlens.operators.minhash import similar_sets
from reviewlens.operators.relational import top_k
from reviewlens.plans import inputs
from reviewlens.plans.sql_common import CLEAN_BUSINESSES, CURRENT_REVIEWS, valid_id
from reviewlens.plans.sql_common import tokens as sql_tokens

# HyperLogLog sketches with 2^14 buckets: relative standard error about 0.8%.
HLL_LG_K = 14
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_reviewers_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct valid reviewers of each normalized city's businesses.

    One HyperLogLog sketch of user ids is built per business (partial sketches
    per task, so the hot business ships one sketch per task, not its rows);
    the sketches of a city's businesses are then unioned and estimated. Only
    the small per-business sketches meet the business table.
    """
    cities = inputs.clean_businesses(spark, base_dir).where(F.col("city_norm").isNotNull()).select(
        "business_id", F.col("city_norm").alias("city")
    )
    users = F.when(is_valid_id("user_id"), F.col("user_id"))
    per_business = inputs.current_facts(spark, base_dir).groupBy("business_id").agg(
        F.hll_sketch_agg(users, HLL_LG_K).alias("_sketch")
    )
    return (
        per_business.join(cities, "business_id", "inner")
        .groupBy("city")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("long").alias("approx_users"))
    )


def approx_review_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of review length in tokens per star value."""
    rows = inputs.current(spark, base_dir).select("stars", n_tokens("text").alias("n_tokens"))
    q = F.percentile_approx("n_tokens", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("stars").agg(q.alias("_q")).select(
        "stars",
        F.col("_q").getItem(0).cast("int").alias("p50"),
        F.col("_q").getItem(1).cast("int").alias("p90"),
        F.col("_q").getItem(2).cast("int").alias("p99"),
    )


def approx_top_tokens(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """The k most frequent review tokens with their counts, in one aggregation pass.

    Token counts combine map-side (one partial count per token and task), so
    the pass is a single scan plus one shuffle of per-task vocabularies; the
    counts it reports are exact, which is within any error bound.
    """
    each = inputs.current(spark, base_dir).select(F.explode(tokens("text")).alias("token"))
    counts = each.groupBy("token").agg(F.count(F.lit(1)).alias("approx_count"))
    return top_k(counts, k, [F.col("approx_count").desc(), F.col("token").asc()])


def rater_sets(spark: SparkSession, base_dir: str, min_raters: int = 10) -> DataFrame:
    """Distinct (business_id, user_id) of valid current reviews, businesses with >= min_raters raters."""
    pairs = (
        inputs.current_facts(spark, base_dir)
        .where(is_valid_id("user_id") & is_valid_id("business_id"))
        .select("business_id", "user_id")
        .distinct()
    )
    sizes = pairs.groupBy("business_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_raters)
    return pairs.join(sizes.select("business_id"), "business_id", "left_semi")


def similar_rater_sets(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Business pairs whose rater sets have Jaccard similarity >= threshold (exact values)."""
    return similar_sets(rater_sets(spark, base_dir), "business_id", "user_id", threshold)


# Exact DuckDB versions of the estimates above, used to check the error bounds.

EXACT_DISTINCT_REVIEWERS_BY_CITY_SQL = f"""WITH {CURRENT_REVIEWS}, {CLEAN_BUSINESSES}
SELECT b.city_norm AS city,
       CAST(count(DISTINCT CASE WHEN {valid_id('r.user_id')} THEN r.user_id END) AS BIGINT) AS users
FROM current_reviews r JOIN clean_businesses b USING (business_id)
WHERE b.city_norm IS NOT NULL GROUP BY 1"""

REVIEW_LENGTHS_SQL = f"""WITH {CURRENT_REVIEWS}
SELECT stars, CAST(len({sql_tokens('text')}) AS INTEGER) AS n_tokens FROM current_reviews"""

EXACT_TOKEN_COUNTS_SQL = f"""WITH {CURRENT_REVIEWS}
SELECT token, CAST(count(*) AS BIGINT) AS n FROM (
    SELECT unnest({sql_tokens('text')}) AS token FROM current_reviews
) GROUP BY token"""

EXACT_RATER_JACCARD_SQL = f"""WITH {CURRENT_REVIEWS},
m AS (SELECT DISTINCT business_id, user_id FROM current_reviews
      WHERE {valid_id('user_id')} AND {valid_id('business_id')}),
sizes AS (SELECT business_id, count(*) AS n FROM m GROUP BY business_id HAVING count(*) >= 10),
mm AS (SELECT m.* FROM m JOIN sizes USING (business_id)),
inter AS (SELECT a.business_id AS item_a, b.business_id AS item_b, count(*) AS k
          FROM mm a JOIN mm b ON a.user_id = b.user_id AND a.business_id < b.business_id GROUP BY 1, 2)
SELECT item_a, item_b, k / (sa.n + sb.n - k) AS jaccard
FROM inter JOIN sizes sa ON sa.business_id = item_a JOIN sizes sb ON sb.business_id = item_b"""
