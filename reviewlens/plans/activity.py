"""User and business activity: summaries, trailing ratings, cohorts and city-level review reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import is_valid_id, parse_mdy_date
from reviewlens.operators.activity import cohort_retention, first_last_count, trailing_window_stats
from reviewlens.operators.relational import top_k_per_group
from reviewlens.plans import inputs
from reviewlens.plans.sql_common import CLEAN_BUSINESSES, CURRENT_REVIEWS, mdy_date, valid_id


def user_tips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tips of valid users with the parsed tip date."""
    tips = inputs.table(spark, base_dir, "tips")
    return tips.where(is_valid_id("user_id")).select("user_id", parse_mdy_date("tip_date").alias("tip_date"))


def user_tip_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: first tip date, last tip date and number of tips."""
    return first_last_count(user_tips(spark, base_dir), "user_id", "tip_date")


def _review_activity(spark: SparkSession, base_dir: str, key: str) -> DataFrame:
    cur = inputs.current_facts(spark, base_dir).where(is_valid_id(key))
    return cur.groupBy(key).agg(
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("n_reviews"),
        F.avg("stars").alias("avg_stars"),
    )


def user_review_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: first and last review date, number of current reviews, mean stars."""
    return _review_activity(spark, base_dir, "user_id")


def business_review_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per business id: first and last review date, number of current reviews, mean stars."""
    return _review_activity(spark, base_dir, "business_id")


def user_tip_and_review_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile row per user with tips and/or current reviews."""
    tips = user_tips(spark, base_dir).select(
        "user_id", F.col("tip_date").alias("d"), F.lit(1).alias("is_tip"), F.lit(0).alias("is_review")
    )
    reviews = inputs.current_facts(spark, base_dir).where(is_valid_id("user_id")).select(
        "user_id", F.col("review_date").alias("d"), F.lit(0).alias("is_tip"), F.lit(1).alias("is_review")
    )
    return tips.unionByName(reviews).groupBy("user_id").agg(
        F.sum("is_tip").cast("long").alias("n_tips"),
        F.sum("is_review").cast("long").alias("n_reviews"),
        F.min("d").alias("first_activity"),
        F.max("d").alias("last_activity"),
    )


def rolling_business_rating(spark: SparkSession, base_dir: str, days: int = 90) -> DataFrame:
    """Each dated review with its business's trailing `days`-day review count and mean stars."""
    cur = inputs.current_facts(spark, base_dir).where(is_valid_id("business_id") & F.col("review_date").isNotNull())
    stats = trailing_window_stats(cur.select("review_id", "business_id", "review_date", "stars"),
                                  "business_id", "review_date", "stars", days)
    return stats.select("review_id", "business_id", "review_date", f"n_{days}d",
                        F.col(f"avg_stars_{days}d").alias(f"avg_stars_{days}d"))


def user_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly retention of reviewers grouped by the year of their first review."""
    cur = inputs.current_facts(spark, base_dir).where(is_valid_id("user_id") & F.col("review_date").isNotNull())
    return cohort_retention(cur, "user_id", "review_date")


def top_businesses_per_city(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k most reviewed businesses of every normalized city."""
    cities = inputs.clean_businesses(spark, base_dir).where(F.col("city_norm").isNotNull()).select(
        "business_id", F.col("city_norm").alias("city")
    )
    per_business = inputs.current_facts(spark, base_dir).groupBy("business_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_reviews")
    )
    counted = per_business.join(cities, "business_id", "inner")
    order = [F.col("n_reviews").desc(), F.col("business_id").asc()]
    return top_k_per_group(counted, "city", k, order).select(
        "city", F.col("rank").cast("int").alias("rank"), "business_id", "n_reviews"
    )


def star_distribution_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each star value among a normalized city's current reviews."""
    cities = inputs.clean_businesses(spark, base_dir).where(F.col("city_norm").isNotNull()).select(
        "business_id", F.col("city_norm").alias("city")
    )
    per_business = inputs.current_facts(spark, base_dir).groupBy("business_id", "stars").agg(
        F.count(F.lit(1)).alias("_n")
    )
    counts = per_business.join(cities, "business_id", "inner").groupBy("city", "stars").agg(
        F.sum("_n").cast("long").alias("n_reviews")
    )
    # A city has one row per star value, so its window partition is a handful of rows.
    total = F.sum("n_reviews").over(Window.partitionBy("city"))
    return counts.select("city", "stars", "n_reviews", (F.col("n_reviews") / total).alias("share"))


def listed_vs_observed_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed business stars against the mean stars of its current reviews."""
    observed = inputs.current_facts(spark, base_dir).groupBy("business_id").agg(
        F.avg("stars").alias("observed_stars"), F.count(F.lit(1)).cast("long").alias("n_reviews")
    )
    listed = inputs.clean_businesses(spark, base_dir).select("business_id", F.col("stars").alias("listed_stars"))
    return listed.join(observed, "business_id", "inner").select(
        "business_id", "listed_stars", "observed_stars", "n_reviews",
        (F.col("observed_stars") - F.col("listed_stars")).alias("gap"),
    )


USER_TIP_ACTIVITY_SQL = f"""SELECT user_id, min({mdy_date('tip_date')}) AS first_date,
       max({mdy_date('tip_date')}) AS last_date, CAST(count(*) AS BIGINT) AS n
FROM tips WHERE {valid_id('user_id')} GROUP BY user_id"""


def _review_activity_sql(key: str) -> str:
    return f"""WITH {CURRENT_REVIEWS}
SELECT {key}, min(review_date) AS first_date, max(review_date) AS last_date,
       CAST(count(*) AS BIGINT) AS n_reviews, avg(stars) AS avg_stars
FROM current_reviews WHERE {valid_id(key)} GROUP BY {key}"""


USER_REVIEW_ACTIVITY_SQL = _review_activity_sql("user_id")
BUSINESS_REVIEW_ACTIVITY_SQL = _review_activity_sql("business_id")

USER_TIP_AND_REVIEW_ACTIVITY_SQL = f"""WITH {CURRENT_REVIEWS},
events AS (
    SELECT user_id, {mdy_date('tip_date')} AS d, 1 AS is_tip, 0 AS is_review FROM tips WHERE {valid_id('user_id')}
    UNION ALL
    SELECT user_id, review_date, 0, 1 FROM current_reviews WHERE {valid_id('user_id')}
)
SELECT user_id, CAST(sum(is_tip) AS BIGINT) AS n_tips, CAST(sum(is_review) AS BIGINT) AS n_reviews,
       min(d) AS first_activity, max(d) AS last_activity
FROM events GROUP BY user_id"""

ROLLING_BUSINESS_RATING_SQL = f"""WITH {CURRENT_REVIEWS},
dated AS (SELECT * FROM current_reviews WHERE {valid_id('business_id')} AND review_date IS NOT NULL)
SELECT a.review_id, a.business_id, a.review_date, CAST(count(*) AS BIGINT) AS n_90d, avg(b.stars) AS avg_stars_90d
FROM dated a JOIN dated b
  ON a.business_id = b.business_id AND b.review_date BETWEEN a.review_date - 89 AND a.review_date
GROUP BY a.review_id, a.business_id, a.review_date"""

USER_COHORT_RETENTION_SQL = f"""WITH {CURRENT_REVIEWS},
years AS (
    SELECT DISTINCT user_id, CAST(year(review_date) AS INTEGER) AS y
    FROM current_reviews WHERE {valid_id('user_id')} AND review_date IS NOT NULL
),
cohorts AS (SELECT user_id, min(y) AS cohort_year FROM years GROUP BY user_id),
sizes AS (SELECT cohort_year, count(*) AS cohort_size FROM cohorts GROUP BY cohort_year)
SELECT c.cohort_year, y.y AS active_year, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(count(*) AS BIGINT) AS n_active, count(*) / s.cohort_size AS retention
FROM years y JOIN cohorts c USING (user_id) JOIN sizes s USING (cohort_year)
GROUP BY c.cohort_year, y.y, s.cohort_size"""

_CITY_REVIEWS = f"""WITH {CURRENT_REVIEWS}, {CLEAN_BUSINESSES},
city_reviews AS (
    SELECT r.*, b.city_norm AS city FROM current_reviews r JOIN clean_businesses b USING (business_id)
    WHERE b.city_norm IS NOT NULL
)"""

TOP_BUSINESSES_PER_CITY_SQL = f"""{_CITY_REVIEWS},
counts AS (SELECT city, business_id, count(*) AS n_reviews FROM city_reviews GROUP BY city, business_id)
SELECT city, CAST(rank AS INTEGER) AS rank, business_id, CAST(n_reviews AS BIGINT) AS n_reviews FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY n_reviews DESC, business_id) AS rank FROM counts
) WHERE rank <= 5"""

STAR_DISTRIBUTION_BY_CITY_SQL = f"""{_CITY_REVIEWS}
SELECT city, stars, CAST(count(*) AS BIGINT) AS n_reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM city_reviews GROUP BY city, stars"""

LISTED_VS_OBSERVED_RATING_SQL = f"""WITH {CURRENT_REVIEWS}, {CLEAN_BUSINESSES}
SELECT b.business_id, b.stars AS listed_stars, avg(r.stars) AS observed_stars,
       CAST(count(*) AS BIGINT) AS n_reviews, avg(r.stars) - b.stars AS gap
FROM clean_businesses b JOIN current_reviews r USING (business_id)
GROUP BY b.business_id, b.stars"""


def tip_review_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who both tipped and reviewed the same business, with how far apart the first of each came.

    One row per valid (user_id, business_id) with at least one tip and one
    current review: n_tips (tip rows), n_reviews, first_tip_date and
    first_review_date (earliest non-NULL dates, NULL if none) and days_apart =
    first_review_date - first_tip_date (NULL if either is NULL). Both sides are
    reduced to one row per (user, business) before they meet, so a hot
    business never brings its rows into one join task.
    """
    valid = is_valid_id("user_id") & is_valid_id("business_id")
    tips = (
        inputs.table(spark, base_dir, "tips").where(valid)
        .groupBy("user_id", "business_id")
        .agg(F.count(F.lit(1)).cast("long").alias("n_tips"), F.min(parse_mdy_date("tip_date")).alias("first_tip_date"))
    )
    reviews = (
        inputs.current_facts(spark, base_dir).where(valid)
        .groupBy("user_id", "business_id")
        .agg(F.count(F.lit(1)).cast("long").alias("n_reviews"), F.min("review_date").alias("first_review_date"))
    )
    both = tips.join(reviews, ["user_id", "business_id"], "inner")
    return both.select(
        "user_id", "business_id", "n_tips", "n_reviews", "first_tip_date", "first_review_date",
        F.datediff("first_review_date", "first_tip_date").cast("int").alias("days_apart"),
    )


def quarterly_rating_shifts(spark: SparkSession, base_dir: str, min_reviews: int = 5) -> DataFrame:
    """Per valid business and calendar quarter: current reviews, mean stars, and the change from its previous quarter.

    Quarters with fewer than `min_reviews` dated reviews are left out; the
    previous quarter is the business's latest earlier quarter kept (not
    necessarily adjacent), and change is NULL for its first one. The window
    runs over one business's quarters, a few dozen rows however hot it is.
    """
    dated = inputs.current_facts(spark, base_dir).where(is_valid_id("business_id") & F.col("review_date").isNotNull())
    per_quarter = (
        dated.groupBy(
            "business_id",
            F.year("review_date").cast("int").alias("year"),
            F.quarter("review_date").cast("int").alias("quarter"),
        )
        .agg(F.count(F.lit(1)).cast("long").alias("n_reviews"), F.avg("stars").alias("avg_stars"))
        .where(F.col("n_reviews") >= min_reviews)
    )
    w = Window.partitionBy("business_id").orderBy("year", "quarter")
    previous = F.lag("avg_stars").over(w)
    return per_quarter.select(
        "business_id", "year", "quarter", "n_reviews", "avg_stars", (F.col("avg_stars") - previous).alias("change")
    )


TIP_REVIEW_OVERLAP_SQL = f"""WITH {CURRENT_REVIEWS},
t AS (SELECT user_id, business_id, count(*) AS n_tips, min({mdy_date('tip_date')}) AS first_tip_date
      FROM tips WHERE {valid_id('user_id')} AND {valid_id('business_id')} GROUP BY 1, 2),
r AS (SELECT user_id, business_id, count(*) AS n_reviews, min(review_date) AS first_review_date
      FROM current_reviews WHERE {valid_id('user_id')} AND {valid_id('business_id')} GROUP BY 1, 2)
SELECT user_id, business_id, CAST(n_tips AS BIGINT) AS n_tips, CAST(n_reviews AS BIGINT) AS n_reviews,
       first_tip_date, first_review_date, CAST(first_review_date - first_tip_date AS INTEGER) AS days_apart
FROM t JOIN r USING (user_id, business_id)"""

QUARTERLY_RATING_SHIFTS_SQL = f"""WITH {CURRENT_REVIEWS},
q AS (SELECT business_id, CAST(year(review_date) AS INTEGER) AS year, CAST(quarter(review_date) AS INTEGER) AS quarter,
             CAST(count(*) AS BIGINT) AS n_reviews, avg(stars) AS avg_stars
      FROM current_reviews WHERE {valid_id('business_id')} AND review_date IS NOT NULL
      GROUP BY 1, 2, 3 HAVING count(*) >= 5)
SELECT business_id, year, quarter, n_reviews, avg_stars,
       avg_stars - lag(avg_stars) OVER (PARTITION BY business_id ORDER BY year, quarter) AS change
FROM q"""
