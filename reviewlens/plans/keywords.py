"""Words that set a business's reviews apart from those of other businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.columns import is_valid_id
from reviewlens.operators.relational import top_k_per_group
from reviewlens.plans import inputs
from reviewlens.plans.sql_common import CURRENT_REVIEWS, valid_id
from reviewlens.session import checkpoint_root


def business_keywords(spark: SparkSession, base_dir: str, min_reviews: int = 3, k: int = 10) -> DataFrame:
    """The k words with the highest n_reviews * ln(businesses / businesses using the word) per business.

    Words are runs of letters, lower-cased; a review counts once per word. The
    counts per business and word feed three steps, so they are checkpointed.
    """
    checkpoint_root(spark)
    reviews = inputs.current(spark, base_dir).where(is_valid_id("business_id"))
    words = F.transform(F.regexp_extract_all("text", F.lit(r"(\p{L}+)")), F.lower)
    counts = (reviews.select("business_id", F.explode(F.array_distinct(words)).alias("word"))
              .groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("n_reviews")).checkpoint())
    businesses = counts.select(F.count_distinct("business_id")).scalar()
    users = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_users"))
    score = F.round(F.col("n_reviews") * F.log(businesses / F.col("_users")), 6)
    scored = (counts.where(F.col("n_reviews") >= min_reviews).join(users, "word")
              .select("business_id", "word", "n_reviews", score.alias("score")).where(F.col("score") > 0))
    return top_k_per_group(scored, "business_id", k, [F.desc("score"), F.asc("word")]).select(
        "business_id", "rank", "word", "n_reviews", "score")


BUSINESS_KEYWORDS_SQL = f"""WITH {CURRENT_REVIEWS},
words AS (
    SELECT DISTINCT review_id, business_id, lower(unnest(regexp_extract_all(text, '\\p{{L}}+'))) AS word
    FROM current_reviews WHERE {valid_id('business_id')}
),
counts AS (SELECT business_id, word, count(*) AS n_reviews FROM words GROUP BY ALL),
users AS (SELECT word, count(*) AS n FROM counts GROUP BY word),
scored AS (
    SELECT business_id, word, n_reviews,
           round(n_reviews * ln((SELECT count(DISTINCT business_id) FROM counts) / users.n), 6) AS score
    FROM counts JOIN users USING (word) WHERE n_reviews >= 3
)
SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, CAST(n_reviews AS BIGINT) AS n_reviews, score
FROM scored WHERE score > 0 QUALIFY rank <= 10"""
