"""Lexicon sentiment of review texts and token statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.columns import is_valid_id, month_name, tokens
from reviewlens.operators.relational import ranked
from reviewlens.operators.sentiment import with_sentiment
from reviewlens.plans import inputs
from reviewlens.plans.sql_common import CLEAN_BUSINESSES, CURRENT_REVIEWS, LEXICON, LOADED_REVIEWS, scored, tokens as sql_tokens, valid_id
from reviewlens.session import checkpoint_root


def scored_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reviews with n_tokens, n_positive, n_negative and sentiment."""
    return with_sentiment(inputs.current(spark, base_dir), inputs.lexicon(spark, base_dir))


def review_sentiment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opinion-word score of every current review."""
    return scored_current(spark, base_dir).select("review_id", "n_tokens", "n_positive", "n_negative", "sentiment")


def monthly_sentiment_from(loaded: DataFrame, lexicon: DataFrame | None = None) -> DataFrame:
    """Mean sentiment and mean stars per month name of typed review rows, all years pooled.

    Without a lexicon the rows must have their `sentiment` already.
    """
    rows = loaded if lexicon is None else with_sentiment(loaded.select("stars", "review_date", "text"), lexicon)
    return (
        rows.groupBy(month_name("review_date").alias("month"))
        .agg(F.avg("sentiment").alias("avg_sentiment"), F.avg("stars").alias("avg_stars"))
    )


def monthly_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sentiment and mean stars per month name over every typed review row, all years pooled."""
    return monthly_sentiment_from(inputs.loaded_reviews(spark, base_dir), inputs.lexicon(spark, base_dir))


def monthly_sentiment_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews, mean sentiment and mean stars per calendar year and month."""
    rows = scored_current(spark, base_dir).where(F.col("review_date").isNotNull())
    return rows.groupBy(
        F.year("review_date").cast("int").alias("year"), F.month("review_date").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("n_reviews"),
        F.avg("sentiment").alias("avg_sentiment"),
        F.avg("stars").alias("avg_stars"),
    )


def city_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews, mean sentiment and mean stars per normalized business city."""
    cities = inputs.clean_businesses(spark, base_dir).where(F.col("city_norm").isNotNull()).select(
        "business_id", F.col("city_norm").alias("city")
    )
    per_business = scored_current(spark, base_dir).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("sentiment").alias("_ns"),
        F.sum("sentiment").alias("_ss"),
        F.sum("stars").alias("_st"),
    )
    out = per_business.join(cities, "business_id", "inner").groupBy("city").agg(
        F.sum("_n").cast("long").alias("n_reviews"),
        F.sum("_ns").alias("_ns"),
        F.sum("_ss").alias("_ss"),
        F.sum("_st").alias("_st"),
    )
    return out.select(
        "city", "n_reviews",
        F.when(F.col("_ns") > 0, F.col("_ss") / F.col("_ns")).alias("avg_sentiment"),
        (F.col("_st") / F.col("n_reviews")).alias("avg_stars"),
    )


def business_sentiment_ranking(spark: SparkSession, base_dir: str, min_scored: int = 20, k: int = 25) -> DataFrame:
    """The k valid businesses with the most positive mean review sentiment (at least `min_scored` scored)."""
    rows = scored_current(spark, base_dir).where(is_valid_id("business_id") & F.col("sentiment").isNotNull())
    per_business = rows.groupBy("business_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_scored"),
        F.round(F.avg("sentiment"), 6).alias("avg_sentiment"),
    ).where(F.col("n_scored") >= min_scored)
    order = [F.col("avg_sentiment").desc(), F.col("n_scored").desc(), F.col("business_id").asc()]
    return ranked(per_business, order, k).select(
        "business_id", "n_scored", "avg_sentiment", F.col("rank").cast("int").alias("rank")
    )


def sentiment_by_stars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment and review length per star value."""
    rows = scored_current(spark, base_dir)
    return rows.groupBy("stars").agg(
        F.count(F.lit(1)).cast("long").alias("n_reviews"),
        F.count("sentiment").cast("long").alias("n_scored"),
        F.avg("sentiment").alias("avg_sentiment"),
        F.avg("n_tokens").alias("avg_tokens"),
        F.max("n_tokens").cast("int").alias("max_tokens"),
    )


def token_counts(reviews: DataFrame) -> DataFrame:
    """Per token: occurrences over all texts and number of texts containing it.

    One explode emits each token occurrence plus one presence mark per
    distinct token of a text, so a single aggregate (combined map-side, where
    the vocabulary is small) yields both counts without shuffling per-text pairs.
    """
    toks = tokens("text")
    marks = F.concat(
        F.transform(toks, lambda t: F.struct(t.alias("token"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
        F.transform(F.array_distinct(toks), lambda t: F.struct(t.alias("token"), F.lit(0).alias("occ"),
                                                                 F.lit(1).alias("doc"))),
    )
    return (
        reviews.select(F.explode(marks).alias("m"))
        .groupBy(F.col("m.token").alias("token"))
        .agg(F.sum("m.occ").cast("long").alias("n_occurrences"), F.sum("m.doc").cast("long").alias("n_reviews"))
    )


def word_frequencies(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent tokens over all current review texts."""
    counts = token_counts(inputs.current(spark, base_dir).select("text"))
    order = [F.col("n_occurrences").desc(), F.col("token").asc()]
    return ranked(counts, order, k).select("token", "n_occurrences", "n_reviews", F.col("rank").cast("int"))


def learned_word_polarity(spark: SparkSession, base_dir: str, min_reviews: int = 20) -> DataFrame:
    """Log-odds polarity of every token found in at least `min_reviews` positive-or-negative reviews.

    Each review also counts once under the token NULL, which gives the totals
    in the same pass. The counts are checkpointed, so the texts are read once.
    """
    checkpoint_root(spark)
    labeled = inputs.current(spark, base_dir).where((F.col("stars") >= 4) | (F.col("stars") <= 2))
    counts = (
        labeled.select((F.col("stars") >= 4).cast("int").alias("pos"),
                       F.explode(F.array_append(F.array_distinct(tokens("text")), F.lit(None).cast("string"))).alias("token"))
        .groupBy("token")
        .agg(F.sum("pos").cast("long").alias("pos_reviews"), F.count(F.lit(1)).alias("_all"))
        .where(F.col("token").isNull() | (F.col("_all") >= min_reviews))
        .withColumn("neg_reviews", F.col("_all") - F.col("pos_reviews"))
        .checkpoint()
    )
    total = counts.where(F.col("token").isNull())
    positive, negative = (total.select(F.col(c).cast("double")).scalar() for c in ("pos_reviews", "neg_reviews"))
    log_odds = F.log((F.col("pos_reviews") + 1) / (positive + 2)) - F.log((F.col("neg_reviews") + 1) / (negative + 2))
    return counts.where(F.col("token").isNotNull()).select(
        "token", "pos_reviews", "neg_reviews", log_odds.alias("log_odds"))


_SCORED_CURRENT = f"WITH {CURRENT_REVIEWS}, {LEXICON}, {scored('current_reviews')}"

REVIEW_SENTIMENT_SCORES_SQL = f"""{_SCORED_CURRENT}
SELECT review_id, n_tokens, n_positive, n_negative, sentiment FROM scored"""

MONTHLY_SENTIMENT_SQL = f"""WITH {LOADED_REVIEWS}, {LEXICON},
numbered AS (SELECT row_number() OVER () AS rid, * FROM loaded_reviews),
{scored('numbered', key='rid')}
SELECT strftime(review_date, '%B') AS month, avg(sentiment) AS avg_sentiment, avg(stars) AS avg_stars
FROM scored GROUP BY 1"""

MONTHLY_SENTIMENT_BY_YEAR_SQL = f"""{_SCORED_CURRENT}
SELECT CAST(year(review_date) AS INTEGER) AS year, CAST(month(review_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS n_reviews, avg(sentiment) AS avg_sentiment, avg(stars) AS avg_stars
FROM scored WHERE review_date IS NOT NULL GROUP BY 1, 2"""

CITY_SENTIMENT_SQL = f"""{_SCORED_CURRENT}, {CLEAN_BUSINESSES}
SELECT b.city_norm AS city, CAST(count(*) AS BIGINT) AS n_reviews, avg(s.sentiment) AS avg_sentiment,
       avg(s.stars) AS avg_stars
FROM scored s JOIN clean_businesses b USING (business_id) WHERE b.city_norm IS NOT NULL GROUP BY 1"""

BUSINESS_SENTIMENT_RANKING_SQL = f"""{_SCORED_CURRENT},
per_business AS (
    SELECT business_id, count(*) AS n_scored, round(avg(sentiment), 6) AS avg_sentiment
    FROM scored WHERE {valid_id('business_id')} AND sentiment IS NOT NULL
    GROUP BY business_id HAVING count(*) >= 20
)
SELECT business_id, CAST(n_scored AS BIGINT) AS n_scored, avg_sentiment,
       CAST(row_number() OVER (ORDER BY avg_sentiment DESC, n_scored DESC, business_id) AS INTEGER) AS rank
FROM per_business ORDER BY rank LIMIT 25"""

SENTIMENT_BY_STARS_SQL = f"""{_SCORED_CURRENT}
SELECT stars, CAST(count(*) AS BIGINT) AS n_reviews, CAST(count(sentiment) AS BIGINT) AS n_scored,
       avg(sentiment) AS avg_sentiment, avg(n_tokens) AS avg_tokens, CAST(max(n_tokens) AS INTEGER) AS max_tokens
FROM scored GROUP BY stars"""

WORD_FREQUENCIES_SQL = f"""WITH {CURRENT_REVIEWS},
toks AS (SELECT review_id, unnest({sql_tokens('text')}) AS token FROM current_reviews),
counts AS (SELECT token, count(*) AS n_occurrences, count(DISTINCT review_id) AS n_reviews FROM toks GROUP BY token)
SELECT token, CAST(n_occurrences AS BIGINT) AS n_occurrences, CAST(n_reviews AS BIGINT) AS n_reviews,
       CAST(row_number() OVER (ORDER BY n_occurrences DESC, token) AS INTEGER) AS rank
FROM counts ORDER BY rank LIMIT 100"""

LEARNED_WORD_POLARITY_SQL = f"""WITH {CURRENT_REVIEWS},
labeled AS (SELECT review_id, CASE WHEN stars >= 4 THEN 1 ELSE 0 END AS pos, text
            FROM current_reviews WHERE stars >= 4 OR stars <= 2),
totals AS (SELECT sum(pos) AS p, count(*) - sum(pos) AS n FROM labeled),
toks AS (SELECT DISTINCT review_id, pos, unnest({sql_tokens('text')}) AS token FROM labeled),
per_token AS (SELECT token, sum(pos) AS pos_reviews, count(*) - sum(pos) AS neg_reviews FROM toks
              GROUP BY token HAVING count(*) >= 20)
SELECT token, CAST(pos_reviews AS BIGINT) AS pos_reviews, CAST(neg_reviews AS BIGINT) AS neg_reviews,
       ln((pos_reviews + 1) / (p + 2)) - ln((neg_reviews + 1) / (n + 2)) AS log_odds
FROM per_token, totals"""
