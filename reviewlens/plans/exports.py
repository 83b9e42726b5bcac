"""The core analyses over comma-separated text exports, with compatibility switches.

These read the export files by field position (see `sources.delimited`) and
compose the same operators as the table analyses. The defaults are the
sound behaviour; the switches give the looser behaviour that earlier outputs
of these analyses were produced with, so those outputs can be reproduced:

- `match="substring"`: any line mentioning `business_id` is a header;
- `lenient=True`: impossible dates roll over (`2/30/2009` is 2 March);
- `invalid=()`: corrupted (`#NAME?`) and empty ids act as real keys;
- `first_word=True`: a city counts under its first word (`Las Vegas` as `Las`);
- `repeats="keep"`: repeated ratings stay separate basket entries, so they add
  support and pair a business with itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import DEFAULT_INVALID, is_valid_id
from reviewlens.operators import relational as rel
from reviewlens.operators import similarity as sim
from reviewlens.operators.activity import first_last_count
from reviewlens.operators.cleaning import load_lexicon
from reviewlens.operators.sampling import bernoulli_sample, keyed_sample
from reviewlens.operators.sentiment import with_sentiment
from reviewlens.plans.sentiment import monthly_sentiment_from
from reviewlens.session import checkpoint_root
from reviewlens.sources.archive import write_by_year
from reviewlens.sources.delimited import (
    load_businesses_text,
    load_reviews_text,
    load_tips_text,
    load_word_list_text,
)
from reviewlens.sources.text import basket_lines, tsv_line, write_lines


def top_cities_from_exports(spark: SparkSession, businesses_path: str, tips_path: str, k: int | None = 25,
                            first_word: bool = False, match: str = "field",
                            invalid: tuple[str, ...] = DEFAULT_INVALID, loaded: DataFrame | None = None) -> DataFrame:
    """(city, n): tips per business city through the business-tip join, largest first; all cities for k=None.

    Tips given as `loaded` are not read again.
    """
    businesses = load_businesses_text(spark, businesses_path, match)
    tips = load_tips_text(spark, tips_path, match) if loaded is None else loaded
    count = rel.first_word_tip_counts if first_word else rel.city_tip_counts
    counts = count(businesses, tips, invalid=invalid)
    return counts.orderBy(F.desc("n"), "city") if k is None else rel.top_k_by_count(counts, k)


def similar_businesses_from_exports(spark: SparkSession, reviews_path: str, min_support: int = 10,
                                    k: int | None = 25, repeats: str = "mean", match: str = "field",
                                    invalid: tuple[str, ...] = DEFAULT_INVALID,
                                    loaded: DataFrame | None = None) -> DataFrame:
    """(item_a, item_b, support, cosine) of supported pairs; the k most similar, or all for k=None.

    Reviews given as `loaded` are not read again.
    """
    reviews = load_reviews_text(spark, reviews_path, match) if loaded is None else loaded
    if repeats == "mean":
        checkpoint_root(spark)  # saved, so that the lines are read once
        pairs = sim.pair_cosine(sim.ratings(reviews, invalid=invalid).checkpoint(), min_support)
    elif repeats == "keep":
        entries = sim.rating_entries(reviews, invalid=invalid)
        pairs = sim.score_pairs(sim.co_rated_entry_pairs(entries), min_support)
    else:
        raise ValueError(f"repeats must be 'mean' or 'keep', not {repeats!r}")
    return pairs if k is None else rel.top_k(pairs, k, sim.similarity_order())


def baskets_from_exports(spark: SparkSession, reviews_path: str) -> DataFrame:
    """Each user's mean ratings as one basket line."""
    return basket_lines(sim.rating_baskets(sim.ratings(load_reviews_text(spark, reviews_path))))


def lexicon_from_files(spark: SparkSession, positive_path: str, negative_path: str) -> DataFrame:
    """(word, polarity) from two word list files; a word in both lists is positive."""
    return load_lexicon(load_word_list_text(spark, positive_path), load_word_list_text(spark, negative_path))


def sentiment_from_exports(spark: SparkSession, reviews_path: str, positive_path: str, negative_path: str,
                           match: str = "field", lenient: bool = False) -> DataFrame:
    """Loaded review rows with n_tokens, n_positive, n_negative and sentiment."""
    reviews = load_reviews_text(spark, reviews_path, match, lenient)
    return with_sentiment(reviews, lexicon_from_files(spark, positive_path, negative_path))


def monthly_sentiment_from_exports(spark: SparkSession, reviews_path: str, positive_path: str, negative_path: str,
                                   match: str = "field", lenient: bool = False,
                                   scored: DataFrame | None = None) -> DataFrame:
    """(month, avg_sentiment, avg_stars) per month name, all years pooled.

    Reviews given as `scored`, with their sentiment, are neither read nor scored again.
    """
    if scored is not None:
        return monthly_sentiment_from(scored)
    reviews = load_reviews_text(spark, reviews_path, match, lenient)
    return monthly_sentiment_from(reviews, lexicon_from_files(spark, positive_path, negative_path))


def user_activity_from_exports(spark: SparkSession, tips_path: str, match: str = "field", lenient: bool = False,
                               invalid: tuple[str, ...] = DEFAULT_INVALID, loaded: DataFrame | None = None) -> DataFrame:
    """(user_id, first_date, last_date, n) per tipping user. Tips given as `loaded` are not read again."""
    tips = load_tips_text(spark, tips_path, match, lenient) if loaded is None else loaded
    return first_last_count(tips.where(is_valid_id("user_id", invalid)), "user_id", "tip_date")


def all_from_exports(spark: SparkSession, reviews_path: str, businesses_path: str, tips_path: str,
                     positive_path: str, negative_path: str) -> DataFrame:
    """Results of the city, pair, sentiment and user analyses in one table.

    One row per `analysis` (cities, pairs, sentiment, users) and `key`;
    columns that an analysis lacks are NULL. Reviews and tips serve two analyses
    each; their lines are read once, and what both need is saved without the texts.
    """
    checkpoint_root(spark)
    tips = load_tips_text(spark, tips_path).select("user_id", "business_id", "tip_date").checkpoint()
    reviews = sentiment_from_exports(spark, reviews_path, positive_path, negative_path).select(
        "user_id", "business_id", "stars", "review_date", "sentiment").checkpoint()
    cities = top_cities_from_exports(spark, businesses_path, tips_path, k=None, loaded=tips)
    # Numbers the cities, of which there are few however many tips arrive.
    cities = cities.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), "city")))
    pairs = rel.ranked(similar_businesses_from_exports(spark, reviews_path, k=None, loaded=reviews), sim.similarity_order(), 25)
    months = monthly_sentiment_from_exports(spark, reviews_path, positive_path, negative_path, scored=reviews)
    users = user_activity_from_exports(spark, tips_path, loaded=tips)
    parts = [
        cities.select(F.lit("cities").alias("analysis"), F.col("city").alias("key"), "rank", "n"),
        pairs.select(F.lit("pairs").alias("analysis"), F.concat_ws(",", "item_a", "item_b").alias("key"), "rank",
                     F.col("support").alias("n"), F.col("cosine").alias("score")),
        months.select(F.lit("sentiment").alias("analysis"), F.col("month").alias("key"),
                      F.col("avg_sentiment").alias("score"), "avg_stars"),
        users.select(F.lit("users").alias("analysis"), F.col("user_id").alias("key"), "n", "first_date", "last_date"),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.select("analysis", "key", "rank", "n", "score", "avg_stars", "first_date", "last_date")


def tips_with_year(spark: SparkSession, tips_path: str, match: str = "field", lenient: bool = False,
                   years: tuple[int, int] | None = None) -> DataFrame:
    """(year, line) of every loaded tip line; `years=(lo, hi)` keeps that inclusive range."""
    rows = load_tips_text(spark, tips_path, match, lenient).select(
        F.year("tip_date").cast("int").alias("year"), "line"
    )
    if years is not None:
        rows = rows.where(F.col("year").between(years[0], years[1]))
    return rows


def archive_tips_by_year(spark: SparkSession, tips_path: str, out_path: str, match: str = "field",
                         lenient: bool = False, years: tuple[int, int] | None = None,
                         fmt: str = "parquet") -> DataFrame:
    """Write tip lines into one folder per year and read the archive back.

    fmt="text" writes `year<TAB>line` text lines instead of Parquet.
    """
    rows = tips_with_year(spark, tips_path, match, lenient, years)
    if fmt == "text":
        rows = rows.select("year", tsv_line("year", "line").alias("value"))
    write_by_year(rows, out_path, fmt=fmt)
    return spark.read.format(fmt).load(out_path)


def sample_dataset(spark: SparkSession, in_path: str, out_path: str, fraction: float = 0.8, seed: int | None = None,
                   key: str | None = None, single_file: bool = False) -> DataFrame:
    """Keep each line with probability `fraction`, write the kept lines unchanged, and read them back.

    Given `key="line"`, the draw is a hash of the line (repeatable; equal
    lines are kept or dropped together) instead of an independent draw.
    """
    lines = spark.read.text(in_path).select(F.col("value").alias("line"))
    kept = keyed_sample(lines, key, fraction, 42 if seed is None else seed) if key else bernoulli_sample(
        lines, fraction, seed
    )
    # A shuffle before the single writer, so that reading and drawing stay spread over all tasks.
    write_lines(kept.repartition(1) if single_file else kept, out_path)
    return spark.read.text(out_path)
