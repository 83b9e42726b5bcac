"""Typing and validation of the raw exports.

Loaders are projections and filters only, so they fuse into the scan stage;
the one exception is `load_businesses`, which must look at all rows of an id
to find ambiguous ones (a single shuffle of the small dimension table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import is_valid_id, norm_city, parse_mdy_date, parse_stars

REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars", "review_date", "text", "ingested_at")


def typed_reviews(reviews: DataFrame) -> DataFrame:
    """All review rows with `stars` as a double (NULL if unusable) and a parsed date."""
    return reviews.select(
        "review_id",
        "user_id",
        "business_id",
        parse_stars("stars").alias("stars"),
        parse_mdy_date("review_date").alias("review_date"),
        "text",
        "ingested_at",
    )


def load_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with usable numeric stars (1 to 5), typed; bad dates become NULL, ids unchecked."""
    return typed_reviews(reviews).where(F.col("stars").isNotNull())


def unusable_star_reviews(reviews: DataFrame) -> DataFrame:
    """The raw review rows set aside because their stars are not a number from 1 to 5."""
    return reviews.where(parse_stars("stars").isNull())


def business_rows(businesses: DataFrame) -> DataFrame:
    """Business rows with a usable id, exact duplicates collapsed."""
    return businesses.where(is_valid_id("business_id")).dropDuplicates()


def load_businesses(businesses: DataFrame) -> DataFrame:
    """One row per unambiguous business id, columns unchanged, plus `city_norm`.

    Ids that still have two or more differing rows after removing exact
    duplicates are ambiguous and left out entirely.
    """
    distinct_rows = business_rows(businesses)
    cols = distinct_rows.columns
    # One aggregate both counts the distinct rows of an id and keeps one of them.
    one = (
        distinct_rows.groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct(*[c for c in cols if c != "business_id"])).alias("_row"))
        .where(F.col("_n") == 1)
        .select("business_id", "_row.*")
    )
    return one.select(
        "business_id", "name", "city", norm_city("city").alias("city_norm"), "state", "postal_code",
        "latitude", "longitude", "stars", "review_count", "is_open", "categories",
    )


def ambiguous_businesses(businesses: DataFrame) -> DataFrame:
    """Every raw business row left out: invalid ids, or ids with differing rows, repeats included."""
    invalid = businesses.where(~is_valid_id("business_id")).withColumn("reason", F.lit("invalid_id"))
    counts = business_rows(businesses).groupBy("business_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    ambiguous = businesses.join(counts.select("business_id"), "business_id", "left_semi").withColumn(
        "reason", F.lit("ambiguous_id")
    )
    return invalid.unionByName(ambiguous)


def clean_words(words: DataFrame) -> DataFrame:
    """Word list entries trimmed of white space and lower-cased; empty ones dropped."""
    w = F.lower(F.regexp_replace(F.col("word"), r"^[ \t\r\n\f\u000B]+|[ \t\r\n\f\u000B]+$", ""))
    return words.select("line_no", w.alias("word")).where(F.col("word") != F.lit(""))


def load_lexicon(positive_words: DataFrame, negative_words: DataFrame) -> DataFrame:
    """One row per cleaned word with polarity 1 (positive, which wins ties) or -1."""
    pos = clean_words(positive_words).select("word", F.lit(1).alias("polarity"))
    neg = clean_words(negative_words).select("word", F.lit(-1).alias("polarity"))
    return pos.unionByName(neg).groupBy("word").agg(F.max("polarity").cast("int").alias("polarity"))


def lexicon_conflicts(positive_words: DataFrame, negative_words: DataFrame) -> DataFrame:
    """Cleaned words present in both lists, with how many raw lines of each clean to them."""
    pos = clean_words(positive_words).groupBy("word").agg(F.count(F.lit(1)).alias("n_positive_lines"))
    neg = clean_words(negative_words).groupBy("word").agg(F.count(F.lit(1)).alias("n_negative_lines"))
    return pos.join(neg, "word", "inner")
