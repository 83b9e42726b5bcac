"""Shared inputs of the analyses (nothing is cached or collected)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators.cleaning import load_businesses, load_lexicon, load_reviews
from reviewlens.operators.similarity import pair_cosine, ratings
from reviewlens.operators.versions import current_reviews, latest_facts
from reviewlens.sources.tables import read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def loaded_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_reviews(read_table(spark, base_dir, "reviews"))


def current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_reviews(loaded_reviews(spark, base_dir))


def current_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reviews without their text."""
    return latest_facts(loaded_reviews(spark, base_dir))


def clean_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_businesses(read_table(spark, base_dir, "businesses"))


def lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_lexicon(read_table(spark, base_dir, "positive_words"), read_table(spark, base_dir, "negative_words"))


def user_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings(loaded_reviews(spark, base_dir))


def supported_pairs(spark: SparkSession, base_dir: str, min_support: int = 10) -> DataFrame:
    return pair_cosine(user_ratings(spark, base_dir), min_support=min_support)
