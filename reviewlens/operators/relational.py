"""Joins, grouped counts and top-k reports.

Counting a join never materializes the join: the fact side (tips) is first
reduced to one count per business id, with map-side partial aggregation, and
only those counts meet the dimension rows. A hot business id therefore costs
one row per map task instead of a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import DEFAULT_INVALID, first_word, is_valid_id


def business_tip_join(businesses: DataFrame, tips: DataFrame, key: str = "business_id",
                      invalid: tuple[str, ...] = DEFAULT_INVALID) -> DataFrame:
    """Every (business row, tip row) pair with the same valid id: business_id, city, text.

    Repeated rows on either side are kept. The businesses side is a dimension;
    adaptive execution broadcasts it when its measured size is under the
    broadcast threshold and falls back to a skew-split sort-merge join otherwise.
    """
    b = businesses.where(is_valid_id(key, invalid)).select(key, "city")
    t = tips.where(is_valid_id(key, invalid)).select(key, "text")
    return b.join(t, key, "inner").select(key, "city", "text")


def tips_per_business(tips: DataFrame, key: str = "business_id",
                      invalid: tuple[str, ...] = DEFAULT_INVALID) -> DataFrame:
    """Tip rows per valid business id (partial aggregation happens before the shuffle)."""
    return tips.where(is_valid_id(key, invalid)).groupBy(key).agg(F.count(F.lit(1)).alias("_tips"))


def joined_counts_by(businesses: DataFrame, tips: DataFrame, group: Column, key: str = "business_id",
                     invalid: tuple[str, ...] = DEFAULT_INVALID) -> DataFrame:
    """Number of matched (business row, tip row) pairs per `group` of the business row.

    Equals counting the rows of `business_tip_join` grouped by `group`.
    """
    per_business = tips_per_business(tips, key, invalid)
    b = businesses.where(is_valid_id(key, invalid)).select(key, group.alias("city"))
    return (
        b.join(per_business, key, "inner")
        .groupBy("city")
        .agg(F.sum("_tips").cast("long").alias("n"))
    )


def city_tip_counts(businesses: DataFrame, tips: DataFrame, invalid: tuple[str, ...] = DEFAULT_INVALID) -> DataFrame:
    """Tips per business city as stored, over the full join; NULL or empty cities left out."""
    counts = joined_counts_by(businesses, tips, F.col("city"), invalid=invalid)
    return counts.where(F.col("city").isNotNull() & (F.col("city") != F.lit("")))


def first_word_tip_counts(businesses: DataFrame, tips: DataFrame,
                          invalid: tuple[str, ...] = DEFAULT_INVALID) -> DataFrame:
    """Tips per first word of the business city (case kept); empty keys left out."""
    counts = joined_counts_by(businesses, tips, first_word(F.col("city")), invalid=invalid)
    return counts.where(F.col("city").isNotNull() & (F.col("city") != F.lit("")))


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first k rows by a total order; planned as TakeOrderedAndProject (per-task heaps)."""
    return df.orderBy(*order).limit(k)


def top_k_by_count(counts: DataFrame, k: int = 25, key: str = "city", n: str = "n") -> DataFrame:
    """Rows with the largest counts, ties to the smaller key; ties at the cut add no rows."""
    return top_k(counts, k, [F.col(n).desc(), F.col(key).asc()])


def top_k_per_group(df: DataFrame, group: str, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows of every group by a total order, numbered 1..k.

    A window rank filtered right after it is planned with a per-partition
    group limit, so only k rows per group and task reach the final sort.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k with a 1..k rank column; only the k winners are numbered."""
    top = top_k(df, k, order)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))
