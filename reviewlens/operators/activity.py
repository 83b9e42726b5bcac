"""Per-key activity summaries, trailing windows and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_last_count(df: DataFrame, key: str, date_col: str, n_name: str = "n") -> DataFrame:
    """Earliest and latest non-NULL date and the row count per key (NULL dates counted)."""
    return df.groupBy(key).agg(
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.count(F.lit(1)).cast("long").alias(n_name),
    )


def trailing_window_stats(df: DataFrame, key: str, date_col: str, value: str, days: int) -> DataFrame:
    """Per row: count and mean of `value` over the key's rows dated within the last `days` days.

    Rows are first reduced to one row per (key, date), so a window partition
    holds at most one row per calendar day of a key however hot the key is; a
    range frame over the day number then covers `days - 1` days before the
    date through the date, and the daily totals are joined back to the rows.
    """
    n_col, avg_col = f"n_{days}d", f"avg_{value}_{days}d"
    daily = df.groupBy(key, date_col).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    w = Window.partitionBy(key).orderBy(F.unix_date(F.col(date_col))).rangeBetween(-(days - 1), 0)
    trailing = daily.select(
        key, date_col,
        F.sum("_n").over(w).cast("long").alias(n_col),
        (F.sum("_s").over(w) / F.sum("_n").over(w)).alias(avg_col),
    )
    return df.join(trailing, [key, date_col], "inner")


def cohort_retention(activity: DataFrame, user: str, date_col: str) -> DataFrame:
    """Users grouped by the year of their first activity, active counts per later year.

    Each user's distinct active years are collected once (at most one entry per
    calendar year, combined map-side, so a very active user stays small); the
    cohort is the smallest of them. A cohort's size is its number of users
    active in the cohort year itself.
    """
    years = activity.groupBy(user).agg(F.collect_set(F.year(date_col).cast("int")).alias("_y"))
    per_user = years.select(F.array_min("_y").alias("cohort_year"), F.explode("_y").alias("active_year"))
    counts = per_user.groupBy("cohort_year", "active_year").agg(F.count(F.lit(1)).cast("long").alias("n_active"))
    size = F.max(F.when(F.col("active_year") == F.col("cohort_year"), F.col("n_active"))).over(
        Window.partitionBy("cohort_year")
    )
    return counts.select(
        "cohort_year", "active_year", size.alias("cohort_size"), "n_active",
        (F.col("n_active") / size).alias("retention"),
    )
