"""Year archives, samples and text exports of the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.columns import parse_mdy_date
from reviewlens.operators.activity import first_last_count
from reviewlens.operators.sampling import bernoulli_sample, keyed_sample
from reviewlens.plans import inputs
from reviewlens.plans.activity import user_tips
from reviewlens.plans.loading import FEED_FIELDS
from reviewlens.plans.sql_common import LOADED_REVIEWS, mdy_date, valid_id
from reviewlens.sources import feed
from reviewlens.sources.text import mdy_text, tsv_line


def tips_by_year_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted raw tip lines keyed by the year of their tip date, the line kept as stored."""
    lines = inputs.table(spark, base_dir, "tip_feed_lines")
    accepted = feed.classify_lines(lines).where(F.col("reason").isNull())
    year = F.year(parse_mdy_date(F.col("fields").getItem(2))).cast("int")
    return accepted.select("line_id", year.alias("year"), "line")


def reviews_by_year_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed reviews with the year of their review date, every row kept."""
    loaded = inputs.loaded_reviews(spark, base_dir)
    return loaded.select(F.year("review_date").cast("int").alias("year"), *loaded.columns)


def sample_tip_lines(spark: SparkSession, base_dir: str, fraction: float = 0.8) -> DataFrame:
    """Each raw export line kept independently with probability `fraction`."""
    return bernoulli_sample(inputs.table(spark, base_dir, "tip_feed_lines"), fraction)


def keyed_review_sample(spark: SparkSession, base_dir: str, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Repeatable sample of raw reviews decided by a hash of the review id."""
    return keyed_sample(inputs.table(spark, base_dir, "reviews"), "review_id", fraction, seed)


def activity_lines(activity: DataFrame) -> DataFrame:
    """`user<TAB>MM/dd/yyyy<TAB>MM/dd/yyyy<TAB>n` per activity row; NULL dates as empty fields."""
    return activity.select(
        tsv_line("user_id", mdy_text("first_date"), mdy_text("last_date"), "n").alias("line")
    )


def user_activity_text_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-user tip activity summary as tab-separated text lines."""
    return activity_lines(first_last_count(user_tips(spark, base_dir), "user_id", "tip_date"))


TIPS_BY_YEAR_ARCHIVE_SQL = f"""WITH {FEED_FIELDS}
SELECT line_id, CAST(year({mdy_date('fields[3]')}) AS INTEGER) AS year, line
FROM classified WHERE reason IS NULL"""

REVIEWS_BY_YEAR_ARCHIVE_SQL = f"""WITH {LOADED_REVIEWS}
SELECT CAST(year(review_date) AS INTEGER) AS year, * FROM loaded_reviews"""

KEYED_REVIEW_SAMPLE_SQL = """SELECT * FROM reviews
WHERE CAST('0x' || left(md5('42:' || review_id), 8) AS UBIGINT) < 3435973836"""

USER_ACTIVITY_TEXT_EXPORT_SQL = f"""WITH activity AS (
    SELECT user_id, min({mdy_date('tip_date')}) AS first_date, max({mdy_date('tip_date')}) AS last_date,
           count(*) AS n
    FROM tips WHERE {valid_id('user_id')} GROUP BY user_id
)
SELECT user_id || chr(9) || coalesce(strftime(first_date, '%m/%d/%Y'), '') || chr(9)
       || coalesce(strftime(last_date, '%m/%d/%Y'), '') || chr(9) || CAST(n AS VARCHAR) AS line
FROM activity"""
