"""Loaders of the raw exports: typed reviews, clean businesses, lexicon, current reviews, tip lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import cleaning
from reviewlens.plans import inputs
from reviewlens.plans.sql_common import CLEAN_BUSINESSES, CLEAN_WORDS, CURRENT_REVIEWS, LEXICON, LOADED_REVIEWS, mdy_date
from reviewlens.plans.sql_common import stars_value, valid_id
from reviewlens.sources import feed


def load_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with usable stars, typed; every delivery kept."""
    return inputs.loaded_reviews(spark, base_dir)


def unusable_star_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw review rows set aside because their stars are unusable."""
    return cleaning.unusable_star_reviews(inputs.table(spark, base_dir, "reviews"))


def quarantined_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw business rows left out by load_businesses, with the reason (invalid_id or ambiguous_id)."""
    return cleaning.ambiguous_businesses(inputs.table(spark, base_dir, "businesses"))


def load_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per unambiguous valid business id, plus the normalized city."""
    return inputs.clean_businesses(spark, base_dir)


def load_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned opinion words with polarity 1 or -1 (positive wins)."""
    return inputs.lexicon(spark, base_dir)


def lexicon_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned words found in both opinion lists."""
    return cleaning.lexicon_conflicts(
        inputs.table(spark, base_dir, "positive_words"), inputs.table(spark, base_dir, "negative_words")
    )


def current_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of each review id: latest arrival wins."""
    return inputs.current(spark, base_dir)


def split_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw tip export line split at commas without quoting."""
    return feed.split_feed_lines(inputs.table(spark, base_dir, "tip_feed_lines"))


def load_tip_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw tip export lines parsed into typed tips."""
    return feed.load_tip_lines(inputs.table(spark, base_dir, "tip_feed_lines"))


def rejected_tip_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw tip export lines that cannot be loaded, with the reason."""
    return feed.rejected_tip_lines(inputs.table(spark, base_dir, "tip_feed_lines"))


def feed_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file: loaded lines and rejection reasons."""
    return feed.feed_file_summary(inputs.table(spark, base_dir, "tip_feed_lines"))


LOAD_REVIEWS_SQL = f"WITH {LOADED_REVIEWS} SELECT * FROM loaded_reviews"

CURRENT_REVIEWS_SQL = f"WITH {CURRENT_REVIEWS} SELECT * FROM current_reviews"

LOAD_BUSINESSES_SQL = f"WITH {CLEAN_BUSINESSES} SELECT * FROM clean_businesses"

UNUSABLE_STAR_REVIEWS_SQL = f"""SELECT * FROM reviews WHERE {stars_value('stars')} IS NULL"""

QUARANTINED_BUSINESSES_SQL = f"""WITH business_distinct AS (
    SELECT DISTINCT * FROM businesses WHERE {valid_id('business_id')}
)
SELECT *, 'invalid_id' AS reason FROM businesses WHERE NOT {valid_id('business_id')}
UNION ALL
SELECT *, 'ambiguous_id' AS reason FROM businesses
WHERE business_id IN (SELECT business_id FROM business_distinct GROUP BY business_id HAVING count(*) > 1)"""

LOAD_LEXICON_SQL = f"WITH {LEXICON} SELECT word, polarity FROM lexicon"

LEXICON_CONFLICTS_SQL = f"""WITH {CLEAN_WORDS},
p AS (SELECT word, count(*) AS n FROM positive_clean WHERE word <> '' GROUP BY word),
n AS (SELECT word, count(*) AS n FROM negative_clean WHERE word <> '' GROUP BY word)
SELECT p.word, CAST(p.n AS BIGINT) AS n_positive_lines, CAST(n.n AS BIGINT) AS n_negative_lines
FROM p JOIN n ON p.word = n.word"""

FEED_FIELDS = """feed AS (
    SELECT *, CASE WHEN body = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(body, ',') END AS fields
    FROM (
        SELECT *, regexp_replace(no_cr, ',+$', '') AS body FROM (
            SELECT *, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS no_cr
            FROM tip_feed_lines
        )
    )
),
classified AS (
    SELECT *, CASE WHEN no_cr = '' THEN 'empty'
                   WHEN list_contains(fields, 'business_id') THEN 'header'
                   WHEN len(fields) < 6 THEN 'too_few_fields' END AS reason
    FROM feed
)"""

SPLIT_FEED_LINES_SQL = f"WITH {FEED_FIELDS} SELECT line_id, CAST(len(fields) AS INTEGER) AS n_fields, fields FROM feed"

LOAD_TIP_LINES_SQL = f"""WITH {FEED_FIELDS}
SELECT line_id, source_file, line_no, fields[1] AS user_id, fields[2] AS business_id,
       {mdy_date('fields[3]')} AS tip_date,
       CASE WHEN regexp_matches(trim(fields[4]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(fields[4]) AS INTEGER) END AS likes,
       fields[5] AS text, fields[6] AS type
FROM classified WHERE reason IS NULL"""

REJECTED_TIP_LINES_SQL = f"""WITH {FEED_FIELDS}
SELECT line_id, source_file, line_no, line, reason FROM classified WHERE reason IS NOT NULL"""

FEED_FILE_SUMMARY_SQL = f"""WITH {FEED_FIELDS}
SELECT source_file, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE reason = 'empty') AS BIGINT) AS n_empty,
       CAST(count(*) FILTER (WHERE reason = 'header') AS BIGINT) AS n_header,
       CAST(count(*) FILTER (WHERE reason = 'too_few_fields') AS BIGINT) AS n_too_few_fields,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS n_accepted,
       CAST(count(*) FILTER (WHERE reason IS NULL AND {mdy_date('fields[3]')} IS NULL) AS BIGINT) AS n_bad_date
FROM classified GROUP BY source_file"""
