"""Comma-separated text exports read by field position, as the export files are laid out.

The files have no quoting rule: a line is split at every separator, and
trailing empty fields are dropped (so `a,b,,` has two fields). Headers and
blank lines are thrown away, rows with too few fields are dropped, and the
needed positions are projected. Everything is one map-only projection over
`spark.read.text`, so it runs in the scan stage.

Positions (zero-based) of the fields the analyses read:

- reviews: 0 user_id, 3 business_id, 5 stars, 6 review_date, 9 text (at least 9 fields; a line whose
  text is empty has 9)
- tips: 0 user_id, 1 business_id, 2 tip_date, 3 likes, 4 text, 5 type (at least 6 fields)
- businesses: 0 business_id, 2 city (at least 6 fields)
- word lists: one word per line

`match` decides what a header is: `"field"` (a field equal to the marker)
or `"substring"` (any line containing it, which also drops real rows that
mention the marker). `lenient=True` lets impossible dates roll over
(`2/30/2009` is 2 March) instead of giving NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.columns import parse_date, parse_int, parse_stars

HEADER_MARKER = "business_id"

REVIEW_FIELDS = {"user_id": 0, "business_id": 3, "stars": 5, "review_date": 6, "text": 9}
REVIEW_MIN_FIELDS = 9
TIP_FIELDS = {"user_id": 0, "business_id": 1, "tip_date": 2, "likes": 3, "text": 4, "type": 5}
TIP_MIN_FIELDS = 6
BUSINESS_FIELDS = {"business_id": 0, "city": 2}
BUSINESS_MIN_FIELDS = 6


def scan_delimited(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Lines of the text files at `path` as (value, fields)."""
    return with_fields(spark.read.text(path), sep)


def with_fields(lines: DataFrame, sep: str = ",", col: str = "value") -> DataFrame:
    """Add `fields`: `col` split at every `sep`, trailing empty fields dropped.

    The list comes out of a generator, so a line is split once and not again
    for each condition and field that is taken from it.
    """
    body = F.regexp_replace(F.col(col), f"[{sep}]+\\z", "")
    return lines.select("*", F.explode(F.array(F.split(body, f"[{sep}]", -1))).alias("fields"))


def drop_blank_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """Drop zero-length lines."""
    return df.where(F.length(col) > 0)


def drop_headers(df: DataFrame, marker: str = HEADER_MARKER, match: str = "field", col: str = "value") -> DataFrame:
    """Drop header lines: a field equal to `marker` (`match="field"`) or any line containing it."""
    if match == "field":
        return df.where(~F.array_contains("fields", marker))
    if match == "substring":
        return df.where(~F.col(col).contains(marker))
    raise ValueError(f"match must be 'field' or 'substring', not {match!r}")


def require_fields(df: DataFrame, n: int) -> DataFrame:
    """Keep rows with at least `n` fields."""
    return df.where(F.size("fields") >= n)


def project_fields(df: DataFrame, positions: dict[str, int], keep: tuple[str, ...] = ()) -> DataFrame:
    """Select field `i` as column `name` for each entry (NULL where a row is shorter)."""
    return df.select(*keep, *[F.get(F.col("fields"), i).alias(name) for name, i in positions.items()])


def _records(spark: SparkSession, path: str, min_fields: int, positions: dict[str, int], match: str) -> DataFrame:
    lines = drop_blank_lines(spark.read.text(path))
    return project_fields(require_fields(drop_headers(with_fields(lines), match=match), min_fields), positions,
                          keep=("value",))


def load_reviews_text(spark: SparkSession, path: str, match: str = "field", lenient: bool = False) -> DataFrame:
    """Review lines as (user_id, business_id, stars, review_date, text); unusable stars dropped.

    Text is cut at its first comma (no quoting); a line without text gets NULL.
    """
    rows = _records(spark, path, REVIEW_MIN_FIELDS, REVIEW_FIELDS, match)
    typed = rows.select(
        "user_id", "business_id", parse_stars("stars").alias("stars"),
        parse_date("review_date", lenient).alias("review_date"), "text",
    )
    return typed.where(F.col("stars").isNotNull())


def load_tips_text(spark: SparkSession, path: str, match: str = "field", lenient: bool = False) -> DataFrame:
    """Tip lines as (user_id, business_id, tip_date, likes, text, type, line), the line kept as read."""
    rows = _records(spark, path, TIP_MIN_FIELDS, TIP_FIELDS, match)
    return rows.select(
        "user_id", "business_id", parse_date("tip_date", lenient).alias("tip_date"),
        parse_int("likes").alias("likes"), "text", "type", F.col("value").alias("line"),
    )


def load_businesses_text(spark: SparkSession, path: str, match: str = "field") -> DataFrame:
    """Business lines as (business_id, city)."""
    return _records(spark, path, BUSINESS_MIN_FIELDS, BUSINESS_FIELDS, match).select("business_id", "city")


def load_word_list_text(spark: SparkSession, path: str) -> DataFrame:
    """A word list file (one word per line) as (line_no, word); line_no is only an identifier."""
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("word"))


def read_tsv(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """A saved tab-separated stage read back as string columns `names` (NULL for missing fields)."""
    lines = drop_blank_lines(spark.read.text(path))
    return project_fields(with_fields(lines, "\t"), {name: i for i, name in enumerate(names)})
