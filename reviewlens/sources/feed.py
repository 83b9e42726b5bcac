"""Raw tip export lines: split without quoting, classify, type.

The export has no quoting rule, a header line per file (sometimes repeated),
empty lines and lines cut short. Every line is either loaded or rejected with
a reason, decided by one projection over the line, so the whole feed is parsed
in a single map-only pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import parse_int, parse_mdy_date

HEADER_FIELD = "business_id"
MIN_FIELDS = 6
# Field names of an export line, in order.
TIP_FIELDS = ("user_id", "business_id", "date", "likes", "text", "type")


def _without_cr(line_col: str = "line") -> Column:
    c = F.col(line_col)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(line_col: str = "line", sep: str = ",") -> Column:
    """Split at every separator, no quoting; trailing empty fields dropped; none for ''."""
    body = F.regexp_replace(_without_cr(line_col), f"[{sep}]+\\z", "")
    return F.when(body == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, f"[{sep}]", -1))


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add `fields` and `n_fields` to raw lines."""
    return lines.withColumn("fields", split_fields(line_col)).withColumn("n_fields", F.size("fields"))


def reject_reason(line_col: str = "line", fields_col: str = "fields") -> Column:
    """`empty`, `header` or `too_few_fields`, first match wins; NULL for a loadable line."""
    fields = F.col(fields_col)
    return (
        F.when(_without_cr(line_col) == F.lit(""), F.lit("empty"))
        .when(F.array_contains(fields, HEADER_FIELD), F.lit("header"))
        .when(F.size(fields) < MIN_FIELDS, F.lit("too_few_fields"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Raw lines with `fields` and `reason` (NULL when the line loads)."""
    return with_fields(lines).withColumn("reason", reject_reason())


def split_feed_lines(lines: DataFrame) -> DataFrame:
    """One row per line: line_id, n_fields, fields."""
    return with_fields(lines).select("line_id", F.col("n_fields").cast("int").alias("n_fields"), "fields")


def typed_tips(classified: DataFrame) -> DataFrame:
    """Accepted lines typed as tips (fields 1-6 as user, business, date, likes, text, type)."""
    f = F.col("fields")
    return classified.where(F.col("reason").isNull()).select(
        "line_id",
        "source_file",
        "line_no",
        f.getItem(0).alias("user_id"),
        f.getItem(1).alias("business_id"),
        parse_mdy_date(f.getItem(2)).alias("tip_date"),
        parse_int(f.getItem(3)).alias("likes"),
        f.getItem(4).alias("text"),
        f.getItem(5).alias("type"),
    )


def load_tip_lines(lines: DataFrame) -> DataFrame:
    """Parse raw export lines into typed tips, dropping empty, header and short lines."""
    return typed_tips(classify_lines(lines))


def rejected_tip_lines(lines: DataFrame) -> DataFrame:
    """The raw lines that cannot be loaded, each with its reason."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "source_file", "line_no", "line", "reason")
    )


def feed_file_summary(lines: DataFrame) -> DataFrame:
    """Per export file: all lines, each rejection reason, accepted lines, bad dates among them."""
    c = classify_lines(lines)
    reason = F.col("reason")
    accepted = reason.isNull()
    bad_date = accepted & parse_mdy_date(F.col("fields").getItem(2)).isNull()

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return c.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        count_if(reason == "empty").alias("n_empty"),
        count_if(reason == "header").alias("n_header"),
        count_if(reason == "too_few_fields").alias("n_too_few_fields"),
        count_if(accepted).alias("n_accepted"),
        count_if(bad_date).alias("n_bad_date"),
    )
