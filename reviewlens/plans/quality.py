"""Data-quality reports: corrupted and dangling ids, orphans, re-deliveries, late arrivals, skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.columns import INVALID_ID, is_valid_id
from reviewlens.operators.relational import ranked
from reviewlens.plans import inputs
from reviewlens.plans.sql_common import CLEAN_BUSINESSES, CURRENT_REVIEWS, LOADED_REVIEWS, valid_id


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == F.lit(""))


def _key_counts(df: DataFrame, table_name: str, column: str, known: DataFrame | None) -> DataFrame:
    """Counts of one id column, reduced to one row per distinct value before any join."""
    per_value = df.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("_n"))
    v = F.col("v")
    if known is not None:
        per_value = per_value.join(known.select(F.col("business_id").alias("v"), F.lit(True).alias("_known")),
                                   "v", "left")
        unknown = F.sum(F.when(~_blank(v) & (v != INVALID_ID) & F.col("_known").isNull(), F.col("_n")).otherwise(0))
    else:
        unknown = F.lit(None)
    return per_value.agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(v == INVALID_ID, F.col("_n")).otherwise(0)).alias("n_name_error"),
        F.sum(F.when(_blank(v), F.col("_n")).otherwise(0)).alias("n_empty"),
        unknown.alias("n_unknown"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_name_error"), F.lit(0)).cast("long").alias("n_name_error"),
        F.coalesce(F.col("n_empty"), F.lit(0)).cast("long").alias("n_empty"),
        (F.coalesce(F.col("n_unknown"), F.lit(0)) if known is not None else F.lit(None)).cast("long").alias("n_unknown"),
    )


def invalid_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrupted (`#NAME?`), empty and dangling id values per checked id column."""
    reviews = inputs.table(spark, base_dir, "reviews")
    tips = inputs.table(spark, base_dir, "tips")
    businesses = inputs.table(spark, base_dir, "businesses")
    known = businesses.select("business_id").where(F.col("business_id").isNotNull()).distinct()
    parts = [
        _key_counts(reviews, "reviews", "business_id", known),
        _key_counts(reviews, "reviews", "user_id", None),
        _key_counts(tips, "tips", "business_id", known),
        _key_counts(tips, "tips", "user_id", None),
        _key_counts(businesses, "businesses", "business_id", None),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reviews whose valid business id matches no business row."""
    known = inputs.table(spark, base_dir, "businesses").select("business_id")
    return (
        inputs.current_facts(spark, base_dir)
        .where(is_valid_id("business_id"))
        .join(known, "business_id", "left_anti")
        .select("review_id", "business_id", "review_date")
    )


def duplicate_review_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review ids delivered more than once: rows, distinct versions, first and last arrival.

    Versions are told apart by the SHA-256 of their text, so the texts themselves are not shuffled.
    """
    raw = inputs.table(spark, base_dir, "reviews")
    values = [F.sha2(F.col(c), 256).alias(c) if c == "text" else F.col(c) for c in raw.columns]
    versions = raw.select(*values).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("review_id")
        .agg(
            F.sum("_copies").cast("long").alias("n_rows"),
            F.count(F.lit(1)).cast("long").alias("n_versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("n_rows") > 1)
    )


def late_reviews(spark: SparkSession, base_dir: str, days: int = 60) -> DataFrame:
    """Current reviews that arrived more than `days` days after 00:00 of their review date."""
    cur = inputs.current_facts(spark, base_dir)
    due = F.col("review_date").cast("timestamp_ntz") + F.make_dt_interval(days=F.lit(days))
    return cur.where(F.col("review_date").isNotNull() & (F.col("ingested_at") > due)).select(
        "review_id", "business_id", "review_date", "ingested_at",
        F.datediff(F.to_date("ingested_at"), F.col("review_date")).cast("int").alias("days_late"),
    )


def businesses_without_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean businesses that no tip row and no review row refers to."""
    tip_ids = inputs.table(spark, base_dir, "tips").select("business_id").distinct()
    review_ids = inputs.table(spark, base_dir, "reviews").select("business_id").distinct()
    return (
        inputs.clean_businesses(spark, base_dir)
        .join(tip_ids, "business_id", "left_anti")
        .join(review_ids, "business_id", "left_anti")
        .select("business_id", "name", "city_norm", "is_open")
    )


def business_review_share(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """Skew report: the k business id values with the most raw review rows and their share."""
    raw = inputs.table(spark, base_dir, "reviews")
    # The total is a scalar subquery of the same plan, computed by its own partial count.
    total = raw.select(F.count(F.lit(1)).cast("double")).scalar()
    counts = raw.groupBy("business_id").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    top = ranked(counts, [F.col("n_rows").desc(), F.col("business_id").asc()], k)
    return top.select(
        "business_id", "n_rows", (F.col("n_rows") / total).alias("share"),
        F.col("rank").cast("int").alias("rank"),
    )


TIP_LINE = ("user_id", "business_id", "tip_date", "likes", "text", "type")
EXPORT_HEADER = "user_id,business_id,date,likes,text,type"


def tip_export_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that the tips table and a later full export of it do not hold equally often, with both numbers.

    Both sides are counted in one aggregation, so lines held equally often cost one row per task each.
    """
    values = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in TIP_LINE])
    table = inputs.table(spark, base_dir, "tips").select(
        F.translate(values, "\n\r", "  ").alias("line"), F.lit(1).alias("t"), F.lit(0).alias("e"))
    exported = inputs.table(spark, base_dir, "tip_recheck_lines").select(
        F.regexp_replace("line", r"\r\z", "").alias("line"), F.lit(0).alias("t"), F.lit(1).alias("e"))
    compared = exported.where((F.col("line") != "") & (F.col("line") != EXPORT_HEADER))
    return table.unionByName(compared).groupBy("line").agg(F.sum("t").alias("n_table"), F.sum("e").alias("n_export")).where(
        F.col("n_table") != F.col("n_export"))



def _sql_key_counts(table: str, column: str, known: bool) -> str:
    unknown = (
        f"CAST(count(*) FILTER (WHERE {column} IS NOT NULL AND trim({column}) <> '' AND {column} <> '#NAME?' "
        f"AND {column} NOT IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL)) AS BIGINT)"
        if known else "CAST(NULL AS BIGINT)"
    )
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE {column} = '#NAME?') AS BIGINT) AS n_name_error,
       CAST(count(*) FILTER (WHERE {column} IS NULL OR trim({column}) = '') AS BIGINT) AS n_empty,
       {unknown} AS n_unknown
FROM {table}"""


INVALID_KEY_COUNTS_SQL = "\nUNION ALL\n".join([
    _sql_key_counts("reviews", "business_id", True),
    _sql_key_counts("reviews", "user_id", False),
    _sql_key_counts("tips", "business_id", True),
    _sql_key_counts("tips", "user_id", False),
    _sql_key_counts("businesses", "business_id", False),
])

ORPHAN_REVIEWS_SQL = f"""WITH {CURRENT_REVIEWS}
SELECT review_id, business_id, review_date FROM current_reviews r
WHERE {valid_id('business_id')}
  AND NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)"""

DUPLICATE_REVIEW_REPORT_SQL = """SELECT review_id, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM (SELECT review_id, ingested_at, count(*) AS copies
      FROM reviews GROUP BY review_id, user_id, business_id, stars, review_date, useful, funny, cool, text, ingested_at)
GROUP BY review_id HAVING sum(copies) > 1"""

LATE_REVIEWS_SQL = f"""WITH {CURRENT_REVIEWS}
SELECT review_id, business_id, review_date, ingested_at,
       CAST(datediff('day', review_date, CAST(ingested_at AS DATE)) AS INTEGER) AS days_late
FROM current_reviews
WHERE review_date IS NOT NULL AND ingested_at > CAST(review_date AS TIMESTAMP) + INTERVAL 60 DAY"""

BUSINESSES_WITHOUT_ACTIVITY_SQL = f"""WITH {CLEAN_BUSINESSES}
SELECT business_id, name, city_norm, is_open FROM clean_businesses b
WHERE NOT EXISTS (SELECT 1 FROM tips t WHERE t.business_id = b.business_id)
  AND NOT EXISTS (SELECT 1 FROM reviews r WHERE r.business_id = b.business_id)"""

BUSINESS_REVIEW_SHARE_SQL = """WITH counts AS (
    SELECT business_id, count(*) AS n_rows FROM reviews GROUP BY business_id
)
SELECT business_id, CAST(n_rows AS BIGINT) AS n_rows, n_rows / (SELECT count(*) FROM reviews) AS share,
       CAST(row_number() OVER (ORDER BY n_rows DESC, business_id) AS INTEGER) AS rank
FROM counts ORDER BY n_rows DESC, business_id LIMIT 100"""


def review_edit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review ids delivered more than once with usable stars: how the versions differ.

    Per review_id with two or more typed rows: n_rows; first_ingested_at and
    last_ingested_at; first_stars, the stars of the earliest arrival (ties by
    lower stars, then smaller text), and current_stars, those of the current
    version; stars_changed and text_changed, whether the rows disagree on
    stars or on text (a NULL text next to a non-NULL one counts as a change).
    Every figure is a plain aggregate that combines map-side, so a review id
    with very many deliveries is never gathered into one list.
    """
    loaded = inputs.loaded_reviews(spark, base_dir)
    order = [F.col(c) for c in ("ingested_at", "stars", "text", "review_date", "user_id", "business_id")]
    n_text = F.count("text")
    grouped = loaded.groupBy("review_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.min(F.struct(*order)).getField("stars").alias("first_stars"),
        F.max(F.struct(*order)).getField("stars").alias("current_stars"),
        (F.min("stars") != F.max("stars")).alias("stars_changed"),
        (F.coalesce(F.min("text") != F.max("text"), F.lit(False))
         | ((n_text > 0) & (n_text < F.count(F.lit(1))))).alias("text_changed"),
    )
    return grouped.where(F.col("n_rows") > 1)


REVIEW_EDIT_SUMMARY_SQL = f"""WITH {LOADED_REVIEWS}
SELECT review_id, CAST(count(*) AS BIGINT) AS n_rows, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at,
       arg_min(stars, (ingested_at, stars, text, review_date, user_id, business_id)) AS first_stars,
       arg_max(stars, (ingested_at, stars, text, review_date, user_id, business_id)) AS current_stars,
       min(stars) <> max(stars) AS stars_changed,
       coalesce(min(text) <> max(text), false) OR (count(text) > 0 AND count(text) < count(*)) AS text_changed
FROM loaded_reviews GROUP BY review_id HAVING count(*) > 1"""

TIP_EXPORT_RECONCILIATION_SQL = f"""WITH held AS (
    SELECT replace(replace({" || ',' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in TIP_LINE)}, chr(10), ' '),
                   chr(13), ' ') AS line, count(*) AS n
    FROM tips GROUP BY 1
),
exported AS (
    SELECT CASE WHEN ends_with(line, chr(13)) THEN left(line, len(line) - 1) ELSE line END AS line, count(*) AS n
    FROM tip_recheck_lines GROUP BY 1
)
SELECT line, CAST(coalesce(h.n, 0) AS BIGINT) AS n_table, CAST(coalesce(e.n, 0) AS BIGINT) AS n_export
FROM held h FULL JOIN (SELECT * FROM exported WHERE line NOT IN ('', '{EXPORT_HEADER}')) e USING (line)
WHERE coalesce(h.n, 0) <> coalesce(e.n, 0)"""
