"""How reviews looked over time: every version of a review, and ratings as they stood at a month's end or on a tip's day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import is_valid_id, parse_mdy_date, parse_stars
from reviewlens.operators.versions import latest_facts
from reviewlens.plans import inputs
from reviewlens.plans.sql_common import CURRENT_REVIEWS, LOADED_REVIEWS, mdy_date, stars_value, valid_id

EDITABLE = ("user_id", "business_id", "stars", "review_date", "useful", "funny", "cool", "text")
ARRIVAL_ORDER = ("ingested_at", "stars", "text", "review_date", "user_id", "business_id", "useful", "funny", "cool")


def review_edit_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct version of each review in order of arrival, with the columns it changed.

    Deliveries that are equal once typed are one version; unusable stars are
    NULL. `changed` is NULL for a review's first version.
    """
    raw = inputs.table(spark, base_dir, "reviews")
    typed = raw.withColumns({"stars": parse_stars("stars"), "review_date": parse_mdy_date("review_date")})
    # Partitioned by review first, so that removing repeats and numbering share one shuffle of the texts.
    versions = typed.repartition("review_id").dropDuplicates()
    arrival = Window.partitionBy("review_id").orderBy(*ARRIVAL_ORDER)
    numbered = versions.withColumns({
        "version": F.row_number().over(arrival),
        "_before": F.lag(F.struct(*EDITABLE)).over(arrival),
    })
    differing = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in EDITABLE])
    return numbered.select(
        "review_id", "version", "ingested_at", *EDITABLE[:-1], "text",
        F.when(F.col("version") > 1, F.array_compact(differing)).alias("changed"),
    )


def monthly_rating_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and mean stars of every business at each month's end, from what had arrived by then.

    A version counts from its month of arrival until a later month replaces
    it. Those comings and goings are summed per business and month before they
    are accumulated, so a hot business costs one row per month.
    """
    loaded = inputs.loaded_reviews(spark, base_dir)
    month = F.trunc(F.to_date("ingested_at"), "month")
    last_month = loaded.select(F.max(month)).scalar()
    slot = F.struct("review_id", month.alias("month")).alias("slot")
    newest = latest_facts(loaded.select(slot, *[c for c in loaded.columns if c != "review_id"]), "slot").select(
        "slot.*", "business_id", "stars")
    replaced = F.lead("month").over(Window.partitionBy("review_id").orderBy("month"))
    moves = newest.withColumn("_replaced", replaced).where(is_valid_id("business_id")).select(
        "business_id", F.inline(F.array(
            F.struct(F.col("month"), F.lit(1).alias("n"), F.col("stars")),
            F.struct(F.col("_replaced").alias("month"), F.lit(-1).alias("n"), (-F.col("stars")).alias("stars")),
        )))
    changes = moves.where(F.col("month").isNotNull()).groupBy("business_id", "month").agg(
        F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    months = Window.partitionBy("business_id").orderBy("month")
    spans = changes.select(
        "business_id", "month", F.sum("n").over(months).alias("n_reviews"), F.sum("stars").over(months).alias("_stars"),
        F.coalesce(F.add_months(F.lead("month").over(months), -1), last_month).alias("_until"),
    ).where(F.col("n_reviews") > 0)
    every = F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH"))).alias("month")
    return spans.select("business_id", "n_reviews", "_stars", every).select(
        F.last_day("month").alias("month_end"), "business_id", "n_reviews",
        (F.col("_stars") / F.col("n_reviews")).alias("avg_stars"))


def rating_when_tipped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tip with the number, mean stars and latest date of its business's reviews from before the tip's day.

    Reviews are reduced to one row per business and day first, and so are the
    tips. One ordered pass over a business's days answers all its tips, and a
    hot business costs no more than its days.
    """
    tips = inputs.table(spark, base_dir, "tips").select(
        "user_id", "business_id", parse_mdy_date("tip_date").alias("tip_date"), "text")
    datable = is_valid_id("business_id") & F.col("tip_date").isNotNull()
    reviews = inputs.current_facts(spark, base_dir).where(is_valid_id("business_id") & F.col("review_date").isNotNull())
    reviewed = reviews.groupBy("business_id", F.col("review_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars"), F.lit(False).alias("asked"))
    asked = tips.where(datable).groupBy("business_id", F.col("tip_date").alias("day")).agg(
        F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("stars"), F.lit(True).alias("asked"))
    earlier = Window.partitionBy("business_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    known = reviewed.unionByName(asked).select(
        "business_id", F.col("day").alias("tip_date"), "asked",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_reviews"), F.sum("stars").over(earlier).alias("_stars"),
        F.max(F.when(F.col("n") > 0, F.col("day"))).over(earlier).alias("last_review_date")).where("asked")
    return tips.join(known, ["business_id", "tip_date"], "left").select(
        "user_id", "business_id", "tip_date", "text", "n_reviews",
        F.when(F.col("n_reviews") > 0, F.col("_stars") / F.col("n_reviews")).alias("avg_stars"), "last_review_date")


REVIEW_EDIT_HISTORY_SQL = f"""WITH versions AS (
    SELECT DISTINCT review_id, ingested_at, user_id, business_id, {stars_value('stars')} AS stars,
           {mdy_date('review_date')} AS review_date, useful, funny, cool, text
    FROM reviews
)
SELECT review_id, CAST(row_number() OVER w AS INTEGER) AS version, ingested_at, user_id, business_id, stars,
       review_date, useful, funny, cool, text,
       CASE WHEN row_number() OVER w > 1 THEN list_filter([
           {', '.join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in EDITABLE)}
       ], lambda c: c IS NOT NULL) END AS changed
FROM versions
WINDOW w AS (PARTITION BY review_id ORDER BY {', '.join(f'{c} NULLS FIRST' for c in ARRIVAL_ORDER)})"""

MONTHLY_RATING_SNAPSHOTS_SQL = f"""WITH {LOADED_REVIEWS},
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(ingested_at)), date_trunc('month', max(ingested_at)),
                                  INTERVAL 1 MONTH)) AS month
    FROM loaded_reviews
),
known AS (
    SELECT month, r.* FROM months JOIN loaded_reviews r ON r.ingested_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY month, review_id
        ORDER BY ingested_at DESC, stars DESC, text DESC NULLS LAST, review_date DESC NULLS LAST,
                 user_id DESC NULLS LAST, business_id DESC NULLS LAST) = 1
)
SELECT last_day(month) AS month_end, business_id, CAST(count(*) AS BIGINT) AS n_reviews, avg(stars) AS avg_stars
FROM known WHERE {valid_id('business_id')} GROUP BY month, business_id"""

RATING_WHEN_TIPPED_SQL = f"""WITH {CURRENT_REVIEWS},
dated AS (SELECT row_number() OVER () AS tip, *, {mdy_date('tip_date')} AS day FROM tips)
SELECT any_value(t.user_id) AS user_id, any_value(t.business_id) AS business_id, any_value(day) AS tip_date,
       any_value(t.text) AS text,
       CASE WHEN any_value(day) IS NOT NULL AND {valid_id('any_value(t.business_id)')}
            THEN CAST(count(r.review_id) AS BIGINT) END AS n_reviews,
       avg(r.stars) AS avg_stars, max(r.review_date) AS last_review_date
FROM dated t LEFT JOIN current_reviews r
     ON r.business_id = t.business_id AND r.review_date < t.day AND {valid_id('t.business_id')}
GROUP BY tip"""
