"""City-level tip analyses: the business-tip join, tips per city, top cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.columns import is_valid_id, norm_city, parse_mdy_date
from reviewlens.operators import relational as rel
from reviewlens.plans.inputs import clean_businesses, table
from reviewlens.plans.sql_common import CLEAN_BUSINESSES, mdy_date, valid_id
from reviewlens.plans.sql_common import norm_city as sql_norm_city


def business_tip_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (business row, tip row) pair sharing a valid business id: business_id, city, text."""
    return rel.business_tip_join(table(spark, base_dir, "businesses"), table(spark, base_dir, "tips"))


def city_tip_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tips per business city (as stored) over the full business-tip join."""
    return rel.city_tip_counts(table(spark, base_dir, "businesses"), table(spark, base_dir, "tips"))


def top_cities(spark: SparkSession, base_dir: str, k: int = 25) -> DataFrame:
    """The k cities with the most tips through the business-tip join."""
    return rel.top_k_by_count(city_tip_counts(spark, base_dir), k)


def top_city_first_words(spark: SparkSession, base_dir: str, k: int = 25) -> DataFrame:
    """The k first words of city names with the most tips (`North Quarry` counts as `North`)."""
    counts = rel.first_word_tip_counts(table(spark, base_dir, "businesses"), table(spark, base_dir, "tips"))
    return rel.top_k_by_count(counts, k)


def _valid_tips(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "tips").where(is_valid_id("business_id"))


def _cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_businesses(spark, base_dir).where(F.col("city_norm").isNotNull())


def yearly_city_tips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tips per normalized city and tip year (NULL year for unparseable dates)."""
    tips = _valid_tips(spark, base_dir).select(
        "business_id", F.year(parse_mdy_date("tip_date")).cast("int").alias("year")
    )
    per_business = tips.groupBy("business_id", "year").agg(F.count(F.lit(1)).alias("_n"))
    cities = _cities(spark, base_dir).select("business_id", F.col("city_norm").alias("city"))
    return (
        per_business.join(cities, "business_id", "inner")
        .groupBy("city", "year")
        .agg(F.sum("_n").cast("long").alias("n"))
    )


def tip_likes_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tip count and likes per normalized city."""
    per_business = _valid_tips(spark, base_dir).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("_tips"),
        F.count("likes").alias("_with"),
        F.sum("likes").alias("_likes"),
    )
    cities = _cities(spark, base_dir).select("business_id", F.col("city_norm").alias("city"))
    out = per_business.join(cities, "business_id", "inner").groupBy("city").agg(
        F.sum("_tips").cast("long").alias("n_tips"),
        F.sum("_with").cast("long").alias("n_with_likes"),
        F.coalesce(F.sum("_likes"), F.lit(0)).cast("long").alias("total_likes"),
    )
    return out.select(
        "city", "n_tips", "n_with_likes", "total_likes",
        F.when(F.col("n_with_likes") > 0, F.col("total_likes") / F.col("n_with_likes")).alias("avg_likes"),
    )


def category_tip_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tips and tipped businesses per business category (distinct categories per business)."""
    per_business = _valid_tips(spark, base_dir).groupBy("business_id").agg(F.count(F.lit(1)).alias("_tips"))
    cats = clean_businesses(spark, base_dir).select(
        "business_id", F.explode(F.array_distinct("categories")).alias("category")
    )
    return (
        cats.join(per_business, "business_id", "inner")
        .groupBy("category")
        .agg(F.sum("_tips").cast("long").alias("n_tips"), F.count(F.lit(1)).cast("long").alias("n_businesses"))
    )


def city_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized cities spelled in two or more raw ways across business rows."""
    rows = table(spark, base_dir, "businesses").where(is_valid_id("business_id")).select(
        "business_id", "city", norm_city("city").alias("city_norm")
    ).where(F.col("city_norm").isNotNull())
    return (
        rows.groupBy("city_norm")
        .agg(
            F.sort_array(F.collect_set("city")).alias("variants"),
            F.countDistinct("business_id").alias("n_businesses"),
        )
        .select("city_norm", F.size("variants").cast("int").alias("n_variants"), "variants",
                F.col("n_businesses").cast("long").alias("n_businesses"))
        .where(F.col("n_variants") >= 2)
    )


_JOINED = f"""joined AS (
    SELECT b.business_id, b.city, t.text
    FROM businesses b JOIN tips t ON b.business_id = t.business_id
    WHERE {valid_id('b.business_id')}
)"""


# The columns that tell the groups of a level apart.
TIP_LEVELS = {
    "all": (), "state": ("state",), "city": ("state", "city"),
    "category": ("category",), "state_category": ("state", "category"), "city_category": ("state", "city", "category"),
}


def tip_totals_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tips, tippers and tipped businesses of the whole site, each state, city and category, and their combinations.

    Tips are added up per business and user before they meet the businesses;
    those sums, not the tips, are then counted once for every level and category they belong to.
    """
    tips = table(spark, base_dir, "tips").where(is_valid_id("business_id"))
    tipper = F.when(is_valid_id("user_id"), F.col("user_id")).alias("user_id")
    per_user = tips.groupBy("business_id", tipper).agg(F.count(F.lit(1)).alias("n"))
    businesses = clean_businesses(spark, base_dir)

    def group(level: str, category: Column | None = None) -> Column:
        values = {"state": F.col("state"), "city": F.col("city_norm"), "category": category}
        columns = [(values[c] if c in TIP_LEVELS[level] else F.lit(None)).cast("string").alias(c) for c in values]
        return F.struct(F.lit(level).alias("level"), *columns)

    plain = F.array(*[group(level) for level, by in TIP_LEVELS.items() if "category" not in by])
    categories = F.array_distinct(F.array_compact("categories"))
    listed = F.when(F.size(categories) > 0, categories).otherwise(F.array(F.lit(None).cast("string")))
    by_category = F.flatten(F.transform(listed, lambda c: F.array(
        *[group(level, c) for level, by in TIP_LEVELS.items() if "category" in by])))
    groups = businesses.select("business_id", F.explode(F.concat(plain, by_category)).alias("g"))

    keys = ["level", "state", "city", "category"]
    users = per_user.join(groups, "business_id").groupBy("g", "user_id").agg(F.sum("n").alias("n")).select(
        "g.*", "n", F.col("user_id").isNotNull().cast("int").alias("user"), F.lit(0).alias("business"))
    tipped = groups.join(per_user.select("business_id").distinct(), "business_id").select(
        "g.*", F.lit(0).cast("long").alias("n"), F.lit(0).alias("user"), F.lit(1).alias("business"))
    return users.unionByName(tipped).groupBy(*keys).agg(
        F.sum("n").alias("n_tips"), F.sum("user").alias("n_users"), F.sum("business").alias("n_businesses"))


BUSINESS_TIP_JOIN_SQL = f"WITH {_JOINED} SELECT business_id, city, text FROM joined"

CITY_TIP_COUNTS_SQL = f"""WITH {_JOINED}
SELECT city, CAST(count(*) AS BIGINT) AS n FROM joined
WHERE city IS NOT NULL AND city <> '' GROUP BY city"""

TOP_CITIES_SQL = f"""WITH {_JOINED}
SELECT city, CAST(count(*) AS BIGINT) AS n FROM joined
WHERE city IS NOT NULL AND city <> '' GROUP BY city ORDER BY n DESC, city LIMIT 25"""

TOP_CITY_FIRST_WORDS_SQL = f"""WITH {_JOINED}, keyed AS (
    SELECT split_part(city, ' ', 1) AS city FROM joined WHERE city IS NOT NULL
)
SELECT city, CAST(count(*) AS BIGINT) AS n FROM keyed
WHERE city <> '' GROUP BY city ORDER BY n DESC, city LIMIT 25"""

_CITY_TIPS = f"""WITH {CLEAN_BUSINESSES},
city_tips AS (
    SELECT b.city_norm AS city, t.*
    FROM tips t JOIN clean_businesses b ON t.business_id = b.business_id
    WHERE b.city_norm IS NOT NULL
)"""

YEARLY_CITY_TIPS_SQL = f"""{_CITY_TIPS}
SELECT city, CAST(year({mdy_date('tip_date')}) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n
FROM city_tips GROUP BY ALL"""

TIP_LIKES_BY_CITY_SQL = f"""{_CITY_TIPS}
SELECT city, CAST(count(*) AS BIGINT) AS n_tips, CAST(count(likes) AS BIGINT) AS n_with_likes,
       CAST(coalesce(sum(likes), 0) AS BIGINT) AS total_likes, avg(likes) AS avg_likes
FROM city_tips GROUP BY city"""

CATEGORY_TIP_COUNTS_SQL = f"""WITH {CLEAN_BUSINESSES},
cats AS (SELECT DISTINCT business_id, unnest(categories) AS category FROM clean_businesses)
SELECT c.category, CAST(count(*) AS BIGINT) AS n_tips, CAST(count(DISTINCT c.business_id) AS BIGINT) AS n_businesses
FROM tips t JOIN cats c ON t.business_id = c.business_id
GROUP BY c.category"""

CITY_NAME_VARIANTS_SQL = f"""WITH rows AS (
    SELECT business_id, city, {sql_norm_city('city')} AS city_norm FROM businesses WHERE {valid_id('business_id')}
)
SELECT city_norm, CAST(count(DISTINCT city) AS INTEGER) AS n_variants,
       list_sort(list_distinct(list(city))) AS variants,
       CAST(count(DISTINCT business_id) AS BIGINT) AS n_businesses
FROM rows WHERE city_norm IS NOT NULL GROUP BY city_norm HAVING count(DISTINCT city) >= 2"""

TIP_TOTALS_BY_LEVEL_SQL = f"""WITH {CLEAN_BUSINESSES},
listed AS (
    SELECT business_id, state, city_norm AS city,
           list_distinct(list_filter(categories, lambda c: c IS NOT NULL)) AS found FROM clean_businesses
),
matched AS (
    SELECT row_number() OVER () AS tip, business_id, state, city, found,
           CASE WHEN {valid_id('t.user_id')} THEN t.user_id END AS user_id
    FROM tips t JOIN listed USING (business_id)
),
each AS (
    SELECT * REPLACE (unnest(CASE WHEN len(found) > 0 THEN found ELSE [NULL] END) AS found) FROM matched
)
{' UNION ALL '.join(f"""
SELECT '{level}' AS level, {', '.join(
        f"{'found' if c == 'category' else c} AS {c}" if c in by else f"CAST(NULL AS VARCHAR) AS {c}"
        for c in ('state', 'city', 'category'))},
       CAST(count(*) AS BIGINT) AS n_tips, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       CAST(count(DISTINCT business_id) AS BIGINT) AS n_businesses
FROM {'each' if 'category' in by else 'matched'}
GROUP BY {', '.join(['1', *('found' if c == 'category' else c for c in by)])}""" for level, by in TIP_LEVELS.items())}"""
