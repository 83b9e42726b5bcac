"""Item-item similarity of businesses over shared raters, and what is built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import is_valid_id
from reviewlens.operators import similarity as sim
from reviewlens.operators.relational import top_k, top_k_per_group
from reviewlens.plans import inputs
from reviewlens.session import checkpoint_root
from reviewlens.plans.sql_common import CLEAN_BUSINESSES, CURRENT_REVIEWS, RATINGS, valid_id
from reviewlens.sources.text import basket_entries, basket_lines


def rating_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One basket per valid user: (business_id, stars) entries, one mean rating per business."""
    return sim.rating_baskets(inputs.user_ratings(spark, base_dir))


def co_rated_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's pairs of distinct rated businesses with both mean ratings."""
    return sim.co_rated_pairs(inputs.user_ratings(spark, base_dir)).select(
        "user_id", "item_a", "item_b", "stars_a", "stars_b"
    )


def supported_business_pairs(spark: SparkSession, base_dir: str, min_support: int = 10) -> DataFrame:
    """Business pairs co-rated by at least `min_support` users, with the cosine of their ratings."""
    return inputs.supported_pairs(spark, base_dir, min_support)


def similar_businesses(spark: SparkSession, base_dir: str, min_support: int = 10, k: int = 25) -> DataFrame:
    """The k most similar supported business pairs, ranked globally."""
    return top_k(supported_business_pairs(spark, base_dir, min_support), k, sim.similarity_order())


def basket_text_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each basket as one `user<TAB>business,stars ...` text line."""
    return basket_lines(rating_baskets(spark, base_dir))


def pairs_from_lines(lines: DataFrame, min_support: int = 10, orientation: str = "sorted",
                     unique_entries: bool = False) -> DataFrame:
    """Supported pairs scored from saved basket text lines.

    Each line contributes every pair of its entries at different positions.
    Lines written from mean baskets list each business once, so this equals
    scoring the ratings directly. orientation="basket" keeps the order the
    entries have on the line, as pairing file-ordered baskets did.

    `unique_entries=True` promises that no line lists a business twice (true
    of the lines `basket_text_export` writes); a pair's support then never
    exceeds either business's entry count, so businesses with fewer than
    `min_support` entries are dropped before pairing without changing the result.
    """
    entries = basket_entries(lines).select("owner", "pos", "business_id", "stars")
    if unique_entries and orientation == "sorted":
        line = F.concat_ws("\t", "owner.user_id", F.col("owner.line_hash").cast("string"))
        return sim.pair_cosine(entries.withColumn("owner", line), min_support, "owner")
    if unique_entries:
        entries = sim.prune_rare_items(entries, min_support)
    return sim.score_pairs(sim.positional_pairs(entries, "owner", orientation), min_support)


def pairs_from_basket_lines(spark: SparkSession, base_dir: str, min_support: int = 10) -> DataFrame:
    """Supported pairs re-scored from the basket text lines derived from the reviews."""
    return pairs_from_lines(basket_text_export(spark, base_dir), min_support, unique_entries=True)


def similar_businesses_same_city(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k most similar supported pairs of businesses within each normalized city."""
    cities = inputs.clean_businesses(spark, base_dir).where(F.col("city_norm").isNotNull())
    a = cities.select(F.col("business_id").alias("item_a"), F.col("city_norm").alias("city"))
    b = cities.select(F.col("business_id").alias("item_b"), F.col("city_norm").alias("city_b"))
    pairs = (
        supported_business_pairs(spark, base_dir)
        .join(a, "item_a", "inner")
        .join(b, "item_b", "inner")
        .where(F.col("city") == F.col("city_b"))
    )
    return top_k_per_group(pairs, "city", k, sim.similarity_order()).select(
        "city", F.col("rank").cast("int").alias("rank"), "item_a", "item_b", "support", "cosine"
    )


def user_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten best unrated businesses per user, predicted from similar businesses the user rated.

    The ratings feed both the pair scores and the predictions, so they are
    computed once and checkpointed.
    """
    checkpoint_root(spark)
    rated = inputs.user_ratings(spark, base_dir).checkpoint()
    return sim.recommend(rated, sim.pair_cosine(rated, min_support=10), k)


def recommendation_backtest(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Whether k recommendations made without each user's latest rated business contain it.

    Users with a single rated business or without a dated review are not
    tested. `rank` is NULL where the hidden business was not recommended.
    """
    checkpoint_root(spark)
    rated = inputs.user_ratings(spark, base_dir).checkpoint()
    dated = inputs.current_facts(spark, base_dir).where(is_valid_id("business_id") & F.col("review_date").isNotNull())
    latest = dated.groupBy("user_id").agg(
        F.max(F.struct("review_date", "ingested_at", "review_id", "business_id"))["business_id"].alias("_latest"))
    # One pass over the ratings of each user tells the hidden one from the rest.
    several = F.count(F.lit(1)).over(Window.partitionBy("user_id")) >= 2
    is_latest = F.col("business_id").eqNullSafe(F.col("_latest"))
    split = rated.join(latest, "user_id", "left").select(*rated.columns, (is_latest & several).alias("_hidden")).checkpoint()
    hidden, rest = (split.where(side).select(*rated.columns) for side in ("_hidden", "NOT _hidden"))
    made = sim.recommend(rest, sim.pair_cosine(rest), k).withColumnRenamed("business_id", "_recommended")
    return hidden.join(made, "user_id", "left").groupBy("user_id", "business_id", "stars").agg(
        F.max(F.when(F.col("_recommended") == F.col("business_id"), F.col("rank"))).alias("rank"),
        F.count("_recommended").cast("int").alias("n_recommended"))


RATING_BASKETS_SQL = f"""WITH {RATINGS}
SELECT user_id, list_sort(list({{'business_id': business_id, 'stars': stars}})) AS items
FROM ratings GROUP BY user_id"""

CO_RATED_PAIRS_SQL = f"""WITH {RATINGS}
SELECT a.user_id, a.business_id AS item_a, b.business_id AS item_b, a.stars AS stars_a, b.stars AS stars_b
FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.business_id < b.business_id"""

_PAIRS = f"""WITH {RATINGS},
pairs AS (
    SELECT a.business_id AS item_a, b.business_id AS item_b, CAST(count(*) AS BIGINT) AS support,
           round(CASE WHEN sqrt(sum(a.stars * a.stars)) * sqrt(sum(b.stars * b.stars)) <> 0
                      THEN sum(a.stars * b.stars) / (sqrt(sum(a.stars * a.stars)) * sqrt(sum(b.stars * b.stars)))
                      ELSE 0 END, 6) AS cosine
    FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.business_id < b.business_id
    GROUP BY 1, 2 HAVING count(*) >= 10
)"""

SUPPORTED_BUSINESS_PAIRS_SQL = f"{_PAIRS} SELECT * FROM pairs"

PAIRS_FROM_BASKET_LINES_SQL = SUPPORTED_BUSINESS_PAIRS_SQL

SIMILAR_BUSINESSES_SQL = f"{_PAIRS} SELECT * FROM pairs ORDER BY cosine DESC, support DESC, item_a, item_b LIMIT 25"

SIMILAR_BUSINESSES_SAME_CITY_SQL = f"""{_PAIRS}, {CLEAN_BUSINESSES},
city_pairs AS (
    SELECT ba.city_norm AS city, p.* FROM pairs p
    JOIN clean_businesses ba ON p.item_a = ba.business_id
    JOIN clean_businesses bb ON p.item_b = bb.business_id
    WHERE ba.city_norm IS NOT NULL AND ba.city_norm = bb.city_norm
)
SELECT city, CAST(rank AS INTEGER) AS rank, item_a, item_b, support, cosine FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY cosine DESC, support DESC, item_a, item_b) AS rank
    FROM city_pairs
) WHERE rank <= 5"""

USER_RECOMMENDATIONS_SQL = f"""{_PAIRS},
edges AS (
    SELECT item_a AS src, item_b AS dst, cosine FROM pairs
    UNION ALL SELECT item_b, item_a, cosine FROM pairs
),
scored AS (
    SELECT r.user_id, e.dst AS business_id, sum(e.cosine * r.stars) AS num, sum(e.cosine) AS den,
           count(*) AS n_neighbors
    FROM ratings r JOIN edges e ON r.business_id = e.src
    WHERE NOT EXISTS (SELECT 1 FROM ratings x WHERE x.user_id = r.user_id AND x.business_id = e.dst)
    GROUP BY 1, 2 HAVING sum(e.cosine) > 0
),
ranked AS (
    SELECT user_id, business_id, round(num / den, 6) AS score, CAST(n_neighbors AS BIGINT) AS n_neighbors,
           row_number() OVER (PARTITION BY user_id ORDER BY round(num / den, 6) DESC, n_neighbors DESC, business_id)
               AS rank
    FROM scored
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, business_id, score, n_neighbors FROM ranked WHERE rank <= 10"""

RECOMMENDATION_BACKTEST_SQL = f"""WITH {RATINGS},
latest AS (
    SELECT user_id, business_id FROM (WITH {CURRENT_REVIEWS} SELECT * FROM current_reviews)
    WHERE review_date IS NOT NULL AND {valid_id('business_id')}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY review_date DESC, ingested_at DESC, review_id DESC) = 1
),
hidden AS (
    SELECT user_id, business_id, stars FROM latest JOIN ratings USING (user_id, business_id)
    WHERE user_id IN (SELECT user_id FROM ratings GROUP BY user_id HAVING count(*) >= 2)
),
made AS (
    WITH reviews AS (
        SELECT r.* FROM main.reviews r ANTI JOIN hidden h ON r.user_id = h.user_id AND r.business_id = h.business_id
    )
    SELECT * FROM ({USER_RECOMMENDATIONS_SQL})
)
SELECT h.user_id, h.business_id, any_value(h.stars) AS stars,
       max(m.rank) FILTER (WHERE m.business_id = h.business_id) AS rank, CAST(count(m.rank) AS INTEGER) AS n_recommended
FROM hidden h LEFT JOIN made m ON h.user_id = m.user_id GROUP BY h.user_id, h.business_id"""

BASKET_TEXT_EXPORT_SQL = f"""WITH {RATINGS}
SELECT user_id || chr(9) || string_agg(business_id || ',' || CAST(stars AS VARCHAR), ' ' ORDER BY business_id) AS line
FROM ratings GROUP BY user_id"""
