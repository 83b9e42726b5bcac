"""Who and what goes together: users active at the same places and times, businesses rated by the same users."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import is_valid_id
from reviewlens.plans import inputs
from reviewlens.plans.sql_common import CURRENT_REVIEWS, valid_id
from reviewlens.session import checkpoint_root

# Periods meet within ranges of this many days.
RANGE_DAYS = 180


def overlapping_pairs(periods: DataFrame, least: int) -> DataFrame:
    """Pairs of owners whose periods overlap under at least `least` keys: owner_a < owner_b, n_keys, overlap_days.

    `periods` has one row per owner and key, with first and last day (dates).
    Two owners who share `least` keys share one even if each leaves out the
    `least` - 1 keys that most others have. Only the remaining, rarer keys
    are searched for pairs, which are then compared under all their keys. The
    periods of one key are dealt into ranges of days, and a pair is reported in the range where its overlap begins.
    """
    checkpoint_root(periods.sparkSession)
    common = periods.groupBy("key").agg(F.count(F.lit(1)).alias("_owners"))
    rarest = Window.partitionBy("owner").orderBy("_owners", "key")
    placed = periods.join(common, "key").select(
        "owner", "key", "first", "last", F.row_number().over(rarest).alias("_place"),
        F.count(F.lit(1)).over(Window.partitionBy("owner")).alias("_keys"))
    eligible = placed.where(F.col("_keys") >= least).checkpoint()

    def day_range(day: str):
        return F.floor(F.unix_date(day) / RANGE_DAYS)

    dealt = eligible.where(F.col("_place") <= F.col("_keys") - least + 1).select(
        "owner", "key", "first", "last", F.explode(F.sequence(day_range("first"), day_range("last"))).alias("range"))
    a, b = (dealt.select("key", "range", *[F.col(c).alias(f"{c}_{side}") for c in ("owner", "first", "last")]) for side in "ab")
    met = a.join(b, ["key", "range"]).where(
        (F.col("owner_a") < F.col("owner_b")) & (F.col("first_a") <= F.col("last_b")) & (F.col("first_b") <= F.col("last_a"))
        & (F.greatest(day_range("first_a"), day_range("first_b")) == F.col("range")))
    pairs = met.select("owner_a", "owner_b").distinct()

    a, b = (eligible.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("owner", "first", "last")]) for side in "ab")
    days = F.datediff(F.least("last_a", "last_b"), F.greatest("first_a", "first_b")) + 1
    shared = pairs.join(a, "owner_a").join(b, ["owner_b", "key"]).withColumn("days", days).where("days > 0")
    return (shared.groupBy("owner_a", "owner_b").agg(F.count(F.lit(1)).alias("n_keys"), F.sum("days").alias("overlap_days"))
            .where(F.col("n_keys") >= least))


def users_active_together(spark: SparkSession, base_dir: str, businesses: int = 3) -> DataFrame:
    """Pairs of users who were regulars of at least `businesses` businesses at the same time.

    A user is a regular from the first to the last date of their reviews there, if these are different.
    """
    reviews = inputs.current_facts(spark, base_dir).where(
        is_valid_id("user_id") & is_valid_id("business_id") & F.col("review_date").isNotNull())
    periods = reviews.groupBy(F.col("user_id").alias("owner"), F.col("business_id").alias("key")).agg(
        F.min("review_date").alias("first"), F.max("review_date").alias("last")).where(F.col("first") < F.col("last"))
    return overlapping_pairs(periods, businesses).select(
        F.col("owner_a").alias("user_a"), F.col("owner_b").alias("user_b"), F.col("n_keys").alias("n_businesses"), "overlap_days")


def frequent_sets(rated: DataFrame, least_size: int, least_users: int, least_share: float) -> DataFrame:
    """Sets of at least `least_size` businesses that enough of the same users rated: businesses, n_businesses, support, lift.

    Enough are `least_users` users and the share `least_share` of all. Takes
    one row per user and business. lift compares the support with what independent ratings would give.
    """
    checkpoint_root(rated.sparkSession)
    baskets = rated.groupBy("user_id").agg(F.collect_list("business_id").alias("items")).checkpoint()
    users = baskets.count()
    enough = max(least_users, next(n for n in range(int(users * least_share), users + 2) if n >= users * least_share))
    if users < enough:
        return baskets.select(F.col("items").alias("businesses"), F.lit(0).alias("n_businesses"),
                              F.lit(0).cast("long").alias("support"), F.lit(0.0).alias("lift")).limit(0)
    # Half a user below the threshold, so that rounding cannot move it.
    mined = FPGrowth(itemsCol="items", minSupport=(enough - 0.5) / users).fit(baskets).freqItemsets.checkpoint()
    single = mined.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("item"), F.col("freq").alias("raters"))
    sets = mined.where(F.size("items") >= least_size).select(F.array_sort("items").alias("businesses"), "freq")
    expected = F.product(F.col("raters") / users)
    return (sets.select("businesses", "freq", F.explode("businesses").alias("item")).join(single, "item")
            .groupBy("businesses", "freq").agg((F.col("freq") / users / expected).alias("lift"))
            .select("businesses", F.size("businesses").alias("n_businesses"), F.col("freq").alias("support"), "lift"))


def businesses_rated_together(spark: SparkSession, base_dir: str, least_size: int = 3, least_users: int = 10,
                              least_share: float = 0.005) -> DataFrame:
    """Every set of three or more businesses that at least ten users and half a percent of all users rated."""
    return frequent_sets(inputs.user_ratings(spark, base_dir), least_size, least_users, least_share)


USERS_ACTIVE_TOGETHER_SQL = f"""WITH {CURRENT_REVIEWS},
periods AS (
    SELECT user_id, business_id, min(review_date) AS first, max(review_date) AS last FROM current_reviews
    WHERE {valid_id('user_id')} AND {valid_id('business_id')} AND review_date IS NOT NULL
    GROUP BY user_id, business_id HAVING min(review_date) < max(review_date)
)
SELECT a.user_id AS user_a, b.user_id AS user_b, CAST(count(*) AS BIGINT) AS n_businesses,
       CAST(sum(least(a.last, b.last) - greatest(a.first, b.first) + 1) AS BIGINT) AS overlap_days
FROM periods a JOIN periods b
     ON a.business_id = b.business_id AND a.user_id < b.user_id AND a.first <= b.last AND b.first <= a.last
GROUP BY 1, 2 HAVING count(*) >= 3"""
