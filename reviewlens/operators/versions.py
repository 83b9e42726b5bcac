"""Current version of each review out of repeated deliveries and edits.

The winner per review id is the maximum of one ordering struct, computed as an
aggregate: Spark combines map-side first, so a review id delivered many times
(or a hot id) collapses to one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import scratch_path

# Precedence among versions: latest arrival, then higher stars, then greater
# text, later date, greater user and business (NULL sorts lowest).
VERSION_ORDER = ("ingested_at", "stars", "text", "review_date", "user_id", "business_id")


def latest_versions(typed: DataFrame, key: str = "review_id", order: tuple[str, ...] = VERSION_ORDER) -> DataFrame:
    """One row per key: the version that sorts last by `order`."""
    others = [c for c in typed.columns if c != key]
    extra = [c for c in others if c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in extra])).alias("_v")
    return typed.groupBy(key).agg(winner).select(key, *[F.col(f"_v.{c}").alias(c) for c in others])


def current_reviews(loaded: DataFrame) -> DataFrame:
    """Current version per review_id from typed reviews with usable stars."""
    cols = list(loaded.columns)
    return latest_versions(loaded).select(*cols)


def latest_facts(typed: DataFrame, key: str = "review_id", order: tuple[str, ...] = VERSION_ORDER,
                 wide: str = "text") -> DataFrame:
    """`latest_versions` without the column `wide`, which is shuffled only where it can decide.

    Columns after `wide` in `order` can depend on it only for keys whose
    versions differ in them. All versions are saved, so that they are worked out
    once, and then those keys, so that the planner knows how many there are when
    it fetches their rows in full.
    """
    at = order.index(wide)
    kept = [c for c in typed.columns if c not in (key, wide)]
    after = F.struct(*[F.col(c) for c in kept if c not in order[:at]])
    versions = typed.groupBy(key).agg(
        F.max(F.struct(*[F.col(c) for c in order[:at]], after.alias("_after"))).alias("_v"),
        (~F.max(after).eqNullSafe(F.min(after))).alias("_open"),
    )
    spark = typed.sparkSession
    path = scratch_path(spark, "versions")
    versions.write.parquet(path)
    versions = spark.read.schema(versions.schema).parquet(path)
    path = scratch_path(spark, "open_versions")
    versions.where("_open").select(F.col(key).alias("_key")).write.parquet(path)
    undecided = spark.read.schema(typed.select(F.col(key).alias("_key")).schema).parquet(path)

    fields = [F.col(f"_v.{c}" if c in order[:at] else f"_v._after.{c}").alias(c) for c in kept]
    settled = versions.where("NOT _open").select(key, *fields)
    full = typed.join(undecided, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    return settled.unionByName(latest_versions(full, key, order).drop(wide))
