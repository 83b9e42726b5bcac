"""Set-similarity search with MinHash signatures and banding (locality-sensitive hashing).

Finds pairs of items (businesses) whose member sets (raters) have a Jaccard
similarity at or above a threshold without comparing all pairs:

1. Signature: for each of `bands * rows` seeded hash functions, the minimum
   hash of an item's members. These are plain `min` aggregates over the
   (item, member) rows, so they combine map-side and a hot item costs one
   partial row per task.
2. Banding: the signature is cut into `bands` groups of `rows` values; items
   agreeing on all values of one band become candidates. The probability that
   a pair of similarity J is found is 1 - (1 - J^rows)^bands.
3. Filtering: candidates whose sizes cannot reach the threshold, or whose
   estimated similarity (share of equal signature values) is far below it,
   are dropped before the exact check.
4. Exact check: the intersection of each remaining pair is counted by
   joining the candidate pairs with the member rows, so every reported
   similarity is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import checkpoint_root


def signatures(members: DataFrame, item: str, member: str, n_hashes: int) -> DataFrame:
    """(item, n_members, sig: array<bigint>) with sig[i] = min over members of hash_i(member)."""
    mins = [F.min(F.xxhash64(F.lit(i), F.col(member))).alias(f"_h{i}") for i in range(n_hashes)]
    agg = members.groupBy(item).agg(F.count(F.lit(1)).alias("n_members"), *mins)
    return agg.select(item, "n_members", F.array(*[F.col(f"_h{i}") for i in range(n_hashes)]).alias("sig"))


def band_keys(sigs: DataFrame, item: str, bands: int, rows: int) -> DataFrame:
    """(band, bucket, item, n_members, sig): one row per item and band."""
    keyed = sigs.select(
        item, "n_members", "sig",
        F.posexplode(F.array(*[
            F.xxhash64(*[F.col("sig").getItem(b * rows + r) for r in range(rows)]) for b in range(bands)
        ])).alias("band", "bucket"),
    )
    return keyed


def candidate_pairs(sigs: DataFrame, item: str, bands: int, rows: int, threshold: float,
                    estimate_margin: float) -> DataFrame:
    """Distinct (item_a, item_b) pairs sharing a band bucket that pass the size and estimate filters."""
    keyed = band_keys(sigs, item, bands, rows).select("band", "bucket", item)
    a = keyed.select("band", "bucket", F.col(item).alias("item_a"))
    b = keyed.select("band", "bucket", F.col(item).alias("item_b"))
    pairs = a.join(b, ["band", "bucket"], "inner").where(F.col("item_a") < F.col("item_b"))
    pairs = pairs.select("item_a", "item_b").distinct()
    sa = sigs.select(F.col(item).alias("item_a"), F.col("n_members").alias("n_a"), F.col("sig").alias("sig_a"))
    sb = sigs.select(F.col(item).alias("item_b"), F.col("n_members").alias("n_b"), F.col("sig").alias("sig_b"))
    n_hashes = bands * rows
    agree = F.aggregate(
        F.arrays_zip("sig_a", "sig_b"), F.lit(0),
        lambda acc, e: acc + F.when(e["sig_a"] == e["sig_b"], 1).otherwise(0),
    )
    # Jaccard never exceeds min(|A|, |B|) / max(|A|, |B|).
    size_ok = F.least("n_a", "n_b") >= F.lit(threshold) * F.greatest("n_a", "n_b")
    estimate_ok = agree >= F.lit((threshold - estimate_margin) * n_hashes)
    return (
        pairs.join(sa, "item_a").join(sb, "item_b")
        .where(size_ok & estimate_ok)
        .select("item_a", "item_b", "n_a", "n_b")
    )


def similar_sets(members: DataFrame, item: str = "business_id", member: str = "user_id", threshold: float = 0.5,
                 bands: int = 48, rows: int = 3, estimate_margin: float = 0.15) -> DataFrame:
    """Pairs item_a < item_b with exact Jaccard >= threshold among distinct (item, member) rows.

    With the defaults a pair at the threshold is found with probability
    above 0.998; the estimate filter keeps pairs whose share of equal
    signature values is at least `threshold - estimate_margin` (over three
    standard deviations below the threshold with 144 hashes).
    """
    checkpoint_root(members.sparkSession)
    # Members feed the signatures and both sides of the exact check, and the
    # signatures feed the banding and the estimate filter: each is computed once.
    members = members.select(item, member).checkpoint()
    sigs = signatures(members, item, member, bands * rows).checkpoint()
    cands = candidate_pairs(sigs, item, bands, rows, threshold, estimate_margin)
    ma = members.select(F.col(item).alias("item_a"), F.col(member).alias("_m"))
    mb = members.select(F.col(item).alias("item_b"), F.col(member).alias("_m"))
    inter = (
        cands.join(ma, "item_a")
        .join(mb, ["item_b", "_m"], "left_semi")
        .groupBy("item_a", "item_b", "n_a", "n_b")
        .agg(F.count(F.lit(1)).alias("_inter"))
    )
    scored = inter.select(
        "item_a", "item_b",
        (F.col("_inter") / (F.col("n_a") + F.col("n_b") - F.col("_inter"))).alias("jaccard"),
    )
    return scored.where(F.col("jaccard") >= F.lit(threshold))
