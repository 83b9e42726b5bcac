"""Item-item similarity over shared raters.

Ratings are (owner, item, stars) rows. Items that cannot reach the support
threshold are pruned first. The others are dealt into blocks, and each pair of
blocks is scored by one task, which only emits the supported pairs: what is
shuffled grows with the ratings, not with the pairs of a basket. Where all
pairs are asked for, large baskets are joined block against block.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import DEFAULT_INVALID, is_valid_id
from reviewlens.operators.blocks import best_unrated, pair_sums, unfolded
from reviewlens.operators.relational import top_k_per_group
from reviewlens.session import checkpoint_root, scratch_path

BLOCK_ENTRIES = 1000
BLOCK_RATERS = 150_000
BLOCK_RATINGS = 1_000_000
BLOCK_EDGES = 8_000_000


def blocks_of(rows: int, most: int, usual: int) -> int:
    """Number of blocks of at most `most` rows; up to `usual` ones if each still gets 10,000."""
    return max(min(usual, rows // 10_000 + 1), -(-rows // most))


def block_of(column: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")


def every_block(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def numbered_items(items: DataFrame, item: str) -> DataFrame:
    """The distinct values of column `item`, each with a `number`; numbers are in the order of the values.

    They are saved: the numbers stay the same wherever they are read, and the
    planner knows the size of the table when it chooses how to join it.
    """
    path = scratch_path(items.sparkSession, "items")
    numbers = items.select(item).distinct().sort(item).withColumn("number", F.monotonically_increasing_id())
    numbers.write.parquet(path)
    return items.sparkSession.read.schema(numbers.schema).parquet(path)


def owner_combinations(entries: DataFrame, owner: str, by: str, left: dict[str, str],
                       right: dict[str, str]) -> DataFrame:
    """Every combination of two of an owner's rows: columns `left` of one and `right` of the other (new: old name).

    An owner's rows are dealt by column `by` into blocks of about
    `BLOCK_ENTRIES`. Each pair of blocks is a join key of its own, so no task
    builds more than about a million combinations for one key.
    """
    sizes = entries.groupBy(owner).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ENTRIES).alias("_blocks"))
    dealt = entries.join(sizes, owner).withColumn("_block", F.pmod(F.xxhash64(by), F.col("_blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    a = dealt.select(owner, *[F.col(c).alias(n) for n, c in left.items()], F.col("_block").alias("_i"), every.alias("_j"))
    b = dealt.select(owner, *[F.col(c).alias(n) for n, c in right.items()], every.alias("_i"), F.col("_block").alias("_j"))
    return a.join(b, [owner, "_i", "_j"]).drop("_i", "_j")


def ratings(loaded_reviews: DataFrame, user: str = "user_id", item: str = "business_id",
            invalid: tuple[str, ...] = DEFAULT_INVALID) -> DataFrame:
    """One mean rating per valid (user, business): user_id, business_id, stars."""
    return (
        loaded_reviews.where(is_valid_id(user, invalid) & is_valid_id(item, invalid))
        .groupBy(user, item)
        .agg(F.avg("stars").alias("stars"))
    )


def rating_entries(loaded_reviews: DataFrame, user: str = "user_id", item: str = "business_id",
                   invalid: tuple[str, ...] = DEFAULT_INVALID) -> DataFrame:
    """Every rating row of valid ids kept as its own basket entry, with a unique `_entry` id.

    The ids are assigned once and checkpointed, so both sides of a self-join
    see the same ones.
    """
    checkpoint_root(loaded_reviews.sparkSession)
    valid = loaded_reviews.where(is_valid_id(user, invalid) & is_valid_id(item, invalid))
    return valid.select(user, item, "stars", F.monotonically_increasing_id().alias("_entry")).checkpoint()


def co_rated_entry_pairs(entries: DataFrame, owner: str = "user_id", item: str = "business_id",
                         r: str = "stars") -> DataFrame:
    """Every owner's pairs of distinct entries, item_a <= item_b; a repeated item pairs with itself."""
    both = owner_combinations(entries, owner, "_entry", {"item_a": item, "stars_a": r, "_ea": "_entry"},
                              {"item_b": item, "stars_b": r, "_eb": "_entry"})
    ordered = (F.col("item_a") < F.col("item_b")) | (
        (F.col("item_a") == F.col("item_b")) & (F.col("_ea") < F.col("_eb"))
    )
    return both.where(ordered).drop("_ea", "_eb")


def rating_baskets(rated: DataFrame, user: str = "user_id", item: str = "business_id") -> DataFrame:
    """One row per user: items, (business_id, stars) structs in business_id binary order.

    A basket holds one entry per business, so its size is bounded by the number
    of businesses, not by the number of reviews.
    """
    entry = F.struct(F.col(item).alias("business_id"), F.col("stars").alias("stars"))
    return rated.groupBy(user).agg(F.sort_array(F.collect_list(entry)).alias("items"))


def co_rated_pairs(rated: DataFrame, owner: str = "user_id", item: str = "business_id", r: str = "stars") -> DataFrame:
    """Every owner's pairs of distinct items with both ratings, item_a < item_b."""
    both = owner_combinations(rated, owner, item, {"item_a": item, "stars_a": r}, {"item_b": item, "stars_b": r})
    return both.where(F.col("item_a") < F.col("item_b"))


def positional_pairs(entries: DataFrame, owner: str = "owner", orientation: str = "sorted") -> DataFrame:
    """Every owner's pairs of entries at different positions (pos_a < pos_b) with both ratings.

    orientation="sorted" names the smaller business item_a (a repeated
    business pairs with itself); orientation="basket" keeps basket order, so
    (A, B) and (B, A) from differently ordered baskets stay separate pairs.
    """
    both = owner_combinations(entries, owner, "pos", {"pa": "pos", "ba": "business_id", "sa": "stars"},
                              {"pb": "pos", "bb": "business_id", "sb": "stars"})
    pairs = both.where(F.col("pa") < F.col("pb"))
    if orientation == "basket":
        return pairs.select(owner, F.col("ba").alias("item_a"), F.col("bb").alias("item_b"),
                            F.col("sa").alias("stars_a"), F.col("sb").alias("stars_b"))
    if orientation != "sorted":
        raise ValueError(f"orientation must be 'sorted' or 'basket', not {orientation!r}")
    swap = F.col("bb") < F.col("ba")
    return pairs.select(
        owner,
        F.when(swap, F.col("bb")).otherwise(F.col("ba")).alias("item_a"),
        F.when(swap, F.col("ba")).otherwise(F.col("bb")).alias("item_b"),
        F.when(swap, F.col("sb")).otherwise(F.col("sa")).alias("stars_a"),
        F.when(swap, F.col("sa")).otherwise(F.col("sb")).alias("stars_b"),
    )


def prune_rare_items(rated: DataFrame, min_support: int, item: str = "business_id") -> DataFrame:
    """Keep ratings of items with at least `min_support` rating rows.

    A pair's support never exceeds the rating rows of either item, so this
    removes only pairs that would fail the threshold anyway. The items to keep
    are saved first: if they are few, the ratings need no shuffle to meet them.
    """
    if min_support <= 1:
        return rated
    frequent = rated.groupBy(item).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_support)
    return rated.join(numbered_items(frequent, item).select(item), item, "left_semi")


def pair_cosine(
    rated: DataFrame,
    min_support: int = 10,
    owner: str = "user_id",
    item: str = "business_id",
    r: str = "stars",
    decimals: int = 6,
) -> DataFrame:
    """Support and cosine of every item pair co-rated by at least `min_support` owners.

    cosine = sum(ra*rb) / (sqrt(sum ra^2) * sqrt(sum rb^2)) over co-raters only,
    0 when the denominator is 0, rounded to `decimals`.
    """
    checkpoint_root(rated.sparkSession)
    known = rated.where(F.col(owner).isNotNull() & F.col(item).isNotNull())
    pruned = prune_rare_items(known, min_support, item).select(
        F.col(owner).alias("owner"), F.col(item).alias("item"), F.coalesce(F.col(r).cast("double"), F.lit(0.0)).alias("stars")
    ).checkpoint()
    blocks = blocks_of(pruned.count(), BLOCK_RATINGS, 12)
    # An owner's part of a block only meets the blocks in which the same owner has other entries.
    parts = pruned.withColumn("block", block_of("item", blocks)).repartition("owner").groupBy("owner", "block").agg(
        F.collect_list(F.struct("item", "stars")).alias("entries"))
    met = parts.withColumn("_met", F.collect_set("block").over(Window.partitionBy("owner")))
    met = met.select("owner", "block", "entries", F.explode("_met").alias("_other")).where(
        (F.col("block") != F.col("_other")) | (F.size("entries") > 1))
    dealt = met.select("owner", "entries.item", "entries.stars", "block",
                       F.least("block", "_other").alias("i"), F.greatest("block", "_other").alias("j"))

    def score(entries: pa.Table) -> pa.Table:
        return pair_sums(unfolded(entries), min_support)

    kind = pruned.schema["item"].dataType.simpleString()
    stats = dealt.repartition(blocks * (blocks + 1) // 2, "i", "j").groupBy("i", "j").applyInArrow(
        score, f"item_a {kind}, item_b {kind}, support long, _ab double, _aa double, _bb double")
    return with_cosine(stats.withColumns({"item_a": F.least("item_a", "item_b"), "item_b": F.greatest("item_a", "item_b")}),
                       decimals)


def score_pairs(pairs: DataFrame, min_support: int = 10, decimals: int = 6) -> DataFrame:
    """Support and rounded cosine per (item_a, item_b) of co-rating rows, kept at support >= min_support."""
    stats = pairs.groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("support"),
        F.sum(F.col("stars_a") * F.col("stars_b")).alias("_ab"),
        F.sum(F.col("stars_a") * F.col("stars_a")).alias("_aa"),
        F.sum(F.col("stars_b") * F.col("stars_b")).alias("_bb"),
    )
    return with_cosine(stats.where(F.col("support") >= min_support), decimals)


def with_cosine(stats: DataFrame, decimals: int) -> DataFrame:
    den = F.sqrt("_aa") * F.sqrt("_bb")
    cosine = F.round(F.when(den != 0, F.col("_ab") / den).otherwise(F.lit(0.0)), decimals)
    return stats.select("item_a", "item_b", F.col("support").cast("long").alias("support"), cosine.alias("cosine"))


def similarity_order() -> list[Column]:
    """Highest cosine first, then larger support, then smaller item_a and item_b."""
    return [F.col("cosine").desc(), F.col("support").desc(), F.col("item_a").asc(), F.col("item_b").asc()]


def both_directions(pairs: DataFrame) -> DataFrame:
    """Each undirected pair as two directed edges src -> dst."""
    ends = F.array(F.struct(F.col("item_a").alias("src"), F.col("item_b").alias("dst")),
                   F.struct(F.col("item_b").alias("src"), F.col("item_a").alias("dst")))
    return pairs.select(F.inline(ends), "support", "cosine")


def recommend(rated: DataFrame, pairs: DataFrame, k: int = 10, decimals: int = 6) -> DataFrame:
    """Score unrated businesses per user from the similar businesses the user rated.

    score(u, b) = sum(cos(a, b) * r(u, a)) / sum(cos(a, b)) over rated neighbors a,
    kept when the denominator is positive; k best per user. Users and candidates
    are dealt into blocks. One task scores a block of users against a block of
    candidates and emits only the k best of each user, so the candidates of a
    business that nearly everybody rated are never shuffled.
    """
    checkpoint_root(rated.sparkSession)
    edges = both_directions(pairs).select("src", "dst", "cosine").checkpoint()
    edge_blocks = blocks_of(edges.count(), BLOCK_EDGES, 4)
    user_blocks = blocks_of(rated.select("user_id").distinct().count(), BLOCK_RATERS, 8)
    # Numbered in the order of the ids, so that ties can be broken by number.
    items = numbered_items(edges.select(F.col("src").alias("business_id")), "business_id")
    of_pairs = rated.where(F.col("user_id").isNotNull()).join(items, "business_id").select(
        "user_id", F.col("number").alias("item"), "stars")
    for end in ("src", "dst"):
        edges = edges.join(items.select(F.col("business_id").alias(end), F.col("number").alias(f"_{end}")), end)
    # Lists keep the copies small that every block of the other side gets.
    users = of_pairs.groupBy("user_id").agg(F.collect_list(F.struct("item", "stars")).alias("rated")).select(
        "user_id", "rated.item", "rated.stars", block_of("user_id", user_blocks).alias("i"), every_block(edge_blocks).alias("j"))
    ends = edges.groupBy(F.col("_src").alias("src"), block_of("_dst", edge_blocks).alias("j")).agg(
        F.sort_array(F.collect_list(F.struct("_dst", "cosine"))).alias("ends")).select(
        "src", F.col("ends._dst").alias("dst"), F.col("ends.cosine").alias("cosine"), every_block(user_blocks).alias("i"), "j")

    def score(ratings: pa.Table, neighbors: pa.Table) -> pa.Table:
        return best_unrated(unfolded(ratings), unfolded(neighbors), k, decimals)

    blocks = user_blocks * edge_blocks
    best = users.repartition(blocks, "i", "j").groupBy("i", "j").cogroup(
        ends.repartition(blocks, "i", "j").groupBy("i", "j")).applyInArrow(
        score, "user_id string, candidate long, _num double, _den double, n_neighbors long")
    scored = best.select("user_id", "candidate", F.round(F.col("_num") / F.col("_den"), decimals).alias("score"), "n_neighbors")
    order = [F.col("score").desc(), F.col("n_neighbors").desc(), F.col("candidate").asc()]
    # Only the winners get their ids back.
    return top_k_per_group(scored, "user_id", k, order).join(items.withColumnRenamed("number", "candidate"), "candidate").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "business_id", "score", "n_neighbors"
    )
