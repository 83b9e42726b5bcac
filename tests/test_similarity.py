import datetime
import itertools
import math

import pyarrow as pa
import pytest
from reviewlens.operators import similarity as sim
from reviewlens.plans import similarity
from reviewlens.sources.tables import SCHEMAS
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (similarity.rating_baskets, similarity.RATING_BASKETS_SQL),
    (similarity.co_rated_pairs, similarity.CO_RATED_PAIRS_SQL),
    (similarity.supported_business_pairs, similarity.SUPPORTED_BUSINESS_PAIRS_SQL),
    (similarity.similar_businesses, similarity.SIMILAR_BUSINESSES_SQL),
    (similarity.pairs_from_basket_lines, similarity.PAIRS_FROM_BASKET_LINES_SQL),
    (similarity.similar_businesses_same_city, similarity.SIMILAR_BUSINESSES_SAME_CITY_SQL),
    (similarity.user_recommendations, similarity.USER_RECOMMENDATIONS_SQL),
    (similarity.recommendation_backtest, similarity.RECOMMENDATION_BACKTEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck(base), sql)


def test_pair_cosine_edge_cases(spark):
    # Support of exactly 9 and 10, and a pair whose ratings are identical.
    rows = []
    for u in range(10):
        rows += [(f"u{u}", "a", 4.0), (f"u{u}", "b", 2.0)]
        if u < 9:
            rows.append((f"u{u}", "c", 3.0))
    rated = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    got = {(r.item_a, r.item_b): (r.support, r.cosine) for r in sim.pair_cosine(rated, 10).collect()}
    assert got == {("a", "b"): (10, 1.0)}
    assert {(r.item_a, r.item_b) for r in sim.pair_cosine(rated, 9).collect()} == {("a", "b"), ("a", "c"), ("b", "c")}


def test_rare_items_are_pruned_without_shuffling_ratings(spark):
    rated = spark.createDataFrame([("u", "a", 4.0), ("v", "a", 1.0), ("v", "b", 2.0), (None, "b", None), ("w", "c", 3.0),
                                   ("u", None, 1.0), ("v", None, 1.0)],
                                  "user_id string, business_id string, stars double").checkpoint()
    kept = sim.prune_rare_items(rated, 2).select("user_id", "business_id", "stars")
    assert sorted(map(str, map(tuple, kept.collect()))) == [
        "('u', 'a', 4.0)", "('v', 'a', 1.0)", "('v', 'b', 2.0)", "(None, 'b', None)"]
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sim.prune_rare_items(rated, 3).collect() == []


def test_basket_of_k_gives_k_choose_2_pairs(spark):
    rows = [("u", f"b{i}", 1.0 + i % 5) for i in range(7)]
    rated = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    assert sim.co_rated_pairs(rated).count() == 21


def test_basket_lines_round_trip(spark):
    base = data_dir("sf0.01")
    lines = similarity.basket_text_export(spark, base)
    back = similarity.pairs_from_lines(lines)
    direct = similarity.supported_business_pairs(spark, base)
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_basket_lines_skip_malformed_entries(spark):
    # Made-up basket lines: one pair listed in both orders, a malformed entry, a non-numeric rating.
    lines = spark.createDataFrame(
        [(f"u{i}\tb,4.0 a,2.0 junk c,x",) for i in range(10)] + [("u99\ta,1.0 b,1.0",)], "line string"
    )
    got = similarity.pairs_from_lines(lines).collect()
    assert [(r.item_a, r.item_b, r.support) for r in got] == [("a", "b", 11)]


def test_basket_line_orientation_and_repeats(spark):
    # Made-up file-ordered baskets: u1 lists b before a, u2 lists a before b, u3 repeats a.
    lines = spark.createDataFrame([("u1\tb,4.0 a,2.0",), ("u2\ta,3.0 b,1.0",), ("u3\ta,2.0 a,4.0",)], "line string")
    sorted_pairs = {(r.item_a, r.item_b): (r.support, r.cosine) for r in similarity.pairs_from_lines(lines, 1).collect()}
    assert sorted_pairs == {("a", "b"): (2, round((8 + 3) / ((4 + 9) ** 0.5 * (16 + 1) ** 0.5), 6)), ("a", "a"): (1, 1.0)}
    basket = {(r.item_a, r.item_b): r.support for r in similarity.pairs_from_lines(lines, 1, "basket").collect()}
    assert basket == {("b", "a"): 1, ("a", "b"): 1, ("a", "a"): 1}


def test_large_baskets_are_paired_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(sim, "BLOCK_ENTRIES", 3)
    rows = [(u, f"b{i:02}", float(i)) for u, n in (("u", 20), ("v", 3), ("w", 1)) for i in range(n)]
    rated = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    got = sorted((r.user_id, r.stars_a, r.stars_b) for r in sim.co_rated_pairs(rated).collect())
    assert got == sorted((u, a, b) for u, _, a in rows for v, _, b in rows if u == v and a < b)


def test_backtest_finds_the_hidden_business(spark, tmp_out):
    # Made-up reviews: ten users rate b1, b2 and last b3; t rates b1 and last b2, which the others' ratings suggest.
    visits = [(f"v{i}", b) for i in range(10) for b in ("b1", "b2", "b3")] + [("t", "b1"), ("t", "b2"), ("once", "b1")]
    rows = [(u + b, u, b, "4", f"1/{b[1]}/2012", 0, 0, 0, None, datetime.datetime(2012, 2, 1)) for u, b in visits]
    spark.createDataFrame(rows, SCHEMAS["reviews"]).write.parquet(f"{tmp_out}/reviews.parquet")
    got = {r.user_id: (r.business_id, r["rank"], r.n_recommended)
           for r in similarity.recommendation_backtest(spark, tmp_out).collect()}
    assert got == {"t": ("b2", 1, 1), **{f"v{i}": ("b3", None, 0) for i in range(10)}}


def test_backtest_sets_the_hidden_ratings_apart_in_one_pass(spark, tmp_out, monkeypatch):
    # Made-up reviews: one without a date, one business rated twice, users without a usable id.
    rows = [("r1", "u", "b1", "4", "1/1/2012"), ("r2", "u", "b1", "2", "1/3/2012"), ("r3", "u", "b2", "5", "1/2/2012"),
            ("r4", "undated", "b1", "3", None), ("r5", "undated", "b2", "3", "no date"), ("r6", "once", "b1", "1", "1/1/2012"),
            ("r7", None, "b1", "1", "1/1/2012"), ("r8", None, "b2", "1", "1/2/2012"), ("r9", "", "b1", "1", "1/1/2012")]
    full = [(r, u, b, stars, day, 0, 0, 0, None, datetime.datetime(2012, 2, 1)) for r, u, b, stars, day in rows]
    spark.createDataFrame(full, SCHEMAS["reviews"]).write.parquet(f"{tmp_out}/reviews.parquet")
    rest, made, recommend = [], [], sim.recommend

    def watched(rated, pairs, k):
        rest.append(rated)
        made.append(recommend(rated, pairs, k))
        return made[0]

    monkeypatch.setattr(sim, "recommend", watched)
    found = similarity.recommendation_backtest(spark, tmp_out)
    assert [tuple(r) for r in found.collect()] == [("u", "b1", 3.0, None, 0)]
    assert sorted((r.user_id, r.business_id) for r in rest[0].collect()) == [
        ("once", "b1"), ("u", "b2"), ("undated", "b1"), ("undated", "b2")]
    # The hidden ratings are joined once with what was recommended.
    joins = [df._jdf.queryExecution().optimizedPlan().toString().count("Join ") for df in (found, made[0])]
    assert joins[0] == joins[1] + 1


def test_raters_of_a_business_meet_its_neighbors_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(sim, "BLOCK_RATERS", 3)
    rated = spark.createDataFrame(
        [(f"u{i:02}", "hot", 1.0 + i % 5) for i in range(20)] + [("u03", "b", 2.0), ("u04", "c", 5.0)],
        "user_id string, business_id string, stars double")
    pairs = spark.createDataFrame([("b", "hot", 10, 0.5), ("c", "hot", 12, 1.0)],
                                  "item_a string, item_b string, support long, cosine double")
    got = {(r.user_id, r.business_id): (r["rank"], r.score, r.n_neighbors) for r in sim.recommend(rated, pairs).collect()}
    want = {(f"u{i:02}", b): (1, 1.0 + i % 5, 1) for i in range(20) for b in "b"}
    want |= {(f"u{i:02}", "c"): (2, 1.0 + i % 5, 1) for i in range(20)}
    del want["u03", "b"], want["u04", "c"]
    want["u03", "c"] = (1, 4.0, 1)
    assert got == want


def test_recommendations_look_up_numbers_without_shuffling_ratings(spark):
    rated = spark.createDataFrame([("u", "a", 4.0), ("u", None, 1.0), (None, "a", 2.0), ("v", "z", 3.0)],
                                  "user_id string, business_id string, stars double").checkpoint()
    pairs = spark.createDataFrame([("a", b, 10, 0.5) for b in "ecdb"],
                                  "item_a string, item_b string, support long, cosine double").checkpoint()
    found = sim.recommend(rated, pairs, 3)
    assert sorted(map(tuple, found.collect())) == [("u", 1, "b", 4.0, 1), ("u", 2, "c", 4.0, 1), ("u", 3, "d", 4.0, 1)]
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert sim.recommend(rated, pairs.limit(0)).collect() == []


def test_only_entries_that_can_form_pairs_are_dealt(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr(sim, "blocks_of", lambda rows, most, usual: 12)
    monkeypatch.setattr(sim, "with_cosine", lambda stats, decimals: dealt.append(stats) or stats)
    rated = [(f"u{u:03}", "b", 1.0) for u in range(300)] + [("two", "b", 2.0), ("two", "c", 3.0)]
    found = sim.pair_cosine(spark.createDataFrame(rated, "user_id string, business_id string, stars double"), 1)
    assert [(r.item_a, r.item_b, r.support, r._ab) for r in found.collect()] == [("b", "c", 1, 6.0)]
    plan = dealt[0]._jdf.queryExecution().analyzed()
    while not plan.nodeName().startswith("FlatMapGroups"):
        plan = plan.children().head()
    rows = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(spark._jsparkSession, plan.children().head())
    assert rows.count() == 2  # users with one rating have no pairs, and go nowhere
