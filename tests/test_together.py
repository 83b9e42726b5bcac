"""What belongs together in time, in ratings and in the pair graph, against plain counts."""

import itertools

import pytest

from reviewlens.operators.graph import triangles
from reviewlens.plans import  inputs, together
from tests.conftest import data_dir


def plain_sets(baskets, enough):
    """All sets of three or more with their number of users, grown item by item."""
    users = {}
    for user, items in baskets.items():
        for item in items:
            users.setdefault((item,), set()).add(user)
    level = {s: u for s, u in users.items() if len(u) >= enough}
    single, found = {s[0]: len(u) for s, u in level.items()}, {}
    while level:
        grown = {}
        for (a, ua), (b, ub) in itertools.combinations(sorted(level.items()), 2):
            if a[:-1] == b[:-1] and len(ua & ub) >= enough:
                grown[*a, b[-1]] = ua & ub
        level = grown
        found |= {s: len(u) for s, u in level.items() if len(s) >= 3}
    return found, single


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rated_together_matches_plain_growth(spark, folder):
    base, baskets = data_dir(folder), {}
    for r in inputs.user_ratings(spark, base).collect():
        baskets.setdefault(r.user_id, set()).add(r.business_id)
    found, single = plain_sets(baskets, max(10, 0.005 * len(baskets)))
    rows = together.businesses_rated_together(spark, base).collect()
    assert {tuple(r.businesses): r.support for r in rows} == found and len(rows) == len(found)
    for r in rows[:500]:
        expected = 1.0
        for b in r.businesses:
            expected *= single[b] / len(baskets)
        assert r.n_businesses == len(r.businesses) and r.lift == pytest.approx(r.support / len(baskets) / expected)


def test_sets_at_the_threshold(spark):
    # Made-up ratings: a, b and c share exactly four of ten users, d one less.
    rows = [(f"u{i}", item) for i in range(10) for item in "abcd" if i < (3 if item == "d" else 4) or item == "a"]
    rated = spark.createDataFrame(rows, "user_id string, business_id string")
    got = {"".join(r.businesses): (r.support, round(r.lift, 6)) for r in together.frequent_sets(rated, 3, 4, 0.1).collect()}
    assert got == {"abc": (4, 2.5)}
    assert {r.support for r in together.frequent_sets(rated, 3, 1, 0.4).collect()} == {4}
    assert together.frequent_sets(rated, 3, 11, 0.1).count() == together.frequent_sets(rated.limit(0), 3, 1, 0.1).count() == 0


def test_periods_that_meet_on_one_day_and_popular_keys(spark):
    # Made-up periods: k0 is everybody's, u1 and u2 share k1 for one day and k2 for ten, u3 only misses them.
    rows = [(f"u{i}", "k0", "2010-01-01", "2015-01-01") for i in range(30)]
    rows += [("u1", "k1", "2012-01-01", "2012-06-30"), ("u2", "k1", "2012-06-30", "2013-09-01"), ("u1", "k2", "2011-01-01", "2011-01-10"),
             ("u2", "k2", "2010-01-01", "2014-01-01"), ("u3", "k1", "2013-09-02", "2013-12-01"), ("u3", "k2", "2014-01-02", "2014-01-03")]
    periods = spark.createDataFrame(rows, "owner string, key string, first string, last string").selectExpr(
        "owner", "key", "date(first) AS first", "date(last) AS last")
    assert [tuple(r) for r in together.overlapping_pairs(periods, 3).collect()] == [("u1", "u2", 3, 1827 + 1 + 10)]


def test_triangles_of_a_hub(spark):
    # Made-up graph: h is tied to 50 others, of which three are tied to each other.
    edges = [("h", f"n{i:02}") for i in range(50)] + [("n00", "n01"), ("n01", "n02"), ("n00", "n02")]
    got = {r.node: (r.n_partners, r.n_triangles) for r in triangles(spark.createDataFrame(edges, "item_a string, item_b string")).collect()}
    assert got["h"] == (50, 3) and got["n01"] == (3, 3) and got["n40"] == (1, 0) and len(got) == 51
