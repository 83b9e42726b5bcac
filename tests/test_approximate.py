import math
from collections import defaultdict

import pytest

from reviewlens.plans import approximate as ap
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_reviewers_within_bounds(spark, folder):
    base = data_dir(folder)
    got = {r.city: r.approx_users for r in ap.approx_distinct_reviewers_by_city(spark, base).collect()}
    exact = dict(duck(base).execute(ap.EXACT_DISTINCT_REVIEWERS_BY_CITY_SQL).fetchall())
    assert got.keys() == exact.keys()
    for city, n in exact.items():
        tol = 2 if n < 40 else 0.05 * n
        assert abs(got[city] - n) <= tol, (city, got[city], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_quantiles_within_rank_bounds(spark, folder):
    base = data_dir(folder)
    lengths = defaultdict(list)
    for stars, n in duck(base).execute(ap.REVIEW_LENGTHS_SQL).fetchall():
        lengths[stars].append(n)
    rows = ap.approx_review_length_quantiles(spark, base).collect()
    assert {r.stars for r in rows} == set(lengths)
    for r in rows:
        xs = sorted(lengths[r.stars])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n, (r.stars, q, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_tokens_within_bounds(spark, folder):
    base = data_dir(folder)
    exact = dict(duck(base).execute(ap.EXACT_TOKEN_COUNTS_SQL).fetchall())
    total = sum(exact.values())
    rows = ap.approx_top_tokens(spark, base).collect()
    assert len(rows) == len({r.token for r in rows}) <= 50
    for r in rows:
        assert abs(r.approx_count - exact[r.token]) <= 0.001 * total
    fiftieth = sorted(exact.values(), reverse=True)[min(49, len(exact) - 1)]
    must = {t for t, n in exact.items() if n > 1.1 * fiftieth}
    assert must <= {r.token for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_rater_sets_recall_and_exactness(spark, folder):
    base = data_dir(folder)
    exact = {(a, b): j for a, b, j in duck(base).execute(ap.EXACT_RATER_JACCARD_SQL).fetchall()}
    truth = {p for p, j in exact.items() if j >= 0.5}
    rows = ap.similar_rater_sets(spark, base).collect()
    got = {(r.item_a, r.item_b): r.jaccard for r in rows}
    assert len(got) == len(rows)
    for p, j in got.items():
        assert p[0] < p[1] and j >= 0.5 and math.isclose(j, exact[p], rel_tol=1e-12)
    assert len(truth & got.keys()) >= 0.9 * len(truth)


def test_similar_sets_on_made_up_members(spark):
    from reviewlens.operators.minhash import similar_sets

    # Invented rater sets: a and b share 9 of 11 raters, c overlaps a little, d is a copy of a.
    rows = [("a", f"u{i}") for i in range(10)] + [("b", f"u{i}") for i in range(1, 11)]
    rows += [("c", f"u{i}") for i in range(8, 30)] + [("d", f"u{i}") for i in range(10)]
    members = spark.createDataFrame(rows, "business_id string, user_id string")
    got = {(r.item_a, r.item_b): round(r.jaccard, 6) for r in similar_sets(members).collect()}
    assert got == {("a", "b"): round(9 / 11, 6), ("a", "d"): 1.0, ("b", "d"): round(9 / 11, 6)}
