"""Business pages, the search index and bias-adjusted ratings against plain Python over the same rows."""

import datetime
import json

import numpy as np
import pytest

from pyspark.sql import functions as F

from reviewlens.plans import inputs, learned, pages, search, similarity
from tests.conftest import assert_same, data_dir, duck

FOLDERS = ["sf0.01", "odd"]


def descending(*values):
    """Sort key: later or greater first, missing last."""
    return tuple((v is None, -v.toordinal() if isinstance(v, datetime.date) else -(v or 0)) for v in values)


@pytest.mark.parametrize("folder", FOLDERS)
def test_pages_match_plain_lists(spark, folder, tmp_out):
    base = data_dir(folder)
    reviews, tips, partners = {}, {}, {}
    for r in inputs.current(spark, base).collect():
        reviews.setdefault(r.business_id, []).append(r)
    for t in set(inputs.table(spark, base, "tips").selectExpr("*").collect()):
        day = datetime.datetime.strptime(t.tip_date.strip(), "%m/%d/%Y").date() if good_date(t.tip_date) else None
        tips.setdefault(t.business_id, []).append((day, t))
    names = {b.business_id: b for b in inputs.clean_businesses(spark, base).collect()}
    for p in similarity.supported_business_pairs(spark, base).collect():
        for a, b in ((p.item_a, p.item_b), (p.item_b, p.item_a)):
            if b in names:
                partners.setdefault(a, []).append((-p.cosine, -p.support, b))
    result = pages.business_pages(spark, base)
    rows = {r.business_id: r for r in result.collect()}
    assert rows.keys() == names.keys()
    for key, row in rows.items():
        mine = reviews.get(key, [])
        order = sorted(mine, key=lambda r: (descending(r.review_date), -r.ingested_at.timestamp(), r.review_id))
        assert row.n_reviews == len(mine) and [r.review_id for r in row.reviews] == [r.review_id for r in order[:10]]
        assert row.avg_stars == (pytest.approx(np.mean([r.stars for r in mine])) if mine else None)
        told = sorted(tips.get(key, []), key=lambda t: (
            descending(t[0], t[1].likes), t[1].text is None, (t[1].text or "").encode(), t[1].user_id))
        assert row.n_tips == len(told)
        assert [tuple(t) for t in row.tips] == [(t.user_id, day, t.likes, t.text) for day, t in told[:10]]
        assert [(s.business_id, s.name, s.cosine) for s in row.similar] == [
            (b, names[b].name, -c) for c, _, b in sorted(partners.get(key, []))[:5]]
    pages.write_pages(result, f"{tmp_out}/pages")
    objects = [json.loads(line.value) for line in spark.read.text(f"{tmp_out}/pages").collect()]
    assert len(objects) == len(rows) and all(o.keys() == set(result.columns) for o in objects)


def good_date(text):
    try:
        month, day, year = (text or "").strip().split("/")
        return len(year) == 4 and bool(datetime.date(int(year), int(month), int(day)))
    except ValueError:
        return False


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_index_matches_sql(spark, folder):
    assert_same(search.review_search_index(spark, data_dir(folder)), duck(data_dir(folder)), search.REVIEW_SEARCH_INDEX_SQL)


def test_phrases_are_found_in_the_saved_index(spark, tmp_out):
    rows = [("a", "Good, good soup! Good soup."), ("b", "soup good"), ("c", "good soup")]
    words = spark.createDataFrame(rows, "review_id string, text string").select("review_id", search.text_words("text").alias("w"))
    index = words.selectExpr("review_id", "size(w) AS n_words", "posexplode(w) AS (at, word)").groupBy("word", "review_id", "n_words")
    search.write_index(index.agg({"at": "collect_list"}).selectExpr(
        "word", "review_id", "transform(`collect_list(at)`, p -> p + 1) AS positions", "n_words"), f"{tmp_out}/index")
    found = {r.review_id: r.n_found for r in search.find_phrase(spark, f"{tmp_out}/index", "GOOD soup").collect()}
    assert found == {"a": 2, "c": 1}
    assert search.find_phrase(spark, f"{tmp_out}/index", "good good soup").count() == 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_adjusted_ratings_minimise_the_squared_error(spark, folder):
    rated = inputs.user_ratings(spark, data_dir(folder)).collect()
    users, items = sorted({r.user_id for r in rated}), sorted({r.business_id for r in rated})
    place = {u: i for i, u in enumerate(users)} | {("b", b): len(users) + i for i, b in enumerate(items)}
    mean = np.mean([r.stars for r in rated])
    left, right = np.eye(len(place)) * 5, np.zeros(len(place))
    for r in rated:
        i, j = place[r.user_id], place["b", r.business_id]
        for a in (i, j):
            right[a] += r.stars - mean
            left[a, i] += 1
            left[a, j] += 1
    best = np.linalg.solve(left, right)
    got = {r.business_id: r for r in learned.bias_adjusted_ratings(spark, data_dir(folder)).collect()}
    assert got.keys() == set(items) and sum(r.n_ratings for r in got.values()) == len(rated)
    assert all(r.adjusted_stars == pytest.approx(mean + best[place["b", b]], rel=1e-5) for b, r in got.items())


def test_words_are_grouped_within_their_review(spark):
    words = spark.createDataFrame([(1, "b a B, c"), (2, ""), (3, None)], "id int, text string").select(
        "id", F.inline(search.word_places(search.text_words("text"))))
    assert sorted(map(tuple, words.collect())) == [(1, "a", [2]), (1, "b", [1, 3]), (1, "c", [4])]
    plan = search.review_search_index(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan
