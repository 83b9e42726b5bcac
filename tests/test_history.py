"""Review versions and month-end ratings, on the tables and on a few made-up deliveries."""

import datetime

import pytest

from reviewlens.plans import history, keywords
from reviewlens.sources.tables import SCHEMAS
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (history.review_edit_history, history.REVIEW_EDIT_HISTORY_SQL),
    (history.monthly_rating_snapshots, history.MONTHLY_RATING_SNAPSHOTS_SQL),
    (keywords.business_keywords, keywords.BUSINESS_KEYWORDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck(base), sql)


@pytest.fixture
def deliveries(spark, tmp_out):
    # Made up for the test: r1 is edited in March and moved to b2 in April; r2 arrives twice.
    def row(review, business, stars, day, text):
        return (review, "u", business, stars, "1/5/2012", 0, 0, 0, text, datetime.datetime(2012, *day))

    rows = [row("r1", "b1", "4", (1, 31), "good"), row("r1", "b1", "2", (3, 1), "bad"),
            row("r1", "b2", "2.0", (4, 9), "bad"), row("r2", "b1", "5", (2, 2), None), row("r2", "b1", "5.0", (2, 2), None)]
    spark.createDataFrame(rows, SCHEMAS["reviews"]).write.parquet(f"{tmp_out}/reviews.parquet")
    return tmp_out


def test_versions_of_made_up_deliveries(spark, deliveries):
    got = {(r.review_id, r.version): r.changed for r in history.review_edit_history(spark, deliveries).collect()}
    assert got == {("r1", 1): None, ("r1", 2): ["stars", "text"], ("r1", 3): ["business_id"], ("r2", 1): None}


def test_month_ends_of_made_up_deliveries(spark, deliveries):
    got = {(r.month_end.month, r.business_id): (r.n_reviews, r.avg_stars)
           for r in history.monthly_rating_snapshots(spark, deliveries).collect()}
    assert got == {(1, "b1"): (1, 4.0), (2, "b1"): (2, 4.5), (3, "b1"): (2, 3.5), (4, "b1"): (1, 5.0), (4, "b2"): (1, 2.0)}
