"""Quality reports on a few made-up rows whose results were worked out by hand."""

import datetime

import pytest

from reviewlens.plans import quality
from reviewlens.sources.tables import SCHEMAS


def at(month, day):
    return datetime.datetime(2012, month, day)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("quality"))
    reviews = [
        ("r1", "u1", "b1", "4", "1/1/2012", 0, 0, 0, "fine", at(1, 2)),
        ("r1", "u1", "b1", "4", "1/1/2012", 0, 0, 0, "fine", at(1, 2)),  # delivered again unchanged
        ("r1", "u1", "b1", "2", "1/1/2012", 0, 0, 0, None, at(1, 9)),  # edited
        ("r2", "u2", "gone", "5", "1/1/2012", 0, 0, 0, "good", at(3, 1)),  # due by March 1, 00:00
        ("r3", "#NAME?", "b1", "1", "1/1/2012", 0, 0, 0, "bad", at(3, 2)),
        ("r4", "", "#NAME?", "n/a", "1/1/2012", 0, 0, 0, "?", at(5, 1)),
    ]
    tables = {"reviews": reviews, "tips": [], "businesses": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_repeated_deliveries(spark, base):
    got = [tuple(r) for r in quality.duplicate_review_report(spark, base).collect()]
    assert got == [("r1", 3, 2, at(1, 2), at(1, 9))]


def test_edits(spark, base):
    got = [tuple(r) for r in quality.review_edit_summary(spark, base).collect()]
    assert got == [("r1", 3, at(1, 2), at(1, 9), 4.0, 2.0, True, True)]


def test_late_arrivals(spark, base):
    got = [(r["review_id"], r["days_late"]) for r in quality.late_reviews(spark, base).collect()]
    assert got == [("r3", 61)]


def test_orphans(spark, base):
    assert {r["review_id"] for r in quality.orphan_reviews(spark, base).collect()} == {"r1", "r2", "r3"}


def test_shares(spark, base):
    got = [tuple(r) for r in quality.business_review_share(spark, base).collect()]
    assert got == [("b1", 4, 4 / 6, 1), ("#NAME?", 1, 1 / 6, 2), ("gone", 1, 1 / 6, 3)]


def test_invalid_keys(spark, base):
    got = {(r[0], r[1]): tuple(r)[2:] for r in quality.invalid_key_counts(spark, base).collect()}
    assert got["reviews", "business_id"] == (6, 1, 0, 5)
    assert got["reviews", "user_id"] == (6, 1, 1, None)
    assert got["tips", "business_id"] == (0, 0, 0, 0)
