"""Operator edge cases on small made-up rows."""

import datetime

from reviewlens.operators.activity import cohort_retention, trailing_window_stats
from reviewlens.operators.relational import top_k_by_count, top_k_per_group
from reviewlens.operators.versions import latest_facts, latest_versions

D = datetime.date
T = datetime.datetime


def test_trailing_window_edges(spark):
    rows = [("r1", "b", D(2015, 1, 1), 5.0), ("r2", "b", D(2015, 3, 31), 3.0), ("r3", "b", D(2015, 4, 1), 1.0),
            ("r4", "b", D(2015, 4, 1), 2.0), ("r5", "c", D(2015, 4, 1), 4.0)]
    df = spark.createDataFrame(rows, "review_id string, business_id string, review_date date, stars double")
    got = {r.review_id: (r.n_90d, r.avg_stars_90d)
           for r in trailing_window_stats(df, "business_id", "review_date", "stars", 90).collect()}
    # 2015-03-31 is 89 days after 2015-01-01 (inside); 2015-04-01 is 90 days after (outside).
    assert got["r1"] == (1, 5.0)
    assert got["r2"] == (2, 4.0)
    assert got["r3"] == got["r4"] == (3, 2.0)
    assert got["r5"] == (1, 4.0)


def test_latest_version_tie_breaks(spark):
    t = T(2016, 1, 1)
    rows = [("a", 4.0, "x", t), ("a", 5.0, None, t), ("b", 3.0, None, t), ("b", 3.0, "y", t),
            ("c", 1.0, "old", T(2015, 1, 1)), ("c", 1.0, "old", T(2015, 1, 1)), ("c", 2.0, "new", T(2017, 1, 1))]
    df = spark.createDataFrame(rows, "review_id string, stars double, text string, ingested_at timestamp_ntz")
    got = {r.review_id: (r.stars, r.text) for r in latest_versions(df, order=("ingested_at", "stars", "text")).collect()}
    # Same arrival: higher stars wins; same stars: greater text wins over NULL; later arrival always wins.
    assert got == {"a": (5.0, None), "b": (3.0, "y"), "c": (2.0, "new")}


def test_facts_follow_the_text_where_only_it_decides(spark):
    t = T(2016, 1, 1)
    rows = [("a", "u1", "b", D(2016, 1, 2), 4.0, "greater", t), ("a", "u2", "b", D(2016, 1, 3), 4.0, "great", t),
            (None, None, "b", None, 4.0, "x", t), (None, "u1", "b", None, 4.0, None, t),
            ("c", "u1", "b", None, 4.0, "x", t), ("c", "u1", "b", None, 5.0, "a", t)]
    df = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, review_date date, "
                                     "stars double, text string, ingested_at timestamp_ntz")
    got = {r.review_id: (r.user_id, r.stars) for r in latest_facts(df).collect()}
    assert got == {"a": ("u1", 4.0), None: (None, 4.0), "c": ("u1", 5.0)}
    assert latest_facts(df).columns == [c for c in df.columns if c != "text"]


def test_cohort_retention_law(spark):
    rows = [("u1", D(2010, 5, 1)), ("u1", D(2012, 1, 1)), ("u2", D(2010, 7, 1)), ("u3", D(2011, 1, 1)),
            ("u3", D(2011, 2, 1)), ("u3", D(2012, 3, 1))]
    df = spark.createDataFrame(rows, "user_id string, review_date date")
    got = {(r.cohort_year, r.active_year): (r.cohort_size, r.n_active, r.retention)
           for r in cohort_retention(df, "user_id", "review_date").collect()}
    assert got == {(2010, 2010): (2, 2, 1.0), (2010, 2012): (2, 1, 0.5), (2011, 2011): (1, 1, 1.0),
                   (2011, 2012): (1, 1, 1.0)}


def test_top_k_ties_at_the_cut_add_no_rows(spark):
    counts = spark.createDataFrame([(f"c{i:02d}", 10 if i < 26 else 1) for i in range(30)], "city string, n bigint")
    top = [r.city for r in top_k_by_count(counts, 25).collect()]
    assert top == [f"c{i:02d}" for i in range(25)]


def test_top_k_per_group_numbers_each_group(spark):
    from pyspark.sql import functions as F

    rows = [("x", "b1", 3), ("x", "b2", 3), ("x", "b3", 1), ("y", "b4", 2)]
    df = spark.createDataFrame(rows, "city string, business_id string, n bigint")
    order = [F.col("n").desc(), F.col("business_id").asc()]
    got = sorted((r.city, r.rank, r.business_id) for r in top_k_per_group(df, "city", 2, order).collect())
    assert got == [("x", 1, "b1"), ("x", 2, "b2"), ("y", 1, "b4")]


def test_versions_are_worked_out_once(spark, tmp_out):
    # Made-up deliveries: r2 comes twice the same, r3 with two businesses of which the greater text decides, r4 without values.
    day = datetime.datetime(2012, 1, 1)
    rows = [("r1", "u", "b1", 4.0, "x", day), ("r2", "u", "b2", 3.0, None, day), ("r2", "u", "b2", 3.0, None, day),
            ("r3", "u", "b3", 2.0, "z", day), ("r3", "u", "b4", 2.0, "a", day), ("r4", None, None, None, None, None)]
    spark.createDataFrame([(*r[:4], None, *r[4:]) for r in rows], "review_id string, user_id string, business_id string, "
                          "stars double, review_date date, text string, ingested_at timestamp").write.parquet(f"{tmp_out}/typed")
    found = latest_facts(spark.read.parquet(f"{tmp_out}/typed"))
    assert {(r.review_id, r.business_id) for r in found.collect()} == {("r1", "b1"), ("r2", "b2"), ("r3", "b3"), ("r4", None)}
    assert found.count() == 4
    # Only the reviews whose text decides are looked up in the input again.
    assert found._jdf.queryExecution().sparkPlan().toString().count(f"{tmp_out}/typed") == 1
