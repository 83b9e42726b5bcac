"""Streaming sessions and tip-review matches: whatever the order of arrival, the final result is that of the whole tables."""

import datetime
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from reviewlens.sources.tables import SCHEMAS, read_table
from reviewlens.streaming import matches, sessions
from reviewlens.streaming.jobs import run_to_end
from tests.conftest import assert_same, data_dir, duck
from tests.test_streaming import _chunks, _deliver

CASES = [
    (sessions.streaming_review_sessions, sessions.STREAMING_REVIEW_SESSIONS_SQL),
    (matches.streaming_tips_then_reviews, matches.STREAMING_TIPS_THEN_REVIEWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_result_matches_sql(spark, folder, query, sql):
    assert_same(query(spark, data_dir(folder)), duck(data_dir(folder)), sql)


def source(spark, df, folder):
    os.makedirs(folder)
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", "1").parquet(folder)


def test_sessions_with_late_deliveries_and_restarts(spark, tmp_out):
    base, src, out = data_dir("odd"), f"{tmp_out}/reviews", f"{tmp_out}/out"
    reviews = read_table(spark, base, "reviews")
    stream, chunks = source(spark, reviews, src), _chunks(reviews, "ingested_at", 5)
    for i in (0, 2, 1, 4, 3):  # out of order: the second and fourth delivery come too late
        _deliver(spark, chunks[i], src, f"{tmp_out}/staging", f"d{i}")
        run_to_end(sessions.start_review_sessions(stream, out, f"{tmp_out}/ck"))
    assert sessions.read_ended_sessions(spark, out).count() > 100
    assert spark.read.parquet(f"{out}/late").count() > 100
    assert_same(sessions.read_review_sessions(spark, out), duck(base), sessions.STREAMING_REVIEW_SESSIONS_SQL)


def test_gaps_of_exactly_a_week(spark, tmp_out):
    # Made-up deliveries: exactly 168 hours apart, then one second more.
    rows = [("u", "r1", "2015-01-01 10:00:00"), ("u", "r2", "2015-01-08 10:00:00"), ("u", "r2", "2015-01-15 10:00:01")]
    arrivals = spark.createDataFrame(rows, "user_id string, review_id string, t string").select(
        "user_id", "review_id", F.col("t").cast("timestamp_ntz").alias("ingested_at"))
    found = sessions.counted(sessions.with_sessions(sessions.visits(arrivals, 7), 7)).orderBy("session_start").collect()
    assert [(r.session_start.day, r.session_end.day, r.n_reviews) for r in found] == [(1, 8, 2), (15, 15, 1)]


def test_matches_with_late_rows_and_restarts(spark, tmp_out):
    # Made-up tips and reviews of few users and businesses, some repeated, delivered in two orders of time.
    rng, out = random.Random(8), f"{tmp_out}/out"

    def rows(n, make):
        drawn = [(rng.randint(0, 400), f"u{rng.randint(0, 4)}", rng.choice(["b1", "b2", "#NAME?"]), i) for i in range(n)]
        return [(make(f"{1 + d // 30 % 12}/{1 + d % 28}/{2012 + d // 360}", u, b, i), d) for d, u, b, i in drawn + drawn[:40]]

    now = datetime.datetime(2014, 1, 1)
    tips = rows(300, lambda day, u, b, i: (u, b, day, 0, "t", "tip", now))
    reviews = rows(500, lambda day, u, b, i: (f"r{i}", u, b, "4", day, 0, 0, 0, "t", now))
    whole = {}
    for name, made in (("tips", tips), ("reviews", reviews)):
        whole[name] = spark.createDataFrame([r for r, _ in made], SCHEMAS[name])
        whole[name].write.parquet(f"{tmp_out}/all/{name}.parquet")
    streams = [source(spark, whole[name], f"{tmp_out}/{name}") for name in whole]
    for t, r in ((0, 0), (1, 2), (3, 1), (2, 3)):
        for name, made, part in (("tips", tips, t), ("reviews", reviews, r)):
            chunk = [row for row, d in made if d // 101 == part]
            _deliver(spark, spark.createDataFrame(chunk, SCHEMAS[name]), f"{tmp_out}/{name}", f"{tmp_out}/staging", f"{name}{part}")
        run_to_end(matches.start_tips_then_reviews(*streams, out, f"{tmp_out}/ck", wait=20))
    assert spark.read.parquet(f"{out}/late").count() > 50 and spark.read.parquet(f"{out}/forgotten").count() > 50
    published = spark.read.parquet(f"{out}/matches")
    assert 10 < published.count() == published.drop("batch_id").distinct().count()
    con = duckdb.connect()
    for name in whole:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_out}/all/{name}.parquet/*.parquet')")
    assert_same(matches.read_tips_then_reviews(spark, out), con, matches.STREAMING_TIPS_THEN_REVIEWS_SQL)
