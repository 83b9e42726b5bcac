import datetime
import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewlens.plans import activity, loading
from reviewlens.sources.tables import read_table
from reviewlens.streaming import jobs
from tests.conftest import assert_same, data_dir, duck, rows_of_spark

CASES = [
    (jobs.streaming_tip_ingest, jobs.STREAMING_TIP_INGEST_SQL),
    (jobs.streaming_city_tip_counts, jobs.STREAMING_CITY_TIP_COUNTS_SQL),
    (jobs.streaming_review_upsert, jobs.STREAMING_REVIEW_UPSERT_SQL),
    (jobs.streaming_hourly_review_arrivals, jobs.STREAMING_HOURLY_REVIEW_ARRIVALS_SQL),
    (jobs.streaming_monthly_sentiment, jobs.STREAMING_MONTHLY_SENTIMENT_SQL),
    (jobs.streaming_user_activity, jobs.STREAMING_USER_ACTIVITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_result_matches_sql(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck(base), sql)


def _deliver(spark, df, folder, staging, name):
    """Write `df` as one Parquet file named `name` inside the streamed folder."""
    df.coalesce(1).write.mode("overwrite").parquet(f"{staging}/{name}")
    part = glob.glob(f"{staging}/{name}/part-*.parquet")[0]
    shutil.move(part, f"{folder}/{name}.parquet")


def _chunks(df, order_col, n):
    """Split rows into n deliveries by arrival order (roughly, as the exports arrive)."""
    ranked = df.withColumn("_chunk", F.ntile(n).over(Window.orderBy(order_col)))
    return [ranked.where(F.col("_chunk") == i + 1).drop("_chunk") for i in range(n)]


def test_review_upsert_resumes_after_stop(spark, tmp_out):
    base = data_dir("odd")
    src, staging = f"{tmp_out}/reviews", f"{tmp_out}/staging"
    os.makedirs(src)
    chunks = _chunks(read_table(spark, base, "reviews"), "ingested_at", 4)
    for i in (0, 1):
        _deliver(spark, chunks[i], src, staging, f"d{i}")
    out, ck = f"{tmp_out}/out", f"{tmp_out}/ck"
    stream = spark.readStream.schema(read_table(spark, base, "reviews").schema).option("maxFilesPerTrigger", "1")
    jobs.run_to_end(jobs.start_review_upsert(stream.parquet(src), out, ck))
    # Later deliveries arrive; the restarted job reads only them.
    for i in (2, 3):
        _deliver(spark, chunks[i], src, staging, f"d{i}")
    jobs.run_to_end(jobs.start_review_upsert(stream.parquet(src), out, ck))
    got = jobs.read_current_reviews(spark, out)
    assert rows_of_spark(got) == rows_of_spark(loading.current_reviews(spark, base))
    batches = {int(b.split("=")[1]) for b in os.listdir(out) if b.startswith("batch_id=")}
    assert batches == {0, 1, 2, 3}


def test_late_older_version_never_wins(spark, tmp_out):
    # Made-up deliveries: the newer edit arrives first, the older version later.
    schema = read_table(spark, data_dir("odd"), "reviews").schema
    newer = [("r1", "u", "b", "5", "1/2/2015", 0, 0, 0, "new text", datetime.datetime(2016, 1, 2))]
    older = [("r1", "u", "b", "1", "1/2/2015", 0, 0, 0, "old text", datetime.datetime(2015, 1, 2))]
    src, staging = f"{tmp_out}/src", f"{tmp_out}/staging"
    os.makedirs(src)
    _deliver(spark, spark.createDataFrame(newer, schema), src, staging, "a")
    _deliver(spark, spark.createDataFrame(older, schema), src, staging, "b")
    out = f"{tmp_out}/out"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
    jobs.run_to_end(jobs.start_review_upsert(stream, out, f"{tmp_out}/ck"))
    rows = jobs.read_current_reviews(spark, out).collect()
    assert [(r.review_id, r.stars, r.text) for r in rows] == [("r1", 5.0, "new text")]


def test_tip_ingest_and_user_activity_survive_restart(spark, tmp_out):
    base = data_dir("odd")
    lines = read_table(spark, base, "tip_feed_lines")
    tips = read_table(spark, base, "tips")
    lsrc, tsrc, staging = f"{tmp_out}/lines", f"{tmp_out}/tips", f"{tmp_out}/staging"
    os.makedirs(lsrc)
    os.makedirs(tsrc)
    lchunks, tchunks = _chunks(lines, "line_id", 3), _chunks(tips, "ingested_at", 3)
    lstream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", "1")
    tstream = spark.readStream.schema(tips.schema).option("maxFilesPerTrigger", "1")
    for step in range(3):
        _deliver(spark, lchunks[step], lsrc, staging, f"l{step}")
        _deliver(spark, tchunks[step], tsrc, staging, f"t{step}")
        jobs.run_to_end(jobs.start_tip_ingest(lstream.parquet(lsrc), f"{tmp_out}/ingest", f"{tmp_out}/ck1"))
        jobs.run_to_end(jobs.start_user_activity(tstream.parquet(tsrc), f"{tmp_out}/activity", f"{tmp_out}/ck2"))
    ingested = jobs.read_ingested_tips(spark, f"{tmp_out}/ingest")
    assert rows_of_spark(ingested) == rows_of_spark(loading.load_tip_lines(spark, base))
    quarantined = jobs.read_quarantine(spark, f"{tmp_out}/ingest")
    assert rows_of_spark(quarantined) == rows_of_spark(loading.rejected_tip_lines(spark, base))
    got = jobs.read_user_activity(spark, f"{tmp_out}/activity")
    assert rows_of_spark(got) == rows_of_spark(activity.user_tip_activity(spark, base))


def test_snapshot_and_window_jobs_resume_after_stop(spark, tmp_out):
    from reviewlens.operators.cleaning import load_lexicon
    from reviewlens.plans import cities

    base = data_dir("odd")
    reviews, tips = read_table(spark, base, "reviews"), read_table(spark, base, "tips")
    businesses = read_table(spark, base, "businesses")
    lexicon = load_lexicon(read_table(spark, base, "positive_words"), read_table(spark, base, "negative_words"))
    rsrc, tsrc, staging = f"{tmp_out}/reviews", f"{tmp_out}/tips", f"{tmp_out}/staging"
    os.makedirs(rsrc)
    os.makedirs(tsrc)
    rchunks, tchunks = _chunks(reviews, "ingested_at", 3), _chunks(tips, "ingested_at", 3)
    rstream = spark.readStream.schema(reviews.schema).option("maxFilesPerTrigger", "1")
    tstream = spark.readStream.schema(tips.schema).option("maxFilesPerTrigger", "1")
    published = []
    for step in range(3):
        _deliver(spark, rchunks[step], rsrc, staging, f"r{step}")
        _deliver(spark, tchunks[step], tsrc, staging, f"t{step}")
        jobs.run_to_end(jobs.start_city_tip_counts(tstream.parquet(tsrc), businesses, f"{tmp_out}/cities",
                                                   f"{tmp_out}/ck1"))
        jobs.run_to_end(jobs.start_monthly_sentiment(rstream.parquet(rsrc), lexicon, f"{tmp_out}/months",
                                                     f"{tmp_out}/ck2"))
        jobs.run_to_end(jobs.start_hourly_arrivals(rstream.parquet(rsrc), f"{tmp_out}/hours", f"{tmp_out}/ck3"))
        published.append({r.city: r.n for r in jobs.read_latest_snapshot(spark, f"{tmp_out}/cities").collect()})
    # Counts never decrease from one published snapshot to the next.
    for before, after in zip(published, published[1:]):
        assert all(after.get(city, 0) >= n for city, n in before.items())
    assert rows_of_spark(jobs.read_latest_snapshot(spark, f"{tmp_out}/cities")) == rows_of_spark(
        cities.city_tip_counts(spark, base))
    con = duck(base)
    assert_same(jobs.read_latest_snapshot(spark, f"{tmp_out}/months"), con, jobs.STREAMING_MONTHLY_SENTIMENT_SQL)
    assert_same(jobs.read_hourly_arrivals(spark, f"{tmp_out}/hours"), con, jobs.STREAMING_HOURLY_REVIEW_ARRIVALS_SQL)


def test_outputs_no_batch_wrote_read_as_empty_tables(spark, tmp_out):
    # Made-up export lines, all loadable, so nothing is quarantined.
    lines = spark.createDataFrame(
        [(1, "f.csv", 1, "u1,b1,5/8/2009,0,good soup,tip"), (2, "f.csv", 2, "u2,b2,6/9/2010,3,ok,tip")],
        read_table(spark, data_dir("odd"), "tip_feed_lines").schema,
    )
    src, staging = f"{tmp_out}/lines", f"{tmp_out}/staging"
    os.makedirs(src)
    _deliver(spark, lines, src, staging, "only")
    stream = spark.readStream.schema(lines.schema).parquet(src)
    jobs.run_to_end(jobs.start_tip_ingest(stream, f"{tmp_out}/ingest", f"{tmp_out}/ck"))
    assert jobs.read_ingested_tips(spark, f"{tmp_out}/ingest").count() == 2
    assert jobs.read_quarantine(spark, f"{tmp_out}/ingest").count() == 0
    # No tips delivered at all: the activity table is empty, not missing.
    empty = f"{tmp_out}/no_tips"
    os.makedirs(empty)
    tips = spark.readStream.schema(read_table(spark, data_dir("odd"), "tips").schema).parquet(empty)
    jobs.run_to_end(jobs.start_user_activity(tips, f"{tmp_out}/activity", f"{tmp_out}/ck2"))
    got = jobs.read_user_activity(spark, f"{tmp_out}/activity")
    assert got.count() == 0 and got.columns == ["user_id", "first_date", "last_date", "n"]
