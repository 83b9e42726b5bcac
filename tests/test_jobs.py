import os

from pyspark.sql import functions as F

from reviewlens import jobs
from reviewlens.plans import archives, cities, similarity
from tests.conftest import data_dir


def _lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_top_cities_job_writes_stages(spark, tmp_out):
    base = data_dir("sf0.01")
    jobs.top_cities_job(spark, base, tmp_out)
    top = _lines(spark, f"{tmp_out}/top")
    want = [f"{r.city}\t{r.n}" for r in cities.top_cities(spark, base).collect()]
    assert top == want
    counts = _lines(spark, f"{tmp_out}/counts")
    assert sum(int(x.split("\t")[1]) for x in counts) == cities.business_tip_join(spark, base).where(
        F.col("city").isNotNull() & (F.col("city") != "")).count()
    assert spark.read.parquet(f"{tmp_out}/joined").count() == cities.business_tip_join(spark, base).count()


def test_similar_businesses_job(spark, tmp_out):
    base = data_dir("sf0.01")
    jobs.similar_businesses_job(spark, base, tmp_out)
    top = _lines(spark, f"{tmp_out}/top")
    want = [f"{r.item_a},{r.item_b}\t{r.support}\t{r.cosine}" for r in similarity.similar_businesses(spark, base).collect()]
    assert top == want
    assert len(_lines(spark, f"{tmp_out}/baskets")) == similarity.rating_baskets(spark, base).count()


def test_monthly_sentiment_job_orders_by_month(spark, tmp_out):
    jobs.monthly_sentiment_job(spark, data_dir("sf0.01"), tmp_out)
    months = [x.split("\t")[0] for x in _lines(spark, f"{tmp_out}/months")]
    named = [m for m in months if m]
    assert named == sorted(named) and len(named) == 12


def test_archive_and_sample_jobs(spark, tmp_out):
    base = data_dir("odd")
    jobs.tips_archive_job(spark, base, tmp_out)
    years = {d for d in os.listdir(f"{tmp_out}/tips_by_year") if d.startswith("year=")}
    assert "year=__HIVE_DEFAULT_PARTITION__" in years
    assert spark.read.parquet(f"{tmp_out}/tips_by_year").count() == archives.tips_by_year_archive(spark, base).count()
    jobs.sample_lines_job(spark, base, tmp_out)
    jobs.user_activity_job(spark, base, tmp_out)
    assert len(_lines(spark, f"{tmp_out}/activity")) == archives.user_activity_text_export(spark, base).count()


def test_review_store_upsert_is_idempotent_and_keeps_newest(spark, tmp_out):
    from reviewlens.plans import loading, stores
    from tests.conftest import rows_of_spark

    base = data_dir("odd")
    raw = spark.read.parquet(f"{base}/reviews.parquet")
    newest = raw.agg(F.max("ingested_at")).first()[0]
    late, early = raw.where(F.col("ingested_at") >= F.lit(newest) - F.expr("INTERVAL 400 DAYS")), raw.where(
        F.col("ingested_at") < F.lit(newest) - F.expr("INTERVAL 400 DAYS"))
    store = f"{tmp_out}/current"
    # Newer deliveries first, then the older ones: older versions must not win.
    for delivery in (late, early, early):
        stores.upsert_reviews(store, delivery)
    want = rows_of_spark(loading.current_reviews(spark, base))
    assert rows_of_spark(stores.read_review_store(spark, store)) == want
    jobs.review_store_job(spark, base, tmp_out)
    jobs.review_store_job(spark, base, tmp_out)
    assert rows_of_spark(stores.read_review_store(spark, f"{tmp_out}/current_reviews")) == want


def test_load_job_writes_tables_and_quarantines(spark, tmp_out):
    base = data_dir("odd")
    jobs.load_job(spark, base, tmp_out)
    raw = spark.read.parquet(f"{base}/reviews.parquet").count()
    assert spark.read.parquet(f"{tmp_out}/reviews").count() + spark.read.parquet(
        f"{tmp_out}/reviews_quarantine").count() == raw
    lines = spark.read.parquet(f"{base}/tip_feed_lines.parquet").count()
    assert spark.read.parquet(f"{tmp_out}/tips").count() + spark.read.parquet(
        f"{tmp_out}/tip_lines_quarantine").count() == lines
    assert {r.reason for r in spark.read.parquet(f"{tmp_out}/businesses_quarantine").collect()} <= {
        "invalid_id", "ambiguous_id"}
