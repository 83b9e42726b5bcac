import math

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import archives, similarity
from reviewlens.sources.archive import read_year, write_by_year
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (archives.tips_by_year_archive, archives.TIPS_BY_YEAR_ARCHIVE_SQL),
    (archives.reviews_by_year_archive, archives.REVIEWS_BY_YEAR_ARCHIVE_SQL),
    (archives.keyed_review_sample, archives.KEYED_REVIEW_SAMPLE_SQL),
    (archives.user_activity_text_export, archives.USER_ACTIVITY_TEXT_EXPORT_SQL),
    (similarity.basket_text_export, similarity.BASKET_TEXT_EXPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck(base), sql)


def test_sample_size_within_binomial_bounds(spark):
    base = data_dir("sf0.01")
    lines = spark.read.parquet(f"{base}/tip_feed_lines.parquet")
    kept = archives.sample_tip_lines(spark, base)
    n, k = lines.count(), kept.count()
    assert abs(k - 0.8 * n) <= 5 * math.sqrt(0.16 * n) + 1
    assert kept.select("line_id").distinct().count() == k
    assert kept.exceptAll(lines).count() == 0


def test_keyed_sample_keeps_whole_keys(spark):
    base = data_dir("odd")
    kept = archives.keyed_review_sample(spark, base).select("review_id").distinct()
    raw = spark.read.parquet(f"{base}/reviews.parquet")
    partial = raw.join(kept, "review_id", "left_semi").groupBy("review_id").count().join(
        raw.groupBy("review_id").count(), ["review_id", "count"], "left_anti")
    assert partial.count() == 0
    again = archives.keyed_review_sample(spark, base).repartition(7)
    assert again.exceptAll(archives.keyed_review_sample(spark, base)).count() == 0


def test_year_archive_round_trip_and_pruning(spark, tmp_out):
    base = data_dir("odd")
    rows = archives.tips_by_year_archive(spark, base)
    path = f"{tmp_out}/tips_archive"
    write_by_year(rows, path)
    write_by_year(rows, path)  # a rerun replaces, never adds
    back = spark.read.parquet(path)
    assert back.count() == rows.count()
    assert back.select("line_id", "year", "line").exceptAll(rows).count() == 0
    one = read_year(spark, path, 2012)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    assert one.count() == rows.where(F.col("year") == 2012).count()
    assert read_year(spark, path, None).count() == rows.where(F.col("year").isNull()).count()
