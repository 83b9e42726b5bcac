import pytest

from reviewlens.plans import loading
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (loading.load_reviews, loading.LOAD_REVIEWS_SQL),
    (loading.current_reviews, loading.CURRENT_REVIEWS_SQL),
    (loading.load_businesses, loading.LOAD_BUSINESSES_SQL),
    (loading.load_lexicon, loading.LOAD_LEXICON_SQL),
    (loading.lexicon_conflicts, loading.LEXICON_CONFLICTS_SQL),
    (loading.split_feed_lines, loading.SPLIT_FEED_LINES_SQL),
    (loading.load_tip_lines, loading.LOAD_TIP_LINES_SQL),
    (loading.rejected_tip_lines, loading.REJECTED_TIP_LINES_SQL),
    (loading.feed_file_summary, loading.FEED_FILE_SUMMARY_SQL),
    (loading.unusable_star_reviews, loading.UNUSABLE_STAR_REVIEWS_SQL),
    (loading.quarantined_businesses, loading.QUARANTINED_BUSINESSES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck(base), sql)


def test_every_line_loaded_or_rejected(spark):
    base = data_dir("odd")
    lines = spark.read.parquet(f"{base}/tip_feed_lines.parquet")
    ok = loading.load_tip_lines(spark, base).select("line_id")
    bad = loading.rejected_tip_lines(spark, base).select("line_id")
    assert ok.count() + bad.count() == lines.count()
    assert ok.join(bad, "line_id").count() == 0


def test_reviews_split_into_loaded_and_set_aside(spark):
    base = data_dir("odd")
    raw = spark.read.parquet(f"{base}/reviews.parquet").count()
    assert loading.load_reviews(spark, base).count() + loading.unusable_star_reviews(spark, base).count() == raw
