import pytest

from reviewlens.plans import quality
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (quality.invalid_key_counts, quality.INVALID_KEY_COUNTS_SQL),
    (quality.orphan_reviews, quality.ORPHAN_REVIEWS_SQL),
    (quality.duplicate_review_report, quality.DUPLICATE_REVIEW_REPORT_SQL),
    (quality.late_reviews, quality.LATE_REVIEWS_SQL),
    (quality.businesses_without_activity, quality.BUSINESSES_WITHOUT_ACTIVITY_SQL),
    (quality.business_review_share, quality.BUSINESS_REVIEW_SHARE_SQL),
    (quality.review_edit_summary, quality.REVIEW_EDIT_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck(base), sql)
