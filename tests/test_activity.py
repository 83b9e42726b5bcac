import pytest

from reviewlens.plans import activity
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (activity.user_tip_activity, activity.USER_TIP_ACTIVITY_SQL),
    (activity.user_review_activity, activity.USER_REVIEW_ACTIVITY_SQL),
    (activity.business_review_activity, activity.BUSINESS_REVIEW_ACTIVITY_SQL),
    (activity.user_tip_and_review_activity, activity.USER_TIP_AND_REVIEW_ACTIVITY_SQL),
    (activity.rolling_business_rating, activity.ROLLING_BUSINESS_RATING_SQL),
    (activity.user_cohort_retention, activity.USER_COHORT_RETENTION_SQL),
    (activity.top_businesses_per_city, activity.TOP_BUSINESSES_PER_CITY_SQL),
    (activity.star_distribution_by_city, activity.STAR_DISTRIBUTION_BY_CITY_SQL),
    (activity.listed_vs_observed_rating, activity.LISTED_VS_OBSERVED_RATING_SQL),
    (activity.tip_review_overlap, activity.TIP_REVIEW_OVERLAP_SQL),
    (activity.quarterly_rating_shifts, activity.QUARTERLY_RATING_SHIFTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck(base), sql)
