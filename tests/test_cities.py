import pytest

from reviewlens.plans import cities
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (cities.business_tip_join, cities.BUSINESS_TIP_JOIN_SQL),
    (cities.city_tip_counts, cities.CITY_TIP_COUNTS_SQL),
    (cities.top_cities, cities.TOP_CITIES_SQL),
    (cities.top_city_first_words, cities.TOP_CITY_FIRST_WORDS_SQL),
    (cities.yearly_city_tips, cities.YEARLY_CITY_TIPS_SQL),
    (cities.tip_likes_by_city, cities.TIP_LIKES_BY_CITY_SQL),
    (cities.category_tip_counts, cities.CATEGORY_TIP_COUNTS_SQL),
    (cities.city_name_variants, cities.CITY_NAME_VARIANTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck(base), sql)
